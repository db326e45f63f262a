"""Cluster article compositions into a few standard profiles.

K-means runs on distinct mixes weighted by article count, which is much cheaper than running on
individual articles. MLlib's k-means ignores weights during initialisation and does not accept
custom initial centroids, so it would waste clusters on rare mixes. The algorithm is therefore
implemented with DataFrame aggregations, and only centroids are collected to the driver.
Initialisation is a weighted variant of Bahmani et al., "Scalable K-Means++" (2012).
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.functions.components import percentage_sum
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.scratch import materialize, scratch_path
from material_ledger.sources.store import StoredTable
from material_ledger.sources.tables import Source

PROFILES_VIEW = "composition_profiles"

# Number of initialisation passes over the mixes, and candidates sampled per cluster in each pass.
SEEDING_PASSES, OVERSAMPLING = 3, 4
# K-means stops once an iteration reduces the mean squared distance by less than this.
MIN_IMPROVEMENT = 1e-3

Centroid = dict[str, float]


def cluster_compositions(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    clusters: int = 12,
) -> DataFrame:
    """Cluster articles by material shares and return each one's squared distance to its centroid.

    The cluster profiles, each with its ``article_count`` and its ``centre`` as a map of shares, are
    written to ``target`` and registered as the temporary view ``composition_profiles``.
    """
    articles = materialize(
        Ledger(spark, source, settings)
        .compositions.withColumn("total", percentage_sum())
        .where("total > 0")
        .selectExpr(
            "article_id",
            """
            transform(
                filter(mix, m -> m.percentage > 0),
                m -> struct(m.material AS material, m.percentage / total AS share)) AS shares
            """,
        )
    )
    mixes = materialize(articles.groupBy("shares").count())
    centroids = _run_k_means(mixes, _init_centroids(mixes, clusters))

    table = StoredTable(spark, target or scratch_path(spark, "profiles"))
    table.replace(_build_cluster_profiles(_with_cluster(mixes, centroids)))
    profiles = table.read()
    profiles.createOrReplaceTempView(PROFILES_VIEW)

    # Safe to broadcast: there is one profile per cluster, regardless of the number of articles.
    clustered = _with_cluster(articles, centroids).join(
        F.broadcast(profiles), "cluster_id"
    )
    return clustered.selectExpr(
        "article_id",
        "size(shares) AS material_count",
        "cluster_id",
        "centre_material",
        """
        aggregate(
            map_values(map_zip_with(map_from_entries(shares), centre,
                (material, own, typical) -> coalesce(own, 0) - coalesce(typical, 0))),
            0D, (total, gap) -> total + gap * gap) AS squared_distance
        """,
    )


def _init_centroids(mixes: DataFrame, clusters: int) -> list[Centroid]:
    """Greedily select the initial centroids that minimise the weighted sum of squared distances.

    Each candidate is weighted by the number of articles nearest to it, so many similar rare mixes
    can carry as much weight as one common mix.
    """
    candidates = sorted(
        _build_cluster_profiles(
            _with_cluster(mixes, _sample_candidates(mixes, clusters))
        ).collect()
    )
    shares = [row.centre for row in candidates]
    if len(shares) <= clusters:
        return shares
    materials = sorted(set().union(*shares))
    points = np.array([[mix.get(name, 0.0) for name in materials] for mix in shares])
    distances = np.array([((points - point) ** 2).sum(axis=1) for point in points])
    weights = np.array([row.article_count for row in candidates])

    centroids, min_distances = [], np.inf
    for _ in range(clusters):
        best_index = int(np.argmin(np.minimum(distances, min_distances) @ weights))
        centroids.append(shares[best_index])
        min_distances = np.minimum(distances[best_index], min_distances)
    return centroids


def _sample_candidates(mixes: DataFrame, clusters: int) -> list[Centroid]:
    """Sample mixes, weighted by article count times squared distance to the nearest candidate."""
    candidates = []
    for seed in range(SEEDING_PASSES):
        weight = F.col("count") * F.coalesce("distance", F.lit(1))
        # Taking the smallest exponential keys gives a weighted sample without replacement.
        sample_key = -F.log(F.xxhash64("shares", F.lit(seed)) / 2.0**64 + 0.5) / weight
        keyed_mixes = _with_cluster(mixes, candidates).withColumn(
            "clock", F.when(weight > 1e-9, sample_key)
        )
        sample = keyed_mixes.orderBy(F.asc_nulls_last("clock")).take(
            OVERSAMPLING * clusters
        )
        candidates += [dict(row.shares) for row in sample if row.clock is not None]
    return candidates


def _run_k_means(mixes: DataFrame, centroids: list[Centroid]) -> list[Centroid]:
    """Update each centroid to the weighted mean of its mixes until convergence."""
    objective = -np.inf
    while centroids:
        profiles = _build_cluster_profiles(_with_cluster(mixes, centroids)).collect()
        profiles.sort(key=lambda profile: (-profile.article_count, profile.cluster_id))
        centroids = [profile.centre for profile in profiles]
        # The drop in mean squared distance equals the increase in the centroids' mean squared norm.
        sizes = [profile.article_count for profile in profiles]
        previous_objective = objective
        objective = np.average([*map(_squared_norm, centroids)], weights=sizes)
        if not objective - previous_objective >= MIN_IMPROVEMENT:
            break
    return centroids


def _with_cluster(df: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid and the squared ``distance`` to it."""
    centroids_json = json.dumps(
        [{"length": _squared_norm(c), "shares": c} for c in centroids]
    )
    schema = "array<struct<length: double, shares: map<string, double>>>"
    nearest_sql = """
        array_min(transform(centres, (centre, id) -> struct(
            aggregate(shares, centre.length, (gap, own) -> gap + own.share
                * (own.share - 2 * coalesce(try_element_at(centre.shares, own.material), 0)))
                AS distance,
            id AS id)))
    """
    return (
        df.withColumn("centres", F.from_json(F.lit(centroids_json), schema))
        .withColumn("nearest", F.expr(nearest_sql))
        .selectExpr(*df.columns, "nvl(nearest.id, 0) AS cluster_id", "nearest.distance")
    )


def _build_cluster_profiles(clustered_mixes: DataFrame) -> DataFrame:
    """Compute each cluster's size and mean mix, counting articles on their first material only."""
    return (
        clustered_mixes.selectExpr(
            "cluster_id", "count", "posexplode(shares) AS (place, part)"
        )
        .groupBy("cluster_id", "part.material")
        .agg(
            F.expr("sum(count * part.share) AS weight"),
            F.expr("sum(if(place = 0, count, 0)) AS articles"),
        )
        .groupBy("cluster_id")
        .agg(
            F.sum("articles").alias("article_count"),
            F.expr(
                "sort_array(collect_list(struct(weight, material)), false) AS ranked"
            ),
        )
        .selectExpr(
            "cluster_id",
            "article_count",
            "ranked[0].material AS centre_material",
            """
            map_from_arrays(ranked.material, transform(ranked.weight, w -> w / article_count))
            AS centre
            """,
        )
    )


def _squared_norm(centre: Centroid) -> float:
    return sum(share * share for share in centre.values())
