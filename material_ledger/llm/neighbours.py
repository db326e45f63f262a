"""Approximate nearest neighbours by cosine similarity, using greedy search on an NN-descent graph.

Identical vectors are deduplicated into one node, so duplicates do not grow the graph. See
``descent`` for graph construction and ``graph_search`` for traversal.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from material_ledger.llm import vector_kernels as kernels
from material_ledger.llm.descent import Descent, run_nn_descent, neighbourhoods
from material_ledger.llm.graph_search import ROUNDING_TOLERANCE, SHORTCUTS, BeamSearch
from material_ledger.llm.neighbour_lists import node_at
from material_ledger.operators.ordering import (
    RangePartitionedRows,
    group_total,
    row_number,
    running_total,
)
from material_ledger.sources.files import Folder
from material_ledger.sources.scratch import materialize

_MANIFEST = "graph.json"
_STORED_TABLES = ("rows", "points", "links")
# There are many stages, so size them by node count rather than the corpus-scale partition count.
_NODES_PER_TASK = 20_000


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index of ``rows``, their distinct vectors (``points``) and the edges (``links``)."""

    rows: DataFrame
    points: DataFrame
    links: DataFrame
    seed: int

    @classmethod
    def build(
        cls, embeddings: DataFrame, config: Descent = Descent()
    ) -> NeighbourGraph:
        """Build the index from the valid ``vec_id, embedding`` rows.

        Rows are dropped if the id is null, or if the vector is null, empty, all zeros, or has null
        or non-finite components. Only vectors of the same dimension are compared. Rows are
        deduplicated, other columns are ignored, and empty input yields an empty graph.
        """
        rows = _prepare_embeddings(embeddings)
        points = index_distinct_vectors(rows, config.seed)
        num_tasks = _choose_task_count(points)
        *_, last_iteration = run_nn_descent(points, config, num_tasks)
        adjacency = points.join(
            neighbourhoods(last_iteration.edges, config), "node", "left"
        )
        links_expr = (
            f"concat(nvl(concat(fresh, settled), array()), {SHORTCUTS}) AS links"
        )
        links = materialize(
            adjacency.selectExpr("node", links_expr).coalesce(num_tasks)
        )
        return cls(rows, points, links, config.seed)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighbourGraph:
        """Load a saved graph from a directory."""
        manifest = json.loads(Folder(spark, path).read_text(_MANIFEST))
        return cls(
            *(spark.read.parquet(f"{path}/{name}") for name in _STORED_TABLES),
            **manifest,
        )

    def save(self, target: str) -> None:
        """Write the graph to a new directory. A partially written graph cannot be loaded."""
        for name in _STORED_TABLES:
            getattr(self, name).write.parquet(f"{target}/{name}")
        manifest = json.dumps({"seed": self.seed})
        Folder(self.rows.sparkSession, target).publish_text(_MANIFEST, manifest)

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        beam: int = 64,
        min_recall: float = 0.93,
        max_beam: int = 8192,
    ) -> DataFrame:
        """Return the top ``k`` matches per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Queries are ``vec_id, embedding`` rows, validated as in ``build``, and never match their
        own id. The score is the exact cosine similarity, with ties broken by the smaller id.

        Larger and noisier datasets need a wider ``beam``. It is doubled until a query sample
        reaches ``min_recall`` against brute force; beyond ``max_beam``, ``RecallError`` is raised.
        """
        valid_queries = _prepare_embeddings(queries)
        query_nodes = self._placed(valid_queries)
        num_tasks = max(
            _choose_task_count(self.points), _choose_task_count(query_nodes)
        )
        with BeamSearch.over(self.points, self.links, num_tasks) as searcher:
            beams = searcher.beams(
                query_nodes, k, max(beam, k + 1), max_beam, min_recall
            )

        threshold = f"nvl(get(similarities, {k}) - {ROUNDING_TOLERANCE}, {kernels.NO_SIMILARITY_THRESHOLD})"
        candidates = beams.join(query_nodes.select("node", "key"), "node").selectExpr(
            "key AS query_key",
            f"explode(filter(nearest, (entry, at) -> similarities[at] >= {threshold})) AS node",
        )
        # Among rows with the same vector, only the smallest ids can reach the top k.
        id_rank = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
        eligible_rows = self.rows.withColumn("turn", id_rank).where(
            F.col("turn") <= k + 1
        )
        matches = materialize(
            eligible_rows.join(self.points.select("key", "node"), "key")
            .coalesce(num_tasks)
            .join(candidates.coalesce(num_tasks), "node")
            .select("query_key", "vec_id", "vector")
            .coalesce(num_tasks)
        )
        query_vectors = valid_queries.selectExpr(
            "key AS query_key", "vec_id AS query_id", "vector AS query"
        )
        return _rank_top_k(
            query_vectors.join(matches, "query_key").coalesce(num_tasks), k
        )

    def _placed(self, queries: DataFrame) -> DataFrame:
        """Assign each distinct query its own ``node`` id and a graph entry position, ``place``."""
        query_cells = _assign_cells(queries, self.seed).withColumn("is_query", F.lit(1))
        points = self.points.select("length", "cell", "key", F.lit(0).alias("is_query"))
        combined = query_cells.unionByName(points, allowMissingColumns=True)
        ordered = RangePartitionedRows.of(
            combined, ["cell", "key", "is_query"], ["length"]
        ).measure(
            number=running_total("is_query"),
            passed=running_total(1 - F.col("is_query")),
            nodes=group_total(1 - F.col("is_query")),
        )
        query_rows = ordered.rows().where("is_query = 1 AND nodes > 0")
        node_expr = (
            f"shiftleft(bigint(length), {kernels.POSITION_BITS}) + number AS node"
        )
        columns = node_expr, "key", "vector", "length", "nodes", "passed - 1 AS place"
        return materialize(
            query_rows.selectExpr(*columns).coalesce(_choose_task_count(self.points))
        )


def index_distinct_vectors(df: DataFrame, seed: int) -> DataFrame:
    """Assign each distinct vector a ``node`` id and a position (``place``) within its dimension."""
    ordered = RangePartitionedRows.of(
        _assign_cells(df, seed), ["cell", "key"], ["length"]
    ).measure(number=row_number(), nodes=group_total(F.lit(1)))
    points = ordered.rows().withColumn("place", F.col("number") - 1).drop("number")
    return materialize(
        points.withColumn("node", F.expr(node_at("place"))).coalesce(
            _choose_task_count(df)
        )
    )


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    return materialize(
        embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))
        .where("vec_id IS NOT NULL AND exists(vector, x -> x != 0)")
        .where("forall(vector, x -> abs(x) < double('inf'))")
        .distinct()
        .withColumn("key", F.xxhash64("vector"))
        .coalesce(_choose_task_count(embeddings))
    )


def _assign_cells(df: DataFrame, seed: int) -> DataFrame:
    distinct = df.select("key", "vector", F.size("vector").alias("length")).distinct()
    schema = distinct.withColumn("cell", F.lit(None).cast("long")).schema
    with_cells = distinct.coalesce(_choose_task_count(df)).mapInArrow(
        partial(kernels.with_cells, seed), schema
    )
    return materialize(with_cells)


def _choose_task_count(df: DataFrame) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism, df.count() // _NODES_PER_TASK
    )


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    def dot(left: str, right: str) -> Column:
        products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    norm_product = F.sqrt(dot("query", "query")) * F.sqrt(dot("vector", "vector"))
    cosine = F.try_divide(dot("query", "vector"), norm_product)
    matches = pairs.where("vec_id != query_id").select(
        "query_id", "vec_id", cosine.alias("score")
    )
    by_pair = matches.repartition("query_id").groupBy("query_id", "vec_id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    scored = by_pair.agg(F.max("score").alias("score"))
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        f"rank <= {k}"
    )
