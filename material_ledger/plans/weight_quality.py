"""Data quality reports for unit weights: outliers, imputation and per-category distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.functions.weights import (
    GRAMS,
    QUANTITY,
    to_centigrams,
    has_plausible_weight,
    to_kilograms,
    is_weight_missing,
)
from material_ledger.operators import ordering, trimming
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.tables import Source

MIN_ARTICLES_FOR_MEDIAN = 5
OUTLIER_FACTOR = 10
TRIM_DEVIATIONS = 3
PERCENTILES = (5, 25, 50, 75, 95, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Imputation fallback levels, from most to least specific, each with its grouping expression.
_IMPUTATION_LEVELS = {
    "mcc_3": "mcc_3_name",
    "mcc_2": "mcc_2_name",
    "mcc_1": "mcc_1_name",
    "all": "''",
}


def weight_outliers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find articles at least ten times heavier or lighter than their category median.

    Such outliers can indicate a weight entered in the wrong unit.
    """
    articles = _get_articles_with_weight(Ledger(spark, source, settings)).dropna(
        subset="mcc_3_name"
    )
    medians = ordering.exact_medians(articles, ["mcc_3_name"], GRAMS).where(
        f"row_count >= {MIN_ARTICLES_FOR_MEDIAN}"
    )
    return (
        articles.join(medians, "mcc_3_name")
        .where(
            f"{GRAMS} >= {OUTLIER_FACTOR} * median OR {GRAMS} <= median / {OUTLIER_FACTOR}"
        )
        .selectExpr(
            "article_id",
            "mcc_3_name",
            GRAMS,
            "median AS median_grams",
            f"{GRAMS} / median AS ratio",
            f"if({GRAMS} > median, 'high', 'low') AS direction",
        )
    )


def impute_missing_weights(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute missing unit weights and estimate the unreported kilograms per article.

    Uses the median plausible weight of the most specific category with enough observations.
    """
    ledger = Ledger(spark, source, settings)
    stack_args = ", ".join(
        f"{distance}, '{basis}', {group_expr}"
        for distance, (basis, group_expr) in enumerate(_IMPUTATION_LEVELS.items())
    )
    article_levels = ledger.articles.selectExpr(
        "article_id",
        GRAMS,
        f"stack({len(_IMPUTATION_LEVELS)}, {stack_args}) AS (distance, basis, name)",
    ).where("name IS NOT NULL")
    plausible_weights = article_levels.where(
        has_plausible_weight(settings.weight_cap_grams)
    )
    medians = ordering.exact_medians(plausible_weights, ["basis", "name"], GRAMS)
    imputed = (
        article_levels.where(is_weight_missing())
        .join(medians, ["basis", "name"], "left")
        .where(f"row_count >= {MIN_ARTICLES_FOR_MEDIAN} OR basis = 'all'")
        .groupBy("article_id")
        .agg(
            F.min_by("basis", "distance").alias("basis"),
            F.min_by("median", "distance").alias("imputed_grams"),
        )
    )
    imputed_kg = to_kilograms(to_centigrams(F.lit(100), grams="imputed_grams"))
    return (
        imputed.join(ledger.pooled_quantities, "article_id", "left")
        .fillna(0, [QUANTITY])
        .withColumn(
            "imputed_kg", F.when(F.col("imputed_grams").isNotNull(), imputed_kg)
        )
    )


def category_weight_limits(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a plausible weight range per category by trimming outliers until none remain."""
    articles = _get_articles_with_weight(Ledger(spark, source, settings)).dropna(
        subset="mcc_3_name"
    )
    return trimming.trim_outliers(
        articles, "mcc_3_name", GRAMS, TRIM_DEVIATIONS
    ).selectExpr(
        "mcc_3_name",
        "trims AS rounds",
        "kept_count",
        "removed_count",
        "low AS low_grams",
        "high AS high_grams",
        "geometric_mean AS typical_grams",
    )


def approx_weight_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate unit weight percentiles per category using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        _get_articles_with_weight(Ledger(spark, source, settings))
        .groupBy("mcc_3_name")
        .agg(
            F.count("*").alias("article_count"),
            F.percentile_approx(GRAMS, probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr("*", f"posexplode(array{PERCENTILES}) AS (index, percentile)")
        .selectExpr(
            "mcc_3_name",
            "percentile",
            "article_count",
            "quantiles[index] AS approx_grams",
        )
    )


def _get_articles_with_weight(ledger: Ledger) -> DataFrame:
    return ledger.articles.where(f"{GRAMS} > 0")
