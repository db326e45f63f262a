"""Approximate distinct article counts over any months, using HLL sketches per material and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.functions.weights import QUANTITY
from material_ledger.operators import volumes
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.scratch import scratch_path
from material_ledger.sources.store import StoredTable
from material_ledger.sources.tables import Source

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def approx_articles_per_material(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Estimate the distinct count of despatched articles per material by month, quarter and year.

    Monthly sketches are written to ``target``, and all estimates are computed from them alone.
    """
    table = StoredTable(spark, target or scratch_path(spark, "article-sketches"))
    table.replace(build_monthly_sketches(Ledger(spark, source, settings)))
    return estimate_articles(table.read())


def build_monthly_sketches(ledger: Ledger) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of despatched articles per material and month."""
    despatches = ledger.facts.where(f"{QUANTITY} > 0")
    article_months = despatches.select("article_id", volumes.month_start()).distinct()
    materials = ledger.compositions.selectExpr(
        "article_id", "explode(array_distinct(components.material)) AS material"
    )
    return (
        materials.join(article_months, "article_id")
        .groupBy("material", "month_start")
        .agg(
            F.hll_sketch_agg(F.xxhash64("article_id"), SKETCH_PRECISION).alias("sketch")
        )
    )


def estimate_articles(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into estimates per calendar month, quarter and year."""
    return (
        sketches.selectExpr(
            "*", "explode(array('month', 'quarter', 'year')) AS period_kind"
        )
        .groupBy(
            "material",
            "period_kind",
            F.expr("trunc(month_start, period_kind) period_start"),
        )
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_articles"))
    )
