"""Selection of declaration lines for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from material_ledger.functions.weights import to_kilograms
from material_ledger.operators import ordering
from material_ledger.operators.declarations import LINE_KEY
from material_ledger.operators.ordering import RangePartitionedRows
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.scratch import materialize
from material_ledger.sources.tables import Source


def top_articles_per_material(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, top_n: int = 10
) -> DataFrame:
    """Return the top N lines by weight per country and material, with their cumulative share."""
    group_keys = ["country_code", "material"]
    lines = _get_positive_lines(
        Ledger(spark, source, settings), "preferred_supplier_name"
    )
    window = Window.partitionBy(*group_keys).orderBy(F.desc("line_cg"), "article_id")
    # Spark pushes the rank limit down, so each task keeps its top N per group before the shuffle.
    top_lines = lines.withColumn("place", F.row_number().over(window)).where(
        f"place <= {top_n}"
    )
    totals = lines.groupBy(*group_keys).agg(F.sum("line_cg").alias("group_cg"))
    return (
        top_lines.withColumn("covered_cg", F.sum("line_cg").over(window))
        .join(totals, group_keys)
        .select(
            *group_keys,
            "place",
            "article_id",
            "preferred_supplier_name",
            to_kilograms("line_cg").alias("total_weight"),
            F.expr("covered_cg / group_cg AS cumulative_share"),
        )
    )


def audit_sample_by_weight(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    points: int = 200,
) -> DataFrame:
    """Draw a deterministic systematic sample of matched lines, in proportion to their weight.

    Positive lines are sorted by key and their cumulative weight is split into equal intervals.
    Each midpoint is a sample point, so a line weighing at least one interval is always selected.
    """
    lines = _get_positive_lines(Ledger(spark, source, settings))
    cumulative_lines = RangePartitionedRows.of(lines, order=LINE_KEY).measure(
        end_cg=ordering.running_total("line_cg"),
        total_cg=ordering.group_total("line_cg"),
    )

    def count_points_up_to(position_cg: str) -> str:
        # Use the lines' rounding unit, hundredths of a kilogram, to keep the product exact.
        return f"floor({points} * (({position_cg}) / 1000) / (total_cg / 1000) + 0.5)"

    return (
        cumulative_lines.rows()
        .selectExpr(
            "*",
            f"{count_points_up_to('end_cg - line_cg')} AS points_before",
            f"{count_points_up_to('end_cg')} AS last_point",
        )
        .where("last_point > points_before")
        .select(
            *LINE_KEY,
            to_kilograms("line_cg").alias("total_weight"),
            to_kilograms("end_cg").alias("cumulative_weight"),
            F.expr("CAST(points_before + 1 AS int) AS first_point"),
            F.expr("CAST(last_point - points_before AS int) AS hits"),
        )
    )


def _get_positive_lines(ledger: Ledger, *columns: str) -> DataFrame:
    """Return matched lines above 0 kg, materialized because both reports scan them twice."""
    return materialize(
        ledger.matched_lines.where("line_cg > 0").select(*LINE_KEY, "line_cg", *columns)
    )
