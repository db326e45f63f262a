"""Check the reporting period's facts for completeness, which row-level checks cannot verify."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from material_ledger.functions.weights import QUANTITY
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.tables import Source

# A day is compared with the same weekday up to this many weeks earlier and later.
COMPARISON_WEEKS = 4

_DAILY_KEYS = ["date_date", "country_code"]


def period_completeness(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows per country for each day of the period to find missing, partial or double loads.

    ``repeated_rows`` counts duplicates of an earlier row, ignoring load time. ``usual_rows`` is
    the median row count of the comparison days within the period, including days with no rows.
    """
    facts = Ledger(spark, source, settings).facts.drop("loaded_at")
    daily_counts = (
        facts.groupBy(*facts.columns)
        .count()
        .groupBy(_DAILY_KEYS)
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(count - 1) AS repeated_rows"),
            F.expr(f"sum(count * {QUANTITY}) AS {QUANTITY}"),
        )
    )
    date_spine = spark.range(
        (settings.period_end - settings.period_start).days + 1
    ).select(
        F.date_add(F.lit(settings.period_start), F.col("id").cast("int")).alias(
            "date_date"
        ),
        F.explode(F.lit(list(settings.countries))).alias("country_code"),
    )
    daily_stats = date_spine.join(daily_counts, _DAILY_KEYS, "left").fillna(0)

    window = Window.partitionBy("country_code", F.weekday("date_date")).orderBy(
        "date_date"
    )
    offsets = (
        offset for offset in range(-COMPARISON_WEEKS, COMPARISON_WEEKS + 1) if offset
    )
    comparison_counts = F.array(
        *(F.lag("row_count", offset).over(window) for offset in offsets)
    )
    median = "(get(others, int((size(others) - 1) / 2)) + get(others, int(size(others) / 2))) / 2"
    return (
        daily_stats.withColumn(
            "others", F.sort_array(F.array_compact(comparison_counts))
        )
        .selectExpr(*daily_stats.columns, f"{median} AS usual_rows")
        .withColumn("volume_ratio", F.try_divide("row_count", "usual_rows"))
    )
