"""Incrementally maintain a table of monthly quantities from new loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.operators import loads, volumes
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.scratch import scratch_path
from material_ledger.sources.store import StoredTable
from material_ledger.sources.tables import Source, open_tables

CATCH_UP_RUNS = 3


def incremental_monthly_quantities(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Update the monthly table incrementally, in batches covering equal load-time intervals.

    Only loads after the watermark are read, so a load must be complete before it becomes visible
    to a run. Returns the stored table.
    """
    facts = open_tables(spark, source)["article_day"]
    table = get_monthly_table(spark, target or scratch_path(spark, "monthly"))
    pending_facts = loads.loaded_between(facts, _get_watermark(table), None)
    for until in sorted(
        set(loads.get_load_interval_ends(pending_facts, CATCH_UP_RUNS))
    ) or [None]:
        apply_new_loads(facts, table, until)
    return table.read()


def get_monthly_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the month-partitioned table of row counts and quantities per article and country."""
    keys = ["article_id", "country_code", "month_start"]
    return StoredTable(
        spark, target, keys, partition_by=["month_start"], rebalance=True
    )


def apply_new_loads(
    facts: DataFrame, table: StoredTable, until: datetime | None = None
) -> None:
    """Merge loads after the watermark, up to and including ``until``.

    The watermark is committed atomically with the data, so an interrupted or repeated run never
    double-counts rows. A load must be complete before it is applied.
    """
    watermark = _get_watermark(table)
    pending_facts = loads.loaded_between(facts, watermark, until)
    month = volumes.month_start().cast("string")
    new_watermark, affected_months = pending_facts.agg(
        F.max(loads.load_time()), F.collect_set(month)
    ).first()
    if affected_months:
        table.add_to(
            _aggregate_monthly(loads.loaded_between(facts, watermark, new_watermark)),
            progress=new_watermark.isoformat(),
            within=F.col("month_start").cast("string").isin(affected_months),
        )
    elif not table.exists():
        table.replace(_aggregate_monthly(pending_facts))


def _get_watermark(table: StoredTable) -> datetime | None:
    progress = table.progress()
    return datetime.fromisoformat(progress) if progress else None


def _aggregate_monthly(facts: DataFrame) -> DataFrame:
    return (
        facts.where("date_date IS NOT NULL")
        .groupBy("article_id", "country_code", volumes.month_start())
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in volumes.MEASURES
            ),
        )
    )
