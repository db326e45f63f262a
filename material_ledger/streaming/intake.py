"""Streaming ingestion of daily facts: partition valid rows by month and quarantine the rest."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.functions.weights import QUANTITY
from material_ledger.operators import validation, volumes
from material_ledger.parallel import run_concurrently
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.tables import Source
from material_ledger.streaming.feeds import init_or_validate_target, read_table_stream

LATE_AFTER_DAYS = 7


def stream_route_daily_facts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Ingest each fact exactly once, and return the stored row counts per route and load month.

    Valid rows go to ``<target>/facts``, partitioned by event month and marked ``on_time`` or
    ``late``. Invalid rows go to ``<target>/quarantine`` with their ``broken_rules``. Both are
    Spark file sinks, whose metadata log makes batch replays idempotent. Ingestion requires no
    shuffle, and ``settings`` is ignored.
    """
    target = init_or_validate_target(spark, target, "intake-stream", DEFAULTS)
    routed_df = route_facts(read_table_stream(spark, source, "article_day", target))
    valid_df = routed_df.where("route != 'rejected'").drop("broken_rules")
    sinks = {
        "facts": (valid_df.select("*", volumes.month_start()), ["month_start"]),
        "quarantine": (routed_df.where("route = 'rejected'"), None),
    }

    def write_to_sink(name: str) -> DataFrame:
        df, partition_columns = sinks[name]
        df.writeStream.trigger(availableNow=True).start(
            f"{target}/{name}",
            format="parquet",
            partitionBy=partition_columns,
            checkpointLocation=f"{target}/checkpoint/{name}",
        ).awaitTermination()
        sink_df = spark.read.schema(df.schema).parquet(f"{target}/{name}")
        return sink_df.select("route", "loaded_at", QUANTITY)

    accepted, rejected = run_concurrently(
        spark, *(partial(write_to_sink, name) for name in sinks)
    )
    return (
        accepted.unionByName(rejected)
        .groupBy(
            "route", F.expr("trunc(CAST(loaded_at AS date), 'month') AS load_month")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(QUANTITY)).alias(QUANTITY),
        )
    )


def route_facts(facts: DataFrame) -> DataFrame:
    """Add each fact's ``broken_rules`` and its ``route``: rejected, late or on time."""
    route = (
        F.when(validation.violates_any_rule(validation.FACT_RULES), "rejected")
        .when(
            F.datediff(F.col("loaded_at").cast("date"), "date_date") > LATE_AFTER_DAYS,
            "late",
        )
        .otherwise("on_time")
    )
    return facts.select(
        "*", validation.broken_rules(validation.FACT_RULES), route.alias("route")
    )
