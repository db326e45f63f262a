"""SparkSession helpers and the recommended configuration for this library."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Performance tuning only; none of these settings affect results.
RECOMMENDED_SETTINGS = {
    # Label parsing is much more expensive per byte than most workloads, so small inputs benefit
    # from more parallelism than Spark's defaults provide.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.openCostInBytes": "1m",
    # Reports share most of their stages, so let them reuse compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("material-ledger")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(extra_conf or {})}
    ).getOrCreate()


@contextmanager
def with_default_settings(
    rows: DataFrame, defaults: Mapping[str, str]
) -> Iterator[DataFrame]:
    """Yield ``rows`` in a cloned session that applies ``defaults`` to any unset config keys.

    The original session is not modified, because a query on another thread can fail if the
    configuration changes between planning and execution.
    """
    spark = rows.sparkSession
    cloned_session = spark.newSession()
    for key, value in {
        **defaults,
        **spark.conf.getAll,
    }.items() - cloned_session.conf.getAll.items():
        # Spark rejects application-level configs, which already apply to every session.
        with suppress(AnalysisException):
            cloned_session.conf.set(key, value)
    database = spark.conf.get("spark.sql.globalTempDatabase")
    view = f"rows_{uuid4().hex}"
    rows.createGlobalTempView(view)
    try:
        yield cloned_session.table(f"{database}.{view}")
    finally:
        spark.sql(f"DROP VIEW {database}.{view}")
