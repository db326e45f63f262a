"""Helpers for reading input tables as streams and processing all available data.

A streaming job stores its tables and checkpoints in a ``target`` directory, which is tied to one
source and one set of settings. Each run processes the rows added since the previous run and then
terminates; schedule it to match your freshness requirements. An interrupted run resumes from its
last micro-batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from material_ledger.operators import loads
from material_ledger.operators.lookup import Lookup
from material_ledger.settings import Settings
from material_ledger.sources.files import Folder
from material_ledger.sources.schemas import conform_to_schema
from material_ledger.sources.scratch import materialize, scratch_path
from material_ledger.sources.tables import Source, open_tables

# Target number of micro-batches for a table's backlog; more are used if the file limit is reached.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# Keeps staged files small enough to parallelize a micro-batch across many tasks.
_STAGED_ROWS_PER_FILE = 500_000
_STREAM_METADATA_FILE = "stream.json"


class TargetMismatchError(ValueError):
    """The target's existing state is incompatible with this job, its settings or its source."""


def init_or_validate_target(
    spark: SparkSession, target: str | None, job: str, settings: Settings
) -> str:
    """Return the job's state directory. The first run saves its settings; later runs must match."""
    folder = Folder(spark, target or scratch_path(spark, job))
    expected = {"job": job, **json.loads(settings.to_json())}
    if _STREAM_METADATA_FILE not in folder.names():
        folder.publish_text(_STREAM_METADATA_FILE, json.dumps(expected))
    saved = json.loads(folder.read_text(_STREAM_METADATA_FILE))
    if mismatched := [key for key in expected if expected[key] != saved.get(key)]:
        raise TargetMismatchError(
            f"{folder.path} was started with another {', '.join(mismatched)}"
        )
    return folder.path


def read_table_stream(
    spark: SparkSession, source: Source, name: str, target: str
) -> DataFrame:
    """Read a table as a stream using its stored schema, and conform it to the declared schema.

    Catalog tables and Parquet directories are streamed directly. A single file, a view or a
    DataFrame doesn't grow by appending files, so its new rows are first staged under ``target``.
    """
    tables = open_tables(spark, source)
    df = conform_to_schema(tables[name], name, complete=True)
    path = tables.paths.get(name)
    catalog_name = tables.catalog_names.get(name)
    if catalog_name and spark.catalog.getTable(catalog_name).tableType in (
        "MANAGED",
        "EXTERNAL",
    ):
        return conform_to_schema(_create_stream_reader(df).table(catalog_name), name)
    if path and Folder(spark, path).exists():
        static_df = spark.read.parquet(path)
    else:
        path = f"{target}/landed_{name}"
        _stage_new_rows(df, Folder(spark, path))
        static_df = spark.read.schema(df.schema).parquet(path)
    return conform_to_schema(
        _create_stream_reader(static_df).schema(static_df.schema).parquet(path), name
    )


def for_each_batch(
    stream: DataFrame, target: str, batch_fn: Callable[[DataFrame, int], None]
) -> None:
    """Call ``batch_fn`` with each micro-batch and its ID. A restart may replay the last batch."""
    (
        stream.writeStream.outputMode("update")
        .foreachBatch(batch_fn)
        .trigger(availableNow=True)
        .start(checkpointLocation=f"{target}/checkpoint")
        .awaitTermination()
    )


def for_each_update(
    agg_df: DataFrame, target: str, batch_fn: Callable[[DataFrame, int], None]
) -> None:
    """Call ``batch_fn`` with the aggregate rows updated by each micro-batch, and the batch ID.

    The rows hold cumulative totals, so upserting them is idempotent. There is no watermark: late
    data is never dropped, and the state has one entry per key.
    """
    # State is committed only if the whole batch is evaluated, and a join could short-circuit that.
    # Materializing the batch also lets ``batch_fn`` run in the main session, where AQE is enabled.
    materialize_batch = partial(materialize, spark=agg_df.sparkSession)
    for_each_batch(
        agg_df, target, lambda df, batch_id: batch_fn(materialize_batch(df), batch_id)
    )


def _create_stream_reader(df: DataFrame) -> DataStreamReader:
    max_files = min(
        max(1, round(len(df.inputFiles()) / BACKLOG_BATCHES)), MAX_FILES_PER_BATCH
    )
    return df.sparkSession.readStream.option("maxFilesPerTrigger", max_files)


def _stage_new_rows(df: DataFrame, staging_dir: Folder) -> None:
    """Write the rows that haven't been staged yet to a new staging subdirectory."""
    partition_count = sum(name.startswith("landing=") for name in staging_dir.names())
    if partition_count:
        staged_df = df.sparkSession.read.schema(df.schema).parquet(staging_dir.path)
        df = _find_new_rows(df, staged_df.select(df.columns))
    interval_ends = loads.get_load_interval_ends(df, BACKLOG_BATCHES)
    # Stage an empty table once too, so that the job gets a batch in which to create its tables.
    if interval_ends or not partition_count:
        intervals = pairwise([None, *interval_ends[:-1], None])
        # Each branch of a union runs in its own tasks, so each interval gets its own files.
        writer = reduce(
            DataFrame.union, (loads.loaded_between(df, *bounds) for bounds in intervals)
        ).write
        writer = writer.option("maxRecordsPerFile", _STAGED_ROWS_PER_FILE)
        staging_dir.publish(f"landing={partition_count}", writer.parquet)


def _find_new_rows(df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return unstaged rows, including those of a load that was incomplete when first staged.

    Only loads whose row count or checksum has changed are compared row by row. A source may purge
    entire loads, but the stream can't retract individual rows that it has already processed.
    """
    row_json = F.to_json(F.struct(*df.columns))

    def summarize_loads(table: DataFrame) -> DataFrame:
        checksum = F.sum(F.xxhash64(row_json).cast("decimal(20)"))
        return table.groupBy("loaded_at").agg(F.count("*"), checksum)

    changed_loads = Lookup.of(
        summarize_loads(df).subtract(summarize_loads(staged_df)).select("loaded_at"),
        "loaded_at",
    )
    current, previous = (
        changed_loads.onto(side, row_json, "semi").select(df.columns)
        for side in (df, staged_df)
    )
    if missing_row := previous.exceptAll(current).first():
        raise TargetMismatchError(
            f"rows loaded at {missing_row.loaded_at} were altered after they counted"
        )
    return materialize(current.exceptAll(previous))
