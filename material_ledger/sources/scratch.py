"""Intermediate results, persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from material_ledger.sources.broadcast import broadcast_if, has_small_files
from material_ledger.sources.files import Folder, OwnedFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folders: WeakKeyDictionary[SparkSession, dict[str, str]] = (
    WeakKeyDictionary()
)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path under ``spark.checkpoint.dir``, whose content lasts as long as the application."""
    return f"{_application_folder(spark)}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, optionally in a different session.

    This truncates the lineage like ``checkpoint()``. It also replaces Spark's size estimate with
    the actual size, which Spark then uses to choose between broadcast and shuffle joins.
    """
    spark = spark or rows.sparkSession
    return _round_trip_parquet(spark, rows, scratch_path(spark, "step"))


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the lookup side of a skewed join, and broadcast it if it is small enough."""
    materialized_df, is_small = materialize_and_check_size(rows)
    return broadcast_if(is_small, materialized_df)


def materialize_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it is small enough to broadcast."""
    spark = rows.sparkSession
    path = scratch_path(spark, "lookup")
    return _round_trip_parquet(spark, rows, path), has_small_files(spark, path)


class IterationState:
    """Materialized state of an iterative job, with at most two iterations on disk at a time."""

    def __init__(self) -> None:
        self._latest: OwnedFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state, and delete the previous one once the write has completed."""
        spark = rows.sparkSession
        folder = OwnedFolder(spark, _application_folder(spark), "state")
        materialized_df = _round_trip_parquet(spark, rows, folder.path)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return materialized_df


def _round_trip_parquet(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _application_folder(spark: SparkSession) -> str:
    checkpoint_dir = _checkpoint_folder(spark)
    app_dirs = _application_folders.setdefault(spark, {})
    if checkpoint_dir not in app_dirs:
        app_dirs[checkpoint_dir] = Folder(spark, checkpoint_dir).make_temporary_child(
            "material-ledger"
        )
    return app_dirs[checkpoint_dir]


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
    )
