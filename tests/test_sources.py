"""Tests for input table loading, the shared scratch directory and stored tables."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from material_ledger import Tables
from material_ledger.sources.files import Folder
from material_ledger.sources.schemas import SchemaError
from material_ledger.sources.scratch import IterationState, materialize, scratch_path
from material_ledger.sources.store import MAX_PENDING_MERGES, StoredTable
from tests.compare import assert_rows


def df_from_values(spark, values: str, columns: str = "key, amount"):
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({columns})")


def test_catalog_tables_are_cast_to_declared_schema(spark):
    spark.sql("""
        SELECT 1 AS ARTICLE_ID, 'NL' AS country_code, TIMESTAMP '2025-12-31 23:00' AS date_date,
               2S AS actualised_sales_qty, 3 AS net_despatch_qty, now() AS loaded_at, 0 AS extra
        """).createOrReplaceTempView("daily_sales")
    facts_df = Tables.from_catalog(spark, {"article_day": "daily_sales"})["article_day"]
    assert facts_df.first()[:5] == (1, "NL", date(2025, 12, 31), 2, 3)
    assert "extra" not in facts_df.columns


def test_all_schema_errors_are_reported(spark):
    tables = Tables.from_frames(material_aliases=df_from_values(spark, "(1)", "alias"))
    with pytest.raises(
        SchemaError, match="alias is int, expected string.*material is missing"
    ):
        tables.require("material_aliases")
    with pytest.raises(SchemaError, match="articles was not given"):
        tables.require("articles")


def test_materialize_writes_to_checkpoint_dir(spark):
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(base_dir.removeprefix("file:") in uri for uri in files)


def test_iteration_deletes_previous_state_only_after_next_is_written(spark):
    def input_files_exist(df):
        return all(
            Path(uri.removeprefix("file://")).exists() for uri in df.inputFiles()
        )

    iteration = IterationState()
    initial_df = materialize(spark.range(3))
    first_df = iteration.advance(initial_df)
    with pytest.raises(PySparkException):
        iteration.advance(first_df.where("id < 2 OR raise_error('stop')"))
    second_df = iteration.advance(first_df.selectExpr("id + 1 AS id"))
    assert_rows(second_df, [(1,), (2,), (3,)])
    assert list(map(input_files_exist, [initial_df, first_df, second_df])) == [
        True,
        False,
        True,
    ]


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session, "step")


def test_merge_upserts_deletes_and_matches_null_keys(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), keys=["key"])
    table.replace(
        df_from_values(spark, "(1, 10), (1, 11), (2, 20), (3, 30), (3, 31), (NULL, 0)")
    )
    changes = (
        "(1, 12, false), (2, 0, true), (4, 40, false), (5, 50, false), (NULL, 1, false)"
    )
    table.merge(df_from_values(spark, changes, "key, amount, gone"), delete_when="gone")
    table.merge(
        df_from_values(spark, "(4, 41, false), (5, 0, true)", "key, amount, gone"),
        "gone",
    )
    assert_rows(table.read(), [(1, 12), (3, 30), (3, 31), (4, 41), (None, 1)])


def test_merges_are_compacted_into_snapshot_when_pending_limit_is_exceeded(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), keys=["key"])
    last_step = MAX_PENDING_MERGES + 1
    for step in range(last_step + 1):
        table.merge(df_from_values(spark, f"(-1, {step}), ({step}, 0)"), progress=step)
    assert (len(table.current_folders()), table.progress()) == (1, last_step)
    assert_rows(
        table.read(), [(-1, last_step), *((step, 0) for step in range(last_step + 1))]
    )


def test_failed_write_leaves_table_and_unrelated_files_unchanged(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2), progress="first")
    (first_folder,) = table.current_folders()

    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).where("id < 8 OR raise_error('stop')"), progress="second"
        )
    assert (table.read().count(), table.progress()) == (2, "first")

    table.replace(spark.range(5))
    assert table.read().count() == 5
    assert unrelated_file.exists() and Path(first_folder).exists()


def test_partitioned_write_uses_session_config_without_side_effects(
    spark, tmp_path, configure
):
    configure("spark.sql.parquet.compression.codec", "gzip")
    original_conf = spark.conf.getAll
    df = df_from_values(spark, "(1, 10), (2, 20)").cache()
    table = StoredTable(spark, str(tmp_path), partition_by=["key"])
    table.replace(df)
    with pytest.raises(PySparkException):
        table.replace(df.where("key < 2 OR raise_error('stop')"))

    assert {file.parent.name for file in tmp_path.rglob("*.gz.parquet")} == {
        "key=1",
        "key=2",
    }
    assert spark.conf.getAll == original_conf
    assert spark.sql("SHOW VIEWS IN global_temp").where("namespace != ''").isEmpty()
    assert df.storageLevel.useMemory
    df.unpersist()


def test_task_can_write_more_partitions_than_max_open_writers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by=["key"])
    table.replace(
        spark.range(0, 200, 1, 1).selectExpr("nullif(id % 40, 0) AS key", "id")
    )
    assert_rows(table.read(), [(i % 40 or None, i) for i in range(200)])


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("commit", "één")
    with pytest.raises(FileExistsError):
        folder.publish_text("commit", "twee")
    assert folder.read_text("commit") == "één"
