"""Tests for peak task memory, as recorded in the Spark event log."""

from __future__ import annotations

import json
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pyarrow.parquet as pq

from material_ledger.jobs import validation
from material_ledger.session import build_session
from tests.builders import arrow_table, article, fact, write_tables


def validation_task_metrics(source: str, folder: Path) -> list[dict]:
    """Run source validation and return its task metrics.

    Needs a separate Spark application because event logging can't be enabled after startup.
    """
    event_log_dir = folder / "events"
    event_log_dir.mkdir()
    spark_conf = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(event_log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.ui.enabled": "false",
    }
    with build_session("local[2]", spark_conf) as spark:
        validation.validate_sources(spark, source)
    (log_file,) = event_log_dir.glob("local-*")
    events = map(json.loads, log_file.read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def test_validation_writes_rows_without_buffering(tmp_path):
    row_count = 400_000
    source = write_tables(tmp_path / "source", articles=[article(1)])
    facts = arrow_table("article_day", [fact(1, 5), fact(2, None)]).take(
        [0, 1] * (row_count // 2)
    )
    pq.write_table(facts, f"{source}/article_day.parquet")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        tasks = pool.submit(validation_task_metrics, source, tmp_path).result()

    (writer,) = (
        task for task in tasks if task["Output Metrics"]["Records Written"] == row_count
    )
    # Buffering the article IDs alone would take eight bytes per row.
    assert writer["Peak Execution Memory"] < 8 * row_count
