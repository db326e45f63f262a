"""Streams interrupted at a commit resume without losing or duplicating rows."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from material_ledger import Settings, Tables
from material_ledger.operators import composition
from material_ledger.sources import broadcast
from material_ledger.sources.store import StoredTable
from material_ledger.streaming import current_labels, declaration, intake, monitoring
from material_ledger.streaming.feeds import (
    TargetMismatchError,
    for_each_batch,
    read_table_stream,
)
from tests.builders import (
    arrow_table,
    article,
    append_rows,
    edit,
    fact,
    label,
    write_tables,
)
from tests.compare import assert_rows
from tests.stops import stopped_at_commit


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    """Limit shuffle partitions, since each state partition writes files in every micro-batch."""
    configure("spark.sql.shuffle.partitions", "2")


@pytest.fixture
def source(tmp_path) -> Path:
    """Write two articles, plus an initial load of facts and edits in appendable directories."""
    source_dir = tmp_path / "source"
    append_rows(
        source_dir, "article_day", [fact(1, 1), fact(2, 7, loaded="2025-06-02")]
    )
    append_rows(source_dir, "property_changes", [edit(5, 2, "Leer", "2025-05-01")])
    write_tables(
        source_dir,
        articles=[article(1, 4), article(2)],
        article_properties=[label(1, "wol")],
    )
    return source_dir


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


def test_single_file_is_read_exactly_once_across_batches(spark, tmp_path, target):
    facts = [
        fact(1, day, loaded=f"2025-01-0{day}T00:00:00.000001") for day in range(1, 10)
    ]
    batches = []
    for source_rows in (facts[:6], facts[:6], facts):
        source = write_tables(tmp_path / "files", article_day=source_rows)
        stream = read_table_stream(spark, source, "article_day", target)
        for_each_batch(
            stream, target, lambda batch_df, _: batches.append(batch_df.collect())
        )
        assert len(batches) >= 3
        quantities = sorted(row.net_despatch_qty for batch in batches for row in batch)
        assert quantities == [row["net_despatch_qty"] for row in source_rows]


@pytest.mark.parametrize("committed", [False, True])
def test_declaration_rounds_full_period_totals_after_restart(
    spark, source, target, committed
):
    with stopped_at_commit(committed=committed):
        declaration.stream_matched_declaration(spark, source, target=target)
    offsetting_facts = [fact(1, 3, country="BE"), fact(1, -3, country="BE")]
    append_rows(source, "article_day", [fact(1, 1), *offsetting_facts])
    assert_rows(
        declaration.stream_matched_declaration(spark, source, target=target),
        [(1, "NL", "wol", 2, 0.01), (1, "BE", "wol", 0, 0.0)],
    )


@pytest.mark.parametrize("committed", [False, True])
def test_weekly_totals_are_idempotent_on_batch_replay(spark, source, target, committed):
    with stopped_at_commit(committed=committed):
        monitoring.stream_weekly_material_weight(spark, source, target=target)
    append_rows(
        source, "article_day", [fact(1, 1, "2025-05-26"), fact(1, -5), fact(1, None)]
    )
    assert_rows(
        monitoring.stream_weekly_material_weight(spark, source, target=target),
        [(date(2025, 5, 26), "NL", "wol", 0.008, 0.02)],
    )


def test_worklist_entry_accumulates_after_restart(spark, source, target):
    with stopped_at_commit(committed=True):
        monitoring.stream_unmatched_worklist(spark, source, target=target)
    append_rows(source, "article_day", [fact(2, 1, "2025-01-01")])
    assert_rows(
        monitoring.stream_unmatched_worklist(spark, source, target=target),
        [(2, "no_label", date(2025, 1, 1), date(2025, 6, 1), datetime(2025, 6, 2), 8)],
    )


def test_late_and_duplicate_edits_do_not_restore_or_overwrite_labels(
    spark, source, target
):
    append_rows(source, "property_changes", [edit(6, 3, None, "2025-05-01", "delete")])
    with stopped_at_commit(2):
        current_labels.stream_current_labels(spark, source, target=target)
    late_edits = [edit(7, 2, "zijde", "2025-01-01"), edit(8, 3, "zijde", "2025-01-01")]
    append_rows(
        source, "property_changes", [*late_edits, edit(5, 2, "Leer", "2025-05-01")]
    )
    assert_rows(
        current_labels.stream_current_labels(spark, source, target=target),
        [(2, 5, datetime(2025, 5, 1), "leer", "leer - 100", 2)],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, broadcast.MAX_BROADCAST_BYTES])
def test_each_distinct_label_is_parsed_once(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    original_parse = composition.parse_composition
    parsed_labels = []

    def parse_spy(df, *args, **kwargs):
        parsed_labels.extend(row.composition_label for row in df.collect())
        return original_parse(df, *args, **kwargs)

    monkeypatch.setattr(composition, "parse_composition", parse_spy)
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", broadcast_bytes)
    blend = "60% wol, 30% onbekende vezel, 10% leer"
    texts = {
        1: "Wol",
        2: "wol.",
        3: blend,
        4: blend,
        None: blend,
        5: None,
        6: "",
        7: "onbekend",
    }
    edits = [edit(i, *change, "2025-05-01") for i, change in enumerate(texts.items())]
    delete_edit = edit(9, 8, "leer", "2025-05-01", "delete")
    append_rows(tmp_path, "property_changes", [*edits, *edits, delete_edit])

    labels_df = current_labels.stream_current_labels(spark, write_tables(tmp_path))
    assert_rows(
        labels_df.select("article_id", "composition_label", "components", "edit_count"),
        [(article_id, "wol", "wol - 100", 1) for article_id in (1, 2)]
        + [(article_id, blend, "wol - 60; leer - 10", 1) for article_id in (3, 4, None)]
        + [(5, None, "", 1), (6, "", "", 1), (7, "onbekend", "", 1)],
    )
    assert Counter(parsed_labels) == Counter(["wol", blend, "", "onbekend"])


def test_parsed_labels_over_broadcast_limit_use_one_sort_merge_join(
    spark, source, monkeypatch, capsys, as_if_large
):
    original_merge = StoredTable.merge

    def explain_and_merge(table, df, **kwargs):
        df.explain()
        original_merge(table, df, **kwargs)

    monkeypatch.setattr(StoredTable, "merge", explain_and_merge)
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 0)
    labels_df = current_labels.stream_current_labels(spark, source)
    assert_rows(labels_df.select("article_id", "components"), [(2, "leer - 100")])
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 1 and plan.count("Exchange") == 2


@pytest.mark.parametrize("committed", [False, True])
def test_relabelling_retracts_previously_counted_weight(
    spark, source, target, committed
):
    def run_stream():
        return declaration.stream_totals_under_relabelling(spark, source, target=target)

    assert_rows(run_stream(), [("NL", "wol", 1, 0.0), ("NL", "leer", 1, 7.0)])
    edits = [
        edit(6, 2, "zijde", "2025-07-01"),
        edit(7, 1, None, "2025-07-01", "delete"),
    ]
    append_rows(source, "property_changes", edits)
    with stopped_at_commit(2, committed):
        run_stream()
    assert_rows(run_stream(), [("NL", "zijde", 1, 7.0)])


def test_intake_partitions_by_month_and_records_rejection_reasons(
    spark, source, target
):
    intake.stream_route_daily_facts(spark, source, target=target)
    append_rows(source, "article_day", [fact(1, 1), fact(None, 2, country="B")])
    assert_rows(
        intake.stream_route_daily_facts(spark, source, target=target),
        [
            ("on_time", date(2025, 6, 1), 1, 7),
            ("late", date(2026, 1, 1), 2, 2),
            ("rejected", date(2026, 1, 1), 1, 2),
        ],
    )
    assert Path(target, "facts", "month_start=2025-06-01").is_dir()
    rejected_row = spark.read.parquet(f"{target}/quarantine").first()
    assert rejected_row.broken_rules == ["null_article", "bad_country"]


def test_edit_recomputes_only_the_affected_article(spark, source, target, monkeypatch):
    declaration.stream_totals_under_relabelling(spark, source, target=target)
    original_material_lines = declaration.declarations.material_lines
    recomputed_ids = set()

    def material_lines_spy(articles_df):
        recomputed_ids.update(row.article_id for row in articles_df.collect())
        return original_material_lines(articles_df)

    monkeypatch.setattr(declaration.declarations, "material_lines", material_lines_spy)
    append_rows(source, "property_changes", [edit(6, 2, "wol", "2025-07-01")])
    totals_df = declaration.stream_totals_under_relabelling(
        spark, source, target=target
    )
    assert_rows(totals_df, [("NL", "wol", 2, 7.0)])
    assert recomputed_ids == {2}


def test_partial_load_accepts_new_rows_but_rejects_modified_rows(
    spark, tmp_path, target
):
    def run_stream(*quantities: int):
        source = write_tables(
            tmp_path / "files",
            articles=[article(1)],
            article_properties=[label(1, "wol")],
            article_day=[fact(1, quantity) for quantity in quantities],
        )
        return declaration.stream_matched_declaration(spark, source, target=target)

    run_stream(5)
    assert_rows(run_stream(5, 5, 2), [(1, "NL", "wol", 12, 12.0)])
    with pytest.raises(TargetMismatchError, match="altered"):
        run_stream(5, 5, 3)


def test_catalog_table_is_streamed_without_staging(spark, source, target):
    for quantity in (5, 7):
        facts_df = spark.createDataFrame(
            arrow_table("article_day", [fact(1, quantity)])
        )
        facts_df.write.saveAsTable(
            "growing_facts", mode="append", partitionBy="country_code"
        )
        tables = Tables.from_parquet(spark, str(source))
        tables = tables.with_catalog_tables(spark, article_day="growing_facts")
        lines_df = declaration.stream_matched_declaration(spark, tables, target=target)
    assert_rows(lines_df, [(1, "NL", "wol", 12, 0.05)])
    assert not list(Path(target).glob("landed*"))


def test_stream_preserves_fractional_quantities(spark, tmp_path, target):
    facts_df = spark.createDataFrame(arrow_table("article_day", [fact(1, 5)]))
    fractional_df = facts_df.withColumn(
        "net_despatch_qty", F.col("net_despatch_qty") / 2
    )
    fractional_df.write.parquet(f"{tmp_path}/article_day.parquet")
    source = write_tables(
        tmp_path, articles=[article(1)], article_properties=[label(1, "wol")]
    )
    lines_df = declaration.stream_matched_declaration(spark, source, target=target)
    assert_rows(lines_df, [(1, "NL", "wol", 2.5, 2.5)])


def test_reusing_target_for_different_period_or_job_raises(spark, source, target):
    declaration.stream_matched_declaration(spark, source, target=target)
    with pytest.raises(TargetMismatchError, match="period_start, period_end"):
        declaration.stream_matched_declaration(
            spark, source, Settings().for_years(2026), target
        )
    with pytest.raises(TargetMismatchError, match="another job"):
        monitoring.stream_unmatched_worklist(spark, source, target=target)
