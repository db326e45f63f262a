"""Tests for jobs that persist data: output, failure recovery and idempotency."""

from __future__ import annotations

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from material_ledger import Settings
from material_ledger.jobs import (
    annual,
    evidence,
    export,
    monthly,
    property_merge,
    validation,
    yearly,
)
from material_ledger.plans.ledger import Ledger
from material_ledger.sources import store
from material_ledger.sources.schemas import SchemaError
from tests.builders import arrow_table, article, edit, fact, label, write_tables
from tests.compare import assert_rows
from tests.stops import stopped_at_commit


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.mark.parametrize(
    "job", [annual.annual_declaration_run, validation.validate_sources]
)
def test_missing_column_fails_job_before_writing(spark, tmp_path, target, job):
    source = write_tables(tmp_path / "source")
    without_weight = arrow_table("articles", []).drop_columns(
        "article_gross_weight_num"
    )
    pq.write_table(without_weight, f"{source}/articles.parquet")
    with pytest.raises(SchemaError, match="article_gross_weight_num is missing"):
        job(spark, source, target=target)
    assert not Path(target).exists()


def test_every_row_is_accepted_or_quarantined_with_all_violated_rules(
    spark, tmp_path, target
):
    valid_row = fact(1, 5)
    invalid_row = fact(2, None, country="nl")
    source = write_tables(
        tmp_path / "source",
        articles=[article(1)],
        article_day=[valid_row, invalid_row] * 2,
    )
    validation.validate_sources(spark, source, target=target)

    accepted_df = validation.read_accepted_tables(spark, source, target)["article_day"]
    assert [row.asDict() for row in accepted_df.collect()] == [valid_row] * 2
    violated_rules = ["bad_country", "null_quantity", "unknown_article"]
    quarantined_df = validation.read_quarantined_rows(spark, target, "article_day")
    assert [row.asDict() for row in quarantined_df.collect()] == [
        {**invalid_row, "broken_rules": violated_rules}
    ] * 2


@pytest.fixture
def export_source(tmp_path):
    return write_tables(
        tmp_path / "source",
        articles=[article(1, 10**12, article_desc=' a "b",\\\né ')],
        article_properties=[label(1, "wol")],
        article_day=[fact(1, 1), fact(1, 2, country="BE")],
    )


def test_second_export_replaces_first_with_standard_csv(spark, export_source, target):
    export.export_declaration_files(spark, export_source, target=target)
    export.export_declaration_files(
        spark, export_source, Settings(countries=("BE",)), target
    )

    export_dir = Path(
        target, max(Path(target).glob("handover-*.txt")).read_text().strip()
    )
    (csv_path,) = export_dir.rglob("*.csv")
    assert csv_path.parent == export_dir / "report=matched" / "country_code=BE"
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        (row,) = csv.DictReader(csv_file)
    assert (row["article_desc"], row["total_weight"]) == (
        ' a "b",\\\né ',
        "2000000000.00",
    )


def test_lossy_export_is_not_committed(spark, export_source, target, monkeypatch):
    lossy_options = {**export.CSV.write_options, "ignoreLeadingWhiteSpace": "true"}
    monkeypatch.setattr(export, "CSV", replace(export.CSV, write_options=lossy_options))
    with pytest.raises(export.ExportMismatchError):
        export.export_declaration_files(spark, export_source, target=target)
    assert not export.get_export_table(spark, target).exists()


def test_republishing_atomically_overwrites_one_year_partition(spark, tmp_path, target):
    source = write_tables(
        tmp_path / "source",
        articles=[article(1)],
        article_properties=[label(1, "wol")],
        article_day=[fact(1, 4, "2024-05-01"), fact(1, 5, "2025-05-01")],
    )
    ledger = Ledger(spark, source)
    facts_df = ledger.tables["article_day"]
    mixes = ledger.declarable_mixes
    expected = [(2024, 1, "NL", "wol", 4, 4.0), (2025, 1, "NL", "wol", 5, 5.0)]
    for year in (2024, 2025):
        yearly.publish_year(facts_df, mixes, year, target)
    files_2024 = set(Path(target, "report_year=2024").rglob("*"))

    for year in (2025, 2026):
        with stopped_at_commit():
            yearly.publish_year(facts_df.limit(0), mixes, year, target)
    assert_rows(yearly.read_yearly_declarations(spark, target), expected)

    yearly.publish_year(facts_df.limit(0), mixes, 2025, target)
    assert_rows(yearly.read_yearly_declarations(spark, target), expected[:1])
    assert set(Path(target, "report_year=2024").rglob("*")) == files_2024


def test_monthly_table_applies_each_load_exactly_once(spark, target):
    first_load = [fact(None, 1, "2025-01-31", None, loaded="2025-02-01")]
    second_load = [
        fact(None, 2, "2025-01-02", None, loaded="2025-03-01"),
        fact(7, None, "2025-02-28", loaded="2025-03-01"),
    ]
    all_loads_df = spark.createDataFrame(
        arrow_table("article_day", first_load + second_load)
    )
    table = monthly.get_monthly_table(spark, target)
    monthly.apply_new_loads(all_loads_df.where("net_despatch_qty = 1"), table)
    with stopped_at_commit():
        monthly.apply_new_loads(all_loads_df, table)
    for _ in range(2):
        monthly.apply_new_loads(all_loads_df, table)
    assert_rows(
        table.read(),
        [(None, None, date(2025, 1, 1), 2, 3, 3), (7, "NL", date(2025, 2, 1), 1, 0, 0)],
    )


def test_property_merge_handles_out_of_order_and_replayed_batches(spark, target):
    def create_df(table_name, rows):
        return spark.createDataFrame(arrow_table(table_name, rows))

    later_changes = [
        edit(3, 1, "zijde", "2025-03-01"),
        edit(4, 2, None, "2025-03-01", "delete"),
    ]
    earlier_changes = [
        edit(1, 1, "leer", "2025-01-01"),
        edit(2, 2, "leer", "2025-01-01"),
    ]
    replica = property_merge.PropertyCopy(spark, target)
    replica.start_from(
        create_df(
            "article_properties",
            [label(article_id, "wol") for article_id in (1, 1, 2, 3)],
        )
    )
    with stopped_at_commit():
        replica.apply(create_df("property_changes", later_changes))
    for batch in (later_changes, earlier_changes, later_changes):
        replica.apply(create_df("property_changes", batch))
    actual_df = replica.read().select("article_id", "property_text", "change_id")
    assert_rows(actual_df, [(1, "zijde", 3), (3, "wol", None)])


def test_merges_do_not_rewrite_unaffected_month_partitions(spark, target, monkeypatch):
    monkeypatch.setattr(store, "MAX_PENDING_MERGES", 1)
    facts = [fact(1, 5, f"2025-0{month}-01", loaded="2025-03-01") for month in (1, 2)]
    table = monthly.get_monthly_table(spark, target)
    for load_day, month in enumerate([None, 3, 3, 2, 2], 1):
        facts += (
            [fact(1, 1, f"2025-0{month}-09", loaded=f"2025-04-0{load_day}")]
            if month
            else []
        )
        monthly.apply_new_loads(
            spark.createDataFrame(arrow_table("article_day", facts)), table
        )

    (january_partition,) = Path(target).glob("*/month_start=2025-01-01")
    assert (
        str(january_partition) in table.current_folders()
        and len(table.current_folders()) == 3
    )
    actual_df = table.read().selectExpr("month(month_start)", "net_despatch_qty")
    assert_rows(actual_df, [(1, 5), (2, 7), (3, 2)])


def test_evidence_is_archived_only_if_it_matches_filing_and_is_immutable(
    spark, tmp_path, target
):
    def write_source(units: int) -> str:
        return write_tables(
            tmp_path / "source",
            articles=[article(1), article(2, mcc_3_name="C2")],
            article_properties=[label(1, "Wol."), label(1, None), label(2, "leer")],
            article_day=[
                fact(1, units),
                fact(1, units),
                fact(1, 9, "2024-01-01"),
                fact(2, 9),
            ],
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        evidence.EvidenceMismatchError
    ):
        patch.setattr(evidence.Lookup, "onto", lambda lookup, df, *_: df.distinct())
        evidence.archive_filing_evidence(spark, write_source(2), target=target)
    assert not Path(target, "evidence").exists()

    for units in (2, 50):
        lineage_df = evidence.archive_filing_evidence(
            spark, write_source(units), target=target
        )
        actual_df = lineage_df.select(
            "fact_rows", "label_rows", "source_label", "total_weight"
        )
        assert_rows(actual_df, [(2, 2, "Wol.", 4.0)])
    assert (
        pq.read_table(f"{target}/evidence/article_day.parquet").to_pylist()
        == [fact(1, 2)] * 2
    )
    with pytest.raises(evidence.EvidenceMismatchError, match="other settings"):
        evidence.archive_filing_evidence(
            spark, write_source(2), Settings(countries=("BE",)), target
        )
