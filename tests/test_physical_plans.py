"""Tests that physical plans scale to large inputs and still produce correct results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from material_ledger import Settings, crosscheck
from material_ledger.operators import validation
from material_ledger.plans import (
    base_table,
    declarations,
    labels,
    restatements,
    shares,
    spot_checks,
    weight_quality,
)
from material_ledger.sources import broadcast
from tests.builders import label
from tests.compare import assert_matches_sql


@pytest.fixture
def plan_of(as_if_large, capsys):
    """Return a function that captures a DataFrame's formatted physical plan.

    Only tables that pass the library's own size check are broadcast.
    """

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffle_keys(plan: str) -> list[str]:
    keys = re.findall(r"Arguments: \w+partitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def test_declaration_shuffles_each_large_table_once_by_article(
    spark, medium_data, plan_of
):
    plan = plan_of(declarations.matched_declaration(spark, medium_data))
    assert shuffle_keys(plan) == ["article_id"] * 3


def test_in_memory_list_broadcast_respects_row_limit(
    spark, small_data, plan_of, monkeypatch
):
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_ROWS", 2)
    for suppliers, is_shuffled in ((("S1", "S2"), False), (("S1", "S2", "S3"), True)):
        scoped_df = base_table.apply_scope(
            spark, small_data, Settings(scope_suppliers=suppliers)
        )
        assert (
            "preferred_supplier_name" in shuffle_keys(plan_of(scoped_df))
        ) == is_shuffled


def test_declaration_pushes_down_filters_and_prunes_columns(
    spark, medium_data, plan_of
):
    plan = plan_of(declarations.matched_declaration(spark, medium_data))
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert "GreaterThanOrEqual(date_date,2025-01-01)" in pushed_filters
    assert "In(country_code, [BE,NL])" in pushed_filters
    assert "EqualTo(property_code,Y02)" in pushed_filters
    assert "EqualTo(business_model_desc,Private label)" in pushed_filters
    schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert not re.search(
        "actualised_sales_qty|loaded_at|property_desc|brand_name|mcc_2_name", schemas
    )


@pytest.mark.parametrize(
    "report", [labels.parse_composition, labels.parse_decimal_percentages]
)
def test_parsing_adds_no_shuffle(spark, medium_data, plan_of, report):
    assert len(shuffle_keys(plan_of(report(spark, medium_data)))) == 1


def test_top_articles_limit_is_applied_before_shuffle(spark, small_data, plan_of):
    plan = plan_of(spot_checks.top_articles_per_material(spark, small_data))
    assert re.search(r"row_number\(\), 10, Partial", plan)


@pytest.mark.parametrize(
    "report",
    [
        base_table.combine_article_facts,
        declarations.weight_reconciliation,
        labels.scan_material_mentions,
        restatements.label_history,
        restatements.material_weight_as_labelled,
        shares.material_share,
        spot_checks.audit_sample_by_weight,
        weight_quality.weight_outliers,
    ],
)
def test_reports_run_without_broadcasts_python_udfs_or_cartesian_joins(
    spark, small_data, plan_of, monkeypatch, report
):
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 0)
    result = report(spark, small_data)
    assert not re.search("Broadcast|Python|Cartesian", plan_of(result))
    assert_matches_sql(result, small_data, crosscheck.get_report_sql(report))


def test_unknown_article_check_spreads_hot_key_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 0)
    facts_df = spark.range(4000).selectExpr(
        "if(id < 10, nullif(id, 0), 99) AS article_id", "id"
    )
    flagged_df = validation.flag_unknown_articles(
        facts_df, spark.range(9).toDF("article_id")
    )
    stats = (
        flagged_df.groupBy(F.spark_partition_id())
        .agg(F.count("is_unknown_article"))
        .collect()
    )
    partition_counts = [count for _, count in stats]
    assert sum(partition_counts) == 3991 and max(partition_counts) < 1000
