"""Tests that range-partitioned and salted windows match native windows and split hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from material_ledger.operators import ordering, salting
from material_ledger.operators.ordering import RangePartitionedRows
from tests.compare import assert_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which about half of the rows have key 0."""
    return spark.range(2000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 301) AS key", "pmod(hash(id), 1000) AS value"
    )


def test_hot_key_is_split_into_balanced_partitions(rows):
    sizes = (
        RangePartitionedRows.of(rows, ["id"], ["key"])
        .frame.groupBy("_slice")
        .count()
        .collect()
    )
    assert max(row["count"] for row in sizes) < 400


def test_measures_match_native_windows_after_filter_empties_partitions(rows):
    predicate = "id NOT BETWEEN 300 AND 1700"
    windowed = (
        RangePartitionedRows.of(rows, ["id"], ["key"])
        .where(predicate)
        .measure(
            place=ordering.row_number(),
            so_far=ordering.running_total("value"),
            total=ordering.group_total("value"),
            before=ordering.previous_row("id"),
            after=ordering.next_row("id"),
        )
    )
    window_spec = "OVER (PARTITION BY key ORDER BY id)"
    expected_df = rows.where(predicate).selectExpr(
        "id",
        f"row_number() {window_spec}",
        f"sum(value) {window_spec}",
        "sum(value) OVER (PARTITION BY key)",
        f"lag(id) {window_spec}",
        f"lead(id) {window_spec}",
    )
    actual_df = windowed.rows().select(
        "id", "place", "so_far", "total", "before.id", "after.id"
    )
    assert_rows(actual_df, expected_df.collect())


def test_global_ranking_in_descending_order(rows):
    ranked_df = (
        RangePartitionedRows.of(rows, [F.desc("value"), "id"])
        .measure(place=ordering.row_number())
        .rows()
    )
    sorted_rows = sorted(rows.collect(), key=lambda row: (-row.value, row.id))
    expected = [(row.id, rank) for rank, row in enumerate(sorted_rows, 1)]
    assert_rows(ranked_df.select("id", "place"), expected)


def test_medians_are_exact_for_odd_and_even_group_sizes(rows):
    expected = rows.groupBy("key").agg(F.count("*"), F.median("value")).collect()
    assert_rows(ordering.exact_medians(rows, ["key"], "value"), expected)


def test_salted_aggregates_match_native_windows(rows):
    flagged_df = rows.selectExpr("*", "value < 50 AS is_low")
    actual_df = salting.with_group_figures(
        flagged_df,
        "key",
        "id",
        lowest=salting.least("value"),
        size=salting.row_count(),
        any_low=salting.any_true("is_low"),
        values=salting.distinct_count("value"),
    )
    window_spec = "OVER (PARTITION BY key)"
    expected_df = flagged_df.selectExpr(
        "id",
        f"min(value) {window_spec}",
        f"count(*) {window_spec}",
        f"bool_or(is_low) {window_spec}",
        f"size(collect_set(value) {window_spec})",
    )
    assert_rows(
        actual_df.select("id", "lowest", "size", "any_low", "values"),
        expected_df.collect(),
    )
