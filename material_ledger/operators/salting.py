"""Salted aggregation, for adding group aggregates to every row when keys are skewed.

A window would put a hot key in one task. So would a join to the group's aggregate, because
Spark splits a skewed join only if neither side ends in an aggregation. Here groups are spread
over salt buckets. Only the partial aggregates, at most one per salt, are merged in a window, then
joined back on key and salt. Nothing is replicated, so small groups incur no extra cost.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 1024


class SaltedAggregate(NamedTuple):
    """A partial aggregate, and the window function that merges the partial results."""

    partial: Column
    merge: Callable[[str, WindowSpec], Column]


def with_group_figures(
    rows: DataFrame, key: str, spread_by: str, **figures: SaltedAggregate
) -> DataFrame:
    """Add one column per aggregate. ``key`` must be non-null, and ``spread_by`` vary within it."""
    salted_df = rows.selectExpr(
        "*", f"pmod(xxhash64({spread_by}), {NUM_SALT_BUCKETS}) AS _salt"
    )
    group_window = Window.partitionBy(key)
    aggregates_df = (
        salted_df.groupBy(key, "_salt")
        .agg(*(aggregate.partial.alias(name) for name, aggregate in figures.items()))
        .withColumns(
            {
                name: aggregate.merge(name, group_window)
                for name, aggregate in figures.items()
            }
        )
    )
    return salted_df.join(aggregates_df, [key, "_salt"]).drop("_salt")


def least(value_col: Column | str) -> SaltedAggregate:
    """Compute the minimum value per group."""
    return SaltedAggregate(
        F.min(value_col), lambda partials, window: F.min(partials).over(window)
    )


def any_true(flag_col: str) -> SaltedAggregate:
    """Check whether the flag is true for any row in the group."""
    return SaltedAggregate(
        F.bool_or(flag_col), lambda partials, window: F.bool_or(partials).over(window)
    )


def row_count() -> SaltedAggregate:
    """Count the rows per group."""
    return SaltedAggregate(
        F.count("*"), lambda partials, window: F.sum(partials).over(window)
    )


def distinct_count(value_col: str) -> SaltedAggregate:
    """Count the distinct values per group of a low-cardinality column, such as a material."""
    return SaltedAggregate(
        F.collect_set(value_col),
        lambda partials, window: F.size(
            F.array_distinct(F.flatten(F.collect_set(partials).over(window)))
        ),
    )
