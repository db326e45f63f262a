"""Ordered window functions that avoid processing a whole group or table in one task.

A plain window sorts each group in a single task. Here the rows are first range-partitioned into
partitions of roughly equal size, so a hot key spans many of them. The window then runs within
each partition, and a summary with one row per group and partition propagates state across
partition boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from material_ledger.sources.scratch import materialize, materialize_lookup

_SLICE = "_slice"
_ONLY_GROUP = "_group"


class WindowMeasure(NamedTuple):
    """A window function in three steps: partial aggregate, cross-partition carry, row result."""

    summarise: Column
    carry: Callable[[str, WindowSpec], Column]
    finish: Callable[[str, WindowSpec], Column]


@dataclass(frozen=True)
class RangePartitionedRows:
    """Rows range-partitioned by group keys and sort order."""

    frame: DataFrame
    order: Sequence[Column | str]
    keys: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, order: Sequence[Column | str], keys: Sequence[str] = ()
    ) -> RangePartitionedRows:
        """Range-partition ``df``; ``keys`` must be non-null and ``order`` unique within a group.

        Without keys, the whole table is one group.
        """
        partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
        if not keys:
            partitioned_df = partitioned_df.withColumn(_ONLY_GROUP, F.lit(0))
            keys = [_ONLY_GROUP]
        # Range boundaries are sampled. Materialize so that all consumers see the same partitions.
        return cls(materialize(partitioned_df), order, keys)

    def where(self, condition: Column | str) -> RangePartitionedRows:
        """Filter rows; the partitioning stays valid."""
        return replace(self, frame=self.frame.where(condition))

    def measure(self, **measures: WindowMeasure) -> RangePartitionedRows:
        """Add one column per measure."""
        partition_keys = [*self.keys, _SLICE]
        # This window sees one row per partition, so it stays small even if all rows are one group.
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        partition_window = Window.partitionBy(*partition_keys).orderBy(*self.order)
        carry_df = (
            self.frame.groupBy(*partition_keys)
            .agg(*(measure.summarise.alias(name) for name, measure in measures.items()))
            .withColumns(
                {
                    name: measure.carry(name, group_window)
                    for name, measure in measures.items()
                }
            )
        )
        result_df = self.frame.join(carry_df, partition_keys).withColumns(
            {
                name: measure.finish(name, partition_window)
                for name, measure in measures.items()
            }
        )
        return replace(self, frame=result_df)

    def rows(self) -> DataFrame:
        """Return the rows with all measures added so far, without the internal columns."""
        return self.frame.drop(_SLICE, _ONLY_GROUP)


def running_total(value_col: Column | str) -> WindowMeasure:
    """Compute the cumulative sum up to and including each row."""
    start = Window.unboundedPreceding
    return WindowMeasure(
        F.sum(value_col),
        lambda partial_sum, window: F.zeroifnull(
            F.sum(partial_sum).over(window.rowsBetween(start, -1))
        ),
        lambda offset, window: F.col(offset)
        + F.sum(value_col).over(window.rowsBetween(start, 0)),
    )


def row_number() -> WindowMeasure:
    """Number the rows of each group, starting at 1."""
    return running_total(F.lit(1))


def group_total(value_col: Column | str) -> WindowMeasure:
    """Compute the sum over the whole group."""
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    return WindowMeasure(
        F.sum(value_col),
        lambda partial_sum, window: F.sum(partial_sum).over(
            window.rowsBetween(*unbounded_frame)
        ),
        lambda total, window: F.col(total),
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return the previous row as a struct, or null; ``columns`` must start with the sort key."""
    return _adjacent_row(F.struct(*columns), F.max, F.lag)


def next_row(*columns: str) -> WindowMeasure:
    """Return the next row as a struct, or null; ``columns`` must start with the sort key."""
    return _adjacent_row(F.struct(*columns), F.min, F.lead)


def _adjacent_row(
    row: Column, boundary_agg: Callable[..., Column], offset_fn: Callable[..., Column]
) -> WindowMeasure:
    return WindowMeasure(
        boundary_agg(row),
        lambda boundary_row, window: offset_fn(boundary_row).over(window),
        lambda carried_row, window: F.coalesce(
            offset_fn(row).over(window), carried_row
        ),
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``median`` and ``row_count`` of each group; keys and values must not be null.

    Equal values are counted first, so only a histogram is sorted. The result is materialized for
    joining back to the input.
    """
    histogram_df = df.groupBy(*keys, value_col).count()
    cumulative_counts = RangePartitionedRows.of(
        histogram_df, [value_col], keys
    ).measure(last_place=running_total("count"), row_count=group_total("count"))
    # The midpoint falls within one value's rank range or exactly between two values.
    midpoint_df = cumulative_counts.rows().where(
        "row_count BETWEEN 2 * (last_place - count) AND 2 * last_place"
    )
    return materialize_lookup(
        midpoint_df.groupBy(*keys, "row_count").agg(F.avg(value_col).alias("median"))
    )
