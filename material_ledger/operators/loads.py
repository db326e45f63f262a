"""Row filters on ``loaded_at``, the ingestion timestamp."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def load_time() -> Column:
    """Cast ``loaded_at`` to ``timestamp_ntz``, so collecting it doesn't convert to local time."""
    return F.col("loaded_at").cast("timestamp_ntz")


def loaded_before(cutoff: datetime) -> Column:
    """Return a predicate for rows loaded strictly before ``cutoff``."""
    return F.col("loaded_at") < _timestamp_literal(cutoff)


def loaded_between(
    df: DataFrame, after: datetime | None, until: datetime | None
) -> DataFrame:
    """Keep rows with ``after < loaded_at <= until``; ``None`` leaves that side unbounded."""
    if after:
        df = df.where(F.col("loaded_at") > _timestamp_literal(after))
    if until:
        df = df.where(F.col("loaded_at") <= _timestamp_literal(until))
    return df


def get_load_interval_ends(df: DataFrame, num_intervals: int) -> list[datetime]:
    """Return the end times of equal intervals from first to last load, or ``[]`` if no rows."""
    first_load, last_load = df.agg(F.min(load_time()), F.max(load_time())).first()
    if first_load is None:
        return []
    return [
        first_load + (last_load - first_load) * (i + 1) / num_intervals
        for i in range(num_intervals)
    ]


def _timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal that is independent of the time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
