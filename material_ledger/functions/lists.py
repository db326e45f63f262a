"""Membership checks for manually maintained lists, and literals embedded in the query plan."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_in_list(column: str, entries: DataFrame) -> Column:
    """Check for an exact match in a single-column DataFrame, ignoring duplicates; false for null."""
    return F.coalesce(F.col(column).isin(entries), F.lit(False))


def nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal that Spark parses once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), schema)
