"""Builders for small test DataFrames. All texts, hosts and vectors are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

_WORDS = [
    "".join(letters) for letters in product("bdklmnprst", "aeiou", "lmnrs", "aeiou")
]
_FREQUENCIES = list(accumulate(1 / rank for rank in range(3, len(_WORDS) + 3)))

# Column names that the operators use internally.
_CLASHING_COLUMNS = """block component count digest document family fingerprint gram grams host key lot
    merit node offset page path payload quality row score shard site size stream vector words _salt
"""


def prose(seed: int, num_words: int) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    return " ".join(
        random.Random(seed).choices(_WORDS, cum_weights=_FREQUENCIES, k=num_words)
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    columns = list(zip(*rows)) or [[] for _ in arrow_schema]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema)).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns to expose name collisions."""
    extra_cols = (
        F.lit(name).alias(name)
        for name in _CLASHING_COLUMNS.split()
        if name not in df.columns
    )
    return df.select("*", *extra_cols)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows and add the clashing columns."""
    return with_clashing_columns(table(spark, "doc_id long, text string", rows))


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (page_id, url, html) rows and add the clashing columns."""
    return with_clashing_columns(
        table(spark, "page_id long, url string, html string", rows)
    )
