"""Handle data skew by salting hot keys into subgroups of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from material_ledger.operators.lookup import Lookup


def find_skewed_keys(df: DataFrame, key: str, max_rows: int) -> Lookup:
    """Return keys with more than ``max_rows`` rows and their salt bucket counts (``parts``)."""
    skewed_keys = df.groupBy(key).count().where(F.col("count") > max_rows)
    return Lookup.of(
        skewed_keys.select(key, F.ceil(F.col("count") / max_rows).alias("parts")), key
    )


def with_salt(df: DataFrame, skewed_keys: Lookup, salt_by: str) -> DataFrame:
    """Add the salt bucket count for each row's key (``parts``) and the row's salt (``part``)."""
    joined_df = skewed_keys.onto(df, salt_by).fillna({"parts": 1})
    return joined_df.withColumn(
        "part", F.pmod(F.xxhash64(skewed_keys.key, salt_by), F.col("parts"))
    )
