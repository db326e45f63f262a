"""Lookup joins for data with skewed join keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from material_ledger.operators.salting import NUM_SALT_BUCKETS
from material_ledger.sources.scratch import materialize_and_check_size


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table for joins on skewed keys."""

    table: DataFrame
    key: str
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, join_key: str) -> Lookup:
        """Materialize ``df`` in shared storage and check if it is small enough to broadcast."""
        lookup_df, is_small = materialize_and_check_size(df)
        return cls(lookup_df, join_key, is_small)

    def onto(
        self, df: DataFrame, spread_by: Column | str, how: str = "left"
    ) -> DataFrame:
        """Join the lookup table to ``df``, in which ``spread_by`` should vary within a join key.

        A small table is broadcast. Otherwise ``df`` is salted on ``spread_by``, and each lookup row
        is replicated only to the salts that occur with its key, so rare keys cost no more than in
        a plain join.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self.key, how)
        salted_df = df.withColumn(
            "_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALT_BUCKETS))
        )
        replicated_df = (
            salted_df.select(self.key, "_salt").distinct().join(self.table, self.key)
        )
        return salted_df.join(replicated_df, [self.key, "_salt"], how).drop("_salt")
