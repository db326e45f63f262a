"""A broadcast Bloom filter, built with Spark, to avoid shuffling rows that have no join match."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 512 kB to 64 MB. Beyond a few million keys, false positives rise; false negatives never occur.
MIN_ADDRESS_BITS, MAX_ADDRESS_BITS = 16, 23

_PROBE_SHIFTS = (12, 18, 24, 30)


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter: a key's high bits select a 64-bit word, lower bits four bits in it."""

    words: Broadcast
    address_bits: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> BloomFilter:
        """Build a filter from a column of 64-bit hashes."""
        bits = min(max(df.count().bit_length(), MIN_ADDRESS_BITS), MAX_ADDRESS_BITS)
        mask = " | ".join(
            f"shiftleft(1L, int({key} >> {shift} & 63))" for shift in _PROBE_SHIFTS
        )
        address = F.shiftrightunsigned(key, 64 - bits).alias("address")
        nonzero_words = (
            df.groupBy(address).agg(F.expr(f"bit_or({mask}) AS word")).toArrow()
        )
        words = np.zeros(2**bits, np.int64)
        words[nonzero_words["address"].to_numpy()] = nonzero_words["word"].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(words.view(np.uint64)), bits)

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that may be in the filter."""
        words = self.words.value[
            (hashes >> np.uint64(64 - self.address_bits)).view(np.int64)
        ]
        found = np.uint64(1)
        for shift in _PROBE_SHIFTS:
            found = found & words >> (hashes >> np.uint64(shift) & np.uint64(63))
        return np.flatnonzero(found)

    def may_hold(self, hashes: Column) -> Column:
        """Return whether each hash may be in the filter. The column must not contain nulls."""

        def might_contain(values: pa.Array) -> pa.Array:
            mask = np.zeros(len(values), bool)
            mask[self.positions(values.to_numpy().view(np.uint64))] = True
            return pa.array(mask)

        return F.arrow_udf(might_contain, "boolean")(hashes)


def bloom_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Run a ``left`` or ``anti`` join of wide rows to a materialized table matching only some.

    Rows that definitely have no match bypass the shuffle, at the cost of a second scan.
    """
    key_hash = F.xxhash64(*join_keys)
    may_match = BloomFilter.of(right_df.select(key_hash.alias("key")), "key").may_hold(
        key_hash
    )
    joined = left_df.where(may_match).join(right_df, join_keys, how)
    return joined.unionByName(left_df.where(~may_match), allowMissingColumns=True)
