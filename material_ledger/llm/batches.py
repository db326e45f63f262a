"""Helpers for converting between Spark's Arrow batches and Python values inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from material_ledger.llm.corpus import null_to_empty

# Approximate amount of data materialized as Python objects at a time.
_SLICE_BYTES = 2**21


def map_text(
    func: Callable[[bytes], object], return_ddl: str, text: Column | str
) -> Column:
    """Apply a function to the UTF-8 bytes of each text, treating null as empty."""
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return F.arrow_udf(apply, return_type)(null_to_empty(text).cast("binary"))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a generator of tuples, in batches of bounded size.

    Invalid UTF-8 in string columns, which can occur in crawled pages, is replaced with U+FFFD.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_rows(func(_iter_tuples(batches)), _SLICE_BYTES):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    sanitized_cols = {
        name: F.make_valid_utf8(name) for name, dtype in df.dtypes if dtype == "string"
    }
    return df.withColumns(sanitized_cols).mapInArrow(apply, schema)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call a function with each row's column values and emit one row per yielded tuple."""
    return map_rows(
        df,
        lambda partition: (result for row in partition for result in func(*row)),
        schema,
    )


def chunk_rows(rows: Iterable[tuple], chunk_bytes: int) -> Iterator[list[tuple]]:
    """Yield chunks of consecutive rows, flushing when the estimated size reaches ``chunk_bytes``."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += sum(map(_estimate_size, row))
        if size >= chunk_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by an integer key so that rows with the same key stay together."""
    pending = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches([batch])
        table = table if pending is None else pa.concat_tables([pending, table])
        keys = table[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        pending = table.slice(last_group_start)
        if last_group_start:
            yield table.slice(0, last_group_start)
    if pending is not None:
        yield pending


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return an unsigned 64-bit hash of each n-gram; empty if there are fewer than ``n`` words."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:count]
    for offset in range(1, n):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[offset : offset + count]
        )
    return hashes


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        step = max(1, len(batch) * _SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def _estimate_size(value: object) -> int:
    if isinstance(value, (str, bytes)):
        return 8 + len(value)
    return 8 * len(value) if isinstance(value, (list, np.ndarray)) else 8
