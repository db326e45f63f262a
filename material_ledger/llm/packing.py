"""Compact binary encoding for integer tables, represented with one NumPy row per column.

A corpus has about as many n-grams as words. As Spark rows they would take several times the space
of the text; sorted and packed in batches of thousands, they take a few bytes each.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import zstandard

_HEADER_FORMAT = "<BQ"


def pack(columns: np.ndarray) -> bytes:
    """Compress 64-bit columns one byte plane at a time, since high bytes are mostly zero."""
    widths = [
        (int(column.max(initial=0)).bit_length() + 7) // 8
        for column in columns.view("u8")
    ]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(widths) * columns.shape[1]
    )
    parts = [struct.pack(_HEADER_FORMAT, *columns.shape), bytes(widths)]
    for column, width in zip(columns, widths):
        for byte_index in range(width):
            plane = (column >> 8 * byte_index).astype(np.uint8)
            parts += stream.compress(plane), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, stream.flush()])


def unpack(data: bytes) -> np.ndarray:
    """Decode columns encoded by ``pack``."""
    (num_columns, num_rows), offset = struct.unpack_from(
        _HEADER_FORMAT, data
    ), struct.calcsize(_HEADER_FORMAT)
    widths = data[offset : offset + num_columns]
    payload = data[offset + num_columns :]
    columns = np.zeros((num_columns, num_rows), "<i8")
    planes = iter(
        np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
            sum(widths), num_rows
        )
    )
    for column, width in zip(columns, widths):
        for byte_index in range(width):
            column.view(np.uint8)[byte_index::8] = next(planes)
    return columns


def pack_sorted(columns: np.ndarray) -> bytes:
    """Pack a table sorted ascending by its first column, delta-encoding that column."""
    deltas = columns.copy()
    deltas[0, 1:] -= columns[0, :-1]
    return pack(deltas)


def unpack_sorted(data: bytes) -> np.ndarray:
    """Decode columns encoded by ``pack_sorted``."""
    columns = unpack(data)
    np.cumsum(columns[0], out=columns[0])
    return columns


def count_by_key(keys: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """Return the sorted distinct keys with a count column appended. Keys must be non-negative."""
    composite_key = keys[0]
    for column in keys[1:]:
        base = int(column.max(initial=0)) + 1
        if (int(composite_key.max(initial=0)) + 1) * base >= 2**63:
            composite_key = np.unique(composite_key, return_inverse=True)[1]
        composite_key = composite_key * base + column
    order = np.argsort(composite_key)
    starts = run_starts(composite_key[None, order])
    totals = np.add.reduceat(
        np.ones_like(order) if counts is None else counts[order], starts
    )
    return np.vstack([keys.take(order[starts], axis=1), totals])


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.ones(keys.shape[1], bool)
    is_run_start[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return np.flatnonzero(is_run_start)


def split_by_first_column(columns: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group by the already sorted first column, returning (key, remaining columns) pairs."""
    starts = run_starts(columns[:1])
    return zip(columns[0, starts].tolist(), np.split(columns[1:], starts[1:], axis=1))


class SortedIndex:
    """An index over sorted, distinct composite keys, using one binary search per column."""

    def __init__(self, keys: np.ndarray, base: int) -> None:
        """Build the index. All stored and queried values must be less than ``base``."""
        self._base, self._levels = base, []
        prefix_ids = np.zeros(keys.shape[1], np.int64)
        for column in keys:
            composite_key = prefix_ids * base + column
            is_run_start = np.diff(composite_key, prepend=-1) != 0
            self._levels.append(
                np.append(composite_key[is_run_start], np.iinfo(np.int64).max)
            )
            prefix_ids = np.cumsum(is_run_start) - 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or -1 if it is not found."""
        positions = np.zeros(keys.shape[1], np.int64)
        for level, column in zip(self._levels, keys):
            composite_key = positions * self._base + column
            positions = np.searchsorted(level, composite_key)
            positions[level[positions] != composite_key] = -1
        return positions
