"""Split texts into fragments so that identical fixed-length substrings go to the same shard.

Each substring is routed by its anchor, or minimizer: the minimum hash over the short windows within
it (Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison", 2004).
Consecutive substrings usually share an anchor, so they are shuffled together as one fragment. A
text therefore expands by less than 4x, rather than by a factor of the substring length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from material_ledger.llm.bloom import BloomFilter
from material_ledger.llm.ragged import (
    to_binary_array,
    concat_bytes,
    lengths_to_offsets,
    run_starts,
)
from material_ledger.llm.suffix_arrays import WORD_BYTES, Text

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Substrings per batch when computing routing hashes, sized to keep the arrays in the CPU cache.
_STRINGS_PER_STEP = 2**15


class Fragments(NamedTuple):
    """Runs of ``strings`` substrings at consecutive byte offsets of a document, from ``start``.

    A fragment with empty ``text`` is a known duplicate of text in an earlier document.
    """

    shard: np.ndarray
    rank: np.ndarray
    variant: np.ndarray
    start: np.ndarray
    strings: np.ndarray
    text: pa.LargeBinaryArray

    @classmethod
    def concatenate(cls, batches: Iterable[Fragments]) -> Fragments:
        """Concatenate one or more batches of fragments, preserving order."""
        *numeric_columns, texts = zip(*batches)
        return cls(*map(np.concatenate, numeric_columns), pa.concat_arrays(texts))

    @classmethod
    def unpack(cls, numeric_data: bytes, text_data: bytes) -> Fragments:
        """Deserialize the fragments in one packet."""
        byte_planes = np.frombuffer(zstandard.decompress(numeric_data), np.uint8)
        *columns, lengths = (
            byte_planes.reshape(8 * len(cls._fields), -1).T.copy().view(np.int64).T
        )
        return cls(
            *columns,
            to_binary_array(
                zstandard.decompress(text_data), lengths_to_offsets(lengths)
            ),
        )

    @property
    def has_text(self) -> np.ndarray:
        """Boolean mask of the fragments that have text and still need to be looked up."""
        return np.diff(concat_bytes(self.text)[1]) > 0

    def take(self, indices: np.ndarray) -> Fragments:
        """Return the fragments at the given indices."""
        return Fragments(*(column.take(indices) for column in self))

    def packets(self, shards_per_lane: int) -> Iterator[tuple[int, bytes, bytes]]:
        """Yield the id and compressed numeric and text data of each lane of adjacent shards."""
        ordered = self.take(np.argsort(self.shard // shards_per_lane, kind="stable"))
        lanes, (content, offsets) = ordered.shard // shards_per_lane, concat_bytes(
            ordered.text
        )
        # Grouping bytes by significance turns similar numbers into long, compressible runs.
        row_bytes = np.column_stack([*ordered[:-1], np.diff(offsets)]).view(np.uint8)
        compress = zstandard.ZstdCompressor(level=3).compress
        bounds = [*run_starts(lanes), len(lanes)]
        for start, end in zip(bounds, bounds[1:]):
            numeric_data = row_bytes[start:end].T.tobytes()
            text_data = content[offsets[start] : offsets[end]]
            yield int(lanes[start]), compress(numeric_data), compress(text_data)

    def thinned(self) -> Fragments:
        """Drop the text of fragments that duplicate one from an earlier document in this batch.

        Duplicates are merged where adjacent and redistributed across shards to limit skew, so a
        heavily duplicated passage is sent to its own shard only a few times.
        """
        text_ids = self.text.dictionary_encode().indices.to_numpy()
        min_ranks = np.full(len(text_ids), np.iinfo(np.int64).max)
        np.minimum.at(min_ranks, text_ids, self.rank)
        is_duplicate = self.has_text & (self.rank > min_ranks[text_ids])
        retained = self.take(np.flatnonzero(~is_duplicate))
        duplicates = self.take(np.flatnonzero(is_duplicate))
        rank, variant, start, run_lengths = merge_adjacent_runs(*duplicates[1:-1])
        shards = np.resize(np.unique(retained.shard), len(rank))
        empty_texts = to_binary_array(b"", np.zeros(len(rank) + 1))
        return self.concatenate(
            [
                retained,
                Fragments(shards, rank, variant, start, run_lengths, empty_texts),
            ]
        )


@dataclass(frozen=True)
class ShardRouter:
    """Assigns each substring of length ``min_bytes`` to one of ``shards`` shards.

    A common phrase can be the anchor of an unbounded number of distinct substrings. Substrings
    with such a hot anchor, tracked in ``crowded``, are routed by a hash of all their bytes instead.
    """

    min_bytes: int
    anchor_bytes: int
    shards: int = 1
    crowded: BloomFilter | None = None

    def __post_init__(self) -> None:
        if not WORD_BYTES <= self.anchor_bytes <= self.min_bytes:
            raise ValueError(
                f"anchors need from {WORD_BYTES} bytes up to the length of a repeat"
            )

    def routes(self, content: bytes) -> np.ndarray:
        """Return the routing hash of the substring at each offset; equal substrings share one."""
        words = Text(content).words.copy()
        min_hashes = _hash_substrings(
            words, np.s_[: len(content) - self.anchor_bytes + 1], self.anchor_bytes
        )
        window = 1
        num_candidates = self.min_bytes - self.anchor_bytes + 1
        while step := min(window, num_candidates - window):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            window = window + step
        hashes = min_hashes * _HASH_MULTIPLIER
        if self.crowded:
            starts = run_starts(hashes)
            is_hot = np.zeros(len(starts), bool)
            is_hot[self.crowded.positions(hashes[starts])] = True
            hot_positions = np.flatnonzero(
                np.repeat(is_hot, np.diff(starts, append=len(hashes)))
            )
            hashes[hot_positions] = _hash_substrings(
                words, hot_positions, self.min_bytes
            )
        return hashes

    def cut(self, spans: Mapping[tuple[int, int, int], bytes]) -> Fragments:
        """Split spans of at least ``min_bytes``, keyed by (rank, variant, start), into fragments."""
        content = b"".join(spans.values())
        overlap = self.min_bytes - 1
        bounds = lengths_to_offsets([len(span) for span in spans.values()])
        run_offsets, hashes = [], []
        for offset in range(0, len(content) - overlap, _STRINGS_PER_STEP):
            batch_hashes = self.routes(
                content[offset : offset + _STRINGS_PER_STEP + overlap]
            )
            run_offsets.append(offset + (batch_run_starts := run_starts(batch_hashes)))
            hashes.append(batch_hashes[batch_run_starts])
        run_offsets = np.concatenate(run_offsets)
        hashes = np.concatenate(hashes)

        splits = np.sort(np.concatenate([run_offsets, bounds, bounds[1:] - overlap]))
        span_ids = np.searchsorted(bounds, splits[:-1], "right") - 1
        valid_indices = np.flatnonzero(
            (splits[:-1] < splits[1:]) & (splits[1:] <= bounds[span_ids + 1] - overlap)
        )
        starts = splits[valid_indices]
        ends = splits[valid_indices + 1]
        span_ids = span_ids[valid_indices]
        hashes = hashes[np.searchsorted(run_offsets, starts, "right") - 1]
        rank, variant, span_starts = np.array(list(spans), np.int64)[span_ids].T
        texts = [
            content[start:end]
            for start, end in zip(starts.tolist(), (ends + overlap).tolist())
        ]
        return Fragments(
            ((hashes >> 16) % self.shards).astype(np.int64),
            rank,
            variant,
            span_starts + starts - bounds[span_ids],
            ends - starts,
            pa.array(texts, pa.large_binary()),
        )


def merge_adjacent_runs(
    rank: np.ndarray, variant: np.ndarray, start: np.ndarray, run_lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge runs that start where the previous one ends, returning the same four columns."""
    first_indices = run_starts(
        rank, variant, start - lengths_to_offsets(run_lengths)[:-1]
    )
    return (
        rank[first_indices],
        variant[first_indices],
        start[first_indices],
        np.add.reduceat(run_lengths, first_indices),
    )


def _hash_substrings(
    words: np.ndarray, positions: slice | np.ndarray, length: int
) -> np.ndarray:
    hashes = _HASH_MULTIPLIER
    for offset in range(0, length, WORD_BYTES):
        hashes = (
            hashes ^ words[min(offset, length - WORD_BYTES) :][positions]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes
