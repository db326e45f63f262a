"""Leveled suffix arrays for a single shard, built incrementally from batches.

As in Bentley and Saxe's logarithmic method, large arrays are never updated in place. Each batch
gets its own array, which is checked against the existing levels and then becomes the newest level.
Levels in the same size class are merged, so there are O(log n) levels and each suffix takes part in
O(log n) merges.

Only matches of a fixed length, ``depth``, matter. Suffixes are therefore compared and deduplicated
by their first ``depth`` bytes.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

# Number of bytes compared at a time as a single integer.
WORD_BYTES = 8


class Text:
    """A byte buffer that supports reading a 64-bit word at any offset."""

    def __init__(self, content: bytes) -> None:
        self.content = content
        self.words = np.ndarray(
            len(content) + 1, "<u8", content + bytes(WORD_BYTES), strides=1
        )

    def sort_keys(self, positions: np.ndarray) -> np.ndarray:
        """Return integer keys that sort the words at ``positions`` lexicographically."""
        return self.words[positions].byteswap(inplace=True)

    def whole(self, positions: np.ndarray, depth: int) -> np.ndarray:
        """Return the ``depth``-byte substring starting at each position."""
        count = len(self.content) - depth + 1
        return np.ndarray(count, f"S{depth}", self.content, strides=1)[positions]


@dataclass(frozen=True)
class SuffixArray:
    """The start offsets of distinct suffixes of a text, in lexicographic order."""

    text: Text
    starts: np.ndarray
    depth: int

    @cached_property
    def heads(self) -> np.ndarray:
        """The sort key of each suffix's first word, which resolves most comparisons."""
        return self.text.sort_keys(self.starts)

    @property
    def size_class(self) -> int:
        """The size tier, shared by arrays with lengths between the same two powers of two."""
        return len(self.starts).bit_length()

    def scan(self, other: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the insertion index of each suffix in ``other`` and whether it already exists.

        Suffixes are located by their first word. Ties are then resolved by binary search on the
        remaining bytes.
        """
        indices = np.searchsorted(self.heads, other.heads)
        found = np.zeros(len(indices), bool)
        pending = np.flatnonzero(self.heads.take(indices, mode="clip") == other.heads)
        low = indices[pending]
        high = np.searchsorted(self.heads, other.heads[pending], "right")
        while len(pending):
            middle = (low + high) >> 1
            is_less, matches = self._compare(
                self.starts[middle], other.text, other.starts[pending]
            )
            low = np.where(is_less, middle + 1, low)
            high = np.where(is_less, high, middle)
            low[matches] = middle[matches]
            indices[pending], found[pending[matches]] = low, True
            unresolved = np.flatnonzero(low < high)
            pending = pending[unresolved]
            low = low[unresolved]
            high = high[unresolved]
        return indices, found

    def merge(self, other: SuffixArray) -> SuffixArray:
        """Merge into one array over the concatenated texts. The inputs must not share a suffix."""
        starts = np.insert(
            self.starts, self.scan(other)[0], other.starts + len(self.text.content)
        )
        return SuffixArray(
            Text(self.text.content + other.text.content), starts, self.depth
        )

    def _compare(
        self, starts: np.ndarray, other_text: Text, other_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare suffix pairs with equal first words; return a less-than mask and match indices."""
        offset = min(WORD_BYTES, self.depth - WORD_BYTES)
        left = self.text.sort_keys(starts + offset)
        right = other_text.sort_keys(other_starts + offset)
        is_less = left < right
        tied = np.flatnonzero(left == right)
        left = self.text.whole(starts[tied], self.depth)
        right = other_text.whole(other_starts[tied], self.depth)
        is_less[tied] = left < right
        return is_less, tied[left == right]


@dataclass
class LevelFamily:
    """Suffix arrays of decreasing size that together index every string seen so far once."""

    depth: int
    levels: list[SuffixArray] = field(default_factory=list)

    def add(self, text: Text, starts: np.ndarray, owner_ids: np.ndarray) -> np.ndarray:
        """Index a batch of suffixes and flag those already indexed or with a smaller owner id."""
        order, run_starts = sort_suffixes(text, starts, self.depth)
        batch = SuffixArray(text, starts[order[run_starts]], self.depth)
        is_indexed = np.zeros(len(run_starts), bool)
        for level in self.levels:
            is_indexed |= level.scan(batch)[1]
        if not is_indexed.all():
            self._push(SuffixArray(text, batch.starts[~is_indexed], self.depth))

        owner_ids = owner_ids[order]
        run_lengths = np.diff(run_starts, append=len(order))
        min_owner_ids = np.minimum.reduceat(owner_ids, run_starts)
        is_duplicate = np.empty(len(order), bool)
        is_duplicate[order] = np.repeat(is_indexed, run_lengths) | (
            owner_ids > np.repeat(min_owner_ids, run_lengths)
        )
        return is_duplicate

    def _push(self, level: SuffixArray) -> None:
        while self.levels and self.levels[-1].size_class <= level.size_class:
            level = self.levels.pop().merge(level)
        self.levels.append(level)


def sort_suffixes(
    text: Text, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix sort order by ``depth`` bytes and the start of each run of equal suffixes.

    Suffixes are sorted by their first word. Ties are sorted by a key that packs the run number
    with as many subsequent bits as fit. The few remaining ties are compared on all ``depth`` bytes.
    """
    keys = text.sort_keys(starts)
    order = np.argsort(keys)
    keys, is_run_start = keys[order], np.ones(len(starts) + 1, bool)
    is_run_start[1:-1] = keys[1:] != keys[:-1]

    def find_ties() -> np.ndarray:
        return np.flatnonzero(~(is_run_start[:-1] & is_run_start[1:]))

    def break_ties(tied: np.ndarray, keys: np.ndarray) -> None:
        tie_order = np.argsort(keys, kind="stable")
        order[tied], keys = order[tied[tie_order]], keys[tie_order]
        is_run_start[tied[1:]] = keys[1:] != keys[:-1]

    tied = find_ties()
    n_bits = min(64 - len(tied).bit_length(), 8 * (depth - WORD_BYTES))
    next_bits = text.sort_keys(starts[order[tied]] + WORD_BYTES) >> 64 - n_bits
    break_ties(
        tied, np.cumsum(is_run_start[tied], dtype=np.uint64) << n_bits | next_bits
    )
    tied = find_ties()
    break_ties(tied, text.whole(starts[order[tied]], depth))
    return order, np.flatnonzero(is_run_start[:-1])
