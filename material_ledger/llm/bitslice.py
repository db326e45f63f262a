"""Bit-sliced Hamming distances from one fingerprint to 64 others at a time.

Fingerprints are transposed into bit planes: word ``b`` of plane ``p`` holds bit ``p`` of the 64
fingerprints in block ``b``, one per lane. Distance counters use the same layout, with one word per
counter bit, so a few bitwise operations update 64 of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import zip_longest

import numpy as np

BITS = LANES = 64

_PLANES_PER_STEP = 8
_COMPARISONS_PER_CALL = 2**15
_ALL_LANES = np.uint64(2**LANES - 1)


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < ends[i]`` with Hamming distance at most ``radius``."""
    planes = _to_bit_planes(fingerprints)
    rows = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    first_block = (rows + 1) // LANES
    spans = (ends[rows] - 1) // LANES - first_block + 1
    all_rows = np.repeat(rows, spans)
    all_blocks = np.arange(spans.sum()) + np.repeat(
        first_block - (spans.cumsum() - spans), spans
    )

    for start in range(0, len(all_rows), _COMPARISONS_PER_CALL):
        batch = slice(start, start + _COMPARISONS_PER_CALL)
        rows, blocks = all_rows[batch], all_blocks[batch]
        lanes_before = np.maximum(rows + 1 - blocks * LANES, 0).astype(np.uint64)
        lanes_after = np.maximum((blocks + 1) * LANES - ends[rows], 0).astype(np.uint64)
        lane_masks = (_ALL_LANES << lanes_before) & (_ALL_LANES >> lanes_after)
        matches, lane_masks = _find_lanes_within_radius(
            planes, fingerprints[rows], blocks, lane_masks, radius
        )
        match_idx, lane_idx = np.nonzero(unpack_bits(lane_masks))
        yield rows[matches[match_idx]], blocks[matches[match_idx]] * LANES + lane_idx


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    raw_bytes = words.astype("<u8", copy=False).view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, BITS)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    planes = np.packbits(unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(planes).view("<u8")


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's selected lanes; return matching indices and lane masks.

    A comparison exits early once all of its lanes exceed the radius.
    """
    probe_idx = np.arange(len(probes))
    counter_bits = [
        np.zeros_like(lane_masks) for _ in range(max(3, radius.bit_length()))
    ]
    for first_plane in range(0, BITS, _PLANES_PER_STEP):
        differences = [
            planes[plane][blocks]
            ^ (probes >> np.uint64(plane) & np.uint64(1)) * _ALL_LANES
            for plane in range(first_plane, first_plane + _PLANES_PER_STEP)
        ]
        overflow = _add(counter_bits, differences)
        lane_masks = lane_masks & ~(overflow | _exceeds_radius(counter_bits, radius))
        active = np.flatnonzero(lane_masks)
        probe_idx, probes, blocks, lane_masks, *counter_bits = (
            column[active]
            for column in (probe_idx, probes, blocks, lane_masks, *counter_bits)
        )
        if not len(active):
            break
    return probe_idx, lane_masks


def _add(counter_bits: list[np.ndarray], addends: list[np.ndarray]) -> np.ndarray:
    """Add one-bit values to the counters with a carry-save adder tree and return the overflow."""
    for position in range(len(counter_bits)):
        carries = []
        for left, right in zip_longest(
            addends[::2], addends[1::2], fillvalue=np.uint64(0)
        ):
            partial_sum = left ^ right
            carries.append(left & right | partial_sum & counter_bits[position])
            counter_bits[position] = partial_sum ^ counter_bits[position]
        addends = carries
    (overflow,) = addends
    return overflow


def _exceeds_radius(counter_bits: list[np.ndarray], radius: int) -> np.ndarray:
    greater = np.zeros_like(counter_bits[0])
    for position, bit in enumerate(counter_bits):
        greater = bit & greater if radius >> position & 1 else bit | greater
    return greater
