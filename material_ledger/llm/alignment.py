"""Smith-Waterman local alignment of word sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment score and its ``start:end`` span in the passage."""

    score: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment of an item within a passage.

    The scoring matrix is filled one row at a time. Each cell encodes ``score * width + start``, so
    taking the maximum also propagates the alignment's start position.
    """
    width = len(passage) + 1
    zero_score_row = np.arange(width)
    gap_penalties = zero_score_row * (GAP * width)
    substitution_scores = np.where(
        item[:, None] == passage, MATCH * width, MISMATCH * width
    )
    row = best = zero_score_row
    for word_scores in substitution_scores:
        diagonal = row[:-1] + word_scores
        row = np.maximum(row + GAP * width, zero_score_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        # With a linear gap penalty, horizontal gaps of any length reduce to one running maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        best = np.maximum(best, row)
    end = int(np.argmax(best // width))
    return Alignment(*divmod(int(best[end]), width), end)


def score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return a cheap upper bound: the score of the longest common subsequence without penalties."""
    unmatched = full_mask = (1 << len(passage)) - 1
    match_matrix = item[:, None] == passage
    for match_mask in np.packbits(
        match_matrix[match_matrix.any(axis=1)], axis=1, bitorder="little"
    ):
        matched = unmatched & int.from_bytes(match_mask, "little")
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return MATCH * (len(passage) - unmatched.bit_count())
