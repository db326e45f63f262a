"""Align two tokenizations of the same bytes, window by window.

An anchor is a byte offset where both tokenizations start a space-prefixed token. No token crosses
an anchor, so anchors split the token ids into independent windows, usually of one word, whose
alignment depends only on their two id tuples. Each distinct pair of tuples in a batch of documents
is aligned once, and the result is reused for its other occurrences.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from material_ledger.llm.ragged import (
    to_binary_array,
    concat_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from material_ledger.llm.token_models import TokenModel

# In serialized groups, "," separates token ids, "|" the two tokenizations, and ";" the groups.
_DELIMITERS = ",|;"
_SENTINEL_ID = pa.scalar(b"\xff" * 4, pa.large_binary())


class DocumentAlignment(NamedTuple):
    """The token alignment of one document.

    ``links`` holds the distinct linked id pairs packed as ``a << 32 | b``, and ``link_counts``
    holds the count of each.
    """

    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    groups: bytes
    links: np.ndarray
    link_counts: np.ndarray


class _Windows(NamedTuple):
    """The ids of one tokenization, with each window's start offset and a final end offset."""

    ids: np.ndarray
    cuts: np.ndarray

    def take(self, indices: np.ndarray) -> _Windows:
        sizes = self.cuts[indices + 1] - self.cuts[indices]
        return _Windows(
            self.ids[concat_ranges(self.cuts[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def tuples(self) -> pa.Array:
        return to_binary_array(self.ids, self.cuts * self.ids.itemsize)


@dataclass(frozen=True)
class Aligner:
    """Tokenizes texts with models ``a`` and ``b`` and aligns the results."""

    a: TokenModel
    b: TokenModel

    def tokenise(self, content: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids from both models.

        Both arrays are empty if the text is empty or either tokenization does not decode to
        exactly a space followed by the original bytes.
        """
        text = content.decode(errors="replace")
        token_ids = []
        for model in (self.a, self.b):
            token_ids.append(model.encode(text))
            decoded, _ = concat_bytes(model.spellings.take(token_ids[-1]))
            if not content or decoded.to_pybytes() != b" " + content:
                return token_ids[0][:0], token_ids[0][:0]
        return tuple(token_ids)

    def align(self, texts: Sequence[bytes]) -> list[DocumentAlignment]:
        """Return the alignment of each text. Requires at least one text."""
        ids_a, ids_b = zip(*map(self.tokenise, texts))
        windows_a, windows_b = self._windows(ids_a, ids_b)
        doc_offsets = np.searchsorted(
            windows_a.cuts, lengths_to_offsets([len(ids) for ids in ids_a])
        )

        keys = pc.binary_join_element_wise(
            windows_a.tuples(), windows_b.tuples(), _SENTINEL_ID
        )
        encoded_keys = keys.dictionary_encode()
        codes = encoded_keys.indices.to_numpy().astype(np.int64)
        unique_indices = np.empty(len(encoded_keys.dictionary), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        n_groups, serialized, links = self._align(
            windows_a.take(unique_indices), windows_b.take(unique_indices)
        )

        serialized, offsets = concat_bytes(serialized.take(codes))
        links = links.take(codes)
        n_links = np.diff(links.cuts[doc_offsets])
        columns = (
            map(len, ids_a),
            map(len, ids_b),
            np.diff(lengths_to_offsets(n_groups[codes])[doc_offsets]).tolist(),
            n_links.tolist(),
            [
                groups[:-1]
                for groups in to_binary_array(
                    serialized, offsets[doc_offsets]
                ).to_pylist()
            ],
            *self._counted(links.ids, n_links),
        )
        return list(map(DocumentAlignment, *columns))

    def _windows(self, *tokenizations: Sequence[np.ndarray]) -> list[_Windows]:
        """Split at byte offsets where both tokenizations start a space-prefixed token or document."""
        candidates = []
        for model, documents in zip((self.a, self.b), tokenizations):
            ids = np.concatenate(documents)
            is_boundary = np.append(model.space_marked.take(ids), True)
            is_boundary[
                lengths_to_offsets([len(document) for document in documents])
            ] = True
            boundaries = np.flatnonzero(is_boundary)
            candidates.append(
                (
                    ids,
                    boundaries,
                    lengths_to_offsets(model.widths.take(ids))[boundaries],
                )
            )
        boundary_counts = np.zeros(candidates[0][2][-1] + 1, np.uint8)
        for *_, offsets in candidates:
            boundary_counts[offsets] += 1
        return [
            _Windows(ids, boundaries[boundary_counts[offsets] == 2])
            for ids, boundaries, offsets in candidates
        ]

    def _align(self, a: _Windows, b: _Windows) -> tuple[np.ndarray, pa.Array, _Windows]:
        """Return the group count, serialized groups and links for each window."""
        ends_a = np.cumsum(self.a.widths.take(a.ids))
        ends_b = np.cumsum(self.b.widths.take(b.ids))
        end_flags = np.zeros(ends_a.max(initial=0) + 1, np.uint8)
        end_flags[ends_a] = 1
        end_flags[ends_b] += 2
        # Each token end in either tokenization closes the overlap of exactly one token pair.
        end_flags = end_flags[end_flags > 0]
        ends_a = end_flags != 2
        ends_b = end_flags != 1
        shared_ends = np.flatnonzero(end_flags == 3)
        indices_a = np.cumsum(ends_a) - ends_a
        indices_b = np.cumsum(ends_b) - ends_b
        pairs = (
            a.ids[indices_a].astype(np.int64) * len(self.b.widths) + b.ids[indices_b]
        )
        links = _Windows(pairs, np.searchsorted(indices_a, a.cuts))

        last_a = indices_a[shared_ends]
        last_b = indices_b[shared_ends]
        sizes_a = np.diff(last_a, prepend=-1)
        sizes_b = np.diff(last_b, prepend=-1)
        codes_a = a.ids * len(_DELIMITERS)
        codes_b = b.ids * len(_DELIMITERS)
        codes_a[last_a] += _DELIMITERS.index("|")
        codes_b[last_b] += _DELIMITERS.index(";")
        codes = np.empty(len(a.ids) + len(b.ids), np.uint32)
        group_starts = lengths_to_offsets(sizes_a + sizes_b)[:-1]
        codes[concat_ranges(group_starts, sizes_a)] = codes_a
        codes[concat_ranges(group_starts + sizes_a, sizes_b)] = codes_b
        serialized, offsets = concat_bytes(self._numerals.take(codes))
        n_groups = np.diff(np.searchsorted(last_a, a.cuts))
        return n_groups, to_binary_array(serialized, offsets[a.cuts + b.cuts]), links

    def _counted(
        self, pairs: np.ndarray, n_links: np.ndarray
    ) -> list[list[np.ndarray]]:
        """Return each document's distinct token id pairs and their counts."""
        vocab_size_b = len(self.b.widths)
        n_possible_pairs = len(self.a.widths) * vocab_size_b
        key_offsets = np.arange(len(n_links)) * n_possible_pairs
        keys = np.sort(np.repeat(key_offsets, n_links) + pairs)
        first_indices = run_starts(keys)
        a, b = np.divmod(keys[first_indices] % n_possible_pairs, vocab_size_b)
        counts = np.diff(first_indices, append=len(keys)).astype(np.int32)
        doc_boundaries = np.searchsorted(keys[first_indices], key_offsets[1:])
        return [np.split(a << 32 | b, doc_boundaries), np.split(counts, doc_boundaries)]

    @cached_property
    def _numerals(self) -> pa.LargeBinaryArray:
        ids = range(max(len(self.a.widths), len(self.b.widths)))
        return pa.array(
            [f"{token_id}{delimiter}" for token_id in ids for delimiter in _DELIMITERS],
            pa.large_binary(),
        )
