"""Language-independent text features for the quality ranker."""

from __future__ import annotations

import string

import numpy as np

from material_ledger.llm.batches import hash_ngrams, hash_words

_SENTENCE_PUNCTUATION = ".,"
_BYTE_CLASSES = np.array(
    [
        np.isin(np.arange(256), list(byte_values))
        for byte_values in (
            string.ascii_uppercase.encode(),
            string.digits.encode(),
            string.whitespace.encode(),
            _SENTENCE_PUNCTUATION.encode(),
            [
                ord(char)
                for char in string.punctuation
                if char not in _SENTENCE_PUNCTUATION
            ],
            range(128, 256),
        )
    ],
    np.int64,
)
_SHORT_WORD_BYTES = 3
_WORD_BUCKETS = 512

NUM_STATISTICS = 4 + 6 + len(_BYTE_CLASSES)
NUM_FEATURES = NUM_STATISTICS + 256 + _WORD_BUCKETS


def extract_text_features(text: bytes) -> np.ndarray:
    """Return ``NUM_STATISTICS`` summary statistics followed by byte and hashed word frequencies.

    The statistics measure size, repetition and composition. Ratios are square-root transformed to
    stabilize their sampling variance.
    """
    words = text.lower().split()
    lines = [line for line in text.split(b"\n") if line]
    hashes = hash_words(words)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_counts = np.bincount(
        (hashes % _WORD_BUCKETS).astype(np.int64), minlength=_WORD_BUCKETS
    )
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)

    sizes = [len(words), len(lines), len(text) / n_words, word_lengths.max(initial=0)]
    ratios = [
        _count_duplicates(hashes) / n_words,
        _count_duplicates(hash_ngrams(hashes, 3)) / n_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
        np.count_nonzero(word_lengths <= _SHORT_WORD_BYTES) / n_words,
        max(word_counts.max() - 1, 0) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
    ]
    frequencies = (
        ratios,
        _BYTE_CLASSES @ byte_counts / n_bytes,
        byte_counts / n_bytes,
        word_counts / n_words,
    )
    return np.concatenate(
        [np.log1p(sizes), np.sqrt(np.concatenate(frequencies))], dtype=np.float32
    )


def _count_duplicates(hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(hashes)
    return np.count_nonzero(sorted_hashes[1:] == sorted_hashes[:-1])
