"""Tests for permuterm matching against all-pairs comparison. The misspellings are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import pytest

from material_ledger.llm import permuterm
from material_ledger.llm.permuterm import group_spellings, extract_words
from material_ledger.sources import broadcast
from tests.compare import assert_rows
from tests.llm.builders import documents, table, with_clashing_columns


def are_one_edit_apart(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def brute_force(counts: dict[str, int], dominance: float = 5) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if are_one_edit_apart(word, other)]
        for word in counts
    }
    parents = {}
    for word in filter(neighbours.get, counts):
        most_frequent = min(neighbours[word], key=lambda other: (-counts[other], other))
        if counts[most_frequent] >= dominance * counts[word]:
            parents[word] = most_frequent

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    ]


def build_occurrences_df(spark, counts: dict):
    rows = [(word,) for word in Counter(counts).elements()]
    return with_clashing_columns(table(spark, "word string", rows))


@pytest.mark.parametrize(("plain_prefix", "broadcast_bytes"), [(64, 2**22), (3, 0)])
def test_dense_vocabulary_matches_brute_force(
    spark, monkeypatch, plain_prefix, broadcast_bytes
):
    monkeypatch.setattr(permuterm, "MAX_PLAIN_PREFIX", plain_prefix)
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    words = ("".join(rng.choices("aaé$￿🙂", k=rng.randint(0, 6))) for _ in range(900))
    counts = {word: 2 ** min(rng.randrange(8), rng.randrange(8)) for word in words}
    actual = group_spellings(
        build_occurrences_df(spark, counts), min_length=0, min_count=1, dominance=2
    )
    assert_rows(actual, brute_force(counts, dominance=2))


def test_handles_chains_ties_thresholds_and_very_long_words(spark):
    long_word = "ab" * 10_000
    counts = {
        "colours": 625,
        "colour": 125,
        "collour": 25,
        "colloury": 5,
        "colourz": 126,
    }
    counts |= {"ballet": 30, "ballot": 30, "ballat": 6, long_word: 25, long_word[1:]: 5}
    ignored = {"color": 999, "colouur": 4, None: 9}
    actual = group_spellings(build_occurrences_df(spark, counts | ignored))
    assert_rows(actual, brute_force(counts))
    by_word = {row.word: row[1:3] for row in actual.collect()}
    assert (
        by_word["colloury"] == ("collour", "colours")
        and by_word["ballat"][0] == "ballet"
    )
    assert by_word["colourz"] == (None, "colourz")


def test_extracts_words_as_maximal_letter_sequences(spark):
    rows = [(1, "DÉjà-vu×2 Straßenbahn's ŝip"), (None, "Hello"), (None, "Hello")]
    rows += [(2, None), (3, ""), (4, "a " * 100_000 + "last")]
    expected = [
        (1, "dÉjà"),
        (1, "vu×"),
        (1, "straßenbahn"),
        *[(None, "hello")] * 2,
        (4, "last"),
    ]
    assert_rows(extract_words(documents(spark, rows), 3), expected)


def test_empty_input_returns_no_words(spark):
    assert group_spellings(extract_words(documents(spark, []))).collect() == []
