"""Tests for the sharded Katz backoff model against a dict-based reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from material_ledger.llm import katz, packing, vocabulary
from material_ledger.llm.katz import KatzModel, good_turing
from material_ledger.llm.vocabulary import Vocabulary
from tests.llm.builders import documents, prose

START = "<start>"
END = "<end>"
UNSEEN = "<unseen>"


def generate_phrase_text(seed: int) -> str:
    rng = random.Random(seed)
    phrase_ids = [int(rng.paretovariate(0.25)) for _ in range(rng.randint(1, 20))]
    return " ".join(f"{prose(phrase_id, 3)} {phrase_id}" for phrase_id in phrase_ids)


TRAIN_ROWS = [
    *((doc_id, generate_phrase_text(doc_id)) for doc_id in [0, *range(200)]),
    (None, "Bala\tBALE"),
    (200, ""),
    (201, "again " * 3000),
]
TEST_ROWS = [
    *((doc_id, generate_phrase_text(doc_id)) for doc_id in range(300, 330)),
    (330, None),
    (331, "Éa new\x0cwords "),
    (332, prose(1, 30_000)),
]


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


class ReferenceKatz:
    def __init__(self, texts: list, order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for context, word in (ngram for text in texts for ngram in self.ngrams(text)):
            for length in range(order):
                self.followers[context[order - 1 - length :]][word] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for context, counts in self.followers.items():
            counts_of_counts[len(context)].update(counts.values())
        self.discounts = list(map(good_turing, counts_of_counts))
        self.distribution = cache(self.distribution)

    def ngrams(self, text: str | None) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokens(text)
        windows = zip(*(padded[offset:] for offset in range(self.order)))
        return [(window[:-1], window[-1]) for window in windows]

    def distribution(self, context: tuple) -> tuple[dict, float]:
        counts = self.followers[context]
        discounts = self.discounts[len(context)]
        discounted = {
            word: count * discounts[min(count, 6)] for word, count in counts.items()
        }
        probs = {
            word: count / (counts.total() + (discounted == counts))
            for word, count in discounted.items()
        }
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        return probs, (1 - sum(probs.values())) / (1 - lower_order_mass)

    def probability(self, context: tuple, word) -> float:
        probs, backoff_weight = self.distribution(context)
        return probs.get(word) or backoff_weight * (
            self.probability(context[1:], word) if context else 1
        )

    def row(self, text: str | None) -> tuple:
        unigrams = self.followers[()]
        counts = [unigrams[word] for word in tokens(text)]
        smoothed_total = unigrams.total() + (len(unigrams) + 1) / 2
        unigram_log_prob = sum(
            math.log10((count + 0.5) / smoothed_total) for count in counts
        )
        log_prob = sum(
            math.log10(self.probability(*ngram)) for ngram in self.ngrams(text)
        )
        return len(counts), sum(map(bool, counts)), unigram_log_prob, log_prob


def assert_scores_match_reference(
    spark, model: KatzModel, train_rows: list, order: int
) -> None:
    rows = train_rows + TEST_ROWS
    actual_rows = model.score(model.vocabulary.encode(documents(spark, rows))).collect()
    reference = ReferenceKatz([text for _, text in train_rows], order)
    texts_by_id = dict(rows)
    assert Counter(row.doc_id for row in actual_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for doc_id, *metrics in actual_rows:
        assert metrics == pytest.approx(reference.row(texts_by_id[doc_id]), rel=1e-9)


def fit(spark, train_rows: list, **options) -> KatzModel:
    vocab = Vocabulary.of(documents(spark, train_rows))
    return KatzModel.fit(vocab, vocab.encode(documents(spark, train_rows)), **options)


def test_discounted_mass_equals_singleton_count():
    counts_of_counts = {1: 10_000, 2: 3000, 3: 1400, 4: 800, 5: 520, 6: 370}
    discounts = good_turing(counts_of_counts)
    assert (
        discounts[1] == pytest.approx((0.6 - 0.222) / (1 - 0.222)) and discounts[6] == 1
    )
    discounted_mass = sum(
        (1 - discounts[count]) * count * freq
        for count, freq in counts_of_counts.items()
    )
    assert discounted_mass == pytest.approx(counts_of_counts[1])


@given(st.dictionaries(st.integers(1, 6), st.integers(0, 10**6)))
def test_discounts_all_low_counts_for_irregular_counts_of_counts(counts_of_counts):
    first, *discounts, last = good_turing(counts_of_counts)
    assert first == last == 1 and all(0 < discount < 1 for discount in discounts)


def test_reference_model_distributions_sum_to_one():
    reference = ReferenceKatz([text for _, text in TRAIN_ROWS], 3)
    words = [*reference.followers[()], UNSEEN]
    assert all(discounts[1] < 1 for discounts in reference.discounts)
    for context in [
        *list(reference.followers)[:200],
        (UNSEEN, b"bala"),
        (b"again", b"again"),
    ]:
        assert sum(
            reference.probability(context, word) for word in words
        ) == pytest.approx(1, abs=1e-9)


def test_bigram_scores_match_reference(spark):
    assert_scores_match_reference(spark, fit(spark, TRAIN_ROWS), TRAIN_ROWS, 2)


def test_reloaded_4gram_model_with_rare_words_and_replicas_matches_reference(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(vocabulary, "MAX_COMMON_WORDS", 20)
    monkeypatch.setattr(katz, "TOKENS_PER_SHARD", 500)
    fit(spark, TRAIN_ROWS, order=4, target=str(tmp_path / "model"))
    assert_scores_match_reference(
        spark, KatzModel.load(spark, f"{tmp_path}/model"), TRAIN_ROWS, 4
    )


def test_empty_model_treats_all_tokens_as_out_of_vocabulary(spark):
    model = fit(spark, [])
    encoded_dfs = [
        model.vocabulary.encode(documents(spark, rows)) for rows in ([], [(1, "a b")])
    ]
    assert model.score(encoded_dfs[0].union(encoded_dfs[1])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


@given(st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 2, st.just(0))))
def test_packing_round_trip_is_lossless(entries):
    columns = np.array(entries, np.int64).reshape(-1, 3).T.copy()
    assert (
        packing.unpack_sorted(packing.pack_sorted(columns)).tolist() == columns.tolist()
    )


@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 7, 2**40])] * 3), min_size=1))
def test_counts_and_looks_up_composite_keys_wider_than_int64(keys):
    expected_counts = sorted(Counter(keys[::2]).items())
    actual_counts = packing.count_by_key(np.array(keys[::2]).T)
    assert actual_counts.T.tolist() == [[*key, count] for key, count in expected_counts]
    index_by_key = {key: i for i, (key, _) in enumerate(expected_counts)}
    actual_indices = packing.SortedIndex(actual_counts[:-1], 2**40 + 1).find(
        np.array(keys).T
    )
    assert actual_indices.tolist() == [index_by_key.get(key, -1) for key in keys]
