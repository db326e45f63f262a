"""Tests for the pairwise quality ranker and its filtering threshold."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from material_ledger.llm import quality, queries
from material_ledger.llm.corpus import read_table
from material_ledger.llm.text_features import NUM_STATISTICS, extract_text_features
from tests.llm.builders import documents, prose, table


def junk(seed: int) -> str:
    """Generate deliberately corrupted, low-quality text."""
    words = prose(seed, 80).split()
    return ("!! ".join(words).upper(), " | ".join(words), " ".join(words[:2] * 40))[
        seed % 3
    ]


ROWS = [
    (doc_id, junk(doc_id) if doc_id % 4 == 0 else prose(doc_id, 80))
    for doc_id in range(120)
]
EDGE_CASE_ROWS = [
    (200, None),
    (201, ""),
    (None, prose(7, 80)),
    (202, prose(8, 100_000)),
    ROWS[1],
]


def test_predicts_held_out_labels(spark, medium_data):
    scores = queries.quality_scores(spark, medium_data)
    rows = scores.join(
        read_table(spark, medium_data, "labels"), "doc_id", "left"
    ).collect()
    held_out = [row for row in rows if row.held_out and row.quality is not None]
    assert len(rows) == 1000
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert sum(row.predicted == row.quality for row in held_out) >= 0.96 * len(held_out)


def test_handles_edge_case_rows_and_labels_and_drops_low_quality_documents(spark):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)]
    labels += [(None, 1), (81, None), (999, 0), (1, 1), (2, 0)]
    docs = documents(spark, ROWS + EDGE_CASE_ROWS)
    model = quality.fit_filter_from_labels(
        docs, table(spark, "doc_id long, quality int", labels)
    )
    scores = model.scores().collect()
    accepted = model.keep(docs).collect()

    by_id = {row.doc_id: row.score for row in scores}
    assert len(scores) == len(ROWS + EDGE_CASE_ROWS) and by_id[200] == by_id[201]
    passing = Counter(
        row.doc_id for row in scores if row.score >= quality.MIN_QUALITY_SCORE
    )
    assert Counter(row.doc_id for row in accepted) == passing
    assert passing.keys() >= {None, *(doc_id for doc_id in range(120) if doc_id % 4)}
    assert sum(doc_id in passing for doc_id in range(0, 120, 4)) <= 1
    assert {row.merit for row in accepted} == {"merit"}
    assert Counter(model.kept().collect()) == Counter(accepted)


def test_fit_is_optimal_and_raw_scores_and_threshold_match_numpy_reference(spark):
    pairs = [(loser + step, loser) for loser in range(0, 120, 4) for step in (1, 2)] + [
        (0, 3)
    ]
    preferences = table(spark, "winner_id long, loser_id long", pairs)
    model = quality.fit_filter_from_preferences(
        documents(spark, ROWS), preferences, reject_share=0.25
    )

    features = np.array(
        [extract_text_features(text.encode()) for _, text in ROWS], float
    )
    differences = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    weights = model.ranker.weights
    scale = np.ones(features.shape[1])
    scale[:NUM_STATISTICS] = (
        np.sqrt(np.mean(differences[:, :NUM_STATISTICS] ** 2, axis=0)) + 0.05
    )
    log_likelihood_gradient = differences.T @ (1 / (1 + np.exp(differences @ weights)))
    assert log_likelihood_gradient == pytest.approx(weights * scale**2, abs=1e-4)

    raw_scores = features @ weights
    assert [row.merit for row in sorted(model.scores().collect())] == pytest.approx(
        raw_scores
    )
    assert {row.doc_id for row in model.kept().collect()} == set(
        np.argsort(raw_scores)[30:]
    )


def test_learns_preferences_not_captured_by_text_statistics(spark):
    topics = ["lorem ipsum dolor", "alpha gamma delta"]
    docs = documents(
        spark, [(n, f"{prose(n, 20)} {topics[n % 2]}") for n in range(400)]
    )
    pairs = [(n, (n + step) % 300) for n in range(1, 300, 2) for step in (1, 3, 5, 7)]
    preferences = table(
        spark, "winner_id long, loser_id long", [*pairs, (None, 1), (1, 999)]
    )
    accepted = (
        quality.fit_filter_from_preferences(docs, preferences, reject_share=0.5)
        .keep(docs)
        .collect()
    )
    assert len(accepted) == 200
    assert sum(row.doc_id % 2 for row in accepted if row.doc_id >= 300) >= 48


def test_preference_pairs_are_capped_distinct_and_correctly_ordered(spark):
    labels = table(
        spark, "doc_id long, quality int", [(n, int(n >= 10)) for n in range(40)]
    )
    pairs = quality.preferences_from_labels(labels, max_pairs=100).collect()
    assert len(set(pairs)) == 100 and all(
        winner >= 10 > loser for winner, loser in pairs
    )


@pytest.mark.parametrize(("share", "cut"), [(0, 1.0), (0.6, 2.0), (0.8, 5.0)])
def test_quantile_is_exact_and_keeps_ties(spark, share, cut):
    raw_scores = table(spark, "merit double", zip([1.0, 2.0, 2.0, 2.0, 5.0]))
    assert quality.raw_score_quantile(raw_scores, share) == cut


@pytest.mark.parametrize("rows", [ROWS[:5], []])
def test_all_documents_pass_without_negative_labels(spark, rows):
    docs = documents(spark, rows)
    model = quality.fit_filter_from_labels(
        docs, table(spark, "doc_id long, quality int", [(1, 1)])
    )
    assert [row.score for row in model.scores().collect()] == [
        quality.MIN_QUALITY_SCORE
    ] * len(rows)
