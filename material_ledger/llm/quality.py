"""Document quality filter, trained on pairwise preferences and thresholded at a corpus quantile.

The Bradley-Terry model gives each text a raw score (``merit``), here linear in its features. One
text is preferred to another with probability ``sigmoid(difference in raw score)``. Preferences only
define a ranking, so the rejection threshold is set at a quantile of all raw scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from material_ledger.llm.batches import map_text
from material_ledger.llm.bloom import bloom_join
from material_ledger.llm.corpus import document_key
from material_ledger.llm.text_features import (
    NUM_FEATURES,
    NUM_STATISTICS,
    extract_text_features,
)
from material_ledger.operators.ordering import (
    RangePartitionedRows,
    group_total,
    running_total,
)
from material_ledger.sources.scratch import materialize

# The ranker is fitted on a sample of at most this many pairs, about 6 kB each.
MAX_PAIRS = 5000
# Score of a document exactly at the threshold. Rejected documents score lower.
MIN_QUALITY_SCORE = 0.3

_PAIRS_PER_DOCUMENT = 4
_RAW_SCORE_BIN_WIDTH = 0.05
_MAX_LOG_ODDS = 500.0


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model with one weight per text feature."""

    weights: np.ndarray

    def merit(self, text: Column | str = "text") -> Column:
        """Compute the raw score of each full text, treating null as empty."""
        weights = self.weights
        # Round so that identical texts tie even on machines with a different summation order.
        return map_text(
            lambda raw: round(float(extract_text_features(raw) @ weights), 9),
            "double",
            text,
        )


@dataclass(frozen=True)
class QualityFilter:
    """A fitted ranker with its rejection threshold and calibration slope.

    ``cut`` is the minimum raw score to keep, and ``slope`` is the log odds of high quality per unit
    of raw score. ``merits`` holds the ``doc_id``, ``document`` key and ``merit`` of each row in
    ``docs``, the corpus used to set the threshold. Filtering depends only on the full text, so
    identical texts get the same result regardless of id. Other columns are never read, and empty
    input returns no rows.
    """

    ranker: Ranker
    cut: float
    slope: float
    docs: DataFrame
    merits: DataFrame

    def scores(self) -> DataFrame:
        """Return ``doc_id``, ``merit`` and ``score`` (``MIN_QUALITY_SCORE`` at the threshold)."""
        logit_gap = F.least(
            (self.cut - F.col("merit")) * self.slope, F.lit(_MAX_LOG_ODDS)
        )
        score = MIN_QUALITY_SCORE / (
            MIN_QUALITY_SCORE + (1 - MIN_QUALITY_SCORE) * F.exp(logit_gap)
        )
        return self.merits.select("doc_id", "merit", score.alias("score"))

    def kept(self) -> DataFrame:
        """Return the rows of ``self.docs`` that meet the threshold, using precomputed scores."""
        rejected_keys = self.merits.where(F.col("merit") < self.cut).select("document")
        keyed_docs = self.docs.select(
            document_key().alias("document"), F.struct("*").alias("row")
        )
        return bloom_join(keyed_docs, rejected_keys, ["document"], "anti").select(
            "row.*"
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter any DataFrame by the threshold, preserving all columns and avoiding a shuffle."""
        return docs.where(self.ranker.merit() >= self.cut)


def fit_filter_from_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    reject_share: float,
    max_pairs: int = MAX_PAIRS,
) -> QualityFilter:
    """Fit a filter on ``winner_id, loser_id`` pairs that rejects the bottom ``reject_share``."""
    ranker = fit_ranker(docs, preferences, max_pairs)
    raw_scores = _merits(docs, ranker)
    return QualityFilter(
        ranker, raw_score_quantile(raw_scores, reject_share), 1.0, docs, raw_scores
    )


def fit_filter_from_labels(
    docs: DataFrame, labels: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityFilter:
    """Fit a filter on binary ``doc_id, quality`` labels, where 1 is preferred to 0.

    The labels also set the rejection rate, based on the expected number of low-quality documents
    among those predicted to be low quality. Null labels, conflicting labels and labels for missing
    documents are ignored. Unless both classes remain, all documents tie and are kept.
    """
    valid_labels = labels.where("quality IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    labels = materialize(mean_labels.where("quality IN (0, 1)"))
    ranker = fit_ranker(docs, preferences_from_labels(labels, max_pairs), max_pairs)
    raw_scores = _merits(docs, ranker)

    slope, intercept = _calibrate(raw_scores.join(labels, "doc_id"))
    log_odds = F.col("merit") * slope + intercept
    negative_prob = F.when(log_odds < 0, 1 / (1 + F.exp(log_odds))).otherwise(0)
    reject_share = raw_scores.agg(F.avg(negative_prob)).first()[0] or 0.0
    return QualityFilter(
        ranker, raw_score_quantile(raw_scores, reject_share), slope, docs, raw_scores
    )


def preferences_from_labels(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Build positive/negative document pairs: a few per document, up to ``max_pairs`` in total."""

    def sample_class(quality: int, role: str) -> DataFrame:
        sort_keys = F.xxhash64("doc_id"), "doc_id"
        sampled = (
            labels.where(F.col("quality") == quality)
            .orderBy(*sort_keys)
            .limit(max_pairs)
        )
        row_index = (
            F.row_number().over(Window.partitionBy("quality").orderBy(*sort_keys)) - 1
        )
        return sampled.select(
            F.col("doc_id").alias(f"{role}_id"), row_index.alias(role)
        )

    counts = labels.selectExpr("count_if(quality = 1)", "count_if(quality = 0)").first()
    n_pos, n_neg = (min(count, max_pairs) for count in counts)
    n_pairs = min(max_pairs, n_pos * n_neg, _PAIRS_PER_DOCUMENT * max(n_pos, n_neg))
    # Cycle through both samples, offsetting one whenever the pairs would start to repeat.
    pair_indices = labels.sparkSession.range(n_pairs).selectExpr(
        f"id % {n_pos} AS winner",
        f"(id + id div {math.lcm(n_pos, n_neg)}) % {n_neg} AS loser",
    )
    with_winners = pair_indices.join(F.broadcast(sample_class(1, "winner")), "winner")
    return with_winners.join(F.broadcast(sample_class(0, "loser")), "loser").select(
        "winner_id", "loser_id"
    )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    l2_penalty: float = 1.0,
) -> Ranker:
    """Minimize the logistic loss on the feature differences of at most ``max_pairs`` pairs.

    Pairs with a null or unknown id are ignored. If an id has several texts, only one is used.
    """
    id_cols = "winner_id", "loser_id"
    sampled = (
        preferences.select(*id_cols)
        .dropna()
        .orderBy(F.xxhash64(*id_cols), *id_cols)
        .limit(max_pairs)
    )
    pairs = materialize(sampled)
    doc_ids = pairs.select(F.explode(F.array(*id_cols)).alias("doc_id"))
    doc_features = (
        docs.join(F.broadcast(doc_ids), "doc_id", "semi")
        .select(
            "doc_id", map_text(_serialize_features, "binary", "text").alias("features")
        )
        .groupBy("doc_id")
        .agg(F.min("features"))
    )
    differences = _feature_differences(
        sorted(pairs.collect()), dict(doc_features.collect())
    )
    if not len(differences):
        return Ranker(np.zeros(NUM_FEATURES))
    # Leave the many small frequency features unscaled, so they only matter given strong evidence.
    scale = np.ones(NUM_FEATURES)
    scale[:NUM_STATISTICS] = (
        np.sqrt(np.square(differences[:, :NUM_STATISTICS]).mean(axis=0)) + 0.05
    )
    differences /= scale
    wins = np.ones(len(differences))
    return Ranker(_fit_logistic_regression(differences, wins, wins, l2_penalty) / scale)


def raw_score_quantile(raw_scores: DataFrame, fraction: float) -> float:
    """Return the highest ``merit`` with at most ``fraction`` of rows below it, so ties are kept."""
    if not 0 <= fraction <= 1:
        raise ValueError("the share must be from 0 to 1")
    cumulative = RangePartitionedRows.of(
        raw_scores.groupBy("merit").count(), ["merit"]
    ).measure(up_to=running_total("count"), total=group_total("count"))
    candidates = cumulative.rows().where(
        F.expr("up_to - count") <= F.round(F.col("total") * fraction)
    )
    return candidates.agg(F.max("merit")).first()[0] or 0.0


def _serialize_features(text: bytes) -> bytes:
    return extract_text_features(text).tobytes()


def _feature_differences(pairs: list[tuple], features: dict[int, bytes]) -> np.ndarray:
    valid_pairs = [pair for pair in pairs if all(doc_id in features for doc_id in pair)]
    differences = np.empty((len(valid_pairs), NUM_FEATURES))
    for row, pair in zip(differences, valid_pairs):
        np.subtract(
            *(np.frombuffer(features[doc_id], np.float32) for doc_id in pair), out=row
        )
    return differences


def _merits(docs: DataFrame, ranker: Ranker) -> DataFrame:
    key = document_key().alias("document")
    raw_score = ranker.merit().alias("merit")
    return materialize(docs.select("doc_id", key, raw_score))


def _calibrate(labelled_scores: DataFrame) -> tuple[float, float]:
    """Fit the log odds of label 1 on binned raw scores and return the slope and intercept."""
    bins = labelled_scores.groupBy(
        F.round(F.col("merit") / _RAW_SCORE_BIN_WIDTH) * _RAW_SCORE_BIN_WIDTH
    )
    histogram = np.array(sorted(bins.agg(F.sum("quality"), F.count("*")).collect()))
    if len(histogram) < 2:
        return 1.0, 0.0
    bin_scores, positives, totals = histogram.T
    features = np.column_stack([bin_scores, np.ones_like(bin_scores)])
    slope, intercept = _fit_logistic_regression(
        features, positives, totals, np.array([0.1, 1e-6])
    )
    return (float(slope), float(intercept)) if slope > 0 else (1.0, math.inf)


def _fit_logistic_regression(
    features: np.ndarray,
    successes: np.ndarray,
    trials: np.ndarray,
    l2_penalty: float | np.ndarray,
) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method with step halving."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = trials @ np.logaddexp(0, logits) - successes @ logits
        return log_loss + (l2_penalty * weights) @ weights / 2

    weights = np.zeros(features.shape[1])
    while True:
        probs = np.exp(-np.logaddexp(0, -(features @ weights)))
        gradient = features.T @ (trials * probs - successes) + l2_penalty * weights
        weighted = features * np.sqrt(trials * probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted.T @ weighted + l2_penalty * np.eye(len(weights)), gradient
        )
        prev_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights - step)) > prev_loss:
            step /= 2
        weights = weights - step
        if prev_loss - new_loss <= 1e-6 * prev_loss:
            return weights
