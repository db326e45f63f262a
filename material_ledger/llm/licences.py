"""Licence detection with a trained paragraph classifier, in native Spark expressions.

Each family has its own logistic regression on word unigrams and bigrams, so a paragraph may have
several labels. An additional regression detects unknown licences. All are calibrated on phrasings
and licences held out from training. A prediction counts only if a template confirms it, and
confirmed predictions are aggregated per document. The model is embedded in the query plan and
paragraphs are scored row by row, so no text is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress, product
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from material_ledger.functions.lists import nested_literal
from material_ledger.llm.corpus import document_key, null_to_empty
from material_ledger.llm.licence_templates import (
    LicenceTemplates,
    non_negated_words,
    extract_ngrams,
    extract_ngrams_local,
    plain_line,
    split_words,
)
from material_ledger.llm.licence_texts import (
    FAMILIES,
    UNKNOWN,
    Example,
    LicenceFamily,
    generate_labelled_paragraphs,
)

# Maximum number of corpus paragraphs sampled as negative examples, at most one per document.
MAX_BACKGROUND_PARAGRAPHS = 2000

# A line break after a sentence or before an empty line, so hard-wrapped notices are not split.
_PARAGRAPH_END = r"\n(?:(?<=[.!?]\r?\n)|(?=[ \t\r]*\n))"
_STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with".split()
)
# Generic licensing words, available as features to every family's regression.
_COMMON_WORDS = frozenset(
    "dual identifier license licensed spdx terms under version".split()
)
_STEPS, _STEP_SIZE, _PENALTY = 200, 0.25, 0.05
_BUCKETS = 1024


@dataclass(frozen=True)
class LicenceModel:
    """A classifier with calibrated n-gram weights for each label, the unknown label first.

    The vocabulary comes only from synthetic paragraphs, so the model does not grow with the corpus.
    """

    labels: list[str]
    weights: dict[str, np.ndarray]
    intercepts: np.ndarray
    templates: LicenceTemplates

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        families: Mapping[str, LicenceFamily] = FAMILIES,
        max_background: int = MAX_BACKGROUND_PARAGRAPHS,
    ) -> LicenceModel:
        """Train on synthetic examples and negatives sampled from the corpus, which may be empty."""
        labels = [UNKNOWN, *families]
        templates = LicenceTemplates(families)
        examples = list(generate_labelled_paragraphs(families))
        train_texts = (example.text for example in examples if not example.held_out)
        ngram_counts = Counter(
            ngram for text in train_texts for ngram in extract_ngrams_local(text)
        )
        candidate_ngrams = sorted(
            ngram
            for ngram in ngram_counts
            if ngram_counts[ngram] > 1 and _content_words(ngram)
        )
        feature_mask = np.array(
            [
                _build_feature_mask(family, candidate_ngrams)
                for family in families.values()
            ]
        )
        # The unknown label uses every feature: its signal is licensing words without family words.
        used_by_any = feature_mask.any(axis=0)
        vocabulary = list(compress(candidate_ngrams, used_by_any))
        feature_mask = np.vstack([used_by_any, feature_mask])[:, used_by_any]

        background = _sample_background(docs, templates, vocabulary, max_background)
        features = _build_indicator_matrix(
            [extract_ngrams_local(example.text) for example in examples] + background,
            vocabulary,
        )
        examples += [Example("", (), i % 5 == 0) for i in range(len(background))]
        targets = _build_indicator_matrix(
            [example.labels for example in examples], labels
        )
        held_out = np.array([example.held_out for example in examples])

        weights, intercepts = _fit_logistic_regressions(
            features[~held_out], targets[~held_out], feature_mask
        )
        slopes, offsets = _fit_platt_scaling(
            features[held_out] @ weights + intercepts, targets[held_out]
        )
        calibrated_weights = zip(vocabulary, (weights * slopes).round(3))
        return cls(
            labels, dict(calibrated_weights), intercepts * slopes + offsets, templates
        )

    def logits(self, ngrams: Column | str) -> Column:
        """Compute the log odds of every label from a paragraph's distinct n-grams."""
        # Spark map lookups are linear scans, so hash the weights into many small maps.
        buckets = [{} for _ in range(_BUCKETS)]
        for ngram, weights in self.weights.items():
            buckets[crc32(ngram.encode()) % _BUCKETS][ngram] = weights.tolist()
        lookup_table = nested_literal(buckets, "array<map<string, array<double>>>")

        def get_weights(ngram: Column) -> Column:
            return F.get(
                lookup_table, (F.crc32(ngram.cast("binary")) % _BUCKETS).cast("int")
            )[ngram]

        return F.aggregate(
            F.array_compact(F.transform(ngrams, get_weights)),
            F.lit(self.intercepts.tolist()),
            lambda acc, weights: F.zip_with(acc, weights, lambda x, y: x + y),
        )

    def findings(self, docs: DataFrame) -> DataFrame:
        """Return one row per paragraph and label with a probability above 0.5.

        The columns are ``document`` (see ``document_key``), the zero-based ``paragraph`` index,
        ``family`` and ``probability``; then the matching ``template`` type, its ``similarity``
        and ``weight``, and whether a template ``confirmed`` the prediction.
        """
        keywords_sql = ", ".join(
            map(repr, sorted(_content_words(" ".join(self.weights))))
        )
        paragraph_texts = F.split(null_to_empty("text"), _PARAGRAPH_END)
        exploded = F.posexplode(paragraph_texts).alias("paragraph", "wording")
        paragraphs_df = docs.select(document_key().alias("document"), "text").select(
            "document", exploded
        )
        tokenised_df = _with_column_once(
            paragraphs_df, "words", split_words(F.col("wording"))
        )
        # Skip paragraphs without a vocabulary keyword, as they have no features.
        candidates_df = tokenised_df.where(
            f"exists(words, word -> word IN ({keywords_sql}))"
        )
        scored_df = _with_column_once(
            candidates_df, "logits", self.logits(extract_ngrams("words"))
        )
        positive_df = scored_df.where("array_max(logits) > 0")

        non_negated_df = _with_line_and_grams(
            positive_df, non_negated_words(F.col("wording"))
        )
        label_logits = F.arrays_zip(
            F.lit(self.labels).alias("family"), F.col("logits").alias("logit")
        )
        predictions_df = non_negated_df.select("*", F.inline(label_logits)).where(
            "logit > 0"
        )
        template_match = self.templates.best_fit(
            F.col("family"), F.col("line"), F.col("grams")
        )
        return _with_column_once(predictions_df, "fit", template_match).selectExpr(
            "document",
            "paragraph",
            "family",
            "1 / (1 + exp(-logit)) AS probability",
            "fit.*",
            "fit.template IS NOT NULL AS confirmed",
        )


def scan_licences(docs: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """Return each input row's ``doc_id``, declared licence ``families`` and primary ``family``.

    The primary ``family`` has the most evidence across paragraphs, with titles weighted highest and
    ties broken by first occurrence. Its highest ``probability`` and ``similarity`` are reported.
    Cross-references to other families within a licence's own text are ignored. ``family`` is
    ``unknown`` if none is found, including for null and empty texts. ``other_licence`` is the
    highest probability of a confirmed licence outside the known families, if any. ``n_unconfirmed``
    counts the predictions that match no template and should be reviewed.

    Texts are never truncated, ids may be null or duplicated, other columns are ignored, and empty
    input returns no rows. If no model is given, one is fitted first.
    """
    model = model or LicenceModel.fit(docs)
    is_confirmed = F.col("confirmed")
    is_known = F.col("family") != UNKNOWN
    evidence_df = (
        model.findings(docs)
        .distinct()
        .groupBy("document", "family")
        .agg(
            F.sum(F.when(is_confirmed, F.expr("weight * probability"))).alias(
                "evidence"
            ),
            F.min(F.when(is_confirmed, F.col("paragraph"))).alias("first"),
            F.max(F.when(is_confirmed, F.col("probability"))).alias("probability"),
            F.max(F.when(is_confirmed, F.col("similarity"))).alias("similarity"),
            F.expr("min(if(template = 'title', paragraph, NULL)) AS title"),
            F.expr("bool_and(template = 'grant') AS only_grants"),
            F.count_if(~is_confirmed & is_known).alias("n_unconfirmed"),
        )
        .withColumn("is_cited", _is_cross_reference(model.templates.families))
    )
    is_declared = (
        is_known & F.isnotnull("evidence") & ~F.col("is_cited").eqNullSafe(True)
    )
    sort_key = F.struct(
        -F.round("evidence"), "first", "family", "probability", "similarity"
    )
    summary_df = evidence_df.groupBy("document").agg(
        F.min(F.when(is_declared, sort_key)).alias("best"),
        F.sort_array(F.collect_list(F.when(is_declared, F.col("family")))).alias(
            "families"
        ),
        F.max(F.when(~is_known, F.col("probability"))).alias("other_licence"),
        F.sum("n_unconfirmed").alias("n_unconfirmed"),
    )
    keys_df = docs.select(document_key().alias("document"))
    return keys_df.join(summary_df, "document", "left").select(
        "document.doc_id",
        F.coalesce("best.family", F.lit(UNKNOWN)).alias("family"),
        "best.probability",
        "best.similarity",
        F.coalesce("families", F.array()).alias("families"),
        "other_licence",
        F.zeroifnull("n_unconfirmed").alias("n_unconfirmed"),
    )


def _is_cross_reference(families: Mapping[str, LicenceFamily]) -> Column:
    """Check if a family appears only in grants after the title of a licence that may cite it."""
    citations = {label: family.cites for label, family in families.items()} | {
        UNKNOWN: list(families)
    }
    cited = nested_literal(citations, "map<string, array<string>>")[
        F.col("family")
    ].alias("cited")
    doc_licences = F.collect_list(F.struct("title", cited)).over(
        Window.partitionBy("document")
    )

    def cites_family(licence: Column) -> Column:
        return (licence["title"] < F.col("first")) & F.array_contains(
            licence["cited"], F.col("family")
        )

    return F.col("only_grants") & F.exists(doc_licences, cites_family)


def _content_words(text: str) -> set[str]:
    return set(text.split()) - _STOP_WORDS


def _build_feature_mask(family: LicenceFamily, vocabulary: Sequence[str]) -> list[bool]:
    """Select generic and family-specific n-grams, so other names cannot penalise the family."""
    names, notices = (
        plain_line(" ".join(texts)) for texts in (family.names, family.notices)
    )
    family_words = {*names.split(), *_content_words(notices)} - _COMMON_WORDS
    return [
        _content_words(ngram) <= _COMMON_WORDS
        or not family_words.isdisjoint(ngram.split())
        for ngram in vocabulary
    ]


def _build_indicator_matrix(
    rows: Sequence[Sequence[str]], columns: Sequence[str]
) -> np.ndarray:
    column_indices = {name: i for i, name in enumerate(columns)}
    matrix = np.zeros((len(rows), len(columns)), np.float32)
    for indicators, row in zip(matrix, rows):
        indicators[[column_indices[name] for name in row if name in column_indices]] = 1
    return matrix


def _fit_logistic_regressions(
    features: np.ndarray, targets: np.ndarray, feature_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one ridge logistic regression per target with Adam; return weights and intercepts."""
    features = np.pad(features, ((0, 0), (0, 1)), constant_values=1)
    feature_mask = np.pad(feature_mask.T, ((0, 1), (0, 0)), constant_values=True)
    weights, first_moment, second_moment = np.zeros(
        (3, *feature_mask.shape), np.float32
    )
    weights[-1] = -5
    for step in range(1, _STEPS + 1):
        gradient = features.T @ ((1 + np.tanh(features @ weights / 2)) / 2 - targets)
        gradient[:-1] += _PENALTY * weights[:-1]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        learning_rate = _STEP_SIZE * (1 - step / _STEPS)
        weights -= (
            learning_rate
            * feature_mask
            * first_moment
            / (np.sqrt(second_moment) + 1e-3)
        )
    return weights[:-1].astype(float), weights[-1].astype(float)


def _fit_platt_scaling(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit Platt slopes and offsets: one pair for the unknown label, one shared by all families."""

    def grid_search(logits: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
        # Smooth the targets to avoid overconfidence on a perfectly separated sample.
        smoothed_targets = np.where(
            is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
        )

        def log_loss(params: tuple[float, float]) -> float:
            scaled = logits * params[0] + params[1]
            return float(np.sum(np.logaddexp(0, scaled) - smoothed_targets * scaled))

        return min(
            product(np.geomspace(0.25, 2, 13), np.linspace(-3, 3, 25)), key=log_loss
        )

    unknown_params = grid_search(logits[:, 0], targets[:, 0] > 0)
    known_params = grid_search(logits[:, 1:], targets[:, 1:] > 0)
    return np.array([unknown_params, *[known_params] * (logits.shape[1] - 1)]).T


def _sample_background(
    docs: DataFrame, templates: LicenceTemplates, vocabulary: list[str], limit: int
) -> list[list[str]]:
    """Return the in-vocabulary n-grams of hash-sampled paragraphs that cannot match a template."""
    hashed_df = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(2**30)).alias("lot"), "text"
    )
    sampled_df = hashed_df.where(F.col("lot") < 2**30 * limit / max(docs.count(), 1))
    paragraphs_df = _with_column_once(
        sampled_df, "paragraphs", F.split(null_to_empty("text"), _PARAGRAPH_END)
    )
    words = split_words(F.expr("paragraphs[int(lot % size(paragraphs))]"))
    candidates_df = _with_line_and_grams(paragraphs_df, words)
    negatives_df = candidates_df.where(
        ~templates.may_fit(F.col("line"), F.col("grams"))
    )
    known_ngrams = F.array_intersect(
        "grams", nested_literal(vocabulary, "array<string>")
    ).alias("known")
    return [
        row.known
        for row in negatives_df.select("lot", known_ngrams)
        .orderBy("lot", "known")
        .take(limit)
    ]


def _with_line_and_grams(df: DataFrame, words: Column) -> DataFrame:
    line = F.expr("concat(array_join(words, ' '), ' ')")
    return _with_column_once(
        _with_column_once(_with_column_once(df, "words", words), "line", line),
        "grams",
        extract_ngrams("words"),
    )


def _with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that Spark computes once per row, instead of inlining it at every use."""
    return df.withColumn(name, F.explode_outer(F.array(value)))
