"""Distributed training and scoring for a Katz backoff language model.

Counts up to five are discounted with Good-Turing. The probability mass freed in a context is
redistributed to its unseen words in proportion to their lower-order probability, with a backoff
weight that normalizes each distribution to exactly one. For unigrams, the freed mass goes to the
unknown word. No n-grams are pruned.

N-grams are sharded by the word preceding the predicted word, which all their contexts share. Each
token is therefore shuffled once and backs off within its shard. To handle skew, a frequent word is
split across shards by the predicted word, and shards with a very frequent n-gram are replicated.

Arrays store one n-gram per column: its context, nearest word first, then the predicted word.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.llm.batches import flat_map, map_rows
from material_ledger.llm.packing import (
    SortedIndex,
    pack_sorted,
    run_starts,
    split_by_first_column,
    count_by_key,
    unpack_sorted,
)
from material_ledger.llm.vocabulary import Vocabulary, WordCounts, resolve_token_ids
from material_ledger.operators.lookup import Lookup
from material_ledger.sources.files import Folder
from material_ledger.sources.scratch import scratch_path

TOKENS_PER_SHARD = 2**21
MIN_SHARDS = 64
MAX_DISCOUNTED_COUNT = 5
# After smoothing, the share of n-grams with a given count decays at least as fast as this power.
MAX_SLOPE = -0.1

_MANIFEST = "model.json"
# Number of frequent-word splits that fit in a shard, and the prime stride between start shards.
_PARTS_PER_SHARD, _STRIDE = 8, 7919
_ENTRIES_PER_PAGE = 2**15
_PAGE_COLUMNS = ["shard", "page", "data"]
_PAGE_SCHEMA = "shard long, page long, data binary"
_TABLE_SCHEMA = f"{_PAGE_SCHEMA}, order long, tokens long"
_NGRAMS, _CONTEXTS, _TOKENS = range(3)


@dataclass(frozen=True)
class KatzModel:
    """A model stored as ``ngrams`` and ``contexts`` tables, partitioned by order and shard."""

    vocabulary: Vocabulary
    folder: str
    shards: int
    discounts: list[list[float]]

    @classmethod
    def fit(
        cls,
        vocabulary: Vocabulary,
        blocks_df: DataFrame,
        order: int = 2,
        target: str | None = None,
    ) -> KatzModel:
        """Train a model on blocks of exactly the documents used to build the vocabulary.

        Pass a new folder as ``target`` to save the model for later loading. Documents are not
        deduplicated. With an empty corpus, every word is unknown and has probability one.
        """
        if order < 2:
            raise ValueError("the order must be 2 or more")
        spark = blocks_df.sparkSession
        words = vocabulary.counts
        folder = target or scratch_path(spark, "katz")
        layout = _ShardLayout(
            words, order, max(MIN_SHARDS, -(-words.tokens // TOKENS_PER_SHARD))
        )

        tokens_df = blocks_df.select("lengths", "codes", "rare_ids")
        partial_counts_df = flat_map(
            tokens_df, layout.count_ngrams, "shard long, data binary"
        )
        by_shard_df = partial_counts_df.repartition("shard").sortWithinPartitions(
            "shard"
        )
        ngrams_df = map_rows(
            by_shard_df, _merge_counts, f"{_TABLE_SCHEMA}, rare array<long>"
        )
        ngrams_df.write.partitionBy("order").parquet(f"{folder}/ngrams")
        ngrams_df = spark.read.schema(ngrams_df.schema).parquet(f"{folder}/ngrams")

        rare_counts_df = (
            ngrams_df.select("order", F.posexplode("rare"))
            .groupBy("order", "pos")
            .sum("col")
        )
        counts_of_counts = [Counter() for _ in range(order)]
        counts_of_counts[0].update(
            dict(zip(words.counts.tolist(), words.words.tolist()))
        )
        for ngram_order, count, num_types in rare_counts_df.collect():
            counts_of_counts[ngram_order - 1][count] = num_types
        model = cls(
            vocabulary,
            folder,
            layout.shards,
            [good_turing(types) for types in counts_of_counts],
        )
        model._store_contexts(ngrams_df)
        if target:
            vocabulary.words.write.parquet(f"{folder}/words")
            manifest = {"shards": model.shards, "discounts": model.discounts}
            Folder(spark, folder).publish_text(_MANIFEST, json.dumps(manifest))
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        """Load a model that was fitted with ``folder`` as its target."""
        manifest = json.loads(Folder(spark, folder).read_text(_MANIFEST))
        return cls(
            Vocabulary(spark.read.parquet(f"{folder}/words")), folder, **manifest
        )

    def score(self, blocks_df: DataFrame) -> DataFrame:
        """Return one row of scores per document, including duplicates and null ids.

        ``score`` is the log10 probability of the full text including its end token, so null or
        empty text is scored on the end token alone. ``n_tokens`` counts those tokens and
        ``n_known`` the ones seen in training. ``base_score`` is a unigram baseline with add-0.5
        smoothing. Blocks contain only ids and words, so other document columns have no effect.
        """
        rules, words = self._rules, self.vocabulary.counts
        ngrams_df = self._table("ngrams", _NGRAMS)
        contexts_df = self._table("contexts", _CONTEXTS)
        num_replicas = F.expr(f"sum(tokens) div {TOKENS_PER_SHARD} AS replicas")
        replica_counts_df = (
            ngrams_df.where("order = 2").groupBy("shard").agg(num_replicas)
        )
        hot_shards = Lookup.of(replica_counts_df.where("replicas > 1"), "shard")
        model_df = hot_shards.onto(ngrams_df.union(contexts_df), "page").withColumn(
            "replica", F.expr("explode(sequence(0, nvl(replicas, 1) - 1))")
        )
        requests_df = flat_map(
            blocks_df.select("block", "lengths", "codes", "rare_ids"),
            partial(rules.layout.route_tokens, dict(hot_shards.table.collect())),
            "shard long, replica long, block string, data binary",
        ).withColumn("kind", F.lit(_TOKENS))
        by_shard_df = (
            model_df.unionByName(requests_df, allowMissingColumns=True)
            .repartition("shard", "replica")
            .sortWithinPartitions("shard", "replica", "kind", "order", "page")
            .select("shard", "replica", "kind", "order", "block", "data")
        )
        partial_sums_df = map_rows(
            by_shard_df, partial(_score_shard, rules), "block string, data binary"
        )
        by_block_df = partial_sums_df.repartition("block").sortWithinPartitions("block")
        scores_df = map_rows(
            by_block_df, _merge_partial_sums, "block string, score array<double>"
        )
        baselines_df = flat_map(
            blocks_df.select("block", "doc_ids", "lengths", "codes", "rare_ids"),
            partial(_score_baseline, words),
            "block string, doc_id array<long>, n_tokens array<long>, n_known array<long>, "
            "base_score array<double>",
        )
        columns = F.arrays_zip("doc_id", "n_tokens", "n_known", "base_score", "score")
        return baselines_df.join(scores_df, "block").select(F.inline(columns))

    @property
    def _rules(self) -> _Discounting:
        layout = _ShardLayout(self.vocabulary.counts, len(self.discounts), self.shards)
        return _Discounting(layout, np.array(self.discounts))

    def _table(self, name: str, kind: int) -> DataFrame:
        reader = self.vocabulary.words.sparkSession.read.schema(_TABLE_SCHEMA)
        return reader.parquet(f"{self.folder}/{name}").withColumn("kind", F.lit(kind))

    def _store_contexts(self, ngrams_df: DataFrame) -> None:
        """Compute and write each context's denominator and backoff weight, lowest order first."""
        rules, lower_order_df = self._rules, None
        for order in range(2, rules.layout.order + 1):
            partial_sums_df = (
                ngrams_df.where(F.col("order") == order)
                .select("data")
                .mapInArrow(
                    partial(rules.context_sums, order),
                    "context array<long>, first_shard long, parts long, "
                    "total long, freed double, covered double",
                )
            )
            sums_df = partial_sums_df.groupBy("context", "first_shard", "parts").agg(
                *(F.sum(name).alias(name) for name in ("total", "freed", "covered"))
            )
            if lower_order_df is None:
                sums_df = sums_df.withColumn("whole", F.lit(rules.word_denominator))
            else:
                denominators_df = lower_order_df.selectExpr(
                    "context AS shorter", "denominator AS whole"
                )
                sums_df = sums_df.withColumn(
                    "shorter", F.slice("context", 1, order - 2)
                )
                sums_df = Lookup.of(denominators_df, "shorter").onto(sums_df, "context")
            # If nothing was discounted, add a pseudocount so unseen words have nonzero probability.
            lower_order_df = sums_df.selectExpr(
                "*",
                "total + int(freed = 0) AS denominator",
                "if(freed = 0, 1, freed) AS spare",
            )
            sharded_df = lower_order_df.selectExpr(
                "context",
                "denominator",
                "log10(spare / denominator * whole / (whole - covered)) AS backoff",
                "explode(sequence(first_shard, first_shard + parts - 1)) AS shard",
            ).withColumn("shard", F.col("shard") % self.shards)
            packed_df = sharded_df.groupBy("shard").applyInArrow(
                _pack_contexts, _PAGE_SCHEMA
            )
            packed_df.write.parquet(f"{self.folder}/contexts/order={order}")


def good_turing(types: Mapping[int, int]) -> list[float]:
    """Return the Katz discount for each count from 0 to ``MAX_DISCOUNTED_COUNT + 1``.

    ``types[c]`` is the number of n-grams seen ``c`` times. In tiny or heavily duplicated corpora,
    these counts are too noisy to give discounts between 0 and 1. They are then smoothed with a
    decreasing power law, as in Gale and Sampson's Simple Good-Turing.
    """
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 2)
    masses = counts * np.array(
        [types.get(count, 0) for count in counts.tolist()], float
    )
    ratios = masses[1:] / np.maximum(masses[:-1], 1)
    if not (masses.all() and (ratios < 1).all()):
        seen = masses > 0
        slope = (
            np.polyfit(*np.log([counts[seen], masses[seen]]), 1)[0]
            if seen.sum() > 1
            else -1
        )
        ratios = (counts[1:] / counts[:-1]) ** min(slope, MAX_SLOPE)
    cutoff_ratio = ratios.prod()
    return [1.0, *((ratios - cutoff_ratio) / (1 - cutoff_ratio)).tolist(), 1.0]


@dataclass(frozen=True)
class _ShardLayout:
    """Assigns n-grams to shards."""

    words: WordCounts
    order: int
    shards: int

    def shard_range(self, previous_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard and the number of shards for each preceding word's n-grams."""
        counts = self.words.of(previous_ids)
        num_splits = (
            counts // (self.words.tokens // (_PARTS_PER_SHARD * self.shards) + 1) + 1
        )
        # No table has entries following an unknown word, so any shard can serve those lookups.
        num_splits = np.where(
            counts > 0, np.minimum(num_splits, self.shards), self.shards
        )
        return previous_ids * _STRIDE % self.shards, num_splits

    def count_ngrams(
        self, lengths: list, codes: bytes, rare_ids: list | None
    ) -> Iterator[tuple]:
        for shard, counts in split_by_first_column(
            count_by_key(self._ngrams(lengths, codes, rare_ids)[:-1])
        ):
            yield shard, pack_sorted(counts)

    def route_tokens(
        self,
        replica_counts: dict,
        block: str,
        lengths: list,
        codes: bytes,
        rare_ids: list | None,
    ) -> Iterator[tuple]:
        for shard, counts in split_by_first_column(
            count_by_key(self._ngrams(lengths, codes, rare_ids))
        ):
            yield shard, crc32(block.encode()) % replica_counts.get(
                shard, 1
            ), block, pack_sorted(counts)

    def _ngrams(self, lengths: list, codes: bytes, rare_ids: list | None) -> np.ndarray:
        """Return each token's shard, n-gram and document index, left-padding with end tokens."""
        ids = resolve_token_ids(codes, rare_ids)
        columns = np.empty((self.order + 2, len(ids)), np.int64)
        columns[-2], columns[-1] = ids, np.repeat(np.arange(len(lengths)), lengths)
        positions = np.arange(len(ids)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        for lag in range(1, self.order):
            columns[lag] = np.where(
                positions < lag, self.words.end_id, np.roll(ids, lag)
            )
        first_shard, num_splits = self.shard_range(columns[1])
        is_unknown = np.maximum(ids, columns[1]) == self.words.distinct
        columns[0] = (
            first_shard + np.where(is_unknown, np.arange(len(ids)), ids) % num_splits
        ) % self.shards
        return columns


class _Discounting:
    """Discounting calculations shared by training and scoring."""

    def __init__(self, layout: _ShardLayout, discounts: np.ndarray) -> None:
        self.layout, self._discounts = layout, discounts
        words = layout.words
        freed_mass = float(
            (words.counts - self.discounted(1, words.counts)) @ words.words
        )
        self.word_denominator = words.tokens + (freed_mass == 0)
        self._unknown_count = freed_mass or 1.0

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts * self._discounts[order - 1].take(counts, mode="clip")

    def word_log_probabilities(self, ids: np.ndarray) -> np.ndarray:
        counts = self.discounted(1, self.layout.words.of(ids))
        return np.log10(
            np.where(counts > 0, counts, self._unknown_count) / self.word_denominator
        )

    def context_sums(
        self, order: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the count, freed mass and lower-order mass of seen words per page and context."""
        for data in (data for batch in batches for data in batch["data"]):
            page = unpack_sorted(data.as_py())
            ngrams, counts = page[:order], page[order]
            backoff_counts = (
                page[order + 1] if order > 2 else self.layout.words.of(ngrams[-1])
            )
            starts = run_starts(ngrams[:-1])
            first_shard, num_splits = self.layout.shard_range(ngrams[0, starts])
            offsets = np.arange(len(starts) + 1) * (order - 1)
            yield pa.record_batch(
                {
                    "context": pa.ListArray.from_arrays(
                        offsets, ngrams[:-1, starts].T.ravel()
                    ),
                    "first_shard": first_shard,
                    "parts": num_splits,
                    "total": np.add.reduceat(counts, starts),
                    "freed": np.add.reduceat(
                        counts - self.discounted(order, counts), starts
                    ),
                    "covered": np.add.reduceat(
                        self.discounted(order - 1, backoff_counts), starts
                    ),
                }
            )


class _Shard:
    """One model shard, held in memory by a task."""

    def __init__(self, rules: _Discounting) -> None:
        self._rules, self._tables = rules, {}

    def add(self, kind: int, order: int, columns: np.ndarray) -> None:
        num_key_columns = order if kind == _NGRAMS else order - 1
        index = SortedIndex(
            columns[:num_key_columns], self._rules.layout.words.distinct + 1
        )
        self._tables[kind, order] = index, np.pad(
            columns[num_key_columns:], ((0, 0), (0, 1))
        )

    def document_sums(self, packed_tokens: bytes) -> bytes:
        columns = unpack_sorted(packed_tokens)
        doc_indices, counts = columns[-2:]
        sums = np.bincount(doc_indices, self.log_probabilities(columns[:-2]) * counts)
        unique_indices = np.flatnonzero(np.bincount(doc_indices))
        return pack_sorted(
            np.vstack([unique_indices, sums[unique_indices].view(np.int64)])
        )

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return log10 probabilities, discounting seen n-grams and backing off for unseen ones."""
        order = len(ngrams)
        if order == 1:
            return self._rules.word_log_probabilities(ngrams[0])
        (counts,) = self._look_up(_NGRAMS, order, ngrams, values=1)
        denominators, backoffs = self._look_up(_CONTEXTS, order, ngrams[:-1], values=2)
        seen = counts > 0
        log_probs = backoffs.view(np.float64)
        log_probs[seen] = np.log10(
            self._rules.discounted(order, counts[seen]) / denominators[seen]
        )
        log_probs[~seen] += self.log_probabilities(
            _truncate_context(ngrams.compress(~seen, axis=1))
        )
        return log_probs

    def _look_up(
        self, kind: int, order: int, keys: np.ndarray, values: int
    ) -> np.ndarray:
        """Return the stored values for each key, or zeros for missing keys."""
        if (kind, order) not in self._tables:
            return np.zeros((values, keys.shape[1]), np.int64)
        index, stored_values = self._tables[kind, order]
        return stored_values[:values].take(index.find(keys), axis=1)


def _truncate_context(ngrams: np.ndarray) -> np.ndarray:
    """Drop the most distant word of the context."""
    return np.delete(ngrams, -2, axis=0)


def _merge_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Merge each shard's partial counts and derive the lower-order counts from them.

    For orders above two, each n-gram also stores the count of the n-gram it backs off to.
    """

    def merge_buffer(buffer: list[np.ndarray]) -> np.ndarray:
        combined = np.hstack(buffer)
        buffer.clear()
        return count_by_key(combined[:-1], combined[-1])

    for shard, shard_rows in groupby(rows, itemgetter(0)):
        buffer, num_pending = [], 0
        for _, data in shard_rows:
            buffer.append(unpack_sorted(data))
            num_pending += buffer[-1].shape[1]
            if num_pending > TOKENS_PER_SHARD:
                buffer, num_pending = [merge_buffer(buffer)], 0
        ngram_counts = merge_buffer(buffer)
        for order in range(len(ngram_counts) - 1, 1, -1):
            table = ngram_counts
            if order > 2:
                backoff_ngrams = _truncate_context(table[:-1])
                ngram_counts = count_by_key(backoff_ngrams, table[-1])
                indices = SortedIndex(
                    ngram_counts[:-1], int(backoff_ngrams.max()) + 1
                ).find(backoff_ngrams)
                table = np.vstack([table, ngram_counts[-1, indices]])
            for page_number, page in enumerate(_split_pages(table)):
                counts = page[order]
                counts_of_counts = np.bincount(
                    counts[counts <= MAX_DISCOUNTED_COUNT + 1]
                )
                yield shard, page_number, pack_sorted(page), order, int(
                    counts.sum()
                ), counts_of_counts


def _split_pages(columns: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(
        columns, range(_ENTRIES_PER_PAGE, columns.shape[1], _ENTRIES_PER_PAGE)
    )


def _pack_contexts(table: pa.Table) -> pa.Table:
    contexts = (
        table["context"].combine_chunks().flatten().to_numpy().reshape(len(table), -1).T
    )
    values = table["denominator"].to_numpy(), table["backoff"].to_numpy().view(np.int64)
    columns = np.vstack([contexts, *values]).take(np.lexsort(contexts[::-1]), axis=1)
    pages = list(map(pack_sorted, _split_pages(columns)))
    return pa.table(
        [table["shard"][: len(pages)], range(len(pages)), pages], _PAGE_COLUMNS
    )


def _score_shard(rules: _Discounting, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Load each shard's tables, then yield per-document log-probability sums for each block."""
    for _, shard_rows in groupby(rows, itemgetter(0, 1)):
        shard = _Shard(rules)
        for (kind, order), group in groupby(shard_rows, itemgetter(2, 3)):
            if kind == _TOKENS:
                yield from (
                    (block, shard.document_sums(data)) for *_, block, data in group
                )
            else:
                shard.add(
                    kind, order, np.hstack([unpack_sorted(data) for *_, data in group])
                )


def _merge_partial_sums(rows: Iterator[tuple]) -> Iterator[tuple]:
    for block, block_rows in groupby(rows, itemgetter(0)):
        # Sum in a fixed order so floating-point results are deterministic across runs.
        doc_indices, sums = np.hstack(
            [unpack_sorted(data) for _, data in sorted(block_rows)]
        )
        yield block, np.bincount(doc_indices, sums.view(np.float64))


def _score_baseline(
    words: WordCounts,
    block: str,
    doc_ids: list,
    lengths: list,
    codes: bytes,
    rare_ids: list | None,
) -> Iterator[tuple]:
    counts = words.of(resolve_token_ids(codes, rare_ids))
    starts = np.cumsum(lengths) - lengths
    log_probs = np.log10((counts + 0.5) / (words.tokens + 0.5 * (words.distinct + 1)))
    num_known = np.add.reduceat(counts > 0, starts, dtype=np.int64)
    yield block, doc_ids, lengths, num_known, np.add.reduceat(log_probs, starts)
