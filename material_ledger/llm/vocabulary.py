"""Build a frequency-ranked vocabulary and encode documents as blocks of token ids.

Text is split on ASCII whitespace, A to Z are lowercased, and one end token is appended to each
document. There is no minimum frequency: every word is included.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from material_ledger.llm.corpus import null_to_empty
from material_ledger.llm.packing import pack, run_starts, unpack
from material_ledger.sources.scratch import materialize, materialize_lookup

# End-of-document marker, which cannot collide with a real word.
END_TOKEN = ""
# Maximum words in the broadcast lookup, at 12 bytes each. Rarer words get their ids from a join.
MAX_COMMON_WORDS = 2**22

_BLOCK_BYTES = 6 * 2**20
_COUNTS_PER_MERGE = 2**21
_SPARK_HASH_SEED = 42
_ROW_BITS = 33


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded word counts. Ids are ordered by count, so each distinct count is one run.

    A corpus of ``n`` tokens has fewer than ``sqrt(2 n)`` distinct counts.
    """

    counts: np.ndarray
    words: np.ndarray
    end_id: int

    @property
    def distinct(self) -> int:
        """The vocabulary size, which is also the out-of-vocabulary id."""
        return int(self.words.sum())

    @property
    def tokens(self) -> int:
        """The total number of tokens."""
        return int(self.counts @ self.words)

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the corpus frequency of each word id."""
        return np.append(self.counts, 0)[
            np.searchsorted(self.words.cumsum(), ids, side="right")
        ]


@dataclass(frozen=True)
class Vocabulary:
    """A table of ``word``, ``count`` and ``id``, where id 0 is the most frequent word."""

    words: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> Vocabulary:
        """Build a vocabulary from documents. A null or empty text contributes only an end token."""
        texts = docs.select(null_to_empty("text").alias("text"))
        partial_counts = texts.mapInArrow(_count_tokens, "word string, count long")
        sort_keys = F.desc("count"), "word"
        ranked = materialize(
            partial_counts.groupBy("word")
            .agg(F.sum("count").alias("count"))
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .selectExpr(
                "*",
                "spark_partition_id() AS slice",
                f"monotonically_increasing_id() % {2**_ROW_BITS} AS place",
            )
        )
        window = Window.partitionBy(F.lit(0)).orderBy("slice")
        offset = F.sum("count").over(window) - F.col("count")
        partition_offsets = (
            ranked.groupBy("slice").count().select("slice", offset.alias("before"))
        )
        with_offsets = ranked.join(materialize_lookup(partition_offsets), "slice")
        return cls(with_offsets.selectExpr("word", "count", "before + place AS id"))

    @cached_property
    def counts(self) -> WordCounts:
        """The word counts in a form compact enough to send to executors."""
        end_id = F.max(F.when(F.col("word") == END_TOKEN, F.col("id")).otherwise(0))
        histogram = self.words.groupBy("count").agg(F.count("*"), end_id).collect()
        counts, num_words, end_ids = (
            np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 3).T
        )
        return WordCounts(counts, num_words, int(end_ids.sum()))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode and materialize blocks of about a million tokens, without splitting documents.

        The columns are ``block``, ``doc_ids``, ``lengths``, ``codes`` and ``rare_ids``; decode the
        last two with ``resolve_token_ids``. Results of separate calls can safely be unioned.
        """
        texts = docs.select(
            F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
        )
        encoded = texts.mapInArrow(
            partial(_encode, self._common_words),
            "doc_ids array<long>, lengths array<long>, codes binary, rare_words array<string>",
        )
        blocks = materialize(encoded.withColumn("block", F.expr("uuid()")))
        rare_words = blocks.select(
            "block", F.posexplode("rare_words").alias("place", "word")
        )
        with_ids = rare_words.join(self.words, "word", "left").fillna(
            {"id": self.counts.distinct}
        )
        ordered_ids = F.sort_array(F.collect_list(F.struct("place", "id")))["id"]
        rare_ids = materialize_lookup(
            with_ids.groupBy("block").agg(ordered_ids.alias("rare_ids"))
        )
        return blocks.drop("rare_words").join(rare_ids, "block", "left")

    @cached_property
    def _common_words(self) -> Broadcast:
        common = self.words.where(F.col("id") < MAX_COMMON_WORDS)
        table = common.selectExpr("xxhash64(word) AS hash", "int(id) AS id").toArrow()
        hashes = table["hash"].to_numpy().view(np.uint64)
        ids = table["id"].to_numpy()
        order = np.argsort(hashes)
        # A trailing sentinel keeps every binary search in bounds; its id of -1 means not found.
        lookup = np.append(hashes[order], np.uint64(2**64 - 1)), np.append(
            ids[order], np.int32(-1)
        )
        return self.words.sparkSession.sparkContext.broadcast(lookup)


def resolve_token_ids(codes: bytes, rare_ids: list[int] | None) -> np.ndarray:
    """Return the vocabulary id of each token in a block."""
    ids, is_rare = unpack(codes)
    rare_idx = np.flatnonzero(is_rare)
    ids[rare_idx] = np.array(rare_ids or [], np.int64)[ids[rare_idx]]
    return ids


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = run_starts(sizes.cumsum()[None] // _BLOCK_BYTES).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            block = batch[start:end]
            # Append a space so the split ends with one empty string, which is the end token.
            terminated = pc.binary_join_element_wise(
                pc.ascii_lower(block["text"]), END_TOKEN, " "
            )
            yield block, pc.ascii_split_whitespace(
                pc.ascii_ltrim_whitespace(terminated)
            )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(partial_counts).group_by(
            "values", use_threads=False
        )
        return (
            grouped.aggregate([("counts", "sum")])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    pending = []
    for _, tokens in _tokenize_batches(batches):
        pending.append(
            pa.RecordBatch.from_struct_array(tokens.flatten().value_counts())
        )
        if sum(map(len, pending)) >= _COUNTS_PER_MERGE:
            yield from merge_counts(pending)
            pending = []
    if pending:
        yield from merge_counts(pending)


def _encode(
    common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    common_hashes, common_ids = common.value
    long_list_type = pa.list_(pa.int64())
    for block, tokens in _tokenize_batches(batches):
        encoded = tokens.flatten().dictionary_encode()
        words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh64_intdigest, words, repeat(_SPARK_HASH_SEED)), np.uint64
        )
        order = np.argsort(hashes)
        lookup_idx = np.empty_like(order)
        lookup_idx[order] = np.searchsorted(common_hashes, hashes[order])
        ids = np.where(common_hashes[lookup_idx] == hashes, common_ids[lookup_idx], -1)
        is_rare = ids < 0
        ids[is_rare] = np.arange(is_rare.sum())
        codes = np.array([ids, is_rare], np.int64).take(
            encoded.indices.to_numpy(), axis=1
        )
        rare_words = encoded.dictionary.filter(is_rare)
        yield pa.record_batch(
            {
                "doc_ids": pa.array([block["doc_id"].to_pylist()], long_list_type),
                "lengths": pa.array(
                    [tokens.value_lengths().to_pylist()], long_list_type
                ),
                "codes": [pack(codes)],
                "rare_words": pa.ListArray.from_arrays(
                    [0, len(rare_words)], rare_words
                ),
            }
        )
