"""Generate candidate pairs of passages and test items using frequency-ranked n-gram seeds.

Rare seeds are joined directly. Joining on a frequent seed, such as the question stem ``which of the
following``, would pair every question with every passage, so rare skip-bigrams must also match.

This introduces no false negatives. An alignment score increases only when a match follows the
previous one with a gap of at most one word on either side, and then by at most ``MATCH``. A copy
must therefore share a skip-bigram at a known minimum number of the item's positions. Positions with
the most frequent bigrams can be excluded from the join, as long as that threshold is lowered by the
same amount and stays above zero. This is the prefix filter used in set similarity joins, extended
to require multiple hits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from material_ledger.llm.alignment import MATCH
from material_ledger.llm.batches import flat_map
from material_ledger.llm.bloom import BloomFilter
from material_ledger.operators.lookup import Lookup
from material_ledger.sources.scratch import materialize

# A seed is rare if it appears in at most this many pieces or at most this many passages. This also
# bounds the number of pairs that rare seeds produce per occurrence.
MAX_RARE_HOLDERS = 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def candidate_pairs(passages: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return distinct ``passage, piece`` candidate pairs that share a seed.

    Every such pair that can reach the piece's ``needed`` score is included. ``passages`` must have
    ``words`` and ``grams`` columns and may contain duplicates. ``pieces`` must have
    ``piece_words`` and ``piece_grams`` columns.
    """
    seeds = pieces.select(F.explode("piece_grams").alias("gram"), "piece")
    passage_grams = passages.select("passage", F.explode("grams").alias("gram"))
    # Seeds found in the same set of pieces, e.g. those of one long stem, need only one check.
    seed_stats = seeds.groupBy("gram").agg(
        F.count("*").alias("pieces"), F.bit_xor(F.xxhash64("piece")).alias("stem")
    )
    shared_seeds = Lookup.of(
        seed_stats.where(F.col("pieces") > MAX_RARE_HOLDERS), "gram"
    )
    hit_counts = (
        shared_seeds.onto(passage_grams, "passage", "inner")
        .groupBy("gram", "stem")
        .count()
    )
    frequent_seeds = Lookup.of(
        hit_counts.where(F.col("count") > MAX_RARE_HOLDERS).drop("count"), "gram"
    )

    rare_seeds = Lookup.of(frequent_seeds.onto(seeds, "piece", "anti"), "gram")
    rare_pairs = rare_seeds.onto(passage_grams, "passage", "inner").select(
        "passage", "piece"
    )
    if frequent_seeds.table.isEmpty():
        return rare_pairs.distinct()

    def with_stems(df: DataFrame, grams: DataFrame, id_col: str) -> DataFrame:
        stems = (
            frequent_seeds.onto(grams, id_col, "inner")
            .groupBy(id_col)
            .agg(F.collect_set("stem"))
        )
        return df.dropDuplicates([id_col]).join(stems, id_col)

    frequent_pairs = _match_on_rare_bigrams(
        with_stems(passages.select("passage", "words"), passage_grams, "passage"),
        with_stems(pieces.select("piece", "needed", "piece_words"), seeds, "piece"),
    )
    return rare_pairs.union(frequent_pairs).distinct()


def build_skip_bigrams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and packed pairs of 32-bit words at distances 1 and 2."""
    words, positions = words.astype(np.uint64), np.arange(len(words))
    bigrams = [words[:-distance] << 32 | words[distance:] for distance in (1, 2)]
    return np.concatenate([positions[:-1], positions[:-2]]), np.concatenate(bigrams)


def _match_on_rare_bigrams(passages: DataFrame, pieces: DataFrame) -> DataFrame:
    schema = "piece long, needed double, stem long, place array<long>, key array<long>"
    piece_keys = materialize(flat_map(pieces, _generate_piece_keys, schema)).select(
        "piece", "needed", "stem", F.inline(F.arrays_zip("place", "key"))
    )
    generate_keys = partial(_generate_passage_keys, BloomFilter.of(piece_keys, "key"))
    passage_keys = materialize(
        flat_map(passages, generate_keys, "passage long, keys array<long>")
    ).select("passage", F.explode("keys").alias("key"))

    key_counts = Lookup.of(passage_keys.groupBy("key").count(), "key")
    positions = (
        key_counts.onto(piece_keys, "piece", "inner")
        .groupBy("piece", "stem", "needed", "place")
        .agg(F.max("count").alias("count"), F.collect_set("key").alias("keys"))
    )
    piece_window = Window.partitionBy("piece", "stem")
    rank = F.row_number().over(piece_window.orderBy(F.desc("count"), "place"))
    min_hits = F.ceil(F.col("needed") / MATCH) - 1
    # Always use half of the pruning budget; use the rest only on bigrams found in most passages.
    is_common = 2 * F.col("count") > F.max("count").over(piece_window)
    prefixes = (
        positions.withColumn(
            "left_out", (rank < min_hits) & ((2 * rank <= min_hits) | is_common)
        )
        .withColumn("hits_needed", min_hits - F.count_if("left_out").over(piece_window))
        .where("NOT left_out")
        .select("piece", "stem", "hits_needed", "place", F.explode("keys").alias("key"))
    )
    return (
        Lookup.of(prefixes, "key")
        .onto(passage_keys, "passage", "inner")
        .groupBy("passage", "piece", "stem", "hits_needed")
        .agg(F.count_distinct("place").alias("hits"))
        .where("hits >= hits_needed")
        .select("passage", "piece")
    )


def _hash_bigrams(stem: int, bigrams: np.ndarray) -> np.ndarray:
    mixed = bigrams * _HASH_MULTIPLIER
    return (mixed ^ mixed >> 32 ^ np.int64(stem).view(np.uint64)) * _HASH_MULTIPLIER


def _generate_piece_keys(
    piece: int, needed: float, words: bytes, stems: Sequence[int]
) -> Iterator[tuple]:
    positions, bigrams = build_skip_bigrams(np.frombuffer(words, np.uint32))
    return (
        (piece, needed, stem, positions, _hash_bigrams(stem, bigrams).view(np.int64))
        for stem in stems
    )


def _generate_passage_keys(
    offered: BloomFilter, passage: int, words: bytes, stems: Sequence[int]
) -> Iterator[tuple]:
    _, bigrams = build_skip_bigrams(np.frombuffer(words, np.uint32))
    keys = np.concatenate([_hash_bigrams(stem, bigrams) for stem in stems])
    yield passage, np.unique(keys[offered.positions(keys)]).view(np.int64)
