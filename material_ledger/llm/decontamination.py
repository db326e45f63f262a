"""Detect benchmark items in training documents, including edited or partly paraphrased copies.

A single scan extracts the passages around the benchmark's n-grams, which are joined to the items on
rare seeds (see ``seeding``). Candidate pairs are pruned with a cheap upper bound, then scored by
Smith-Waterman alignment. Passages are deduplicated across documents before scoring.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from material_ledger.llm.alignment import MATCH, align, score_upper_bound
from material_ledger.llm.batches import flat_map, hash_ngrams, hash_words
from material_ledger.llm.bloom import BloomFilter
from material_ledger.llm.corpus import DOCUMENT_KEY, document_key, null_to_empty
from material_ledger.llm.seeding import candidate_pairs
from material_ledger.operators.lookup import Lookup
from material_ledger.sources.scratch import materialize, materialize_lookup

# Longer items are split into chunks with 50% overlap, which bounds the work per alignment.
CHUNK_WORDS = 128

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Latin-1, general and CJK punctuation, then kana and ideographs (one word per character).
_WIDE_CHARACTERS = re.compile(
    r"[\xa0-\xbf\u2000-\u206f\u3000-\u303f\u3040-\u30ff\u3400-\u9fff]"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for selecting candidate passages and accepting them as matches.

    A match must share one n-gram of ``seed_words`` words with the item. The n-gram's frequency
    affects how the match is found but not whether, so results never depend on other documents.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. It is a
    match if it reaches ``min_similarity`` of the item's maximum score or the score of
    ``enough_words`` matching words, with the score of ``min_words`` as a floor. Shorter items must
    appear in full. Items shorter than a seed would match by chance, so they must be a whole line.
    """

    seed_words: int = 3
    min_similarity: float = 0.5
    enough_words: int = 13
    min_words: int = 5

    def needed_score(self, item_length: int) -> float:
        """Return the minimum score required to match an item of ``item_length`` words."""
        required_words = max(
            self.min_words, min(self.min_similarity * item_length, self.enough_words)
        )
        return MATCH * min(required_words, item_length)


def find_matches(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching (document, item) pair, with its best alignment.

    ``items`` has ``item_id`` and ``text``. The result has ``document`` (see ``document_key``),
    ``item_id``, ``score``, ``similarity`` (the score as a fraction of the item's or chunk's maximum
    score), and the document span ``start_word:end_word``. Case and punctuation are ignored.
    Null and empty texts match nothing, and long texts are never truncated. Null ids are treated as
    regular ids, duplicate rows count once, and other columns are ignored. If either input is
    empty, the result is empty.
    """
    chunks = _pieces(items, config)
    passages = _find_candidate_passages(docs, chunks.table, config)
    distinct_passages = passages.select("passage", "words").dropDuplicates(["passage"])
    candidates = materialize(candidate_pairs(passages, chunks.table))
    pairs = chunks.onto(candidates, "passage", "inner").join(
        distinct_passages, "passage"
    )
    alignments = flat_map(
        pairs.select("passage", "item_id", "needed", "piece_words", "words"),
        _verify_candidate,
        "passage long, item_id long, score long, similarity double, start long, end long",
    )
    matches = Lookup.of(alignments, "passage").onto(passages, "document", "inner")
    span_cols = (
        F.expr(f"offset + {bound} AS {bound}_word") for bound in ("start", "end")
    )
    best = F.max(F.struct("score", "similarity", *span_cols)).alias("best")
    return (
        matches.groupBy("document", "item_id")
        .agg(best)
        .select("document", "item_id", "best.*")
    )


def contamination_report(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match, if any, per input row.

    Score ties are broken by the smallest ``item_id``.
    """
    match_cols = "item_id", "score", "similarity", "start_word", "end_word"
    match_summary = (
        find_matches(docs, items, config)
        .groupBy("document")
        .agg(
            F.count("*").alias("n_items"),
            F.min(F.struct(-F.col("score"), *match_cols)).alias("best"),
        )
    )
    doc_keys = docs.select(document_key().alias("document"))
    return doc_keys.join(materialize_lookup(match_summary), "document", "left").select(
        "document.doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        *(f"best.{name}" for name in match_cols),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that match no item, preserving all columns and duplicates."""
    contaminated_keys = materialize_lookup(
        find_matches(docs, items, config).select("document")
    )
    keyed_docs = docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    return keyed_docs.join(contaminated_keys, "document", "anti").select("row.*")


def plain_words(text: str) -> list[bytes]:
    """Tokenize text after NFKC normalization, case folding and punctuation removal."""
    normalized = unicodedata.normalize("NFKC", text).casefold()
    if not normalized.isascii():
        normalized = _WIDE_CHARACTERS.sub(_pad_or_blank_character, normalized)
    return normalized.encode().translate(_PUNCTUATION_TO_SPACE).split()


def _pad_or_blank_character(character: re.Match) -> str:
    return f" {character[0]} " if character[0].isalpha() else " "


def _pieces(items: DataFrame, config: MatchConfig) -> Lookup:
    def chunk_item(item_id: int | None, text: str) -> Iterator[tuple]:
        words = plain_words(text)
        last_start = max(len(words) - CHUNK_WORDS, 0)
        for start in (
            (*range(0, last_start, CHUNK_WORDS // 2), last_start) if words else ()
        ):
            chunk = hash_words(words[start : start + CHUNK_WORDS])
            grams = hash_ngrams(chunk, config.seed_words)
            encoded = _encode_words_and_grams(
                chunk, grams if len(grams) else _hash_line(chunk)
            )
            yield item_id, len(chunk), config.needed_score(len(chunk)), *encoded

    chunks = flat_map(
        items.select("item_id", null_to_empty("text")).distinct(),
        chunk_item,
        "item_id long, length long, needed double, piece_words binary, piece_grams array<long>",
    )
    return Lookup.of(
        chunks.withColumn("piece", F.monotonically_increasing_id()), "piece"
    )


def _find_candidate_passages(
    docs: DataFrame, chunks: DataFrame, config: MatchConfig
) -> DataFrame:
    """Extract each ``passage`` of a ``document`` with its ``offset``, ``words`` and seed ``grams``."""
    seed_filter = BloomFilter.of(
        chunks.select(F.explode("piece_grams").alias("gram")), "gram"
    )
    min_length, max_length = chunks.agg(F.min("length"), F.max("length")).first()
    # A margin of twice the chunk length around a seed allows for as many insertions as words.
    length = config.seed_words
    margin = 2 * (max_length or 0)

    def extract_passages(document: dict, text: str) -> Iterator[tuple]:
        yield from (
            (document, *passage)
            for passage in _extract_seed_windows(seed_filter, length, margin, text)
        )
        if min_length and min_length < length:
            yield from (
                (document, *passage)
                for passage in _extract_seed_lines(seed_filter, length, text)
            )

    passages = flat_map(
        docs.select(document_key(), null_to_empty("text")),
        extract_passages,
        f"document {DOCUMENT_KEY}, offset long, words binary, grams array<long>",
    )
    return materialize(passages.withColumn("passage", F.xxhash64("words", "grams")))


def _extract_seed_windows(
    seed_filter: BloomFilter, length: int, margin: int, text: str
) -> Iterator[tuple]:
    """Yield the window of words around each cluster of seed hits in a text."""
    words = hash_words(plain_words(text))
    grams = hash_ngrams(words, length)
    hits = seed_filter.positions(grams)
    while len(hits):
        cluster, hits = np.split(
            hits, [np.searchsorted(hits, hits[0] + margin, side="right")]
        )
        start = max(int(cluster[0]) - margin, 0)
        yield start, *_encode_words_and_grams(
            words[start : cluster[-1] + margin], grams[cluster]
        )


def _extract_seed_lines(
    seed_filter: BloomFilter, length: int, text: str
) -> Iterator[tuple]:
    """Yield the lines that may exactly match an item shorter than a seed."""
    offset = 0
    for words in filter(None, map(plain_words, text.split("\n"))):
        if len(words) < length and len(
            seed_filter.positions(seed := _hash_line(hash_words(words)))
        ):
            yield offset, *_encode_words_and_grams(hash_words(words), seed)
        offset += len(words)


def _hash_line(words: np.ndarray) -> np.ndarray:
    return np.array([xxh3_64_intdigest(words.tobytes())], np.uint64)


def _encode_words_and_grams(
    words: np.ndarray, grams: np.ndarray
) -> tuple[bytes, np.ndarray]:
    return words.astype(np.uint32).tobytes(), np.unique(grams).view(np.int64)


def _verify_candidate(
    passage_id: int,
    item_id: int | None,
    needed: float,
    piece_words: bytes,
    passage_words: bytes,
) -> Iterator[tuple]:
    chunk = np.frombuffer(piece_words, np.uint32)
    passage = np.frombuffer(passage_words, np.uint32)
    if score_upper_bound(chunk, passage) >= needed:
        score, start, end = align(chunk, passage)
        if score >= needed:
            yield passage_id, item_id, score, score / (MATCH * len(chunk)), start, end
