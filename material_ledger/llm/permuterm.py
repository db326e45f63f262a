"""Group spelling variants under a canonical form using a sorted permuterm index.

Each word is suffixed with a terminator and indexed under all its rotations. In the rotation that
ends with the edited character, the prefix is unaffected by the edit: ``colour`` becomes
``r$colo`` + ``u``. The index range for that prefix contains every word with a substitution at that
position, plus ``r$colo`` itself, the word with that character deleted. A single scan of the ranges
therefore finds all neighbours at edit distance 1. A range has at most one word per character of
the alphabet, and is aggregated rather than expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from material_ledger.llm.batches import flat_map
from material_ledger.llm.corpus import lower_ascii, null_to_empty
from material_ledger.operators.lookup import Lookup
from material_ledger.sources.scratch import materialize

LETTER = r"[A-Za-zÀ-ÿ]"
# Longer prefixes are hashed to keep the total size of a word's rotations linear in its length.
MAX_PLAIN_PREFIX = 64

# Sentinel bytes that never occur in valid UTF-8.
_TERMINATOR, _DIGEST_MARK = b"\xff", b"\xfe"


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of Latin-1 letters, lowercasing A-Z.

    Null and empty texts yield no rows, long texts are not truncated, and duplicate rows count
    separately. Ids may be null, and other columns are ignored.
    """
    tokens = F.regexp_extract_all(
        null_to_empty("text"), F.lit(f"{LETTER}{{{min_length},}}+"), 0
    )
    return docs.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id", lower_ascii("run").alias("word")
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
) -> DataFrame:
    """Return a row per ``word`` with at least ``min_length`` code points and ``min_count`` uses.

    Neighbours differ by one inserted, deleted or substituted code point. ``n`` is the word's
    frequency and ``n_near`` its neighbour count. ``form`` is its most frequent neighbour, with ties
    broken by ascending code point, if that is at least ``dominance`` times as frequent; otherwise
    ``form`` and ``form_n`` are null. ``root`` is the group's canonical spelling, found by following
    ``form`` transitively.

    Null words and other columns are ignored. Words may have any length, and empty input yields
    no rows.
    """
    if dominance <= 1:
        raise ValueError("a form must be more common than its variants")
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    frequent = materialize(
        counts.where(f"n >= {min_count} AND length(word) >= {min_length}")
    )
    # Assign ids in rank order, so the minimum id in any group identifies its top-ranked word.
    ranked = frequent.orderBy(F.desc("n"), "word")
    words = materialize(ranked.withColumn("id", F.monotonically_increasing_id()))

    form_lookup = Lookup.of(
        words.selectExpr("id AS best", "word AS form", "n AS form_n"), "best"
    )
    neighbours = form_lookup.onto(materialize(_find_neighbours(words)), "id")
    is_dominant = F.col("form_n") >= F.col("n") * dominance
    word_forms = materialize(
        words.join(neighbours, "id", "left").select(
            "word",
            F.when(is_dominant, F.col("form")).alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            F.when(is_dominant, F.col("form_n")).alias("form_n"),
        )
    )
    return word_forms.join(_resolve_roots(word_forms), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def rotations(word: str, skipped: int) -> list[bytes]:
    """Return the word's rotation at each position, omitting ``skipped`` characters there."""
    positions = range(len(word) - skipped + 1)
    if len(word) - skipped <= MAX_PLAIN_PREFIX:
        return [
            word[i + skipped :].encode() + _TERMINATOR + word[:i].encode()
            for i in positions
        ]
    prefix_digests = _rolling_digests(word)
    suffix_digests = _rolling_digests(word[::-1])[::-1]
    return [
        _DIGEST_MARK + suffix_digests[i + skipped] + _TERMINATOR + prefix_digests[i]
        for i in positions
    ]


def _rolling_digests(word: str) -> list[bytes]:
    hasher = blake2b(digest_size=16)
    digests = [hasher.digest()]
    for character in word:
        hasher.update(character.encode())
        digests.append(hasher.digest())
    return digests


def _index_entries(word_id: int, word: str) -> Iterator[tuple]:
    # Deleting any letter in a run of repeats gives the same word, so count only the first.
    is_run_start = [word[i - 1 : i] != character for i, character in enumerate(word)]
    yield word_id, False, rotations(word, skipped=1), is_run_start
    yield word_id, True, rotations(word, skipped=0), [False] * (len(word) + 1)


def _find_neighbours(words: DataFrame) -> DataFrame:
    """Return ``n_near`` per ``id`` with neighbours, and the ``best`` one if any outranks it."""
    entries = flat_map(
        words.select("id", "word"),
        _index_entries,
        "id long, is_whole boolean, prefix array<binary>, deletable array<boolean>",
    ).select("id", "is_whole", F.inline(F.arrays_zip("prefix", "deletable")))

    # Each prefix range contains the longer words and at most one shorter word's full rotation.
    word_id = F.col("id")
    prefix_window = Window.partitionBy("prefix")
    range_stats = entries.repartitionByRange("prefix").withColumns(
        {
            "shorter": F.min(F.when(F.col("is_whole"), word_id)).over(prefix_window),
            "n_inserted": F.count_if("deletable").over(prefix_window),
            "best_inserted": F.min(F.when(F.col("deletable"), word_id)).over(
                prefix_window
            ),
            "n_longer": F.count_if(~F.col("is_whole")).over(prefix_window),
            "best_longer": F.min(F.when(~F.col("is_whole"), word_id)).over(
                prefix_window
            ),
        }
    )
    # best_longer may be the word itself. That is safe: no longer word in the range outranks it.
    matches = range_stats.selectExpr(
        "id",
        "if(is_whole, n_inserted, n_longer - 1 + int(deletable AND shorter IS NOT NULL)) AS n_near",
        "if(is_whole, best_inserted, least(best_longer, shorter)) AS best",
    ).where("n_near > 0")
    return matches.groupBy("id").agg(
        F.sum("n_near").alias("n_near"), F.min("best").alias("best")
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer doubling."""
    roots = word_forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        parent_lookup = Lookup.of(
            roots.selectExpr("word AS root", "root AS further"), "root"
        )
        joined = materialize(parent_lookup.onto(roots, "word"))
        if joined.where("further IS NOT NULL").isEmpty():
            return roots
        roots = joined.selectExpr("word", "nvl(further, root) AS root")
