"""Extraction of material mentions from free text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from material_ledger.operators.composition import Lexicon


def find_mentions(
    texts_df: DataFrame, lexicon: Lexicon, keep_other_words: bool = False
) -> DataFrame:
    """Return one row per material mention in the ``words`` array, including overlapping ones.

    Adds the ``material`` and the mention's zero-based starting ``word_index`` and ``word_count``.
    With ``keep_other_words``, each word that starts no mention and each text without words also
    yields a row, with a null material. ``words`` is retained only on rows for the first word.

    Each word needs one lookup against the first words of the spellings. Its candidate phrase is
    limited to the word count of the longest spelling.
    """
    spellings_df = lexicon.spellings().selectExpr(
        "split(spelling, ' ') AS spelled", "material"
    )
    max_word_count = (
        lexicon.names().selectExpr("coalesce(max(size(split(term, ' '))), 1)").scalar()
    )
    phrases_df = (
        texts_df.select("*", max_word_count.alias("longest"))
        .selectExpr("*", "posexplode_outer(words) AS (word_index, word)")
        .withColumns(
            {
                "phrase": F.expr("slice(words, word_index + 1, longest)"),
                "words": F.expr("if(word_index > 0, NULL, words)"),
            }
        )
    )
    matches_spelling = F.expr(
        "word = spelled[0] AND slice(phrase, 1, size(spelled)) = spelled"
    )
    return (
        phrases_df.join(
            spellings_df, matches_spelling, "left" if keep_other_words else "inner"
        )
        .selectExpr("*", "array_size(spelled) AS word_count")
        .drop("longest", "word", "phrase", "spelled")
    )
