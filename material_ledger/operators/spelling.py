"""Fuzzy string matching by edit distance, using equi-joins instead of all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_EDIT_DISTANCE = 2
CHARACTERS_PER_EDIT = 3

# Edits are detected within blocks of this many characters; see ``build_single_edit_edges``.
_BLOCK_SIZE = 64


def fuzzy_join(
    probes_df: DataFrame,
    probe_col: str,
    targets_df: DataFrame,
    target_col: str,
    max_distance: int,
) -> DataFrame:
    """Join texts on Levenshtein ``distance`` up to ``max_distance``; may return duplicate pairs.

    Each target is split into ``max_distance + 1`` segments, so a matching probe contains at least
    one segment unchanged at nearly the same position (Li et al., "Pass-Join", 2011). Only texts
    that share such a segment are compared, with no false negatives. The number of join keys per
    probe does not grow with its length.
    """
    num_segments = max_distance + 1
    start_sql = f"(size * segment DIV {num_segments})"
    length_sql = f"(size * (segment + 1) DIV {num_segments} - {start_sql})"
    explode_segments_sql = f"explode(sequence(0, {max_distance})) AS segment"

    segment_index_df = targets_df.selectExpr(
        "*", f"length({target_col}) AS size", explode_segments_sql
    ).selectExpr(
        "*", f"substring({target_col}, {start_sql} + 1, {length_sql}) AS piece"
    )
    # At least one unchanged segment is preceded by no more edits than segments, and likewise
    # followed by no more edits than segments. This bounds its shift.
    candidates_df = (
        _repartition_for_explode(probes_df)
        .selectExpr(
            "*", f"explode(sequence(-{max_distance}, {max_distance})) AS growth"
        )
        .selectExpr("*", f"length({probe_col}) - growth AS size", explode_segments_sql)
        .selectExpr("*", "explode(sequence(-segment, segment)) AS shift")
        .where(
            f"abs(growth - shift) <= {max_distance} - segment AND {start_sql} + shift >= 0"
        )
        .selectExpr(
            "*",
            f"substring({probe_col}, {start_sql} + shift + 1, {length_sql}) AS piece",
        )
    )
    return (
        candidates_df.join(segment_index_df, ["size", "segment", "piece"])
        .withColumn("distance", F.levenshtein(probe_col, target_col, max_distance))
        .where("distance >= 0")
        .drop("size", "segment", "piece", "growth", "shift")
    )


def find_spelling_candidates(
    texts_df: DataFrame, text_col: str, spellings_df: DataFrame
) -> DataFrame:
    """Join each text to every ``spelling`` within the edit distance allowed for its length."""
    matches_df = fuzzy_join(
        texts_df, text_col, spellings_df, "spelling", MAX_EDIT_DISTANCE
    )
    return matches_df.where(f"distance * {CHARACTERS_PER_EDIT} <= length({text_col})")


def build_single_edit_edges(
    terms_df: DataFrame, node_col: str, text_col: str
) -> DataFrame:
    """Build edges that connect distinct texts if and only if a chain of single edits does.

    A pattern is a text with a gap, created by deleting one character or by marking an insertion
    point. Two texts share a pattern exactly when they are one edit apart. Each is connected to the
    minimum node with that pattern, and a pattern has at most one text per character of the
    alphabet. Text outside the gap's block is hashed, so pattern size stays bounded even for long
    texts.
    """
    blocks_df = (
        _repartition_for_explode(terms_df.select(node_col, text_col))
        .selectExpr(
            f"{node_col} AS node",
            f"{text_col} AS text",
            f"explode(sequence(0, length({text_col}), {_BLOCK_SIZE})) AS at",
        )
        .selectExpr("*", "explode(array(0, 1)) AS left_out")
    )
    block_texts_df = blocks_df.selectExpr(
        "node",
        "left_out",
        f"substring(text, at + 1, {_BLOCK_SIZE} - 1 + left_out) AS core",
        f"""
        if(length(text) - left_out < {_BLOCK_SIZE}, NULL, unhex(sha2(
            concat(at, ':', left(text, at), substring(text, at + {_BLOCK_SIZE} + left_out)), 256))
        ) AS context
        """,
    ).where("length(core) >= left_out")
    patterns_df = block_texts_df.selectExpr(
        "*", "explode(sequence(0, length(core) - left_out)) AS gap"
    ).selectExpr(
        "node", "context", "gap", "overlay(core, '', gap + 1, left_out) AS rest"
    )
    min_node = F.min("node").over(Window.partitionBy("rest", "gap", "context"))
    return patterns_df.select("node", min_node.alias("least")).where("node != least")


def _repartition_for_explode(df: DataFrame) -> DataFrame:
    """Use all shuffle partitions: Spark sizes tasks by input, but each row explodes into dozens."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *df.columns)
