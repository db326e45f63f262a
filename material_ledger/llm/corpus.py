"""Shared corpus helpers for reading tables, tokenizing text and building document keys."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY = "struct<doc_id long, text_hash long>"


def read_table(spark: SparkSession, folder: str | os.PathLike, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{os.fspath(folder).rstrip('/')}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, returning an empty array for null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build a join key that distinguishes documents even when ``doc_id`` is null or duplicated.

    Struct fields are compared null-safely. Only rows with the same id and the same text share a
    key, so a large group of duplicate texts does not become a hot key.
    """
    # Cast to the stored key's type so that a join can reuse the preceding shuffle.
    return F.struct("doc_id", F.xxhash64(null_to_empty("text"))).cast(DOCUMENT_KEY)


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` (CRC-32 of its string form); false if null."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)
