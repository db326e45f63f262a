"""Text normalization matches Python's built-in Unicode functions."""

from __future__ import annotations

import sys
import unicodedata

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from material_ledger.functions.text import fold_to_ascii, name_key, strip_white_space
from material_ledger.operators.composition import normalize_terms

CHARACTERS = [
    chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
]


def folded(text: str) -> str:
    return "".join(filter(str.isascii, unicodedata.normalize("NFKD", text)))


def apply(spark, column_fn, texts: list[str | None]) -> list:
    # Without ``coalesce``, Spark would evaluate the local relation during planning, not in a task.
    df = spark.createDataFrame(pa.table({"text": texts})).coalesce(1)
    return [row[0] for row in df.select(column_fn("text")).collect()]


def test_fold_to_ascii_matches_nfkd_for_all_characters(spark):
    texts = [
        "|".join(CHARACTERS[start : start + 500])
        for start in range(0, len(CHARACTERS), 500)
    ]
    assert apply(spark, fold_to_ascii, texts) == [folded(text) for text in texts]


def test_fold_to_ascii_preserves_null_and_empty_string(spark):
    assert apply(spark, fold_to_ascii, [None, ""]) == [None, ""]


def test_strip_white_space_matches_python_strip(spark):
    texts = [f"{char}a{char}b{char}{char}" for char in CHARACTERS[:0x3100]]
    assert apply(spark, strip_white_space, texts) == [text.strip() for text in texts]


def test_name_key_keeps_only_letters_and_digits(spark):
    assert apply(spark, name_key, ["Próef & Zn. B.V. 2", "—"]) == ["proefznbv2", ""]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(" \t\n\x1c\xa0\u200baZèÉİß™®ﬁ％８棉\u0301Σ"), min_size=20, max_size=40
    )
)
def test_normalize_terms_strips_then_lowercases_then_folds_to_ascii(spark, texts):
    rows = normalize_terms(
        spark.createDataFrame(pa.table({"text": texts})), "text"
    ).collect()
    assert [row.normalized for row in rows] == [
        folded(text.strip().lower()) for text in texts
    ]
