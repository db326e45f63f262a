"""Column expressions that parse composition labels into parts, percentages and words."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from material_ledger.functions.text import WHITE_SPACE

# These patterns match only from a number's first digit and never backtrack, so long digit
# sequences are processed in linear time.
_INTEGER_PERCENTAGE_PATTERN = r"(?<![0-9])(?>0*(?=[0-9]))([0-9]++)%"
DECIMAL_PERCENTAGE_PATTERN = rf"(?<![0-9])([0-9]++(?:[.,][0-9]++)?+){WHITE_SPACE}*+%"


class LabelFormat(NamedTuple):
    """Parsing functions for a label format. Each takes a column name and returns an expression."""

    parts: Callable[[str], Column]
    number: Callable[[str], Column]
    words: Callable[[str], Column]


def extract_decimal_percentage(text: Column | str) -> Column:
    """Extract the first percentage with a dot as decimal separator, or an empty string if none."""
    return F.replace(
        F.regexp_extract(text, DECIMAL_PERCENTAGE_PATTERN, 1), F.lit(","), F.lit(".")
    )


def _split_integer_label(label: str) -> Column:
    # Split on a single literal character to avoid compiling a regex for every row.
    return F.split(F.replace(label, F.lit("/"), F.lit(",")), ",")


def _extract_integer_number(part: str) -> Column:
    return F.regexp_extract(part, _INTEGER_PERCENTAGE_PATTERN, 1)


def _extract_integer_words(part: Column | str) -> Column:
    return F.trim(F.regexp_replace(part, rf"[\p{{Nd}}%]+|{WHITE_SPACE}+", " "))


def _split_decimal_label(label: str) -> Column:
    return F.split(F.regexp_replace(F.lower(label), "(?<![0-9]),|,(?![0-9])", "/"), "/")


def _extract_decimal_number(part: str) -> Column:
    return extract_decimal_percentage(
        F.regexp_replace(part, r"(?<![0-9])\.|\.(?![0-9])", "")
    )


def _extract_decimal_words(part: str) -> Column:
    return _extract_integer_words(F.translate(part, ".,", ""))


# Format for cleaned labels, used in declarations. Every comma and slash is a delimiter, and a
# percentage is an integer immediately followed by "%", so "97,5% katoen" parses as 5%.
INTEGER_FORMAT = LabelFormat(
    _split_integer_label, _extract_integer_number, _extract_integer_words
)

# Format for raw labels: "97.5%", "97,5%" and "97,5 %" all parse as 97.5.
DECIMAL_FORMAT = LabelFormat(
    _split_decimal_label, _extract_decimal_number, _extract_decimal_words
)
