"""Text cleaning and ASCII folding using native Spark expressions."""

from __future__ import annotations

import json
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, including no-break spaces and the separators U+001C to U+001F.
WHITE_SPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]"

# No character beyond Unicode's first two planes decomposes into ASCII.
_NON_ASCII_CODE_POINTS = range(0x80, 0x20000)

# Private-use characters that serve as placeholders during folding, because ``translate`` only maps
# characters one-to-one. The n-th marker represents the n-th multi-character ASCII expansion.
_MARKERS = range(0xE000, 0xE200)


def clean_text(text: Column | str) -> Column:
    """Lowercase text and remove dots so that ``P.U.`` and ``pu`` compare equal."""
    return F.replace(F.lower(text), F.lit("."))


def strip_white_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace in linear time."""
    return F.regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def fold_to_ascii(text: Column | str) -> Column:
    """Apply NFKD and drop non-ASCII characters: ``Suède™`` becomes ``SuedeTM``.

    Spark has no Unicode normalisation function. Characters fold independently, so a per-character
    lookup gives the same result without a Python worker. ASCII-only strings skip the lookup.
    """
    source_chars, replacements, expansions_json = _build_ascii_mapping()
    expansions = F.from_json(F.lit(expansions_json), "array<string>")
    segments = F.regexp_extract_all(
        F.translate(text, source_chars, replacements),
        F.lit(rf"\p{{ASCII}}+|[\u{_MARKERS[0]:x}-\u{_MARKERS[-1]:x}]"),
        0,
    )
    folded = F.transform(
        segments,
        lambda segment: F.coalesce(
            F.get(expansions, F.ascii(segment) - _MARKERS[0]), segment
        ),
    )
    has_non_ascii = F.octet_length(text) > F.length(text)
    return F.coalesce(F.when(has_non_ascii, F.array_join(folded, "")), text)


def name_key(name: Column | str) -> Column:
    """Normalise a name to a lowercase key without accents, punctuation or whitespace."""
    return F.lower(F.regexp_replace(fold_to_ascii(name), "[^A-Za-z0-9]+", ""))


def extract_ascii_words(text: Column | str) -> Column:
    """Fold text to lowercase ASCII and extract its alphabetic tokens."""
    return F.regexp_extract_all(F.lower(fold_to_ascii(text)), F.lit("[a-z]+"), 0)


def digest(text: Column | str) -> Column:
    """Return a grouping key of at most 32 bytes, to avoid shuffling long strings."""
    is_short = F.octet_length(text) < 32
    return F.when(is_short, F.encode(text, "UTF-8")).otherwise(
        F.unhex(F.sha2(text, 256))
    )


@cache
def _build_ascii_mapping() -> tuple[str, str, str]:
    """Build the two ``translate`` arguments and a JSON array of the marker expansions."""
    replacements, expansions = {}, []
    for char in filter(unicodedata.decomposition, map(chr, _NON_ASCII_CODE_POINTS)):
        ascii_form = "".join(filter(str.isascii, unicodedata.normalize("NFKD", char)))
        if len(ascii_form) == 1:
            replacements[char] = ascii_form
        elif ascii_form:
            replacements[char] = chr(_MARKERS[len(expansions)])
            expansions.append(ascii_form)
    # Markers already present in the input have no replacement, so ``translate`` removes them.
    source_chars = "".join([*replacements, *map(chr, _MARKERS)])
    return source_chars, "".join(replacements.values()), json.dumps(expansions)
