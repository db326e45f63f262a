"""Template matching that confirms a predicted licence, as native Spark expressions.

A licence name alone is only a mention. A paragraph declares a licence if it is that licence's
``title``, if it contains most of a standard ``notice``, or if the name appears in a ``grant`` that
is not negated. Patterns match a normalised line of lower-case words, each followed by one space.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from material_ledger.functions.lists import nested_literal
from material_ledger.llm.licence_texts import AMBIGUOUS_NAMES, UNKNOWN, LicenceFamily

# Minimum fraction of a notice's n-grams that a paragraph must contain.
MIN_SIMILARITY = 0.7
# A notice's weight is its number of matching n-grams; these weights use the same scale.
TITLE_WEIGHT, GRANT_WEIGHT = 60, 10

_GRANT_VERBS = (
    "licensed|released|distributed|published|available|provided|offered|shared"
)
_STRONG_CUE = (
    f"(?:(?:{_GRANT_VERBS}) under|licensed as|license identifier|terms of|^licenses?) "
)
_CUE = "(?:under|governed by|covered by|subject to|shared as) "
_FILLER = (
    "(?:the|a|an|either|both|and|or|of|terms|conditions|licenses?|version|v|v?[0-9]+|only|any|later"
    "|at|your|option|choice|new|clause|international|universal|unported|https?|www) "
)
_GENERIC_LICENCE = r"(?:\S+ ){1,6}?license "
_NEGATION = (
    r"(?:\b(?:not|never|neither|nor|cannot|no\s+longer)|n['’]t)\s+(?!only)"
    r"(?:(?!except|but|and)\w+\s+){0,3}?"
    rf"(?:{_GRANT_VERBS}|dedicated|under|governed|covered|subject)\b"
    r"(?:(?!\bbut\b)[^.;,]){0,120}"
)


def plain_line(text: str) -> str:
    """Normalise a string to space-terminated words, tokenised as in ``split_words``."""
    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    return "".join(f"{word} " for word in words)


def split_words(text: Column) -> Column:
    """Split text into lower-case alphanumeric tokens, normalising "licence" to "license"."""
    normalised = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.array_remove(F.split(normalised, r"[^\p{L}\p{N}]+"), "")


def extract_ngrams_local(text: str) -> list[str]:
    """Return a string's distinct unigrams and bigrams, as ``extract_ngrams`` does for a column."""
    words = plain_line(text).split()
    return sorted({*words, *map(" ".join, pairwise(words))})


def extract_ngrams(words_col: str) -> Column:
    """Return the distinct unigrams and bigrams of an array column of words."""
    next_words = f"slice({words_col}, 2, size({words_col}))"
    bigrams = F.expr(
        f"zip_with({words_col}, {next_words}, (one, other) -> concat(one, ' ', other))"
    )
    return F.array_union(words_col, F.array_compact(bigrams))


def non_negated_words(text: Column) -> Column:
    """Tokenise a paragraph, masking negated clauses such as "not licensed under ..."."""
    return split_words(F.regexp_replace(F.lower(text), _NEGATION, " denied "))


@dataclass(frozen=True)
class LicenceTemplates:
    """Title, grant and notice templates per family, plus generic title and grant templates."""

    families: Mapping[str, LicenceFamily]

    def best_fit(self, label: Column, line: Column, ngrams: Column) -> Column:
        """Return the label's matching ``template`` (or null), ``similarity`` and ``weight``."""
        notices = nested_literal(self._notices, "map<string, array<array<string>>>")[
            label
        ]
        closest = self._closest_notice(ngrams, notices)
        is_known = label != UNKNOWN
        remainder = F.regexp_replace(
            line,
            rf"(?<!\S){_longest_match_pattern(self._names)}(?:{_FILLER}){{0,30}}",
            "",
        )
        is_title = F.when(is_known, self._states(line, self._title, label)).otherwise(
            remainder.rlike(f"^{_GENERIC_LICENCE}(?:version |v?[0-9]|$)")
        )
        is_grant = F.when(is_known, self._states(line, self._grant, label)).otherwise(
            remainder.rlike(_STRONG_CUE + _GENERIC_LICENCE)
        )
        title, grant = (
            F.struct(F.lit(name), F.lit(1.0), F.lit(weight))
            for name, weight in (("title", TITLE_WEIGHT), ("grant", GRANT_WEIGHT))
        )
        is_notice = closest["similarity"] >= MIN_SIMILARITY
        notice = F.struct(
            F.when(is_notice, "notice"),
            F.zeroifnull(closest["similarity"]),
            closest["size"],
        )
        schema = "struct<template string, similarity double, weight int>"
        return (
            F.when(is_title, title.cast(schema))
            .when(is_grant, grant.cast(schema))
            .otherwise(notice.cast(schema))
        )

    def may_fit(self, line: Column, ngrams: Column) -> Column:
        """Check a paragraph for an unambiguous licence name, a strong grant cue or a notice."""
        notices = nested_literal(
            sum(self._notices.values(), []), "array<array<string>>"
        )
        has_notice = (
            self._closest_notice(ngrams, notices)["similarity"] >= MIN_SIMILARITY
        )
        has_name = line.rlike(rf"(?<!\S){self._sure_name}|{_STRONG_CUE}")
        return has_name | has_notice.eqNullSafe(True)

    def _states(self, line: Column, pattern: str, label: Column) -> Column:
        statements = F.array_join(F.regexp_extract_all(line, F.lit(pattern), 0), "")
        names = F.regexp_extract_all(
            statements, F.lit(rf"(?<!\S){_longest_match_pattern(self._names)}"), 0
        )
        label_by_name = nested_literal(self._names, "map<string, string>")
        return F.exists(names, lambda name: label_by_name[name] == label)

    @staticmethod
    def _closest_notice(ngrams: Column, notices: Column) -> Column:
        def score_notice(notice: Column) -> Column:
            overlap = F.size(F.array_intersect(ngrams, notice))
            return F.struct(
                (overlap / F.size(notice)).alias("similarity"), overlap.alias("size")
            )

        return F.array_max(F.transform(notices, score_notice))

    @cached_property
    def _names(self) -> dict[str, str]:
        families = self.families.items()
        return {
            plain_line(name): label
            for label, family in families
            for name in family.names
        }

    @cached_property
    def _notices(self) -> dict[str, list[list[str]]]:
        """The n-grams of each family's notices, excluding notices that name the licence.

        Those are grants, and would match other licences because only the name differs.
        """
        return {
            label: [
                extract_ngrams_local(notice)
                for notice in family.notices
                if not any(name in notice for name in family.names)
            ]
            for label, family in self.families.items()
        }

    @cached_property
    def _sure_name(self) -> str:
        ambiguous = set(map(plain_line, AMBIGUOUS_NAMES)) & self._names.keys()
        unambiguous = self._names.keys() - ambiguous
        qualifier = "(?=license|version |v ?[0-9]|[0-9])"
        return f"(?:{_longest_match_pattern(unambiguous)}|{_longest_match_pattern(ambiguous)}{qualifier})"

    @cached_property
    def _title(self) -> str:
        full_names = (name for name in self._names if name.endswith(" license "))
        return f"^(?:the )?{_longest_match_pattern(full_names)}(?=version |v?[0-9]|copyright |$)"

    @cached_property
    def _grant(self) -> str:
        any_name = _longest_match_pattern(self._names)
        unambiguous_name = self._sure_name
        names_or_fillers = f"(?>{any_name}|{_FILLER}){{0,30}}"
        # These identifiers are only used to grant a licence, so they match in any context.
        cc_names = _longest_match_pattern(
            name for name in self._names if name.startswith(("cc", "creative commons"))
        )
        urls = _longest_match_pattern(
            name for name in self._names if " org licenses " in name
        )
        patterns = (
            f"{_STRONG_CUE}{names_or_fillers}",
            f"{_CUE}{names_or_fillers}?{unambiguous_name}{names_or_fillers}",
            f"^(?:the )?(?={any_name}){names_or_fillers}?{unambiguous_name}{names_or_fillers}$",
            f"^{any_name}(?:or |and ){any_name}{names_or_fillers}$",
            f"{any_name}{names_or_fillers}licensed ",
            f"{cc_names}(?=[0-9])",
            urls,
        )
        return rf"(?<!\S)(?:{'|'.join(patterns)})"


def _longest_match_pattern(phrases: Iterable[str]) -> str:
    """Build an atomic group that matches the longest phrase and never backtracks to a prefix."""
    return f"(?>{'|'.join(sorted(phrases, key=lambda phrase: (-len(phrase), phrase))) or '(?!)'})"
