"""Column expressions for parsing URLs and matching allow/block rules by host and path."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from material_ledger.llm.corpus import lower_ascii, null_to_empty

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, scoped to a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host(url: Column | str) -> Column:
    """Extract the lowercased host from the first ``://`` to ``/``, ``?`` or ``#``; empty if none."""
    return lower_ascii(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if there is no host."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def normalize_host(host: Column | str) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def match_longest_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, or null. Block rules win ties."""
    prefixed_host = F.concat(F.lit("."), host)
    rule_matches = [
        F.when(
            prefixed_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return F.coalesce(*rule_matches, F.lit(None)).cast(
        "struct<rule string, verdict string>"
    )
