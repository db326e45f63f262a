"""DuckDB reference queries for cross-checking report results.

The queries favour clarity over scalability, using all-pairs comparisons, unpartitioned windows
and 128-bit integers. Each is stored in a ``sql`` folder next to its report and expects the input
tables to be registered as views with the same names.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

# DuckDB has no NFKD normalisation. This approximation covers accents, common ligatures, the trade
# mark sign, the no-break space and full-width characters.
_ASCII_FOLD = r"""coalesce(array_to_string(list_transform(
    string_split(strip_accents(replace(replace(replace(replace(
        \1, '™', 'TM'), 'ﬁ', 'fi'), 'ﬂ', 'fl'), chr(160), ' ')), ''),
    lambda c: CASE
        WHEN unicode(c) < 128 THEN c
        WHEN unicode(c) BETWEEN 65281 AND 65374 THEN chr(unicode(c) - 65248)
    END), ''), '')"""


def get_report_sql(report: Callable) -> str | None:
    """Return a report's reference query, or ``None`` if the report has no SQL equivalent."""
    package = report.__module__.rpartition(".")[0]
    sql_file = package and files(package) / "sql" / f"{report.__name__}.sql"
    if not sql_file or not sql_file.is_file():
        return None
    return with_shared_ctes(sql_file.read_text("utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query and expand its ``ascii_fold`` calls."""
    shared_ctes = (
        files("material_ledger.plans") / "sql" / "shared_tables.sql"
    ).read_text("utf-8")
    return re.sub(
        r"ascii_fold\((\w+)\)",
        _ASCII_FOLD,
        f"{shared_ctes}\nSELECT * FROM (\n{query}\n)",
    )
