"""Edge-case test data for every rule. The malformed strings and company names are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from material_ledger.sources.schemas import COLUMNS
from tests.builders import article, attribute, edit, fact, label, write_tables

_LABELS = [
    None,
    "",
    " ",
    ",/",
    "0% katoen, 0% wol",
    "000% katoen, 0100% wol",
    "50% katoen, 50% Katoen, 10% cotton",
    "97.5% katoen, 2,5 % wol",
    "1.2.3% wol, 1.,2% katoen, 5 .% acryl",
    "８０％ katoen／２０％ wol, ٣% zijde",
    "100%\u00a0katoen\x1c, \u200bwol, ｌｅｅｒ",
    "50% sterling 925 zilver, 50% sterling\t\tzilver",
    "katoen™, wol®, microﬁber",
    ", ".join(["1% wol"] * 1500),
    "100% katoen, " + "lange uitleg " * 12,
    "100% katoen, " + "lange uitleg " * 11 + "lange uitleh",
]
_DESCRIPTIONS = [
    "",
    None,
    ' "a", b\\',
    "x\r\ny\rz\n",
    "\\N",
    "null",
    "#1 \t",
    "\ufeffé棉",
    '""',
    "\x00",
]
_SUPPLIERS = [
    (1, "Voorbeeld B.V."),
    (2, "VOORBEELD bv"),
    (2, "Proef Ltd."),
    (3, "Próef Ltd"),
    (4, "???"),
    (5, "!!!"),
    (None, "s 1"),
    (6, None),
    (7, "T"),
]


def write_edge_case_tables(folder: Path, base_path: str) -> str:
    """Write a copy of the base dataset with the edge-case rows appended."""
    extra_rows = _edge_case_rows()
    tables = {
        name: pq.read_table(f"{base_path}/{name}.parquet").to_pylist()
        + extra_rows.get(name, [])
        for name in COLUMNS
    }
    return write_tables(folder, **tables)


def _edge_case_rows() -> dict[str, list[dict]]:
    article_ids = range(len(_LABELS))
    weights = [67, None, 0, -1, 250_000, 250_001, 5]
    return {
        "articles": [
            *(
                article(i, 67, article_desc=_DESCRIPTIONS[i % len(_DESCRIPTIONS)])
                for i in article_ids
            ),
            *(
                article(100 + i, grams, mcc_1_name=None)
                for i, grams in enumerate(weights)
            ),
            article(110, business_model_desc=None),
            article(111, business_model_desc="private label"),
            article(112, mcc_3_name="C2"),
            *(
                article(
                    200 + i,
                    preferred_supplier_id=supplier_id,
                    preferred_supplier_name=name,
                )
                for i, (supplier_id, name) in enumerate(_SUPPLIERS)
            ),
            *(
                article(300 + i, 250_000 + i // 9, mcc_3_name="nine alike")
                for i in range(10)
            ),
        ],
        "article_properties": [
            *(label(i, text) for i, text in enumerate(_LABELS)),
            *(label(100 + i, "50% katoen, 50% wol") for i in range(len(weights))),
            label(100, "50% Wol, 50% katoen"),
            label(101, "60% katoen"),
            label(111, "wol"),
            label(200, "8712345678901% katoen"),
            label(999, "wol, onzin"),
            label(None, "katoen"),
            attribute(0, "QBC", "Materiaal.", "Wol"),
            attribute(1, "QBC", "Hoofdmateriaal", "Leer"),
            attribute(1, "V01", None, ""),
            attribute(1, "Z01", None, "rubber"),
            attribute(2, "y02", "Materiaal", "zijde"),
            attribute(2, "`A.b`", "Materiaal (x)", "acryl"),
            attribute(3, None, "Materiaal", "wol"),
        ],
        "article_day": [
            *(fact(i, 15) for i in (*article_ids, *range(100, 113), 999, None)),
            *(fact(i, -15, country="BE") for i in (0, 6, 100, 101)),
            fact(7, None, country="BE"),
            fact(100, 1, "2025-01-01"),
            fact(100, 2, "2025-12-31", loaded="2026-01-05"),
            fact(100, 4, "2024-12-31"),
            fact(100, 8, "2026-01-01"),
            fact(104, 3, loaded="2026-02-01"),
            fact(104, -3, loaded="2026-02-02"),
            fact(105, 1, "2025-06-02"),
            fact(105, 1, None),
            fact(105, 1, country="NL\n"),
            fact(105, 1, country=""),
            fact(105, 1, loaded="2025-05-31T23:59:59"),
            fact(105, 1, loaded="2025-06-08T23:59:59"),
            fact(105, 1, loaded="2025-06-09"),
            fact(105, 1, "0001-01-01"),
            fact(105, 1, "1582-10-10"),
            fact(105, 1, "9999-12-31"),
        ],
        "property_changes": [
            edit(1, 100, "zijde", "2024-03-01"),
            edit(2, 100, "leer", "2024-04-01"),
            edit(4, 105, "linnen", "2025-06-01"),
            edit(3, 105, "acryl", "2025-06-01"),
            edit(3, 105, "acryl", "2025-06-01"),
            edit(5, 105, "wol", "2025-06-01T00:00:00.000001", kind="delete"),
            edit(6, 105, None, "2025-07-01"),
            edit(7, 110, "wol", "2025-01-01", kind="DELETE"),
            edit(8, 998, None, "2025-09-28T02:30:00", kind="delete"),
            edit(9, 106, "zijde", "0001-01-01"),
            edit(10, 106, "leer", "9999-12-31T23:59:59.999999"),
        ],
        "scope_categories": [{"mcc_3_name": name} for name in ("C1", "C1", "C2")],
        "scope_suppliers": [
            {"preferred_supplier_name": name}
            for name in ("S1", "S1", "Proef Ltd.", "--")
        ],
    }
