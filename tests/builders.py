"""Builders for small input tables. All names and texts are synthetic test data."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from material_ledger.sources.schemas import COLUMNS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

VOCABULARY = (
    "acryl, elastaan, katoen, leer, linnen, lyocell, polyamide, polyester, polyurethaan, "
    "sterling zilver, suede, viscose, wol, zijde, zilver"
).split(", ")
ALIASES = {
    "coated leer": "leer",
    "cotton": "katoen",
    "elastan": "elastaan",
    "lycra": "elastaan",
    "modal": "viscose",
    "nylon": "polyamide",
    "polyamide": "polyamide",
    "polyester": "polyester",
    "pu": "polyurethaan",
    "suede": "suede",
    "tencel": "lyocell",
    "velvet": "fluweel",
    "wool": "wol",
}
_DEFAULT_LISTS = {
    "material_vocabulary": [{"material": name} for name in VOCABULARY],
    "material_aliases": [
        {"alias": alias, "material": name} for alias, name in ALIASES.items()
    ],
    "scope_categories": [{"mcc_3_name": "C1"}],
    "scope_suppliers": [{"preferred_supplier_name": "S1"}],
}


def article(article_id: int, grams: int | None = 1000, **columns: object) -> dict:
    """Build an in-scope private-label article row; `columns` overrides the defaults."""
    return {
        "article_id": article_id,
        "article_gross_weight_num": grams,
        "business_model_desc": "Private label",
        "preferred_supplier_name": "S1",
        "mcc_1_name": "Ladies",
        "mcc_3_name": "C1",
        "bss_2_name": "Tops",
        **columns,
    }


def attribute(
    article_id: int | None, code: str | None, name: str | None, text: str | None
) -> dict:
    return {
        "article_id": article_id,
        "property_code": code,
        "property_desc": name,
        "property_text": text,
    }


def label(article_id: int | None, text: str | None) -> dict:
    return attribute(article_id, "Y02", "Materiaal", text)


def fact(
    article_id: int | None,
    units: int | None,
    day: str | None = "2025-06-01",
    country: str | None = "NL",
    loaded: str = "2026-01-01",
) -> dict:
    return {
        "article_id": article_id,
        "country_code": country,
        "date_date": day and date.fromisoformat(day),
        "actualised_sales_qty": units,
        "net_despatch_qty": units,
        "loaded_at": datetime.fromisoformat(loaded),
    }


def edit(
    change_id: int,
    article_id: int,
    text: str | None,
    changed_at: str,
    kind: str = "upsert",
) -> dict:
    return {
        **label(article_id, text),
        "change_id": change_id,
        "change_type": kind,
        "changed_at": datetime.fromisoformat(changed_at),
        "loaded_at": datetime(2026, 1, 1),
    }


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    fields = [(column, _ARROW_TYPES[dtype]) for column, dtype in COLUMNS[name].items()]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables. Omitted lookup tables get defaults; other omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in COLUMNS:
        path = data_dir / f"{name}.parquet"
        if not path.is_dir():
            pq.write_table(
                arrow_table(name, tables.get(name, _DEFAULT_LISTS.get(name, []))), path
            )
    return str(data_dir)


def append_rows(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Simulate an incremental load by adding a Parquet file to the table's directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows),
        table_dir / f"load-{len(list(table_dir.iterdir()))}.parquet",
    )
