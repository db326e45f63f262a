"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

COLUMNS: dict[str, dict[str, str]] = {
    "article_day": {
        "article_id": "bigint",
        "country_code": "string",
        "date_date": "date",
        "actualised_sales_qty": "bigint",
        "net_despatch_qty": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    "articles": {
        "article_id": "bigint",
        "article_desc": "string",
        "brand_name": "string",
        "brand_line_name": "string",
        "preferred_supplier_id": "bigint",
        "preferred_supplier_name": "string",
        "private_brand_ind": "int",
        "business_model_desc": "string",
        "mcc_1_name": "string",
        "mcc_2_name": "string",
        "mcc_3_name": "string",
        "bss_1_name": "string",
        "bss_2_name": "string",
        "article_type_id": "bigint",
        "article_gross_weight_num": "bigint",
    },
    "article_properties": {
        "article_id": "bigint",
        "property_code": "string",
        "property_desc": "string",
        "property_text": "string",
    },
    "property_changes": {
        "change_id": "bigint",
        "article_id": "bigint",
        "property_code": "string",
        "property_desc": "string",
        "property_text": "string",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "material_vocabulary": {"material": "string"},
    "material_aliases": {"alias": "string", "material": "string"},
    "scope_categories": {"mcc_3_name": "string"},
    "scope_suppliers": {"preferred_supplier_name": "string"},
}

# Maps each expected type to the source types that are accepted and cast to it.
_CASTABLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"boolean", "tinyint", "smallint"},
    "date": {"timestamp", "timestamp_ntz"},
    "timestamp_ntz": {"timestamp"},
}

# Measures may also have fractional types, which are cast to double.
_MEASURE_COLUMNS = {
    "actualised_sales_qty",
    "net_despatch_qty",
    "article_gross_weight_num",
}

# These columns are only compared or passed through, so any other source type is kept as is.
_ANY_TYPE_COLUMNS = {
    "article_id",
    "preferred_supplier_id",
    "article_type_id",
    "private_brand_ind",
}

# Required only by jobs that track load times; other jobs work without it.
_OPTIONAL_COLUMNS = {"loaded_at"}


class SchemaError(ValueError):
    """Raised when an input table is missing a required column or has an incompatible type."""


def conform_to_schema(df: DataFrame, table: str, complete: bool = False) -> DataFrame:
    """Select and cast the expected columns, or raise ``SchemaError`` listing every mismatch.

    If ``complete`` is true, optional columns are also required.
    """
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    select_exprs, errors = [], []
    for name, expected_type in COLUMNS[table].items():
        if name not in source_types:
            if complete or name not in _OPTIONAL_COLUMNS:
                errors.append(f"column {name} is missing")
        elif source_types[name] in _CASTABLE_TYPES.get(expected_type, ()):
            select_exprs.append(f"CAST({name} AS {expected_type}) AS {name}")
        elif name in _MEASURE_COLUMNS and source_types[name].startswith(
            ("decimal", "float", "double")
        ):
            select_exprs.append(f"CAST({name} AS double) AS {name}")
        elif source_types[name] == expected_type or name in _ANY_TYPE_COLUMNS:
            select_exprs.append(name)
        else:
            errors.append(
                f"column {name} is {source_types[name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
    return df if select_exprs == df.columns else df.selectExpr(*select_exprs)
