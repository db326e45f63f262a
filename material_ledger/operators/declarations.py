"""Line items and totals of the two declarations, and the scope lists that filter them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from material_ledger.functions.components import is_matched
from material_ledger.functions.lists import is_in_list
from material_ledger.functions.weights import (
    QUANTITY,
    to_centigrams,
    gross_centigrams,
    to_kilograms,
    round_line_weight,
)
from material_ledger.operators.allocation import has_business_model

REPORTS = ("matched", "unmatched")
LINE_KEY = ("article_id", "country_code", "material")
LINE_COLUMNS = (
    "mcc_3_name",
    "preferred_supplier_name",
    "article_desc",
    "article_id",
    "business_model_desc",
    "country_code",
    QUANTITY,
)


class Scope(NamedTuple):
    """The categories (``mcc_3_name``) and suppliers (``preferred_supplier_name``) to declare."""

    categories: DataFrame
    suppliers: DataFrame


def apply_scope(rows: DataFrame, scope: Scope) -> DataFrame:
    """Keep rows whose category and supplier both match the scope exactly; nulls never match."""
    return rows.join(scope.categories, "mcc_3_name", "semi").join(
        scope.suppliers, "preferred_supplier_name", "semi"
    )


def flag_scope(rows: DataFrame, scope: Scope) -> DataFrame:
    """Add the ``category_listed`` and ``supplier_listed`` flags."""
    return rows.withColumns(
        {
            "category_listed": is_in_list("mcc_3_name", scope.categories),
            "supplier_listed": is_in_list("preferred_supplier_name", scope.suppliers),
        }
    )


def material_lines(despatched: DataFrame) -> DataFrame:
    """Explode rows with a parsed label, a weight and a quantity into one line per material.

    A row without components yields one line: 100 percent of a null material. ``weight_cg`` is the
    exact weight, and ``line_cg`` is that weight rounded for the declaration.
    """
    return (
        despatched.selectExpr("*", "posexplode_outer(mix) AS (material_index, share)")
        .selectExpr(
            "*",
            "if(share IS NULL, 'unmatched', 'matched') AS report",
            "share.material",
            "coalesce(share.percentage, 100) AS percentage",
        )
        .drop("share")
        .select("*", to_centigrams().alias("weight_cg"))
        .select("*", round_line_weight("weight_cg").alias("line_cg"))
    )


def matched_lines(despatched: DataFrame) -> DataFrame:
    """Return the material lines for rows with a recognised material."""
    return material_lines(despatched.where(is_matched()))


def get_unmatched_lines(despatched: DataFrame) -> DataFrame:
    """Return rows with no recognised material, with their gross weight as ``line_cg``."""
    return despatched.where(~is_matched()).withColumn(
        "line_cg", round_line_weight(gross_centigrams())
    )


def declared_lines(in_scope_df: DataFrame, business_model: str) -> DataFrame:
    """Build lines for one business model's matched rows and all unmatched rows, in one pass."""
    return material_lines(
        in_scope_df.where(has_business_model(business_model) | ~is_matched())
    )


def matched_declaration(lines_df: DataFrame) -> DataFrame:
    """Project matched lines to the schema of the filed declaration."""
    return _with_total_weight(lines_df, "material", *LINE_COLUMNS)


def unmatched_declaration(lines_df: DataFrame) -> DataFrame:
    """Project unmatched lines to the schema of the filed declaration."""
    return _with_total_weight(lines_df, *LINE_COLUMNS)


def select_line_measures(lines_df: DataFrame) -> DataFrame:
    """Select only the key and measures of matched lines, for incrementally updated tables."""
    return _with_total_weight(lines_df, *LINE_KEY, QUANTITY)


def pair_line_versions(lines_df: DataFrame, weight_cg_col: str) -> DataFrame:
    """Pivot two versions of each line, flagged by ``is_new``, into ``old_cg`` and ``new_cg``.

    The weight is null for a version in which the line is missing.
    """
    return lines_df.groupBy(*LINE_KEY).agg(
        F.expr(f"sum({weight_cg_col}) FILTER (WHERE NOT is_new) AS old_cg"),
        F.expr(f"sum({weight_cg_col}) FILTER (WHERE is_new) AS new_cg"),
    )


def declaration_totals(lines_df: DataFrame) -> DataFrame:
    """Sum the rounded lines into one row per report, including empty reports.

    The quantity counts an article's units once for each of its lines.
    """

    def build_report_totals(report: str) -> Column:
        report_filter = f"FILTER (WHERE report = '{report}')"
        return F.struct(
            F.lit(report).alias("report"),
            F.expr(f"count(*) {report_filter} AS line_count"),
            to_kilograms(F.expr(f"sum(line_cg) {report_filter}")).alias("total_weight"),
            F.expr(f"sum({QUANTITY}) {report_filter} AS total_net_despatch"),
        )

    return lines_df.agg(
        F.array(*map(build_report_totals, REPORTS)).alias("totals")
    ).selectExpr("inline(totals)")


def _with_total_weight(lines_df: DataFrame, *columns: str) -> DataFrame:
    return lines_df.select(*columns, to_kilograms("line_cg").alias("total_weight"))
