"""Matched and unmatched declarations, their totals and a reconciliation of excluded weight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.functions.components import is_matched, percentage_sum
from material_ledger.functions.weights import (
    QUANTITY,
    to_centigrams,
    gross_centigrams,
    to_kilograms,
    total_kilograms,
)
from material_ledger.operators import declarations
from material_ledger.operators.allocation import has_business_model
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.tables import Source


def matched_declaration(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Kilograms of each material per listed private-label article and country.

    A line weighs percentage × unit weight × net units, rounded to 2 decimals. Percentages count
    as the label states them, and every line of an article repeats its full quantity.
    """
    return declarations.matched_declaration(
        Ledger(spark, source, settings).matched_lines
    )


def unmatched_declaration(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute whole-article kilograms for unmatched in-scope articles of any business model."""
    ledger = Ledger(spark, source, settings)
    lines = declarations.get_unmatched_lines(ledger.despatched(ledger.listed_articles))
    return declarations.unmatched_declaration(lines)


def declaration_lines(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return both declarations' lines with source ids and the private brand flag for write-back."""
    ledger = Ledger(spark, source, settings)
    in_scope = declarations.apply_scope(ledger.tables["articles"], ledger.scope)
    return declarations.declared_lines(
        ledger.despatched(in_scope), settings.business_model
    ).select(
        "report",
        *declarations.LINE_KEY,
        "preferred_supplier_id",
        "article_type_id",
        "private_brand_ind",
        QUANTITY,
        to_kilograms("line_cg").alias("total_weight"),
    )


def declaration_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the line count, weight and quantity totals filed with each declaration."""
    return declarations.declaration_totals(
        Ledger(spark, source, settings).declared_lines
    )


def country_filing_summary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each country's filing summary: one row per material, plus unmatched and total rows.

    To avoid double counting, the total counts an article and its units on its first line only.
    """
    lines = Ledger(spark, source, settings).declared_lines
    stacked = lines.selectExpr(
        "country_code",
        QUANTITY,
        "line_cg",
        """
        stack(2,
            if(report = 'matched', 'material', 'unmatched'), material, true,
            'total', NULL, coalesce(material_index, 0) = 0
        ) AS (line_type, material, counts)
        """,
    )
    return stacked.groupBy("country_code", "line_type", "material").agg(
        F.count_if("counts").alias("article_count"),
        F.expr(f"sum({QUANTITY}) FILTER (WHERE counts) AS net_units"),
        total_kilograms("line_cg").alias("total_weight"),
    )


def weight_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile despatched and declared weight per country by match status or exclusion reason."""
    ledger = Ledger(spark, source, settings)
    articles = ledger.with_compositions(
        declarations.flag_scope(ledger.articles, ledger.scope)
    )
    bucket = (
        F.when(~F.col("category_listed"), "category_not_listed")
        .when(~F.col("supplier_listed"), "supplier_not_listed")
        .when(~is_matched(), "unmatched")
        .when(has_business_model(settings.business_model), "matched_private_label")
        .otherwise("matched_other_model")
    )
    declared_percentage = F.when(F.col("bucket") == "unmatched", 100).when(
        F.col("bucket") == "matched_private_label", percentage_sum()
    )
    return (
        ledger.quantities.join(
            articles.withColumn("bucket", bucket), "article_id", "left"
        )
        .fillna("unknown_article", ["bucket"])
        .groupBy("country_code", "bucket")
        .agg(
            F.count("*").alias("base_rows"),
            F.sum(QUANTITY).alias(QUANTITY),
            total_kilograms(gross_centigrams()).alias("gross_kg"),
            total_kilograms(to_centigrams(declared_percentage)).alias("declared_kg"),
        )
    )
