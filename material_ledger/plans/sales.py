"""Reconciliation of declared units with units sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.functions.weights import QUANTITY, to_centigrams, total_kilograms
from material_ledger.operators import declarations, volumes
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.tables import Source

_SALES_QUANTITY = "actualised_sales_qty"
# A fact row's contribution to each step of the reconciliation from sold to declared units.
_RECONCILIATION_EXPRESSIONS = {
    "sold_units": _SALES_QUANTITY,
    "sales_only_units": f"if({QUANTITY} IS NULL, {_SALES_QUANTITY}, NULL)",
    "netted_units": f"{_SALES_QUANTITY} - {QUANTITY}",
    "despatch_only_units": f"if({_SALES_QUANTITY} IS NULL, {QUANTITY}, NULL)",
}


def sales_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile units sold with units declared for each declared article and country.

    Netted returns and sales with no despatch quantity are subtracted; despatches with no sales
    quantity are added. ``sales_only_kg`` is the unrounded weight that sales with no despatch
    quantity would add to the declaration.
    """
    ledger = Ledger(spark, source, settings)
    measures = [*_RECONCILIATION_EXPRESSIONS, QUANTITY]
    facts = ledger.facts.withColumns(
        {name: F.expr(expr) for name, expr in _RECONCILIATION_EXPRESSIONS.items()}
    )
    quantities = facts.groupBy("article_id").agg(
        volumes.country_sums(settings.countries, measures)
    )
    listed = ledger.with_compositions(
        ledger.listed_articles.join(quantities, "article_id")
    )
    despatched = volumes.explode_countries(listed).fillna(0, measures)
    return (
        declarations.declared_lines(despatched, settings.business_model)
        .groupBy("article_id", "country_code", "report", *measures)
        .agg(
            total_kilograms("line_cg").alias("total_weight"),
            total_kilograms(to_centigrams(quantity="sales_only_units")).alias(
                "sales_only_kg"
            ),
        )
        .withColumnRenamed(QUANTITY, "declared_units")
    )
