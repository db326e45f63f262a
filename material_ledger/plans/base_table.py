"""The base table (one row per article and country): inputs, matched/unmatched split and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from material_ledger.functions.components import format_components, is_matched
from material_ledger.functions.weights import QUANTITY
from material_ledger.operators import (
    allocation,
    audits,
    composition,
    declarations,
    volumes,
)
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.tables import Source, open_tables


def period_quantities(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum sales and net despatches per article and country over the reporting period."""
    return volumes.period_quantities(
        open_tables(spark, source)["article_day"], settings
    )


def article_weights(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each article's supplier id, raw unit weight and weight capped at a plausible limit."""
    articles = open_tables(spark, source)["articles"]
    weights = volumes.article_weights(articles, settings.weight_cap_grams)
    return weights.select("article_id", *volumes.WEIGHT_COLUMNS)


def enrich_with_articles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join article descriptions to the period quantities, sorted by article and country."""
    tables = open_tables(spark, source)
    quantities = volumes.period_quantities(tables["article_day"], settings)
    descriptions = tables["articles"].select("article_id", *volumes.DESCRIPTION_COLUMNS)
    enriched = volumes.enrich_with_articles(quantities, descriptions)
    return enriched.orderBy("article_id", "country_code")


def combine_article_facts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join descriptions, material texts and weights to the period quantities, keeping all facts."""
    ledger = Ledger(spark, source, settings)
    return volumes.build_base_report(ledger.base(ledger.materials))


def split_matched(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag base rows with a recognised material and register the matched and unmatched views."""
    base = Ledger(spark, source, settings).parsed_base
    composition.split_matched(base)
    return base.select(
        "article_id", "country_code", QUANTITY, is_matched().alias("is_matched")
    )


def matched_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the matched base rows with their labels and parsed components."""
    return audits.matched_audit(
        Ledger(spark, source, settings).parsed_base.where(is_matched())
    )


def unmatched_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the base rows with missing or unparseable labels so they can be corrected."""
    return audits.unmatched_audit(
        Ledger(spark, source, settings).parsed_base.where(~is_matched())
    )


def control_counts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute control counts to validate a run and register the matched and unmatched views."""
    base = Ledger(spark, source, settings).parsed_base
    composition.split_matched(base)
    return audits.control_counts(base, settings.business_model)


def alias_usage_count(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the base rows that depend on a material alias."""
    return audits.count_alias_usage(Ledger(spark, source, settings).parsed_base)


def filter_business_model(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the matched base rows for the configured business model, before scope filtering."""
    matched = Ledger(spark, source, settings).parsed_base.where(is_matched())
    return allocation.filter_business_model(matched, settings.business_model).select(
        "article_id", "country_code", QUANTITY, format_components().alias("components")
    )


def apply_scope(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the base rows whose category and supplier are both in scope, regardless of label."""
    ledger = Ledger(spark, source, settings)
    in_scope = ledger.listed_articles.join(ledger.quantities, "article_id")
    return in_scope.select(*declarations.LINE_COLUMNS)
