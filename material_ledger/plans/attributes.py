"""Reports on the material attributes in the property table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from material_ledger.operators import properties
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.tables import Source, open_tables

# Lining and sole attributes, pivoted alongside the label and the general material.
SECONDARY_ATTRIBUTES = ("V01 - materiaal voering", "Z01 - material sole")


def discover_property_codes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find material property codes by matching keywords in their Dutch or English descriptions."""
    properties_df = open_tables(spark, source)["article_properties"]
    return properties.discover_property_codes(properties_df, settings.material_keywords)


def select_properties(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the raw property rows for all material codes."""
    properties_df = open_tables(spark, source)["article_properties"]
    codes = properties.discover_property_codes(
        properties_df, settings.material_keywords
    )
    return properties.select_properties(properties_df, codes, settings.label_code)


def clean_properties(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the material property rows with normalized text and attribute names."""
    return Ledger(spark, source, settings).material_properties


def pivot_properties(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot label, general material, lining and sole into columns, with one row per article."""
    attributes = [*properties.main_attributes(settings), *SECONDARY_ATTRIBUTES]
    return properties.pivot_properties(
        clean_properties(spark, source, settings), attributes
    )


def pivot_discovered_properties(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot to one row per article and one column per discovered material code and description."""
    return properties.pivot_properties(clean_properties(spark, source, settings))


def collect_other_materials(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the wide table with all but the two main attributes collected into one column."""
    df = properties.collect_other_materials(
        clean_properties(spark, source, settings), settings
    )
    return properties.with_other_materials_as_text(df)


def article_materials(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per article with its label, general material and other material values."""
    return properties.with_other_materials_as_text(
        Ledger(spark, source, settings).materials
    )


def attribute_coverage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count articles missing both main attributes, grouped by their number of fallback values."""
    return properties.attribute_coverage(Ledger(spark, source, settings).materials)
