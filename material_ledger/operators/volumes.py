"""Aggregate daily facts into quantities per article and build the base table.

Facts are always aggregated before they are joined. Partial aggregation then reduces skewed keys
(a hot article or many null ids) to a few rows per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from material_ledger.functions.weights import GRAMS, QUANTITY, capped_grams
from material_ledger.operators.properties import with_other_materials_as_text
from material_ledger.settings import Settings

MEASURES = ("actualised_sales_qty", QUANTITY)
DESCRIPTION_COLUMNS = (
    "article_desc",
    "brand_name",
    "brand_line_name",
    "preferred_supplier_name",
    "private_brand_ind",
    "business_model_desc",
    "mcc_1_name",
    "mcc_2_name",
    "mcc_3_name",
    "bss_1_name",
    "bss_2_name",
    "article_type_id",
)
MATERIAL_COLUMNS = ("composition_label", "general_material", "other_materials")
WEIGHT_COLUMNS = ("preferred_supplier_id", GRAMS, f"{GRAMS}_corrected")


def filter_countries(facts: DataFrame, settings: Settings) -> DataFrame:
    """Filter facts to the configured countries."""
    return facts.where(F.col("country_code").isin(*settings.countries))


def filter_period(facts: DataFrame, settings: Settings) -> DataFrame:
    """Filter facts to the reporting period and the configured countries."""
    in_period = F.col("date_date").between(settings.period_start, settings.period_end)
    return filter_countries(facts, settings).where(in_period)


def period_quantities(
    facts: DataFrame, settings: Settings, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Sum the measures per article and country over the period; all-null groups sum to null.

    Countries are summed with conditional aggregates and then exploded into rows. This keeps the
    result partitioned by ``article_id`` only, so downstream joins avoid a second shuffle.
    """
    by_article = filter_period(facts, settings).groupBy("article_id")
    return explode_countries(by_article.agg(country_sums(settings.countries, measures)))


def country_quantities(facts: DataFrame, settings: Settings) -> DataFrame:
    """Sum net units despatched per article and country over the period, treating nulls as 0."""
    return period_quantities(facts, settings, [QUANTITY]).fillna(0, [QUANTITY])


def country_sums(countries: Sequence[str], measures: Sequence[str]) -> Column:
    """Build the aggregate expression ``countries``: an array with a struct of sums per country."""

    def build_country_struct(country: str) -> Column:
        is_country = F.col("country_code") == country
        return F.struct(
            F.lit(country).alias("country_code"),
            F.bool_or(is_country).alias("occurs"),
            *(F.sum(F.when(is_country, F.col(name))).alias(name) for name in measures),
        )

    return F.array(*map(build_country_struct, countries)).alias("countries")


def explode_countries(df: DataFrame) -> DataFrame:
    """Explode the ``countries`` array into rows, dropping countries without facts."""
    exploded = df.selectExpr("*", "inline_outer(countries)")
    return exploded.where("occurs").drop("countries", "occurs")


def net_quantities(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum net units despatched by article and any additional keys, treating nulls as 0."""
    return facts.groupBy("article_id", *keys).agg(
        F.expr(f"coalesce(sum({QUANTITY}), 0) AS {QUANTITY}")
    )


def month_start() -> Column:
    """Truncate the fact date to the first day of its month."""
    return F.trunc("date_date", "month").alias("month_start")


def article_weights(articles: DataFrame, cap_grams: int) -> DataFrame:
    """Fill null weights and numeric supplier ids with 0, and add the capped weight."""
    filled = articles.fillna(0, ["preferred_supplier_id", GRAMS])
    return filled.withColumn(f"{GRAMS}_corrected", capped_grams(cap_grams))


def enrich_with_articles(quantities: DataFrame, articles: DataFrame) -> DataFrame:
    """Left join articles, keeping unknown and null ids; fill null measures and codes with 0."""
    return quantities.join(articles, "article_id", "left").fillna(
        0, [*MEASURES, "private_brand_ind", "article_type_id"]
    )


def combine_article_facts(
    quantities: DataFrame, articles: DataFrame, materials: DataFrame, cap_grams: int
) -> DataFrame:
    """Build the base table by joining descriptions, weights and materials to the quantities."""
    enriched = enrich_with_articles(quantities, article_weights(articles, cap_grams))
    return enriched.join(materials, "article_id", "left")


def build_base_report(base: DataFrame) -> DataFrame:
    """Project the base table to its output schema."""
    return with_other_materials_as_text(base).selectExpr(
        "article_id",
        "country_code",
        *MEASURES,
        *DESCRIPTION_COLUMNS,
        *MATERIAL_COLUMNS,
        *WEIGHT_COLUMNS,
    )
