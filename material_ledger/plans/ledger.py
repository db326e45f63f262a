"""Intermediate DataFrames shared across reports."""

from __future__ import annotations

from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from material_ledger.functions.components import is_matched
from material_ledger.functions.weights import GRAMS, QUANTITY
from material_ledger.operators import (
    allocation,
    changes,
    composition,
    declarations,
    properties,
    volumes,
)
from material_ledger.operators.composition import Lexicon
from material_ledger.operators.declarations import Scope
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.broadcast import broadcast_if
from material_ledger.sources.schemas import COLUMNS
from material_ledger.sources.tables import Source, open_tables

DECLARATION_TABLES = tuple(name for name in COLUMNS if name != "property_changes")

_REPORTED_ARTICLE_COLUMNS = (
    "article_id",
    "article_desc",
    "preferred_supplier_name",
    "business_model_desc",
    "mcc_1_name",
    "mcc_2_name",
    "mcc_3_name",
    "bss_2_name",
    GRAMS,
)


class Ledger:
    """Lazily built DataFrames for a given source and settings.

    Labels are parsed only for articles that a report needs and that have facts in the period, once
    per article rather than per country. Each of the three large tables is shuffled once, on
    ``article_id``.
    """

    def __init__(
        self, spark: SparkSession, source: Source, settings: Settings = DEFAULTS
    ) -> None:
        tables = open_tables(spark, source)
        overrides = _build_scope_overrides(spark, settings)
        self.tables = tables.replacing(**overrides) if overrides else tables
        self.settings = settings

    @cached_property
    def lexicon(self) -> Lexicon:
        """The material vocabulary and aliases."""
        names = "material_vocabulary", "material_aliases"
        vocabulary, aliases = (self.tables[name] for name in names)
        return Lexicon(
            vocabulary, aliases, is_small=all(map(self.tables.is_small, names))
        )

    @cached_property
    def listed_categories(self) -> DataFrame:
        """The lookup table of in-scope categories, broadcast if small."""
        return self._lookup("scope_categories")

    @cached_property
    def listed_suppliers(self) -> DataFrame:
        """The lookup table of in-scope suppliers, broadcast if small."""
        return self._lookup("scope_suppliers")

    @property
    def scope(self) -> Scope:
        """The category and supplier scope lists."""
        return Scope(self.listed_categories, self.listed_suppliers)

    @cached_property
    def material_properties(self) -> DataFrame:
        """The cleaned property rows for all material codes."""
        return properties.material_properties(
            self.tables["article_properties"], self.settings
        )

    @cached_property
    def materials(self) -> DataFrame:
        """Label, general material and other material values per article."""
        return properties.article_materials(self.material_properties, self.settings)

    @cached_property
    def labels(self) -> DataFrame:
        """The cleaned label per article."""
        return properties.get_min_texts(
            self.tables["article_properties"],
            self.settings.label_code,
            "composition_label",
        )

    @cached_property
    def label_edits(self) -> DataFrame:
        """Label edits from the change feed."""
        return changes.label_edits(
            self.tables["property_changes"], self.settings.label_code
        )

    @cached_property
    def compositions(self) -> DataFrame:
        """All parsed labels, including those of articles missing from the catalogue."""
        return composition.parse_composition(self.labels, self.lexicon)

    def with_compositions(self, articles: DataFrame) -> DataFrame:
        """Join and parse labels for the given articles only. Expects one row per article."""
        labelled = articles.join(self.labels, "article_id", "left")
        return composition.parse_composition(labelled, self.lexicon)

    @cached_property
    def articles(self) -> DataFrame:
        """The article catalogue, projected to the columns used by weight reports."""
        return self.tables["articles"].selectExpr(*_REPORTED_ARTICLE_COLUMNS)

    @cached_property
    def own_articles(self) -> DataFrame:
        """Articles with the configured business model."""
        return allocation.filter_business_model(
            self.articles, self.settings.business_model
        )

    @cached_property
    def listed_articles(self) -> DataFrame:
        """Articles whose category and supplier are both in scope."""
        return declarations.apply_scope(self.articles, self.scope)

    @cached_property
    def declarable_articles(self) -> DataFrame:
        """In-scope articles with the configured business model."""
        return declarations.apply_scope(self.own_articles, self.scope)

    def mixes(self, articles: DataFrame) -> DataFrame:
        """Return the unit weight and material ``mix`` of the given articles with matched labels."""
        matched = self.with_compositions(articles).where(is_matched())
        return matched.select("article_id", GRAMS, "mix")

    @cached_property
    def declarable_mixes(self) -> DataFrame:
        """Unit weights and material mixes for the matched declaration."""
        return self.mixes(self.declarable_articles)

    @cached_property
    def facts(self) -> DataFrame:
        """Daily facts filtered to the reporting period and configured countries."""
        return volumes.filter_period(self.tables["article_day"], self.settings)

    @cached_property
    def quantities(self) -> DataFrame:
        """Net units despatched per article and country."""
        return volumes.country_quantities(self.tables["article_day"], self.settings)

    @cached_property
    def pooled_quantities(self) -> DataFrame:
        """Net units despatched per article, summed across all configured countries."""
        return volumes.net_quantities(self.facts)

    def despatched(self, articles: DataFrame) -> DataFrame:
        """Join quantities and parsed labels to the articles, one row per article and country."""
        return self._parsed_per_country(articles.join(self._movements, "article_id"))

    def despatched_anywhere(self, articles: DataFrame) -> DataFrame:
        """Join cross-country quantities and parsed labels to articles with facts in the period."""
        return self.with_compositions(
            articles.join(self.pooled_quantities, "article_id")
        )

    def base(self, materials: DataFrame) -> DataFrame:
        """Build the base table with the given material columns, keeping unknown and null ids."""
        return volumes.combine_article_facts(
            volumes.period_quantities(self.tables["article_day"], self.settings),
            self.tables["articles"],
            materials,
            self.settings.weight_cap_grams,
        )

    @cached_property
    def parsed_base(self) -> DataFrame:
        """Base table rows with the article columns and parsed labels used by the audits."""
        parsed = self._parsed_per_country(self._movements)
        return parsed.join(self.articles.fillna(0, [GRAMS]), "article_id", "left")

    @cached_property
    def matched_lines(self) -> DataFrame:
        """The lines of the matched declaration."""
        return declarations.matched_lines(self.despatched(self.declarable_articles))

    @cached_property
    def declared_lines(self) -> DataFrame:
        """The lines of both declarations, distinguished by the ``report`` column."""
        in_scope = self.despatched(self.listed_articles)
        return declarations.declared_lines(in_scope, self.settings.business_model)

    @cached_property
    def _movements(self) -> DataFrame:
        sums = volumes.country_sums(self.settings.countries, [QUANTITY])
        return self.facts.groupBy("article_id").agg(sums)

    def _parsed_per_country(self, movements: DataFrame) -> DataFrame:
        return volumes.explode_countries(self.with_compositions(movements)).fillna(
            0, [QUANTITY]
        )

    def _lookup(self, table_name: str) -> DataFrame:
        return broadcast_if(self.tables.is_small(table_name), self.tables[table_name])


def _build_scope_overrides(
    spark: SparkSession, settings: Settings
) -> dict[str, DataFrame]:
    """Build DataFrames that override the scope tables from any scope lists in the settings."""
    scope_lists = {
        "scope_categories": settings.scope_categories,
        "scope_suppliers": settings.scope_suppliers,
    }
    return {
        name: spark.createDataFrame(
            pa.table([pa.array(entries, pa.string())], list(COLUMNS[name]))
        )
        for name, entries in scope_lists.items()
        if entries is not None
    }
