"""Scope list maintenance reports: missing entries, unused entries and supplier name variants."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.functions.lists import is_in_list
from material_ledger.functions.text import name_key
from material_ledger.functions.weights import (
    QUANTITY,
    gross_centigrams,
    total_kilograms,
)
from material_ledger.operators import (
    composition,
    declarations,
    graph,
    salting,
    spelling,
)
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.scratch import materialize
from material_ledger.sources.tables import Source

SUPPLIER_ID = "preferred_supplier_id"
SUPPLIER_NAME = "preferred_supplier_name"
MAX_NAME_DISTANCE = 2


def scope_gaps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return missing scope entries that alone exclude articles, with the weight each excludes."""
    ledger = Ledger(spark, source, settings)
    partially_listed = (
        declarations.flag_scope(ledger.articles, ledger.scope)
        .where("category_listed != supplier_listed")
        .selectExpr(
            "*",
            "if(category_listed, 'scope_suppliers', 'scope_categories') AS list_name",
            f"if(category_listed, {SUPPLIER_NAME}, mcc_3_name) AS missing_entry",
        )
    )
    return (
        partially_listed.join(ledger.pooled_quantities, "article_id")
        .groupBy("list_name", "missing_entry")
        .agg(
            F.count("*").alias("article_count"),
            F.sum(QUANTITY).alias(QUANTITY),
            total_kilograms(gross_centigrams()).alias("gross_kg"),
        )
    )


def unused_list_entries(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return entries in the four reference lists unused by articles despatched in the period."""
    ledger = Ledger(spark, source, settings)
    catalogue_refs = ledger.articles.selectExpr(
        "article_id",
        f"""
        stack(2, 'scope_categories', mcc_3_name, 'scope_suppliers', {SUPPLIER_NAME})
        AS (list_name, entry)
        """,
    )
    label_refs = ledger.lexicon.resolve(
        composition.extract_label_terms(ledger.labels)
    ).selectExpr(
        "article_id",
        """
        stack(2,
            'material_vocabulary', if(is_known, material, NULL),
            'material_aliases', if(is_alias, term, NULL)
        ) AS (list_name, entry)
        """,
    )
    active_ids = (
        ledger.facts.select("article_id")
        .distinct()
        .withColumn("is_active", F.lit(True))
    )
    usage_counts = (
        label_refs.distinct()
        .unionByName(catalogue_refs)
        .where("entry IS NOT NULL")
        .join(active_ids, "article_id", "left")
        .groupBy("list_name", "entry")
        .agg(
            F.count("*").alias("articles"),
            F.count("is_active").alias("active_articles"),
        )
    )
    reference_lists = {
        "scope_categories": ledger.tables["scope_categories"],
        "scope_suppliers": ledger.tables["scope_suppliers"],
        "material_vocabulary": ledger.lexicon.vocabulary,
        "material_aliases": ledger.lexicon.aliases.select("alias"),
    }
    entries = reduce(
        DataFrame.union,
        (df.selectExpr(f"'{name}'", "*") for name, df in reference_lists.items()),
    ).toDF("list_name", "entry")
    return (
        entries.distinct()
        .join(usage_counts, ["list_name", "entry"], "left")
        .where("coalesce(active_articles, 0) = 0")
        .selectExpr("list_name", "entry", "coalesce(articles, 0) AS inactive_articles")
    )


def supplier_name_matches(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fuzzy-match unlisted supplier names to the nearest name on the scope list.

    Matches may differ only by case, punctuation, accents or typos.
    """
    ledger = Ledger(spark, source, settings)
    unlisted = (
        ledger.articles.dropna(subset=SUPPLIER_NAME)
        .groupBy(SUPPLIER_NAME)
        .agg(F.count("*").alias("article_count"))
        .join(ledger.listed_suppliers, SUPPLIER_NAME, "anti")
        .withColumn("key", name_key(SUPPLIER_NAME))
        .where("key != ''")
    )
    listed = (
        ledger.listed_suppliers.toDF("listed_name")
        .distinct()
        .withColumn("listed_key", name_key("listed_name"))
        .where("listed_key != ''")
    )
    return (
        spelling.fuzzy_join(unlisted, "key", listed, "listed_key", MAX_NAME_DISTANCE)
        .groupBy(SUPPLIER_NAME, "article_count")
        .agg(F.min(F.struct("distance", "listed_name")).alias("nearest"))
        .select(
            SUPPLIER_NAME, "nearest.listed_name", "nearest.distance", "article_count"
        )
    )


def supplier_identity_groups(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve supplier entities as connected components over shared ids and normalized names.

    A row with ``group_listed`` but not ``name_listed`` is a name missing from the scope list.
    """
    ledger = Ledger(spark, source, settings)
    suppliers = materialize(
        ledger.tables["articles"]
        .dropna(subset=[SUPPLIER_ID, SUPPLIER_NAME])
        .groupBy(SUPPLIER_ID, SUPPLIER_NAME)
        .agg(F.count("*").alias("article_count"))
        .withColumns(
            {
                "key": name_key(SUPPLIER_NAME),
                "name_listed": is_in_list(SUPPLIER_NAME, ledger.listed_suppliers),
            }
        )
    )
    edges = graph.build_edges_by_key(suppliers.where("key != ''"), SUPPLIER_ID, "key")
    group_members = salting.with_group_figures(
        graph.with_connected_components(suppliers, SUPPLIER_ID, edges),
        key="component",
        spread_by=f"{SUPPLIER_ID}, {SUPPLIER_NAME}",
        group_listed=salting.any_true("name_listed"),
    )
    return group_members.selectExpr(
        SUPPLIER_ID,
        SUPPLIER_NAME,
        "component AS group_id",
        "article_count",
        "name_listed",
        "group_listed",
    )
