"""Reports for maintaining the material vocabulary and aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.functions.components import is_matched
from material_ledger.functions.text import clean_text
from material_ledger.functions.weights import to_centigrams, to_kilograms
from material_ledger.operators import (
    composition,
    graph,
    ordering,
    properties,
    salting,
    spelling,
)
from material_ledger.operators.ordering import RangePartitionedRows
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.scratch import materialize
from material_ledger.sources.tables import Source

MIN_GROUPED_TERM_LENGTH = 5


def unknown_terms_by_weight(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the terms missing from the lexicon by their despatched weight in kilograms."""
    ledger = Ledger(spark, source, settings)
    per_article = (
        ledger.compositions.where("size(unknown_parts) > 0")
        .join(ledger.pooled_quantities, "article_id")
        .join(ledger.articles, "article_id", "left")
        .selectExpr("*", "inline(unknown_parts)")
        .groupBy("article_id", "term", "is_alias")
        .agg(
            F.bool_or(~is_matched()).alias("unmatched"),
            F.sum(to_centigrams()).alias("weight_cg"),
        )
    )
    terms = per_article.groupBy("term", "is_alias").agg(
        F.count("*").alias("article_count"),
        F.count_if("unmatched").alias("unmatched_article_count"),
        F.sum("weight_cg").alias("weight_cg"),
    )
    ranked = RangePartitionedRows.of(terms, [F.desc("weight_cg"), "term"]).measure(
        place=ordering.row_number()
    )
    return ranked.rows().select(
        "term",
        "is_alias",
        "article_count",
        "unmatched_article_count",
        to_kilograms("weight_cg").alias("weight_kg"),
        "place",
    )


def alias_suggestions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest the nearest known spelling and its material for each misspelt term."""
    ledger = Ledger(spark, source, settings)
    unknown_terms = (
        composition.count_term_usage(ledger.labels, ledger.lexicon)
        .where("NOT is_known")
        .select("term", "article_count")
    )
    return (
        spelling.find_spelling_candidates(
            unknown_terms, "term", ledger.lexicon.spellings()
        )
        .groupBy("term", "article_count")
        .agg(F.min(F.struct("distance", "spelling", "material")).alias("nearest"))
        .select(
            "term",
            "nearest.spelling",
            "nearest.distance",
            "nearest.material",
            "article_count",
        )
    )


def term_spelling_groups(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group terms into connected components, linking terms that are one edit apart.

    Each group is named after its most frequent term. A group with ``group_materials`` above 1
    contains several known materials and needs manual review.
    """
    ledger = Ledger(spark, source, settings)
    terms = materialize(
        composition.count_term_usage(
            ledger.labels, ledger.lexicon, MIN_GROUPED_TERM_LENGTH
        ).selectExpr(
            "monotonically_increasing_id() AS term_id",
            "term",
            "article_count",
            "if(is_known, material, NULL) AS material",
        )
    )
    edges = spelling.build_single_edit_edges(terms, "term_id", "term")
    grouped_terms = salting.with_group_figures(
        graph.with_connected_components(terms, "term_id", edges),
        key="component",
        spread_by="term_id",
        commonest=salting.least(F.expr("struct(-article_count, term)")),
        group_size=salting.row_count(),
        group_materials=salting.distinct_count("material"),
    )
    return grouped_terms.selectExpr(
        "term",
        "article_count",
        "commonest.term AS group_term",
        "group_size",
        "group_materials",
    )


def approx_frequent_labels(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    one_in: int = 500,
) -> DataFrame:
    """Return labels that occur in at least ``1 / one_in`` of label rows, with their row counts.

    A frequent-items sketch with ``2 * one_in`` counters finds candidates with no false negatives.
    A second pass counts only those candidates, so the long tail of rare labels is never shuffled.
    """
    properties_df = Ledger(spark, source, settings).tables["article_properties"]
    labels = (
        properties.filter_by_code(properties_df, settings.label_code)
        .where("property_text IS NOT NULL")
        .select(clean_text("property_text").alias("label"))
    )
    hashes = labels.select(F.xxhash64("label").alias("hash"))
    sketch = hashes.freqItems(["hash"], support=1 / (2 * one_in)).toDF("hashes")
    # Safe to broadcast: at most one hash per counter, regardless of table size or text length.
    candidates = F.broadcast(sketch.selectExpr("explode(hashes) AS candidate"))
    counts = (
        labels.join(candidates, F.expr("xxhash64(label) = candidate"), "left")
        .groupBy(F.expr("if(candidate IS NULL, NULL, label) AS composition_label"))
        .agg(F.count("*").alias("approx_rows"))
    )
    return (
        counts.selectExpr(
            "sum(approx_rows) AS all_rows", "collect_list(struct(*)) AS counted"
        )
        .selectExpr("all_rows", "inline(counted)")
        .where(f"composition_label IS NOT NULL AND approx_rows * {one_in} >= all_rows")
        .drop("all_rows")
    )
