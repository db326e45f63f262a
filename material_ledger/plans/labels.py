"""Label parsing reports: each stage of the strict parser, plus the more lenient parsers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.functions.components import format_components
from material_ledger.functions.labels import DECIMAL_FORMAT
from material_ledger.functions.text import extract_ascii_words, digest
from material_ledger.operators import composition, mentions, properties, sections
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.tables import Source


def tokenize_composition(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split labels into parts with a stated percentage and remaining words, before any lookup."""
    labels = Ledger(spark, source, settings).labels.where("composition_label != ''")
    return composition.tokenize_composition(labels).selectExpr(
        "article_id", "part_index", "CAST(stated AS double) AS percentage", "words"
    )


def normalize_terms(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalize each distinct property text to lowercase ASCII and report its row count."""
    properties_df = Ledger(spark, source, settings).tables["article_properties"]
    text_counts = (
        properties_df.where("property_text IS NOT NULL")
        .groupBy("property_text")
        .count()
    )
    return composition.normalize_terms(text_counts, "property_text").selectExpr(
        "property_text", "normalized", "count AS row_count"
    )


def resolve_aliases(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each label term against the alias list and flag whether it is a known material."""
    ledger = Ledger(spark, source, settings)
    return composition.count_term_usage(ledger.labels, ledger.lexicon).select(
        "term", "is_alias", "material", "is_known", "part_count", "article_count"
    )


def match_vocabulary(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the label parts that resolve to a known material, along with the matched term."""
    ledger = Ledger(spark, source, settings)
    parts = ledger.lexicon.resolve(composition.extract_label_terms(ledger.labels))
    return parts.where("is_known").select(
        "article_id", "part_index", "term", "material", "percentage"
    )


def parse_composition(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each article's label into an ordered list of known materials with percentages."""
    return Ledger(spark, source, settings).compositions.select(
        "article_id",
        "composition_label",
        format_components().alias("components"),
        "component_count",
        "alias_used",
    )


def parse_decimal_percentages(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each distinct label into components, treating ``97.5%`` and ``97,5 %`` as 97.5."""
    ledger = Ledger(spark, source, settings)
    labels = properties.filter_by_code(
        ledger.tables["article_properties"], settings.label_code
    )
    parsed = composition.parse_composition(
        composition.deduplicate_texts(labels),
        ledger.lexicon,
        keys=["text_key"],
        label="property_text",
        notation=DECIMAL_FORMAT,
    )
    return parsed.selectExpr(
        "property_text", "posexplode(components) AS (component_index, component)"
    ).select(
        "property_text", "component_index", "component.material", "component.percentage"
    )


def parse_sectioned_labels(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each article's label into a composition per section, such as shell, lining or filling.

    Returns one row per article, ``section_index`` and ``component_index``. Text before the first
    heading belongs to section ``main``. ``qualifier`` holds the words around the material (e.g.
    ``biologisch``), or the unrecognised term when ``material`` is null. ``percentage_stated`` is
    false when the percentage was inferred from the rest of the section.
    """
    ledger = Ledger(spark, source, settings)
    labels = properties.get_raw_labels(
        ledger.tables["article_properties"], settings.label_code
    )
    return sections.parse_sections(labels, ledger.lexicon, "raw_label")


def scan_material_mentions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find materials mentioned in each article's property texts and flag those on its label."""
    ledger = Ledger(spark, source, settings)
    texts = (
        ledger.tables["article_properties"]
        .dropna(subset=["article_id", "property_text"])
        .select(
            "article_id",
            digest("property_text").alias("text_key"),
            extract_ascii_words("property_text").alias("words"),
        )
    )
    mention_counts = (
        mentions.find_mentions(texts, ledger.lexicon)
        .groupBy("article_id", "material")
        .agg(F.count_distinct("text_key").alias("text_count"))
    )
    return mention_counts.join(ledger.compositions, "article_id", "left").selectExpr(
        "article_id",
        "material",
        "text_count",
        "coalesce(array_contains(components.material, material), false) AS in_label",
    )
