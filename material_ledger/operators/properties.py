"""Extraction of each article's material attributes from the long-format property table."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from material_ledger.functions.text import clean_text
from material_ledger.settings import Settings

# Up to this many codes are pushed down to the scan as a filter; larger sets use a join.
MAX_FILTER_CODES = 500


def main_attribute(code: str) -> str:
    """Return the ``code_desc`` for the composition label code or the general material code."""
    return f"{code} - materiaal"


def main_attributes(settings: Settings) -> list[str]:
    """Return the ``code_desc`` values of the composition label and the general material."""
    return [main_attribute(settings.label_code), main_attribute(settings.general_code)]


def filter_by_code(properties_df: DataFrame, code: str) -> DataFrame:
    """Keep rows whose property code matches ``code`` exactly."""
    return properties_df.where(F.col("property_code") == code)


def discover_property_codes(
    properties_df: DataFrame, keywords: Iterable[str]
) -> DataFrame:
    """Return the distinct codes with a description that contains any keyword, ignoring case."""
    description = F.lower("property_desc")
    has_keyword = reduce(
        or_,
        (description.contains(keyword.lower()) for keyword in keywords),
        F.lit(False),
    )
    return properties_df.where(has_keyword).select("property_code").dropna().distinct()


def select_properties(
    properties_df: DataFrame, codes_df: DataFrame, label_code: str
) -> DataFrame:
    """Select all rows for the given codes and the label code, regardless of description."""
    code = F.col("property_code")
    collected_codes = [row.property_code for row in codes_df.take(MAX_FILTER_CODES + 1)]
    if len(collected_codes) <= MAX_FILTER_CODES:
        return properties_df.where(code.isin(label_code, *collected_codes))
    non_label_df = properties_df.where(code != label_code).join(
        codes_df, "property_code", "semi"
    )
    return filter_by_code(properties_df, label_code).unionByName(non_label_df)


def clean_properties(selected_df: DataFrame, label_code: str) -> DataFrame:
    """Clean the texts and name each attribute ``<code> - <description>`` in ``code_desc``.

    All rows of the label code get the same name, because its description varies.
    """
    attribute_name = F.concat(
        "property_code", F.lit(" - "), clean_text("property_desc")
    )
    return selected_df.select(
        "article_id",
        "property_code",
        F.when(F.col("property_code") == label_code, main_attribute(label_code))
        .otherwise(attribute_name)
        .alias("code_desc"),
        clean_text("property_text").alias("property_text"),
    )


def material_properties(properties_df: DataFrame, settings: Settings) -> DataFrame:
    """Discover the material codes, then select and clean their rows."""
    codes_df = discover_property_codes(properties_df, settings.material_keywords)
    selected_df = select_properties(properties_df, codes_df, settings.label_code)
    return clean_properties(selected_df, settings.label_code)


def deduplicate_attributes(cleaned_df: DataFrame) -> DataFrame:
    """Keep one text per article and attribute, taking the minimum for deterministic results."""
    return cleaned_df.groupBy("article_id", "code_desc").agg(
        F.min("property_text").alias("property_text")
    )


def get_min_texts(properties_df: DataFrame, code: str, output_col: str) -> DataFrame:
    """Return the minimum cleaned text as ``output_col`` for each article that has this code."""
    return (
        filter_by_code(properties_df, code)
        .where("article_id IS NOT NULL")
        .groupBy("article_id")
        .agg(F.min(clean_text("property_text")).alias(output_col))
    )


def get_raw_labels(properties_df: DataFrame, label_code: str) -> DataFrame:
    """Return each article's ``raw_label``: the text ``get_min_texts`` selects, before cleaning."""
    raw_label = F.min(F.struct(clean_text("property_text"), "property_text"))[
        "property_text"
    ]
    return (
        filter_by_code(properties_df, label_code)
        .where("article_id IS NOT NULL AND property_text IS NOT NULL")
        .groupBy("article_id")
        .agg(raw_label.alias("raw_label"))
    )


def pivot_properties(
    cleaned_df: DataFrame, attributes: Sequence[str] | None = None
) -> DataFrame:
    """Pivot to one row per article and one text column per attribute (all of them by default).

    Column names are sanitized to suit any file format (``y02_materiaal``), and the original
    attribute name becomes the column comment. Values without a description share ``undescribed``.
    At most ``spark.sql.pivotMaxValues`` columns are discovered.

    Each article's values are collected into a map first. Spark's built-in pivot would test every
    row against every attribute, although an article has only a few of them.
    """
    pivot_values = (
        _discover_headings(cleaned_df) if attributes is None else list(attributes)
    )
    entry = F.struct(F.coalesce("code_desc", F.lit("null")), "property_text")
    text_map = F.map_from_entries(F.collect_list(entry)).alias("texts")
    columns = (
        F.col("texts")[pivot_value].alias(name, metadata={"comment": pivot_value})
        for name, pivot_value in zip(
            _make_unique_column_names(pivot_values), pivot_values
        )
    )
    return (
        deduplicate_attributes(cleaned_df)
        .groupBy("article_id")
        .agg(text_map)
        .select("article_id", *columns)
    )


def collect_other_materials(cleaned_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the two main pivot columns and an array of all other values, without pivoting."""
    column_names = _make_unique_column_names(main_attributes(settings))
    rename_map = dict(zip(["composition_label", "general_material"], column_names))
    return article_materials(cleaned_df, settings).withColumnsRenamed(rename_map)


def article_materials(cleaned_df: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per article with its label, general material and other material values.

    No wide table is needed. The other values are collected after deduplication, so the array size
    is bounded by the number of attributes, however many rows an article has.
    """
    attribute = F.col("code_desc")
    text = F.col("property_text")
    is_label = attribute.eqNullSafe(main_attribute(settings.label_code))
    is_general = attribute.eqNullSafe(main_attribute(settings.general_code))
    return (
        deduplicate_attributes(cleaned_df)
        .groupBy("article_id")
        .agg(
            F.min(F.when(is_label, text)).alias("composition_label"),
            F.min(F.when(is_general, text)).alias("general_material"),
            F.sort_array(F.collect_set(F.when(~(is_label | is_general), text))).alias(
                "other_materials"
            ),
        )
        .withColumn("size_list_other", F.size("other_materials"))
    )


def with_other_materials_as_text(materials_df: DataFrame) -> DataFrame:
    """Concatenate the other material values into one string, for reports."""
    return materials_df.withColumn(
        "other_materials", F.array_join("other_materials", " | ")
    )


def attribute_coverage(materials_df: DataFrame) -> DataFrame:
    """Count articles with no label or general material, grouped by their number of other values."""
    return (
        materials_df.where("composition_label IS NULL AND general_material IS NULL")
        .groupBy("size_list_other")
        .agg(F.count("*").alias("article_count"))
    )


def _discover_headings(cleaned_df: DataFrame) -> list[str]:
    max_values = int(cleaned_df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    attribute_rows = (
        cleaned_df.select("code_desc")
        .distinct()
        .orderBy("code_desc")
        .take(max_values + 1)
    )
    if len(attribute_rows) > max_values:
        raise ValueError(
            f"there are over {max_values} attributes; choose some, or keep the long form"
        )
    return [row.code_desc or "null" for row in attribute_rows]


def _sanitize_column_name(pivot_value: str) -> str:
    """Convert a pivot value to a safe column name; the string ``null`` represents a null value."""
    if pivot_value == "null":
        return "undescribed"
    name = "_".join(re.findall("[a-z0-9]+", pivot_value.lower()))
    return name if name[:1].isalpha() else f"attribute_{name}"


def _make_unique_column_names(pivot_values: Sequence[str]) -> list[str]:
    """Sanitize names and add a numeric suffix on collisions, such as ``Y02`` and ``y02``."""
    names, used_names = [], {"article_id"}
    for pivot_value in pivot_values:
        name = base_name = _sanitize_column_name(pivot_value)
        suffix = 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name)
        names.append(name)
    return names
