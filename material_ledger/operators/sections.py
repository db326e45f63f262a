"""Lenient parsing of labels that describe several parts of an article.

``Buitenstof: 97,5% biologisch katoen 2,5% elastaan; voering: polyester`` fails the strict parser
used for declarations for three reasons: its headings, its qualifier and its missing comma.
Here a label is split into sections, then into items, and each item is searched for materials.
All aggregations and windows are scoped to a single label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from material_ledger.functions.labels import (
    DECIMAL_PERCENTAGE_PATTERN,
    extract_decimal_percentage,
)
from material_ledger.functions.text import WHITE_SPACE, fold_to_ascii
from material_ledger.operators.composition import Lexicon
from material_ledger.operators.mentions import find_mentions

# Canonical section names, mapped to their Dutch and English heading aliases.
SECTION_HEADINGS = {
    "main": ("materiaal", "samenstelling", "material", "composition"),
    "shell": (
        "buitenstof",
        "buitenkant",
        "bovenstof",
        "shell",
        "outer",
        "outer fabric",
    ),
    "upper": ("bovenkant", "bovenwerk", "upper"),
    "lining": ("voering", "binnenvoering", "binnenkant", "lining"),
    "filling": ("vulling", "wattering", "filling", "padding"),
    "pockets": ("zakken", "zakvoering", "pockets", "pocket lining"),
    "rib": ("boord", "boorden", "rib"),
    "lace": ("kant", "lace"),
    "sole": ("zool", "buitenzool", "sole"),
}

# Inserted before each heading. A tab is safe because whitespace is normalized to spaces first.
_SECTION_DELIMITER = "\t"
# Separators besides the semicolon: other symbols, a comma outside a number, a full stop that ends
# a sentence rather than an abbreviation, and the word "and".
_ITEM_SEPARATOR = (
    r"[/+&|]|,(?<![0-9],)|,(?![0-9])|\. (?<=[a-z]{4}\. |%\. )| (?:en|and) "
)
_INNER_NUMBER_START = r"(?<=[^0-9])(?<![0-9][.,])"


def parse_sections(labels_df: DataFrame, lexicon: Lexicon, label_col: str) -> DataFrame:
    """Parse raw labels into one row per article, section and component.

    An item with a percentage but no recognised material is kept with a null material, so its share
    isn't lost. Materials without a percentage split the rest of the section's 100 percent equally;
    if nothing remains they are treated as descriptive text and dropped.
    """
    items_df = _split_items(_split_sections(labels_df, label_col))
    components_df = _extract_components(
        find_mentions(items_df, lexicon, keep_other_words=True)
    )

    section_window = Window.partitionBy("article_id", "section_index")
    remainder = F.round(100 - F.zeroifnull(F.sum("stated").over(section_window)), 9)
    equal_share = F.try_divide(
        remainder, F.expr("count_if(stated IS NULL)").over(section_window)
    )
    imputed_df = components_df.withColumn(
        "percentage", F.coalesce("stated", equal_share)
    ).where("stated IS NOT NULL OR percentage > 0")
    section_rank = F.dense_rank().over(
        Window.partitionBy("article_id").orderBy("section_index")
    )
    component_rank = F.row_number().over(
        section_window.orderBy("item_index", "word_index")
    )
    return imputed_df.select(
        "article_id",
        (section_rank - 1).alias("section_index"),
        "section",
        (component_rank - 1).alias("component_index"),
        "material",
        "qualifier",
        "percentage",
        F.col("stated").isNotNull().alias("percentage_stated"),
    )


def _split_sections(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one row per section with its ``body`` and canonical name (or heading, if unknown)."""
    known_headings = "|".join(
        heading for headings in SECTION_HEADINGS.values() for heading in headings
    )
    # Match a known heading before a colon or a number, up to three words between punctuation
    # and a colon, or else a single word before a colon.
    heading_pattern = (
        rf"\b((?:{known_headings})(?= ?[:0-9])"
        r"|(?<=^|[;,./(]|[;,./(] )[a-z]++(?: [a-z]++){0,2}(?= ?:)"
        r"|[a-z]++(?= ?:)) ?:?"
    )
    single_line = F.regexp_replace(F.regexp_replace(label_col, "[™®©]", ""), r"\R", ";")
    normalized_df = labels_df.select(
        "article_id",
        F.trim(F.regexp_replace(single_line, f"{WHITE_SPACE}+", " ")).alias("text"),
    ).withColumn("text", F.lower(fold_to_ascii("text")))
    # Most labels have no heading, so a cheap pre-check avoids running the expensive regex.
    may_have_heading = F.col("text").rlike(":|[a-z] ?[0-9]")
    delimited_text = F.when(
        may_have_heading,
        F.regexp_replace("text", heading_pattern, f"{_SECTION_DELIMITER}$1:"),
    )
    sections = F.split(F.coalesce(delimited_text, "text"), _SECTION_DELIMITER)
    sections_df = normalized_df.select(
        "article_id", F.posexplode(sections).alias("section_index", "piece")
    )
    return sections_df.selectExpr(
        "article_id",
        "section_index",
        "if(section_index = 0, 'main', substring_index(piece, ':', 1)) AS heading",
        "if(section_index = 0, piece, substring(piece, instr(piece, ':') + 1)) AS body",
    ).withColumn("section", _normalize_heading("heading"))


def _normalize_heading(heading_col: str) -> Column:
    map_entries_sql = ", ".join(
        f"'{alias}', '{name}'"
        for name, aliases in SECTION_HEADINGS.items()
        for alias in aliases
    )
    return F.expr(
        f"coalesce(try_element_at(map({map_entries_sql}), {heading_col}), {heading_col})"
    )


def _split_items(sections_df: DataFrame) -> DataFrame:
    """Return one row per item, with its ``stated`` percentage and its ``words``."""

    def split_on_pattern(text: Column | str, pattern: str, replacement: str) -> Column:
        # ``split`` would recompile the pattern for every row, but ``regexp_replace`` doesn't.
        return F.split(F.regexp_replace(text, pattern, replacement), ";")

    def split_at_percentages(chunk: Column) -> Column:
        ends_with_percentage = F.btrim(chunk, F.lit(" .)")).endswith("%")
        return F.when(
            ends_with_percentage, split_on_pattern(chunk, "%(?!$)", "%;")
        ).otherwise(
            split_on_pattern(
                F.ltrim(chunk),
                f"{_INNER_NUMBER_START}{DECIMAL_PERCENTAGE_PATTERN}",
                ";$0",
            )
        )

    items = F.flatten(
        F.transform(
            split_on_pattern("body", _ITEM_SEPARATOR, ";"), split_at_percentages
        )
    )
    keys = ("article_id", "section_index", "section")
    return sections_df.select(
        *keys, F.posexplode(items).alias("item_index", "item")
    ).select(
        *keys,
        "item_index",
        F.nullif(extract_decimal_percentage("item"), F.lit(""))
        .cast("double")
        .alias("stated"),
        F.regexp_extract_all(F.replace("item", F.lit(".")), F.lit("[a-z]+"), 0).alias(
            "words"
        ),
    )


def _extract_components(mentions_df: DataFrame) -> DataFrame:
    """Return one row per material in an item, with the item's other words as its ``qualifier``.

    Mentions nested in a longer one are dropped. An item with a stated percentage keeps only its
    first material.
    """
    items_df = mentions_df.groupBy(
        "article_id", "section_index", "section", "item_index", "stated"
    ).agg(
        F.first("words", ignorenulls=True).alias("words"),
        F.expr("""
            sort_array(collect_list(
                if(material IS NULL, NULL, struct(word_index, word_count, material)))) AS found
            """),
    )
    outermost_mentions_sql = """
        filter(found, a -> NOT exists(phrases, b ->
            b.word_count > a.word_count AND b.word_index <= a.word_index
            AND b.word_index + b.word_count >= a.word_index + a.word_count))
    """
    qualifier_words_sql = """
        transform(
            array_except(
                transform(words, (word, i) -> i),
                flatten(transform(found, m ->
                    sequence(m.word_index, m.word_index + m.word_count - 1)))),
            i -> words[i])
    """
    return (
        items_df.where("stated IS NOT NULL OR size(found) > 0")
        .withColumn("phrases", F.expr("filter(found, m -> m.word_count > 1)"))
        .withColumn(
            "found", F.expr(f"if(size(phrases) = 0, found, {outermost_mentions_sql})")
        )
        .withColumn("found", F.expr("if(stated IS NULL, found, slice(found, 1, 1))"))
        .withColumn(
            "qualifier", F.expr(f"nullif(array_join({qualifier_words_sql}, ' '), '')")
        )
        .drop("words", "phrases")
        .selectExpr("*", "inline_outer(found)")
        .drop("found")
    )
