"""Parse free-text composition labels: tokenise, normalise, resolve aliases, match, aggregate.

Every step is a projection or a lexicon lookup. As long as the lexicon is small enough to
broadcast, labels that are already partitioned by their key are parsed without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from material_ledger.functions.components import is_matched, merge_components
from material_ledger.functions.labels import INTEGER_FORMAT, LabelFormat
from material_ledger.functions.lists import is_in_list
from material_ledger.functions.text import digest, fold_to_ascii, strip_white_space
from material_ledger.sources.broadcast import broadcast_if

MATCHED_VIEW = "matched_articles"
UNMATCHED_VIEW = "unmatched_articles"

# Aggregate expressions that combine a label's resolved parts into one row.
_LABEL_AGGREGATES = {
    "components": """
        sort_array(collect_list(
            if(is_known, struct(part_index, material, percentage, stated), NULL)))
    """,
    "component_count": "CAST(count_if(is_known) AS int)",
    "unknown_parts": """
        collect_list(if(NOT is_known AND term != '', struct(term, is_alias, percentage), NULL))
    """,
    "alias_used": "bool_or(is_alias)",
}


class Lexicon(NamedTuple):
    """Lookup tables of known materials (``material``) and their aliases (``alias``, ``material``).

    ``is_small`` is true if both tables are small enough to broadcast.
    """

    vocabulary: DataFrame
    aliases: DataFrame
    is_small: bool = False

    def resolve(self, terms: DataFrame) -> DataFrame:
        """Add ``is_alias``, ``material`` and ``is_known`` to rows that have a ``term``."""
        resolved = resolve_aliases(terms, broadcast_if(self.is_small, self.aliases))
        return match_vocabulary(resolved, broadcast_if(self.is_small, self.vocabulary))

    def names(self) -> DataFrame:
        """Return every alias and vocabulary entry as a ``term``, including duplicates."""
        return self.aliases.select("alias").union(self.vocabulary).toDF("term")

    def spellings(self) -> DataFrame:
        """Return each distinct ``spelling`` of a known material, along with that ``material``."""
        known_terms = self.resolve(self.names().distinct()).where("is_known")
        return broadcast_if(
            self.is_small, known_terms.selectExpr("term AS spelling", "material")
        )


def tokenize_composition(
    labelled: DataFrame,
    label: str = "composition_label",
    notation: LabelFormat = INTEGER_FORMAT,
) -> DataFrame:
    """Explode labels into parts with ``part_index``, the ``stated`` percentage text and ``words``.

    Rows with a null or empty label are kept, with nulls in those columns. The label itself is kept
    only on its first part, to avoid duplicating long labels across rows.
    """
    parts = F.when(F.col(label) != "", notation.parts(label))
    return (
        labelled.select("*", F.posexplode_outer(parts).alias("part_index", "part"))
        .withColumns(
            {
                label: F.expr(f"if(part_index > 0, NULL, {label})"),
                "stated": F.nullif(notation.number("part"), F.lit("")),
                "words": notation.words("part"),
            }
        )
        .drop("part")
    )


def normalize_terms(rows: DataFrame, text: str) -> DataFrame:
    """Add ``normalized``: the text stripped, lower-cased and folded to ASCII, in that order."""
    lowercased = rows.withColumn("normalized", F.lower(strip_white_space(text)))
    return lowercased.withColumn("normalized", fold_to_ascii("normalized"))


def resolve_aliases(terms: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve each ``term`` with one exact-match alias lookup, falling back to the term itself."""
    lookup = aliases.selectExpr("alias AS term", "material AS alias_of")
    return (
        terms.join(lookup, "term", "left")
        .selectExpr(
            "*",
            "alias_of IS NOT NULL AS is_alias",
            "coalesce(alias_of, term) AS material",
        )
        .drop("alias_of")
    )


def match_vocabulary(resolved: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``is_known``: whether the ``material`` is in the vocabulary."""
    return resolved.select("*", is_in_list("material", vocabulary).alias("is_known"))


def extract_label_terms(
    labelled: DataFrame,
    label: str = "composition_label",
    notation: LabelFormat = INTEGER_FORMAT,
) -> DataFrame:
    """Return one row per label part with its ``term`` and ``percentage`` (100 if not stated)."""
    return tokenize_composition(labelled, label, notation).select(
        "*",
        fold_to_ascii("words").alias("term"),
        F.expr("coalesce(CAST(stated AS double), 100) AS percentage"),
    )


def count_term_usage(
    labels: DataFrame, lexicon: Lexicon, min_length: int = 1
) -> DataFrame:
    """Return one resolved row per distinct term, with its ``part_count`` and ``article_count``."""
    counts_per_article = (
        extract_label_terms(labels).groupBy("article_id", "term").count()
    )
    # Drop short terms by filtering on an aggregate. A predicate on the term itself would be pushed
    # down below the projection that computes it, and every part would be parsed twice.
    usage = counts_per_article.groupBy("term").agg(
        F.sum("count").alias("part_count"),
        F.expr(f"count_if(length(term) >= {min_length}) AS article_count"),
    )
    return lexicon.resolve(usage.where("article_count > 0"))


def parse_composition(
    labelled: DataFrame,
    lexicon: Lexicon,
    keys: Sequence[str] = ("article_id",),
    label: str = "composition_label",
    notation: LabelFormat = INTEGER_FORMAT,
) -> DataFrame:
    """Parse each row's composition label; ``keys`` must uniquely identify a row.

    Adds ``components`` and ``mix`` (see :mod:`material_ledger.functions.components`),
    ``component_count``, ``unknown_parts`` and ``alias_used``. Spark prunes any that are unused
    downstream. Each group holds the parts of a single label, so group size doesn't grow with data
    volume. The row's other columns are passed through on its first part only.
    """
    passthrough_aggs = {
        name: f"first({name}, true)" for name in labelled.columns if name not in keys
    }
    first_part_columns = {
        name: F.expr(f"if(part_index > 0, NULL, {name})") for name in passthrough_aggs
    }
    return (
        lexicon.resolve(
            extract_label_terms(labelled, label, notation).withColumns(
                first_part_columns
            )
        )
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"{sql} AS {name}")
                for name, sql in (passthrough_aggs | _LABEL_AGGREGATES).items()
            )
        )
        .select("*", merge_components().alias("mix"))
    )


def deduplicate_texts(properties: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate non-null ``property_text`` per key, adding a ``text_key`` hash to group by."""
    return (
        properties.where("property_text IS NOT NULL")
        .select(*keys, digest("property_text").alias("text_key"), "property_text")
        .dropDuplicates([*keys, "text_key"])
    )


def split_matched(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows by whether they have a recognised material, and register both as temp views."""
    matched = parsed.where(is_matched())
    unmatched = parsed.where(~is_matched())
    matched.createOrReplaceTempView(MATCHED_VIEW)
    unmatched.createOrReplaceTempView(UNMATCHED_VIEW)
    return matched, unmatched
