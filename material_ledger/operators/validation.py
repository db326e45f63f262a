"""Validation rules for source rows, as SQL conditions that are true for a failing row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from material_ledger.functions.weights import GRAMS
from material_ledger.operators.lookup import Lookup

# Comparisons are much cheaper than a regex on the largest table.
_VALID_COUNTRY_CODE_SQL = """
    octet_length(country_code) = 2 AND country_code BETWEEN 'AA' AND 'ZZ'
    AND substring(country_code, 2) BETWEEN 'A' AND 'Z'
"""

FACT_RULES = {
    "null_article": "article_id IS NULL",
    "null_date": "date_date IS NULL",
    "dated_after_load": "date_date > CAST(loaded_at AS date)",
    "bad_country": f"({_VALID_COUNTRY_CODE_SQL}) IS NOT TRUE",
    "null_quantity": "net_despatch_qty IS NULL",
}
PROPERTY_RULES = {
    "null_article": "article_id IS NULL",
    "null_code": "property_code IS NULL",
}

# Requires the column added by ``flag_unknown_articles``.
CATALOGUE_RULE = {"unknown_article": "is_unknown_article"}


def article_rules(cap_grams: int) -> dict[str, str]:
    """Return the validation rules for the article master."""
    return {
        "no_weight": f"coalesce({GRAMS}, 0) <= 0",
        "over_cap": f"{GRAMS} > {cap_grams}",
        "null_category": "mcc_3_name IS NULL",
        "null_supplier": "preferred_supplier_name IS NULL",
    }


def flag_unknown_articles(df: DataFrame, articles_df: DataFrame) -> DataFrame:
    """Add ``is_unknown_article``: true for a non-null id missing from the catalogue, else null.

    ``df`` is joined to the unknown ids rather than to the catalogue. If those are few enough to
    broadcast, the join doesn't shuffle ``df``; otherwise it is salted to handle hot article ids.
    """
    ids_df = df.select("article_id").dropna().distinct()
    unknown_ids_df = ids_df.join(articles_df, "article_id", "anti").withColumn(
        "is_unknown_article", F.lit(True)
    )
    return Lookup.of(unknown_ids_df, "article_id").onto(df, F.struct(*df.columns))


def violates_any_rule(rules: Mapping[str, str]) -> Column:
    """Return a predicate for rows that violate at least one rule; never null."""
    return F.expr(" OR ".join(f"({condition}) IS TRUE" for condition in rules.values()))


def broken_rules(rules: Mapping[str, str]) -> Column:
    """Return the names of all rules that a row violates, or null if it violates none."""
    rule_names_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    # Unlike ``array_compact``, these functions keep the scan in whole-stage codegen.
    violations = F.expr(f"split(concat_ws(',', {rule_names_sql}), ',')")
    return F.when(violates_any_rule(rules), violations).alias("broken_rules")
