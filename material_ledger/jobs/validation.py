"""Data quality checks on the three large source tables, run before building a declaration."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.operators import validation
from material_ledger.parallel import run_concurrently
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.schemas import COLUMNS, conform_to_schema
from material_ledger.sources.scratch import scratch_path
from material_ledger.sources.store import StoredTable
from material_ledger.sources.tables import Source, Tables, open_tables

CHECKED_TABLES = ("article_day", "articles", "article_properties")


def validate_sources(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Accept or quarantine each source row and return the failure count per rule.

    A schema mismatch fails the job. Both status partitions of a table are written in a single pass
    and commit, so every row lands in exactly one. Downstream jobs read them with
    :func:`read_accepted_tables` and :func:`read_quarantined_rows`.
    """
    source_tables = open_tables(spark, source)
    tables = {
        name: conform_to_schema(source_tables[name], name, complete=True)
        for name in CHECKED_TABLES
    }
    target = target or scratch_path(spark, "validation")
    rules = {
        "article_day": validation.FACT_RULES | validation.CATALOGUE_RULE,
        "articles": validation.article_rules(settings.weight_cap_grams),
        "article_properties": validation.PROPERTY_RULES | validation.CATALOGUE_RULE,
    }

    def validate_table(name: str) -> DataFrame:
        df = tables[name]
        if name != "articles":
            df = validation.flag_unknown_articles(df, tables["articles"])
        status = F.when(
            validation.violates_any_rule(rules[name]), "quarantine"
        ).otherwise("accepted")
        table = _get_validated_table(spark, target, name)
        table.replace(
            df.withColumn("status", status).select(
                *COLUMNS[name], validation.broken_rules(rules[name]), "status"
            )
        )
        return _count_failures(name, table.read(), rules[name])

    failure_counts = run_concurrently(
        spark, *(partial(validate_table, name) for name in CHECKED_TABLES)
    )
    return reduce(DataFrame.unionByName, failure_counts)


def read_accepted_tables(spark: SparkSession, source: Source, target: str) -> Tables:
    """Return the source tables with only accepted rows, for use as input to any report or job."""
    accepted_tables = {
        name: _get_validated_table(spark, target, name)
        .read()
        .where("status = 'accepted'")
        for name in CHECKED_TABLES
    }
    return open_tables(spark, source).replacing(**accepted_tables)


def read_quarantined_rows(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Return a table's quarantined rows unchanged, with all violations in ``broken_rules``."""
    return (
        _get_validated_table(spark, target, name)
        .read()
        .where("status = 'quarantine'")
        .drop("status")
    )


def _get_validated_table(spark: SparkSession, target: str, name: str) -> StoredTable:
    return StoredTable(spark, f"{target}/{name}", partition_by=["status"])


def _count_failures(
    name: str, validated_rows: DataFrame, rules: Mapping[str, str]
) -> DataFrame:
    map_entries = ", ".join(
        f"'{rule}', count_if(array_contains(broken_rules, '{rule}'))" for rule in rules
    )
    failure_counts = validated_rows.where("status = 'quarantine'").selectExpr(
        f"map({map_entries}) AS per_rule"
    )
    return failure_counts.selectExpr(
        "explode(per_rule) AS (rule_name, failed_rows)"
    ).select(
        F.lit(name).alias("table_name"),
        "rule_name",
        validated_rows.agg(F.count("*")).scalar().alias("checked_rows"),
        "failed_rows",
    )
