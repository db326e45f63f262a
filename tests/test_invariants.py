"""Consistency tests for reports computed in different ways."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from material_ledger import Tables
from material_ledger.jobs.property_merge import merge_property_changes
from material_ledger.plans import alternatives, declarations, restatements, shares


def total(df, column: str) -> float:
    return df.agg(F.sum(column)).first()[0]


def test_results_are_bitwise_identical_regardless_of_partitioning(
    spark, medium_data, configure
):
    expected = shares.material_share(spark, medium_data).collect()

    configure("spark.sql.shuffle.partitions", "13")
    configure("spark.sql.adaptive.enabled", "false")
    tables = Tables.from_parquet(spark, medium_data)
    large_table_names = "article_day", "articles", "article_properties"
    repartitioned_tables = tables.replacing(
        **{name: tables[name].repartition(7) for name in large_table_names}
    )
    assert shares.material_share(spark, repartitioned_tables).collect() == expected


def test_rescaled_weights_sum_to_gross_article_weight(spark, medium_data):
    reconciliation_df = declarations.weight_reconciliation(spark, medium_data)
    gross_kg = total(
        reconciliation_df.where("bucket = 'matched_private_label'"), "gross_kg"
    )
    rescaled_kg = total(
        alternatives.declaration_rescaled(spark, medium_data), "weight_kg"
    )
    assert rescaled_kg == pytest.approx(gross_kg, rel=1e-12)


def test_corrections_reconcile_declarations_before_and_after_property_merge(
    spark, medium_data
):
    tables = Tables.from_parquet(spark, medium_data)
    updated_tables = tables.replacing(
        article_properties=merge_property_changes(spark, tables)
    )
    before = total(declarations.matched_declaration(spark, tables), "total_weight")
    after = total(
        declarations.matched_declaration(spark, updated_tables), "total_weight"
    )
    corrections = total(restatements.restate_declaration(spark, tables), "correction")
    assert after != before and before + corrections == pytest.approx(after, rel=1e-12)
