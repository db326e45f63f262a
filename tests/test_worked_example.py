"""Reports on a small article catalogue match hand-calculated results."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from material_ledger import Settings, Tables
from material_ledger.plans import attributes, base_table, declarations, shares
from material_ledger.sources.schemas import SchemaError
from tests.builders import arrow_table, article, attribute, fact, label, write_tables
from tests.compare import assert_rows

LINE_COLUMNS = (
    "article_id",
    "country_code",
    "material",
    "net_despatch_qty",
    "total_weight",
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"),
        articles=[
            article(1, 200),
            article(2, 500),
            article(3, 100, bss_2_name="Scarves"),
            article(4, 250, business_model_desc="Wholesale"),
            article(5, 67, business_model_desc="Wholesale"),
            article(6, 300_000, bss_2_name=None),
            article(7, 100, preferred_supplier_name="S2"),
            article(8, 400, bss_2_name="Dresses"),
            article(9, None),
            article(10, 800, mcc_3_name="C2"),
        ],
        article_properties=[
            label(1, "80% Katoen, 20% Polyester"),
            attribute(1, "QBC", "Materiaal", "Katoen"),
            attribute(1, "K01", "Kleur", "Rood"),
            attribute(2, "Y02", "Samenstelling", "50% wool/50% acryl"),
            attribute(2, "y02", "Materiaal", "Zijde"),
            label(3, "Wol"),
            label(4, "100% katoen"),
            attribute(5, "QBC", "Materiaal", "Katoen"),
            label(6, "100% katoen."),
            label(7, "100% viscose"),
            label(8, "100% viscose"),
            label(9, "100% velvet"),
            attribute(10, "V01", "Materiaal voering", "Leer"),
            attribute(10, "V01", None, "leer"),
        ],
        article_day=[
            fact(1, 60, "2025-01-01"),
            fact(1, 40, "2025-12-31"),
            fact(1, 9, "2024-12-31"),
            fact(1, 50, country="BE"),
            fact(1, 30, country="DE"),
            fact(4, 8, "2024-02-29", country="DE"),
            fact(9, 4, country="BE"),
            *map(
                fact, (2, 3, 4, 5, 6, 7, 8, 10, 99), (20, 10, 8, 15, 1, 50, -5, None, 2)
            ),
        ],
    )


def test_matched_declaration(spark, source):
    assert_rows(
        declarations.matched_declaration(spark, source).select(*LINE_COLUMNS),
        [
            (1, "BE", "katoen", 50, 8.0),
            (1, "BE", "polyester", 50, 2.0),
            (1, "NL", "katoen", 100, 16.0),
            (1, "NL", "polyester", 100, 4.0),
            (2, "NL", "acryl", 20, 5.0),
            (2, "NL", "wol", 20, 5.0),
            (3, "NL", "wol", 10, 1.0),
            (6, "NL", "katoen", 1, 300.0),
            (8, "NL", "viscose", -5, -2.0),
        ],
    )


def test_unmatched_declaration_rounds_half_away_from_zero(spark, source):
    lines_df = declarations.unmatched_declaration(spark, source).select(
        "article_id", "total_weight"
    )
    assert_rows(lines_df, [(5, 1.01), (9, 0.0)])


def test_totals_count_units_once_per_line(spark, source):
    totals_df = declarations.declaration_totals(spark, source)
    assert_rows(totals_df, [("matched", 9, 339.0, 346), ("unmatched", 2, 1.01, 19)])


def test_material_share_is_sorted_by_share_descending(spark, source):
    assert [tuple(row) for row in shares.material_share(spark, source).collect()] == [
        ("Ladies", "Tops", "katoen", 53.33, 24.0, 45.0),
        ("Ladies", "Tops", "polyester", 13.33, 6.0, 45.0),
        ("Ladies", "Tops", "acryl", 11.11, 5.0, 45.0),
        ("Ladies", "Tops", "viscose", 11.11, 5.0, 45.0),
        ("Ladies", "Tops", "wol", 11.11, 5.0, 45.0),
    ]


def test_control_counts_and_underlying_views(spark, source):
    assert_rows(base_table.control_counts(spark, source), [(12, 8, 4, 4, 7)])
    assert spark.table("matched_articles").count() == 8
    assert_rows(
        spark.sql("SELECT article_id FROM unmatched_articles"),
        [(5,), (9,), (10,), (99,)],
    )


def test_wide_table_has_a_distinct_column_for_every_attribute(spark, source):
    wide_df = attributes.pivot_discovered_properties(spark, source)
    assert {field.name: field.metadata["comment"] for field in wide_df.schema[1:]} == {
        "undescribed": "null",
        "qbc_materiaal": "QBC - materiaal",
        "v01_materiaal_voering": "V01 - materiaal voering",
        "y02_materiaal": "Y02 - materiaal",
        "y02_materiaal_2": "y02 - materiaal",
    }
    assert_rows(
        wide_df.where("article_id IN (2, 10)"),
        [
            (2, None, None, None, "50% wool/50% acryl", "zijde"),
            (10, "leer", None, "leer", None, None),
        ],
    )


def test_period_countries_business_model_and_scope_are_configurable(spark, source):
    settings = Settings(
        period_start=date(2024, 2, 29),
        period_end=date(2024, 2, 29),
        countries=("DE",),
        business_model="Wholesale",
        scope_categories=("C1",),
        scope_suppliers=("S1", "S1", "S2"),
    )
    lines_df = declarations.matched_declaration(spark, source, settings).select(
        *LINE_COLUMNS
    )
    assert_rows(lines_df, [(4, "DE", "katoen", 8, 2.0)])


def test_accepts_fractional_quantities_and_missing_loaded_at(spark, source):
    tables = Tables.from_parquet(spark, source)
    fractional_qty = F.expr("CAST(net_despatch_qty / 8 AS decimal(10, 3))")
    facts_df = (
        tables["article_day"]
        .drop("loaded_at")
        .withColumn("net_despatch_qty", fractional_qty)
    )
    lines_df = declarations.matched_declaration(
        spark, tables.replacing(article_day=facts_df)
    )
    assert_rows(
        lines_df.where("article_id = 3").select(*LINE_COLUMNS),
        [(3, "NL", "wol", 1.25, 0.13)],
    )


def test_extreme_percentage_or_weight_does_not_affect_other_lines(spark, tmp_path):
    source = write_tables(
        tmp_path,
        articles=[article(1), article(2, 2**62), article(3, 67)],
        article_properties=[
            label(1, f"{10**45}% wol"),
            label(2, "wol"),
            label(3, "wol"),
        ],
        article_day=[fact(1, 1), fact(2, 1000), fact(3, -15)],
    )
    lines_df = declarations.matched_declaration(spark, source).select(
        "article_id", "total_weight"
    )
    assert_rows(lines_df, [(1, 1e43), (2, 2.0**62), (3, -1.01)])


def test_empty_scope_list_produces_no_declaration_lines(spark, source):
    totals_df = declarations.declaration_totals(
        spark, source, Settings(scope_suppliers=())
    )
    assert_rows(totals_df, [("matched", 0, None, None), ("unmatched", 0, None, None)])


def test_select_properties_falls_back_to_join_for_many_material_codes(spark, tmp_path):
    rows = [
        attribute(1, f"R{i}", name, "wol")
        for i in range(600)
        for name in ("Material", "")
    ]
    rows += [attribute(1, "Y02", None, "wol"), attribute(1, "K01", "Kleur", "rood")]
    source = write_tables(tmp_path, article_properties=rows)
    assert attributes.select_properties(spark, source).count() == 1201


@pytest.mark.parametrize(
    "wrong",
    [
        {"period_end": date(2024, 1, 1)},
        {"countries": ()},
        {"countries": ("NL", "NL")},
        {"weight_cap_grams": 0},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


@pytest.mark.parametrize(
    ("table", "column"),
    [("articles", "article_gross_weight_num"), ("article_day", "net_despatch_qty")],
)
def test_reports_raise_on_missing_column_in_directory_source(
    spark, tmp_path, table, column
):
    source = write_tables(tmp_path)
    declarations.matched_declaration(spark, source)
    pq.write_table(
        arrow_table(table, []).drop_columns(column), f"{source}/{table}.parquet"
    )
    reports = declarations.matched_declaration, declarations.unmatched_declaration
    for report in (*reports, shares.material_share):
        with pytest.raises(SchemaError, match=f"{column} is missing"):
            report(spark, source)


@pytest.mark.parametrize(
    "new_id", ["repeat('0', int(article_id)) || '7'", "decimal(article_id)"]
)
def test_id_and_flag_columns_accept_any_consistent_type(spark, source, new_id):
    tables = Tables.from_parquet(spark, source)
    table_names = "articles", "article_day", "article_properties"
    dfs = {
        name: tables[name].withColumn("article_id", F.expr(new_id))
        for name in table_names
    }
    passthrough_columns = {
        "private_brand_ind": F.lit("Y"),
        "preferred_supplier_id": F.lit("S-1"),
    }
    dfs["articles"] = dfs["articles"].withColumns(passthrough_columns)

    lines_df = declarations.declaration_lines(spark, tables.replacing(**dfs))
    totals_df = lines_df.groupBy("report", *passthrough_columns).sum("total_weight")
    assert_rows(
        totals_df, [("matched", "Y", "S-1", 339.0), ("unmatched", "Y", "S-1", 1.01)]
    )
    assert (
        len(base_table.combine_article_facts(spark, tables.replacing(**dfs)).collect())
        == 12
    )
    with pytest.raises(SchemaError, match="article_id differs in type"):
        declarations.declaration_lines(
            spark, tables.replacing(articles=dfs["articles"])
        )
