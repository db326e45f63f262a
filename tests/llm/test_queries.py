"""Tests for queries on the shared tables, using reference SQL for the columns it can express."""

from __future__ import annotations

import html
import re
import shutil
from importlib.resources import files
from zlib import crc32

import duckdb
import pyarrow as pa
import pytest

from material_ledger.llm import queries
from material_ledger.llm.__main__ import main
from tests.compare import assert_rows
from tests.llm import builders


def stated(data_dir: str, query_name: str) -> pa.Table:
    sql_file = files("material_ledger.llm") / "sql" / f"{query_name}.sql"
    with duckdb.connect() as connection:
        connection.create_function(
            "fold", lambda key: crc32(b"%d" % key) % 5, ["BIGINT"], "BIGINT"
        )
        for table in ("documents", "pages", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql_file.read_text()).to_arrow_table()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.language_model_scores, "unigram_baseline"),
        (queries.source_mix, "source_targets"),
        (queries.archived_pages, "payload_revisits"),
    ],
)
def test_columns_match_reference_sql(spark, small_data, query, statement):
    expected = stated(small_data, statement)
    actual = query(spark, small_data).select(expected.column_names)
    assert_rows(actual, zip(*expected.to_pydict().values()))


def test_url_verdicts_match_sql_rules_and_fall_back_to_outcomes(
    spark, small_data, tmp_path
):
    expected = list(zip(*stated(small_data, "rule_verdicts").to_pydict().values()))
    bad_host = next(host for _, host, _, rule, _ in expected if not rule)
    # The outcomes are synthetic test data.
    outcomes = [(f"http://{host}/", host == bad_host) for _, host, *_ in expected] * 40
    shutil.copy(f"{small_data}/pages.parquet", tmp_path)
    for name, schema, rows in (
        ("page_outcomes", "url string, is_bad boolean", outcomes),
        ("public_suffixes", "rule string", [("example.com",), ("*.example.net",)]),
    ):
        builders.table(spark, schema, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_rows(
        queries.url_verdicts(spark, str(tmp_path)).drop("bad_share", "lower_bound"),
        [
            (*row[:4], row[4] or ("block" if row[1] == bad_host else "allow"))
            for row in expected
        ],
    )


def test_nearest_neighbours_has_high_recall(spark, small_data):
    exact = stated(small_data, "exact_neighbours").to_pydict()
    actual = (
        queries.nearest_neighbours(spark, small_data)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(exact["vec_id"])
    assert len(
        set(actual) & set(zip(exact["query_id"], exact["vec_id"]))
    ) >= 0.95 * len(actual)


def test_main_texts_match_article_element_text(spark, small_data, tmp_path):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>.*</article>", page, re.DOTALL)[0]
        )
        return "\n".join(
            " ".join(html.unescape(text).split()) for text in blocks if text.strip()
        )

    pages = duckdb.read_parquet(f"{small_data}/pages.parquet").fetchall()
    main(["main_texts", small_data, f"{tmp_path}/texts"])
    actual = spark.read.parquet(f"{tmp_path}/texts").select("page_id", "text")
    assert_rows(
        actual, [(page_id, extract_article_text(page)) for page_id, _, page in pages]
    )
