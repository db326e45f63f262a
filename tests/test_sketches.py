"""Tests that approximate reports stay within their error bounds."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from material_ledger.jobs import article_sketches
from material_ledger.plans.lexicon_upkeep import approx_frequent_labels
from material_ledger.plans.weight_quality import PERCENTILES, approx_weight_quantiles
from material_ledger.sources.store import StoredTable
from tests.builders import arrow_table, article, fact, label, write_tables
from tests.compare import assert_rows, query


def test_articles_with_decimal_ids_are_counted(spark, tmp_path):
    tables = {
        "article_properties": [label(article_id, "wol") for article_id in range(3)],
        "article_day": [fact(article_id, 1) for article_id in range(3)],
    }
    for name, rows in tables.items():
        decimal_id = F.col("article_id").cast("decimal(20, 0)")
        df = spark.createDataFrame(arrow_table(name, rows)).withColumn(
            "article_id", decimal_id
        )
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    actual_df = article_sketches.approx_articles_per_material(
        spark, write_tables(tmp_path)
    )
    assert_rows(actual_df.select("material", "approx_articles"), [("wol", 3)] * 3)


def test_article_counts_are_within_five_percent(spark, tmp_path):
    ids = range(40_000)
    source = write_tables(
        tmp_path / "source",
        article_properties=[label(i, "wol, wool" if i > 2 else "zijde") for i in ids],
        article_day=[
            *(
                fact(i, 1, f"2025-0{1 + (i + offset) % 5}-10")
                for i in ids
                for offset in (0, 1)
            ),
            *(fact(1, units, "2025-12-01") for units in (0, -1, None)),
            fact(None, 1),
        ],
    )
    exact_counts = query(
        source,
        """
        SELECT material, kind, date_trunc(kind, date_date)::DATE, count(DISTINCT article_id)
        FROM facts JOIN mixes USING (article_id), unnest(['month', 'quarter', 'year']) AS k(kind)
        WHERE units > 0 GROUP BY ALL
        """,
    )
    target = str(tmp_path / "sketches")
    actual = article_sketches.approx_articles_per_material(
        spark, source, target=target
    ).collect()

    estimates = {row[:3]: row.approx_articles for row in actual}
    assert estimates.keys() == {row[:3] for row in exact_counts}
    assert all(
        abs(estimates[row[:3]] - row[3]) <= 0.05 * row[3] for row in exact_counts
    )
    assert all(
        len(row.sketch) < 17_000 for row in StoredTable(spark, target).read().collect()
    )


def test_quantile_rank_error_is_within_half_a_percentage_point(spark, tmp_path):
    rng = random.Random(6)
    weights = {
        "large": sorted(rng.randrange(1, 10**6) for _ in range(30_000)),
        "small": [1, 2, 2, 9],
        None: [5],
    }
    rows = [
        (name, grams)
        for name, values in weights.items()
        for grams in (*values, 0, None)
    ]
    rng.shuffle(rows)
    articles = [
        article(i, grams, mcc_3_name=name) for i, (name, grams) in enumerate(rows)
    ]
    quantiles = approx_weight_quantiles(
        spark, write_tables(tmp_path, articles=articles)
    ).collect()

    assert len(quantiles) == len(weights) * len(PERCENTILES)
    for name, percentile, count, grams in quantiles:
        assert count == len(weights[name]) and grams in weights[name]
        assert 100 * bisect_left(weights[name], grams) / count <= percentile + 0.5
        assert 100 * bisect_right(weights[name], grams) / count >= percentile - 0.5


def test_label_at_frequency_threshold_is_found_despite_long_tail(spark, tmp_path):
    texts = ["Wol."] * 20 + ["wol"] * 20 + [""] * 5000 + ["zijde"] * 19
    texts += [f"label {i}" for i in range(20_000 - len(texts))]
    rows = [label(None, text) for text in (*texts, None)]
    source = write_tables(tmp_path, article_properties=rows)
    assert_rows(approx_frequent_labels(spark, source), [("wol", 40), ("", 5000)])
