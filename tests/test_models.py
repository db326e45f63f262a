"""Tests that models beat naive baselines on held-out rows and handle minimal training data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from material_ledger import Tables
from material_ledger.models import catalogue, clusters, forecast, learning, terms
from material_ledger.models.learning import is_held_out
from material_ledger.sources import broadcast
from tests.builders import article, fact, label, write_tables
from tests.compare import query


def accuracy_gain_over_baseline(
    result: pd.DataFrame, label_col: str, pred_col: str
) -> float:
    """Return the model's held-out accuracy minus that of the majority-class baseline."""
    labelled = result[result[label_col].notna()]
    test = labelled[labelled.held_out]
    train = labelled[~labelled.held_out]
    assert 0.17 < labelled.held_out.mean() < 0.23 and len(test) == result.held_out.sum()
    assert set(result[pred_col]) <= set(train[label_col])
    majority_class = train[label_col].mode()[0]
    return (test[label_col] == test[pred_col]).mean() - (
        test[label_col] == majority_class
    ).mean()


def test_main_material_model_beats_baseline(spark, medium_data):
    result = catalogue.predict_main_material(spark, medium_data).toPandas()
    expected = query(
        medium_data,
        """
        SELECT article_id, material FROM articles LEFT JOIN article_labels USING (article_id)
        LEFT JOIN text_main_materials ON text = composition_label
        """,
    )
    assert sorted(zip(result.article_id, result.actual_material)) == sorted(expected)
    assert result.confidence.between(0, 1).all()
    assert (
        accuracy_gain_over_baseline(result, "actual_material", "predicted_material")
        > 0.3
    )


def test_category_model_beats_baseline(spark, medium_data):
    result = catalogue.predict_missing_category(spark, medium_data).toPandas()
    scope_categories = [name for (name,) in query(medium_data, "FROM scope_categories")]
    assert (
        result.predicted_listed == result.predicted_category.isin(scope_categories)
    ).all()
    assert (
        accuracy_gain_over_baseline(result, "actual_category", "predicted_category")
        > 0.6
    )


def test_weight_model_beats_baseline_without_data_leakage(spark, medium_data):
    result = (
        catalogue.predict_article_weight(spark, medium_data)
        .toPandas()
        .set_index("article_id")
    )
    held_out = result[result.held_out]
    median = result[~result.held_out].actual_grams.median()
    error = np.log(held_out.predicted_grams / held_out.actual_grams).abs().mean()
    assert error < 0.35 * np.log(median / held_out.actual_grams).abs().mean()
    assert result.predicted_grams.between(1, 250_000).all()

    tables = Tables.from_parquet(spark, medium_data)
    weight_col = "article_gross_weight_num"
    masked_weight = F.when(is_held_out("article_id"), 1).otherwise(F.col(weight_col))
    tables = tables.replacing(
        articles=tables["articles"].withColumn(weight_col, masked_weight)
    )
    rerun = (
        catalogue.predict_article_weight(spark, tables)
        .toPandas()
        .set_index("article_id")
    )
    assert np.allclose(rerun.predicted_grams[result.index], result.predicted_grams)


def test_models_predict_with_single_class_and_no_features(spark, tmp_path):
    null_features = {"mcc_1_name": None, "bss_2_name": None}
    source = write_tables(
        tmp_path,
        articles=[
            *(article(i, 50, **null_features) for i in range(4)),
            {"article_id": 9},
        ],
        article_properties=[label(i, "wol") for i in range(4)],
    )
    materials = catalogue.predict_main_material(spark, source).collect()
    assert [row.predicted_material for row in materials] == ["wol"] * 5
    weights = catalogue.predict_article_weight(spark, source).collect()
    assert [row.predicted_grams for row in weights] == pytest.approx([50] * 5)


def test_clusters_have_correct_centroids_and_explain_most_variance(spark, medium_data):
    result = (
        clusters.cluster_compositions(spark, medium_data)
        .toPandas()
        .set_index("article_id")
    )
    long = pd.DataFrame(
        query(medium_data, "FROM mixes"), columns=["id", "material", "percentage"]
    )
    wide = long.pivot(index="id", columns="material", values="percentage").fillna(0)
    shares = wide.div(wide.sum(axis=1), axis=0).dropna()
    result = result.sort_index()
    assert list(result.index) == list(shares.index)

    centroids = shares.groupby(result.cluster_id).transform("mean")
    assert np.allclose(result.squared_distance, ((shares - centroids) ** 2).sum(axis=1))
    assert list(result.centre_material) == list(centroids.idxmax(axis=1))
    assert list(result.material_count) == list((shares > 0).sum(axis=1))
    assert result.squared_distance.mean() < 0.25 * shares.var(ddof=0).sum()
    assert result.cluster_id.groupby(shares.apply(tuple, axis=1)).nunique().max() == 1

    profiles = (
        spark.table(clusters.PROFILES_VIEW)
        .select("cluster_id", "article_count")
        .collect()
    )
    assert dict(profiles) == result.cluster_id.value_counts().to_dict()
    assert set(result.cluster_id) == set(range(12))


def test_forecast_beats_at_least_one_naive_baseline(spark, medium_data):
    result = forecast.forecast_material_weight(spark, medium_data).toPandas()
    series = result.groupby(["country_code", "material"]).last_year_kg
    assert (series.size() == 12).all() and (result.forecast_kg >= 0).all()
    result["mean_kg"] = series.transform("mean")
    test = result[[month.month <= 2 for month in result.month_start]]
    errors = (
        test[["forecast_kg", "last_year_kg", "mean_kg"]]
        .sub(test.actual_kg, axis=0)
        .abs()
    )
    assert errors.forecast_kg.sum() < max(
        errors.last_year_kg.sum(), errors.mean_kg.sum()
    )


def test_forecast_excludes_target_year_from_training(spark, tmp_path):
    months = [
        f"{year}-{month:02}-01" for year in (2024, 2025) for month in range(1, 13)
    ]
    history = [fact(1, 10, day) for day in months]
    source = write_tables(
        tmp_path,
        articles=[article(1), article(2), article(3)],
        article_properties=[label(1, "wol"), label(2, "zijde"), label(3, "leer")],
        article_day=[
            *history,
            fact(1, 999, "2026-01-01"),
            fact(2, 5, "2026-01-01"),
            fact(3, -5),
        ],
    )
    result = forecast.forecast_material_weight(spark, source).collect()
    assert {(row.material, row.forecast_kg) for row in result} == {
        ("wol", 10),
        ("leer", 0),
    }
    assert sum(row.actual_kg for row in result) == 999


def test_unknown_terms_are_resolved_by_context_or_spelling_or_flagged(spark, tmp_path):
    # "Rekflex" is a fictional trade name, and "kateon" is a deliberate typo.
    texts = ["97% katoen, 3% elastaan", "60% wol, 40% acryl", "100% leer"] * 30
    texts += ["97% katoen, 3% rekflex", "96% katoen, 4% rekflex", "100% kateon"]
    texts += ["-", "zie etiket", "95% katoen; 5% elastaan"]
    source = write_tables(
        tmp_path, article_properties=list(map(label, range(len(texts)), texts))
    )
    result = terms.learn_term_materials(spark, source).collect()
    assert {
        (row.term, row.article_count, row.predicted_material, row.basis)
        for row in result
    } == {
        ("rekflex", 2, "elastaan", "context"),
        ("kateon", 1, "katoen", "spelling"),
        ("-", 1, None, "junk"),
        ("zie etiket", 1, None, "junk"),
        ("katoen;   elastaan", 1, None, "several_materials"),
    }


def test_most_held_out_aliases_are_predicted_correctly(spark, medium_data):
    result = terms.learn_term_materials(spark, medium_data).toPandas()
    held_out = result[result.held_out]
    assert len(held_out) >= 5 and held_out.predicted_material.notna().all()
    assert (result.confidence.between(0, 1) == result.predicted_material.notna()).all()
    is_correct = held_out.actual_material == held_out.predicted_material
    assert np.average(is_correct, weights=held_out.article_count) > 0.7


def test_models_handle_high_cardinality_classes_and_tokens(spark):
    df = spark.range(15_000).selectExpr(
        "array(concat('word', id % 5000)) AS tokens",
        "string(id % 2500) AS category",
        "double(id % 5000 % 7) AS size",
        "id >= 10000 AS held_out",
    )
    classified_df = learning.classify(df, "category", smoothing=0.02)
    assert classified_df.where("held_out AND predicted = category").count() == 5000
    regression_df = learning.regress(df, "size", gross_error=10).where("held_out")
    assert regression_df.corr("size", "predicted") > 0.95


@pytest.mark.parametrize("broadcast_scores", [200, learning.MAX_BROADCAST_SCORES])
def test_classifier_matches_reference_naive_bayes(spark, monkeypatch, broadcast_scores):
    monkeypatch.setattr(learning, "MAX_BROADCAST_SCORES", broadcast_scores)
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 0)
    df = spark.range(300).selectExpr(
        "array(concat('a', id % 11), concat('b', id * id % 17), concat('c', id div 9)) AS tokens",
        "string(pmod(hash(id), 3) + id % 11) AS category",
        "id >= 250 AS held_out",
    )
    predictions = learning.classify(df, "category", smoothing=0.1).collect()
    train = pd.DataFrame([row.asDict() for row in predictions if not row.held_out])
    has_token = train.tokens.str.join("|").str.get_dummies()
    likelihoods = (
        0.9 * has_token.groupby(train.category).mean() + 0.1 * has_token.mean()
    )
    for row in predictions:
        scores = (
            likelihoods.filter(row.tokens).prod(axis=1) * train.category.value_counts()
        )
        assert scores[row.predicted] == pytest.approx(scores.max())
        assert row.confidence == pytest.approx(scores.max() / scores.sum())


def test_similar_rare_compositions_form_separate_cluster(spark, tmp_path):
    common = [f"{5000 + step}% katoen, {step}% elastaan" for step in range(600)] * 2
    rare = [f"{1000 + step}% wol, {step}% zijde" for step in range(150)]
    very_rare = [f"{1000 + step}% leer, {step}% linnen" for step in range(50)]
    labels = list(map(label, range(1400), common + rare + very_rare))
    source = write_tables(tmp_path, article_properties=labels)
    result = clusters.cluster_compositions(spark, source, clusters=3)
    cluster_sizes = dict(result.groupBy("centre_material").count().collect())
    assert cluster_sizes == {"katoen": 1200, "wol": 150, "leer": 50}
