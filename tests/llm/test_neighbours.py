"""Tests for neighbour graph construction and search against brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pytest

from material_ledger.llm import graph_search, neighbour_lists
from material_ledger.llm.descent import Descent, run_nn_descent
from material_ledger.llm.graph_search import RecallError
from material_ledger.llm.neighbours import NeighbourGraph, index_distinct_vectors
from tests.compare import assert_rows
from tests.llm.builders import table, with_clashing_columns

SCHEMA = "vec_id long, embedding array<float>"
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def brute_force(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    norms = np.linalg.norm(vectors, axis=1)
    results = []
    for query_id, query in queries:
        query = np.array(query, float)
        cosines = (vectors * query).sum(axis=1) / norms / math.hypot(*query)
        nearest = [
            i for i in np.lexsort([ids, -cosines])[: k + 1] if ids[i] != query_id
        ][:k]
        for rank, i in enumerate(nearest, 1):
            results.append((query_id, rank, int(ids[i]), float(cosines[i])))
    return results


def test_saved_graph_has_high_recall_with_noise_duplicates_and_a_dense_cluster(
    spark, tmp_path, monkeypatch, caplog
):
    caplog.set_level("INFO", graph_search.__name__)
    monkeypatch.setattr(neighbour_lists, "BLOCK_BITS", 8)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1530, 24)).astype(np.float32)
    vectors[1:400] = vectors[0] + 0.1 * vectors[1:400]
    vectors[400:500] = vectors[400]
    rows = list(enumerate(vectors.tolist()))
    indexed = rows[:1500]
    queries = rows[:1500:25] + rows[1500:]

    graph = NeighbourGraph.build(table(spark, SCHEMA, indexed), Descent(degree=12))
    graph.save(f"{tmp_path}/graph")
    graph = NeighbourGraph.load(spark, f"{tmp_path}/graph")
    actual = graph.search(
        table(spark, SCHEMA, queries), beam=10, min_recall=0.97
    ).collect()
    exact = brute_force(queries, indexed, 5)
    assert len(actual) == len(exact)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in exact}
    ) >= 0.95 * len(exact)
    assert "a beam of 20" in caplog.text
    cosines = {
        (query, vec_id): score
        for query, _, vec_id, score in brute_force(queries, rows, 50)
    }
    assert all(
        row.score == pytest.approx(cosines[row[0], row[2]], abs=1e-12) for row in actual
    )
    assert [row.vec_id for row in sorted(actual) if row.query_id == 400] == [
        401,
        402,
        403,
        404,
        405,
    ]


def test_each_iteration_improves_recall_and_skips_converged_neighbourhoods(spark):
    vectors = np.random.default_rng(2).normal(size=(2000, 8))
    vectors_df = table(
        spark, "key long, vector array<double>", enumerate(vectors.tolist())
    )
    points = index_distinct_vectors(vectors_df, seed=0)
    keys = dict(points.select("node", "key").collect())
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = np.argsort(-unit_vectors @ unit_vectors.T)[:, 1:11]

    recalls, num_active = [], []
    for state in run_nn_descent(
        points, Descent(degree=10, min_new_share=0.001), tasks=2
    ):
        adjacency = state.edges.select("node", "nearest").collect()
        hits = [
            keys[dst] in exact[keys[src]]
            for src, nearest in adjacency
            for dst in nearest
        ]
        recalls.append(sum(hits) / exact.size)
        num_active.append(state.neighbourhoods.count())
    assert recalls[0] < 0.3 and recalls[-1] > 0.98 and recalls == sorted(recalls)
    assert (
        num_active == sorted(num_active, reverse=True)
        and num_active[-1] < num_active[0] / 4
    )


def test_graph_traversal_alone_finds_neighbours_in_tight_clusters_and_near_ties(spark):
    rng = np.random.default_rng(3)
    std_devs = np.repeat([0.3] * 5 + [0.01], 700)[:, None]
    centres = np.repeat(rng.normal(size=(6, 64)), 700, axis=0)
    vectors = (centres + std_devs * rng.normal(size=centres.shape)).astype(np.float32)
    rows = list(enumerate(vectors.tolist()))
    graph = NeighbourGraph.build(table(spark, SCHEMA, rows))
    nearest = graph.search(table(spark, SCHEMA, rows[::50]), min_recall=0)
    actual_pairs = {row[::2] for row in nearest.collect()}
    for queries in (rows[:3500:50], rows[3500::50]):
        assert (
            np.mean([row[::2] in actual_pairs for row in brute_force(queries, rows, 5)])
            >= 0.95
        )


def test_raises_recall_error_when_max_beam_is_too_small(spark):
    rows = list(enumerate(np.random.default_rng(4).normal(size=(1000, 32)).tolist()))
    random_graph = NeighbourGraph.build(
        table(spark, SCHEMA, rows), Descent(2, 2, min_new_share=1)
    )
    with pytest.raises(RecallError):
        random_graph.search(table(spark, SCHEMA, rows[:5]), beam=6, max_beam=6)


def test_finds_exact_neighbours_for_near_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(250, 16)).astype(np.float32)
    vectors[1:200] = vectors[0] + 0.001 * vectors[1:200]
    rows = list(enumerate(vectors.tolist()))
    graph = NeighbourGraph.build(table(spark, SCHEMA, rows))
    actual = graph.search(table(spark, SCHEMA, rows[::5]), beam=20).collect()
    assert {row[:3] for row in actual} == {
        row[:3] for row in brute_force(rows[::5], rows, 5)
    }


def test_returns_all_candidates_when_fewer_than_k_and_ignores_invalid_vectors(spark):
    rows_2d = [
        (0, [1.0, 0.0]),
        (3, [0.0, 2.0]),
        (2, [0.0, -1.0]),
        (1, [-3.0, 0.0]),
        (4, [1.0, 0.0]),
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows_4d = [(20, [1.0, 0.0, 0.0, 1.0]), (21, [0.0, 1.0, 0.0, 1.0])]
    rows = [
        *rows_2d,
        *rows_4d,
        rows_2d[1],
        (None, [1.0, 1.0]),
        *enumerate(edge_cases, 10),
    ]
    embeddings = with_clashing_columns(table(spark, SCHEMA, rows))
    actual = NeighbourGraph.build(embeddings).search(embeddings)
    assert actual.dtypes == table(spark, RESULT_SCHEMA, []).dtypes
    assert_rows(
        actual, brute_force(rows_2d, rows_2d, 5) + brute_force(rows_4d, rows_4d, 5)
    )


def test_empty_input_returns_no_neighbours(spark, tmp_path):
    empty_df = table(spark, SCHEMA, [])
    graph = NeighbourGraph.build(empty_df)
    assert graph.search(empty_df).collect() == []
    graph.save(f"{tmp_path}/graph")
    assert (
        NeighbourGraph.load(spark, f"{tmp_path}/graph").search(empty_df).collect() == []
    )
