"""Tests for fuzzy matching and connected components against brute force, using random strings."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from material_ledger.operators import graph, spelling
from material_ledger.sources import broadcast
from tests.compare import assert_rows


def random_texts(count: int, lengths: range, seed: int) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices("abc", k=rng.choice(lengths))) for _ in range(count)}
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, limit):
    probe_df = spark.createDataFrame(
        pa.table({"probe": random_texts(400, range(12), 1)})
    )
    target_df = spark.createDataFrame(
        pa.table({"target": random_texts(200, range(12), 2)})
    )
    actual_df = spelling.fuzzy_join(
        probe_df, "probe", target_df, "target", limit
    ).distinct()
    pairs_df = probe_df.crossJoin(target_df).withColumn(
        "distance", F.levenshtein("probe", "target")
    )
    assert_rows(actual_df, pairs_df.where(f"distance <= {limit}").collect())


def test_single_edits_are_connected_at_any_position_in_short_and_long_texts(spark):
    texts = set(random_texts(300, range(5, 9), 3))
    for length in (63, 64, 65, 127, 128, 129, 1000):
        for pos in {0, 1, 62, 63, 64, 65, 127, 128, length - 1, length}:
            edits = (("", 1), ("z", 1), ("z", 0), ("zz", 1))
            for edit_type, (inserted, num_removed) in enumerate(edits):
                (text,) = random_texts(
                    1, range(length, length + 1), hash((length, pos, edit_type))
                )
                texts |= {text, text[:pos] + inserted + text[pos + num_removed :]}
    terms_df = spark.createDataFrame(
        pa.table({"id": range(len(texts)), "text": sorted(texts)})
    )
    one_edit_apart = F.expr("levenshtein(a.text, b.text, 1) = 1")
    edges_df = (
        terms_df.alias("a")
        .join(terms_df.alias("b"), one_edit_apart)
        .select("a.id", "b.id")
    )
    expected = set(edges_df.collect())

    actual = set(spelling.build_single_edit_edges(terms_df, "id", "text").collect())
    assert actual <= expected
    assert reference_connected_components(
        range(len(texts)), actual
    ) == reference_connected_components(range(len(texts)), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, broadcast.MAX_BROADCAST_BYTES])
def test_components_of_long_paths_star_and_isolated_nodes(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", broadcast_bytes)
    shuffled_nodes = random.Random(4).sample(range(100, 300), 200)
    edges = [
        *pairwise(range(-20, 100)),
        *pairwise(shuffled_nodes),
        *((900, leaf) for leaf in range(300, 900)),
        (950, 950),
        (300, 900),
    ]
    nodes = range(-20, 1000)
    edges_df = spark.createDataFrame(
        pa.table(list(map(pa.array, zip(*edges))), ["one", "other"])
    )
    actual_df = graph.with_connected_components(
        spark.range(nodes.start, nodes.stop), "id", edges_df
    )
    assert_rows(actual_df, reference_connected_components(nodes, edges).items())
