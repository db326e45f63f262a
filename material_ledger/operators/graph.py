"""Connected components, for clustering transitively linked names and spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from material_ledger.operators import salting
from material_ledger.operators.lookup import Lookup
from material_ledger.sources.scratch import IterationState


def with_connected_components(
    df: DataFrame, node_col: str, raw_edges_df: DataFrame
) -> DataFrame:
    """Add ``component``: the minimum node in the connected component of each row's node.

    ``raw_edges_df`` has two node columns. The large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), alternate until every component is a
    star centred on its minimum node. Each iteration roughly halves the length of a path, and the
    edge count never grows.
    """
    iteration = IterationState()
    edges_df = iteration.advance(_orient_edges(raw_edges_df))
    while not _is_star_forest(edges_df):
        edges_df = iteration.advance(_small_star(_large_star(edges_df)))
    components_df = edges_df.toDF(node_col, "component")
    return df.join(components_df, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def build_edges_by_key(df: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Connect each node to the minimum node with the same key, avoiding all-pairs edges."""
    pairs_df = df.select(key_col, node_col).toDF("node", "neighbour")
    min_neighbour = salting.least("neighbour")
    return salting.with_group_figures(
        pairs_df, "node", "neighbour", lowest=min_neighbour
    ).drop("node")


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    """Return distinct edges from a ``node`` to its smaller ``neighbour``, without self-loops."""
    endpoints_df = edges_df.toDF("a", "b").where("a != b")
    return endpoints_df.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS neighbour"
    ).distinct()


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.expr("bool_or(neighbour < node) AS has_lower"),
        )
    )
    return degrees_df.where("has_lower AND degree > 1").count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(edges_df))
        .where("neighbour > node")
        .selectExpr("neighbour AS node", "least(node, lowest) AS neighbour")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    return (
        _with_min_neighbour(edges_df)
        .selectExpr(
            "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
        )
        .distinct()
    )


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as ``lowest``, avoiding skew on high-degree nodes."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    return Lookup.of(min_neighbours_df, "node").onto(edges_df, "neighbour")
