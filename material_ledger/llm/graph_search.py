"""Greedy beam search on a nearest-neighbour graph, batched over all queries.

Each query starts at its position in the node ordering. Every iteration expands the nodes newly
added to its beam, until all beams converge. In addition to its neighbours, each node has shortcut
edges to the nodes 1, 4, 16, ... positions ahead. These connect the graph's clusters, so a
sufficiently wide beam reaches every node.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from material_ledger.llm import link_kernels
from material_ledger.llm import neighbour_lists as lists
from material_ledger.llm import vector_kernels as kernels
from material_ledger.llm.neighbour_lists import node_block, node_at
from material_ledger.llm.packets import pack_rows, packet_schema
from material_ledger.sources.scratch import IterationState, materialize

_log = logging.getLogger(__name__)

# Number of queries sampled to measure recall.
RECALL_SAMPLE = 400
# Cosine similarities closer than this may differ only by floating-point summation order.
ROUNDING_TOLERANCE = 1e-14

SHORTCUTS = f"""transform(
    sequence(0, int(log(4, nodes))), n -> {node_at("place + shiftleft(1L, 2 * n)")})"""
_ENTRY_POINTS = (
    f"array_union(transform(sequence(-8, 8), n -> {node_at('place + n')}), {SHORTCUTS})"
)


class RecallError(RuntimeError):
    """Raised when the widest allowed beam does not reach the minimum recall."""


@dataclass(frozen=True)
class BeamSearch:
    """Searches a graph stored as (``node``, ``links``) and (``node``, ``vector``, ``block``)."""

    links: DataFrame
    vectors: DataFrame
    tasks: int

    @classmethod
    @contextmanager
    def over(
        cls, points_df: DataFrame, links_df: DataFrame, num_tasks: int
    ) -> Iterator[BeamSearch]:
        """Persist the graph so only queries are shuffled. Spark recomputes lost partitions."""
        vectors_df = points_df.select("node", "vector", node_block("node"))
        persisted_dfs = [
            df.repartition(key).sortWithinPartitions(key).persist()
            for df, key in ((links_df, "node"), (vectors_df, "block"))
        ]
        try:
            yield cls(*persisted_dfs, num_tasks)
        finally:
            for df in persisted_dfs:
                df.unpersist()

    def beams(
        self,
        queries_df: DataFrame,
        k: int,
        width: int,
        max_width: int,
        min_recall: float,
    ) -> DataFrame:
        """Return converged beams for positioned queries, doubling the width until recall is met."""
        beams_df = lists.init_neighbour_lists(queries_df)
        ground_truth_df = self._sampled_truth(queries_df, k + 1)
        frontier_df = queries_df.selectExpr("node", f"{_ENTRY_POINTS} AS links")
        iteration = IterationState()
        while True:
            beams_df = iteration.advance(self._step(beams_df, frontier_df, width))
            nodes_to_expand = F.expr("filter(nearest, (entry, at) -> fresh[at])")
            if not lists.count_new_neighbours(beams_df):
                recall = _compute_recall(beams_df, ground_truth_df, k)
                _log.info("a beam of %d reaches a recall of %.3f", width, recall)
                if recall >= min_recall:
                    return beams_df
                if 2 * width > max_width:
                    raise RecallError(
                        f"a beam of {width} reaches a recall of only {recall:.3f}"
                    )
                width = 2 * width
                nodes_to_expand = F.col("nearest")
            query_nodes_df = beams_df.select(
                F.col("node").alias("query"), F.explode(nodes_to_expand).alias("node")
            )
            frontier_df = query_nodes_df.join(self.links, "node").selectExpr(
                "query AS node", "links"
            )

    def _step(
        self, beams_df: DataFrame, frontier_df: DataFrame, width: int
    ) -> DataFrame:
        block_bits = lists.BLOCK_BITS

        def build_requests(frontier: pa.Table, queries: pa.Table) -> pa.Table:
            return pack_rows(
                link_kernels.route_candidates(block_bits, frontier, queries)
            )

        queries_df = beams_df.select(
            "node", "vector", "nearest", lists.similarity_threshold(width)
        )
        requests_df = lists.cogroup_by_block(
            build_requests,
            lists.assign_blocks(frontier_df.coalesce(self.tasks), width),
            lists.assign_blocks(queries_df, width),
            packet_schema(
                dict(queries_df.drop("nearest").dtypes, candidates="array<long>")
            ),
        ).coalesce(self.tasks)
        candidates_df = lists.generate_candidates(
            partial(kernels.visit, width), self.vectors, requests_df, width
        )
        return lists.merge_candidates(
            beams_df, candidates_df.coalesce(self.tasks), width
        ).coalesce(self.tasks)

    def _sampled_truth(self, queries_df: DataFrame, num_neighbours: int) -> DataFrame:
        """Compute the ground truth for a sample of queries by brute force.

        ``wanted`` is the number of true neighbours and ``bar`` is their minimum similarity. The
        scan is for evaluation only and returns no neighbour ids, so it cannot leak into results.
        """
        sample = (
            queries_df.orderBy("key")
            .limit(RECALL_SAMPLE)
            .select("node", "vector")
            .toArrow()
        )
        similarities_df = self.vectors.coalesce(self.tasks).mapInArrow(
            partial(kernels.highest_cosines, sample, num_neighbours),
            "node long, similarity double",
        )
        rank = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("similarity"))
        )
        top_by_query = (
            similarities_df.withColumn("turn", rank)
            .where(F.col("turn") <= num_neighbours)
            .groupBy("node")
        )
        ground_truth_df = top_by_query.agg(
            F.count("*").alias("wanted"), F.min("similarity").alias("bar")
        )
        return materialize(ground_truth_df.coalesce(1))


def _compute_recall(beams_df: DataFrame, ground_truth_df: DataFrame, k: int) -> float:
    """Return recall@k over the sampled queries, excluding self-matches."""
    hits_expr = f"size(filter(similarities, similarity -> similarity >= bar - {ROUNDING_TOLERANCE}))"
    sampled_df = beams_df.join(F.broadcast(ground_truth_df), "node")
    return (
        1
        - (
            sampled_df.selectExpr(f"avg(greatest(wanted - {hits_expr}, 0))").first()[0]
            or 0
        )
        / k
    )
