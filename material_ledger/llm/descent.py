"""NN-descent: build a k-NN graph on the premise that neighbours of neighbours are likely neighbours.

This follows Dong et al., "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures" (2011). In each iteration, a node's neighbourhood consists of the node, its neighbours and
a sample of its reverse neighbours. Spark joins the members' vectors to the neighbourhoods, and a
local join compares all pairs with a new member. Neighbourhoods without one are filtered out before
the join, and a node's candidates exclude its known neighbours, so iterations get cheaper as the
graph converges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from material_ledger.llm import link_kernels
from material_ledger.llm import neighbour_lists as lists
from material_ledger.llm import vector_kernels as kernels
from material_ledger.llm.neighbour_lists import node_block, node_at
from material_ledger.llm.packets import pack_rows, packet_schema
from material_ledger.sources.scratch import IterationState


@dataclass(frozen=True)
class Descent:
    """Settings to find ``degree`` neighbours per node, until at most ``min_new_share`` change.

    Each neighbourhood samples up to ``reverse_sample`` reverse neighbours, preferring new ones and
    resampling every iteration, so a hub costs no more than any other node.
    """

    degree: int = 32
    reverse_sample: int = 48
    min_new_share: float = 0.02
    seed: int = 0


class DescentIteration(NamedTuple):
    """One iteration's processed ``neighbourhoods``, updated ``edges`` and number of new edges."""

    neighbourhoods: DataFrame
    edges: DataFrame
    new_edges: int


def run_nn_descent(
    points: DataFrame, config: Descent, tasks: int
) -> Iterator[DescentIteration]:
    """Run NN-descent over indexed points, yielding each iteration until the graph converges.

    The first iteration assigns random neighbours. Neighbour lists only ever improve, which
    guarantees termination. An iteration's DataFrames are valid until the next one is requested.
    """
    convergence_threshold = config.min_new_share * config.degree * points.count()
    edges = lists.init_neighbour_lists(points)
    active_neighbourhoods = _random_neighbourhoods(points, config)
    edge_state = IterationState()
    neighbourhood_state = IterationState()
    for iteration in count():
        active_neighbourhoods = neighbourhood_state.advance(
            active_neighbourhoods.coalesce(tasks)
        )
        candidates = _local_joins(
            active_neighbourhoods, edges, config.degree, config.seed + iteration, tasks
        )
        edges = edge_state.advance(
            lists.merge_candidates(edges, candidates, config.degree).coalesce(tasks)
        )
        yield (
            result := DescentIteration(
                active_neighbourhoods, edges, lists.count_new_neighbours(edges)
            )
        )
        if result.new_edges <= convergence_threshold:
            return
        active_neighbourhoods = neighbourhoods(edges, config, iteration).where(
            "size(fresh) > 0"
        )


def neighbourhoods(
    edges: DataFrame, config: Descent, seed_offset: int = 0
) -> DataFrame:
    """Build the neighbourhood of each ``node`` from new (``fresh``) and old (``settled``) edges."""
    sampling_args = config.degree + config.reverse_sample, config.seed + seed_offset

    def build_neighbourhoods(packets: pa.Table) -> pa.Table:
        return link_kernels.neighbourhoods(*sampling_args, packets)

    pack_edges = partial(link_kernels.link_packets, *sampling_args, lists.BLOCK_BITS)
    packets = edges.select("node", "nearest", "fresh").mapInArrow(
        pack_edges, link_kernels.PACKET_SCHEMA
    )
    return packets.groupBy("block").applyInArrow(
        build_neighbourhoods, link_kernels.NEIGHBOURHOOD_SCHEMA
    )


def _random_neighbourhoods(points: DataFrame, config: Descent) -> DataFrame:
    """Build initial neighbourhoods, half subsequent and half random nodes; only the node is new."""
    index_expr = f"if(n % 2 = 0, place + 1 + n div 2, xxhash64(node, n, {config.seed}))"
    neighbours_expr = (
        f"transform(sequence(0, {config.degree}), n -> {node_at(index_expr)})"
    )
    return points.selectExpr(
        "node", "array(node) AS fresh", f"{neighbours_expr} AS settled"
    )


def _local_joins(
    active_neighbourhoods: DataFrame,
    edges: DataFrame,
    degree: int,
    seed: int,
    tasks: int,
) -> DataFrame:
    """Generate candidates from all neighbourhoods, sending a vector once per block that needs it."""
    join_groups = active_neighbourhoods.select(
        node_block("node"),
        "fresh",
        F.array_append("settled", F.col("node")).alias("settled"),
    )
    build_requests = partial(link_kernels.requests, lists.BLOCK_BITS)
    payloads = _build_node_payloads(edges, degree, seed)
    members = lists.cogroup_by_block(
        _pack_requested_rows,
        join_groups.mapInArrow(build_requests, link_kernels.REQUEST_SCHEMA),
        payloads.select("*", node_block("node")),
        packet_schema(dict(payloads.dtypes)),
    )
    run_local_joins = partial(kernels.local_joins, degree, seed)
    return lists.generate_candidates(
        run_local_joins, join_groups, members.coalesce(tasks), degree
    ).coalesce(tasks)


def _pack_requested_rows(asked: pa.Table, residents: pa.Table) -> pa.Table:
    return pack_rows(link_kernels.gather_requested_rows(asked, residents))


def _build_node_payloads(edges: DataFrame, degree: int, seed: int) -> DataFrame:
    max_similarity = lists.similarity_threshold(1).alias("closest")
    nodes = edges.select(
        "node", "vector", "nearest", lists.similarity_threshold(degree), max_similarity
    )
    array_fields = (
        f"vector {dict(edges.dtypes)['vector']}, code array<byte>, known array<byte>"
    )
    return nodes.mapInArrow(
        partial(kernels.travellers, seed), f"node long, floor double, {array_fields}"
    )
