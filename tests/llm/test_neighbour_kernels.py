"""Tests for the neighbour graph's per-task kernels against loop-based reference implementations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa

from material_ledger.llm import link_kernels, vector_kernels
from material_ledger.llm.packets import pack_rows, unpack_rows
from material_ledger.llm.vector_kernels import NO_SIMILARITY_THRESHOLD, POSITION_BITS

LENGTH, BLOCK_BITS = 32, 4
FIRST_NODE_ID = LENGTH << POSITION_BITS


def edges_with_a_hub(num_nodes: int, degree: int) -> list[dict]:
    """Generate random adjacency lists in which all other nodes link to the first node."""
    rng, edges = np.random.default_rng(0), []
    for node in range(FIRST_NODE_ID, FIRST_NODE_ID + num_nodes):
        targets = [
            FIRST_NODE_ID,
            *(FIRST_NODE_ID + 1 + rng.permutation(num_nodes - 1)).tolist(),
        ]
        nearest = [target for target in targets if target != node][:degree]
        edges.append(
            {"node": node, "nearest": nearest, "fresh": list(rng.random(degree) < 0.3)}
        )
    return edges


def collect_neighbourhoods(
    edges: list[dict], size: int, batch_rows: int
) -> dict[int, tuple[set, set]]:
    batches = pa.Table.from_pylist(edges).to_batches(batch_rows)
    packets = pa.Table.from_batches(
        link_kernels.link_packets(size, 7, BLOCK_BITS, batches)
    )
    blocks = packets["block"].to_numpy()
    return {
        row["node"]: (set(row["fresh"]), set(row["settled"]))
        for block in set(blocks)
        for row in link_kernels.neighbourhoods(
            size, 7, packets.filter(blocks == block)
        ).to_pylist()
    }


def build_vector_messages(
    vectors: np.ndarray, top_scores: list[float], nearest: list[list[int]]
) -> pa.Table:
    batch = pa.record_batch(
        {
            "node": FIRST_NODE_ID + np.arange(len(vectors)),
            "vector": vectors.tolist(),
            "nearest": pa.array(nearest, pa.list_(pa.int64())),
            "floor": [NO_SIMILARITY_THRESHOLD] * len(vectors),
            "closest": top_scores,
        }
    )
    return pa.Table.from_batches(vector_kernels.travellers(3, [batch]))


def collect_candidate_scores(messages: pa.Table) -> dict[tuple[int, int], float]:
    nodes = messages["node"].to_pylist()
    neighbourhood = pa.table({"fresh": [nodes[1:]], "settled": [nodes[:1]]})
    return {
        (row["node"] - FIRST_NODE_ID, candidate - FIRST_NODE_ID): cosine
        for row in vector_kernels.local_joins(
            len(nodes), 3, neighbourhood, messages
        ).to_pylist()
        for candidate, cosine in zip(row["offered"], row["similarities"])
    }


def test_neighbourhoods_include_forward_and_reverse_links():
    edges = edges_with_a_hub(100, 5)
    links = defaultdict(set)
    for edge in edges:
        for neighbour, is_new in zip(edge["nearest"], edge["fresh"]):
            links[edge["node"], is_new].add(neighbour)
            links[neighbour, is_new].add(edge["node"])
    assert collect_neighbourhoods(edges, size=200, batch_rows=9) == {
        node: (links[node, True], links[node, False] - links[node, True])
        for node in range(FIRST_NODE_ID, FIRST_NODE_ID + 100)
    }


def test_hub_sampling_keeps_forward_links_and_is_independent_of_batch_size():
    edges = edges_with_a_hub(300, 5)
    single_batch = collect_neighbourhoods(edges, size=12, batch_rows=300)
    assert single_batch == collect_neighbourhoods(edges, size=12, batch_rows=40)
    (new_links, old_links), forward_links = single_batch[FIRST_NODE_ID], set(
        edges[0]["nearest"]
    )
    assert (
        old_links <= forward_links < new_links | old_links
        and len(new_links | old_links) <= 12
    )


def test_each_block_receives_requested_nodes_once_and_unchanged():
    edges, requested, received = edges_with_a_hub(100, 5), set(), []
    neighbourhoods = [
        {
            "block": edge["node"] >> BLOCK_BITS,
            "fresh": edge["nearest"],
            "settled": [edge["node"]],
        }
        for edge in edges
    ]
    for entry in neighbourhoods:
        requested |= {
            (entry["block"], node) for node in entry["fresh"] + entry["settled"]
        }
    batches = pa.Table.from_pylist(neighbourhoods).to_batches(9)
    requests = pa.Table.from_batches(link_kernels.requests(BLOCK_BITS, batches))
    for owner_block in {entry["block"] for entry in neighbourhoods}:
        nodes = range(owner_block << BLOCK_BITS, owner_block + 1 << BLOCK_BITS)
        records = [
            {"block": owner_block, "node": node, "load": [node] * (node % 3)}
            for node in nodes
        ]
        incoming = requests.filter(requests["block"].to_numpy() == owner_block)
        packets = pack_rows(
            link_kernels.gather_requested_rows(incoming, pa.Table.from_pylist(records))
        )
        for i, block in enumerate(packets["block"].to_pylist()):
            rows = unpack_rows(packets.slice(i, 1)).to_pylist()
            received += [(block, row["node"], row["load"]) for row in rows]
    assert sorted(received) == sorted(
        (block, node, [node] * (node % 3)) for block, node in requested
    )


def test_routes_each_new_candidate_to_its_block_once():
    beams = pa.table(
        {
            "node": [FIRST_NODE_ID + 1, FIRST_NODE_ID],
            "vector": [[1.0], [2.0]],
            "nearest": [[FIRST_NODE_ID + 3], [FIRST_NODE_ID + 40]],
            "floor": [0.5, NO_SIMILARITY_THRESHOLD],
        }
    )
    links = FIRST_NODE_ID + np.array([[3, 4, 20], [5, 4, 3], [40, 40, 3]])
    frontier = pa.table(
        {
            "node": [FIRST_NODE_ID + 1, FIRST_NODE_ID + 1, FIRST_NODE_ID],
            "links": links.tolist(),
        }
    )
    requests = link_kernels.route_candidates(BLOCK_BITS, frontier, beams).to_pylist()
    block = FIRST_NODE_ID >> BLOCK_BITS
    assert [tuple(request.values()) for request in requests] == [
        (FIRST_NODE_ID, [2.0], NO_SIMILARITY_THRESHOLD, block, [FIRST_NODE_ID + 3]),
        (FIRST_NODE_ID + 1, [1.0], 0.5, block, [FIRST_NODE_ID + 4, FIRST_NODE_ID + 5]),
        (FIRST_NODE_ID + 1, [1.0], 0.5, block + 1, [FIRST_NODE_ID + 20]),
    ]
    assert not len(
        link_kernels.route_candidates(BLOCK_BITS, frontier.slice(0, 0), beams)
    )


def test_only_vectors_with_close_neighbours_are_sent_at_full_precision():
    vectors = np.random.default_rng(1).normal(size=(20, LENGTH))
    messages = build_vector_messages(vectors, [0.999, 0.3] * 10, [[]] * 20)
    assert [len(vector) for vector in messages["vector"]] == [LENGTH, 0] * 10
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = collect_candidate_scores(messages)
    assert len(scores) == 20 * 19
    for (node, candidate), cosine in scores.items():
        tolerance = 0.01 if node % 2 or candidate % 2 else 1e-14
        assert abs(cosine - unit_vectors[node] @ unit_vectors[candidate]) < tolerance


def test_candidates_exclude_known_neighbours_and_include_nearly_all_other_nodes():
    vectors = np.random.default_rng(2).normal(size=(200, LENGTH))
    nearest = [edge["nearest"] for edge in edges_with_a_hub(200, 32)]
    scores = collect_candidate_scores(
        build_vector_messages(vectors, [0.3] * 200, nearest)
    )
    assert not any(
        FIRST_NODE_ID + candidate in nearest[node] for node, candidate in scores
    )
    assert len(scores) > 0.93 * 200 * (199 - 32)
