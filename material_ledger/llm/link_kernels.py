"""Kernels that regroup neighbour graph links within tasks, so they are shuffled as arrays.

A graph has dozens of links per node, and a beam reaches thousands. With one row per link, sorting
and shuffling would cost far more than computing the cosine similarities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from material_ledger.llm.ragged import (
    flatten_lists,
    to_list_array,
    positions_in_runs,
    run_starts,
)
from material_ledger.llm.vector_kernels import POSITION_BITS, POSITION_MASK, hash_pairs

PACKET_SCHEMA = "block long, nodes array<long>, links array<long>"
REQUEST_SCHEMA = "block long, asker long, nodes array<long>"
NEIGHBOURHOOD_SCHEMA = "node long, fresh array<long>, settled array<long>"

# A link packs the neighbour's position above these flag bits. Lower flag values are sampled first.
_SETTLED, _REVERSE, _FLAG_BITS = 1, 2, 2


def link_packets(
    size: int, draw: int, block_bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert each edge to a forward and a reverse link, packed into one row per block.

    Links are pre-sampled to ``size`` per node, so a hub's links are never all sent to one task.
    """
    for edges in batches:
        targets, counts = flatten_lists(edges["nearest"])
        sources = np.repeat(edges["node"].to_numpy(), counts)
        flags = np.where(
            edges["fresh"].flatten().to_numpy(zero_copy_only=False), 0, _SETTLED
        )
        positions = np.concatenate([targets, sources]) & POSITION_MASK
        links = positions << _FLAG_BITS | np.concatenate([flags, flags | _REVERSE])
        nodes, links = _sample_links(
            np.concatenate([sources, targets]), links, size, draw
        )
        blocks, counts = np.unique(nodes >> block_bits, return_counts=True)
        packed = to_list_array(nodes, counts), to_list_array(links, counts)
        yield pa.record_batch([blocks, *packed], ["block", "nodes", "links"])


def neighbourhoods(size: int, draw: int, packets: pa.Table) -> pa.Table:
    """Sample neighbours for each node in a block. A neighbour is fresh if any link to it is."""
    nodes, links = (flatten_lists(packets[name])[0] for name in ("nodes", "links"))
    nodes, links = _sample_links(nodes, links, size, draw)
    unique_nodes = nodes[run_starts(nodes)]
    pairs = np.searchsorted(unique_nodes, nodes) << POSITION_BITS | links >> _FLAG_BITS
    is_settled = links & _SETTLED > 0
    columns = [
        to_list_array(
            _decode_nodes(unique_nodes, subset),
            np.bincount(subset >> POSITION_BITS, minlength=len(unique_nodes)),
        )
        for subset in _unique_and_difference(pairs[~is_settled], pairs[is_settled])
    ]
    return pa.table([unique_nodes, *columns], ["node", "fresh", "settled"])


def requests(
    block_bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct neighbour ``nodes`` that each ``asker`` needs from each ``block``."""
    for batch in batches:
        block_starts = batch["block"].to_numpy() << block_bits
        requesters = np.unique(block_starts)
        keyed_batch = batch.append_column("node", block_starts)
        pairs = np.sort(
            np.append(
                _encode_pairs(requesters, keyed_batch, "fresh"),
                _encode_pairs(requesters, keyed_batch, "settled"),
            )
        )
        indexes, blocks, nodes = _group_by_block(
            requesters, pairs[run_starts(pairs)], block_bits
        )
        yield pa.record_batch(
            dict(block=blocks, asker=requesters[indexes] >> block_bits, nodes=nodes)
        )


def gather_requested_rows(node_requests: pa.Table, block_rows: pa.Table) -> pa.Table:
    """Return a block's requested node rows, once per requesting ``block``."""
    block_rows = block_rows.drop_columns("block").sort_by("node")
    (nodes, counts), num_rows = flatten_lists(node_requests["nodes"]), len(block_rows)
    row_indexes = np.searchsorted(block_rows["node"].to_numpy(), nodes)
    pairs = np.sort(
        np.repeat(node_requests["asker"].to_numpy(), counts) * num_rows + row_indexes
    )
    requesters, row_indexes = np.divmod(pairs[run_starts(pairs)], num_rows)
    return block_rows.take(row_indexes).append_column("block", pa.array(requesters))


def route_candidates(block_bits: int, frontier: pa.Table, beams: pa.Table) -> pa.Table:
    """Group linked ``candidates`` by query and ``block``, excluding nodes already in the beam."""
    beams = beams.sort_by("node")
    queries = beams["node"].to_numpy()
    _, pairs = _unique_and_difference(
        _encode_pairs(queries, beams, "nearest"),
        _encode_pairs(queries, frontier, "links"),
    )
    indexes, blocks, candidates = _group_by_block(queries, pairs, block_bits)
    query_rows = beams.select(["node", "vector", "floor"]).take(indexes)
    return query_rows.append_column("block", blocks).append_column(
        "candidates", candidates
    )


def _group_by_block(
    sources: np.ndarray, pairs: np.ndarray, block_bits: int
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Group sorted pairs by source and block; return the source indexes, blocks and node lists."""
    nodes = _decode_nodes(sources, pairs)
    starts = run_starts(pairs >> block_bits)
    node_lists = to_list_array(nodes, np.diff(starts, append=len(pairs)))
    return (
        pairs[starts] >> POSITION_BITS,
        pa.array(nodes[starts] >> block_bits),
        node_lists,
    )


def _sample_links(
    nodes: np.ndarray, links: np.ndarray, size: int, draw: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the first ``size`` links per node, ordered by flags and then by hash.

    Pre-sampling subsets of the links does not change the result.
    """
    flags = links.astype(np.uint64) << 64 - _FLAG_BITS
    order = np.argsort(flags | hash_pairs(nodes, links, draw) >> _FLAG_BITS)
    order = order[np.argsort(nodes[order], kind="stable")]
    selected = order[positions_in_runs(nodes[order]) < size]
    return nodes[selected], links[selected]


def _encode_pairs(sources: np.ndarray, table: pa.Table, list_col: str) -> np.ndarray:
    """Pack each list element into an integer: its row's source index, then its own position."""
    targets, counts = flatten_lists(table[list_col])
    indexes = np.searchsorted(sources, table["node"].to_numpy())
    return np.repeat(indexes, counts) << POSITION_BITS | targets & POSITION_MASK


def _decode_nodes(sources: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Decode target node ids from pairs. Each target shares its source's vector dimension."""
    return sources[pairs >> POSITION_BITS] & ~POSITION_MASK | pairs & POSITION_MASK


def _unique_and_difference(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ``first`` and those only in ``second``, both sorted."""
    tagged = np.sort(np.concatenate([first << 1, second << 1 | 1]))
    tagged = tagged[run_starts(tagged >> 1)]
    return tagged[tagged & 1 == 0] >> 1, tagged[tagged & 1 == 1] >> 1
