"""The arithmetic inside the tasks of the neighbour search.

The search computes every cosine from the given vectors, in double precision. While the graph is
built, a vector travels as a code of one byte per component, unless it has neighbours so close that
the code would blur them. A table that is passed here holds vectors of one length, unless it says
otherwise.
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

# A node's number holds its place in so many bits, and above them the length of its vector.
POSITION_BITS = 40
POSITION_MASK = np.int64(2**POSITION_BITS - 1)
# Below every cosine.
NO_SIMILARITY_THRESHOLD = -2.0
CANDIDATE_COLUMNS = {
    "node": "long",
    "offered": "array<long>",
    "similarities": "array<double>",
}

_CELL_BITS = 62
# A code may blur the distance to the nearest neighbour that is known by this share.
_QUANTIZATION_TOLERANCE = 0.001
# A node's neighbours each set two of so many bits.
_BLOOM_FILTER_BITS = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# So many components are gathered at a time, and so many pairs before the best are picked.
_STEP_COMPONENTS, _STEP_PAIRS = 2**19, 2**20


def with_cells(
    seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``cell`` to vectors of any length: the sides of random planes that each lies on."""
    for length, rows in _group_by_dimension(batches):
        planes = np.random.default_rng(seed).normal(size=(length, _CELL_BITS))
        cells = (_to_unit_vectors(rows) @ planes > 0) @ 2 ** np.arange(_CELL_BITS)
        yield rows.append_column("cell", cells)


def hash_pairs(nodes: np.ndarray, others: np.ndarray, draw: int) -> np.ndarray:
    """A pseudorandom number for each pair, and another one in each draw."""
    mixed = (
        nodes.astype(np.uint64) + np.int64(draw).view(np.uint64)
    ) * _HASH_MULTIPLIER
    mixed = (mixed ^ mixed >> 32 ^ others.astype(np.uint64)) * _HASH_MULTIPLIER
    return (mixed ^ mixed >> 32) * _HASH_MULTIPLIER


def travellers(
    draw: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Nodes of any length as they visit neighbourhoods, with either ``vector`` or ``code`` empty.

    ``known`` is a Bloom filter of the node's neighbours. It is hashed anew in each draw, so a
    stranger that it mistakes for one gets another chance.
    """
    for length, rows in _group_by_dimension(batches):
        directions = _to_unit_vectors(rows)
        codes = np.rint(
            127 * directions / np.abs(directions).max(axis=1, keepdims=True)
        )
        # Only the part of an error that points at the neighbour changes the distance.
        errors = np.linalg.norm(
            _normalize_vectors(codes) - directions, axis=1
        ) / np.sqrt(length)
        is_coded = (errors / _QUANTIZATION_TOLERANCE) ** 2 < 2 - 2 * rows[
            "closest"
        ].to_numpy()
        whole = flatten_lists(rows["vector"])[0][np.repeat(~is_coded, length)]

        nearest, counts = flatten_lists(rows["nearest"])
        owners = np.repeat(np.arange(len(rows)), counts)
        known = np.zeros((len(rows), _BLOOM_FILTER_BITS), bool)
        known[
            owners, _get_bloom_positions(rows["node"].to_numpy()[owners], nearest, draw)
        ] = True
        known = np.packbits(known, bitorder="little").view(np.int8)
        yield (
            rows.select(["node", "floor"])
            .append_column("vector", to_list_array(whole, length * ~is_coded))
            .append_column(
                "code",
                to_list_array(np.int8(codes[is_coded]).ravel(), length * is_coded),
            )
            .append_column(
                "known",
                to_list_array(known, np.full(len(rows), _BLOOM_FILTER_BITS // 8)),
            )
        )


def local_joins(
    degree: int, draw: int, neighbourhoods: pa.Table, members: pa.Table
) -> pa.Table:
    """Let each neighbourhood's ``fresh`` nodes meet one another and its ``settled`` ones.

    A node is offered the best ``degree`` of those that it met, that beat its ``floor`` and that it
    does not know yet. The members are ``travellers`` of the same draw.
    """
    members = members.sort_by("node")
    nodes = members["node"].to_numpy()
    vectors = _decode_vectors(members)
    known = flatten_lists(members["known"])[0].view(np.uint8).reshape(len(members), -1)
    floors, found, kept = members["floor"].to_numpy().copy(), [], 0
    step = max(_STEP_COMPONENTS // (2 * degree * vectors.shape[1]), 1)
    for part in (
        neighbourhoods.slice(at, step) for at in range(0, len(neighbourhoods), step)
    ):
        fresh = _build_padded_indices(part["fresh"], nodes)
        settled = _build_padded_indices(part["settled"], nodes)
        for takers, givers, scores in _find_candidate_pairs(
            fresh, settled, vectors, floors
        ):
            bits = _get_bloom_positions(nodes[takers], nodes[givers], draw)
            is_new = ~np.all(known[takers, bits >> 3] >> (bits & 7) & 1, axis=0)
            found.append((takers[is_new], givers[is_new], scores[is_new]))
        # Thinning bounds the memory, and a node with enough offers can ask more of the next.
        if sum(len(takers) for takers, *_ in found) > 1.5 * kept + _STEP_PAIRS:
            takers, givers, scores = map(np.concatenate, zip(*found))
            best = _select_top_k(takers, givers, scores, degree)
            last = best[positions_in_runs(takers[best]) == degree - 1]
            floors[takers[last]] = scores[last]
            found, kept = [(takers[best], givers[best], scores[best])], len(best)
    takers, givers, scores = map(np.concatenate, zip(*found))
    return _build_candidate_table(nodes, takers, nodes[givers], scores, degree)


def visit(width: int, block: pa.Table, errands: pa.Table) -> pa.Table:
    """Offer each query the best ``width`` of its ``candidates`` that beat its ``floor``."""
    if not len(errands):
        return _build_candidate_table(*[np.zeros(0, np.int64)] * 3, np.zeros(0), width)
    block = block.sort_by("node")
    candidates, counts = flatten_lists(errands["candidates"])
    askers = np.repeat(np.arange(len(errands)), counts)
    places = np.searchsorted(block["node"].to_numpy(), candidates)
    queries = _to_unit_vectors(errands)
    vectors = _to_unit_vectors(block)
    step = max(_STEP_COMPONENTS // vectors.shape[1], 1)
    parts = (np.s_[at : at + step] for at in range(0, len(places), step))
    scores = np.concatenate(
        [np.vecdot(queries[askers[at]], vectors[places[at]]) for at in parts]
    )
    better = scores > errands["floor"].to_numpy()[askers]
    nodes = errands["node"].to_numpy()
    return _build_candidate_table(
        nodes, askers[better], candidates[better], scores[better], width
    )


def accept(size: int, lists: pa.Table, offers: pa.Table) -> pa.Table:
    """Keep the ``size`` best of what each node holds and is offered; mark new ones ``fresh``."""
    lists = lists.sort_by("node")
    columns = []
    for table, name in ((lists, "nearest"), (offers, "offered")):
        entries, counts = flatten_lists(table[name])
        owners = np.searchsorted(lists["node"].to_numpy(), table["node"].to_numpy())
        columns.append(
            (
                np.repeat(owners, counts),
                entries,
                flatten_lists(table["similarities"])[0],
            )
        )
    owners, entries, scores = map(np.concatenate, zip(*columns))
    best = _select_top_k(owners, entries, scores, size)
    counts = np.bincount(owners[best], minlength=len(lists))
    return (
        lists.select(["node", "vector"])
        .append_column("nearest", to_list_array(entries[best], counts))
        .append_column("similarities", to_list_array(scores[best], counts))
        .append_column("fresh", to_list_array(best >= len(columns[0][0]), counts))
    )


def highest_cosines(
    probes: pa.Table, count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each probe's ``node``, its ``count`` highest cosines in each batch, for any lengths."""
    alike = dict(_group_by_dimension(probes.combine_chunks().to_batches()))
    for length, rows in _group_by_dimension(batches):
        if length in alike:
            cosines = np.sort(
                _to_unit_vectors(alike[length]) @ _to_unit_vectors(rows).T
            )[:, -count:]
            nodes = np.repeat(alike[length]["node"].to_numpy(), cosines.shape[1])
            yield pa.record_batch({"node": nodes, "similarity": cosines.ravel()})


def _group_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        yield from (
            (length, batch.filter(lengths == length)) for length in np.unique(lengths)
        )


def _to_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return _normalize_vectors(flatten_lists(rows["vector"])[0].reshape(len(rows), -1))


def _decode_vectors(members: pa.Table) -> np.ndarray:
    (codes, lengths), (whole, _) = flatten_lists(members["code"]), flatten_lists(
        members["vector"]
    )
    is_coded = np.repeat(lengths > 0, (len(codes) + len(whole)) // len(members))
    components = np.empty(len(is_coded), whole.dtype)
    components[is_coded], components[~is_coded] = codes, whole
    return _normalize_vectors(components.reshape(len(members), -1))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.sqrt(np.vecdot(vectors, vectors))[:, None]
    return vectors


def _get_bloom_positions(
    nodes: np.ndarray, neighbours: np.ndarray, draw: int
) -> np.ndarray:
    drawn = hash_pairs(nodes, neighbours, draw)
    return (
        np.array([drawn >> 32, drawn >> 48]).astype(np.uint16) & _BLOOM_FILTER_BITS - 1
    )


def _build_padded_indices(lists: pa.ChunkedArray, nodes: np.ndarray) -> np.ndarray:
    """The entries' places among the nodes, as a matrix that is filled up with -1."""
    entries, counts = flatten_lists(lists)
    matrix = np.full((len(counts), counts.max()), -1, np.int32)
    matrix[np.arange(counts.max()) < counts[:, None]] = np.searchsorted(nodes, entries)
    return matrix


def _find_candidate_pairs(
    fresh: np.ndarray, settled: np.ndarray, vectors: np.ndarray, floors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Takers, givers and cosines, for the pairs within a row that beat the taker's floor."""
    everyone = np.hstack([fresh, settled])
    cosines = vectors[fresh] @ vectors[everyone].mT
    for takers, givers, scores in (
        (fresh, everyone, cosines),
        (settled, fresh, cosines[:, :, fresh.shape[1] :].mT),
    ):
        takers, givers = takers[:, :, None], givers[:, None, :]
        bars = np.where(takers < 0, np.inf, floors[takers])
        better = (scores > bars) & (givers >= 0) & (givers != takers)
        yield tuple(
            side[better] for side in np.broadcast_arrays(takers, givers, scores)
        )


def _select_top_k(
    owners: np.ndarray, entries: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """The positions of each owner's best distinct entries; of repeats, the one given first."""
    pairs = owners.astype(np.int64) << POSITION_BITS | entries & POSITION_MASK
    order = np.argsort(pairs)
    distinct = np.minimum.reduceat(order, run_starts(pairs[order]))
    # Complex numbers sort by their real part first, which is in order already.
    ranked = distinct[
        np.argsort(owners[distinct] - 1j * scores[distinct], kind="stable")
    ]
    return ranked[positions_in_runs(owners[ranked]) < size]


def _build_candidate_table(
    nodes: np.ndarray,
    owners: np.ndarray,
    entries: np.ndarray,
    scores: np.ndarray,
    size: int,
) -> pa.Table:
    best = _select_top_k(owners, entries, scores, size)
    takers, counts = np.unique(owners[best], return_counts=True)
    lists = to_list_array(entries[best], counts), to_list_array(scores[best], counts)
    return pa.table([nodes[takers], *lists], ["node", "offered", "similarities"])
