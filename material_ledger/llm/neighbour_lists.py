"""Node ids and top-k neighbour lists, used for both the graph and the search beams.

Node ids are assigned in random-projection order, so similar vectors tend to get nearby ids.
Consecutive ids form a block, the unit of work for a task.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from material_ledger.llm import vector_kernels as kernels
from material_ledger.llm.packets import pack_rows, packet_schema, unpack_rows
from material_ledger.llm.vector_kernels import NO_SIMILARITY_THRESHOLD, POSITION_BITS

BLOCK_BITS = 13
# Target number of neighbour list entries per block, regardless of the list size.
_ENTRIES_PER_BLOCK = 2**14


def node_at(place: str) -> str:
    """Return SQL for the node id at position ``place`` modulo ``nodes``, per vector ``length``."""
    return f"shiftleft(bigint(length), {POSITION_BITS}) + pmod({place}, nodes)"


def node_block(node: str) -> Column:
    """Return the ``block`` that a node belongs to."""
    return F.shiftright(node, BLOCK_BITS).alias("block")


def assign_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Add a ``block`` column, with blocks sized for neighbour lists of ``size`` entries."""
    return rows.withColumn("block", F.expr(f"node div {_nodes_per_block(size)}"))


def cogroup_by_block(
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    left: DataFrame,
    right: DataFrame,
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``block`` and apply an Arrow kernel to each pair of groups."""
    grouped = (df.toDF(*df.columns).groupBy("block") for df in (left, right))
    return next(grouped).cogroup(next(grouped)).applyInArrow(kernel, schema)


def init_neighbour_lists(points: DataFrame) -> DataFrame:
    """Return ``node`` and ``vector`` with empty ``nearest``, ``similarities`` and ``fresh``."""
    dtypes = {"nearest": "long", "similarities": "double", "fresh": "boolean"}
    empty_arrays = (
        F.array().cast(f"array<{dtype}>").alias(name) for name, dtype in dtypes.items()
    )
    return points.select("node", "vector", *empty_arrays)


def similarity_threshold(size: int) -> Column:
    """Return the similarity a candidate must exceed to enter a list of ``size`` neighbours."""
    return F.coalesce(
        F.get("similarities", size - 1), F.lit(NO_SIMILARITY_THRESHOLD)
    ).alias("floor")


def generate_candidates(
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    rows: DataFrame,
    packets: DataFrame,
    size: int,
) -> DataFrame:
    """Run a kernel on each block's rows and packets, and pack its candidates by target block."""
    nodes_per_block = _nodes_per_block(size)

    def generate_for_block(block_rows: pa.Table, block_packets: pa.Table) -> pa.Table:
        candidates = kernel(block_rows, unpack_rows(block_packets))
        block_ids = pa.array(candidates["node"].to_numpy() // nodes_per_block)
        return pack_rows(candidates.append_column("block", block_ids))

    return cogroup_by_block(
        generate_for_block, rows, packets, packet_schema(kernels.CANDIDATE_COLUMNS)
    )


def merge_candidates(
    neighbour_lists: DataFrame, offered: DataFrame, size: int
) -> DataFrame:
    """Merge packed candidates into the neighbour lists, keeping the top ``size`` per node."""

    def merge_block(block_lists: pa.Table, block_packets: pa.Table) -> pa.Table:
        return kernels.accept(size, block_lists, unpack_rows(block_packets))

    schema = ", ".join(f"{name} {dtype}" for name, dtype in neighbour_lists.dtypes)
    return cogroup_by_block(
        merge_block, assign_blocks(neighbour_lists, size), offered, schema
    )


def count_new_neighbours(neighbour_lists: DataFrame) -> int:
    """Count the neighbours added by the last merge."""
    return (
        neighbour_lists.select(F.explode("fresh").alias("is_fresh"))
        .where("is_fresh")
        .count()
    )


def _nodes_per_block(size: int) -> int:
    return max(_ENTRIES_PER_BLOCK // size, 1)
