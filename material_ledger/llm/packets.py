"""Batch a task's small rows for shuffling into packets: one row of flat arrays per ``block``."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from material_ledger.llm.ragged import flatten_lists, to_list_array, lengths_to_offsets

_LENGTHS = "_lengths"


def packet_schema(columns: Mapping[str, str]) -> str:
    """Return the packet DDL schema for rows with the given numeric and numeric array columns."""
    fields = (
        (
            f"{name} {dtype}, {name}{_LENGTHS} array<int>"
            if "<" in dtype
            else f"{name} array<{dtype}>"
        )
        for name, dtype in columns.items()
    )
    return ", ".join(["block long", *fields])


def pack_rows(rows: pa.Table) -> pa.Table:
    """Pack rows into one packet per ``block``."""
    rows = rows.sort_by("block")
    blocks, counts = np.unique(rows["block"].to_numpy(), return_counts=True)
    columns = {"block": blocks}
    for name in rows.drop_columns("block").column_names:
        if pa.types.is_primitive(rows[name].type):
            columns[name] = to_list_array(rows[name].to_numpy(), counts)
        else:
            values, lengths = flatten_lists(rows[name])
            columns[name] = to_list_array(
                values, np.diff(lengths_to_offsets(lengths)[lengths_to_offsets(counts)])
            )
            columns[name + _LENGTHS] = to_list_array(lengths, counts)
    return pa.table(columns)


def unpack_rows(packets: pa.Table) -> pa.Table:
    """Unpack packets into their original rows, without the ``block`` column."""
    columns = {}
    for name in packets.drop_columns("block").column_names:
        values = flatten_lists(packets[name])[0]
        base_name = name.removesuffix(_LENGTHS)
        columns[base_name] = (
            values if base_name == name else to_list_array(columns[base_name], values)
        )
    return pa.table(columns)
