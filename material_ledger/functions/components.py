"""Column expressions for parsed composition labels.

``components`` is an array of materials and percentages in label order, including duplicates.
``mix`` has one entry per material with its summed percentage, sorted by code point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_matched() -> Column:
    """Return whether any material was recognised; false for rows without a parsed label."""
    return F.expr("coalesce(component_count, 0) > 0")


def is_label_missing() -> Column:
    """Return whether ``composition_label`` is null or empty, as opposed to unparseable."""
    return F.expr("coalesce(composition_label, '') = ''")


def merge_components() -> Column:
    """Merge duplicate materials by summing their percentages."""
    return F.expr("""
        transform(sort_array(array_distinct(components.material)), name -> named_struct(
            'material', name,
            'percentage', aggregate(
                components, 0D, (total, c) -> total + if(c.material = name, c.percentage, 0))))
        """)


def percentage_sum() -> Column:
    """Sum the percentages of all recognised materials."""
    return F.expr(
        "aggregate(components.percentage, 0D, (total, stated) -> total + stated)"
    )


def main_material() -> Column:
    """Return the highest-percentage material (ties broken by ascending name), or null if none."""
    return F.expr(
        "array_min(transform(mix, m -> struct(-m.percentage, m.material AS name))).name"
    )


def format_components() -> Column:
    """Format the components for display, e.g. ``katoen - 80; wol - 20``."""
    return F.expr("""
        array_join(
            transform(components, c -> concat(c.material, ' - ', coalesce(c.stated, '100'))), '; ')
        """)
