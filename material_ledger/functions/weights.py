"""Weight arithmetic that is deterministic regardless of partitioning.

Percent × grams × units is an integer number of centigrams. A double represents integers exactly
up to 2^53 (90 million tonnes), so products, sums and rounding ties are exact at the speed of a
primitive type. Beyond that it loses precision, whereas an integer or decimal would overflow and
fail the job on a single outlier label. Columns ending in ``_cg`` are in centigrams and are
converted to kilograms in a report's final step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAMS = "article_gross_weight_num"
QUANTITY = "net_despatch_qty"

_CENTIGRAMS_PER_KILOGRAM = 100_000


def to_centigrams(
    percentage: Column | str = "percentage",
    quantity: Column | str = QUANTITY,
    grams: Column | str = GRAMS,
) -> Column:
    """Compute a percentage of the units' total weight in centigrams, treating nulls as 0."""
    return (
        F.zeroifnull(percentage).cast("double")
        * F.zeroifnull(grams)
        * F.zeroifnull(quantity)
    )


def gross_centigrams() -> Column:
    """Compute the gross weight of the despatched units in centigrams."""
    return to_centigrams(F.lit(100))


def round_line_weight(weight_cg: Column | str) -> Column:
    """Round centigrams to the declaration precision of 0.01 kg, with ties away from zero."""
    return F.round(weight_cg, -3)


def to_kilograms(weight_cg: Column | str) -> Column:
    """Convert to kilograms. Adding 0 normalises the -0.0 from zero-weight returned goods to 0.0."""
    return F.try_divide(weight_cg, F.lit(_CENTIGRAMS_PER_KILOGRAM)) + 0.0


def total_kilograms(weight_cg: Column | str) -> Column:
    """Aggregate centigrams into an exact total in kilograms, or 0 if there are no values."""
    return to_kilograms(F.zeroifnull(F.sum(weight_cg)))


def capped_grams(cap_grams: int) -> Column:
    """Cap the unit weight at ``cap_grams``; a null weight becomes 0 rather than the cap."""
    return F.least(F.zeroifnull(GRAMS), F.lit(cap_grams))


def has_plausible_weight(cap_grams: int) -> Column:
    """Return whether the unit weight is positive and within the cap; null for a null weight."""
    return F.col(GRAMS).between(1, cap_grams)


def is_weight_missing() -> Column:
    """Return whether the unit weight is null, zero or negative."""
    return F.zeroifnull(GRAMS) <= 0
