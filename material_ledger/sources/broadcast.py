"""Size checks that determine whether a table can be broadcast.

Lookups by term, material, category or article are inherently skewed, so a broadcast join avoids
both a shuffle and its hot partitions. Larger tables fall back to a shuffle join, where adaptive
query execution splits the skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.sources.files import Folder

MAX_BROADCAST_BYTES = 4 * 2**20
MAX_BROADCAST_ROWS = 100_000


def has_small_files(spark: SparkSession, path: str) -> bool:
    """Check a table's total file size against the broadcast limit, without running a Spark job."""
    return Folder(spark, path).size() <= MAX_BROADCAST_BYTES


def has_few_rows(rows: DataFrame) -> bool:
    """Check the row count against the broadcast limit, for narrow tables of unknown file size."""
    return rows.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS


def broadcast_if(is_small: bool, rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``rows`` if ``is_small`` is true."""
    return F.broadcast(rows) if is_small else rows
