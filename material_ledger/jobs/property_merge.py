"""Apply a change data capture (CDC) feed to a stored copy of the property table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.operators import changes
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.schemas import COLUMNS
from material_ledger.sources.scratch import scratch_path
from material_ledger.sources.store import StoredTable
from material_ledger.sources.tables import Source, open_tables

_MERGE_KEY = ["article_id", "property_code"]


def merge_property_changes(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Merge property changes into the replica at ``target``, creating it if needed, and return it."""
    tables = open_tables(spark, source)
    replica = PropertyCopy(spark, target or scratch_path(spark, "properties"))
    replica.start_from(tables["article_properties"])
    replica.apply(tables["property_changes"])
    return replica.read()


class PropertyCopy:
    """A replica of the property table with changes applied. The source is never modified.

    Each updated attribute records its latest change, and deletes are kept as tombstones. Changes
    can therefore be replayed, split into batches or applied out of order with the same result.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, keys=_MERGE_KEY)

    def start_from(self, properties: DataFrame) -> None:
        """Write the initial snapshot unless the replica already exists."""
        if not self._table.exists():
            self._table.replace(
                properties.selectExpr(
                    *COLUMNS["article_properties"],
                    "CAST(NULL AS bigint) AS change_id",
                    "CAST(NULL AS timestamp_ntz) AS changed_at",
                    "false AS is_deleted",
                )
            )

    def apply(self, change_feed: DataFrame) -> None:
        """Upsert each attribute's latest change, replacing all its rows, if the change is newer."""
        applied_versions = (
            self._table.read()
            .where("change_id IS NOT NULL")
            .select(*_MERGE_KEY, F.struct("changed_at", "change_id").alias("applied"))
        )
        self._table.merge(
            changes.get_latest_edits(change_feed)
            .join(applied_versions, _MERGE_KEY, "left")
            .where("applied IS NULL OR applied < struct(changed_at, change_id)")
            .drop("applied")
        )

    def read(self) -> DataFrame:
        """Return non-deleted rows; ``change_id`` identifies the change that wrote a row, if any."""
        return (
            self._table.read().where("NOT is_deleted").drop("changed_at", "is_deleted")
        )
