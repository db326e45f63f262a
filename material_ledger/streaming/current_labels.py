"""Streaming job that maintains the latest parsed label for each edited article."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.functions.components import format_components
from material_ledger.functions.text import digest
from material_ledger.operators import changes, composition
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.scratch import materialize_lookup
from material_ledger.sources.store import StoredTable
from material_ledger.sources.tables import Source
from material_ledger.streaming.feeds import (
    init_or_validate_target,
    for_each_update,
    read_table_stream,
)

DEDUP_SALT_BUCKETS = 1024


def stream_current_labels(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Upsert and delete stored labels as edits arrive, and return the current labels.

    The streaming state holds each article's latest edit, including deletes, so an out-of-order
    edit only affects ``edit_count``. It also retains every edit ID for deduplication, because
    there is no upper bound on how late an edit may be redelivered.
    """
    target = init_or_validate_target(spark, target, "label-stream", settings)
    lexicon = Ledger(spark, source, settings).lexicon
    table = StoredTable(spark, f"{target}/labels", keys=["article_id"])

    def merge_labels(updates: DataFrame, _: int) -> None:
        parsed = updates.join(
            _parse_distinct_labels(updates, lexicon), "composition_label", "left"
        )
        labels = parsed.select(
            "article_id",
            "change_id",
            "changed_at",
            "composition_label",
            F.expr("coalesce(components, '') AS components"),
            "edit_count",
            "is_deleted",
        )
        table.merge(labels, delete_when="is_deleted")

    edit_stream = read_table_stream(spark, source, "property_changes", target)
    latest_edits = (
        _deduplicate_edits(changes.label_edits(edit_stream, settings.label_code))
        .groupBy("article_id")
        .agg(
            changes.latest_edit("composition_label", "is_deleted").alias("edit"),
            F.count("*").alias("edit_count"),
        )
        .select("article_id", "edit.*", "edit_count")
    )
    for_each_update(latest_edits, target, merge_labels)
    return table.read()


def _parse_distinct_labels(df: DataFrame, lexicon: composition.Lexicon) -> DataFrame:
    """Return each label's ``components`` as text, parsing labels shared by articles only once."""
    label_col = "composition_label"
    labels = (
        df.select(label_col)
        .dropna()
        .distinct()
        .withColumn("text_key", digest(label_col))
    )
    parsed = composition.parse_composition(labels, lexicon, keys=["text_key"])
    return materialize_lookup(
        parsed.select(label_col, format_components().alias("components"))
    )


def _deduplicate_edits(edits: DataFrame) -> DataFrame:
    """Deduplicate edits by ``change_id``, using salting to avoid skew.

    Streaming deduplication happens only after the shuffle, so all copies of a heavily duplicated
    edit would go to one task. A first pass therefore deduplicates within each salt bucket. The
    salt is derived from the input partition ID, so it is stable across task retries.
    """
    salted = edits.withColumn("salt", F.spark_partition_id() % DEDUP_SALT_BUCKETS)
    return (
        salted.dropDuplicates(["change_id", "salt"])
        .dropDuplicates(["change_id"])
        .drop("salt")
    )
