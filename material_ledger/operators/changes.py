"""Process the change feed of attribute edits, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from material_ledger.functions.text import clean_text
from material_ledger.functions.weights import GRAMS, QUANTITY
from material_ledger.operators import ordering, volumes
from material_ledger.operators.ordering import RangePartitionedRows
from material_ledger.settings import Settings


def latest_edit(*columns: Column | str) -> Column:
    """Aggregate to a struct of the latest edit, breaking ties by the highest ``change_id``."""
    return F.max(F.struct("changed_at", "change_id", *columns))


def get_latest_edits(changes: DataFrame) -> DataFrame:
    """Return the latest edit per article and property code, with an ``is_deleted`` flag."""
    is_deleted = F.expr("change_type = 'delete' AS is_deleted")
    return (
        changes.groupBy("article_id", "property_code")
        .agg(latest_edit("property_desc", "property_text", is_deleted).alias("edit"))
        .select("article_id", "property_code", "edit.*")
    )


def label_edits(changes: DataFrame, label_code: str) -> DataFrame:
    """Return the label edits with their cleaned ``composition_label``, which is null for deletes."""
    is_deleted = F.col("change_type") == "delete"
    return changes.where(F.col("property_code") == label_code).select(
        "article_id",
        "change_id",
        "changed_at",
        is_deleted.alias("is_deleted"),
        F.when(~is_deleted, clean_text("property_text")).alias("composition_label"),
    )


def get_latest_labels(edits: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the label from the latest edit per article and any additional grouping keys."""
    return edits.groupBy("article_id", *keys).agg(
        latest_edit("composition_label")["composition_label"].alias("composition_label")
    )


def build_label_history(labels: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each label; version 0 is the state before any edits.

    No-op edits don't create a new version. The number of edits per article is unbounded.
    """
    initial_labels = (
        labels.unionByName(edits.select("article_id"), allowMissingColumns=True)
        .groupBy("article_id")
        .agg(F.min("composition_label").alias("composition_label"))
    )
    label_states = get_latest_labels(
        edits, F.col("changed_at").alias("valid_from")
    ).unionByName(initial_labels, allowMissingColumns=True)
    return (
        RangePartitionedRows.of(label_states, order=["valid_from"], keys=["article_id"])
        .measure(earlier=ordering.previous_row("valid_from", "composition_label"))
        .where(
            "earlier IS NULL OR earlier.composition_label IS DISTINCT FROM composition_label"
        )
        .measure(place=ordering.row_number(), later=ordering.next_row("valid_from"))
        .rows()
        .selectExpr(
            "article_id",
            "CAST(place - 1 AS int) AS version_number",
            "composition_label",
            "valid_from",
            "later.valid_from AS valid_to",
        )
    )


def split_facts_by_label_period(
    facts: DataFrame,
    articles: DataFrame,
    labels: DataFrame,
    edits: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Group each article's facts by the label in effect at the start of each fact's day.

    Returns one row per article and ``labelled_since``, which is the first day of the period on
    which an edited label applied, or null for the original label. Each row has the
    ``composition_label``, the article's weight, and the quantities in the ``countries`` array.

    The as-of join unions facts and edits into one timeline per article. Both are first aggregated
    by day, so the size of a timeline is bounded by the length of the period.
    """
    effective_date = F.greatest(
        F.expr("date_add(CAST(changed_at - INTERVAL 1 MICROSECOND AS date), 1)"),
        F.lit(settings.period_start),
    )
    label_changes = get_latest_labels(
        edits.where(effective_date <= settings.period_end),
        effective_date.alias("labelled_since"),
    ).withColumn("date_date", F.col("labelled_since"))
    daily_facts = volumes.net_quantities(
        volumes.filter_period(facts, settings), "country_code", "date_date"
    )
    # Label changes have a null country, so they sort before the facts of the same day.
    running_window = (
        Window.partitionBy("article_id")
        .orderBy("date_date", "country_code")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        daily_facts.unionByName(label_changes, allowMissingColumns=True)
        .join(articles.select("article_id", GRAMS), "article_id")
        .withColumn("labelled_since", F.max("labelled_since").over(running_window))
        .groupBy("article_id", GRAMS, "labelled_since")
        .agg(
            volumes.country_sums(settings.countries, [QUANTITY]),
            F.max("composition_label").alias("edited"),
        )
        .join(labels, "article_id", "left")
        .withColumn(
            "composition_label", F.nvl2("labelled_since", "edited", "composition_label")
        )
        .drop("edited")
    )
