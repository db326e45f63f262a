"""Restatements of the declaration caused by late-arriving facts and label edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.functions.weights import (
    GRAMS,
    QUANTITY,
    to_centigrams,
    to_kilograms,
    round_line_weight,
    total_kilograms,
)
from material_ledger.operators import changes, composition, declarations, loads, volumes
from material_ledger.operators.declarations import LINE_KEY
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.tables import Source


def late_rows_restatement(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare matched totals as of the filing date with totals that include late-arriving rows."""
    ledger = Ledger(spark, source, settings)
    # Aggregated alongside the current quantity; null if no row was loaded before the filing date.
    filed_units = F.when(loads.loaded_before(settings.filed_at), F.zeroifnull(QUANTITY))
    quantities = volumes.period_quantities(
        ledger.tables["article_day"].withColumn("filed_units", filed_units),
        settings,
        [QUANTITY, "filed_units"],
    )
    despatched = ledger.with_compositions(ledger.declarable_articles).join(
        quantities, "article_id"
    )
    lines = declarations.matched_lines(despatched).withColumn(
        "filed_cg", round_line_weight(to_centigrams(quantity="filed_units"))
    )
    return lines.groupBy("country_code", "material").agg(
        total_kilograms("filed_cg").alias("filed_weight"),
        total_kilograms("line_cg").alias("current_weight"),
        total_kilograms(F.expr("line_cg - filed_cg")).alias("correction"),
        F.expr(
            f"count_if(filed_units IS DISTINCT FROM coalesce({QUANTITY}, 0)) AS changed_lines"
        ),
    )


def restate_declaration(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the matched lines added, removed or changed by each article's latest label edit.

    Only edited articles can differ, so only their old and new labels are parsed.
    """
    ledger = Ledger(spark, source, settings)
    new_labels = changes.get_latest_labels(ledger.label_edits).toDF(
        "article_id", "edited_label"
    )
    label_versions = (
        ledger.declarable_articles.join(new_labels, "article_id")
        .join(ledger.labels, "article_id", "left")
        .selectExpr(
            "article_id",
            GRAMS,
            "stack(2, false, composition_label, true, edited_label) AS (is_new, label)",
        )
    )
    parsed = composition.parse_composition(
        label_versions, ledger.lexicon, ["article_id", "is_new"], "label"
    )
    lines = declarations.matched_lines(parsed.join(ledger.quantities, "article_id"))
    paired_lines = declarations.pair_line_versions(lines, "line_cg")
    change_kind = (
        F.when(F.col("old_cg").isNull(), "added")
        .when(F.col("new_cg").isNull(), "removed")
        .otherwise("changed")
    )
    return paired_lines.where("old_cg IS DISTINCT FROM new_cg").select(
        *LINE_KEY,
        change_kind.alias("change_kind"),
        to_kilograms("old_cg").alias("old_weight"),
        to_kilograms("new_cg").alias("new_weight"),
        to_kilograms(F.zeroifnull("new_cg") - F.zeroifnull("old_cg")).alias(
            "correction"
        ),
    )


def label_history(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every version of each article's label with its validity interval."""
    ledger = Ledger(spark, source, settings)
    return changes.build_label_history(ledger.labels, ledger.label_edits)


def material_weight_as_labelled(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum declarable kilograms per country and material, using the label as of each fact's date.

    On days when an article had no parseable label, its full weight is assigned to a null material.
    """
    ledger = Ledger(spark, source, settings)
    periods = changes.split_facts_by_label_period(
        ledger.tables["article_day"],
        ledger.declarable_articles,
        ledger.labels,
        ledger.label_edits,
        settings,
    )
    parsed = composition.parse_composition(
        periods, ledger.lexicon, ["article_id", "labelled_since"]
    )
    return (
        declarations.material_lines(volumes.explode_countries(parsed))
        .groupBy("country_code", "material")
        .agg(
            F.count_distinct("article_id").alias("article_count"),
            total_kilograms("weight_cg").alias("weight_kg"),
        )
    )
