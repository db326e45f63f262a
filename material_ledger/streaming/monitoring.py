"""Streaming monitoring of daily facts: weekly weights and articles that can't be declared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.functions.components import is_matched, is_label_missing
from material_ledger.functions.weights import (
    QUANTITY,
    to_centigrams,
    to_kilograms,
    is_weight_missing,
)
from material_ledger.operators import volumes
from material_ledger.parallel import run_concurrently
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.scratch import materialize
from material_ledger.sources.store import StoredTable
from material_ledger.sources.tables import Source
from material_ledger.streaming.feeds import (
    init_or_validate_target,
    for_each_batch,
    for_each_update,
    read_table_stream,
)

_WEEK_KEY = ("week_start", "country_code", "material")


def stream_weekly_material_weight(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Incrementally aggregate the kilograms sent and returned per week, country and material.

    Each micro-batch is pre-aggregated by article before the join to the labels, so hot keys don't
    skew it; a streaming join wouldn't allow this. Late rows count in the week of their event date.
    """
    target = init_or_validate_target(spark, target, "weekly-stream", settings)
    ledger = Ledger(spark, source, settings)
    mixes, fact_stream = run_concurrently(
        spark,
        lambda: materialize(ledger.mixes(ledger.articles)),
        lambda: read_table_stream(spark, source, "article_day", target),
    )
    table = StoredTable(spark, f"{target}/weeks", keys=_WEEK_KEY)

    def add_batch(facts: DataFrame, batch_id: int) -> None:
        if table.progress() != batch_id:
            table.add_to(_weekly_weights(facts, mixes), progress=batch_id)

    dated_facts = volumes.filter_countries(fact_stream, settings).where(
        "date_date IS NOT NULL"
    )
    for_each_batch(dated_facts, target, add_batch)
    return table.read().select(
        *_WEEK_KEY,
        to_kilograms("sent_cg").alias("sent_kg"),
        to_kilograms("returned_cg").alias("returned_kg"),
    )


def stream_unmatched_worklist(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Track the articles that have activity but can't be declared by material, with the reason."""
    target = init_or_validate_target(spark, target, "worklist-stream", settings)
    ledger = Ledger(spark, source, settings)
    reason = (
        F.when(is_label_missing(), "no_label")
        .when(~is_matched(), "unreadable_label")
        .when(is_weight_missing(), "no_weight")
        .otherwise("none")
    )
    parsed = ledger.with_compositions(ledger.articles)
    reasons, fact_stream = run_concurrently(
        spark,
        lambda: materialize(parsed.select("article_id", reason.alias("reason"))),
        lambda: read_table_stream(spark, source, "article_day", target),
    )
    table = StoredTable(spark, f"{target}/worklist", keys=["article_id"])

    def upsert_entries(updates: DataFrame, _: int) -> None:
        entries = reasons.join(updates, "article_id", "right")
        table.merge(
            entries.fillna("unknown_article", ["reason"]).where("reason != 'none'")
        )

    article_activity = (
        volumes.filter_period(fact_stream, settings)
        .where("article_id IS NOT NULL")
        .groupBy("article_id")
        .agg(
            F.min("date_date").alias("first_date"),
            F.max("date_date").alias("last_date"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.zeroifnull(F.sum(QUANTITY)).alias(QUANTITY),
        )
    )
    for_each_update(article_activity, target, upsert_entries)
    return table.read()


def _weekly_weights(facts: DataFrame, mixes: DataFrame) -> DataFrame:
    week_start = F.trunc("date_date", "week").alias("week_start")
    weekly_quantities = facts.groupBy("article_id", "country_code", week_start).agg(
        F.expr(f"sum(greatest({QUANTITY}, 0)) AS sent"),
        F.expr(f"sum(greatest(-{QUANTITY}, 0)) AS returned"),
    )
    return (
        mixes.join(weekly_quantities, "article_id")
        .selectExpr("*", "inline(mix)")
        .groupBy(*_WEEK_KEY)
        .agg(
            F.sum(to_centigrams(quantity="sent")).alias("sent_cg"),
            F.sum(to_centigrams(quantity="returned")).alias("returned_cg"),
        )
    )
