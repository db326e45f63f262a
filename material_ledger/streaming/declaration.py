"""Streaming jobs that incrementally update the matched declaration and its totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.functions.weights import GRAMS, QUANTITY, to_kilograms
from material_ledger.operators import changes, composition, declarations, volumes
from material_ledger.operators.composition import Lexicon
from material_ledger.parallel import run_concurrently
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.scratch import materialize
from material_ledger.sources.store import StoredTable
from material_ledger.sources.tables import Source
from material_ledger.streaming.feeds import (
    init_or_validate_target,
    for_each_update,
    read_table_stream,
)

_TOTAL_KEY = ("country_code", "material")


def stream_matched_declaration(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Upsert the matched declaration lines as facts arrive, and return the stored lines.

    The stream maintains cumulative quantities and derives the lines from them, so that rounding
    applies to the weight of the whole period rather than to each micro-batch.
    """
    target = init_or_validate_target(spark, target, "declaration-stream", settings)
    mixes, fact_stream = run_concurrently(
        spark,
        lambda: materialize(Ledger(spark, source, settings).declarable_mixes),
        lambda: read_table_stream(spark, source, "article_day", target),
    )
    table = StoredTable(spark, f"{target}/lines", keys=declarations.LINE_KEY)

    def upsert_lines(updates: DataFrame, _: int) -> None:
        lines = declarations.material_lines(mixes.join(updates, "article_id"))
        table.merge(declarations.select_line_measures(lines))

    quantities = volumes.net_quantities(
        volumes.filter_period(fact_stream, settings), "country_code"
    )
    for_each_update(quantities, target, upsert_lines)
    return table.read()


def stream_totals_under_relabelling(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Maintain totals per country and material as both facts and label edits arrive.

    Both streams feed one aggregate per article: its quantities and its latest edit. When either
    changes, the article's new lines are added to the totals and its previous lines subtracted,
    which retracts the weight of its old label. Unchanged articles are not re-aggregated.
    """
    target = init_or_validate_target(spark, target, "relabelling-stream", settings)
    ledger = Ledger(spark, source, settings)
    parsed = ledger.with_compositions(ledger.declarable_articles)
    base_mixes, fact_stream, edit_stream = run_concurrently(
        spark,
        lambda: materialize(parsed.select("article_id", GRAMS, "mix")),
        lambda: read_table_stream(spark, source, "article_day", target),
        lambda: read_table_stream(spark, source, "property_changes", target),
    )
    articles = StoredTable(spark, f"{target}/articles", keys=["article_id"])
    totals = StoredTable(spark, f"{target}/totals", keys=_TOTAL_KEY)

    def update_totals(updates: DataFrame, batch_id: int) -> None:
        new = materialize(_with_current_mix(updates, base_mixes, ledger.lexicon))
        # Commit the totals first: until then, a retry needs the old articles to compute the deltas.
        if totals.progress() != batch_id:
            old = (
                articles.read().join(new, "article_id", "semi")
                if batch_id
                else new.limit(0)
            )
            totals.add_to(_compute_total_deltas(new, old), progress=batch_id)
        articles.merge(new)

    edits = changes.label_edits(edit_stream, settings.label_code)
    article_state = (
        volumes.filter_period(fact_stream, settings)
        .unionByName(edits, allowMissingColumns=True)
        .groupBy("article_id")
        .agg(
            volumes.country_sums(settings.countries, [QUANTITY]),
            changes.latest_edit("composition_label").alias("edit"),
        )
    )
    for_each_update(article_state, target, update_totals)
    weight = to_kilograms("line_cg").alias("total_weight")
    return (
        totals.read()
        .where("article_count > 0")
        .select(*_TOTAL_KEY, "article_count", weight)
    )


def _with_current_mix(
    updates: DataFrame, base_mixes: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Return the updated articles that are declarable, with the mix from their latest label."""
    labels = updates.where("edit.change_id IS NOT NULL").select("article_id", "edit.*")
    parsed_edits = composition.parse_composition(labels, lexicon)
    return (
        base_mixes.join(updates, "article_id")
        .join(
            parsed_edits.selectExpr("article_id", "mix AS edited_mix"),
            "article_id",
            "left",
        )
        .selectExpr(
            "article_id", GRAMS, "coalesce(edited_mix, mix) AS mix", "countries"
        )
    )


def _compute_total_deltas(new: DataFrame, old: DataFrame) -> DataFrame:
    signed = new.withColumn("sign", F.lit(1)).unionByName(
        old.withColumn("sign", F.lit(-1))
    )
    lines = declarations.material_lines(
        volumes.explode_countries(signed.where("size(mix) > 0"))
    )
    return lines.groupBy(*_TOTAL_KEY).agg(
        F.sum("sign").alias("article_count"), F.expr("sum(sign * line_cg) AS line_cg")
    )
