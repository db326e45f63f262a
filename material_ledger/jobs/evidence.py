"""Snapshot a filing's source rows so that it remains auditable after the sources change."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.functions.weights import GRAMS, QUANTITY, total_kilograms
from material_ledger.operators import properties
from material_ledger.operators.declarations import LINE_COLUMNS
from material_ledger.operators.lookup import Lookup
from material_ledger.parallel import run_concurrently
from material_ledger.plans.ledger import DECLARATION_TABLES, Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.files import Folder
from material_ledger.sources.scratch import materialize, scratch_path
from material_ledger.sources.tables import Source

_EVIDENCE, _SETTINGS = "evidence", "settings.json"
_ARTICLE_COUNTRY_KEY = ["article_id", "country_code"]


class EvidenceMismatchError(RuntimeError):
    """Raised when an archive does not match its filing."""


def archive_filing_evidence(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Archive both declarations' source rows and return an audit trail per article and country.

    ``<target>/evidence`` contains the declared articles with their facts and labels, the four
    reference lists and the settings, and can be used as the source for any report. It is published
    only after both declarations have been recomputed from it and match the originals. Once
    published, it is immutable and the sources are not read again.
    """
    folder = Folder(spark, target or scratch_path(spark, "filing"))
    if _EVIDENCE not in folder.names():
        folder.publish(
            _EVIDENCE, partial(_write_snapshot, spark, Ledger(spark, source, settings))
        )
    snapshot = _open(spark, f"{folder.path}/{_EVIDENCE}")
    if snapshot.settings != Settings.from_json(settings.to_json()):
        raise EvidenceMismatchError(f"{folder.path} holds a filing with other settings")
    return _build_audit_trail(snapshot)


def _write_snapshot(spark: SparkSession, live: Ledger, path: str) -> None:
    filed_lines = materialize(_get_declaration_lines(live))
    # A declared article has lines for every declared country in which it has facts.
    declared_articles = Lookup.of(
        filed_lines.select("article_id").distinct(), "article_id"
    )
    labels = properties.filter_by_code(
        live.tables["article_properties"], live.settings.label_code
    )
    filtered_tables = {"article_day": live.facts, "article_properties": labels}

    def write_table(name: str) -> None:
        df = filtered_tables.get(name, live.tables[name])
        if "article_id" in df.columns:
            df = declared_articles.onto(df, F.struct(*df.columns), "semi")
        df.write.parquet(f"{path}/{name}.parquet")

    run_concurrently(
        spark, *(partial(write_table, name) for name in DECLARATION_TABLES)
    )
    Folder(spark, path).publish_text(_SETTINGS, live.settings.to_json())
    recomputed_lines = _get_declaration_lines(_open(spark, path))
    signed_lines = filed_lines.withColumn("sign", F.lit(1)).union(
        recomputed_lines.withColumn("sign", F.lit(-1))
    )
    if (
        mismatch := signed_lines.groupBy(*filed_lines.columns)
        .sum("sign")
        .where("`sum(sign)` != 0")
        .first()
    ):
        raise EvidenceMismatchError(
            f"the archive and the sources disagree on {mismatch.asDict()}"
        )


def _open(spark: SparkSession, path: str) -> Ledger:
    return Ledger(
        spark, path, Settings.from_json(Folder(spark, path).read_text(_SETTINGS))
    )


def _get_declaration_lines(ledger: Ledger) -> DataFrame:
    lines = ledger.declared_lines.select("report", "material", *LINE_COLUMNS, "line_cg")
    # Round because floating-point sums of fractional quantities vary with summation order.
    return lines.withColumn(QUANTITY, F.round(QUANTITY, 6))


def _build_audit_trail(snapshot: Ledger) -> DataFrame:
    labels = snapshot.tables["article_properties"]
    label_code = snapshot.settings.label_code
    fact_stats = snapshot.facts.groupBy(_ARTICLE_COUNTRY_KEY).agg(
        F.count("*").alias("fact_rows"),
        F.min("date_date").alias("first_date"),
        F.max("date_date").alias("last_date"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return (
        snapshot.declared_lines.groupBy(
            *_ARTICLE_COUNTRY_KEY, "report", GRAMS, QUANTITY
        )
        .agg(total_kilograms("line_cg").alias("total_weight"))
        .join(labels.groupBy("article_id").count(), "article_id", "left")
        .join(properties.get_raw_labels(labels, label_code), "article_id", "left")
        .join(fact_stats, _ARTICLE_COUNTRY_KEY)
        .select(
            *_ARTICLE_COUNTRY_KEY,
            "report",
            *fact_stats.columns[len(_ARTICLE_COUNTRY_KEY) :],
            F.zeroifnull("count").alias("label_rows"),
            F.col("raw_label").alias("source_label"),
            GRAMS,
            QUANTITY,
            "total_weight",
        )
    )
