"""Publish the matched declarations of multiple years to one table partitioned by year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from material_ledger.operators import declarations, loads, volumes
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.files import Folder
from material_ledger.sources.scratch import materialize, scratch_path
from material_ledger.sources.store import StoredTable
from material_ledger.sources.tables import Source

_YEAR_PARTITION_PREFIX = "report_year="


def publish_declaration(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Write or overwrite only the reporting year's partition and return all published years."""
    ledger = Ledger(spark, source, settings)
    target = target or scratch_path(spark, "yearly")
    facts = ledger.tables["article_day"]
    publish_year(facts, ledger.declarable_mixes, settings.year, target, settings)
    return read_yearly_declarations(spark, target)


def publish_yearly_declarations(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Backfill the table's filing history and return the current filing for each year.

    Publishes the previous year, then the reporting year as of its filing date, then the reporting
    year including late-arriving rows. Labels are parsed once for all three.
    """
    ledger = Ledger(spark, source, settings)
    target = target or scratch_path(spark, "yearly")
    mixes = materialize(ledger.declarable_mixes)
    facts = ledger.tables["article_day"]
    on_time_facts = facts.where(loads.loaded_before(settings.filed_at))

    publish_year(facts, mixes, settings.year - 1, target, settings)
    publish_year(on_time_facts, mixes, settings.year, target, settings)
    publish_year(facts, mixes, settings.year, target, settings)
    return read_yearly_declarations(spark, target)


def publish_year(
    facts: DataFrame,
    mixes: DataFrame,
    year: int,
    target: str,
    settings: Settings = DEFAULTS,
) -> None:
    """Write or overwrite one calendar year; ``mixes`` is a ledger's ``declarable_mixes``.

    The whole partition is replaced, even if the result is empty. Other partitions are untouched,
    and an interrupted write leaves the previous filing as the current version.
    """
    quantities = volumes.country_quantities(facts, settings.for_years(year))
    lines = declarations.material_lines(mixes.join(quantities, "article_id"))
    _get_year_table(facts.sparkSession, target, year).replace(
        declarations.select_line_measures(lines)
    )


def read_yearly_declarations(spark: SparkSession, target: str) -> DataFrame:
    """Read the current filing of every published year, adding a ``report_year`` column."""
    partitions = (
        name
        for name in Folder(spark, target).names()
        if name.startswith(_YEAR_PARTITION_PREFIX)
    )
    years = (int(name.removeprefix(_YEAR_PARTITION_PREFIX)) for name in partitions)
    filings = [
        table.read().selectExpr(f"{year} AS report_year", "*")
        for year in years
        if (table := _get_year_table(spark, target, year)).exists()
    ]
    if not filings:
        raise FileNotFoundError(f"no year has been published in {target}")
    return reduce(DataFrame.unionByName, filings)


def _get_year_table(spark: SparkSession, target: str, year: int) -> StoredTable:
    return StoredTable(spark, f"{target}/{_YEAR_PARTITION_PREFIX}{year}")
