"""Command-line interface for running any report or job by name."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from material_ledger.commands import commands, requires_target
from material_ledger.session import build_session
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.schemas import COLUMNS
from material_ledger.sources.standard_lexicon import with_standard_lexicon
from material_ledger.sources.tables import Tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and either display its result or write it to a new folder."""
    registry = commands()
    parser = _build_parser(registry)
    args = parser.parse_args(argv)
    command = registry[args.command]
    if requires_target(command) != bool(args.target):
        parser.error(
            f"{args.command} {'takes no' if args.target else 'needs'} --target"
        )
    if unknown_tables := sorted(dict(args.table).keys() - COLUMNS.keys()):
        parser.error(f"there is no input called {unknown_tables[0]}")
    try:
        settings = _settings(args)
    except ValueError as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("material_ledger").setLevel(logging.INFO)
    spark = build_session(args.master)
    kwargs = {"target": args.target} if args.target else {}
    result = command(spark, _tables(spark, args), settings, **kwargs)
    if args.output:
        result.write.save(args.output, args.format, header=True, escape='"')
    else:
        result.show(args.show, truncate=False)


def _build_parser(registry: dict) -> argparse.ArgumentParser:
    command_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(registry[name]).splitlines()[0]}"
        for name in sorted(registry)
    )
    parser = argparse.ArgumentParser(
        prog="material_ledger",
        description="Kilograms per material, from a catalogue, its labels and daily despatches.",
        epilog=f"commands:\n{command_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("command", choices=sorted(registry), metavar="command")
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="folder that holds <table>.parquet for each input"
    )
    source_group.add_argument(
        "--database", help="catalog database that holds the input tables"
    )
    parser.add_argument(
        "--table",
        action="append",
        nargs=2,
        default=[],
        metavar=("INPUT", "CATALOG_TABLE"),
        help="read this one input from a catalog table or view of another name",
    )
    parser.add_argument(
        "--standard-lexicon",
        action="store_true",
        help="use the built-in vocabulary and aliases",
    )
    for scope_name in ("categories", "suppliers"):
        help_text = f"text file with the {scope_name} to declare, one per line"
        parser.add_argument(f"--scope-{scope_name}", metavar="FILE", help=help_text)
    parser.add_argument(
        "--target", help="folder in which a job keeps its stored tables"
    )
    parser.add_argument(
        "--output", help="write the result to this new folder instead of showing"
    )
    parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
    )
    parser.add_argument(
        "--show", type=int, default=20, help="number of result rows to show"
    )
    parser.add_argument(
        "--year", type=int, default=DEFAULTS.year, help="reporting year"
    )
    parser.add_argument(
        "--start", type=date.fromisoformat, help="first day, if not 1 January"
    )
    parser.add_argument(
        "--end", type=date.fromisoformat, help="last day, if not 31 December"
    )
    parser.add_argument("--countries", nargs="+", default=DEFAULTS.countries)
    parser.add_argument(
        "--weight-cap", type=int, default=DEFAULTS.weight_cap_grams, help="grams"
    )
    parser.add_argument("--business-model", default=DEFAULTS.business_model)
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    return parser


def _settings(args: argparse.Namespace) -> Settings:
    year_defaults = DEFAULTS.for_years(args.year)
    return replace(
        year_defaults,
        period_start=args.start or year_defaults.period_start,
        period_end=args.end or year_defaults.period_end,
        countries=tuple(args.countries),
        weight_cap_grams=args.weight_cap,
        business_model=args.business_model,
    )


def _tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    if args.source:
        tables = Tables.from_parquet(spark, args.source)
    else:
        qualified_names = {name: f"{args.database}.{name}" for name in COLUMNS}
        tables = Tables.from_catalog(spark, qualified_names)
    scope_files = {
        name: getattr(args, name) for name in ("scope_categories", "scope_suppliers")
    }
    tables = tables.with_catalog_tables(spark, **dict(args.table))
    tables = tables.with_list_files(
        spark, **{name: path for name, path in scope_files.items() if path}
    )
    return with_standard_lexicon(spark, tables) if args.standard_lexicon else tables
