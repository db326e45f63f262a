"""Annual job that builds all reports, audits and control totals from one read of the sources."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from material_ledger.operators import (
    allocation,
    audits,
    composition,
    declarations,
    properties,
    volumes,
)
from material_ledger.parallel import run_concurrently
from material_ledger.plans.ledger import DECLARATION_TABLES, Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.scratch import materialize, scratch_path
from material_ledger.sources.store import StoredTable
from material_ledger.sources.tables import Source, open_tables

_WEIGHT_COLUMNS = {
    "matched_declaration": "total_weight",
    "unmatched_declaration": "total_weight",
    "material_share": "total_material_weight_kg",
}


def annual_declaration_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Write all ten annual outputs and return each stored table's row count and total weight.

    Each output is a :class:`StoredTable` at ``<target>/<name>`` and is overwritten on rerun. A
    missing source column fails the job before anything is written. Matched and unmatched base
    rows are registered as the views ``matched_articles`` and ``unmatched_articles``.
    """
    tables = open_tables(spark, source).require(*DECLARATION_TABLES)
    target = target or scratch_path(spark, "annual")
    outputs = build_annual_outputs(Ledger(spark, tables, settings))

    def write_output(name: str) -> DataFrame:
        table = StoredTable(spark, f"{target}/{name}")
        table.replace(outputs[name])
        return _summarize_output(name, table.read())

    summaries = run_concurrently(
        spark, *(partial(write_output, name) for name in outputs)
    )
    return reduce(DataFrame.unionByName, summaries)


def build_annual_outputs(ledger: Ledger) -> dict[str, DataFrame]:
    """Build all outputs, keyed by name, parsing labels and aggregating facts only once."""
    settings = ledger.settings
    parsed = materialize(
        composition.parse_composition(ledger.materials, ledger.lexicon)
    )
    materials = parsed.select(ledger.materials.columns)
    base = materialize(ledger.base(parsed.drop("unknown_parts")))

    matched, unmatched = composition.split_matched(base)
    business_model_rows = allocation.filter_business_model(
        matched, settings.business_model
    )
    scoped_rows = declarations.apply_scope(base, ledger.scope)
    lines = declarations.declared_lines(scoped_rows, settings.business_model)
    return {
        "article_materials": properties.with_other_materials_as_text(materials),
        "attribute_coverage": properties.attribute_coverage(materials),
        "combine_article_facts": volumes.build_base_report(base),
        "matched_audit": audits.matched_audit(matched),
        "unmatched_audit": audits.unmatched_audit(unmatched),
        "control_counts": audits.control_counts(base, settings.business_model),
        "material_share": allocation.build_share_report(
            business_model_rows, settings.target_materials
        ),
        "unmatched_declaration": declarations.unmatched_declaration(
            lines.where("report = 'unmatched'")
        ),
        "matched_declaration": declarations.matched_declaration(
            lines.where("report = 'matched'")
        ),
        "declaration_totals": declarations.declaration_totals(lines),
    }


def _summarize_output(name: str, df: DataFrame) -> DataFrame:
    # Weights are whole centigrams, so sum them in that unit to keep the total exact.
    weight_expr = _WEIGHT_COLUMNS.get(name, "CAST(NULL AS double)")
    return df.selectExpr(
        f"'{name}' AS output_name",
        "count(*) AS row_count",
        f"sum(rint({weight_expr} * 1e5)) / 1e5 AS total_weight",
    )
