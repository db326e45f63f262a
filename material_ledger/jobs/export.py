"""Export declarations as CSV files, with round-trip validation to detect data loss."""

from __future__ import annotations

import logging
from posixpath import basename
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.functions.weights import QUANTITY, to_kilograms
from material_ledger.operators.declarations import LINE_COLUMNS
from material_ledger.plans.ledger import Ledger
from material_ledger.settings import DEFAULTS, Settings
from material_ledger.sources.files import Folder
from material_ledger.sources.scratch import materialize, scratch_path
from material_ledger.sources.store import FileFormat, StoredTable
from material_ledger.sources.tables import Source

_log = logging.getLogger(__name__)

_PARTITION_COLUMNS = ("report", "country_code")

# RFC 4180 quoting. Null is written as an empty field, and an empty string as "".
_CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}
CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    # Spark also reads "" as null unless nullValue is overridden, so use a random sentinel.
    read_options={
        **_CSV_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
    },
)


class ExportMismatchError(RuntimeError):
    """Raised when the data read back from an export differs from the lines written."""


def export_declaration_files(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Write both declarations as CSV, partitioned by report and country, and read them back."""
    lines = Ledger(spark, source, settings).declared_lines.select(
        "report",
        "material",
        *LINE_COLUMNS,
        to_kilograms("line_cg").alias("total_weight"),
    )
    return export_lines(lines, target or scratch_path(spark, "export"))


def export_lines(lines: DataFrame, target: str) -> DataFrame:
    """Export declaration lines and return the data read back from the files.

    The new export replaces the previous one only if its line counts, totals and checksums match
    the input. Otherwise :class:`ExportMismatchError` is raised.

    Earlier exports are retained. Each validated export adds a ``handover-<number>.txt`` file to
    the target, and the highest-numbered file names the folder to deliver.
    """
    expected = materialize(
        lines.withColumn("total_weight", F.format_string("%.2f", "total_weight"))
    )
    table = get_export_table(lines.sparkSession, target)
    table.replace(expected, check=lambda actual: _compare(expected, actual))
    _log_export_location(table)
    return table.read().withColumn("total_weight", F.col("total_weight").cast("double"))


def get_export_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the export table at ``target``; ``current_folders`` locates the files to deliver."""
    return StoredTable(spark, target, partition_by=_PARTITION_COLUMNS, file_format=CSV)


def _log_export_location(table: StoredTable) -> None:
    (export_path,) = table.current_folders()
    target = Folder(table.spark, table.path)
    sequence_number = 1 + sum(name.startswith("handover-") for name in target.names())
    target.publish_text(
        f"handover-{sequence_number:06d}.txt", f"{basename(export_path)}\n"
    )
    _log.info("the files to hand over are in %s", export_path)


def _compare(expected: DataFrame, actual: DataFrame) -> None:
    """Reconcile line counts, totals and checksums per partition, raising on any difference."""
    signed_lines = expected.withColumn("sign", F.lit(1)).union(
        actual.withColumn("sign", F.lit(-1))
    )
    metrics = {
        "line_count": "1",
        "quantity": QUANTITY,
        "weight": "try_cast(total_weight AS decimal(24, 2))",
        # JSON distinguishes null from an empty string; hashing the columns directly would not.
        "checksum": f"CAST(xxhash64(to_json(struct({', '.join(expected.columns)}))) AS decimal(20))",
    }
    differences = (
        signed_lines.groupBy(*_PARTITION_COLUMNS)
        .agg(
            *(F.expr(f"sum(sign * {expr}) AS {name}") for name, expr in metrics.items())
        )
        .where(" OR ".join(f"{name} != 0" for name in metrics))
        .take(1)
    )
    if differences:
        raise ExportMismatchError(
            f"the lines exceed the files by {differences[0].asDict()}"
        )
