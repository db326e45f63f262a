"""Versioned result tables with atomic overwrites and merges.

Plain Parquet has no transactions: a job that fails during an overwrite loses the data, and a
merge can't read the directory it writes to. Every change is therefore written to a new
subdirectory, and becomes visible only once a small commit file references it. Old versions are
never deleted, which also preserves earlier filings. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import groupby
from posixpath import basename
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from material_ledger.session import with_default_settings
from material_ledger.sources.files import Folder
from material_ledger.sources.scratch import materialize

_log = logging.getLogger(__name__)

_DELETED = "_deleted"

# Beyond this many merges, the affected partitions are compacted to limit read amplification.
MAX_PENDING_MERGES = 8

# By default a task sorts all its rows by partition before writing any. Concurrent writers avoid the
# sort by keeping a file open per partition; a task that reaches this limit sorts its remaining rows.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its read and write options."""

    name: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class _Commit:
    """A table version: a snapshot and the merges to apply on top of it, oldest first.

    ``kept`` lists the partition directories carried over unchanged from earlier snapshots.
    """

    version: int
    schema: dict
    snapshot: str
    merges: list[str]
    progress: int | str | None
    kept: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class StoredTable:
    """A versioned, merge-on-read table stored in a directory.

    ``keys`` are the merge keys, compared with null-safe equality. ``rebalance`` adds a shuffle to
    write fewer, evenly sized files, which is worthwhile when there are many partitions.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    rebalance: bool = False
    file_format: FileFormat = FileFormat()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest() is not None

    def progress(self) -> int | str | None:
        """Return the last writer's input offset, which is committed atomically with its data."""
        latest = self._latest()
        return latest.progress if latest else None

    def current_folders(self) -> list[str]:
        """Return the data directories of the current version. All others are historical."""
        latest = self._required()
        return [
            f"{self.path}/{name}"
            for name in (*latest.kept, latest.snapshot, *latest.merges)
        ]

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._read(self._required())

    def replace(
        self,
        rows: DataFrame,
        progress: int | str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically overwrite the table with ``rows``.

        ``check`` receives the data read back from the new files, and can raise to abort the commit.
        """
        latest = self._latest()
        version = latest.version + 1 if latest else 1
        commit = _Commit(
            version, rows.schema.jsonValue(), self._write(rows, version), [], progress
        )
        if check:
            check(self._read(commit))
        self._commit(commit)

    def merge(
        self,
        rows: DataFrame,
        delete_when: str | None = None,
        progress: int | str | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same key. Input keys must be unique.

        ``delete_when`` names an extra boolean column. Where it is true, the key is deleted.
        Only the given rows are written, so the cost scales with the change, not the table size.
        """
        if not self.keys:
            raise ValueError("only a table with keys can be merged into")
        if delete_when:
            changes = rows.withColumnRenamed(delete_when, _DELETED)
        else:
            changes = rows.withColumn(_DELETED, F.lit(False))
        latest = self._latest()
        if latest is None:
            self.replace(changes.where(f"NOT {_DELETED}").drop(_DELETED), progress)
            return
        version = latest.version + 1
        merges = [*latest.merges, self._write(changes, version)]
        commit = replace(latest, version=version, merges=merges, progress=progress)
        self._commit(
            self._compacted(commit) if len(merges) > MAX_PENDING_MERGES else commit
        )

    def add_to(
        self, increments: DataFrame, progress: int | str, within: Column | None = None
    ) -> None:
        """Increment the non-key columns of matching rows, and insert rows with new keys.

        ``within`` is a predicate used for partition pruning; all increments must satisfy it.
        """
        if self.exists():
            increments = materialize(increments)
            measures = [name for name in increments.columns if name not in self.keys]
            existing = self.read() if within is None else self.read().where(within)
            # A semi join lets Spark broadcast a small change set instead of shuffling the table.
            matched = existing.alias("old").join(
                increments.alias("new"), self._same_key(), "semi"
            )
            increments = (
                increments.unionByName(matched)
                .groupBy(*self.keys)
                .agg(*(F.sum(name).alias(name) for name in measures))
            )
        self.merge(increments, progress=progress)

    def _compacted(self, commit: _Commit) -> _Commit:
        """Compact pending merges into a new snapshot of the affected partitions."""
        to_rewrite, unchanged = [commit.snapshot], []
        if self.partition_by and self.partition_by[0] in self.keys:
            affected = {
                basename(part)
                for name in commit.merges
                for part in self._partitions(name)
            }
            current_partitions = [*commit.kept, *self._partitions(commit.snapshot)]
            to_rewrite = [
                part for part in current_partitions if basename(part) in affected
            ]
            unchanged = [
                part for part in current_partitions if basename(part) not in affected
            ]
        snapshot = self._write(self._read(commit, to_rewrite), commit.version)
        return replace(commit, snapshot=snapshot, merges=[], kept=unchanged)

    def _partitions(self, name: str) -> list[str]:
        entries = Folder(self.spark, f"{self.path}/{name}").names()
        return [f"{name}/{entry}" for entry in entries if "=" in entry]

    def _read(self, commit: _Commit, folders: Sequence[str] | None = None) -> DataFrame:
        folders = [*commit.kept, commit.snapshot] if folders is None else folders
        snapshot = self._load(folders, StructType.fromJson(commit.schema))
        if not commit.merges:
            return snapshot
        schema = StructType.fromJson(commit.schema).add(_DELETED, BooleanType())
        changes = reduce(
            DataFrame.unionByName,
            (
                self._load([name], schema).selectExpr("*", f"{order} AS _order")
                for order, name in enumerate(commit.merges)
            ),
        )
        dedup_window = Window.partitionBy(*self.keys).orderBy(F.desc("_order"))
        upserts = (
            changes.withColumn("_place", F.row_number().over(dedup_window))
            .where(f"_place = 1 AND NOT {_DELETED}")
            .drop("_order", "_place", _DELETED)
        )
        unchanged = snapshot.alias("old").join(
            changes.alias("new"), self._same_key(), "anti"
        )
        return unchanged.unionByName(upserts)

    def _same_key(self) -> Column:
        return F.expr(" AND ".join(f"old.{key} <=> new.{key}" for key in self.keys))

    def _load(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        fmt, dfs = self.file_format, []
        for version, names in groupby(folders, lambda folder: folder.partition("/")[0]):
            reader = self.spark.read.options(
                basePath=f"{self.path}/{version}", **fmt.read_options
            )
            df = reader.load(
                [f"{self.path}/{name}" for name in names], fmt.name, schema
            )
            dfs.append(df.selectExpr(*schema.names))
        return reduce(DataFrame.union, dfs or [self.spark.createDataFrame([], schema)])

    def _write(self, rows: DataFrame, version: int) -> str:
        name = f"v{version:08d}-{uuid4().hex[:8]}"
        output_path = f"{self.path}/{name}"
        fmt = self.file_format
        if self.rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        if self.partition_by:
            with with_default_settings(rows, _CONCURRENT_WRITER_CONF) as configured_df:
                writer = configured_df.write.partitionBy(*self.partition_by)
                writer.save(output_path, fmt.name, **fmt.write_options)
        else:
            rows.write.save(output_path, fmt.name, **fmt.write_options)
        return name

    def _commit(self, commit: _Commit) -> None:
        self._commits().publish_text(
            f"{commit.version:08d}.json", json.dumps(asdict(commit))
        )
        _log.info("committed version %d of %s", commit.version, self.path)

    def _latest(self) -> _Commit | None:
        commits = self._commits()
        name = commits.last_name("*.json")
        return _Commit(**json.loads(commits.read_text(name))) if name else None

    def _required(self) -> _Commit:
        latest = self._latest()
        if latest is None:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return latest

    def _commits(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_commits")
