"""Access to input tables backed by files, a catalog or DataFrames."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from material_ledger.sources.broadcast import has_few_rows, has_small_files
from material_ledger.sources.files import Folder
from material_ledger.sources.schemas import COLUMNS, SchemaError, conform_to_schema

_file_schemas: dict[tuple, StructType] = {}


class Tables:
    """Input tables by name, each loaded and validated on first access.

    ``paths`` holds the locations of file-based tables and ``catalog_names`` the identifiers of
    catalog tables; streams read both directly. Article IDs may be of any type, but the type must
    be the same in all tables.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        paths: Mapping[str, str] | None = None,
        catalog_names: Mapping[str, str] | None = None,
    ) -> None:
        self._open = cache(lambda name: self._checked(load_table(name), name))
        self._id_types: dict[str, str] = {}
        self.paths = dict(paths or {})
        self.catalog_names = dict(catalog_names or {})

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Tables:
        """Read each table from ``<folder>/<name>.parquet``, which may be a file or a directory."""
        paths = {name: f"{folder.rstrip('/')}/{name}.parquet" for name in COLUMNS}
        return cls(lambda name: _read_parquet(spark, paths[name]), paths)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, names: Mapping[str, str] | None = None
    ) -> Tables:
        """Read catalog tables or views; ``names`` overrides the default catalog identifiers."""
        names = {**{name: name for name in COLUMNS}, **(names or {})}
        return cls(lambda name: spark.table(names[name]), catalog_names=names)

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> Tables:
        """Use existing DataFrames as the input tables."""

        def raise_missing_table(name: str) -> DataFrame:
            raise SchemaError(f"table {name} was not given")

        return cls(raise_missing_table).replacing(**frames)

    def replacing(self, **frames: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(
            lambda name: frames[name] if name in frames else self[name],
            {name: path for name, path in self.paths.items() if name not in frames},
            {
                name: table_id
                for name, table_id in self.catalog_names.items()
                if name not in frames
            },
        )

    def with_catalog_tables(self, spark: SparkSession, **names: str) -> Tables:
        """Return a copy that reads the named tables from the catalog."""
        tables = self.replacing(
            **{name: spark.table(table_id) for name, table_id in names.items()}
        )
        tables.catalog_names |= names
        return tables

    def with_list_files(self, spark: SparkSession, **paths: str) -> Tables:
        """Return a copy that reads the named tables from UTF-8 text files, one entry per line.

        Lines are read verbatim, including quotes and surrounding spaces. Empty lines are skipped.
        """
        lines = {
            name: spark.read.text(path).where("value != ''")
            for name, path in paths.items()
        }
        tables = self.replacing(
            **{name: df.toDF(*COLUMNS[name]) for name, df in lines.items()}
        )
        tables.paths |= paths
        return tables

    def is_small(self, name: str) -> bool:
        """Return whether a table is small enough to broadcast."""
        df, path = self[name], self.paths.get(name)
        return has_small_files(df.sparkSession, path) if path else has_few_rows(df)

    def require(self, *names: str) -> Tables:
        """Validate these tables eagerly, so that an invalid one fails the job before any write."""
        for name in names:
            self._open(name)
        return self

    def _checked(self, raw_df: DataFrame, name: str) -> DataFrame:
        df = conform_to_schema(raw_df, name)
        if id_type := dict(df.dtypes).get("article_id"):
            # With mixed types, Spark would implicitly cast the join key and conflate '007' and '7'.
            self._id_types[name] = id_type
            if len(set(self._id_types.values())) > 1:
                raise SchemaError(
                    f"article_id differs in type between tables: {self._id_types}"
                )
        return df


Source = str | os.PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a directory of Parquet tables, or return an existing ``Tables`` instance unchanged."""
    return (
        source
        if isinstance(source, Tables)
        else Tables.from_parquet(spark, os.fspath(source))
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, caching single-file schemas because inference triggers a Spark job."""
    version = Folder(spark, path).file_version()
    if version in _file_schemas:
        return spark.read.schema(_file_schemas[version]).parquet(path)
    df = spark.read.parquet(path)
    if version:
        _file_schemas[version] = df.schema
    return df
