"""Loading the lending source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from creditlens.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def table_path(source_dir: str, name: str) -> str:
    """Location of a source table: one Parquet dataset per table under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless names and types match in order (nullability aside)."""
    have = [(f.name.lower(), f.dataType) for f in stored.fields]
    want = [(f.name.lower(), f.dataType) for f in declared.fields]
    if have != want:
        raise SchemaMismatch(
            f"{name}: stored schema {[(n, t.simpleString()) for n, t in have]} "
            f"differs from declared {[(n, t.simpleString()) for n, t in want]}"
        )


def read_table(
    spark: SparkSession, source_dir: str, name: str, *, verify: bool = False
) -> DataFrame:
    """Read one source table with its declared schema.

    With ``verify`` the stored Parquet schema (file footers only, no data) is compared with the
    declared one first, so a changed column type fails loudly instead of being coerced.
    """
    declared = SCHEMAS[name]
    path = table_path(source_dir, name)
    if verify:
        check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


CATALOG_PREFIX = "catalog:"


def read_catalog_table(spark: SparkSession, database: str | None, name: str, *,
                       verify: bool = False) -> DataFrame:
    """Read source table ``name`` from the session catalog (in ``database`` when given),
    keeping the declared columns in their declared order."""
    declared = SCHEMAS[name]
    df = spark.table(f"{database}.{name}" if database else name)
    if verify:
        check_schema(name, df.select(*declared.fieldNames()).schema, declared)
    return df.select(*declared.fieldNames())


class SourceTables:
    """Lazy, cached access to the source tables, by table name.

    ``source`` is a folder holding one Parquet dataset per table (``{source}/{name}.parquet``,
    a file or a folder of part files, possibly partitioned by date), or ``catalog:DATABASE``
    (``catalog:`` alone for the current database) to read catalog tables of those names.
    """

    def __init__(self, spark: SparkSession, source: str, *, verify: bool = False):
        self.spark = spark
        self.source_dir = source
        self.verify = verify
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.source_dir.startswith(CATALOG_PREFIX):
                database = self.source_dir[len(CATALOG_PREFIX):] or None
                frame = read_catalog_table(self.spark, database, name, verify=self.verify)
            else:
                frame = read_table(self.spark, self.source_dir, name, verify=self.verify)
            self._frames[name] = frame
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)
