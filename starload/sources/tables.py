"""Landing tables as Parquet: read with declared schemas, never inferred.

Each source table is one Parquet dataset ``<root>/<name>.parquet``. Reading
goes through :func:`conform`, which selects the declared columns in declared
order and fails on a missing column or a column of another type, so that a
changed extract stops the run before any load writes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.schemas import HISTORY_SCHEMAS, SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source lacks a declared column or carries it with another type."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Project ``df`` onto ``schema``: declared columns, declared order.

    Extra columns are dropped. Missing columns or other types raise
    :class:`SchemaMismatch` naming every offending column.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    wrong = [
        f"{f.name} ({present[f.name].simpleString()} instead of {f.dataType.simpleString()})"
        for f in schema.fields
        if f.name in present and present[f.name] != f.dataType
    ]
    if missing or wrong:
        parts = []
        if missing:
            parts.append("missing " + ", ".join(missing))
        if wrong:
            parts.append("wrong type " + ", ".join(wrong))
        raise SchemaMismatch(f"{table}: " + "; ".join(parts))
    return df.select(*[f.name for f in schema.fields])


def fill_columns(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Bring ``df`` to ``schema`` by column name; columns it lacks are null.

    A column that the schema lacks, or of another type, raises
    :class:`SchemaMismatch`: nothing is dropped silently.
    """
    unknown = [c for c in df.columns if c not in schema.names]
    if unknown:
        raise SchemaMismatch(f"{table}: unknown " + ", ".join(unknown))
    filled = df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in df.columns})
    return conform(filled, schema, table)


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` conformed to its declared schema."""
    declared = schema if schema is not None else {**SOURCE_SCHEMAS, **HISTORY_SCHEMAS}[name]
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return conform(df, declared, name)


class SourceTables(Mapping[str, DataFrame]):
    """Lazily read source tables under one root folder.

    ``tables["invoices"]`` reads and conforms the table the first time it is
    asked for; nothing is scanned until an action runs. Frames given in
    ``overrides`` replace tables (used for snapshots and tests).
    """

    def __init__(self, spark: SparkSession, root: str | None, overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in {**SOURCE_SCHEMAS, **HISTORY_SCHEMAS} or self.root is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self):
        return iter(SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS)

    def with_tables(self, **frames: DataFrame) -> "SourceTables":
        """A copy where the named tables are replaced by the given frames."""
        merged = dict(self._frames)
        merged.update(frames)
        return SourceTables(self.spark, self.root, merged)


def read_source_tables(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> SourceTables:
    tables = SourceTables(spark, root)
    for name in names or ():
        tables[name]
    return tables


def read_raw_tables(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Source tables exactly as stored (no conforming), for schema checks."""
    return {n: spark.read.parquet(f"{root.rstrip('/')}/{n}.parquet") for n in (names or SOURCE_SCHEMAS)}
