"""Quality operators: header checks, schema validation and key audits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingColumns(ValueError):
    """A required column is absent after header normalisation."""


class SchemaValidationError(ValueError):
    """A source table misses a declared column or carries another type."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name; fail if two names collide."""
    names = [c.strip().lower() for c in df.columns]
    seen: set[str] = set()
    for original, name in zip(df.columns, names):
        if name in seen:
            raise MissingColumns(f"column {original!r} collides with another after normalisation")
        seen.add(name)
    return df.toDF(*names)


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Find ``required`` columns by trimmed, lower-cased name and rename them
    to their canonical spelling; other columns keep their names.

    Raises :class:`MissingColumns` naming all required columns when any is
    absent, the way a rate workbook without its date or rate column fails.
    """
    wanted = {r.strip().lower(): r for r in required}
    found: dict[str, str] = {}
    for c in df.columns:
        key = c.strip().lower()
        if key in wanted:
            if key in found:
                raise MissingColumns(f"column {wanted[key]!r} appears twice")
            found[key] = c
    if len(found) != len(wanted):
        raise MissingColumns("the input must have the columns " + " and ".join(repr(r) for r in required))
    return df.select(*[F.col(f"`{c}`").alias(wanted[c.strip().lower()]) if c.strip().lower() in wanted else F.col(f"`{c}`") for c in df.columns])


def schema_report(spark: SparkSession, tables: Mapping[str, DataFrame], declared: Mapping[str, T.StructType]) -> DataFrame:
    """One row per (table, column) declared or present.

    ``status`` is ``ok``, ``missing``, ``type_mismatch`` or ``extra``;
    ``found_type`` is the present type as Spark names it. Only schemas are
    inspected: no data is read.
    """
    rows = []
    for table, schema in declared.items():
        present = {f.name: f.dataType for f in tables[table].schema.fields}
        for f in schema.fields:
            if f.name not in present:
                rows.append((table, f.name, "missing", None))
            elif present[f.name] != f.dataType:
                rows.append((table, f.name, "type_mismatch", present[f.name].simpleString()))
            else:
                rows.append((table, f.name, "ok", present[f.name].simpleString()))
        for name, dtype in present.items():
            if name not in schema.fieldNames():
                rows.append((table, name, "extra", dtype.simpleString()))
    out_schema = "table string, column string, status string, found_type string"
    return spark.createDataFrame(rows, out_schema)


def assert_schemas(report_rows: Sequence) -> None:
    """Fail when a schema report has a missing column or a type mismatch."""
    bad = [r for r in report_rows if r["status"] in ("missing", "type_mismatch")]
    if bad:
        listed = ", ".join(f"{r['table']}.{r['column']} {r['status']}" for r in bad)
        raise SchemaValidationError(listed)


# Fact key columns and the dimension each must point into.
FACT_KEYS = (
    ("idTime", "DIM_Time"),
    ("idCustomer", "DIM_Customer"),
    ("idProduct", "DIM_Product"),
    ("idSalesPerson", "DIM_SalesPerson"),
)


def audit_foreign_keys(facts: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Count fact rows whose key is NULL or absent from its dimension.

    One anti join per key column: a fact survives it when its key is NULL or
    has no member. Every key column gets a row, 0 when clean.
    """
    parts = []
    for key, dim_name in FACT_KEYS:
        members = dims[dim_name].select(F.col(key).alias("_member")).where(F.col("_member").isNotNull()).distinct()
        orphans = facts.select(key).join(members, F.col(key) == F.col("_member"), "left_anti")
        parts.append(
            orphans.agg(F.count(F.lit(1)).alias("orphan_rows")).select(
                F.lit(key).alias("key_column"), F.lit(dim_name).alias("dimension"), "orphan_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_on_nulls(df: DataFrame, required: Sequence[str], reason: str = "null") -> tuple[DataFrame, DataFrame]:
    """Rows with every ``required`` column set, and the others with a reason.

    The reason names the first missing column (``<reason>_<column>``). Pass
    ``df.columns`` to reject a row with a NULL anywhere.
    """
    checks = None
    for c in required:
        cond = F.col(c).isNull()
        label = F.lit(f"{reason}_{c}")
        checks = F.when(cond, label) if checks is None else checks.when(cond, label)
    tagged = df.withColumn("reject_reason", checks if checks is not None else F.lit(None).cast("string"))
    valid = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    return valid, tagged.where(F.col("reject_reason").isNotNull())
