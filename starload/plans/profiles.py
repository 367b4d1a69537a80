"""Profiles of tables: what each column holds, before rules are written for it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(field: T.StructField) -> Column:
    """A value as text; different values give different texts."""
    column = F.col(f"`{field.name}`")
    return F.to_json(column) if isinstance(field.dataType, T.ArrayType) else column.cast("string")


def _measures(field: T.StructField) -> Column:
    column, none = F.col(f"`{field.name}`"), F.lit(None).cast("string")
    blank = F.count(F.when(~column.rlike(r"(?U)\S"), 1)) if isinstance(field.dataType, T.StringType) else F.lit(0).cast("bigint")
    ordered = not isinstance(field.dataType, T.ArrayType)
    return F.struct(
        F.lit(field.name).alias("column"), F.count("*").alias("rows"), (F.count("*") - F.count(column)).alias("nulls"),
        blank.alias("blanks"),
        (F.min(column).cast("string") if ordered else none).alias("min_value"),
        (F.max(column).cast("string") if ordered else none).alias("max_value"),
    )


def profile_table(rows: DataFrame) -> DataFrame:
    """``column, rows, nulls, blanks, distinct_values, min_value, max_value``, one row per column.

    Blank texts are empty or only white space. Minimum and maximum follow the
    column's type; arrays have none. A table without rows gives every column.

    Distinct values of all columns are counted exactly in one shuffle, after
    each task has merged its own, so a frequent value costs a row per task.
    """
    measured = rows.agg(F.array(*map(_measures, rows.schema.fields)).alias("found")).select(F.inline("found"))
    values = F.array(*[F.struct(F.lit(f.name).alias("column"), _as_text(f).alias("value")) for f in rows.schema.fields])
    distinct = (
        rows.select(F.inline(values)).where("value IS NOT NULL").distinct()
        .groupBy("column").agg(F.count("*").alias("distinct_values"))
    )
    return measured.join(distinct, "column", "left").select(
        "column", "rows", "nulls", "blanks", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_value", "max_value",
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The profiles of several tables, each row led by ``table``."""
    profiles = [profile_table(rows).select(F.lit(name).alias("table"), "*") for name, rows in tables.items()]
    return reduce(DataFrame.unionByName, profiles)
