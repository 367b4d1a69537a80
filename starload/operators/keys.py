"""Surrogate keys: numbering new members and mapping natural keys to ids.

Numbering is ``start + row_number() OVER (ORDER BY natural key)`` computed
without a global single-task window: members are range-partitioned by the
order columns and sorted inside each partition, the layout is pinned with a
reliable checkpoint (so a recomputation after a lost executor cannot move a
row to another partition), and each row gets its partition's offset (the
count of rows in lower partitions) plus its position inside the partition.
Only one small row per partition is aggregated centrally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.session import ensure_checkpoint_dir

# monotonically_increasing_id() puts the partition id above bit 33.
_PARTITION_SHIFT = 33
_ROW_MASK = (1 << _PARTITION_SHIFT) - 1


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str,
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = ``start`` + 1-based rank of each row in ``order_by``.

    ``order_by`` must be a total order over ``df`` (unique keys); ties would
    be numbered in an arbitrary but fixed order. The result is the same for
    any partition count.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    # Without a fixed count, adaptive execution sizes the range partitions
    # from the data: one for a small dimension, many for a large one.
    ranged = df.repartitionByRange(partitions, *order_cols) if partitions else df.repartitionByRange(*order_cols)
    pinned = (
        ranged
        .sortWithinPartitions(*order_cols)
        .withColumn("_row_tag", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_tag"), _PARTITION_SHIFT)
    counts = pinned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per non-empty partition: the cumulative offset of lower partitions.
    starts: dict[int, int] = {}
    running = 0
    for row in counts.orderBy("_part").collect():
        starts[int(row["_part"])] = running
        running += int(row["_rows"])
    if not starts:
        return pinned.drop("_row_tag").withColumn(id_col, F.lit(None).cast("bigint"))
    top = max(starts) + 1
    offsets = [starts.get(i, 0) for i in range(top)]
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]).cast("array<bigint>"), (part + 1).cast("int"))
    rank = offset + F.col("_row_tag").bitwiseAND(F.lit(_ROW_MASK)) + F.lit(1)
    return pinned.withColumn(id_col, (rank + F.lit(start)).cast("bigint")).drop("_row_tag")


def max_key(df: DataFrame | None, id_col: str) -> int:
    """The highest key of a dimension, 0 when it is empty or absent."""
    if df is None:
        return 0
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def key_map(dim: DataFrame, natural: str, id_col: str, *extra: str, alias: str | None = None) -> DataFrame:
    """One row per natural key with the highest surrogate key among its members.

    Extra columns are taken from that same member (``max_by``), so a date
    given twice maps to its later calendar row and its rate.
    """
    aggs = [F.max(id_col).alias(id_col)] + [F.max_by(F.col(c), F.col(id_col)).alias(c) for c in extra]
    out = dim.where(F.col(natural).isNotNull()).groupBy(natural).agg(*aggs)
    if alias:
        out = out.withColumnRenamed(natural, alias)
    return out


def merge_members(
    incoming: DataFrame,
    existing: DataFrame | None,
    natural: Sequence[str],
    id_col: str,
    columns: Sequence[str],
    keep_unsupplied: Column | None = None,
) -> DataFrame:
    """Upsert members into a dimension, keeping surrogate keys stable.

    * an incoming member whose natural key exists keeps that member's key
      (the highest one if the key repeats) and takes the incoming attributes;
    * new members get keys above the current maximum, in natural-key order;
    * existing members not supplied are dropped unless ``keep_unsupplied``
      holds for them (placeholders, inferred members, dates not in a sheet).

    ``incoming`` has unique natural keys and all of ``columns`` except
    ``id_col``. The result has exactly ``columns``.
    """
    natural = list(natural)
    attrs = [c for c in columns if c != id_col]
    if existing is None:
        numbered = number_rows(incoming.select(*attrs), natural, id_col, start=0)
        return numbered.select(*columns)
    current = existing.groupBy(*natural).agg(F.max(id_col).alias(id_col))
    matched = incoming.select(*attrs).join(current, natural, "left")
    survivors = matched.where(F.col(id_col).isNotNull())
    start = max_key(existing, id_col)
    fresh = number_rows(matched.where(F.col(id_col).isNull()).drop(id_col), natural, id_col, start=start)
    parts = [survivors.select(*columns), fresh.select(*columns)]
    if keep_unsupplied is not None:
        kept = existing.where(keep_unsupplied).join(incoming.select(*natural), natural, "left_anti")
        parts.append(kept.select(*columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_members(
    members: DataFrame,
    existing: DataFrame,
    natural: Sequence[str],
    id_col: str,
    columns: Sequence[str],
    order_by: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add members whose natural key the dimension lacks; existing ones never change.

    New keys follow the current maximum in the order of ``order_by`` (columns of
    ``members``), or of the natural key. Returns ``(dimension, added)``: the extended dimension and the new rows.
    """
    natural = list(natural)
    attrs = [c for c in columns if c != id_col]
    missing = members.join(existing.select(*natural), natural, "left_anti").select(*dict.fromkeys([*attrs, *(order_by or ())]))
    added = number_rows(missing, order_by or natural, id_col, start=max_key(existing, id_col)).select(*columns)
    return existing.select(*columns).unionByName(added), added


def quantile_groups(df: DataFrame, order_by: Sequence[str | Column], groups: int, out_col: str) -> DataFrame:
    """Cut rows, sorted by ``order_by``, into ``groups`` groups numbered from 1.

    Group sizes differ by at most one and earlier groups are the larger ones
    (the rule of SQL ``NTILE``), but the global rank comes from
    :func:`number_rows`, so no single task has to sort every row.
    """
    ranked = number_rows(df, order_by, "_rank")
    total = ranked.agg(F.max("_rank")).first()[0] or 0
    q, r = divmod(total, groups)
    k = F.col("_rank")
    big = F.lit(r * (q + 1))
    if q == 0:
        group = k
    else:
        group = F.when(k <= big, F.ceil(k / F.lit(q + 1))).otherwise(F.lit(r) + F.ceil((k - big) / F.lit(q)))
    return ranked.withColumn(out_col, group.cast("int")).drop("_rank")


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int, rank_col: str = "rank",
    buckets: int = 64, bucket_key: Sequence[str] | None = None,
) -> DataFrame:
    """The first ``k`` rows of every group in ``order_by`` order, numbered 1..k.

    Two levels keep any single task small however large a group is: rows
    are first ranked inside (group, hash bucket) and cut to ``k``, then the
    survivors (at most ``buckets * k`` per group) are ranked per group. The
    result is exact: a group's top ``k`` is always within the union of its
    buckets' top ``k``. ``order_by`` must be a total order.
    """
    from pyspark.sql import Window

    key = list(bucket_key or df.columns)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key]), F.lit(buckets))
    first = Window.partitionBy(*group_by, "_bucket").orderBy(*order_by)
    local = df.withColumn("_bucket", bucket).withColumn("_local", F.row_number().over(first)).where(F.col("_local") <= k)
    final = Window.partitionBy(*group_by).orderBy(*order_by)
    return (
        local.drop("_bucket", "_local")
        .withColumn(rank_col, F.row_number().over(final).cast("int"))
        .where(F.col(rank_col) <= k)
    )
