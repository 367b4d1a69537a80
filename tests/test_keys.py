"""Surrogate keys: distributed numbering equals a plain row_number, and stays stable."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starload.operators.keys import append_members, merge_members, number_rows, quantile_groups


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_number_rows_matches_row_number(spark, parts):
    codes = [f"C{i}" for i in range(1, 240)]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = {r["code"]: r["id"] for r in number_rows(df, ["code"], "id", start=5, partitions=parts).collect()}
    expected = {c: 5 + i for i, c in enumerate(sorted(codes), start=1)}
    assert got == expected


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "code string")
    assert number_rows(df, ["code"], "id").count() == 0


def test_merge_keeps_keys_and_numbers_new_members_after_the_maximum(spark):
    existing = spark.createDataFrame([(1, "B", "old"), (2, "D", "old"), (3, "PH", "placeholder")], "id long, code string, v string")
    incoming = spark.createDataFrame([("A", "new"), ("D", "new"), ("C", "new")], "code string, v string")
    out = merge_members(incoming, existing, ["code"], "id", ["id", "code", "v"], keep_unsupplied=F.col("v") == "placeholder")
    assert sorted(tuple(r) for r in out.collect()) == [(2, "D", "new"), (3, "PH", "placeholder"), (4, "A", "new"), (5, "C", "new")]


def test_append_members_never_changes_existing(spark):
    existing = spark.createDataFrame([(1, "A", "x")], "id long, code string, v string")
    members = spark.createDataFrame([("A", "changed"), ("B", "y")], "code string, v string")
    dim, added = append_members(members, existing, ["code"], "id", ["id", "code", "v"])
    assert sorted(tuple(r) for r in dim.collect()) == [(1, "A", "x"), (2, "B", "y")]
    assert [tuple(r) for r in added.collect()] == [(2, "B", "y")]


@pytest.mark.parametrize("n", [1, 4, 5, 13, 101])
def test_quantile_groups_match_ntile(spark, n):
    df = spark.createDataFrame([(i, (i * 37) % 11) for i in range(n)], "id int, v int")
    got = {r["id"]: r["g"] for r in quantile_groups(df, ["v", "id"], 5, "g").collect()}
    ref = {r["id"]: r["g"] for r in df.withColumn("g", F.ntile(5).over(Window.orderBy("v", "id"))).collect()}
    assert got == ref


def test_top_k_per_group_matches_a_plain_window(spark):
    from starload.operators.keys import top_k_per_group

    rows = [(g, i, (i * 7919) % 101) for g in range(3) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, id int, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], order, 5, buckets=7, bucket_key=["id"]).collect())
    w = Window.partitionBy("g").orderBy(*order)
    ref = sorted(tuple(r) for r in df.withColumn("rank", F.row_number().over(w)).where("rank <= 5").collect())
    assert got == ref
