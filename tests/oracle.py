"""Compare Spark results with DuckDB over the same Parquet tables.

Every Parquet file of a data folder becomes a DuckDB view named after the
file, so plain SQL reads the tables by their own names.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 4)) if not v.is_nan() else ("nan",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _split(row):
    key, floats = [], []
    for v in row:
        n = _norm(v)
        if isinstance(v, float) and not math.isnan(v):
            key.append(("f",))
            floats.append(v)
        else:
            key.append(n)
    return tuple(key), floats


def _close(a: list[float], b: list[float]) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9) for x, y in zip(a, b))


def same_rows(got: list[tuple], expected: list[tuple]) -> tuple[bool, list, list]:
    """Multiset equality; doubles compare with a relative tolerance."""
    from collections import defaultdict

    ga, gb = defaultdict(list), defaultdict(list)
    for r in got:
        k, f = _split(r)
        ga[k].append(f)
    for r in expected:
        k, f = _split(r)
        gb[k].append(f)
    only_a, only_b = [], []
    for k in set(ga) | set(gb):
        fa, fb = sorted(ga.get(k, [])), sorted(gb.get(k, []))
        if len(fa) != len(fb) or not all(_close(x, y) for x, y in zip(fa, fb)):
            only_a.append((k, fa[:2]))
            only_b.append((k, fb[:2]))
    return not only_a, only_a, only_b


def assert_same(spark_df, sql: str, folder: str, limit_diff: int = 5) -> int:
    """Assert the Spark frame equals the SQL result as a multiset of rows."""
    names, expected = duck_rows(sql, folder)
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == names, (list(spark_df.columns), names)
    ok, only_spark, only_sql = same_rows(got_rows, expected)
    if not ok:
        raise AssertionError(
            f"rows differ: spark {len(got_rows)} sql {len(expected)}\n"
            f"only in spark: {only_spark[:limit_diff]}\nonly in sql: {only_sql[:limit_diff]}"
        )
    return len(got_rows)
