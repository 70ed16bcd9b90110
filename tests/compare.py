"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("n", float(v)) if abs(v) > 10**15 else ("n", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("n", float(v)) if abs(v) > 2**53 else ("n", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm_value(x) for x in v))
    return ("s", str(v))


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def norm_rows(rows):
    return sorted((tuple(norm_value(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, duck_con, sql, columns=None):
    got = spark_rows(spark_df if columns is None else spark_df.select(*columns))
    want = duck_con.sql(sql).fetchall()
    g, w = norm_rows(got), norm_rows(want)
    if g != w:
        gs, ws = set(g), set(w)
        only_g = [r for r in g if r not in ws][:5]
        only_w = [r for r in w if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(g)} duckdb {len(w)}\nonly spark: {only_g}\nonly duckdb: {only_w}")
