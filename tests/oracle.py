"""Runs DuckDB SQL over the landed tables and compares it with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLES = ("app_log", "cdc_trade", "cdc_dim", "cdc_canal", "movie_docs", "search_requests")


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal("0.01"))) if v == v.quantize(decimal.Decimal("0.01")) else str(v))
    if isinstance(v, float):
        return ("f", round(v, 6)) if not math.isnan(v) else ("f", "nan")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _json_norm(v):
    if v is None:
        return None
    def num(text):
        return decimal.Decimal(text).normalize()

    return json.dumps(json.loads(v, parse_float=num, parse_int=num), sort_keys=True, default=str)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def assert_same(spark_df, data_dir: str, sql: str, columns=None, json_cols=("data",)):
    cols, expected = duck(data_dir, sql)
    use = columns or cols
    idx = [cols.index(c) for c in use]
    fix = [(_json_norm if c in json_cols else (lambda x: x)) for c in use]
    exp = sorted((tuple(_norm(f(r[i])) for f, i in zip(fix, idx)) for r in expected), key=repr)
    got = sorted((tuple(_norm(f(x)) for f, x in zip(fix, r)) for r in spark_rows(spark_df, use)), key=repr)
    if exp != got:
        missing = [r for r in exp if r not in set(got)][:5]
        extra = [r for r in got if r not in set(exp)][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs duckdb {len(exp)}\nmissing in spark: {missing}\nextra in spark: {extra}"
        )
    return len(got)
