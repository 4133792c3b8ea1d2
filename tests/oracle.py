"""Helpers to run a report in Spark and its reference SQL in DuckDB and compare."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["responses", "scale_levels", "option_labels", "collectors", "upload_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v, dp: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, dp) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), dp) + 0.0
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, dp) for x in v)
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def duck_rows(con, sql: str, cols):
    rel = con.sql(sql)
    names = rel.columns
    out = [dict(zip(names, r)) for r in rel.fetchall()]
    return sorted((tuple(norm(r[c]) for c in cols) for r in out), key=repr)
