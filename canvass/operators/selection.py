"""Projection, segment filtering, exact-size sampling and ordering helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_prefix(columns: Sequence[str], prefix: str, exclude: Sequence[str] = ()) -> list[str]:
    """Names of a column family found by prefix, in table order, less exclusions."""
    return [c for c in columns if c.startswith(prefix) and c not in exclude]


def segment_predicate(selections: Mapping[str, Sequence | None]) -> Column:
    """AND of one IN-list per column.

    A column mapped to ``None`` (or omitted) is unconstrained; an empty list
    selects nothing; ``None`` inside a list also selects null values.
    """
    pred = F.lit(True)
    for col, values in selections.items():
        if values is None:
            continue
        vals = [v for v in values if v is not None]
        cond = F.col(col).isin(vals) if vals else F.lit(False)
        if len(vals) != len(values):
            cond = cond | F.col(col).isNull()
        pred = pred & cond
    return pred


def filter_segments(df: DataFrame, selections: Mapping[str, Sequence | None]) -> DataFrame:
    return df.where(segment_predicate(selections))


def sample_rows(df: DataFrame, n: int, key: str, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows: smallest md5('<seed>:<key>'), ties by key.

    Repeatable for the same data and seed.  Spark plans order-by + limit as a
    per-partition top-n followed by a merge, so only ``n`` rows per task move.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return df.withColumn("_h", h).orderBy(F.col("_h"), F.col(key)).limit(n).drop("_h")


def rank_by(df: DataFrame, out: str, measure: str, key: str, ascending: bool) -> DataFrame:
    """1-based rank by ``measure`` (ties by ``key`` ascending) on a small summary."""
    m = F.col(measure).asc() if ascending else F.col(measure).desc()
    return df.withColumn(out, F.row_number().over(Window.orderBy(m, F.col(key).asc())).cast("int"))


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The ``k`` largest rows by ``measure``, ties by ``key`` ascending."""
    return df.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(k)


def first_seen_order(df: DataFrame, col: str, key: str, out: str = "first_key") -> DataFrame:
    """Smallest ``key`` per non-null ``col``: a stable stand-in for first appearance."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.min(key).alias(out))
