"""Splitting personal records into those safe to hand out and those to withhold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mark_small_groups(df: DataFrame, identifying: Sequence[str], least: int, out: str = "withheld") -> DataFrame:
    """Adds the flag ``out``: whether fewer than ``least`` rows share this row's ``identifying`` values.

    Null is a value of its own.  Groups are counted before the join, so one
    that holds much of the table is never gathered in one task.
    """
    sizes = df.groupBy(*[F.col(c).alias(f"_{c}") for c in identifying]).agg((F.count(F.lit(1)) < least).alias(out))
    same = [df[c].eqNullSafe(sizes[f"_{c}"]) for c in identifying]
    return df.join(sizes, same).select(*[df[c] for c in df.columns], out)
