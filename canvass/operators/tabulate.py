"""Frequencies, shares, cross-tabulations and multi-select summaries.

Every operator aggregates first (partial aggregation on the map side, then one
small shuffle) and only then applies windows, which therefore run over a few
summary rows rather than over respondents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions.scalar import first_word, level_position, percent, relabel
from canvass.operators.selection import rank_by, select_prefix


def _count(alias: str = "n"):
    return F.count(F.lit(1)).alias(alias)


def frequency(df: DataFrame, col: str, rank: bool = True) -> DataFrame:
    """Respondents per non-null value, with a 1-based rank (n desc, value asc)."""
    out = df.where(F.col(col).isNotNull()).groupBy(col).agg(_count())
    return rank_by(out, "rank", "n", col, ascending=False) if rank else out


def frequency_ordinal(df: DataFrame, col: str, levels: Sequence[str] | Column) -> DataFrame:
    """Counts per value with its 1-based scale position (null when off-scale)."""
    out = frequency(df, col, rank=False)
    return out.withColumn("position", level_position(F.col(col), levels)).orderBy(
        F.col("position").asc_nulls_last(), F.col(col)
    )


def frequency_share(df: DataFrame, col: str, dp: int = 1) -> DataFrame:
    """Counts and % of all rows, missing values in the denominator but not listed."""
    counts = df.groupBy(col).agg(_count())
    total = F.sum("n").over(Window.partitionBy())
    return (
        counts.withColumn("pct", percent(F.col("n"), total, dp))
        .where(F.col(col).isNotNull())
        .select(col, "n", "pct")
    )


def composition(df: DataFrame, col: str) -> DataFrame:
    """Pie slices: counts and share of the answered rows (unrounded)."""
    counts = frequency(df, col, rank=False)
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n") / total)


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Observed (row, col) pairs with both values present; no zero filling."""
    both = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    return both.groupBy(row, col).agg(_count())


def crosstab_ordinal(df: DataFrame, row: str, col: str, scaled: str, levels: Sequence[str] | Column) -> DataFrame:
    """:func:`crosstab` with the scale position of ``scaled`` (one of the axes), by position (unlisted last), then by the other axis."""
    other = col if scaled == row else row
    out = crosstab(df, row, col).withColumn("position", level_position(F.col(scaled), levels))
    return out.orderBy(F.col("position").asc_nulls_last(), F.col(other), F.col(scaled))


def crosstab_share(df: DataFrame, row: str, col: str, dp: int = 1) -> DataFrame:
    """Each observed cell as a % of all rows with that row value, half to even.

    Rows whose ``col`` is missing count in the row total but get no cell.
    """
    cells = df.where(F.col(row).isNotNull()).groupBy(row, col).agg(_count())
    row_total = F.sum("n").over(Window.partitionBy(row))
    shares = cells.withColumn("pct", percent(F.col("n"), row_total, dp))
    return shares.where(F.col(col).isNotNull())


def _stack(df: DataFrame, cols: Sequence[str], id_cols: Sequence[str], value: str) -> DataFrame:
    return df.unpivot(list(id_cols), list(cols), "column_name", value)


def multiselect_totals(df: DataFrame, prefix: str, labels: Mapping[str, str] | Column) -> DataFrame:
    """Selections per option of a multi-select family, labelled, fewest first.

    One scan computes every option's sum; options nobody chose keep 0.
    """
    cols = select_prefix(df.columns, prefix)
    sums = df.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols])
    long = _stack(sums, cols, [], "n").withColumn("label", relabel(F.col("column_name"), labels))
    return rank_by(long.select("column_name", "label", "n"), "rank", "n", "column_name", ascending=True)


def multiselect_rates(df: DataFrame, by: str, prefix: str, labels: Mapping[str, str] | Column) -> DataFrame:
    """% of each group choosing each option (mean of non-null values * 100)."""
    cols = select_prefix(df.columns, prefix)
    rates = (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(*[(F.avg(c) * F.lit(100.0)).alias(c) for c in cols])
    )
    long = _stack(rates, cols, [by], "pct")
    return long.withColumn("label", relabel(F.col("column_name"), labels)).select(
        by, "column_name", "label", "pct"
    )


def heatmap_cells(df: DataFrame, x: str, y: str, z: str, out: str = "pct_sum") -> DataFrame:
    """Sum of ``z`` per (x, y) cell; null keys form their own cell."""
    return df.groupBy(x, y).agg(F.sum(z).alias(out))


def shorten_to_first_word(df: DataFrame, col: str, out: str) -> DataFrame:
    return df.withColumn(out, first_word(F.col(col)))


def pairwise_cooccurrence(df: DataFrame, prefix: str) -> DataFrame:
    """For each pair of options a < b: respondents choosing both, support and lift.

    One aggregate computes every pair count and every single-option count;
    a null answer counts as not chosen.
    """
    cols = sorted(select_prefix(df.columns, prefix))
    chosen = {c: F.when(F.col(c) == 1, 1).otherwise(0) for c in cols}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.sum(chosen[c]).alias(f"s:{c}") for c in cols]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs += [F.sum(chosen[a] * chosen[b]).alias(f"p:{a}|{b}") for a, b in pairs]
    totals = df.agg(*aggs)
    rows = F.col("_rows").cast("double")
    structs = []
    for a, b in pairs:
        sa = F.try_divide(F.col(f"`s:{a}`"), rows)
        sb = F.try_divide(F.col(f"`s:{b}`"), rows)
        both = F.coalesce(F.col(f"`p:{a}|{b}`"), F.lit(0)).cast("long")
        support = F.try_divide(both.cast("double"), rows)
        lift = F.when((sa > 0) & (sb > 0), F.try_divide(support, sa * sb))
        structs.append(F.struct(F.lit(a).alias("option_a"), F.lit(b).alias("option_b"),
                                both.alias("both"), support.alias("support"), lift.alias("lift")))
    return totals.select(F.inline(F.array(*structs)))


# ---------------------------------------------------------------- group profiles

def group_rate_expr(condition, out: str):
    """% of a group's rows meeting ``condition``; a null condition counts as false."""
    return (F.count_if(condition).cast("double") / F.count(F.lit(1)).cast("double") * F.lit(100.0)).alias(out)


def group_mean_exprs(cols: Sequence[str], prefix: str = "mean_") -> list:
    """Means of ``cols`` per group, nulls skipped."""
    return [F.avg(c).alias(f"{prefix}{c}") for c in cols]


def group_mode_exprs(cols: Sequence[str], prefix: str = "mode_") -> list:
    """Most frequent non-null value of each column per group; ties to the smallest value."""
    return [F.mode(c, deterministic=True).alias(f"{prefix}{c}") for c in cols]


def group_rate(df: DataFrame, by: str, condition, out: str = "rate") -> DataFrame:
    return df.groupBy(by).agg(group_rate_expr(condition, out))


def group_means(df: DataFrame, by: str, cols: Sequence[str]) -> DataFrame:
    return df.groupBy(by).agg(*group_mean_exprs(cols))


def group_mode(df: DataFrame, by: str, cols: Sequence[str]) -> DataFrame:
    return df.groupBy(by).agg(*group_mode_exprs(cols))


def segment_summary(df: DataFrame, by: str, rate_condition, means: Sequence[str], modes: Sequence[str],
                    rate_name: str = "rate", within=None, first_key: str | None = None) -> DataFrame:
    """One row per non-null group: n, a rate, means and modes, from a single aggregation.

    With ``within``, only rows that meet this condition count, and groups
    without any are left out.  ``first_key`` adds the smallest value of that
    column over all rows of the group, within or not, as ``first_key``.
    """
    inside = F.lit(True) if within is None else F.coalesce(within, F.lit(False))
    values = {c: F.when(inside, F.col(c)) for c in [*means, *modes]}
    rows = df.where(F.col(by).isNotNull()).select(
        by, inside.alias("_in"), (inside & rate_condition).alias("_hit"), *[v.alias(f"_v_{c}") for c, v in values.items()],
        *([F.col(first_key).alias("_key")] if first_key else []))
    return rows.groupBy(by).agg(
        F.count_if("_in").alias("n"),
        (F.try_divide(F.count_if("_hit").cast("double"), F.count_if("_in").cast("double")) * F.lit(100.0)).alias(rate_name),
        *[F.avg(f"_v_{c}").alias(f"mean_{c}") for c in means],
        *[F.mode(f"_v_{c}", deterministic=True).alias(f"mode_{c}") for c in modes],
        *([F.min("_key").alias("first_key")] if first_key else []),
    ).where("n > 0")
