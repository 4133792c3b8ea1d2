"""Cleaning: imputation, flag filling, ordinal scores and quality flags.

``clean_survey`` keeps every row and every source column and appends thirteen
derived integer columns.  Imputation uses the whole survey (never a filtered
view), so a segment filter applied afterwards does not change imputed values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.codebook import (
    INCOME_FALLBACK,
    INTENT_CODES,
    NOISE_ACTIVITY_LEVELS,
    NOISE_FOUR_WEEK_BANDS,
    OUTLIER_SPEND_BANDS,
    OUTLIER_WTP_LEVEL,
    SCORE_COLUMNS,
)
from canvass.functions.scalar import relabel
from canvass.operators.selection import select_prefix
from canvass.schema import CITY_TIER, HEALTH_NONE, HEALTH_PREFIX, INCOME, INTENT

def group_modes(df: DataFrame, col: str, by: str) -> DataFrame:
    """Most frequent non-null ``col`` per non-null ``by``; ties to the smallest value.

    Two partial-aggregated steps: counts per (group, value), then the
    minimum of (-count, value) per group.  No group is ever held in one task.
    """
    counts = (
        df.where(F.col(by).isNotNull() & F.col(col).isNotNull())
        .groupBy(by, col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = F.min(F.struct((-F.col("_n")).alias("neg_n"), F.col(col).alias("v")))
    return counts.groupBy(by).agg(best["v"].alias("_mode"))


def mode_map(df: DataFrame, col: str, by: str) -> Column:
    """The group modes of ``df`` as one map value, computed inside the plan that uses it."""
    entries = F.collect_list(F.struct(by, "_mode"))
    return group_modes(df, col, by).agg(F.map_from_entries(entries)).scalar()


def income_modes(survey: DataFrame) -> Column:
    """Most frequent income per city tier of the survey, for :func:`clean_survey`."""
    return mode_map(survey, INCOME, CITY_TIER)


def impute_group_mode(df: DataFrame, col: str, by: str, fallback: str, modes: Column | None = None) -> DataFrame:
    """Fill a missing ``col`` with its mode within the row's ``by`` group.

    A row whose group has no answered value, or whose group is null, gets
    ``fallback``.  Observed values are never changed.  The modes are a lazy
    map (see :func:`mode_map`), so the large side is neither shuffled nor
    joined, and a report that never reads ``col`` never computes them.
    ``modes`` may pass in the map of a wider table than ``df``.
    """
    modes = mode_map(df, col, by) if modes is None else modes
    return df.withColumn(col, F.coalesce(F.col(col), F.try_element_at(modes, F.col(by)), F.lit(fallback)))


def fill_flags(df: DataFrame, prefix: str, value: int = 0) -> DataFrame:
    """Fill every ``prefix*`` column with ``value`` and type it as integer."""
    cols = select_prefix(df.columns, prefix)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)).cast("int") for c in cols})


def encode_ordinal(df: DataFrame, scores: Mapping[str, str], scales: Column) -> DataFrame:
    """Append level positions; an unknown or missing answer scores 0.

    ``scores`` maps each new column to its question; ``scales`` is a map
    question -> level -> position.
    """
    known = df.withColumn("_scales", scales)
    position = lambda q: F.try_element_at(F.try_element_at("_scales", F.lit(q)), F.col(q))
    return known.withColumns({c: F.coalesce(position(q), F.lit(0)).cast("int") for c, q in scores.items()}).drop("_scales")


def score_gap(df: DataFrame, out: str, a: str, b: str) -> DataFrame:
    return df.withColumn(out, (F.col(a) - F.col(b)).cast("int"))


def flag_rule(df: DataFrame, out: str, col_a: str, values_a: Sequence[str], col_b: str, values_b: Sequence[str]) -> DataFrame:
    """1 when ``col_a`` is in ``values_a`` and ``col_b`` in ``values_b``; else 0."""
    cond = F.col(col_a).isin(list(values_a)) & F.col(col_b).isin(list(values_b))
    return df.withColumn(out, F.when(cond, 1).otherwise(0).cast("int"))


def encode_target(df: DataFrame, col: str, out: str, mapping: Mapping[str, int]) -> DataFrame:
    """Code the target through ``mapping``; any other value is null."""
    return df.withColumn(out, relabel(F.col(col), mapping).cast("int"))


def count_flags(df: DataFrame, prefix: str, out: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Row-wise sum of the ``prefix*`` flags, less ``exclude``; nulls count 0."""
    cols = [c for c in select_prefix(df.columns, prefix) if c not in exclude]
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return df.withColumn(out, total.cast("int"))


def clean_survey(survey: DataFrame, scales: Column, modes: Column | None = None) -> DataFrame:
    """The cleaning pipeline, in the dashboard's order.

    1. missing income -> mode of the city tier (whole survey), else fallback;
    2. health flags -> 0, typed int;
    3. eight ordinal scores from the codebook;
    4. ``wtp_gap``; 5. ``is_noise_row``; 6. ``is_wtp_outlier``;
    7. ``intent_score``; 8. ``health_condition_count``.
    """
    df = impute_group_mode(survey, INCOME, CITY_TIER, INCOME_FALLBACK, modes)
    df = fill_flags(df, HEALTH_PREFIX, 0)
    df = encode_ordinal(df, SCORE_COLUMNS, scales)
    df = score_gap(df, "wtp_gap", "wtp_score", "spend_score")
    df = flag_rule(df, "is_noise_row", "q7_activity_level", NOISE_ACTIVITY_LEVELS,
                   "q2_activity_last_4weeks", NOISE_FOUR_WEEK_BANDS)
    df = flag_rule(df, "is_wtp_outlier", "q20_willingness_to_pay", [OUTLIER_WTP_LEVEL],
                   "q19_current_fitness_spend", OUTLIER_SPEND_BANDS)
    df = encode_target(df, INTENT, "intent_score", INTENT_CODES)
    df = count_flags(df, HEALTH_PREFIX, "health_condition_count", exclude=[HEALTH_NONE])
    return df
