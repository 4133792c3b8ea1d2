"""Ingest: validation, missing-token handling, copy collapse and the survey table.

Delivered submissions are validated row by row (pure column expressions), the
accepted ones are de-duplicated by ``response_id`` and the survey keeps one
current submission per respondent.  "Current" is a total order on
(submitted_at, received_at, response_id), so merging batches is associative,
commutative and idempotent: any batch split or replay yields the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions.scalar import null_tokens
from canvass.schema import (
    BINARY_COLUMNS,
    RATING_COLUMNS,
    RESPONSE_COLUMNS,
    STRING_ANSWER_COLUMNS,
)

REASON_NO_RESPONDENT = "no_respondent"
REASON_NO_SUBMIT_TIME = "no_submit_time"
REASON_RATING = "rating_out_of_range"
REASON_FLAG = "flag_not_binary"

QUARANTINE_COLUMNS = ["response_id", "respondent_id", "collector_id", "received_at", "reason"]

# Order that decides which submission of a respondent is current.
LATEST_ORDER = ["submitted_at", "received_at", "response_id"]

# Keys with several rows are marked in this many bits (as a power of two): 4 MB.
KEY_BITS = 25


def _any_outside(columns: list[str], low: int, high: int) -> Column:
    """Whether any whole number lies outside the range; nulls don't count.

    One comparison of the extremes keeps the generated code short enough to be compiled.
    """
    both = [*columns, columns[0]]
    return (F.least(*both) < low) | (F.greatest(*both) > high)


def reject_reason(
    rating_columns: list[str] = RATING_COLUMNS,
    binary_columns: list[str] = BINARY_COLUMNS,
) -> Column:
    """The first validation rule a row breaks, or null for a valid row.

    Null answers pass the rating and flag rules; the comparison of a null is
    null, which ``when`` treats as false.
    """
    bad_rating = _any_outside(rating_columns, 1, 5)
    bad_flag = _any_outside(binary_columns, 0, 1)
    return (
        F.when(F.col("respondent_id").isNull(), F.lit(REASON_NO_RESPONDENT))
        .when(F.col("submitted_at").isNull(), F.lit(REASON_NO_SUBMIT_TIME))
        .when(bad_rating, F.lit(REASON_RATING))
        .when(bad_flag, F.lit(REASON_FLAG))
    )


def null_missing_tokens(df: DataFrame, columns: list[str] = STRING_ANSWER_COLUMNS) -> DataFrame:
    """Null exact missing-value tokens (and empty strings) in the string answers."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: null_tokens(c) for c in present})


def with_reason(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", reject_reason())


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Valid rows with tokens nulled; redelivered copies are still present."""
    ok = raw.where(reject_reason().isNull())
    return null_missing_tokens(ok).select(*RESPONSE_COLUMNS)


def collapse_copies(df: DataFrame, key: str = "response_id") -> DataFrame:
    """One row per ``key``; redelivered copies are equal in every column.

    Planned as ``row_number() = 1`` per key, so copies are already dropped
    inside each map task (partial group limit) and the rows are never
    hash-aggregated on all their text columns.
    """
    order = [c for c in ("received_at", "submitted_at") if c in df.columns]
    return latest_per_key(df, key, order or [key])


def collapse_whole_copies(df: DataFrame) -> DataFrame:
    """:func:`collapse_copies` for callers that need all columns: only rows that may have copies are shuffled."""
    return latest_whole_rows(df, "response_id", ["received_at", "submitted_at"])


def ingest_responses(raw: DataFrame) -> DataFrame:
    """Accepted submissions, one row per response_id, columns as delivered."""
    return collapse_copies(accepted_rows(raw))


def quarantine_responses(raw: DataFrame) -> DataFrame:
    """Rejected submissions with the first rule each breaks, one row per response_id."""
    bad = with_reason(raw).where(F.col("reason").isNotNull())
    return collapse_copies(bad.select(*QUARANTINE_COLUMNS))


def _slot(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(1 << KEY_BITS))


def may_repeat(df: DataFrame, key: str) -> Column:
    """True where other rows of ``df`` may have the same ``key``, and never false where they do.

    The keys of several rows are marked in bitmaps of 2 ** 15 slots each, whose
    size does not depend on ``df``.
    """
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(_slot(key).alias("slot"))
    # The first slot of each bitmap is always marked, so that none is left out.
    first = df.sparkSession.range(0, 1 << KEY_BITS, 1 << 15, 1).toDF("slot")
    bitmaps = repeated.union(first).groupBy(F.shiftright("slot", 15).alias("place")).agg(
        F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit(32767))).alias("bits"))
    ordered = F.array_sort(F.collect_list(F.struct("place", "bits")))
    marks = bitmaps.agg(ordered.alias("all")).select(F.col("all.bits")).scalar()
    slot = _slot(key)
    byte = F.substring(F.get(marks, F.shiftright(slot, 15).cast("int")), F.shiftright(slot.bitwiseAND(F.lit(32767)), 3).cast("int") + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), slot.bitwiseAND(F.lit(7)).cast("int")) == 1


def latest_per_key(df: DataFrame, key: str = "respondent_id", order: list[str] = LATEST_ORDER) -> DataFrame:
    """Keep the greatest row per ``key`` by ``order`` (all descending).

    Spark plans ``row_number() ... = 1`` with a partial group limit ahead of the
    shuffle, so each map task forwards at most one row per key.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_whole_rows(df: DataFrame, key: str = "respondent_id", order: list[str] = LATEST_ORDER) -> DataFrame:
    """:func:`latest_per_key` for callers that need all columns of wide rows.

    Most keys have one row, which stays where it is.  Only rows whose key may
    have others are shuffled and sorted.  In return ``df`` is read three times.
    """
    several = may_repeat(df, key)
    return df.where(~several).union(latest_per_key(df.where(several), key, order))


def latest_response_per_respondent(accepted: DataFrame) -> DataFrame:
    """The survey table: one current submission per respondent."""
    return latest_per_key(accepted.where(F.col("respondent_id").isNotNull()))


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the survey table ``current``, if there is one yet, by respondent_id.

    The latest-submission rule is a maximum over a total order, so
    ``merge(merge(t, a), b) == merge(merge(t, b), a) == merge(t, a ∪ b)`` and
    ``merge(t, t) == t``: reruns and any batch order give the same table.
    """
    rows = updates if current is None else current.unionByName(updates)
    return latest_whole_rows(rows.where(F.col("respondent_id").isNotNull()))
