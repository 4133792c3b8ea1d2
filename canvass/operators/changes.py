"""Answers that respondents changed from one submission to the next."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions.scalar import percent
from canvass.operators.ingest import LATEST_ORDER
from canvass.schema import ANSWER_COLUMNS

COMPARED = [c for c in ANSWER_COLUMNS if c not in ("duration_sec", "comment")]


def change_log(submissions: DataFrame, columns: Sequence[str] = COMPARED, key: str = "respondent_id",
               order: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """One row per answer that differs from the respondent's submission before it.

    Columns: ``key``, ``order``, column_name, old_value and new_value (as text).
    Null differs from every value but not from null.  Redelivered copies sort
    next to each other and are equal, so they need not be collapsed first.
    """
    previous = F.lag(F.struct(*columns)).over(Window.partitionBy(key).orderBy(*order))
    rows = submissions.select(key, *order, *columns).withColumn("_old", previous).where(F.col("_old").isNotNull())
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_old")[c].cast("string").alias("old_value"),
                 F.col(c).cast("string").alias("new_value"))
        for c in columns
    ])
    return rows.select(key, *order, F.inline(F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))))


def answers_at(submissions: DataFrame, log: DataFrame, moment: datetime.datetime | None = None,
               columns: Sequence[str] = COMPARED, key: str = "respondent_id",
               order: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """Each respondent's answers at ``moment``: the first submission with the logged changes up to then applied.

    Without a moment all changes apply, which gives the current answers.
    ``order`` must start with the time of submission.
    """
    if moment is not None:
        submissions, log = (df.where(F.col(order[0]) <= F.lit(moment)) for df in (submissions, log))
    oldest = Window.partitionBy(key).orderBy(*order)
    first = submissions.select(key, *order, *columns).withColumn("_n", F.row_number().over(oldest)).where("_n = 1")
    last = log.groupBy(key, "column_name").agg(F.max_by(F.struct("new_value"), F.struct(*order)).alias("change"))
    changes = last.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("column_name", "change"))).alias("_changes"))
    joined = first.join(changes, key, "left")

    def current(c: str):
        change = F.try_element_at("_changes", F.lit(c))
        return F.when(change.isNotNull(), change["new_value"].cast(first.schema[c].dataType)).otherwise(F.col(c)).alias(c)

    return joined.select(key, *map(current, columns))


def turnover(answers: DataFrame, answer: str, key: str = "respondent_id", order: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """Respondents by first and latest ``answer``: first, last, respondents, pct (of all with that first answer), mean_days.

    Answers between the two do not count, and who answered at one time only is
    left out.  ``order`` must start with the time; nulls in it sort first.
    """
    given = F.struct(*order, F.col(answer).alias("answer"))
    moves = answers.groupBy(key).agg(F.min(given).alias("a"), F.max(given).alias("z"))
    start, end = (F.unix_micros(F.col(side)[order[0]]) for side in ("a", "z"))
    counts = moves.where(start < end).groupBy(F.col("a.answer").alias("first"), F.col("z.answer").alias("last")).agg(
        F.count(F.lit(1)).alias("respondents"), F.avg((end - start) / F.lit(86_400e6)).alias("mean_days"))
    pct = percent("respondents", F.sum("respondents").over(Window.partitionBy("first")))
    return counts.select("first", "last", "respondents", pct.alias("pct"), "mean_days")
