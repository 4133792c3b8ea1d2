"""Repairing answers that differ from a listed value in case or outer white space only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def plain_form(value: str | Column) -> Column:
    """The text without spaces, tabs and line ends at both ends, with A-Z in lower case."""
    return F.translate(F.btrim(value, F.lit(" \t\r\n")), UPPER, UPPER.lower())


def listed_forms(listed: DataFrame) -> Column:
    """The rows ``question, level`` as one lazy map: question -> text -> listed level.

    Each level is found by its exact text and by its plain form.  Where two
    levels share a form, exact texts go first and then the smaller level.
    """
    forms = listed.select("question", "level", F.inline(F.array(
        F.struct(F.lit(0).alias("choice"), F.col("level").alias("form")),
        F.struct(F.lit(1).alias("choice"), plain_form("level").alias("form")),
    ))).where("question is not null and form is not null")
    best = forms.groupBy("question", "form").agg(F.min_by("level", F.struct("choice", "level")).alias("level"))
    per_question = best.groupBy("question").agg(F.map_from_entries(F.collect_list(F.struct("form", "level"))).alias("levels"))
    return per_question.agg(F.map_from_entries(F.collect_list(F.struct("question", "levels")))).scalar()


def standardise(df: DataFrame, forms: Column, columns: Sequence[str], count: str = "n_repaired") -> DataFrame:
    """``df`` with the values of ``columns`` replaced by the listed level they stand for, and how many were changed.

    ``forms`` is a map made by :func:`listed_forms`.  Listed values, values that
    stand for none, and nulls stay as they are, so a second run changes nothing.
    """
    def repaired(c: str) -> Column:
        known = F.try_element_at("_forms", F.lit(c))
        return F.coalesce(F.try_element_at(known, F.col(c)), F.try_element_at(known, plain_form(c)), F.col(c)).alias(c)

    fixed = df.withColumn("_forms", forms).withColumn("_fixed", F.struct(*map(repaired, columns)))
    changed = F.array(*[F.col("_fixed")[c] != F.col(c) for c in columns])
    listed = [F.col("_fixed")[c].alias(c) if c in columns else F.col(c) for c in df.columns]
    return fixed.select(*listed, F.size(F.filter(changed, lambda x: x)).alias(count))


def listed_values(spark, values: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rows ``question, level`` for values that no codebook table lists."""
    return spark.createDataFrame([(q, v) for q, levels in values.items() for v in levels], "question string, level string")
