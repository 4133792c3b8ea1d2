"""What a sample says about its answers: drivers of a target, population estimates and robust means.

Each operator counts answers first, in one pass with map-side aggregation.
Everything after that runs on those counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions.scalar import percent


def answer_counts(df: DataFrame, questions: Sequence[str], by: str) -> DataFrame:
    """Rows per question, value (null included) and ``by``: question, value, ``by``, n."""
    items = F.array(*[F.struct(F.lit(q).alias("question"), F.col(q).cast("string").alias("value")) for q in questions])
    return df.select(F.col(by), F.inline(items)).groupBy("question", "value", by).agg(F.count(F.lit(1)).alias("n"))


def cube_totals(df: DataFrame, dimensions: Mapping[str, str], measures: Sequence[Column]) -> DataFrame:
    """Sums for every combination of the dimensions, with all subtotals.

    ``dimensions`` maps each column to the name of a flag that tells whether a
    row is split by it, so that a null value is never mistaken for a subtotal.
    ``measures`` are named sums or counts.  They are computed once per
    full combination; the subtotals add those up.
    """
    cells = df.groupBy(*dimensions).agg(*measures)
    names = [c for c in cells.columns if c not in dimensions]
    flags = [(F.grouping(c) == 0).alias(flag) for c, flag in dimensions.items()]
    totals = cells.cube(*dimensions).agg(*flags, *[F.sum(m).alias(m) for m in names])
    return totals.select(*dimensions.values(), *dimensions, *names)


def association(df: DataFrame, questions: Sequence[str], target: str) -> DataFrame:
    """How strongly each question goes with ``target``: n, chi_square, degrees_of_freedom, cramers_v, rank.

    Rows without an answer to the question are left out of its table.  A
    question with fewer than two answers or targets has no association to measure.
    """
    n = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    total = lambda *keys: F.sum("n").over(Window.partitionBy("question", *keys))
    cells = answer_counts(df, questions, target).withColumn("n", n)
    expected = F.try_divide(total("value") * total(target).cast("double"), total())
    cells = cells.withColumn("expected", F.coalesce(expected, F.lit(0.0)))
    # A pair that nobody gave is not among the cells; it adds its expected count.
    observed = F.sum(F.try_divide(F.pow(F.col("n") - F.col("expected"), 2), F.col("expected")))
    per_question = cells.groupBy("question").agg(
        F.sum("n").alias("n"),
        F.greatest(F.lit(0.0), observed + F.sum("n") - F.sum("expected")).alias("chi"),
        F.countDistinct("value").alias("a"),
        F.countDistinct(F.when(F.col("n") > 0, F.col(target))).alias("b"),
    )
    measurable = (F.col("a") > 1) & (F.col("b") > 1)
    strength = F.sqrt(F.try_divide(F.col("chi"), F.col("n") * (F.least("a", "b") - 1)))
    out = per_question.select(
        "question", "n",
        F.when(measurable, F.col("chi")).otherwise(0.0).alias("chi_square"),
        F.when(measurable, (F.col("a") - 1) * (F.col("b") - 1)).otherwise(0).cast("int").alias("degrees_of_freedom"),
        F.when(measurable, F.least(F.lit(1.0), strength)).alias("cramers_v"),
    )
    strongest = Window.orderBy(F.col("cramers_v").desc_nulls_last(), "question")
    return out.withColumn("rank", F.row_number().over(strongest).cast("int"))


def weighted_shares(df: DataFrame, questions: Sequence[str], group: str, shares: Mapping[str, float]) -> DataFrame:
    """Share of each answer in the sample and in a population whose groups have the given ``shares``.

    Columns: question, value, n, sample_pct, population_pct.  Rows of no listed
    group are left out.  A group weighs as much as its share, however many rows it has.
    """
    counted = answer_counts(df.where(F.col(group).isin(list(shares))), [group, *questions], group)
    in_group = F.max(F.when(F.col("question") == group, F.col("n"))).over(Window.partitionBy(group))
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col(group))
    weighed = counted.withColumn("weight", F.col("n") * share / in_group)
    answers = weighed.where((F.col("question") != group) & F.col("value").isNotNull()).groupBy("question", "value").agg(
        F.sum("n").alias("n"), F.sum("weight").alias("weight"))
    everyone = Window.partitionBy("question")
    return answers.select(
        "question", "value", "n",
        percent("n", F.sum("n").over(everyone)).alias("sample_pct"),
        percent("weight", F.sum("weight").over(everyone)).alias("population_pct"),
    )


def capped_means(df: DataFrame, by: str, score: str, outlier: str, cap_percent: int = 95) -> DataFrame:
    """Mean of an integer ``score`` per group: as it is, without flagged outliers, and with high scores capped.

    Columns: ``by``, n, n_outliers, mean, mean_without_outliers, cap,
    mean_winsorised.  The cap is the smallest score that at least
    ``cap_percent`` % of the group's rows do not exceed; lower scores stay.
    Rows without a group or a score are left out.
    """
    counts = df.where(F.col(by).isNotNull() & F.col(score).isNotNull()).groupBy(by, score).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(outlier) == 1).alias("out"))
    group = Window.partitionBy(by)
    up_to = F.sum("n").over(group.orderBy(score))
    ranked = counts.withColumn("enough", up_to * 100 >= F.sum("n").over(group) * cap_percent)
    capped = ranked.withColumn("cap", F.min(F.when(F.col("enough"), F.col(score))).over(group))
    rest = F.col("n") - F.col("out")
    return capped.groupBy(by).agg(
        F.sum("n").alias("n"), F.sum("out").alias("n_outliers"),
        (F.sum(F.col("n") * F.col(score)) / F.sum("n")).alias("mean"),
        F.try_divide(F.sum(rest * F.col(score)), F.sum(rest)).alias("mean_without_outliers"),
        F.first("cap").alias("cap"),
        (F.sum(F.col("n") * F.least(score, "cap")) / F.sum("n")).alias("mean_winsorised"),
    )


def price_demand(df: DataFrame, payable: Mapping[int, Sequence[str]], answer: str, buys: Column,
                 group: str, shares: Mapping[str, float]) -> DataFrame:
    """Who can and who would pay each price, per group and in the whole population.

    ``payable`` maps each price to the values of ``answer`` that allow it;
    ``buys`` tells who would buy at a price they can pay.  Groups are weighted
    to their population ``shares`` as in :func:`weighted_shares`.  Columns:
    price, ``group`` (null for everybody), respondents, can_pay_pct, buyer_pct, revenue_per_1000.
    """
    can = {p: F.col(answer).isin(list(values)) for p, values in payable.items()}
    people = df.where(F.col(group).isin(list(shares))).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(c).alias(f"can_{p}") for p, c in can.items()],
        *[F.count_if(c & buys).alias(f"buy_{p}") for p, c in can.items()],
    )
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col(group))
    weighed = people.withColumn("share", share)
    # All prices are summed side by side, in one order, so that rounding never makes a dearer price look more popular.
    part = lambda c: F.sum(F.col(c) / F.col("n") * F.col("share")).alias(c)
    totals = weighed.rollup(group).agg(
        F.sum("n").alias("respondents"), F.sum("share").alias("weight"), *[part(f"{k}_{p}") for p in payable for k in ("can", "buy")])
    rows = F.array(*[
        F.struct(F.lit(p).cast("int").alias("price"), percent(f"can_{p}", "weight").alias("can_pay_pct"),
                 percent(f"buy_{p}", "weight").alias("buyer_pct"))
        for p in payable
    ])
    return totals.select(group, "respondents", F.inline(rows)).select(
        "price", group, "respondents", "can_pay_pct", "buyer_pct", (F.col("price") * F.col("buyer_pct") * 10).alias("revenue_per_1000"))
