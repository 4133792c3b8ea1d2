"""Mixing sources to target weights by Poisson replication.

A source that should make up more of the mix than it holds is repeated, one
that should make up less is thinned. Each document is taken k times, where k
follows a Poisson distribution whose mean is the source's repetition rate. A
hash of the document replaces the random number, so any rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import free_name, stored, whole_text

#: A higher rate is split into parts of at most this mean, whose counts add up to the same distribution.
PART_MEAN = 16
#: A Poisson count of mean PART_MEAN exceeds this with a probability below 2**-53.
MOST_PER_PART = 72
BROADCAST_SOURCES = 20_000


def repetition_rates(
    docs: DataFrame, weights: dict[str | None, float] | None = None, source: str = "source", text: str = "text",
    exponent: float = 0.5, total_chars: int | None = None,
) -> DataFrame:
    """One row per source: source, chars, target_share, rate.

    A share is a share of characters. `weights` gives the target of each
    source; sources it lacks get none. Without it, a source's weight is its
    size to the power `exponent`, which lifts small sources. The mix has
    `total_chars` characters on average; by default, as many as the sources
    that have a weight.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.char_length(whole_text(text))).alias("chars"))
    if weights is None:
        weight = F.pow(F.col("chars"), F.lit(float(exponent)))
    else:
        weight = F.lit(0.0)
        for name, w in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(w))).otherwise(weight)
    sizes = stored(sizes.withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(0.0)))
    both = sizes.agg(
        F.sum("weight").alias("weights"), F.sum(F.when(F.col("weight") > 0, F.col("chars"))).alias("all_chars")
    )
    total = F.lit(total_chars) if total_chars is not None else F.col("all_chars")
    share = F.when(F.col("weight") > 0, F.col("weight") / F.col("weights")).otherwise(0.0)
    rate = F.when(F.col("weight") > 0, share * total / F.col("chars")).otherwise(0.0)
    return sizes.join(F.broadcast(both)).select("source", "chars", share.alias("target_share"), rate.alias("rate"))


def poisson_table(mean: Column) -> Column:
    """P(count <= k) of a Poisson distribution with a mean of at most PART_MEAN, for k = 0, 1, ..."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    steps = F.sequence(F.lit(1), F.lit(MOST_PER_PART))

    def add(so_far: Column, k: Column) -> Column:
        p = so_far["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(so_far["sums"], F.array(F.element_at(so_far["sums"], -1) + p)).alias("sums"))

    return F.aggregate(steps, start, add, lambda x: x["sums"])


def mix(
    docs: DataFrame, weights: dict[str | None, float] | None = None, seed: int = 0, exponent: float = 0.5,
    total_chars: int | None = None,
) -> DataFrame:
    """The mixed corpus in random order: every column of `docs`, and `copy` (from 0) last.

    Weights are those of repetition_rates. A null source is a source of its
    own. Rows that repeat both id and text are taken equally often. A source
    without any text is left out. If `docs` has a column `copy`, the new one is
    named `copy_`.
    """
    copy = free_name(docs, "copy")
    rates = repetition_rates(docs, weights, exponent=exponent, total_chars=total_chars).where("rate > 0")
    parts = F.ceil(F.col("rate") / PART_MEAN).cast("int")
    rates = stored(rates.select(
        F.col("source").alias("from"), parts.alias("parts"), poisson_table(F.col("rate") / parts).alias("sums")
    ))
    if rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)

    def draw(part: Column) -> Column:
        chance = F.shiftrightunsigned(F.xxhash64("doc_id", "mark", F.lit(seed), part), 11) / F.lit(float(1 << 53))
        return F.size(F.filter("sums", lambda s: s <= chance))

    times = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda n, part: n + draw(part))
    # Each document travels as one value, so that its columns may have any names.
    taken = (
        docs.select("doc_id", "source", F.xxhash64(whole_text()).alias("mark"), F.struct(*docs.columns).alias("whole"))
        .join(rates, F.col("source").eqNullSafe(F.col("from")))
        .withColumn("times", times).where("times > 0")
        .select("whole", "doc_id", "mark", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("number"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "doc_id", "mark", "number"))
    )
    return taken.repartition("place").sortWithinPartitions("place").select("whole.*", F.col("number").alias(copy))
