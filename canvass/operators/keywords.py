"""Words that set the free texts of one group apart from those of others."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.scalar import percent


def words(text: str) -> Column:
    """The distinct words of a text in lower case: runs of letters, marks and digits that hold a letter, in any script."""
    runs = F.regexp_extract_all(F.col(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    return F.array_distinct(F.transform(F.filter(runs, lambda w: w.rlike(r"\p{L}")), F.lower))


def telling_words(df: DataFrame, text: str, group: str, groups: Sequence[str],
                  keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """How typical each word is of each group that uses it: word, ``group``, n, pct, z.

    Only texts of ``groups`` with at least one word count, and a word counts
    once per text.  z is the two-proportion score of the group against the
    others, null where it is undefined.  ``keep`` may store the counts, which are read twice.
    """
    used = df.where(F.col(group).isin(list(groups))).select(group, words(text).alias("words")).where(F.size("words") > 0)
    # The empty word stands for the text itself.
    each = used.select(group, F.explode(F.concat(F.array(F.lit("")), "words")).alias("word"))
    counts = keep(each.groupBy("word").agg(*[F.count_if(F.col(group) == g).alias(f"n{i}") for i, g in enumerate(groups)]))
    texts = counts.where("word = ''").first()
    sizes = [texts[f"n{i}"] if texts else 0 for i in range(len(groups))]
    rows = F.array(*[
        F.struct(F.lit(g).alias(group), F.col(f"n{i}").alias("n"), F.lit(sizes[i]).cast("long").alias("size"))
        for i, g in enumerate(groups)
    ])
    anywhere = sum((F.col(f"n{i}") for i in range(len(groups))), F.lit(0))
    found = counts.where("word <> ''").select("word", anywhere.alias("anywhere"), F.inline(rows)).where("n > 0")

    whole = lambda c: c.cast("decimal(18,0)")
    a, b = F.col("n"), F.col("anywhere") - F.col("n")
    c, d = F.col("size") - a, F.lit(sum(sizes)) - F.col("size") - b
    spread = [x.cast("double") for x in (a + b, c + d, a + c, b + d)]
    scale = F.sqrt(F.try_divide(F.lit(float(sum(sizes))), spread[0] * spread[1] * spread[2] * spread[3]))
    z = (whole(a) * whole(d) - whole(b) * whole(c)).cast("double") * scale
    return found.select("word", group, "n", percent("n", "size").alias("pct"), z.alias("z"))
