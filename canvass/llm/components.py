"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """`node, root` for each node of the edges `a, b`; the root is the smallest node of its component.

    In each round every node takes the smallest label among its neighbours,
    then the label of that label, until no label changes. Each round is stored
    in the shared folder, and nothing is gathered on the driver but a count.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")))
    while True:
        near = (
            both.join(labels, F.col("b") == F.col("node"))
            .groupBy("a").agg(F.min("root").alias("near"))
        )
        hooked = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.least("root", "near").alias("root"), F.col("root").alias("old")
        )
        above = labels.select(F.col("node").alias("up"), F.col("root").alias("top"))
        nearer = stored(
            hooked.join(above, F.col("root") == F.col("up"))
            .select("node", F.least("root", "top").alias("root"), "old")
        )
        if nearer.where("root <> old").isEmpty():
            return nearer.select("node", "root")
        labels = nearer.select("node", "root")
