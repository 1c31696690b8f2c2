"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.storage import materialize, release


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b): nodes are connected exactly if their roots are equal.

    Each round links every node to the least node around it, first from the
    larger end and then from the smaller one, until all links lead straight to
    the root.  Nodes with very many links are only ever aggregated and joined.
    The number of rounds grows with the logarithm of the longest path.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    pairs = materialize(pairs, "links")
    while True:
        # Every node's larger neighbours move to the least node it knows.
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = materialize(large.where("a != b").distinct(), "links")
        # Every node's smaller neighbours, and the node itself, move to the least of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        small = materialize(moved.union(lowest).distinct(), "links")
        settled = small.join(small.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()
        settled = settled and small.groupBy("a").count().where("count > 1").isEmpty()
        release(pairs)
        release(large)
        pairs = small
        if settled:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
