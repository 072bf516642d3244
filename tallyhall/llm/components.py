"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.storage import stored


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node that links lead to.

    Each round links every node's neighbours to the smallest of them, first the larger ones and
    then the smaller ones, until all links point straight at roots. The number of rounds grows with
    the logarithm of the longest chain, and no round has more links than the first.
    """
    ordered = links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    links = stored(ordered.distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(lowest, "a").select(
                F.explode(F.array(
                    F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))
                )).alias("l")
            ).select("l.a", "l.b").where("a != b").distinct()
        )
        after = stored(small, "links")
        # A star has one link for each node but its root, and no root is linked on.
        chained = after.join(after.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        links = after
        if chained.isEmpty() and after.groupBy("a").count().where("count > 1").isEmpty():
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
