"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) between numbers: each linked node with its component's
    smallest node, as (node, root).

    Alternates large-star and small-star steps: every node's neighbours are
    re-linked to the smallest of them, until all links point to roots. The
    number of rounds grows with the logarithm of the graph's size."""
    def star(pairs: DataFrame) -> DataFrame:
        """(u, v) pairs: each v linked to the smallest of u and its v's."""
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return pairs.join(least, "u")

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = star(large)
        small = (small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", "m"))
                 .where("u <> v").distinct())
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
