"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.scratch import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (long columns a, b) the smallest node that it can reach.

    Returns one row (node, component) for each node that stands in a link. Alternates two
    steps until nothing changes: every node passes its smallest neighbour on to its larger
    neighbours, then to its smaller ones. The links of each step are at most as many as
    before, and a node with very many neighbours costs one partly aggregated minimum and one
    join, which Spark can split. The number of steps grows with the logarithm of the nodes.
    """
    edges = stored(links.where("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(nearest, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(nearest, "a")
        following = stored(small.select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct())
        after = following.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum("b")).first()
        edges, settled, before = following, before == after, after
        if settled or not after[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
