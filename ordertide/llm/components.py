"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: ``node, component``.

    ``edges`` has two integer columns ``a`` and ``b``; nodes without an edge to
    another node are not returned.  Alternates between tying every node's larger
    neighbours, and then its smaller ones, to the smallest neighbour, which
    flattens long chains in a number of rounds that grows with the logarithm of
    the graph.  Minima are aggregated before the shuffle and the join back can be
    split, so a node with very many neighbours is no single task.
    """
    checkpoint_root(edges.sparkSession)
    # Each edge points from the larger node to the smaller one.
    links = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # A node's own smallest neighbour already stands in ``links``, so none is lost.
        large = large.union(links.join(smallest, "a").where("m < a").select("a", F.col("m").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        links = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct().checkpoint())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
