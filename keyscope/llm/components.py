"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscope.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a``, ``b``): the smallest node it is connected to.

    Every round first links all larger neighbours of a node to its smallest
    one, then all smaller ones, until nothing changes. Paths shorten by half or
    more in a round, so that long chains take few rounds. Only minima are
    computed per node, so a node with very many neighbours is no bottleneck.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = stored(edges, "components")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = larger.where("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        smaller = edges.join(least, "a")
        edges = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        edges = stored(edges.union(least.select("a", F.col("least").alias("b"))).distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
