"""Table-level reference graph: chain depth, clusters and reachability.

Edges come from the lookup table: table T points to table P when a non-PK
column of T links to a PK of P, P not being T. The graph has one node per
profiled table, so it is metadata-sized, but the algorithms are still rounds
of joins and grouped aggregates that Spark distributes. Each round's result is
checkpointed to the shared folder, which keeps the plan short and lets a
restarted task read the previous round instead of recomputing all of them.
Rounds go on until nothing changes. Depth and reachability take as many as the
longest chain has tables; clusters take fewer, as their paths shorten each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscope.operators.link import table_edges, table_node
from keyscope.schemas import T3
from keyscope.session import cut_lineage


def _tables(profile: DataFrame) -> DataFrame:
    return profile.select(*T3).distinct().withColumn("node", table_node(*T3))


def reference_chain_depth(profile: DataFrame, lookup: DataFrame) -> DataFrame:
    """Depth of each table: 0 when it points nowhere, else 1 + the deepest
    table it points to; NULL when a cycle can be reached from it."""
    nodes = _tables(profile)
    edges = cut_lineage(table_edges(lookup))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    level = cut_lineage(
        nodes.join(out_deg, nodes.node == out_deg.src, "left")
        .select("node", F.when(F.col("deg").isNull(), F.lit(0)).cast("bigint").alias("level"))
    )
    while True:
        known = level.filter(F.col("level").isNotNull())
        # for each source: how many of its targets have a level, and the deepest
        reach = edges.join(known.select(F.col("node").alias("dst"), "level"), "dst", "left").groupBy("src").agg(
            F.count(F.lit(1)).alias("deg"),
            F.count("level").alias("done"),
            F.max("level").alias("deepest"),
        )
        ready = reach.filter(F.col("deg") == F.col("done")).select(
            F.col("src").alias("node"), (F.col("deepest") + 1).alias("new_level")
        )
        nxt = cut_lineage(
            level.join(ready, "node", "left").select(
                "node", F.coalesce("level", "new_level").cast("bigint").alias("level")
            )
        )
        grew = nxt.filter(F.col("level").isNotNull()).count() - known.count()
        level = nxt
        if grew == 0:
            break
    return nodes.join(level, "node", "inner").select(*T3, "level")


def table_reference_components(profile: DataFrame, lookup: DataFrame) -> DataFrame:
    """Connected clusters of tables, ignoring edge direction; each is named by
    its smallest table name.

    A table takes the smallest label among its neighbours, then the label of
    the table that this label names, which doubles the reach of each round.
    """
    nodes = _tables(profile)
    e = table_edges(lookup)
    undirected = cut_lineage(
        e.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
            e.select(F.col("dst").alias("a"), F.col("src").alias("b"))
        ).distinct()
    )
    label = cut_lineage(nodes.select("node", F.col("node").alias("label")))
    while True:
        pushed = undirected.join(label.select(F.col("node").alias("b"), F.col("label").alias("nl")), "b").groupBy(
            F.col("a").alias("node")
        ).agg(F.min("nl").alias("nl"))
        near = cut_lineage(label.join(pushed, "node", "left").select("node", F.least("label", "nl").alias("label")))
        named = near.select(F.col("node").alias("label"), F.col("label").alias("further"))
        nxt = cut_lineage(near.join(named, "label").select("node", F.least("label", "further").alias("label")))
        changed = nxt.join(label.withColumnRenamed("label", "old"), "node").filter(
            F.col("label") != F.col("old")
        ).count()
        label = nxt
        if changed == 0:
            break
    members = nodes.join(label, "node")
    clusters = members.groupBy("label").agg(
        F.min(F.concat_ws(".", *T3)).alias("component"), F.count(F.lit(1)).cast("bigint").alias("size")
    )
    return members.join(clusters, "label").select(*T3, "component", "size")


def transitive_reference_closure(lookup: DataFrame) -> DataFrame:
    """Every (from_table, to_table) pair joined by a chain of references, with
    the fewest hops. Breadth-first: each round extends only the new pairs."""
    edges = cut_lineage(table_edges(lookup))
    known = cut_lineage(
        edges.select(
            F.col("src").alias("from_table"), F.col("dst").alias("to_table"), F.lit(1).cast("bigint").alias("hops")
        )
    )
    frontier = known
    while True:
        step = frontier.join(edges, frontier.to_table == edges.src).select(
            "from_table", F.col("dst").alias("to_table"), (F.col("hops") + 1).alias("hops")
        ).filter(F.col("from_table") != F.col("to_table"))
        step = step.groupBy("from_table", "to_table").agg(F.min("hops").alias("hops"))
        fresh = cut_lineage(step.join(known, ["from_table", "to_table"], "left_anti"))
        if fresh.isEmpty():
            break
        known = known.unionByName(fresh)
        frontier = fresh
    dotted = {c: F.translate(c, "\0", ".") for c in ("from_table", "to_table")}
    return known.withColumns(dotted)
