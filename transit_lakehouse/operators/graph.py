"""Graph jobs over pathway edges as iterative DataFrame joins.

Both algorithms run one join and one aggregate per round, checkpoint the state
each round (a flat plan that survives lost executors), and stop when a round
changes nothing, which takes as many rounds as the graph's diameter in edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from transit_lakehouse.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected components: each node with the least node id of its component and the component size.

    ``edges`` holds ``src`` and ``dst`` node ids (text); a row with a NULL end
    adds the other end as a node only.
    """
    checkpoint_root(edges.sparkSession)
    nodes = (edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    links = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(
        F.col(src).alias("a"), F.col(dst).alias("b"))
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint(eager=True)
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    while True:
        offered = both.join(labels, both["a"] == labels["node"]).select(F.col("b").alias("node"), "label")
        new = (labels.union(offered).groupBy("node").agg(F.min("label").alias("label"))).checkpoint(eager=True)
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("stop_id"), F.col("label").alias("complex_id"),
                                              F.col("size").alias("complex_size"))


def shortest_paths(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight") -> DataFrame:
    """Least total weight between every ordered pair of distinct nodes joined by a directed path.

    Frontier relaxation (Bellman-Ford from all sources at once): each round
    extends only the pairs that improved in the last round by one edge. The
    output size is the number of reachable pairs, which the question itself asks for.
    Raises an error if a cycle of negative total weight leaves no least weight.
    """
    checkpoint_root(edges.sparkSession)
    e = (edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & F.col(weight).isNotNull())
         .where(F.col(src) != F.col(dst))
         .groupBy(F.col(src).alias("a"), F.col(dst).alias("b")).agg(F.min(weight).alias("w"))).checkpoint(eager=True)
    best = e.select(F.col("a").alias("from"), F.col("b").alias("to"), F.col("w").alias("d")).checkpoint(eager=True)
    frontier, rounds = best, 0
    nodes = e.select("a").union(e.select("b")).distinct().count()
    while True:
        ext = frontier.join(e, frontier["to"] == e["a"]).where(F.col("from") != F.col("b")).select(
            "from", F.col("b").alias("to"), (F.col("d") + F.col("w")).alias("d"))
        cand = ext.groupBy("from", "to").agg(F.min("d").alias("d"))
        improved = cand.join(best.withColumnRenamed("d", "old"), ["from", "to"], "left").where(
            F.col("old").isNull() | (F.col("d") < F.col("old"))).select("from", "to", "d").checkpoint(eager=True)
        if improved.isEmpty():
            break
        rounds += 1
        if rounds > nodes:  # a shortest path never visits a node twice
            raise ValueError("the edges hold a cycle of negative total weight")
        best = (best.join(improved.select("from", "to"), ["from", "to"], "left_anti").union(improved)
                ).checkpoint(eager=True)
        frontier = improved
    return best.select(F.col("from").alias("from_stop_id"), F.col("to").alias("to_stop_id"),
                       F.col("d").cast("bigint").alias("walk_s"))
