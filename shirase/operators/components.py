"""Connected groups in a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirase.sources.sinks import kept


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (the smallest node reachable) for every linked node.

    links: columns a and b, of any type that has an order. Links of a node to itself and repeats
    add nothing. Each round, every node passes the smallest node that it knows to its neighbours
    and ties them to it, so that chains halve; all steps are minima by node and joins on them.
    """
    tree = kept(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct())
    before = None
    while True:
        ends = tree.union(tree.select("parent", "node")).toDF("node", "other")
        least = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("parent"))
        # Larger neighbours go to a node's smallest one, and then smaller ones do.
        tied = ends.where("other > node").join(least, "node").select(F.col("other").alias("node"), "parent").distinct()
        least = tied.groupBy("node").agg(F.min("parent").alias("least"))
        pairs = F.array(F.struct("node", F.col("least").alias("parent")), F.struct(F.col("parent").alias("node"), F.col("least").alias("parent")))
        tied = tied.join(least, "node").select(F.explode(pairs).alias("x")).select("x.*").where("node <> parent")
        tree = kept(tied.distinct())
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return tree.union(tree.select("parent", "parent").distinct()).toDF("node", "component")
