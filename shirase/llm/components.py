"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shirase.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (the smallest node reachable) for every linked node.

    links: columns a and b. Loops, repeats and links with a null end add nothing. Alternates
    two steps: each node ties its larger neighbours to its smallest one, then its smaller
    neighbours. Every step is a minimum by node and a join, so that no neighbourhood is ever
    held in one place; the number of rounds grows with the logarithm of the longest path.
    """
    tree = links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    tree = checkpointed(tree.distinct())
    state = None
    while True:
        ends = tree.union(tree.select("parent", "node")).toDF("node", "other")
        least = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        tied = (
            ends.join(least, "node")
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("parent"))
            .distinct()
        )
        least = tied.groupBy("node").agg(F.min("parent").alias("least"))
        tied = tied.join(least, "node").select(
            F.explode(F.array(F.struct("node", "least"), F.struct(F.col("parent").alias("node"), "least"))).alias("x")
        )
        tree = checkpointed(tied.select("x.node", F.col("x.least").alias("parent")).where("node <> parent").distinct())
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = tree.select("parent").distinct()
    return tree.union(roots.select("parent", "parent")).toDF("node", "component")
