"""Connected components of a graph given as a table of links.

Every node points to a node with a smaller or equal label.  Each round, a node
and the node it points to both take the smallest grandparent among the node's
neighbours, and pointers are followed twice.  Trees halve in height while they
merge, so the number of rounds grows with the logarithm of the longest chain,
and rounds go on until nothing changes.  The pointers of each round are
checkpointed to the shared folder, so the plan stays short and a lost executor
costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``: the smallest node it reaches.

    Nodes may be of any type that has an order.  Links with a NULL end are left out.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    links = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    pointers = links.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("parent")).checkpoint()
    while True:
        grand = pointers.join(pointers.select(F.col("node").alias("parent"), F.col("parent").alias("grand")), "parent")
        nearby = links.join(grand.select(F.col("node").alias("b"), "grand"), "b").groupBy("a").agg(F.min("grand").alias("nearby"))
        known = grand.join(nearby, grand.node == nearby.a).select("node", "parent", F.least("grand", "nearby").alias("nearest"))
        hooked = known.groupBy(F.col("parent").alias("hook")).agg(F.min("nearest").alias("hooked"))
        moved = known.join(hooked, known.node == hooked.hook, "left").select(
            "node", F.least("nearest", F.coalesce("hooked", "nearest")).alias("parent"), (F.col("parent") > F.least("nearest", F.coalesce("hooked", "nearest"))).alias("moved")
        ).checkpoint()
        pointers = moved.select("node", "parent")
        if moved.where("moved").isEmpty():
            return pointers.select("node", F.col("parent").alias("component"))
