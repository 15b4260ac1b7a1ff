"""Connected components of a graph of names, by hooking and pointer jumping.

Every node points to a node of its component, at first to itself.  In each
round an edge offers its one end, and the node that end points to, what the
other end's pointer points to; all keep the smallest offer.  Pointers thus
jump over pointers, and the number of rounds grows with the logarithm of the
longest chain.  When a round changes nothing, each pointer is the smallest name
of its component.  Labels are checkpointed to the shared checkpoint folder, so
lineage stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.session import checkpoint_root


def connected_components(edges: DataFrame, scope: list[str]) -> DataFrame:
    """Components of the undirected graph ``edges(scope..., a, b)``; nodes are all ``a`` and ``b`` values.

    Returns ``(scope..., name, component, size)`` with ``component`` the smallest
    name of the component (binary order) and ``size`` its number of names.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select(*scope, "a", "b").unionByName(edges.select(*scope, F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct().checkpoint()
    labels = both.groupBy(*scope, F.col("a").alias("name")).agg(F.least("a", F.min("b")).alias("label")).checkpoint()
    settled = False
    while not settled:
        jumped = labels.join(
            labels.select(*scope, F.col("name").alias("label"), F.col("label").alias("next")), [*scope, "label"])
        offers = (both.join(jumped.select(*scope, F.col("name").alias("a"), "next"), [*scope, "a"])
                  .groupBy(*scope, F.col("b").alias("name")).agg(F.min("next").alias("next"))
                  .join(labels, [*scope, "name"])
                  .select(*scope, F.explode(F.array("name", "label")).alias("name"), F.col("next").alias("label")))
        updated = (jumped.select(*scope, "name", F.col("next").alias("label"), F.col("label").alias("old"))
                   .unionByName(offers.withColumn("old", F.lit(None)))
                   .groupBy(*scope, "name").agg(F.min("label").alias("label"), F.max("old").alias("old")).checkpoint())
        settled = updated.where(F.col("label") != F.col("old")).isEmpty()
        labels = updated.drop("old")
    sizes = labels.groupBy(*scope, "label").agg(F.count(F.lit(1)).alias("size"))
    out = labels.join(sizes, [*scope, "label"])
    return out.select(*scope, "name", F.col("label").alias("component"), "size")
