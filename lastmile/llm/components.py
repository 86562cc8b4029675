"""Connected components of a graph given as a table of links, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); the component is its least node.

    Alternates two steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are linked to the least node around it. The minimum is pre-aggregated, so a
    node with very many links costs no task more than its share, and the number of passes grows with
    the logarithm of the longest chain. Nulls and links of a node to itself are ignored.
    """
    pairs = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        around = pairs.union(pairs.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
        least = around.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        outward = around.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        outward = staged(outward.where("node <> other").distinct(), "links")
        least = outward.groupBy("node").agg(F.min("other").alias("least"))
        inward = outward.join(least, "node").where("other <> least").select(F.col("other").alias("high"), F.col("least").alias("low"))
        pairs = staged(inward.union(least.select("node", "least")).distinct(), "links")
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots.distinct())
