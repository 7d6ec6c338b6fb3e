"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the edges (a, b); a component is named by its smallest node.

    Each round hangs all larger neighbours of a node, and then its smaller
    ones, on the smallest neighbour, until only stars are left. That takes a
    number of rounds of the order of the logarithm of the longest path. Work
    per row is constant: minima are combined before the shuffle, so one node
    with very many neighbours makes no large group. Loops and edges with a
    null end are ignored; no edges give an empty table.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = (edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
             .filter("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct().checkpoint())
    state = None
    while True:
        seen = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return pairs.select("node", F.col("low").alias("component")).union(
                pairs.select("low", "low")).distinct()
        state = seen
        both = pairs.union(pairs.select("low", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
        upper = (both.join(least, "node").filter("low > node AND low <> least")
                 .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())
        least = upper.groupBy("node").agg(F.min("low").alias("least"))
        lower = upper.join(least, "node").filter("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        pairs = lower.union(least.select("node", F.col("least"))).distinct().checkpoint()
