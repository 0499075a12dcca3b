"""Connected components of a graph held in a DataFrame.

The edges are rewritten in rounds until every node points straight at the smallest
node of its component: first each node links its larger neighbours to its smallest
one, then its smaller neighbours. Only minima per node are aggregated, so a hub with very many edges
costs no more than its rows. Each round is checkpointed, which keeps the plan short
and survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) that is not its component's smallest node.

    Loops, repeated edges, either direction and nulls (ignored) are allowed; no edges give no rows.
    """
    checkpoint_dir(edges.sparkSession)
    stars = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        after = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component") % 2**31)).first()
        if after == before or not after[0]:
            return stars
        before = after
        both = stars.union(stars.select("component", "node"))
        lowest = both.groupBy("node").agg(F.min("component").alias("low"))
        large = (
            both.join(lowest, "node")
            .where("component > node")
            .select(F.col("component").alias("node"), F.least("low", "node").alias("component"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("component").alias("low"))
        small = large.join(lowest, "node")
        stars = (
            small.where("component <> low")
            .select(F.col("component").alias("node"), F.col("low").alias("component"))
            .union(small.select("node", F.col("low").alias("component")))
            .distinct()
            .checkpoint()
        )
