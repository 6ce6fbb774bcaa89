"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brook.session import ensure_checkpoint_dir


def _neighbour_min(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(node, component)`` for every node of ``links(u, v)``, where component
    is the smallest node reachable.  Nodes without links do not appear.

    Each round ties every node's larger neighbours, then its smaller ones, to
    the smallest node it knows, which ends in one star per component after a
    number of rounds that grows with the logarithm of the longest path.  Minima
    are pre-aggregated and joined back, so a node with a very large number of
    neighbours is split like any skewed join key.  Rounds are checkpointed, so
    lost executors cost one round at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    # every link once, from the larger node to the smaller
    stars = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = None
    for _ in range(max_rounds):
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_neighbour_min(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        least = _neighbour_min(large)
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = small.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            roots = stars.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
        state = now
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
