"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    Every node's neighbours are tied to the smallest of them, in turn the larger ones and the
    smaller ones, until each component is a star. That takes few rounds even for long
    chains. Minima are taken before the shuffle, so a node with many neighbours is no burden.
    """
    pairs = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                        .distinct())
    seen = None
    while True:
        both = pairs.union(pairs.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = (both.where("near > node").join(least, "node").where("near <> least")
                  .select(F.col("near").alias("high"), F.col("least").alias("low")).distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = (larger.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                   .union(least).distinct())
        pairs = materialize(smaller)
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return pairs.toDF("node", "component").union(roots)
