"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)``: for every linked node the smallest node it is connected to, except for that smallest node itself.

    Each round hangs a node's neighbours under the smallest of them, first the greater neighbours, then
    the smaller ones.  Chains shorten by half or more a round, and a node with very many links is
    reduced by partial minima before the shuffle.  Links with a null end and from a node to itself do not count.
    """
    ensure_checkpoint_dir(links.sparkSession)
    high, low = F.greatest(a, b).alias("node"), F.least(a, b).alias("root")
    tree = links.where(F.col(a) != F.col(b)).select(high, low).distinct().checkpoint()
    while True:
        around = tree.unionByName(tree.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = around.groupBy("node").agg(F.min("root").alias("_near")).select("node", F.least("node", "_near").alias("_least"))
        hung = around.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("_least").alias("root")).distinct()
        least = hung.groupBy("node").agg(F.min("root").alias("_least"))
        others = hung.join(least, "node").where("root != _least").select(F.col("root").alias("node"), F.col("_least").alias("root"))
        after = others.unionByName(least.withColumnRenamed("_least", "root")).distinct().checkpoint()
        if after.exceptAll(tree).isEmpty() and tree.exceptAll(after).isEmpty():
            return after
        tree = after
