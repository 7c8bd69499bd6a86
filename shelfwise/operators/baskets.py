"""Goods that are bought together.

Each order counts a pair once, so lines are first reduced to distinct (order, good); an order joins
only itself, and pairs are summed before the shuffle by good.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.catalogue import on_sale_filter
from shelfwise.session import stored

BESIDE_LIST_SIZE = 30


def also_bought(order_items: DataFrame, goods: DataFrame, n: int = BESIDE_LIST_SIZE) -> DataFrame:
    """``(good_id, other_id, orders, rank)``: for each good, the n catalogue goods most often in the same order.

    Quantities do not matter.  Ties go to the smaller ``other_id``; a good never bought with a
    catalogue good has no rows.
    """
    baskets = order_items.where(F.col("good_id").isNotNull()).select("ord_id", "good_id").distinct()
    sellable = baskets.join(on_sale_filter(goods).select("good_id"), "good_id", "left_semi")
    pairs = baskets.join(sellable.withColumnRenamed("good_id", "other_id"), "ord_id").where("good_id != other_id")
    counts = pairs.groupBy("good_id", "other_id").agg(F.count(F.lit(1)).alias("orders"))
    rank = F.row_number().over(Window.partitionBy("good_id").orderBy(F.col("orders").desc(), "other_id"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= n)


def frequent_baskets(order_items: DataFrame, one_in: int = 1000, smallest: int = 3) -> DataFrame:
    """``(goods, orders)``: every set of ``smallest`` or more goods that at least one in ``one_in`` orders, and at least two, contain.

    ``goods`` ascend; quantities and repeated lines do not matter, and an order without any known good does not count.
    Sets have no greatest size, so two orders with the same very long list of goods in a small shop give very many sets.
    """
    lines = order_items.where(F.col("good_id").isNotNull())
    baskets = stored(lines.groupBy("ord_id").agg(F.collect_set("good_id").alias("goods")), "baskets")
    total = baskets.count()
    least = max(2, -(-total // one_in))
    if total < least:
        baskets = baskets.limit(0)
    # The share lies half an order below the least number, so that rounding cannot move it.
    sets = FPGrowth(itemsCol="goods", minSupport=(least - 0.5) / max(total, least)).fit(baskets).freqItemsets
    return sets.where(F.size("items") >= smallest).select(F.array_sort("items").alias("goods"), F.col("freq").alias("orders"))
