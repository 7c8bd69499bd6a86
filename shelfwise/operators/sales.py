"""Sales by category, good and month, with all subtotals in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Levels of the report, and the columns that each is grouped by.
LEVELS = {
    "total": (),
    "month": ("month",),
    "category": ("cat_id",),
    "category_month": ("cat_id", "month"),
    "good": ("cat_id", "good_id"),
    "good_month": ("cat_id", "good_id", "month"),
}
_KEYS = ("cat_id", "good_id", "month")


def sales_rollup(orders: DataFrame, order_items: DataFrame, goods: DataFrame) -> DataFrame:
    """``(level, cat_id, good_id, month, orders, units, amount)`` at each of ``LEVELS``.

    ``orders`` counts different orders, ``units`` sums quantities and ``amount`` quantities times today's price.  Lines of unknown
    orders and lines without a good are left out; every other line counts, whatever its order's status.  Unknown goods
    have no category.  Nulls add nothing, and a sum of nulls only is null.

    Lines are added up per order and good before they are multiplied by the levels.
    """
    lines = order_items.where(F.col("good_id").isNotNull()).groupBy("ord_id", "good_id").agg(F.sum("buy_num").alias("units"))
    lines = lines.join(orders.select("ord_id", F.trunc("ord_time", "month").alias("month")), "ord_id")
    lines = lines.join(goods.select("good_id", "cat_id", "price"), "good_id", "left")
    lines = lines.withColumn("amount", F.col("units").cast("decimal(20,0)") * F.col("price"))
    # A bit of the grouping id is set for each key that a level leaves out.
    level = F.lit(None).cast("string")
    for name, keys in LEVELS.items():
        left_out = sum(1 << len(_KEYS) - 1 - i for i, key in enumerate(_KEYS) if key not in keys)
        level = F.when(F.grouping_id() == left_out, name).otherwise(level)
    sums = lines.groupingSets([[F.col(k) for k in keys] for keys in LEVELS.values()], *_KEYS).agg(
        level.alias("level"), F.count_distinct("ord_id").alias("orders"),
        F.sum("units").alias("units"), F.sum("amount").cast("decimal(38,2)").alias("amount"),
    )
    return sums.select("level", *_KEYS, "orders", "units", "amount")
