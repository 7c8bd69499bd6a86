"""What customers' clicks say: visits, the click behind each purchase, and the way from browsing to ordering.

The log holds one crawler account with a large share of all lines; each operator reduces clicks per task before
customers meet, and none holds all clicks of a customer in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.clicklog import click_time, decimal_key, parse_lines, well_formed
from shelfwise.operators.asof import latest_before
from shelfwise.session import stored

PAUSE_MINUTES = 30


def typed_clicks(lines: DataFrame) -> DataFrame:
    """``(log_file, line, click_time, cust_id, good_id, act, browse)`` of the lines that are clicks.

    A click has five fields, a readable time, and decimal keys.  Repeated lines stay.
    """
    parsed = well_formed(parse_lines(lines, keep=("log_file", "line")))
    typed = parsed.select(
        "log_file", "line", click_time("act_time").alias("click_time"),
        decimal_key("cust_id").alias("cust_id"), decimal_key("good_id").alias("good_id"), "act", "browse",
    )
    return typed.dropna(subset=["click_time", "cust_id", "good_id"])


def distinct_clicks(lines: DataFrame) -> DataFrame:
    """:func:`typed_clicks` with a line that was shipped twice in one log file counted once."""
    return typed_clicks(lines).dropDuplicates(["log_file", "line"]).drop("log_file", "line")


def click_sessions(clicks: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``(cust_id, visit_start, visit_end, clicks, goods)``: visits that end with a longer pause than ``pause_minutes``.

    All clicks within a slot as long as the pause belong to one visit, so slots are added up first, and a
    customer's visits are put together from at most 48 slots a day, however many clicks there are.
    """
    pause = F.make_dt_interval(mins=F.lit(pause_minutes))
    since = F.col("click_time") - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    slot = F.floor(since.cast("interval minute").cast("bigint") / pause_minutes)
    parts = clicks.groupBy("cust_id", slot.alias("slot"), "good_id").agg(
        F.min("click_time").alias("first"), F.max("click_time").alias("last"), F.count("*").alias("clicks")
    )
    parts = stored(parts, "click_slots")
    slots = parts.groupBy("cust_id", "slot").agg(F.min("first").alias("start"), F.max("last").alias("end"))
    in_order = Window.partitionBy("cust_id").orderBy("slot")
    begins = F.coalesce(F.col("start") - F.lag("end").over(in_order) > pause, F.lit(True))
    slots = slots.withColumn("visit_start", F.when(begins, F.col("start")))
    slots = slots.withColumn("visit_start", F.last("visit_start", ignorenulls=True).over(in_order))
    return parts.join(slots.select("cust_id", "slot", "visit_start"), ["cust_id", "slot"]).groupBy("cust_id", "visit_start").agg(
        F.max("last").alias("visit_end"), F.sum("clicks").alias("clicks"), F.count_distinct("good_id").alias("goods")
    )


def _ordered_goods(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Distinct goods of each order with a known buyer: ``(ord_id, good_id, cust_id, ord_time)``."""
    lines = order_items.where(F.col("good_id").isNotNull()).select("ord_id", "good_id").distinct()
    return lines.join(orders.where(F.col("cust_id").isNotNull()).select("ord_id", "cust_id", "ord_time"), "ord_id")


def purchase_attribution(clicks: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """``(ord_id, good_id, cust_id, ord_time, click_time, act, browse)``: the buyer's last click on each good ordered.

    Only clicks at or before the order count, however old.  Of several at the same time the smallest act, then the smallest
    page counts.  Without a click the last three are null.
    """
    bought = _ordered_goods(orders, order_items)
    pair = ["cust_id", "good_id"]
    useful = clicks.join(bought.select(*pair).distinct(), pair, "left_semi")
    events = useful.groupBy(*pair, F.col("click_time").alias("at")).agg(F.min(F.struct("act", "browse")).alias("said"))
    events = events.select(*pair, "at", F.struct(F.col("at").alias("click_time"), "said.act", "said.browse").alias("click"))
    found = latest_before(bought.withColumn("at", F.col("ord_time")), events, pair, "at", "click")
    return found.select("ord_id", "good_id", "cust_id", "ord_time", "click.*")


def _seconds(start: str, end: str) -> Column:
    return F.expr(f"CAST(CAST({end} - {start} AS INTERVAL SECOND) AS DECIMAL(18,6))").cast("double")


def purchase_funnel(clicks: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """``(good_id, browsed, carted, ordered, cart_seconds, order_seconds)``: how far and how fast customers get per good.

    A customer browses a good (first BROWSE), puts it into the cart (first BUYCAR since) and orders it (first order since).
    The last two columns are median seconds from browsing to each step; null if nobody got there.
    """
    pair = ["cust_id", "good_id"]
    steps = clicks.where(F.col("act").isin("BROWSE", "BUYCAR"))
    browsed = steps.where("act = 'BROWSE'").groupBy(*pair).agg(F.min("click_time").alias("browse"))
    into_cart = steps.where("act = 'BUYCAR'").select(*pair, "click_time").distinct()
    carted = into_cart.join(browsed, pair).where("click_time >= browse").groupBy(*pair).agg(F.min("click_time").alias("cart"))
    bought = _ordered_goods(orders, order_items).select(*pair, "ord_time")
    ordered = bought.join(carted, pair).where("ord_time >= cart").groupBy(*pair).agg(F.min("ord_time").alias("order"))
    path = browsed.join(carted, pair, "left").join(ordered, pair, "left")
    return path.groupBy("good_id").agg(
        F.count("browse").alias("browsed"), F.count("cart").alias("carted"), F.count("order").alias("ordered"),
        F.median(_seconds("browse", "cart")).alias("cart_seconds"), F.median(_seconds("browse", "`order`")).alias("order_seconds"),
    )
