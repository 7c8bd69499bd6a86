"""How many different customers a good reaches, from one small summary per good and day.

A summary is a HyperLogLog sketch of the customers who clicked.  Sketches of several days merge into that of their span, and a
customer who is added again changes nothing: a log file may be added twice, and late lines simply add to
their day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUMMARIES = "good_id bigint, customers binary, day date"
# 2**14 registers: a standard error of about 0.8%, in at most 16 KB.
SKETCH_SIZE = 14


def add_clicks(clicks: DataFrame, store: str) -> None:
    """Append the summaries of ``clicks`` (``click_time, cust_id, good_id``) to the folder ``store``; earlier ones are not read."""
    summaries = clicks.groupBy("good_id", F.to_date("click_time").alias("day")).agg(F.hll_sketch_agg("cust_id", SKETCH_SIZE).alias("customers"))
    summaries.repartitionByRange("day", "good_id").write.mode("append").partitionBy("day").parquet(store)


def good_reach(spark: SparkSession, store: str, until: dt.date, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """``(days, good_id, customers)``: about how many customers clicked each good in the last ``days`` days up to ``until``.

    There is a row for each of ``spans`` and each good clicked in it.  Only the summaries of these days are read.
    """
    first = until - dt.timedelta(days=max(spans) - 1)
    recent = spark.read.schema(SUMMARIES).parquet(store).where(F.col("day").between(first, until))
    age = F.date_diff(F.lit(until), "day")
    within = F.filter(F.array(*map(F.lit, spans)), lambda days: days > age)
    merged = recent.select(F.explode(within).alias("days"), "good_id", "customers").groupBy("days", "good_id").agg(F.hll_union_agg("customers").alias("customers"))
    return merged.select("days", "good_id", F.hll_sketch_estimate("customers").cast("double").alias("customers"))
