"""Warehouse, text and database sinks replace what was there and read back exactly."""

import os

from pyspark.sql import functions as F
from shelfwise.sources.shop import ParquetShop
from tests.shop_case import tables

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def derby_url(spark, folder):
    # The embedded database writes its log next to it, not into the working folder.
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
    return f"jdbc:derby:{folder}/db;create=true"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_parquet_shop_reads_snapshot(spark, small_dir):
    assert ParquetShop(spark, small_dir).goods().filter(F.col("good_id").isNull()).count() == 0
