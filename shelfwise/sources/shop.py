"""The shop's raw tables, read from a Parquet snapshot or from the shop database.

Jobs ask a :class:`Shop` for tables by name and select only the columns they
use; with Parquet the projection and filters reach the scan, with JDBC they
are pushed into the database query.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import stored
from shelfwise.sources.clicklog import dated_before, read_log_lines
from shelfwise.sources.jdbc import jdbc_scan

# The shop's tables: customer profiles, catalogue, order headers, order lines
# and the raw click-log lines.
SHOP_TABLES = ("customs", "goods", "shop_orders", "order_items", "action_log")


class Shop:
    """Source of the shop's raw tables."""

    spark: SparkSession

    def table(self, name: str) -> DataFrame:
        raise NotImplementedError

    def customs(self) -> DataFrame:
        return self.table("customs")

    def goods(self) -> DataFrame:
        return self.table("goods")

    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    def order_items(self) -> DataFrame:
        return self.table("order_items")

    def action_log(self) -> DataFrame:
        """Click-log lines as ``(log_file, line)``."""
        return self.table("action_log")

    def landed(self, folder: str) -> Shop:
        """The shop as it is now, copied to ``folder``, so that all jobs of a run see the same rows."""
        for name in SHOP_TABLES:
            rows = self.action_log() if name == "action_log" else self.table(name)
            rows.write.parquet(f"{folder}/{name}.parquet")
        return ParquetShop(self.spark, folder)


class TableShop(Shop):
    """A shop whose tables are given as DataFrames."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]):
        self.spark = spark
        self.tables = dict(tables)

    def table(self, name: str) -> DataFrame:
        return self.tables[name]


def shop_before(shop: Shop, day: dt.date) -> TableShop:
    """What was known before ``day``: earlier orders, their lines, and log files with an earlier date in their name.

    Customers and goods have no history and stay as they are.  Undated log files are left out.
    """
    orders = shop.orders()
    orders = orders.where(F.col("ord_time") < F.lit(day).cast(orders.schema["ord_time"].dataType))
    lines = shop.order_items().join(orders.select("ord_id"), "ord_id", "left_semi")
    log = shop.action_log().where(dated_before(day))
    tables = {"customs": shop.customs(), "goods": shop.goods(), "shop_orders": orders, "action_log": log}
    return TableShop(shop.spark, tables | {"order_items": stored(lines, "earlier_lines")})


class ParquetShop(Shop):
    """A snapshot of the shop tables as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def landed(self, folder: str) -> Shop:
        """A snapshot does not change, so it is not copied."""
        return self


class JdbcShop(Shop):
    """The live shop database, with the click log read from its text files.

    ``tables`` maps our table names to database table names; ``split_columns``
    names, per table, the numeric column whose ranges split the read into
    ``num_partitions`` parallel queries.  ``log_path`` (a folder or glob of the
    web hosts' ``*.log`` files) supplies the click log; without it the log is
    read from a database table named ``action_log`` with ``(log_file, line)``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str],
        tables: Mapping[str, str] | None = None,
        split_columns: Mapping[str, str] | None = None,
        num_partitions: int = 8,
        log_path: str | None = None,
    ):
        self.spark = spark
        self.log_path = log_path
        self.url = url
        self.properties = dict(properties)
        self.tables = dict(tables or {})
        self.split_columns = dict(
            split_columns
            or {"customs": "cust_id", "goods": "good_id", "shop_orders": "ord_id", "order_items": "ord_id"}
        )
        self.num_partitions = num_partitions

    def action_log(self) -> DataFrame:
        if self.log_path:
            return read_log_lines(self.spark, self.log_path)
        return self.table("action_log")

    def table(self, name: str) -> DataFrame:
        return jdbc_scan(
            self.spark,
            self.url,
            self.tables.get(name, name),
            self.properties,
            split_column=self.split_columns.get(name),
            num_partitions=self.num_partitions,
        )
