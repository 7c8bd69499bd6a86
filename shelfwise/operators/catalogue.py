"""Catalogue and customer filters.

Both filters compare an integer flag, so they push down into the Parquet scan
or the JDBC query.  A null flag never passes.  A database may hand a one-bit
flag over as a boolean; such a flag is compared as 0/1 (comparing a boolean
with a number is an error under ANSI rules).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType


def _flag(df: DataFrame, name: str):
    """The flag column as a number; booleans become 0/1, numbers stay as they are."""
    col = F.col(name)
    return col.cast("int") if isinstance(df.schema[name].dataType, BooleanType) else col


def on_sale_filter(goods: DataFrame) -> DataFrame:
    """Goods whose ``is_sale`` is exactly 1 (0, 2 and null are out); columns unchanged."""
    return goods.filter(_flag(goods, "is_sale") == 1)


def active_customer_filter(customs: DataFrame) -> DataFrame:
    """Customer rows whose ``active`` is set and not 0 (2 counts as active); copies kept."""
    flag = _flag(customs, "active")
    return customs.filter(flag.isNotNull() & (flag != 0))


def distinct_customers(customs: DataFrame) -> DataFrame:
    """One row per ``cust_id``.

    Repeated customer rows are copies of one another (the same account synced
    twice), so keeping any one of them is exact.
    """
    return customs.dropDuplicates(["cust_id"])


def active_customers(customs: DataFrame) -> DataFrame:
    """One row per active customer."""
    return distinct_customers(active_customer_filter(customs))


def catalogue_keys(goods: DataFrame) -> DataFrame:
    """``good_id`` and ``price`` of the goods on sale."""
    return on_sale_filter(goods).select("good_id", "price")
