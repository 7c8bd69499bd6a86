"""Inputs and outputs: shop tables, click-log files, warehouse and database sinks."""
from shelfwise.sources.shop import JdbcShop, ParquetShop, Shop

__all__ = [
    "JdbcShop",
    "ParquetShop",
    "Shop",
]
