"""shelfwise: product-recall jobs for an online shop, written as Spark DataFrame plans.

The library turns a shop's customer, catalogue, order and click-log tables into
candidate product lists ("recall") for every customer:

* ``operators`` -- DataFrame-in, DataFrame-out building blocks (filters,
  aggregates, rankings, dense numbering, features, K-Means and ALS steps).
* ``functions`` -- column expressions (tiers, ages, click-log parsing).
* ``sources`` -- reading the shop tables (Parquet snapshots or JDBC), the
  click-log text files, and the warehouse sinks.
* ``plans`` -- the end-to-end jobs, each taking a session and a location.
* ``streaming`` -- click-log ingestion and running scores as files arrive.
"""

__version__ = "0.1.0"
