"""As-of join: for each point, the last event of the same key before it.

Points and events are sorted together and dealt into ranges, so a key with very many rows is split over
tasks.  Where a key goes on from one range into the next, its last event is handed on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir


def latest_before(
    points: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    at: str,
    value: str,
    or_equal: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """``points`` plus the column ``value`` of the last event with the same ``keys`` at or before ``at``; null without one.

    Both tables have the columns ``keys`` and ``at``.  ``value`` is never null, and there is one event per key and
    time.  With ``or_equal`` off, an event at the very same time doesn't count.  Nulls in ``keys`` or
    ``at`` match nothing.
    """
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    names = [f"_key{i}" for i in range(len(keys))]
    sorting = [*(F.col(k).alias(n) for k, n in zip(keys, names, strict=True)), F.col(at).alias("_at")]
    whole = F.struct(*(F.col(f"`{c}`") for c in points.columns)).alias("_point")
    asked = points.select(*sorting, F.lit(int(or_equal)).alias("_turn"), whole)
    known = events.dropna(subset=[*keys, at]).select(*sorting, F.lit(int(not or_equal)).alias("_turn"), F.col(value).alias("_value"))
    rows = asked.unionByName(known, allowMissingColumns=True)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled, so the ranges are fixed before they are read twice.
    rows = rows.repartitionByRange(n, *names, "_at", "_turn").withColumn("_range", F.spark_partition_id()).checkpoint()

    # Only the first key of a range can have begun before it.
    first = rows.groupBy("_range").agg(F.min(F.struct(*names)).alias("_first")).select("_first.*").distinct()
    ends = rows.join(F.broadcast(first), names, "left_semi").groupBy(*names, "_range")
    ends = ends.agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("_at"))).alias("_end"))
    earlier = Window.partitionBy(*names).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = ends.select(*names, "_range", F.last("_end", ignorenulls=True).over(earlier).alias("_handed_on"))

    inside = Window.partitionBy("_range", *names).orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    seen = rows.withColumn("_seen", F.last("_value", ignorenulls=True).over(inside)).where(F.col("_point").isNotNull())
    joined = seen.join(F.broadcast(handed_on.where("_handed_on IS NOT NULL")), [*names, "_range"], "left")
    return joined.select("_point.*", F.coalesce("_seen", "_handed_on").alias(value))
