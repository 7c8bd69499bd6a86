"""A table of typed clicks, kept up to date while log lines arrive, in which a line shipped twice counts once.

Each micro-batch is compared with the stored clicks of its own log files only, however old they are.  So nothing
is kept in memory between batches, and a line may be repeated at any time.  A batch that is repeated after a stop
finds what it had already stored, and adds the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.clicks import typed_clicks
from shelfwise.streaming.ingest import log_stream

CLICKS = "line string, click_time timestamp_ntz, cust_id bigint, good_id bigint, act string, browse string, log_file string"

# In how many parts a batch's lines of one log file are compared and written.
LOG_PARTS = 8


def _append(clicks: DataFrame, table_dir: str) -> None:
    clicks.write.mode("append").option("compression", "zstd").partitionBy("log_file").parquet(table_dir)


def add_new_clicks(lines: DataFrame, table_dir: str) -> None:
    """Append the clicks among ``lines`` (``log_file, line``) that ``table_dir`` does not hold yet.

    Equal lines of different log files are different clicks.  One writer at a time may add to a table.
    """
    spark, key = lines.sparkSession, ["log_file", "line"]
    _append(spark.createDataFrame([], CLICKS), table_dir)
    # As many names as the batch has files.
    files = [row.log_file for row in lines.select("log_file").distinct().collect()]
    known = spark.read.schema(CLICKS).parquet(table_dir).where(F.col("log_file").isin(files)).select(*key)
    both = lines.select(*key, F.lit(False).alias("known")).unionByName(known.withColumn("known", F.lit(True)))
    # Dealt once, by parts of log files, for the comparison and the writing; taken apart last, so that no field travels twice.
    dealt = both.withColumn("part", F.pmod(F.xxhash64("line"), F.lit(LOG_PARTS))).repartition("log_file", "part")
    new = dealt.groupBy("log_file", "part", "line").agg(F.max("known").alias("known")).where(~F.col("known"))
    _append(typed_clicks(new), table_dir)


def _clicks_writer(spark, source_dir, table_dir, checkpoint_dir, max_files_per_trigger):
    lines = log_stream(spark, source_dir, max_files_per_trigger)
    return lines.writeStream.foreachBatch(lambda batch, _: add_new_clicks(batch, table_dir)).option("checkpointLocation", checkpoint_dir)


def stream_clicks(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> int:
    """Adds the clicks of every log file not yet seen in ``source_dir`` (a folder or a pattern of folders); returns batches run.

    :func:`start_stream_clicks` runs the same query as a service.
    """
    query = _clicks_writer(spark, source_dir, table_dir, checkpoint_dir, max_files_per_trigger).trigger(availableNow=True).start()
    query.awaitTermination()
    return len(query.recentProgress)


def start_stream_clicks(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, every: str = "1 minute", max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Starts the same query as a service that looks for new files ``every``."""
    return _clicks_writer(spark, source_dir, table_dir, checkpoint_dir, max_files_per_trigger).trigger(processingTime=every).start()


def read_clicks(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(log_file, act, click_time, cust_id, good_id, browse)``: the stored clicks."""
    return spark.read.schema(CLICKS).parquet(table_dir).select("log_file", "act", "click_time", "cust_id", "good_id", "browse")
