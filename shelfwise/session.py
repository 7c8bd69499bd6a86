"""Where jobs keep lineage checkpoints and the tables they write.

On a cluster the shared folder comes from ``spark.checkpoint.dir``; every
checkpoint and every intermediate table that cuts lineage goes below it, so a
lost executor never loses state that lived on one machine.  Only a local-mode
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.shelfwise.warehouse.dir"
WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, taken from the session.

    Prefers ``spark.checkpoint.dir``; falls back to a checkpoint folder already
    set on the SparkContext.  A local session with neither gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of that machine.
    """
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor shares"
        )
    folder = tempfile.mkdtemp(prefix="shelfwise-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` and MLlib checkpoints have a folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for one job's written tables, unique to this application.

    Uses ``spark.shelfwise.warehouse.dir`` when set, otherwise a folder below the
    checkpoint root.  The application id keeps concurrent applications apart.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None)
    if not base:
        base = f"{checkpoint_root(spark)}/shelfwise"
    app = spark.sparkContext.applicationId
    return f"{base.rstrip('/')}/{app}/{name}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, never-used folder below :func:`work_dir` for one run."""
    return f"{work_dir(spark, name)}/run-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder and read back, so that each reader takes only its columns."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def open_files(spark: SparkSession, number: int) -> Iterator[None]:
    """Within it, a task that writes to up to ``number`` partition folders keeps a file open in each.

    Otherwise Spark sorts a task's rows by folder first, which takes memory for all of them.
    """
    before = spark.conf.get(WRITERS_CONF)
    spark.conf.set(WRITERS_CONF, str(number))
    try:
        yield
    finally:
        spark.conf.set(WRITERS_CONF, before)


def cluster_settings(total_cores: int) -> dict[str, str]:
    """Session settings for running the recall jobs over a large shop.

    Shuffle partitions start at about three per core and adaptive execution
    coalesces small ones, splits skewed join partitions, and turns a join into a
    broadcast only when the measured side is under the threshold.  Scan splits
    stay at 128 MB so a task's input fits comfortably in executor memory.  The
    streaming score state lives in RocksDB, so it may outgrow executor memory.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.shuffle.partitions": str(max(8, total_cores * 3)),
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
