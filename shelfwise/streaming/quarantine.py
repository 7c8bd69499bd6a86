"""Parsing the click log with a quarantine for unusable lines.

Each line is classified once; good and bad lines are written in the same pass
into one table partitioned by outcome (``outcome=parsed`` and
``outcome=quarantine``), so the log is read a single time however large it is.
A bad line keeps its raw text and the first reason that applies:
``fields`` (fewer than five), ``cust_id`` or ``good_id`` (not a 64-bit
decimal integer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.clicklog import LOG_FIELDS, decimal_key, parse_lines
from shelfwise.session import open_files

PARSED = "parsed"
QUARANTINE = "quarantine"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parsed fields of every ``(log_file, line)`` plus ``reason`` (null when good)."""
    parsed = parse_lines(lines, keep=("log_file",))
    cust = decimal_key("cust_id")
    good = decimal_key("good_id")
    reason = (
        F.when(F.col("n_fields") < len(LOG_FIELDS), F.lit("fields"))
        .when(cust.isNull(), F.lit("cust_id"))
        .when(good.isNull(), F.lit("good_id"))
    )
    return parsed.select(
        "log_file",
        "line",
        "act",
        "act_time",
        cust.alias("cust_id"),
        good.alias("good_id"),
        "browse",
        reason.alias("reason"),
    )


def quarantine_log(lines: DataFrame, out_dir: str) -> DataFrame:
    """Writes parsed and quarantined lines below ``out_dir``; returns the quarantine.

    The quarantine rows are ``(log_file, line, reason)``; parsed rows carry the
    five fields with integer keys.
    """
    classified = classify_lines(lines)
    outcome = F.when(F.col("reason").isNull(), F.lit(PARSED)).otherwise(F.lit(QUARANTINE))
    out = classified.select(
        "log_file",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "act",
        "act_time",
        "cust_id",
        "good_id",
        "browse",
        "reason",
        outcome.alias("outcome"),
    )
    with open_files(lines.sparkSession, 2):
        out.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    return read_quarantine(lines.sparkSession, out_dir)


_STORED = (
    "log_file string, line string, act string, act_time string, cust_id bigint, good_id bigint, browse string, reason string, outcome string"
)


def read_quarantine(spark, out_dir: str) -> DataFrame:
    """Lines set aside, with their reasons; none for a log without lines."""
    return (
        spark.read.schema(_STORED).parquet(out_dir)
        .filter(F.col("outcome") == QUARANTINE)
        .select("log_file", "line", "reason")
    )


def read_parsed(spark, out_dir: str) -> DataFrame:
    return (
        spark.read.schema(_STORED).parquet(out_dir)
        .filter(F.col("outcome") == PARSED)
        .select("log_file", *LOG_FIELDS)
    )
