"""Streaming ingestion, running scores and daily merges survive stops and repeats."""

import os

import pytest

from shelfwise.operators.interactions import interaction_score
from shelfwise.streaming.quarantine import quarantine_log, read_parsed

# Made-up click-log files: repeats, a late line, malformed and odd-key lines.
FILES = {
    "web00-20200601.log": ["BROWSE 2020-06-01T00:00:01 1 10 pc", "BROWSE 2020-06-01T00:00:01 1 10 pc",
                           "BUYCAR 2020-06-01T00:00:02 2 10 app", "COLLECT 2020-06-01 3"],
    "web01-20200601.log": ["BUY 2020-06-01T00:01:00 001 10 h5 extra", "browse 2020-06-01T00:02:00 2 11 pc",
                           ""],
    "web00-20200602.log": ["SHARE 2020-06-02T00:00:01 guest 10 pc", "BROWSE  2020-06-02T00:00:01 1 10 pc",
                           "COLLECT 2020-06-01T23:59:59 2 11 pc ", "BROWSE\t2020-06-02\t1\t10\tpc"],
    "web01-20200603.log": ["BUYCAR 2020-06-03T08:00:00 3 g12 mini", "BUYCAR 2020-06-03T08:00:01 3 12 mini",
                           "BROWSE 2020-06-03T09:00:00 +4 0012 pc"],
}


def write(folder, names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in FILES[name]))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_quarantine_does_not_sort_the_log(spark, scratch, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from shelfwise.session import WRITERS_CONF

    seen, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (seen.append(spark.conf.get(WRITERS_CONF)), write(self, *a, **k))[1])
    before = spark.conf.get(WRITERS_CONF)
    lines = spark.createDataFrame([("a.log", "BUY 2020-06-01T00:00:00 1 2 app"), ("a.log", "bad")], "log_file string, line string")
    assert quarantine_log(lines, f"{scratch}/out").count() == 1 and read_parsed(spark, f"{scratch}/out").count() == 1
    # One open file for each outcome, so no sort by outcome; the session's own setting returns.
    assert seen == ["2"] and spark.conf.get(WRITERS_CONF) == before
