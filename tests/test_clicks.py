"""As-of joins with keys split over many ranges, click times, visits, and empty tables."""

import datetime as dt
import random

from pyspark.sql import functions as F

from shelfwise.functions.clicklog import click_time
from shelfwise.operators import clicks as ck
from shelfwise.operators.asof import latest_before
from shelfwise.operators.sales import sales_rollup
from tests.shop_case import tables


def test_latest_before_with_one_key_holding_most_rows(spark):
    rng = random.Random(3)
    key = lambda: rng.choice(["hot"] * 8 + ["a", "b", None])
    events = {(key(), rng.randrange(5000)) for _ in range(3000)}
    points = [(n, key(), rng.choice([None, rng.randrange(-5, 5000)])) for n in range(2000)]
    known = spark.createDataFrame([(k, t, f"{k}{t}") for k, t in events], "key string, t int, said string")
    asked = spark.createDataFrame(points, "`a.b` int, key string, t int")
    for or_equal in (True, False):
        got = latest_before(asked, known, ["key"], "t", "said", or_equal, num_partitions=23)
        assert got.columns == ["a.b", "key", "t", "said"]
        expected = set()
        for n, k, t in points:
            before = [e for e in events if k is not None and t is not None and e[0] == k and (e[1] <= t if or_equal else e[1] < t)]
            expected.add((n, k, t, f"{k}{max(before)[1]}" if before else None))
        rows = [tuple(r) for r in got.collect()]
        assert len(rows) == len(points) and set(rows) == expected


def test_click_time_forms(spark):
    # Made-up fields, most of them wrong.
    good = {"2020-06-18T09:08:07": dt.datetime(2020, 6, 18, 9, 8, 7), "2020/02/29-00:00:00": dt.datetime(2020, 2, 29), "1592471287123": dt.datetime(2020, 6, 18, 9, 8, 7, 123000)}
    bad = ["", "2020-06-31T00:00:00", "2020-06-18 09:08:07", "2020-06-18T9:08:07", "2020/06/18T09:08:07", "2020-06-18T09:08:07Z", "159247128712", "2020-06-18T09:08:07\n", None]
    rows = spark.createDataFrame([(f,) for f in [*good, *bad]], "field string")
    for zone in ("UTC", "America/New_York"):
        before = spark.conf.get("spark.sql.session.timeZone")
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert dict(map(tuple, rows.select("field", click_time("field")).collect())) == good | dict.fromkeys(bad)
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)


def test_visits_end_after_more_than_half_an_hour(spark):
    start = dt.datetime(2020, 6, 1, 23, 50)
    minutes = [0, 30, 60, 60, 90.01, 200]  # exactly 30 minutes do not end a visit
    clicks = spark.createDataFrame(
        [(1, k % 2, start + dt.timedelta(minutes=m)) for k, m in enumerate(minutes)], "cust_id long, good_id long, click_time timestamp_ntz"
    )
    got = sorted((r.visit_start - start, r.clicks, r.goods) for r in ck.click_sessions(clicks).collect())
    assert [(a.total_seconds() / 60, b, c) for a, b, c in got] == [(0, 4, 2), (90.01, 1, 1), (200, 1, 1)]


def test_empty_tables_give_empty_reports(spark):
    _, goods, orders, items, log = (t.limit(0) for t in tables(spark))
    clicks = ck.distinct_clicks(log)
    assert ck.click_sessions(clicks).count() == 0
    assert ck.purchase_attribution(clicks, orders, items).count() == 0
    assert ck.purchase_funnel(clicks, orders, items).count() == 0
    assert sales_rollup(orders, items, goods).where(F.col("orders") > 0).count() == 0
