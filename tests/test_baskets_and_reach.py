"""Sets of goods bought together, customers reached per good, and the stored table of distinct clicks."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shelfwise.operators import reach
from shelfwise.operators.baskets import frequent_baskets
from shelfwise.streaming import clicks as stored_clicks

ITEMS = "ord_id bigint, good_id bigint"


@pytest.mark.parametrize("one_in", [1000, 40, 7])
def test_frequent_sets_equal_counting_all_sets(spark, one_in):
    rng = random.Random(5)
    baskets = {n: {g for g in range(9) if rng.random() < (0.7 if g < 4 else 0.15)} for n in range(200)}
    lines = [(n, g) for n, goods in baskets.items() for g in goods] * 2 + [(n, None) for n in range(190, 400)]
    got = {tuple(r.goods): r.orders for r in frequent_baskets(spark.createDataFrame(lines, ITEMS), one_in).collect()}
    total = sum(map(bool, baskets.values()))
    counts = Counter(s for goods in baskets.values() for k in range(3, len(goods) + 1) for s in combinations(sorted(goods), k))
    assert got == {s: n for s, n in counts.items() if n >= 2 and n * one_in >= total}


def test_no_or_one_basket_has_no_frequent_set(spark):
    one = spark.createDataFrame([(1, g) for g in range(40)], ITEMS)
    assert frequent_baskets(one).count() == frequent_baskets(one.limit(0)).count() == 0


def test_reach_is_close_and_repeated_clicks_change_nothing(spark, scratch):
    rng, last, clicked = random.Random(8), dt.date(2020, 6, 30), defaultdict(set)
    rows = []
    for _ in range(60000):
        good, age = min(int(rng.expovariate(0.7)), 9), rng.randrange(40)
        rows.append((dt.datetime(2020, 6, 30, 23, 59, 59) - dt.timedelta(days=age), rng.randrange(30000), good))
        for days in (1, 7, 30):
            if age < days:
                clicked[days, good].add(rows[-1][1])
    rows.append((dt.datetime(2020, 7, 1), 1, 77))
    clicks = spark.createDataFrame(rows, "click_time timestamp_ntz, cust_id bigint, good_id bigint")
    store = f"{scratch}/reach"
    reach.add_clicks(clicks.limit(0), store)
    assert reach.good_reach(spark, store, last).count() == 0
    reach.add_clicks(clicks, store)
    first = {(r.days, r.good_id): r.customers for r in reach.good_reach(spark, store, last).collect()}
    assert first.keys() == clicked.keys()
    assert all(abs(first[k] - len(clicked[k])) <= 0.05 * len(clicked[k]) for k in first)
    reach.add_clicks(clicks.where("cust_id % 3 = 0"), store)
    again = {(r.days, r.good_id): r.customers for r in reach.good_reach(spark, store, last).collect()}
    assert all(abs(again[k] - len(clicked[k])) <= 0.05 * len(clicked[k]) for k in clicked)


def test_a_line_counts_once_per_log_file_whenever_it_comes(spark, scratch):
    # Made-up log lines.
    a, b, odd = "BROWSE 2020-06-01T10:00:00 1 2 home", "BUY 2020-06-01T10:00:00 1 2 home", "BROWSE yesterday 1 2 home"
    table, schema = f"{scratch}/clicks", "log_file string, line string"
    batches = [[("w 1=x.log", a), ("w 1=x.log", a), ("w2.log", a), ("w2.log", odd)], [], [("w2.log", b), ("w 1=x.log", a), ("w2.log", a + " more")]]
    for batch in [*batches, *batches]:
        stored_clicks.add_new_clicks(spark.createDataFrame(batch, schema), table)
    at = dt.datetime(2020, 6, 1, 10)
    assert sorted(map(tuple, stored_clicks.read_clicks(spark, table).collect())) == [
        ("w 1=x.log", "BROWSE", at, 1, 2, "home"), ("w2.log", "BROWSE", at, 1, 2, "home"), ("w2.log", "BROWSE", at, 1, 2, "home"), ("w2.log", "BUY", at, 1, 2, "home")
    ]


def test_click_stream_resumes_and_skips_files_shipped_again(spark, scratch):
    from pathlib import Path

    source, table, checkpoint = Path(scratch, "in"), f"{scratch}/clicks", f"{scratch}/checkpoint"
    line = "BROWSE 2020-06-01T10:00:0{} 1 2 home\n"
    for turn, lines in enumerate(([0, 1], [1, 2, 2])):
        (source / str(turn)).mkdir(parents=True)
        (source / str(turn) / "web01.log").write_text("".join(line.format(n) for n in lines))
        assert stored_clicks.stream_clicks(spark, f"{source}/*", table, checkpoint) >= 1
    assert sorted(r.click_time.second for r in stored_clicks.read_clicks(spark, table).collect()) == [0, 1, 2]


def test_a_batch_is_dealt_once_and_as_it_came(spark, scratch, monkeypatch):
    plans = []
    monkeypatch.setattr(stored_clicks, "_append", lambda clicks, table: plans.append(clicks._jdf.queryExecution().executedPlan().toString()))
    lines = spark.createDataFrame([("a.log", "BUY 2020-06-01T00:00:00 1 2 app")], "log_file string, line string")
    stored_clicks.add_new_clicks(lines, scratch)
    exchanges = [row for row in plans[-1].splitlines() if "Exchange" in row]
    assert len(exchanges) == 1 and "part" in exchanges[0]
