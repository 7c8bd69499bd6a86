from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators import catalogue as cat
from shelfwise.operators import features as fe
from shelfwise.operators import interactions as ia
from shelfwise.operators import segments as seg
from shelfwise.operators.numbering import global_row_number, group_row_number
from tests.shop_case import tables


def test_purchase_stats_keep_non_buyers_and_exclude_off_sale_spend(spark):
    customs, goods, orders, items, _ = tables(spark)
    got = {r.cust_id: (r.buycount, r.pay) for r in fe.customer_purchase_stats(customs, orders, items, goods).collect()}
    assert got == {1: (2, Decimal("30.00")), 2: (2, Decimal("15.00")), 4: (0, Decimal("0.00"))}


def test_segment_counts_lines_not_units(spark):
    customs, _, orders, items, _ = tables(spark)
    segments = cat.active_customers(customs).select("cust_id", F.lit(0).alias("groups"))
    counts = seg.segment_item_count(segments, orders, items)
    assert {r.good_id: r.group_buy_count for r in counts.collect()} == {1: 2, 2: 1, 3: 1}
    fan = seg.segment_fanout(segments, seg.segment_top_items(counts))
    assert fan.count() == 9


def test_dense_ids_and_ratings(spark):
    customs, goods, _, _, log = tables(spark)
    gids = {r.good_id: r.gid for r in ia.dense_item_ids(goods).collect()}
    assert gids == {1: 1, 2: 2, 4: 3}
    ratings = ia.rating_matrix(log, customs, goods)
    assert sorted(tuple(r) for r in ratings.collect()) == [(1, 1, 12.0), (2, 3, 2.0), (3, 2, 8.0)]


def test_company_index_ties_by_name(spark):
    rows = [(1, "z"), (2, "z"), (3, "b"), (4, "a"), (5, None)]
    active = spark.createDataFrame(rows, "cust_id bigint, company string")
    got = {r.company: (r.n, r.compId) for r in fe.company_index(active).collect()}
    assert got == {"z": (2, 0), "a": (1, 1), "b": (1, 2), None: (1, 3)}


def test_minmax_scale_and_constant_dimension(spark):
    df = spark.createDataFrame([(1, 1.0, 7.0), (2, 3.0, 7.0), (3, 2.0, 7.0)], "cust_id bigint, a double, b double")
    got = {r.cust_id: (r.a, r.b) for r in fe.minmax_columns(df, ["a", "b"]).collect()}
    assert got == {1: (0.0, 0.5), 2: (1.0, 0.5), 3: (0.5, 0.5)}


def test_filters_drop_null_and_other_flags(spark):
    goods = spark.createDataFrame([(1, 1), (2, 0), (3, 2), (4, None)], "good_id bigint, is_sale int")
    assert [r.good_id for r in cat.on_sale_filter(goods).collect()] == [1]
    customs = spark.createDataFrame([(1, 1), (2, 0), (3, 2), (4, None), (3, 2)], "cust_id bigint, active int")
    assert sorted(r.cust_id for r in cat.active_customer_filter(customs).collect()) == [1, 3, 3]
    assert sorted(r.cust_id for r in cat.active_customers(customs).collect()) == [1, 3]


def test_filters_accept_boolean_flags(spark):
    goods = spark.createDataFrame([(1, True), (2, False), (3, None)], "good_id bigint, is_sale boolean")
    assert [r.good_id for r in cat.on_sale_filter(goods).collect()] == [1]
    customs = spark.createDataFrame([(1, True), (2, False), (3, None)], "cust_id bigint, active boolean")
    assert [r.cust_id for r in cat.active_customer_filter(customs).collect()] == [1]


def test_global_row_number_matches_single_task_numbering(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 1000).alias("k"), F.col("id").alias("tie")
    ).repartition(13)
    order = [F.col("k").desc(), F.col("tie").asc()]
    ours = global_row_number(df, order, name="rn", num_partitions=11)
    expected = df.select("k", "tie", F.row_number().over(Window.orderBy(*order)).alias("rn"))
    assert sorted(tuple(r) for r in ours.collect()) == sorted(tuple(r) for r in expected.collect())


def test_global_row_number_of_a_permutation(spark):
    df = spark.range(0, 300).select((F.col("id") * 37 % 300).alias("k"))
    got = global_row_number(df, [F.col("k")], name="rn")
    assert sorted((r.k, r.rn) for r in got.collect()) == [(k, k + 1) for k in range(300)]


def test_global_row_number_of_empty_input(spark):
    df = spark.createDataFrame([], "k bigint")
    assert global_row_number(df, [F.col("k")]).count() == 0


def test_group_row_number_matches_partitioned_window(spark):
    df = spark.range(0, 3000).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 501).alias("v"), F.col("id").alias("tie")
    )
    order = [F.col("v").desc(), F.col("tie").asc()]
    expected = df.select("*", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("rn"))
    got = group_row_number(df, ["g"], order, name="rn")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_flatten_recommendations_positions_and_empty_lists(spark):
    from shelfwise.operators.factorization import flatten_recommendations

    lists = spark.createDataFrame(
        [(1, [(7, 2.5), (3, 1.0)]), (2, []), (3, [(9, 0.5)])],
        "uid int, recs array<struct<gid:int, score:float>>",
    )
    got = sorted(tuple(r) for r in flatten_recommendations(lists).collect())
    assert got == [(1, 3, 1.0, 2), (1, 7, 2.5, 1), (3, 9, 0.5, 1)]
    assert flatten_recommendations(lists).dtypes == [("uid", "int"), ("gid", "int"), ("score", "double"), ("rank", "int")]


def test_action_weights_and_default_are_parameters(spark):
    _, _, _, _, log = tables(spark)
    weights = {"BUY": 5, "BROWSE": 1}
    got = {r.act: r.weight for r in ia.action_weights(log, weights=weights, default=0).collect()}
    assert got == {"BROWSE": 1, "BUYCAR": 0, "BUY": 5, "COLLECT": 0, "browse": 0}
    scores = {(r.cust_id, r.good_id): r.score for r in ia.interaction_score(log, weights, 0).collect()}
    assert scores[(1, 1)] == 1 + 0 + 5 and scores[(9, 1)] == 1


def test_quarantine_of_an_empty_log(spark, scratch):
    from shelfwise.streaming.quarantine import quarantine_log

    empty = spark.createDataFrame([], "log_file string, line string")
    found = quarantine_log(empty, f"{scratch}/log")
    assert found.columns == ["log_file", "line", "reason"]
    assert found.count() == 0
