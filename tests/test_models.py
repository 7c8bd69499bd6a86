"""Laws of the fitted models: K-Means, ALS, the split and the ranking model."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import factorization as fz
from shelfwise.operators import interactions as ia
from shelfwise.operators import segments as seg
from shelfwise.plans import recall
from shelfwise.sources.shop import ParquetShop


@pytest.fixture(scope="module")
def features(spark, small_dir):
    return recall.scaled_features(ParquetShop(spark, small_dir)).checkpoint(eager=True)


@pytest.fixture(scope="module")
def ratings(spark, small_dir):
    s = ParquetShop(spark, small_dir)
    return ia.rating_matrix(s.action_log(), s.customs(), s.goods()).checkpoint(eager=True)


def check_kmeans_laws(features, k):
    labels = seg.kmeans_segments(features, k=k)
    pts = {r.cust_id: np.array(r.feature) for r in features.collect()}
    lab = {r.cust_id: r.groups for r in labels.collect()}
    assert set(lab) == set(pts)
    assert all(0 <= g < k for g in lab.values())
    centres = {g: np.mean([pts[c] for c in pts if lab[c] == g], axis=0) for g in set(lab.values())}
    near = sum(
        1 for c, p in pts.items()
        if lab[c] == min(centres, key=lambda g: float(np.sum((p - centres[g]) ** 2)))
    )
    assert near >= 0.95 * len(pts)
    within = sum(float(np.sum((p - centres[lab[c]]) ** 2)) for c, p in pts.items())
    mean = np.mean(list(pts.values()), axis=0)
    total = sum(float(np.sum((p - mean) ** 2)) for p in pts.values())
    assert within < total


def test_kmeans_segments_laws(features):
    check_kmeans_laws(features, 8)


def test_kmeans_laws_on_odd_rows(spark, odd_dir):
    odd = recall.scaled_features(ParquetShop(spark, odd_dir)).checkpoint(eager=True)
    check_kmeans_laws(odd, 12)


def test_kmeans_elbow_costs_are_bounded(features):
    costs = seg.kmeans_elbow(features, ks=[2, 3, 5]).collect()
    assert [r.k for r in sorted(costs)] == [2, 3, 5]
    pts = np.array([r.feature for r in features.collect()])
    total = float(np.sum((pts - pts.mean(axis=0)) ** 2))
    assert all(0 <= r.cost <= total + 1e-6 for r in costs)


def test_als_fit_and_top_items(spark, ratings):
    check_als_laws(ratings)


def test_als_laws_on_odd_rows(spark, odd_dir):
    s = ParquetShop(spark, odd_dir)
    check_als_laws(ia.rating_matrix(s.action_log(), s.customs(), s.goods()).checkpoint(eager=True))


def check_als_laws(ratings):
    model = fz.als_fit(ratings)
    factors = fz.factor_table(model)
    users = {r.id: np.array(r.factors) for r in factors.filter("side = 'user'").collect()}
    items = {r.id: np.array(r.factors) for r in factors.filter("side = 'item'").collect()}
    rows = ratings.collect()
    assert set(users) == {r.uid for r in rows} and set(items) == {r.gid for r in rows}
    assert all(len(v) == fz.ALS_RANK for v in users.values())
    err = math.sqrt(np.mean([(r.score - float(users[r.uid] @ items[r.gid])) ** 2 for r in rows]))
    mean = np.mean([r.score for r in rows])
    base = math.sqrt(np.mean([(r.score - mean) ** 2 for r in rows]))
    assert err < base
    top = fz.als_top_items(model).collect()
    by_user = {}
    for r in top:
        by_user.setdefault(r.uid, []).append(r)
    assert set(by_user) == set(users)
    for uid, recs in by_user.items():
        recs.sort(key=lambda r: r.rank)
        assert [r.rank for r in recs] == list(range(1, min(30, len(items)) + 1))
        for r in recs:
            assert abs(r.score - float(users[uid] @ items[r.gid])) < 1e-3
        assert all(a.score >= b.score for a, b in zip(recs, recs[1:]))
        chosen = {r.gid for r in recs}
        worst = recs[-1].score
        assert all(float(users[uid] @ v) <= worst + 1e-3 for g, v in items.items() if g not in chosen)


def test_train_test_split_is_a_partition(ratings):
    split = fz.train_test_split(ratings)
    n = ratings.count()
    assert split.count() == n
    assert split.select("uid", "gid").distinct().count() == n
    test_share = split.filter(F.col("split") == "test").count() / n
    assert abs(test_share - 0.2) <= 4 * math.sqrt(0.16 / n)
    again = fz.train_test_split(ratings.repartition(3))
    assert sorted(tuple(r) for r in split.collect()) == sorted(tuple(r) for r in again.collect())


def test_holdout_eval_reports_one_row(ratings):
    row = fz.als_holdout_eval(ratings).collect()
    assert len(row) == 1 and row[0].train_rows + row[0].test_rows == ratings.count()
    assert row[0].scored_rows <= row[0].test_rows


def test_segment_lists_equal_sql_given_fitted_segments(spark, small_dir, features, tmp_path):
    from tests.compare import diff, duckdb_result

    segments = seg.kmeans_segments(features, k=6)
    seg_path = str(tmp_path / "segments.parquet")
    segments.write.parquet(seg_path)
    got = recall.segment_lists(ParquetShop(spark, small_dir), spark.read.parquet(seg_path))
    sql = f"""
    WITH seg AS (SELECT * FROM read_parquet('{seg_path}/*.parquet')),
    cnt AS (
      SELECT seg.groups, i.good_id, count(*) AS group_buy_count
      FROM order_items i JOIN shop_orders o ON o.ord_id = i.ord_id JOIN seg ON seg.cust_id = o.cust_id
      WHERE i.good_id IS NOT NULL GROUP BY seg.groups, i.good_id
    ),
    rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY groups ORDER BY group_buy_count DESC, good_id) AS INTEGER) AS rank FROM cnt)
    SELECT seg.groups, seg.cust_id, rk.good_id, rk.group_buy_count, rk.rank
    FROM seg JOIN rk ON rk.groups = seg.groups WHERE rk.rank <= 30
    """
    cols, expected = duckdb_result(sql, small_dir)
    assert got.columns == cols
    problem = diff([tuple(r) for r in got.collect()], expected)
    assert not problem, problem


def test_kmeans_reruns_agree(features):
    first = sorted(tuple(r) for r in seg.kmeans_segments(features, k=6).collect())
    again = sorted(tuple(r) for r in seg.kmeans_segments(features, k=6).collect())
    assert first == again


def test_equal_goods_are_recommended_by_smallest_id(spark):
    from shelfwise.operators import factorization as fac

    goods = 60  # made up: every customer rates every good alike, so all predicted scores tie
    ratings = spark.range(8 * goods).selectExpr(f"cast(id div {goods} + 1 as int) uid", f"cast(id % {goods} + 1 as int) gid", "2.0 score")
    model = fac.als_fit(ratings, rank=1, max_iter=3)
    top = fac.als_top_items(model, 5).toPandas()
    scores = model.transform(spark.range(1, goods + 1).selectExpr("1 uid", "cast(id as int) gid")).toPandas()
    best = scores.sort_values(["prediction", "gid"], ascending=[False, True]).gid.head(5).tolist()
    assert top[top.uid == 1].sort_values("rank").gid.tolist() == best


def test_models_do_not_depend_on_session_partitions(spark):
    from pyspark.sql import functions as F

    from shelfwise.operators import segments as seg

    people = spark.range(400).select(F.col("id").alias("cust_id"), F.array(F.rand(1), F.rand(2)).alias("feature")).checkpoint()
    before, results = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, seg.kmeans_segments(people, k=5).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_elbow_cost_is_the_distance_to_the_fitted_centres(spark):
    import numpy as np
    from pyspark.sql import functions as F

    from shelfwise.operators import segments as seg

    people = spark.range(300).select(F.col("id").alias("cust_id"), F.array(F.rand(3), F.rand(4)).alias("feature")).checkpoint()
    cost = seg.kmeans_elbow(people, ks=[4]).first()["cost"]
    centres = np.array(seg.kmeans_model(people, k=4).clusterCenters())
    points = np.array([r["feature"] for r in people.collect()])
    assert np.isclose(cost, ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum())


def test_costs_of_several_fits_come_from_one_pass(spark):
    from pyspark.ml.functions import array_to_vector

    points = np.random.default_rng(8).random((200, 3))
    data = spark.createDataFrame([(p.tolist(),) for p in points], "x array<double>").select(array_to_vector("x").alias("features"))
    fitted = {2: points[:2], 5: points[:5]}
    got = {r.k: r.cost for r in seg._costs(data, fitted).collect()}
    assert got.keys() == fitted.keys()
    for k, centres in fitted.items():
        assert np.isclose(got[k], ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum())
