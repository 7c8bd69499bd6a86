"""Reports on the recall lists and the ranking of the merged lists, on rows small enough to check by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from shelfwise.plans import snapshot

PAIRS = "cust_id bigint, good_id bigint"


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_ranked_recall_covers_the_hot_list_in_order(spark, small_dir):
    ranked = snapshot.ranked_recall(spark, small_dir).toPandas().sort_values(["cust_id", "rank"])
    sellable = {r.good_id for r in snapshot.on_sale_filter(spark, small_dir).collect()}
    hot = {r.good_id for r in snapshot.top_sellers(spark, small_dir).collect()} & sellable
    assert set(ranked.good_id) <= sellable and ranked.score.between(0, 1).all()
    customers = snapshot.dense_user_ids(spark, small_dir).count()
    assert ranked.cust_id.nunique() == customers
    assert ranked.good_id.isin(hot).sum() == customers * len(hot)
    for _, own in ranked.groupby("cust_id"):
        assert list(own["rank"]) == list(range(1, len(own) + 1))
        assert own.score.is_monotonic_decreasing


def test_ranking_model_beats_the_base_rate(spark, small_dir):
    scored = snapshot.lr_model_score(spark, small_dir).toPandas()
    share = scored.label.mean()
    loss = -(scored.probability.where(scored.label == 1, 1 - scored.probability)).map(math.log).mean()
    assert loss <= -(share * math.log(share) + (1 - share) * math.log(1 - share)) + 1e-9


def test_run_date_changes_the_age_feature(spark, small_dir):
    young = snapshot.raw_customer_features(spark, small_dir, dt.date(2020, 6, 30)).agg(F.avg("age")).first()[0]
    old = snapshot.raw_customer_features(spark, small_dir, dt.date(2040, 6, 30)).agg(F.avg("age")).first()[0]
    assert old > young
