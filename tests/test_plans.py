"""Whole runs, and the physical plans of the heavy queries."""

import contextlib
import io

import pytest

from shelfwise.operators import features as fe
from shelfwise.operators.numbering import global_row_number
from shelfwise.plans import recall, snapshot
from shelfwise.sources.shop import ParquetShop


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_als_table_holds_top_n_per_rated_customer(spark, small_dir, scratch):
    stored = recall.als_recall(ParquetShop(spark, small_dir), scratch)
    per_customer = {r[0]: r[1] for r in stored.groupBy("cust_id").count().collect()}
    goods_in_matrix = snapshot.rating_matrix(spark, small_dir).select("gid").distinct().count()
    assert set(per_customer.values()) == {min(30, goods_in_matrix)}
    ranks = stored.orderBy("cust_id", "rank").collect()
    for a, b in zip(ranks, ranks[1:]):
        if a.cust_id == b.cust_id:
            assert a.score >= b.score


@pytest.mark.parametrize(
    "name", ["raw_customer_features", "hot_fanout", "interaction_score", "rating_matrix", "customer_spend"]
)
def test_no_python_evaluation_in_plans(spark, small_dir, name):
    text = plan_text(getattr(snapshot, name)(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("name", ["sales_rank", "dense_user_ids", "dense_item_ids", "company_index"])
def test_whole_table_numbering_uses_no_window(spark, small_dir, name):
    # Global numbering must not become one unpartitioned window task.
    assert "Window" not in plan_text(getattr(snapshot, name)(spark, small_dir))


def test_numbering_plan_has_no_window(spark, small_dir):
    keys = ParquetShop(spark, small_dir).customs().select("cust_id").distinct()
    assert "Window" not in plan_text(global_row_number(keys, ["cust_id"], name="uid"))


def test_earliest_dates_and_scaling_use_no_window(spark, small_dir):
    for name in ("earliest_dates", "days_since_earliest"):
        assert "Window" not in plan_text(getattr(snapshot, name)(spark, small_dir))
    assert "Window" not in plan_text(snapshot.raw_customer_features(spark, small_dir))
    raw = snapshot.raw_customer_features(spark, small_dir).checkpoint(eager=True)
    assert "Window" not in plan_text(fe.customer_features(raw))


def test_scans_prune_columns_and_push_filters(spark, small_dir):
    text = plan_text(snapshot.customer_spend(spark, small_dir))
    assert "PushedFilters: [IsNotNull(is_sale), EqualTo(is_sale,1)" in text
    assert "ReadSchema: struct<good_id:bigint,price:decimal(12,2),is_sale:int>" in text


def test_features_read_each_table_once(spark, small_dir):
    text = plan_text(snapshot.raw_customer_features(spark, small_dir))
    scans = {t: text.count(f"/{t}.parquet]") for t in ("customs", "shop_orders", "order_items", "goods")}
    # Customers were read before, when the active ones were stored.
    assert scans == {"customs": 0, "shop_orders": 1, "order_items": 1, "goods": 1}


def test_als_recall_of_a_shop_without_ratings(spark, scratch):
    from tests.shop_case import tables

    customs, goods, orders, items, _ = tables(spark)
    for name, df in [("customs", customs), ("goods", goods), ("shop_orders", orders), ("order_items", items)]:
        df.write.parquet(f"{scratch}/shop/{name}.parquet")
    # Made-up log whose keys match no customer.
    spark.createDataFrame([("web00-20200601.log", "BROWSE t 77 1 x")], "log_file string, line string") \
        .write.parquet(f"{scratch}/shop/action_log.parquet")
    stored = recall.als_recall(ParquetShop(spark, f"{scratch}/shop"), f"{scratch}/wh")
    assert stored.count() == 0 and stored.columns == ["cust_id", "good_id", "rank", "score"]
