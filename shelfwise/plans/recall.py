"""The recall jobs: each reads the shop, computes one candidate table and
replaces it in the warehouse.

* catalogue -- the goods that may be recommended (``dwd_good``); the other
  jobs read it back from the warehouse, so it runs first.
* hot recall -- the shop's best sellers for every customer (``dwd_hotsell``).
* segment recall -- K-Means segments of active customers and each segment's
  most-ordered goods for its members (``dwd_kMeans``).
* ALS recall -- matrix factorisation of click-log scores and each rated
  customer's best-scored goods (``dwd_ALS_Iter20``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import features as fe
from shelfwise.operators import factorization as fz
from shelfwise.operators import interactions as ia
from shelfwise.operators import popularity as pop
from shelfwise.operators import segments as seg
from shelfwise.operators.catalogue import on_sale_filter
from shelfwise.session import stored
from shelfwise.sources import warehouse as wh
from shelfwise.sources.shop import Shop


@dataclass(frozen=True)
class FitSizes:
    """In how many parts the fits deal their data; part of the models, so set it for the shop's size and keep it."""

    segment_partitions: int = seg.FIT_PARTITIONS
    user_blocks: int = fz.ALS_USER_BLOCKS
    item_blocks: int = fz.ALS_ITEM_BLOCKS


DEFAULT_SIZES = FitSizes()


def sellable_catalogue(shop: Shop, warehouse: str) -> DataFrame:
    """Stores the on-sale goods, every column unchanged, as ``dwd_good``."""
    wh.write_table(on_sale_filter(shop.goods()), warehouse, wh.CATALOGUE_TABLE)
    return wh.read_table(shop.spark, warehouse, wh.CATALOGUE_TABLE)


def hot_list(shop: Shop, n: int = pop.HOT_LIST_SIZE) -> DataFrame:
    """``(cust_id, good_id, rank)``: the n best sellers by units for every customer."""
    top = pop.top_sellers(pop.units_sold(shop.order_items()), n)
    return pop.hot_fanout(shop.customs(), top)


def hot_recall(shop: Shop, warehouse: str, n: int = pop.HOT_LIST_SIZE) -> DataFrame:
    """Stores :func:`hot_list` as ``dwd_hotsell``."""
    wh.write_table(hot_list(shop, n), warehouse, wh.HOT_TABLE)
    return wh.read_table(shop.spark, warehouse, wh.HOT_TABLE)


def scaled_features(
    shop: Shop,
    catalogue: DataFrame | None = None,
    as_of: dt.date | str | None = None,
    purchases: DataFrame | None = None,
) -> DataFrame:
    """``(cust_id, feature)``: the 17 rescaled features of each active customer.

    The raw features are checkpointed (one small row per customer): both the
    min/max pass and the scaling pass read them instead of recomputing the
    joins over orders and order lines.
    """
    goods = catalogue if catalogue is not None else shop.goods()
    raw = fe.raw_customer_features(shop.customs(), shop.orders(), shop.order_items(), goods, as_of, purchases)
    return fe.minmax_scale(fe.assemble_features(raw.checkpoint(eager=True)))


def segment_lists(
    shop: Shop,
    segments: DataFrame,
    n: int = seg.SEGMENT_LIST_SIZE,
    max_groups: int | None = None,
    purchases: DataFrame | None = None,
) -> DataFrame:
    """``(groups, cust_id, good_id, group_buy_count, rank)`` for given segments.

    ``max_groups`` is the number of segments when it is known in advance;
    ``purchases`` are reused lines per customer and good, if already computed.
    """
    counts = seg.segment_item_count(segments, shop.orders(), shop.order_items(), purchases)
    return seg.segment_fanout(segments, seg.segment_top_items(counts, n), max_groups=max_groups, n=n)


def segment_candidates(
    shop: Shop,
    catalogue: DataFrame | None = None,
    k: int = seg.SEGMENT_COUNT,
    n: int = seg.SEGMENT_LIST_SIZE,
    seed: int = seg.DEFAULT_SEED,
    as_of: dt.date | str | None = None,
    purchases: DataFrame | None = None,
    sizes: FitSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Fits k segments on the scaled features and fans out their top-n goods.

    Order lines are joined with their orders once: the per-(customer, good)
    purchases feed both the spend feature and the segment lists.  Ages are those on
    ``as_of``, the current date if not given.
    """
    goods = catalogue if catalogue is not None else shop.goods()
    if purchases is None:
        purchases = stored(fe.customer_good_purchases(shop.orders(), shop.order_items(), goods), "purchases")
    features = scaled_features(shop, catalogue, as_of, purchases)
    segments = seg.kmeans_segments(features, k=k, seed=seed, num_partitions=sizes.segment_partitions)
    return segment_lists(shop, segments, n, max_groups=k, purchases=purchases)


def segment_recall(
    shop: Shop,
    warehouse: str,
    catalogue: DataFrame | None = None,
    k: int = seg.SEGMENT_COUNT,
    n: int = seg.SEGMENT_LIST_SIZE,
    seed: int = seg.DEFAULT_SEED,
    as_of: dt.date | str | None = None,
    sizes: FitSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Stores :func:`segment_candidates` as ``dwd_kMeans``."""
    rows = segment_candidates(shop, catalogue, k, n, seed, as_of, sizes=sizes)
    wh.write_table(rows, warehouse, wh.SEGMENT_TABLE)
    return wh.read_table(shop.spark, warehouse, wh.SEGMENT_TABLE)


def ratings_and_ids(shop: Shop, catalogue: DataFrame | None = None):
    """The rating matrix and the two dictionaries used to build it."""
    goods = catalogue if catalogue is not None else shop.goods()
    uids = ia.dense_user_ids(shop.customs())
    gids = ia.dense_item_ids(goods)
    ratings = ia.rating_matrix(shop.action_log(), shop.customs(), goods, uids, gids)
    return ratings, uids, gids


def als_candidates(
    shop: Shop,
    catalogue: DataFrame | None = None,
    n: int = fz.ALS_LIST_SIZE,
    seed: int = fz.DEFAULT_SEED,
    checkpoint_dir: str | None = None,
    sizes: FitSizes = DEFAULT_SIZES,
) -> DataFrame:
    """``(cust_id, good_id, rank, score)``: each rated customer's n best ALS goods."""
    ratings, uids, gids = ratings_and_ids(shop, catalogue)
    return als_lists(ratings.checkpoint(eager=True), uids, gids, n, seed, checkpoint_dir, sizes)


def als_lists(
    ratings: DataFrame,
    uids: DataFrame,
    gids: DataFrame,
    n: int = fz.ALS_LIST_SIZE,
    seed: int = fz.DEFAULT_SEED,
    checkpoint_dir: str | None = None,
    sizes: FitSizes = DEFAULT_SIZES,
) -> DataFrame:
    """:func:`als_candidates` from a rating matrix and its two dictionaries."""
    if ratings.isEmpty():
        return ratings.sparkSession.createDataFrame([], "cust_id bigint, good_id bigint, rank int, score double")
    model = fz.als_fit(
        ratings, seed=seed, checkpoint_dir=checkpoint_dir, num_blocks=sizes.user_blocks, num_item_blocks=sizes.item_blocks
    )
    lists = fz.als_top_lists(model, n)
    # A customer's key is restored once per list, before the list is unfolded.
    top = fz.unfold_lists(lists.join(uids, "uid").select("cust_id", "recs"), "cust_id")
    return top.join(gids, "gid").select(
        "cust_id", "good_id", F.col("rank").cast("int"), F.col("score").cast("double")
    )


def als_recall(
    shop: Shop,
    warehouse: str,
    catalogue: DataFrame | None = None,
    n: int = fz.ALS_LIST_SIZE,
    seed: int = fz.DEFAULT_SEED,
    checkpoint_dir: str | None = None,
    sizes: FitSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Stores :func:`als_candidates` as ``dwd_ALS_Iter20``."""
    rows = als_candidates(shop, catalogue, n, seed, checkpoint_dir, sizes)
    wh.write_table(rows, warehouse, wh.ALS_TABLE)
    return wh.read_table(shop.spark, warehouse, wh.ALS_TABLE)


def table_counts(spark: SparkSession, warehouse: str, names) -> DataFrame:
    """``(output_table, row_count)`` of stored warehouse tables."""
    parts = [
        wh.read_table(spark, warehouse, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("output_table"), "row_count"
        )
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
