"""Customer segments: K-Means on scaled features, and each segment's best goods.

Order lines are counted per (customer, good) before they meet the segment
table, so a customer with very many orders contributes one row per good to
the customer join, and the partial aggregates absorb hot goods.  The top-n per
segment is a ``row_number`` filter that Spark turns into a per-partition group
limit ahead of the shuffle.  The fan-out joins members with a list whose size
is bounded by segments x n.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.numbering import group_row_number

SEGMENT_COUNT = 40
SEGMENT_LIST_SIZE = 30
KMEANS_MAX_ITER = 20
KMEANS_TOL = 1e-4
DEFAULT_SEED = 20200630
# The seeded start draws from each partition, so this number is part of the model.
FIT_PARTITIONS = 16
# Largest segment-list table that is broadcast to the members.
MAX_BROADCAST_ROWS = 1_000_000


def _features_for_fit(features: DataFrame, feature_col: str, num_partitions: int = FIT_PARTITIONS) -> DataFrame:
    """Vectors in a fixed partitioning and order, so a seeded fit is repeatable on any cluster."""
    return (
        features.select("cust_id", array_to_vector(F.col(feature_col)).alias("features"))
        .repartition(num_partitions, "cust_id")
        .sortWithinPartitions("cust_id")
    )


def kmeans_model(
    features: DataFrame,
    k: int = SEGMENT_COUNT,
    seed: int = DEFAULT_SEED,
    feature_col: str = "feature",
    max_iter: int = KMEANS_MAX_ITER,
    tol: float = KMEANS_TOL,
    num_partitions: int = FIT_PARTITIONS,
    prepared: DataFrame | None = None,
):
    """Fits Euclidean K-Means (k-means|| start) on the feature arrays."""
    data = prepared if prepared is not None else _features_for_fit(features, feature_col, num_partitions)
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="groups")
    return km.fit(data)


def kmeans_segments(
    features: DataFrame,
    k: int = SEGMENT_COUNT,
    seed: int = DEFAULT_SEED,
    feature_col: str = "feature",
    max_iter: int = KMEANS_MAX_ITER,
    tol: float = KMEANS_TOL,
    num_partitions: int = FIT_PARTITIONS,
) -> DataFrame:
    """``(cust_id, groups)``: each customer's nearest centre of a fitted K-Means.

    The fitted input is checkpointed first: the fit passes over it about
    twenty times, and the assignment pass reads the same rows.  ``num_partitions`` is
    how many tasks share a pass; another number starts from other centres.
    """
    data = _features_for_fit(features, feature_col, num_partitions).checkpoint(eager=True)
    model = kmeans_model(features, k, seed, feature_col, max_iter, tol, prepared=data)
    return model.transform(data).select("cust_id", F.col("groups").cast("int").alias("groups"))


def kmeans_elbow(
    features: DataFrame,
    ks=range(2, SEGMENT_COUNT + 1),
    seed: int = DEFAULT_SEED,
    feature_col: str = "feature",
    max_iter: int = KMEANS_MAX_ITER,
    tol: float = KMEANS_TOL,
    parallelism: int = 4,
    num_partitions: int = FIT_PARTITIONS,
) -> DataFrame:
    """``(k, cost)``: sum of squared distances to the nearest fitted centre for each k.

    The input is checkpointed once and shared by all fits; fits run a few at a
    time so that small per-iteration jobs overlap.
    """
    data = _features_for_fit(features, feature_col, num_partitions).checkpoint(eager=True)

    def centres(k: int) -> np.ndarray:
        return np.array(kmeans_model(features, k, seed, feature_col, max_iter, tol, prepared=data).clusterCenters())

    ks = list(ks)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fitted = list(pool.map(centres, ks))
    return _costs(data, dict(zip(ks, fitted)))


def _costs(data: DataFrame, fitted: dict[int, np.ndarray]) -> DataFrame:
    """``(k, cost)`` of several sets of centres, in one pass over the vectors.

    The training cost that MLlib reports dates from before the last move of the centres.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            costs = []
            for centres in fitted.values():
                # The nearest centre by the product form, then its distance without the form's rounding.
                nearest = np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)
                costs.append(float(((vectors - centres[nearest]) ** 2).sum()))
            yield pa.RecordBatch.from_arrays([pa.array(list(fitted), pa.int32()), pa.array(costs)], ["k", "cost"])

    parts = data.select(vector_to_array("features").alias("features")).mapInArrow(sums, "k int, cost double")
    return parts.groupBy("k").agg(F.sum("cost").alias("cost"))


def segment_order_lines(segments: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Every order line of a segmented customer, labelled with the segment."""
    lines = order_items.filter(F.col("good_id").isNotNull()).select("ord_id", "good_id", "buy_num")
    return (
        lines.join(orders.select("ord_id", "cust_id"), "ord_id")
        .join(segments.select("cust_id", "groups"), "cust_id")
        .select("groups", "cust_id", "ord_id", "good_id", "buy_num")
    )


def segment_item_count(
    segments: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    purchases: DataFrame | None = None,
) -> DataFrame:
    """``(groups, good_id, group_buy_count)``: order lines per segment and good.

    ``purchases`` (lines per customer and good, as computed for the features)
    is reused when given, instead of joining the order lines again.
    """
    if purchases is not None:
        per_customer = purchases.select("cust_id", "good_id", "lines")
    else:
        per_customer = (
            order_items.filter(F.col("good_id").isNotNull())
            .select("ord_id", "good_id")
            .join(orders.select("ord_id", "cust_id").filter(F.col("cust_id").isNotNull()), "ord_id")
            .groupBy("cust_id", "good_id")
            .agg(F.count(F.lit(1)).alias("lines"))
        )
    return (
        per_customer.join(segments.select("cust_id", "groups"), "cust_id")
        .groupBy("groups", "good_id")
        .agg(F.sum("lines").alias("group_buy_count"))
    )


def _segment_rank():
    return F.row_number().over(
        Window.partitionBy("groups").orderBy(F.col("group_buy_count").desc(), F.col("good_id").asc())
    )


def segment_item_rank(counts: DataFrame) -> DataFrame:
    """Each good's 1-based position in its segment by lines (ties: smaller id).

    A full ranking sorts every good of a segment; the numbering is spread over
    range partitions so that one large segment is not sorted in one task.
    """
    order = [F.col("group_buy_count").desc(), F.col("good_id").asc()]
    ranked = group_row_number(counts.select("groups", "good_id", "group_buy_count"), ["groups"], order, name="rank")
    return ranked.select("groups", "good_id", "group_buy_count", "rank")


def segment_top_items(counts: DataFrame, n: int = SEGMENT_LIST_SIZE) -> DataFrame:
    """The ``n`` goods with most lines in each segment.

    ``row_number() <= n`` lets Spark keep only n rows per segment in every
    task before the shuffle, so no task ever holds a whole segment.
    """
    ranked = counts.select("groups", "good_id", "group_buy_count", _segment_rank().alias("rank"))
    return ranked.filter(F.col("rank") <= n)


def segment_fanout(
    segments: DataFrame,
    top: DataFrame,
    max_groups: int | None = None,
    n: int = SEGMENT_LIST_SIZE,
) -> DataFrame:
    """Each segment member with every good of its segment's list.

    When the number of segments is known (``max_groups``, e.g. the k of the
    clustering), the lists hold at most ``max_groups x n`` rows; such a bounded
    list is broadcast and the member side is never shuffled, however unevenly
    members spread over segments.  Otherwise adaptive execution decides from
    the measured size.
    """
    lists = top
    if max_groups is not None and max_groups * n <= MAX_BROADCAST_ROWS:
        lists = F.broadcast(top)
    return segments.select("groups", "cust_id").join(lists, "groups").select(
        "groups", "cust_id", "good_id", "group_buy_count", "rank"
    )
