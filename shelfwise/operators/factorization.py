"""Matrix factorisation recall: explicit ALS on the click-log rating matrix.

Training uses MLlib's blocked ALS (two shuffles per iteration) with its lineage
checkpointed every few iterations to the session's checkpoint folder, so a lost
executor does not replay all previous iterations.  Recommendations are exact, in a
total order (score descending, then id), and flattened without a shuffle.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.best_items import best_items
from shelfwise.session import ensure_checkpoint_dir

ALS_RANK = 10
ALS_MAX_ITER = 20
ALS_REG = 0.01
ALS_CHECKPOINT_INTERVAL = 2
ALS_LIST_SIZE = 30
DEFAULT_SEED = 20200630
TRAIN_FRACTION = 0.8
# MLlib draws its starting factors block by block, so these numbers are part of the model.
ALS_USER_BLOCKS = 16
ALS_ITEM_BLOCKS = 4


def als_fit(
    ratings: DataFrame,
    rank: int = ALS_RANK,
    max_iter: int = ALS_MAX_ITER,
    reg_param: float = ALS_REG,
    checkpoint_interval: int = ALS_CHECKPOINT_INTERVAL,
    seed: int = DEFAULT_SEED,
    checkpoint_dir: str | None = None,
    num_blocks: int = ALS_USER_BLOCKS,
    num_item_blocks: int = ALS_ITEM_BLOCKS,
    implicit: bool = False,
) -> ALSModel:
    """Fits ALS to ``(uid, gid, score)`` ratings.

    Scores are ratings to predict or, if ``implicit``, strengths of interest with confidence 1 + score.

    ``checkpoint_dir`` (if given) becomes the context's checkpoint folder;
    otherwise the session's folder is used.  User factors are split into
    ``num_blocks`` blocks and item factors into ``num_item_blocks``.  Both change
    the fitted factors, so they depend neither on the cluster nor on the data; raise
    ``num_blocks`` for a shop whose users do not fit into memory in so few parts.
    """
    spark = ratings.sparkSession
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    else:
        ensure_checkpoint_dir(spark)
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        implicitPrefs=implicit,
        nonnegative=False,
        checkpointInterval=checkpoint_interval,
        seed=seed,
        userCol="uid",
        itemCol="gid",
        ratingCol="score",
        coldStartStrategy="drop",
    )
    als = als.setNumUserBlocks(num_blocks).setNumItemBlocks(num_item_blocks)
    return als.fit(ratings.select("uid", "gid", F.col("score").cast("float").alias("score")))


def factor_table(model: ALSModel) -> DataFrame:
    """``(side, id, factors)``: one row per user ('user') and item ('item') factor."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id"), F.col("features").alias("factors"))
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id"), F.col("features").alias("factors"))
    return users.unionByName(items)


def als_top_items(model: ALSModel, n: int = ALS_LIST_SIZE) -> DataFrame:
    """``(uid, gid, score, rank)``: each user's n best-scored items, rank 1..n."""
    return unfold_lists(als_top_lists(model, n), "uid")


def unfold_lists(lists: DataFrame, key: str) -> DataFrame:
    """One row per entry of :func:`als_top_lists`, whose users are named by ``key``."""
    return lists.select(key, F.posexplode("recs").alias("pos", "r")).select(
        key, F.col("r.gid").alias("gid"), F.col("r.score").alias("score"), (F.col("pos") + 1).alias("rank")
    )


def als_top_lists(model: ALSModel, n: int = ALS_LIST_SIZE) -> DataFrame:
    """``(uid, recs)``: each user's n best-scored items in order: score descending, ties by smaller ``gid``."""
    ensure_checkpoint_dir(model.userFactors.sparkSession)
    users = model.userFactors.select(F.col("id").alias("uid"), "features", F.lit(n).alias("wanted"))
    lists = best_items(model, users).checkpoint()
    settled, rest = lists.where("recs IS NOT NULL"), lists.where("recs IS NULL").select("uid")
    return settled if rest.isEmpty() else settled.unionByName(_lists_from_all_items(model, rest, n))


def _lists_from_all_items(model: ALSModel, users: DataFrame, n: int) -> DataFrame:
    """:func:`als_top_lists` of some users by trying every item.

    MLlib picks any of the items that tie for the last place, so users with such a tie are
    asked for more items until their list reaches below it.
    """
    items = model.itemFactors.count()
    score = F.col("recommendations")["rating"]
    tied = (F.size("recommendations") > n) & (score[n - 1] == score[F.size("recommendations") - 1])
    recs, asked = model.recommendForUserSubset(users, n + 1).withColumn("tied", tied).checkpoint(), n + 1
    settled = recs.where(~F.col("tied")).drop("tied")
    while asked < items and recs.where("tied").limit(1).count():
        asked = min(items, 2 * asked)
        recs = model.recommendForUserSubset(recs.where("tied").select("uid"), asked).withColumn("tied", tied).checkpoint()
        settled = settled.unionByName(recs.where(~F.col("tied")).drop("tied"))
    recs = settled.unionByName(recs.where("tied").drop("tied"))  # lists of all items, if any
    ordered = F.sort_array(F.transform("recommendations", lambda r: F.struct((-r["rating"]).alias("neg"), r["gid"].alias("gid"))))
    lists = F.transform(F.slice(ordered, 1, n), lambda r: F.struct(r["gid"].alias("gid"), (-r["neg"]).alias("score")))
    return recs.select("uid", lists.alias("recs"))


def flatten_recommendations(
    lists: DataFrame,
    user_col: str = "uid",
    list_col: str = "recs",
    item_field: str = "gid",
    score_field: str = "score",
) -> DataFrame:
    """One row per list element: user, item, score (double) and 1-based position."""
    exploded = lists.select(user_col, F.posexplode(list_col).alias("pos", "r"))
    return exploded.select(
        user_col,
        F.col(f"r.{item_field}").alias(item_field),
        F.col(f"r.{score_field}").cast("double").alias(score_field),
        (F.col("pos") + 1).cast("int").alias("rank"),
    )


def train_test_split(ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``split`` ('train' or 'test'), drawn per row from a seeded hash of its key.

    The draw depends only on (uid, gid) and the seed, not on partitioning or
    row order, so reruns and recomputations after a lost task agree.
    """
    draw = F.xxhash64(F.col("uid"), F.col("gid"), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    u = draw.cast("double") / F.lit(float(2**63))
    return ratings.withColumn("split", F.when(u < train_fraction, F.lit("train")).otherwise(F.lit("test")))


def als_holdout_eval(
    ratings: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
    **als_params,
) -> DataFrame:
    """Trains on the train split and scores the held-out rows.

    One row: train and test sizes, how many test rows could be scored (both
    ids seen in training), the RMSE of the model on them, and the RMSE of
    predicting the mean training rating on the same rows.
    """
    split = train_test_split(ratings, train_fraction, seed).checkpoint(eager=True)
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    model = als_fit(train, seed=seed, **als_params)
    mean = train.select(F.avg("score").alias("m"))
    scored = model.transform(test).select("score", "prediction")
    scored = scored.select("*", mean.scalar().alias("_mean"))
    sizes = split.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )
    metrics = scored.agg(
        F.struct(
            F.count(F.lit(1)).alias("scored_rows"),
            F.sqrt(F.avg(F.pow(F.col("score") - F.col("prediction"), 2))).alias("rmse"),
            F.sqrt(F.avg(F.pow(F.col("score") - F.col("_mean"), 2))).alias("mean_rmse"),
        )
    )
    return sizes.select("*", metrics.scalar().alias("_m")).select(
        "train_rows", "test_rows", "_m.scored_rows", "_m.rmse", "_m.mean_rmse"
    )
