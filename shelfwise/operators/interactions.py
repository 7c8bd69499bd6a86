"""Click-log interaction scores and the dense id dictionaries of the rating matrix.

Scores are weighted action counts per (customer, good), summed with a partial
aggregate (a crawler account or a best seller collapses to one row per task
before the shuffle).  Dense ids number distinct keys 1..n in key order with a
two-pass global numbering; ALS needs 32-bit ids whatever the business keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.clicklog import (
    ACTION_WEIGHTS,
    DEFAULT_ACTION_WEIGHT,
    action_weight,
    decimal_key,
    parse_lines,
    well_formed,
)
from shelfwise.operators.catalogue import on_sale_filter
from shelfwise.operators.numbering import global_row_number


def weighted_actions(
    lines: DataFrame,
    weights: Mapping[str, int] = ACTION_WEIGHTS,
    default: int = DEFAULT_ACTION_WEIGHT,
) -> DataFrame:
    """``(cust_id, good_id, weight)`` for every well-formed line with decimal keys."""
    parsed = well_formed(parse_lines(lines))
    events = parsed.select(
        decimal_key("cust_id").alias("cust_id"),
        decimal_key("good_id").alias("good_id"),
        action_weight("act", weights, default).alias("weight"),
    )
    return events.filter(F.col("cust_id").isNotNull() & F.col("good_id").isNotNull())


def action_weights(
    lines: DataFrame,
    weights: Mapping[str, int] = ACTION_WEIGHTS,
    default: int = DEFAULT_ACTION_WEIGHT,
) -> DataFrame:
    """``(act, weight)`` for every distinct action token of well-formed lines."""
    acts = well_formed(parse_lines(lines)).select("act").distinct()
    return acts.select("act", action_weight("act", weights, default).alias("weight"))


def score_events(events: DataFrame) -> DataFrame:
    """Sums weights per (customer, good) into a bigint ``score``."""
    return events.groupBy("cust_id", "good_id").agg(F.sum(F.col("weight").cast("bigint")).alias("score"))


def interaction_score(
    lines: DataFrame,
    weights: Mapping[str, int] = ACTION_WEIGHTS,
    default: int = DEFAULT_ACTION_WEIGHT,
) -> DataFrame:
    """``(cust_id, good_id, score)``: sum of action weights over all lines of a pair."""
    return score_events(weighted_actions(lines, weights, default))


def dense_item_ids(goods: DataFrame) -> DataFrame:
    """``(good_id, gid)``: catalogue goods numbered 1..n in ascending key order."""
    keys = on_sale_filter(goods).select("good_id").filter(F.col("good_id").isNotNull()).distinct()
    return global_row_number(keys, [F.col("good_id").asc()], name="gid")


def dense_user_ids(customs: DataFrame) -> DataFrame:
    """``(cust_id, uid)``: all customers, active or not, numbered 1..n by key."""
    keys = customs.select("cust_id").filter(F.col("cust_id").isNotNull()).distinct()
    return global_row_number(keys, [F.col("cust_id").asc()], name="uid")


def encode_ids(scores: DataFrame, user_ids: DataFrame, item_ids: DataFrame) -> DataFrame:
    """``(gid, uid, score)``; pairs with an unknown customer or good drop out."""
    return scores.join(item_ids, "good_id").join(user_ids, "cust_id").select("gid", "uid", "score")


def decode_ids(rows: DataFrame, user_ids: DataFrame, item_ids: DataFrame) -> DataFrame:
    """Adds ``cust_id`` and ``good_id`` to rows keyed by ``uid`` and ``gid``."""
    rest = [c for c in rows.columns if c not in ("uid", "gid")]
    return rows.join(user_ids, "uid").join(item_ids, "gid").select("cust_id", "good_id", *rest)


def rating_matrix(
    lines: DataFrame,
    customs: DataFrame,
    goods: DataFrame,
    user_ids: DataFrame | None = None,
    item_ids: DataFrame | None = None,
    weights: Mapping[str, int] = ACTION_WEIGHTS,
    default: int = DEFAULT_ACTION_WEIGHT,
) -> DataFrame:
    """``(uid, gid, score float)``: interaction scores over dense ids."""
    uids = user_ids if user_ids is not None else dense_user_ids(customs)
    gids = item_ids if item_ids is not None else dense_item_ids(goods)
    scores = interaction_score(lines, weights, default)
    return encode_ids(scores, uids, gids).select("uid", "gid", F.col("score").cast("float").alias("score"))
