"""Mix sources to target weights with shares that change over training time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.removal import free_name
from shelfwise.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
Schedule = Sequence[tuple[float, float]]
#: By weight: how strongly a source is drawn on at each moment from 0 (start) to 1 (end of training), linear in between.
SCHEDULES: Mapping[int, Schedule] = {1: ((0, 1.5), (1, 0.5)), 2: ((0, 1), (1, 1)), 3: ((0, 0.5), (1, 1.5))}
_RANGE_BITS = 10


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Words to take from each source: ``source, source_size, weight, target``.

    ``sizes`` has a row per source with its ``source_size``.  Sources in code point order,
    null last, get ``weights`` in turn and share the sum of all sizes by weight.  A target
    stops at ``most`` times its source's size, and the others share the excess by weight
    until none is above its limit.  That is the one level of words per unit of weight at which the
    targets add up, and with the sources sorted by the level where they reach their limit,
    running sums give it directly.  One row per source meets in one task here.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
    full_at = F.col("source_size") * most / F.col("weight")
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(F.col("source_size") * most).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("full_at", full_at).withColumn("level", level)
    settled = F.coalesce(F.max(F.when(F.col("full_at") >= F.col("level"), F.col("level"))).over(everything), F.lit(0.0))
    return levels.select("source", "source_size", "weight", (F.least("full_at", settled) * F.col("weight")).alias("target"))


def _moment(demand: Column, schedule: Schedule) -> Column:
    """The time by which the schedule has asked for the share ``demand`` of a source's words."""
    areas = [(t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False)]
    before, moment = sum(areas), F.lit(float(schedule[-1][0]))
    wanted = demand * before
    for (t0, w0), (t1, w1), area in reversed(list(zip(schedule, schedule[1:], areas, strict=False))):
        before -= area
        if area > 0:
            part, slope = F.greatest(wanted - before, F.lit(0.0)), (w1 - w0) / (t1 - t0)
            root = F.sqrt(F.greatest(w0 * w0 + 2 * slope * part, F.lit(0.0)))
            here = F.lit(float(t0)) + F.coalesce(F.try_divide(2 * part, w0 + root), F.lit(0.0))
            moment = F.when(wanted <= before + area, here).otherwise(moment)
    return moment


def _laid_out(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``rows`` plus ``start``: the summed ``size`` of the rows before it in its group, in the order of ``place``.

    ``place`` is a hash from 0 up to 2**63.  Sums run over its ranges first and then within each
    range, so that no group has to fit in one task.
    """
    keys, before = [*groups, "_range"], (Window.unboundedPreceding, -1)
    # Dealt anew, as rows that a join has dealt by group alone would stay together.
    rows = rows.withColumn("_range", F.shiftright("place", 63 - _RANGE_BITS)).repartition(*keys)
    ranges = rows.groupBy(keys).agg(F.sum("size").alias("_size"))
    first = F.coalesce(F.sum("_size").over(Window.partitionBy(*groups).orderBy("_range").rowsBetween(*before)), F.lit(0))
    inside = F.coalesce(F.sum("size").over(Window.partitionBy(*keys).orderBy("place", "doc_id").rowsBetween(*before)), F.lit(0))
    laid = rows.withColumn("_inside", inside).join(ranges.select(*keys, first.alias("_first")), keys)
    return laid.withColumn("start", F.col("_first") + F.col("_inside")).drop("_range", "_inside", "_first")


def plan_mix(
    docs: DataFrame, weights: Sequence[int] = (1, 2, 3), schedules: Mapping[int, Schedule] = SCHEDULES, most: int = 3, seed: int = 23, rounds: int = 3
) -> DataFrame:
    """When each document is trained on: ``doc_id, size, source_size, target, positions``.

    A document's ``size`` is its number of words.  Every document of a source is taken as often
    as its target holds the whole source; a random choice, fixed by hashes, fills the rest: each
    of ``rounds`` passes takes documents in turn until the next does not fit, and the next pass
    fills the gap with shorter ones; the last pass also takes a document that ends nearer to the target
    than the one before.  The copies taken lie end to end in the source's
    demand; the source's schedule turns a place there into a training time from 0 to 1.
    ``positions`` has the time of each copy.

    Rows that share a ``doc_id`` are one document.  Null, empty and blank texts have the size 0 and
    no position.  ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id").agg(F.min("source").alias("source"), F.sum("size").alias("size"))
    rows = rows.withColumn("place", F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)).checkpoint()
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most).withColumnRenamed("source", "_source")
    numbered = targets.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    rows = rows.join(numbered, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source").withColumn("copies", whole.cast("int"))
    rows = rows.withColumn("more", F.lit(False)).checkpoint()
    for k in range(rounds):
        reach = 2 if k == rounds - 1 else 1
        taken = F.sum(F.col("size") * (F.col("copies") + F.col("more").cast("int")))
        gaps = rows.groupBy("source_no").agg((F.first("target") - taken).alias("gap"))
        open_rows = rows.join(gaps, "source_no").where(~F.col("more") & F.col("size").between(1, F.col("gap") * reach) & (F.col("copies") < most))
        chosen = _laid_out(open_rows, ["source_no"]).where(F.col("start") + F.col("size") / reach <= F.col("gap"))
        chosen = chosen.select("doc_id", F.lit(True).alias("_chosen"))
        rows = rows.join(chosen, "doc_id", "left").withColumn("more", F.col("more") | F.col("_chosen").isNotNull()).drop("_chosen").checkpoint()
    rows = rows.withColumn("copies", F.when(F.col("size") > 0, F.col("copies") + F.col("more").cast("int")).otherwise(0)).drop("more")

    turns = rows.where("copies > 0").select("*", F.explode(F.sequence(F.lit(1), "copies")).alias("turn"))
    turns = _laid_out(turns, ["source_no", "turn"])
    passes = turns.groupBy("source_no", "turn").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source_no").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    passes = passes.select("source_no", "turn", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before"), F.sum("_words").over(Window.partitionBy("source_no")).alias("_all"))
    demand = (F.col("_before") + F.col("start") + F.col("size") / 2) / F.col("_all")
    moment = F.lit(None).cast("double")
    for weight in weights:
        moment = F.when(F.col("weight") == weight, _moment(demand, schedules[weight])).otherwise(moment)
    timed = turns.join(passes, ["source_no", "turn"]).groupBy("doc_id").agg(F.array_sort(F.collect_list(moment)).alias("positions"))
    none = F.array().cast("array<double>")
    return rows.join(timed, "doc_id", "left").select("doc_id", "size", "source_size", "target", F.coalesce("positions", none).alias("positions"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in training order, as often as :func:`plan_mix` takes them.

    Rows are range-partitioned and sorted by training time, so reading the written files in
    order follows the curriculum.  All columns of ``docs`` are kept and none is added.
    """
    key, at = free_name(docs, "mix_id"), free_name(docs, "mix_at")
    plan = plan_mix(docs, **options).select(F.col("doc_id").alias(key), F.explode("positions").alias(at))
    mixed = docs.join(plan, F.col("doc_id") == F.col(key))
    return mixed.repartitionByRange(at).sortWithinPartitions(at, key).drop(at, key)
