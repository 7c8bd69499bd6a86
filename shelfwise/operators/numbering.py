"""Global 1-based row numbers without sending every row through one task.

``row_number() over (order by k)`` with no partition puts the whole input in
one task.  Instead the rows are range-partitioned on the sort key, sorted
inside each partition, tagged with (partition, position) and checkpointed, so
that the sampled range bounds cannot change between passes.  A small job then
counts rows per partition; each row's number is its partition's offset plus
its position.  Only one integer per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "rn",
    num_partitions: int | None = None,
    number_type: str = "int",
) -> DataFrame:
    """``df`` plus ``name``: the 1-based position in ``order_by`` order, no gaps.

    ``number_type`` is "int" or "bigint"; more rows than it can number are an error.

    ``order_by`` must be a total order on the rows (add a unique tie-break key)
    for the numbers to be reproducible.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = list(df.columns)
    tagged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    counts = dict(tagged.groupBy(part.alias("p")).count().collect())
    if not counts:
        return tagged.select(*cols, F.lit(None).cast(number_type).alias(name))
    offsets, running = [], 0
    for p in range(max(counts) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), (part + 1).cast("int"))
    number = offset + local + 1
    if number_type == "int" and running >= 2**31:
        raise OverflowError(f"{running} rows cannot be numbered in an int column; ask for bigint")
    return tagged.select(*cols, number.cast(number_type).alias(name))


def group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    name: str = "rn",
) -> DataFrame:
    """1-based position within each group, without sorting a whole group in one task.

    Rows are numbered globally in (group, order) order; each group's numbers
    then start again at 1 by subtracting the group's first number.  A group
    holding a large share of all rows is spread over many range partitions.
    """
    keyed = [F.col(c).asc() for c in group_cols] + list(order_by)
    numbered = global_row_number(df, keyed, name="_g", number_type="bigint")
    keys = [f"_k{i}" for i in range(len(group_cols))]
    starts = numbered.groupBy(*[F.col(c).alias(k) for c, k in zip(group_cols, keys)]).agg(
        F.min("_g").alias("_start")
    )
    cond = None
    for c, k in zip(group_cols, keys):
        eq = F.col(c).eqNullSafe(F.col(k))
        cond = eq if cond is None else cond & eq
    joined = numbered.join(starts, cond)
    return joined.select(*df.columns, (F.col("_g") - F.col("_start") + 1).cast("int").alias(name))
