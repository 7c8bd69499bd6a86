"""Take documents out of a table by their ids, and name columns beside its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir

BROADCAST_IDS = 500_000


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all columns of ``rows``."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in the only column of ``ids``; a null id stays.

    The ids are stored and counted.  Up to ``BROADCAST_IDS`` of them (4 MB) go to every task, so
    that texts stay where they are; beyond that both sides are shuffled.  The result is the same.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    name = free_name(docs, "removed_id")
    ids = ids.toDF(name).distinct().checkpoint()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, docs["doc_id"] == ids[name], "left_anti")
