"""Near-duplicate embeddings by sorted projection passes.

Each pass orders a label's vectors by a row of random hashes, written one after the other: the sides of
random planes on which a vector lies.  Vectors at a small angle agree on many of them and
come to lie close together in some pass, where each is compared with its neighbours.  Passes go on in every label
until they bring next to nothing new, so a crowded label gets more of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import components
from shelfwise.llm.groups import whole_groups
from shelfwise.operators.numbering import group_row_number
from shelfwise.session import ensure_checkpoint_dir

_HASHES = 62
_TILE = 1024


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors in double precision; shorter ones end in zeros."""
    length = np.diff(np.r_[0, np.cumsum(vectors.value_lengths().to_numpy(zero_copy_only=False))])
    rows = np.zeros((len(vectors), int(length.max(initial=0))))
    rows[np.arange(rows.shape[1]) < length[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _blocks_of_all(nodes: DataFrame, block: int) -> DataFrame:
    """Each kind's rows dealt into blocks of about ``block``, to be compared with all blocks of the kind."""
    sizes = nodes.groupBy(F.col("kind").alias("_kind")).agg(F.ceil(F.count("*") / block).alias("blocks"))
    rows = nodes.join(sizes, F.col("kind") == F.col("_kind")).withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    return rows.withColumns({"low": F.lit(0).cast("long"), "high": F.col("blocks") - 1})


def _blocks_in_order(nodes: DataFrame, passes: range, window: int, seed: int) -> DataFrame:
    """For each of ``passes``, each kind's rows in that order, cut into blocks of ``window``, to be compared with the blocks beside."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 1 << np.arange(_HASHES - 1, -1, -1)
        for batch in batches:
            rows = _matrix(batch.column(2))
            for number in passes:
                planes = np.random.default_rng([seed, number]).normal(size=(_HASHES, rows.shape[1])).T
                hashes = ((rows @ planes) > 0) @ powers
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([number] * len(rows), pa.int32()), pa.array(hashes)], ["kind", "node", "pass", "hashes"])

    projected = nodes.select("kind", "node", "vector").mapInArrow(run, "kind long, node long, pass int, hashes long")
    placed = group_row_number(projected, ["pass", "kind"], [F.col("hashes"), F.col("node")], name="at")
    own = F.floor((F.col("at") - 1) / window)
    placed = placed.select(F.xxhash64("kind", "pass").alias("kind"), F.col("node").alias("_node"), own.alias("own"))
    placed = placed.join(nodes.select("node", "copies", "vector"), F.col("node") == F.col("_node"))
    return placed.withColumns({"low": F.greatest(F.col("own") - 1, F.lit(0)), "high": F.col("own") + 1})


def _compared(rows: DataFrame, cosine: float) -> DataFrame:
    """``a, b, links``: how many vectors each ``a`` is near to, copies counted, and links ``a, b`` that join what is near.

    ``rows`` have their ``kind``, their ``own`` block and the blocks from ``low`` to ``high`` to compare it with; every pair of blocks is a task of
    its own.  A row of the result has either ``links`` or ``b``; an ``a`` has one row with ``links`` per task.  Of the links within
    a task only as many come out as it takes to hold its vectors together, so a crowd
    gives no more of them than it has members.
    """
    rows = rows.withColumn("other", F.explode(F.sequence("low", "high")))
    task = F.xxhash64("kind", F.least("own", "other"), F.greatest("own", "other"))
    rows = rows.select(task.alias("task"), "own", "other", "node", "copies", "vector").repartition("task").sortWithinPartitions("task", "own")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            task, own, other, node, copies = (c.to_numpy() for c in batch.columns[:5])
            unit, links, root = _matrix(batch.column(5)), np.zeros(len(node), np.int64), np.arange(len(node))
            edges = np.r_[0, np.flatnonzero(task[1:] != task[:-1]) + 1, len(task)]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                alone = own[a] == other[a]
                m = b if alone else a + int(np.searchsorted(own[a:b], max(own[a], other[a])))
                for i in range(a, m, _TILE):
                    for j in range(i if alone else m, b, _TILE):
                        left, right = slice(i, min(i + _TILE, m)), slice(j, min(j + _TILE, b))
                        near = unit[left] @ unit[right].T >= cosine
                        if i == j:
                            np.fill_diagonal(near, False)
                        if near.any():
                            links[left] += near @ copies[right]
                            if i != j:
                                links[right] += near.T @ copies[left]
                            _join(root, *(at + first for at, first in zip(np.nonzero(near), (i, j), strict=True)))
            linked, tied = np.flatnonzero(links), np.flatnonzero(root != np.arange(len(root)))
            none = pa.nulls(len(linked), pa.int64()), pa.nulls(len(tied), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), none[0], pa.array(links[linked])], ["a", "b", "links"])
            yield pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[root[tied]]), none[1]], ["a", "b", "links"])

    return rows.mapInArrow(run, "a long, b long, links long")


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the sets of ``a`` and ``b``, pair by pair; ``root`` holds the first member of each one's set."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def _groups_by_passes(nodes: DataFrame, cosine: float, passes: int, window: int, news: float, seed: int) -> DataFrame:
    """``node, component`` of vectors that verified links hold together, from as many rounds of ``passes`` as each kind needs.

    A kind is settled when at most the share ``news`` of a round's links joins what was apart before.
    """
    # Up to one window, a single pass compares all.
    large = nodes.groupBy(F.col("kind").alias("_kind")).count().where(F.col("count") > window).select("_kind").checkpoint()
    small = nodes.join(large, F.col("kind") == F.col("_kind"), "left_anti")
    links = _compared(_blocks_in_order(small, range(1), window, seed), cosine).where("b IS NOT NULL").select("a", "b").checkpoint()
    groups, start = components(links).checkpoint(), 0
    while not large.isEmpty():
        open_ = nodes.join(large, F.col("kind") == F.col("_kind"), "left_semi")
        turn = range(start, start + passes)
        found = _compared(_blocks_in_order(open_, turn, window, seed), cosine).where("b IS NOT NULL").select("a", "b").checkpoint()
        judged = found.join(nodes.select(F.col("node").alias("_node"), "kind"), F.col("a") == F.col("_node"))
        for side in ("a", "b"):
            known = groups.select(F.col("node").alias(f"_{side}"), F.col("component").alias(f"_of_{side}"))
            judged = judged.join(known, F.col(side) == F.col(f"_{side}"), "left")
        new = F.coalesce(F.col("_of_a") != F.col("_of_b"), F.lit(True)).cast("int")
        unsettled = judged.groupBy(F.col("kind").alias("_kind")).agg(F.avg(new).alias("new")).where(F.col("new") > news).select("_kind")
        # The first round has nothing to be judged by.
        large = unsettled.checkpoint() if start else large
        links = links.unionByName(found)
        groups, start = components(links).checkpoint(), start + passes
    return groups


def near_duplicates(
    vectors: DataFrame, cosine: float = 0.98, passes: int = 4, window: int = 4096, news: float = 0.01, exact: bool = False, block: int = 8192, seed: int = 29
) -> DataFrame:
    """Link vectors of the same label at a small angle: ``vec_id, n_links, component_id, kept``.

    Two vectors link if their labels are equal and not null and their cosine, in double precision, is
    at least ``cosine``.  ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable over links, and the vector with that id is ``kept``.  Vectors that
    are null, empty, zero, or hold nulls or non-finite numbers link with nothing, nor do vectors of different
    lengths.  Every row comes back once; columns besides ``vec_id``, ``label`` and ``embedding`` are ignored.

    Equal vectors are one row until the end, so any number of copies costs one comparison.  In each pass a vector is
    compared with at least ``window`` neighbours on either side.  Rounds of ``passes`` go on in a label until at most the share ``news`` of
    the links found joins what was apart; a near pair stays apart only if it misses all windows and no chain
    of other links joins it.  Within a component every two vectors are compared, so all its links are counted.

    With ``exact``, every two vectors of a label are compared instead, and no pair is missed; that work grows with the
    square of a label's vectors.  ``block`` is how many vectors a task then holds against as many others, here and within components; it
    does not change the result.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    numbers = F.col("embedding").cast("array<double>")
    usable = F.coalesce(
        F.col("label").isNotNull() & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0),
        F.lit(False),
    )
    kind = F.xxhash64(F.lit(1), "label", F.size("embedding"))
    marked = vectors.select("vec_id", "embedding", F.when(usable, kind).alias("kind"), F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(7), "embedding").alias("h2"))
    same = ["kind", "h1", "h2"]
    nodes = marked.where("kind IS NOT NULL").groupBy(same).agg(F.min(F.struct("vec_id", F.col("embedding").cast("array<double>").alias("vector"))).alias("first"), F.count("*").alias("copies"))
    nodes = nodes.select(*same, F.col("first.vec_id").cast("long").alias("node"), "first.vector", "copies").checkpoint()
    if exact:
        found = _compared(_blocks_of_all(nodes, block), cosine).checkpoint()
        groups = components(found.where("b IS NOT NULL").select("a", "b"))
    else:
        groups = _groups_by_passes(nodes, cosine, passes, window, news, seed)
        inside = nodes.drop("kind").join(groups.select(F.col("node").alias("_node"), F.col("component").alias("kind")), F.col("node") == F.col("_node"))
        found = _compared(_blocks_of_all(inside.drop("_node"), block), cosine)
    links = found.where("b IS NULL").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    settled = nodes.join(groups, "node", "left").join(links, "node", "left")
    settled = settled.select(
        *(F.col(c).alias(f"_{c}") for c in same), F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    joined = marked.join(settled, [F.col(c) == F.col(f"_{c}") for c in same], "left")
    component = F.coalesce("component", F.col("vec_id").cast("long"))
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
