"""Nearest vectors by cosine: a block join of query vectors with all vectors.

Both sides are rounded to 8-bit numbers, whose products come as whole tiles from one matrix
multiplication.  What rounding may change in a cosine is known for each vector, so a tile shows which
pairs can still be among the nearest.  Only those are computed again from the original vectors,
and a heap per query keeps the best.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import stored

_TILE = 1024, 4096
_PAIRS = 1 << 15
_LEVELS = 127
#: Products of this many pairs of 8-bit numbers add up exactly in single precision.
_EXACT = (1 << 24) // _LEVELS**2
_SLACK = 1e-5  # more than single precision can add to a cosine


@dataclass(frozen=True)
class Vectors:
    """Vectors of one length, as they are and rounded."""

    ids: np.ndarray
    original: np.ndarray
    norm: np.ndarray
    codes: np.ndarray  #: whole numbers from -127 to 127
    unit: np.ndarray  #: what a code of 1 stands for in the vector of length 1
    error: np.ndarray  #: length of the difference between that vector and its rounded form

    @staticmethod
    def of(ids: np.ndarray, original: np.ndarray) -> Vectors:
        scaled = original / np.abs(original).max(axis=1, keepdims=True)  # squares of huge or tiny numbers would not fit
        direction = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        unit = np.abs(direction).max(axis=1) / _LEVELS
        codes = np.rint(direction / unit[:, None]).astype(np.int8)
        error = np.linalg.norm(direction - codes * unit[:, None], axis=1)
        return Vectors(ids, scaled, np.sqrt((scaled * scaled).sum(axis=1)), codes, unit, error)


def by_length(ids: pa.Array, vectors: pa.Array) -> Iterator[Vectors]:
    """The vectors of a column, those of each length together."""
    lengths, ids = vectors.value_lengths().to_numpy(), ids.to_numpy()
    for length in np.unique(lengths):
        some = np.flatnonzero(lengths == length)
        numbers = vectors.take(pa.array(some)).flatten().to_numpy()
        yield Vectors.of(ids[some], numbers.astype(float).reshape(len(some), length))


def _rounded_cosines(a: Vectors, left: slice, b: Vectors, right: slice) -> np.ndarray:
    """Cosines of the rounded vectors."""
    products = 0
    for at in range(0, a.codes.shape[1], _EXACT):
        products = products + a.codes[left, at : at + _EXACT].astype(np.float32) @ b.codes[right, at : at + _EXACT].astype(np.float32).T
    return products * b.unit[right].astype(np.float32) * a.unit[left].astype(np.float32)[:, None]


class Nearest:
    """The ``k`` nearest vectors found so far for each query."""

    def __init__(self, queries: Vectors, k: int):
        self.queries, self.k = queries, k
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        self.last = np.full(len(queries.ids), -np.inf)  # the k-th cosine

    def add(self, found: Vectors) -> None:
        for i in range(0, len(self.queries.ids), _TILE[0]):
            for j in range(0, len(found.ids), _TILE[1]):
                self._add_tile(slice(i, i + _TILE[0]), found, slice(j, j + _TILE[1]))

    def _add_tile(self, left: slice, found: Vectors, right: slice) -> None:
        cosine = _rounded_cosines(self.queries, left, found, right)
        error = self.queries.error[left] + found.error[right].max() * (1 + self.queries.error[left]) + _SLACK
        needed = self.last[left].copy()
        young = np.flatnonzero(needed == -np.inf)
        if len(young) and cosine.shape[1] > self.k:
            # k others are at least this near; one more, as the query itself may be here.
            needed[young] = np.partition(cosine[young], -self.k - 1, axis=1)[:, -self.k - 1] - error[young]
        rows, columns = np.nonzero(cosine >= (needed - error)[:, None])
        for at in range(0, len(rows), _PAIRS):
            self._add_pairs(rows[at : at + _PAIRS] + left.start, found, columns[at : at + _PAIRS] + right.start)

    def _add_pairs(self, query: np.ndarray, found: Vectors, other: np.ndarray) -> None:
        cosine = (self.queries.original[query] * found.original[other]).sum(axis=1) / (self.queries.norm[query] * found.norm[other])
        near = (cosine >= self.last[query]) & (self.queries.ids[query] != found.ids[other])
        for q, c, vec_id in zip(query[near].tolist(), cosine[near].tolist(), found.ids[other[near]].tolist(), strict=True):
            heap = self.heaps[q]
            if len(heap) < self.k:
                heapq.heappush(heap, (c, -vec_id))
            else:
                heapq.heappushpop(heap, (c, -vec_id))
            if len(heap) == self.k:
                self.last[q] = heap[0][0]


def search(vectors: DataFrame, asks: Column, k: int = 5, queries_at_once: int = 16_384) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query vector: ``query_id, rank, vec_id, score``.

    ``vectors`` has the whole number ``vec_id`` and the numbers ``embedding``; other columns are ignored.  Its rows for
    which ``asks`` is true are the queries; every row with another id than the query's is a candidate.  The result is
    exact: ``score`` is the cosine in double precision, and equal ones rank by ``vec_id``.

    Vectors that are null, empty, zero, or hold nulls or non-finite numbers take no part, nor do rows without an
    id.  Only vectors of the same length are compared.  Of rows that share a ``vec_id`` and a vector one counts; of
    different query vectors with the same id, the smallest.

    Of equal vectors only the ``k + 1`` with the smallest ids can be among a query's nearest, so more are left out before
    the join, however many copies there are.  At most about ``queries_at_once`` queries go to the tasks at a time, each of which
    reads its own part of the vectors; the work grows with queries times vectors.
    """
    numbers = F.col("embedding").cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
    asked = rows.where(asks).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
    asked = stored(asked, "query_vectors")

    hashes = F.xxhash64("embedding"), F.xxhash64(F.lit(7), "embedding")
    rows = rows.select(F.col("vec_id").cast("long"), "embedding", *(h.alias(f"_hash{i}") for i, h in enumerate(hashes)))
    copy = F.dense_rank().over(Window.partitionBy("_hash0", "_hash1").orderBy("vec_id"))
    rows = rows.withColumn("_copy", copy).where(F.col("_copy") <= k + 1).dropDuplicates(["_hash0", "_hash1", "vec_id"])
    rows = stored(rows.select("vec_id", "embedding"), "candidate_vectors")

    passes = max(1, -(-asked.count() // queries_at_once))
    turn = F.pmod(F.xxhash64("vec_id"), F.lit(passes))
    found = reduce(DataFrame.unionByName, [_nearest(asked.where(turn == number), rows, k) for number in range(passes)])
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _nearest(asked: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score``: the ``k`` nearest vectors in each task's part of ``rows``."""
    table = asked.toArrow().combine_chunks()
    queries = {}
    if len(table):
        ids, numbers = (table.column(c).combine_chunks() for c in ("vec_id", "embedding"))
        queries = {q.original.shape[1]: q for q in by_length(ids, numbers)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = {length: Nearest(q, k) for length, q in queries.items()}
        for batch in batches:
            for some in by_length(*batch.columns):
                if some.original.shape[1] in nearest:
                    nearest[some.original.shape[1]].add(some)
        for each in nearest.values():
            count = [len(heap) for heap in each.heaps]
            pairs = [pair for heap in each.heaps for pair in heap]
            columns = np.repeat(each.queries.ids, count), np.array([-i for _, i in pairs], np.int64), np.array([c for c, _ in pairs], float)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return rows.mapInArrow(run, "query_id long, vec_id long, score double")
