"""Ranked search for the documents that share the most telling words with each query text.

Every query word has a list of the documents that hold it, by falling impact on the score.  The Best
Position Algorithm reads the lists from the top, looks each new document up in all lists directly, and
notes every position it has seen.  The first position not seen in each list limits what any unseen document
can score; reading stops as soon as that is less than the last score that counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.textbatch import word_blocks
from shelfwise.session import stored

#: A word is a run of letters, digits and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BREAKS = np.ones(256, np.uint8)
_BREAKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Entries of the lists are whole numbers of three fields, so that plain sorting orders them.
_FIELD = np.uint64(20)
_MASK = np.uint64((1 << 20) - 1)
_ROWS = 1 << 16


def _postings(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """``doc_id, n, words, times``: how many words a document has, and how often it has those with ``hashes``."""
    order = np.argsort(hashes)
    known = hashes[order]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, keys, times = np.zeros(len(batch), np.int64), [], []
            for block in word_blocks(batch.column(1), _BREAKS):
                n += np.bincount(block.row, minlength=len(batch))
                at = np.minimum(np.searchsorted(known, block.hash), len(known) - 1)
                found = known[at] == block.hash
                key, count = np.unique(block.row[found] << 32 | order[at[found]], return_counts=True)
                keys.append(key)
                times.append(count)
            # A long text comes in several blocks.
            key, place = np.unique(np.concatenate(keys or [n[:0]]), return_inverse=True)
            count = np.bincount(place, np.concatenate(times or [n[:0]]), len(key)).astype(np.int64)
            edges = pa.array(np.searchsorted(key >> 32, np.arange(len(batch) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(edges, pa.array(c)) for c in ((key & 0xFFFFFFFF).astype(np.int32), count)]
            out = pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), *lists], ["doc_id", "n", "words", "times"])
            yield out.filter(pa.array(n > 0))

    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(read, "doc_id long, n long, words array<int>, times array<long>")


class ImpactLists:
    """The lists of some documents, for reading by falling impact and for looking documents up."""

    def __init__(self, rows: np.ndarray, words: np.ndarray, impacts: np.ndarray):
        words, rows = words.astype(np.uint64), rows.astype(np.uint64)
        self.ranked = np.sort((words << _FIELD | _MASK - impacts.astype(np.uint64)) << _FIELD | rows)
        word = self.ranked >> (_FIELD + _FIELD)
        first = np.searchsorted(word, word)
        position = np.arange(len(word)) - first
        self.direct = np.sort((word << _FIELD | self.ranked & _MASK) << _FIELD | position.astype(np.uint64))

    def ends(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's list begins and ends in ``ranked``."""
        key = words.astype(np.uint64) << (_FIELD + _FIELD)
        return np.searchsorted(self.ranked, key), np.searchsorted(self.ranked, key + (np.uint64(1) << (_FIELD + _FIELD)))

    def impact(self, at: np.ndarray) -> np.ndarray:
        return (_MASK - (self.ranked[at] >> _FIELD & _MASK)).astype(np.int64)

    def look_up(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word's list has each row, and at which position."""
        key = words.astype(np.uint64)[:, None] << _FIELD | rows.astype(np.uint64)
        entry = self.direct[np.minimum(np.searchsorted(self.direct, key << _FIELD), len(self.direct) - 1)]
        return entry >> _FIELD == key, (entry & _MASK).astype(np.int64)


def best_positions(lists: ImpactLists, words: np.ndarray, weights: np.ndarray, ids: np.ndarray, top: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """``top`` (scores and ids, best first) after the documents of ``lists`` have been searched for ``words``."""
    begin, end = lists.ends(words)
    some = end > begin
    if not some.any():
        return top
    begin, end, words, weights = begin[some], end[some], words[some], weights[some]
    # One place per position of each list, and one after its end that is never seen.
    base = np.r_[0, np.cumsum(end - begin + 1)[:-1]]
    unseen = np.ones(int((end - begin + 1).sum()), bool)
    known, best = np.zeros(len(ids), bool), np.zeros(len(words), np.int64)
    depth, step = 0, 16
    while True:
        at = begin[:, None] + np.arange(depth, depth + step)
        met = np.zeros(len(ids), bool)
        met[(lists.ranked[at[at < end[:, None]]] & _MASK).astype(np.int64)] = True
        rows = np.flatnonzero(met & ~known)
        known[rows] = True
        held, position = lists.look_up(words, rows)
        unseen[(base[:, None] + position)[held]] = False
        impact = lists.impact(np.where(held, begin[:, None] + position, 0)) * held
        score = weights @ impact
        counts = score >= (top[0][k - 1] if len(top[0]) == k else 1)
        if counts.any():
            score, doc = np.r_[top[0], score[counts]], np.r_[top[1], ids[rows[counts]]]
            order = np.lexsort((doc, -score))[:k]
            top = score[order], doc[order]
        best += [int(unseen[a:].argmax()) for a in base + best]
        open_ = begin + best < end
        limit = int(weights[open_] @ lists.impact((begin + best)[open_]))
        if not open_.any() or len(top[0]) == k and top[0][-1] > limit:
            return top
        depth, step = depth + step, step * 2


def search(docs: DataFrame, queries: DataFrame, k: int = 10, queries_at_once: int = 10_000) -> DataFrame:
    """The ``k`` documents that score highest for each query: ``item_id, rank, doc_id, score``.

    ``docs`` has the whole number ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other columns are
    ignored.  Words are compared with A-Z lower-cased.  A word weighs ``floor(1000 ln((2N+2) / (2df+1)))``, with N
    documents that have words and df that have this one, and counts ``10**9 tf // (1000 tf + 8m)`` times its
    weight, where tf is how often the document has it and m, ``10 + 90 n N // L``, grows with the document's
    length n against the mean L / N.  Equal scores rank by ``doc_id``; documents with the score 0 are left out.

    Null texts have no words, documents without a ``doc_id`` take no part, and each repeated row is a document of its
    own.  Queries with the same ``item_id`` are one, with the words of all; one without known words has no rows.
    Words are told apart by 64-bit hashes.

    Documents stay where they are: each task searches its own, and only its best ``k`` per query are compared with
    those of other tasks.  About ``queries_at_once`` queries go to every task; more take several passes.
    """
    text = F.translate("text", _UPPER, _LOWER)
    terms = queries.select("item_id", F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word")).distinct()
    terms = stored(terms, "query_words")
    passes = -(-terms.select("item_id").distinct().count() // queries_at_once)
    turn = F.pmod(F.xxhash64("item_id"), F.lit(max(1, passes)))
    found = [_search(docs, terms.where(turn == number), k) for number in range(passes)]
    return reduce(DataFrame.unionByName, found or [terms.where("false").selectExpr("item_id", "0 AS rank", "0L AS doc_id", "0L AS score")])


def _search(docs: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    numbered = terms.select(F.dense_rank().over(Window.orderBy("item_id")).alias("query"), "item_id", "word")
    pairs = numbered.select("query", "word").toPandas()
    words, word = np.unique(pairs["word"].to_numpy(object), return_inverse=True)
    hashes = np.concatenate([b.hash for b in word_blocks(pa.array(words, pa.string()), _BREAKS)])
    postings = stored(_postings(docs, hashes), "postings")

    total = postings.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(1)).alias("words")).first()
    held = postings.select(F.explode("words").alias("word")).groupBy("word").count().toPandas()
    weights = np.zeros(len(words), np.int64)
    weights[held["word"]] = [math.floor(1000 * math.log((2 * total.docs + 2) / (2 * df + 1))) for df in held["count"]]
    order = np.argsort(pairs["query"].to_numpy(), kind="stable")
    asked = np.split(word[order], np.flatnonzero(np.diff(pairs["query"].to_numpy()[order])) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = np.zeros(0, np.int64)
        tops = [(empty, empty)] * len(asked)
        for batch in (b.slice(at, _ROWS) for b in batches for at in range(0, len(b), _ROWS)):
            ids, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            row = np.repeat(np.arange(len(ids)), batch.column(2).value_lengths().to_numpy())
            tf = batch.column(3).flatten().to_numpy()
            length = 10 + 90 * n * total.docs // total.words
            lists = ImpactLists(row, batch.column(2).flatten().to_numpy(), 10**9 * tf // (1000 * tf + 8 * length[row]))
            if len(lists.ranked):
                tops = [best_positions(lists, w, weights[w], ids, top, k) for w, top in zip(asked, tops, strict=True)]
        query = np.repeat(np.arange(1, len(asked) + 1), [len(t[0]) for t in tops])
        score, doc = (np.concatenate([t[i] for t in tops]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(doc), pa.array(score)], ["query", "doc_id", "score"])

    found = postings.mapInArrow(run, "query int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id"))
    names = numbered.select(F.col("query").alias("_query"), "item_id").distinct()
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.join(F.broadcast(names), F.col("query") == F.col("_query")).select("item_id", "rank", "doc_id", "score")
