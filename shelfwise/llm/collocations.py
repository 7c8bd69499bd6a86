"""Phrases whose words belong together: they occur nearly as often as their parts.

Phrases grow word by word from pairs, the most promising first.  A phrase that begins (or ends) with a pair is
never more frequent than the pair, while its first (or last) word alone is one of its parts; so the counts of a pair and its
words limit the score of everything that grows from it.  The frontier of pairs to grow from is widened until each
language has its full list among the phrases that score at least as much as the frontier's limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.textbatch import LOWER, Words, column_bytes, mix, word_blocks
from shelfwise.operators.numbering import group_row_number
from shelfwise.session import stored

_BREAKS = np.zeros(256, np.uint8)
_BREAKS[[0x20, 0x09]] = 1
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_SCALE = 2_000_000
_FILTER_BITS = 26
_AT_ONCE = 1 << 18  # words or phrases that a task adds up before it passes them on
UNKNOWN = "und"


class KeyFilter:
    """A set of 64-bit keys in ``2**26`` bits, whatever their number; it may hold a few keys more."""

    def __init__(self, keys: DataFrame):
        slot = F.col(keys.columns[0]).bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
        bits = keys.select(F.shiftright(slot, 6).alias("at"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
        table = bits.groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
        self.bits = np.zeros(1 << _FILTER_BITS - 6, np.uint64)
        self.bits[table["at"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slot = keys & np.uint64((1 << _FILTER_BITS) - 1)
        return self.bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1


def _pair_key(first: Column, second: Column) -> Column:
    return first.bitwiseXOR(F.shiftrightunsigned(second, 7))


def _pair_keys(word: np.ndarray) -> np.ndarray:
    """The same for every word and the one after it."""
    return word[:-1] ^ (word[1:] >> np.uint64(7))


def _texts(data: np.ndarray, place: np.ndarray, length: np.ndarray) -> pa.Array:
    ends = np.cumsum(length)
    at = np.repeat(place - (ends - length), length) + np.arange(int(length.sum()))
    return pa.LargeStringArray.from_buffers(len(place), pa.py_buffer(np.r_[0, ends].astype(np.int64)), pa.py_buffer(LOWER[data[at]]))


def _word_keys(lang: np.ndarray, block: Words) -> np.ndarray:
    """A key per language and word."""
    return mix(block.hash ^ lang[block.row])


def _languages(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).to_numpy().view(np.uint64)


def _count_words(docs: DataFrame, least: int) -> DataFrame:
    """``lang, key, word, n`` for words with ``n`` of ``least`` or more, and a row per language for all its words, without a key."""

    names = ["lang", "key", "word", "n"]

    def tally(parts: list[tuple[np.ndarray, ...]], data: np.ndarray) -> Iterator[pa.RecordBatch]:
        if parts:
            key, lang, place, length, n = (np.concatenate(c) for c in zip(*parts, strict=True))
            key, at, group = np.unique(key, return_index=True, return_inverse=True)
            n = np.bincount(group, n, len(key)).astype(np.int64)
            words = _texts(data, place[at], length[at]).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(lang[at].view(np.int64)), pa.array(key.view(np.int64)), words, pa.array(n)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, data = _languages(batch), column_bytes(batch.column(1))
            parts, size, total = [], 0, np.zeros(len(batch), np.int64)
            for block in word_blocks(batch.column(1), _BREAKS):
                key, at, n = np.unique(_word_keys(lang, block), return_index=True, return_counts=True)
                parts.append((key, lang[block.row[at]], block.place[at], block.length[at], n))
                total += np.bincount(block.row, minlength=len(batch))
                size += len(key)
                if size >= _AT_ONCE:
                    yield from tally(parts, data)
                    parts, size = [], 0
            yield from tally(parts, data)
            of, group = np.unique(lang, return_inverse=True)
            n = np.bincount(group, total, len(of)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(of.view(np.int64)), pa.nulls(len(of), pa.int64()), pa.nulls(len(of), pa.string()), pa.array(n)], names)

    counted = docs.mapInArrow(read, "lang long, key long, word string, n long").groupBy("lang", "key")
    return counted.agg(F.min("word").alias("word"), F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("key").isNull())


def _count_phrases(docs: DataFrame, least: int, lengths: range, frequent: KeyFilter, pairs: KeyFilter | None = None, grown: KeyFilter | None = None, before: KeyFilter | None = None) -> DataFrame:
    """``lang, phrase, n`` for phrases of ``lengths`` words with ``n`` of ``least`` or more; a phrase is an array of word keys.

    All words of a phrase must be ``frequent``, and all pairs in ``pairs``.  Its first or last pair must be in ``grown``, and
    neither in ``before``.
    """

    def found(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lang = _languages(batch)
        for block in word_blocks(batch.column(1), _BREAKS, context=lengths[-1] - 1):
            word = _word_keys(lang, block)
            known = frequent(word)
            joined = (block.run[1:] == block.run[:-1]) & known[1:] & known[:-1]
            if pairs is not None:
                key = _pair_keys(word)
                joined &= pairs(key)
                now, old = grown(key), before(key) if before is not None else np.zeros(len(key), bool)
            for length in lengths:
                count = len(word) - length + 1
                if count <= 0:
                    continue
                whole = joined[:count].copy()
                for k in range(1, length - 1):
                    whole &= joined[k : k + count]
                if pairs is not None:
                    ends = slice(count), slice(length - 2, length - 2 + count)
                    whole &= (now[ends[0]] | now[ends[1]]) & ~(old[ends[0]] | old[ends[1]])
                whole[: max(0, block.old - length + 1)] = False  # counted with the block before
                at = np.flatnonzero(whole)
                yield lang[block.row[at]], np.stack([word[at + k] for k in range(length)], axis=1)

    def tally(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for length in lengths:
            some = [p for p in parts if p[1].shape[1] == length]
            if not some:
                continue
            lang, words = (np.concatenate(c) for c in zip(*some, strict=True))
            key = words[:, 0]
            for k in range(1, length):
                key = mix(key ^ words[:, k] >> np.uint64(1)) + words[:, k]
            _, at, n = np.unique(key, return_index=True, return_counts=True)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * length, pa.int32()), pa.array(words[at].reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(lang[at].view(np.int64)), lists, pa.array(n)], ["lang", "phrase", "n"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in found(batch):
                held.append(part)
                size += len(part[0])
                if size >= _AT_ONCE:
                    yield from tally(held)
                    held, size = [], 0
        yield from tally(held)

    counted = docs.mapInArrow(read, "lang long, phrase array<long>, n long").groupBy("lang", "phrase")
    return counted.agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with ``l, r, score`` of their lowest-scoring cut; those with a part that ``counts`` lacks are left out."""
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("cut"))
    cuts = cuts.withColumns({"_left": F.slice("phrase", 1, F.col("cut")), "_right": F.slice("phrase", F.col("cut") + 1, F.size("phrase"))})
    for side, name in (("_left", "l"), ("_right", "r")):
        part = counts.select(F.col("phrase").alias("_part"), F.col("n").alias(name))
        cuts = cuts.join(part, F.col(side) == F.col("_part")).drop("_part", side)
    score = F.expr(f"({_SCALE} * CAST(n AS DECIMAL(28,0))) DIV CAST(l + r AS DECIMAL(28,0))")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("_lowest")
    scored = cuts.groupBy("lang", "phrase", "n").agg(lowest, F.count("*").alias("_cuts")).where(F.col("_cuts") == F.size("phrase") - 1)
    return scored.select("lang", "phrase", "n", "_lowest.l", "_lowest.r", "_lowest.score")


def _not_absorbed(scored: DataFrame, phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases that lie in a longer one at least ``percent`` % as frequent.

    Then a phrase longer by one word is at least as frequent, so only those are looked at.
    """
    longer = phrases.where(F.size("phrase") > 2)
    inside = F.array(F.slice("phrase", 1, F.size("phrase") - 1), F.slice("phrase", 2, F.size("phrase") - 1))
    longer = longer.select(F.explode(inside).alias("_inside"), F.col("n").alias("_n")).groupBy("_inside").agg(F.max("_n").alias("_n"))
    absorbed = F.expr(f"100 * CAST(_n AS DECIMAL(28,0)) >= {percent} * CAST(n AS DECIMAL(28,0))")
    return scored.join(longer, (F.col("phrase") == F.col("_inside")) & absorbed, "left_anti")


def _nth_largest(rows: DataFrame, value: str, n: int) -> DataFrame:
    """``_lang, floor``: each language's ``n``-th largest ``value``, 0 if it has fewer.

    Values go up to a million, so a language has at most that many rows in one place.
    """
    counts = rows.groupBy("lang", value).agg(F.count("*").alias("_rows"))
    reached = F.sum("_rows").over(Window.partitionBy("lang").orderBy(F.col(value).desc())) >= n
    return counts.select("lang", value, reached.alias("_reached")).groupBy(F.col("lang").alias("_lang")).agg(
        F.coalesce(F.max(F.when(F.col("_reached"), F.col(value))), F.lit(0)).alias("floor")
    )


def mine(docs: DataFrame, limit: int = 2000, least: int = 30, longest: int = 4, percent: int = 80, frontier: int = 16_000) -> DataFrame:
    """The ``limit`` phrases of each language that hold together best: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang``; other columns are ignored.  A null ``lang`` is ``und``, a null text is empty.  A-Z are
    lower-cased; words are parted by spaces and tabs, and no phrase reaches across a line end or one of ``.,;:!?``.

    A phrase has 2 to ``longest`` words and occurs ``a`` times, at least ``least``.  Cut in two, its parts occur
    ``l`` and ``r`` times; ``score`` is ``2000000 a // (l + r)`` for the cut where that is lowest, the first of
    these if several are.  ``n`` counts all words of the language.  A phrase is left out if it lies in a longer one that occurs at
    least ``percent`` % as often.  Equal scores rank by ``a``, then by the phrase.

    The counts cover all texts, however long.  Each widening of the frontier, which starts with ``frontier`` pairs per
    language and grows eightfold, reads the texts once more and counts only phrases that are new to it.  Words are told apart
    by 64-bit hashes.
    """
    language = F.coalesce("lang", F.lit(UNKNOWN))
    texts = docs.select(F.xxhash64(language).alias("lang"), "text")
    words = stored(_count_words(texts, least), "word_counts")
    known = words.where("key IS NOT NULL")
    frequent = KeyFilter(known.select("key"))
    pairs = stored(_count_phrases(texts, least, range(2, 3), frequent), "pair_counts")
    single = known.select("lang", F.array("key").alias("phrase"), "n")

    # The rarer word of a pair gives the higher limit, which then holds for phrases that begin and that end with it.
    limits = _scored(pairs, single).withColumn("bound", F.expr(f"({_SCALE} * CAST(n AS DECIMAL(28,0))) DIV CAST(LEAST(l, r) + n AS DECIMAL(28,0))"))
    limits = stored(limits.select("lang", "phrase", "bound"), "pair_limits")
    in_pairs, pair = KeyFilter(pairs.select(_pair_key(F.col("phrase")[0], F.col("phrase")[1]))), _pair_key(F.col("phrase")[0], F.col("phrase")[1])
    phrases, before = pairs, None
    while True:
        # A language with fewer pairs than the frontier takes has all its phrases counted.
        floors = stored(_nth_largest(limits, "bound", frontier), "score_floors")
        alive = limits.join(floors, F.col("lang") == F.col("_lang")).where("bound >= floor")
        grown = KeyFilter(alive.select(pair))
        more = _count_phrases(texts, least, range(3, longest + 1), frequent, in_pairs, grown, before)
        phrases = phrases.unionByName(stored(more, "phrase_counts"))
        scored = _not_absorbed(_scored(phrases, phrases.unionByName(single)), phrases, percent)
        found = stored(scored.join(floors, F.col("lang") == F.col("_lang")).where("score >= floor").drop("_lang"), "phrases")
        full = found.groupBy(F.col("lang").alias("_found")).agg(F.count("*").alias("found"))
        open_ = floors.join(full, F.col("_lang") == F.col("_found"), "left").where((F.col("floor") > 0) & (F.coalesce("found", F.lit(0)) < limit))
        if open_.isEmpty():
            break
        before, frontier = grown, frontier * 8

    lowest = _nth_largest(found, "score", limit)
    found = found.drop("floor").join(lowest, F.col("lang") == F.col("_lang")).where("score >= floor")
    spelled = found.select("*", F.posexplode("phrase").alias("_at", "_key")).join(known.select(F.col("key").alias("_word_key"), "word"), F.col("_key") == F.col("_word_key"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_at", "word"))), lambda w: w["word"]), " ")
    spelled = spelled.groupBy("lang", "phrase", F.col("n").alias("a"), "l", "r", "score").agg(text.alias("text"))
    best = group_row_number(spelled, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("text")], name="rank").where(F.col("rank") <= limit)
    names = docs.select(language.alias("name")).distinct().select("name", F.xxhash64("name").alias("_name"))
    totals = words.where("key IS NULL").select(F.col("lang").alias("_lang"), "n")
    best = best.join(names, F.col("lang") == F.col("_name")).join(totals, F.col("lang") == F.col("_lang"))
    return best.select(F.col("name").alias("lang"), F.col("rank").cast("long"), F.col("text").alias("phrase"), "a", "l", "r", "n", F.col("score").cast("long"))
