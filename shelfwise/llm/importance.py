"""Quality selection by importance resampling.

Two generative models over hashed n-grams are compared: one of the target text
(documents labelled good), one of the raw corpus.  A document's importance weight
is the ratio of its probabilities under both.  Adding Gumbel noise to the log
weights and taking the k largest draws k documents without replacement in
proportion to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfwise.llm.removal import free_name
from shelfwise.llm.textbatch import mix, text_pieces, token_hashes
from shelfwise.session import ensure_checkpoint_dir

BUCKETS = 1 << 14
LABELLED_ROWS = 20_000
_REPEAT = np.uint64(0x5851F42D4C957F2D)
_STEP = 1 << 20  # noisy weights are ranked in steps of 2**-20


def _ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bucket, text number) of each token and each pair of neighbouring tokens, in blocks.

    A token equal to one of the two before it counts as a sign of its own,
    "repeat", so that stuttering text looks alike whatever word it repeats.
    """
    last, before = -1, np.zeros(0, np.uint64)
    for row, starts, data in text_pieces(texts):
        token, text = token_hashes(starts, data)
        if row != last:
            before = before[:0]
        # A long text comes in pieces; the four tokens before show which of the next repeat, and what stands before them.
        old = len(before)
        token, text = np.r_[before, token], np.r_[np.zeros(old, np.int64), text]
        last, before = row, token[-4:].copy()
        repeat = np.zeros(len(token), bool)
        for back in (1, 2):
            repeat[back:] |= (token[back:] == token[:-back]) & (text[back:] == text[:-back])
        token = np.where(repeat, _REPEAT, token)
        inside = text[1:] == text[:-1]
        inside[: max(0, old - 1)] = False
        pairs = mix(token[:-1] * np.uint64(3) + token[1:])[inside]
        yield (np.r_[token[old:], pairs] >> np.uint64(64 - 14)).astype(np.int64), row + np.r_[text[old:], text[1:][inside]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        target = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), bool)
        for bucket, text in _ngrams(batch.column(0)):
            counts[0] += np.bincount(bucket, minlength=BUCKETS)
            counts[1] += np.bincount(bucket[target[text]], minlength=BUCKETS)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, counts[0][used], counts[1][used])], ["bucket", "raw", "target"])


def ngram_log_ratios(texts: DataFrame) -> np.ndarray:
    """log(target probability / raw probability) of each n-gram bucket.

    ``texts`` has ``text`` and the boolean ``target``; raw counts cover all rows.
    Each task sums its own counts first, so one row per bucket and task is shuffled
    and ``BUCKETS`` rows reach the driver, whatever the corpus size.
    """
    sums = texts.select("text", "target").mapInArrow(_count, "bucket long, raw long, target long")
    counts = np.zeros((2, BUCKETS))
    for bucket, raw, target in sums.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect():
        counts[:, bucket] = raw, target
    if not counts[1].any():
        return np.zeros(BUCKETS)
    raw_share = (counts[0] + 1) / (counts[0].sum() + BUCKETS)
    # Buckets that the target has hardly seen lean on the raw model instead of on zero.
    pull = 20.0
    target_share = (counts[1] + pull * raw_share * BUCKETS) / (counts[1].sum() + pull * BUCKETS)
    return np.log(target_share / raw_share)


def log_weights(docs: DataFrame, log_ratios: np.ndarray, keep: Sequence[str], name: str = "log_weight") -> DataFrame:
    """The columns ``keep`` of ``docs``, and each whole text's log importance weight as ``name``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(batch.num_rows)
            for bucket, text in _ngrams(batch.column(0)):
                total += np.bincount(text, log_ratios[bucket], len(total))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(total)], [*keep, name])

    kept = docs.select(*(F.col(f"`{c}`") for c in keep))
    schema = StructType([*kept.schema.fields, StructField(name, DoubleType())])
    # Numbered, as a column with a dot in its name cannot go to Python.
    return docs.select("text", *(F.col(f"`{c}`") for c in keep)).toDF(*(f"c{i}" for i in range(len(keep) + 1))).mapInArrow(score, schema)


def gumbel(key: Column | str, seed: int) -> Column:
    """Standard Gumbel noise drawn from a hash of ``key``, the same on every run."""
    bits = F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1))
    return -F.log(-F.log((bits + 0.5) / F.lit(float(1 << 52))))


def kth_largest(df: DataFrame, value: str, k: int, bins: int = 4096) -> int | None:
    """The k-th largest of the whole numbers in ``value``; None if there are fewer.

    Counts the values in ``bins`` equal ranges, then looks into the range that holds
    the k-th, until a range is one value wide.  The driver sees ``bins`` counts at most.
    """
    low, high, rows = df.agg(F.min(value), F.max(value), F.count(value)).first()
    if not 0 < k <= rows:
        return None
    while low < high:
        width = -(-(high - low + 1) // bins)
        part = F.expr(f"(`{value}` - {low}L) div {width}L")
        counts = df.where(F.col(value).between(low, high)).groupBy(part.alias("part")).count().collect()
        for part_no, count in sorted(counts, reverse=True):
            if k <= count:
                break
            k -= count
        low, high = low + part_no * width, min(high, low + (part_no + 1) * width - 1)
    return low


def _cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The log weight that parts labelled good from bad documents with the fewest errors in each class.

    Of equally good cuts the lowest counts, as a lost good document weighs more than a kept bad one.
    """
    if not len(bad) or not len(good):
        return -math.inf
    cuts = np.unique(np.r_[good, bad])
    lost = np.searchsorted(np.sort(good), cuts) / len(good)
    kept = 1 - np.searchsorted(np.sort(bad), cuts) / len(bad)
    cost = 3 * lost + kept
    best = int(np.flatnonzero(cost == cost.min())[0])
    return float(cuts[best] if best == 0 else (cuts[best] + cuts[best - 1]) / 2)


@dataclass(frozen=True)
class Selection:
    """Fitted n-gram models, and the noisy weight that the last document drawn has."""

    log_ratios: np.ndarray
    lowest: int | None
    seed: int

    def noisy(self, log_weight: str) -> Column:
        return F.col(log_weight) + gumbel("doc_id", self.seed)

    def drawn(self, log_weight: str) -> Column:
        return F.lit(False) if self.lowest is None else _ranked(self.noisy(log_weight)) >= self.lowest


def _ranked(noisy_weight: Column) -> Column:
    return F.round(noisy_weight * _STEP).cast("long")


def fit_selection(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 17, labelled_rows: int = LABELLED_ROWS) -> tuple[Selection, DataFrame]:
    """Fit both models and find the k-th largest noisy weight; also returns all documents' log weights.

    The target model and the size of the sample are fitted on at most ``labelled_rows`` labelled
    documents of each kind, chosen by a hash of their id; the raw model and the scores cover every document.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def sample(quality: int) -> DataFrame:
        rows = labels.where(F.col("quality") == quality).select(F.col("doc_id").alias("_id")).distinct()
        return rows.orderBy(F.xxhash64("_id", F.lit(seed)), "_id").limit(labelled_rows)

    chosen = sample(1).withColumn("_good", F.lit(True)).unionByName(sample(0).withColumn("_good", F.lit(False)))
    chosen = F.broadcast(chosen.groupBy("_id").agg(F.min("_good").alias("_good")))  # 2 * labelled_rows ids at most
    texts = docs.select(F.col("doc_id").alias("_doc"), "text").join(chosen, F.col("_doc") == F.col("_id"), "left")
    # One half of the sample fits the target model, the other finds the cut: text the model has seen weighs too much.
    fits = F.col("_good") & (F.xxhash64("_id") % 2 == 0)
    ratios = ngram_log_ratios(texts.select("text", F.coalesce(fits, F.lit(False)).alias("target")))
    scored = log_weights(docs, ratios, ["doc_id"]).checkpoint()
    if k is None:
        known = scored.join(chosen.where(F.xxhash64("_id") % 2 != 0), F.col("doc_id") == F.col("_id")).select("log_weight", "_good").collect()
        good, bad = (np.array([w for w, g in known if g is kind]) for kind in (True, False))
        k = scored.where(F.col("log_weight") >= F.lit(_cut(good, bad))).count()
    noisy = Selection(ratios, None, seed).noisy("log_weight")
    lowest = kth_largest(scored.select(_ranked(noisy).alias("rank")), "rank", k)
    return Selection(ratios, -(1 << 63) if lowest is None and k > 0 else lowest, seed), scored


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, **options) -> DataFrame:
    """Choose the documents that look like good text: ``doc_id, log_weight, noisy_weight, kept``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).
    ``k`` is how many documents to draw; by default as many as weigh at least what best parts
    labelled good from bad.  For the other options see :func:`fit_selection`.

    Every row of ``docs`` comes back once; other columns, whatever their names, are
    ignored.  A null or empty text has the log weight 0.  Documents with the same noisy
    weight at the cut are all kept.  Without labelled good documents all weights are 0, and without
    labelled documents of both kinds everything is kept, unless ``k`` says otherwise.
    """
    selection, scored = fit_selection(docs, labels, k, **options)
    return scored.select("doc_id", "log_weight", selection.noisy("log_weight").alias("noisy_weight"), selection.drawn("log_weight").alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, k: int | None = None, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`resample` keeps, with all their columns.

    Texts are scored again where they lie, which costs less than to shuffle them to their scores.
    """
    selection, _ = fit_selection(docs, labels, k, **options)
    name = free_name(docs, "log_weight")
    return log_weights(docs, selection.log_ratios, docs.columns, name).where(selection.drawn(name)).drop(name)
