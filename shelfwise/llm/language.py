"""Language identification with string kernels.

Two texts are as similar as the share of byte n-grams, of all lengths of a blended spectrum, that
both contain; how often they do doesn't count.  A Nystroem sketch describes each text by its
similarity to a few landmark texts, and one kernel ridge regression per language tells that language
from all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.textbatch import mix, text_pieces
from shelfwise.session import stored

UNKNOWN = "und"
GRAMS = (1, 2, 3, 4)
_BUCKET_BITS = 14
_ROWS_AT_ONCE = 512
_PARTS = 16
_LETTER = r"\p{L}"
_letter = regex.compile(_LETTER).search
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def presence(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, rows x buckets) blocks that mark which n-grams of ``GRAMS`` lengths each whole text has.

    A-Z are lower-cased, and n-grams are hashed to 2**14 buckets.
    """
    for at in range(0, len(texts), _ROWS_AT_ONCE):
        some = texts.slice(at, _ROWS_AT_ONCE)
        marks = np.zeros((len(some), 1 << _BUCKET_BITS), np.uint8)
        flat = marks.reshape(-1)
        for row, starts, data in text_pieces(some, overlap=max(GRAMS) - 1):
            data = _LOWER[data].astype(np.uint64)
            text = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(data)]))
            gram = np.zeros(len(data), np.uint64)
            for length in range(1, max(GRAMS) + 1):
                size = len(data) - length + 1
                if size <= 0:
                    break
                gram = gram[:size] * np.uint64(257) + data[length - 1 :] + np.uint64(1)
                if length in GRAMS:
                    inside = text[:size] == text[length - 1 :]
                    bucket = (mix(gram) >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
                    flat[((row + text[:size]) << _BUCKET_BITS | bucket)[inside]] = 1
        yield at, marks


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` (buckets x languages) turns marked n-grams into each language's regression value."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """A language and a score from 0 to 1 for each text; ``und`` and 0 for one without a letter."""
        found, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not self.languages:
            return found, score
        readable = [t is not None and _letter(t) is not None for t in texts.to_pylist()]
        for at, marks in presence(texts):
            norm = np.sqrt(np.maximum(marks.sum(axis=1, dtype=np.int64), 1))
            values = (marks.astype(np.float32) @ self.weights) / norm[:, None]
            best = values.argmax(axis=1)
            for k, language in enumerate(best):
                if readable[at + k]:
                    found[at + k] = self.languages[language]
                    score[at + k] = min(1.0, max(0.0, float(values[k, language])))
        return found, score


def _unit(marks: np.ndarray) -> np.ndarray:
    return marks / np.sqrt(np.maximum(marks.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def _unpacked(marks: pa.Array) -> np.ndarray:
    rows = np.frombuffer(b"".join(marks.to_pylist()), np.uint8)
    return np.unpackbits(rows.reshape(len(marks), -1), axis=1).astype(np.float32)


def _examples(docs: DataFrame, per_language: int, seed: int) -> DataFrame:
    """``marks, lang, place`` of at most ``per_language`` texts of each known language, chosen by hash."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, marks in presence(batch.column(0)):
                packed = pa.array([row.tobytes() for row in np.packbits(marks, axis=1)], pa.binary())
                yield pa.RecordBatch.from_arrays([packed, *(c.slice(at, len(packed)) for c in batch.columns[1:])], ["marks", "lang", "place"])

    place = F.xxhash64("doc_id", F.lit(seed))
    known = docs.where(F.col("lang").isNotNull() & F.rlike("text", F.lit(_LETTER)))
    first = known.select("doc_id", "lang", place.alias("place"))
    # The first of each part of a language, then the first of those: a frequent language does not meet in one task.
    for keys in (["lang", F.pmod("place", F.lit(_PARTS))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("place", "doc_id"))
        first = first.withColumn("rank", rank).where(F.col("rank") <= per_language).drop("rank")
    chosen = F.broadcast(first.select(F.col("doc_id").alias("_chosen")).distinct())  # per_language ids of each language at most
    texts = known.select("doc_id", "text", "lang").join(chosen, F.col("doc_id") == F.col("_chosen"), "left_semi")
    return texts.select("text", "lang", place.alias("place")).mapInArrow(mark, "marks binary, lang string, place long")


def train(docs: DataFrame, per_language: int = 400, seed: int = 3, landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """Fit on whole texts of ``docs`` with a known ``lang``: at most ``per_language`` of each, chosen by hash.

    Kernel ridge regression, one language against the rest, on the similarity to ``landmarks`` of these texts.  The executors
    add up the products of similarities; only those sums and the landmarks reach the driver.  A text's similarities are
    its marks times the landmarks' marks, so both steps fold into one matrix that scores a batch in one
    product.  Without any known language, every text will be ``und``.
    """
    order = ["place", "lang", "marks"]
    examples = stored(_examples(docs, per_language, seed), "language_examples")
    counts = {row["lang"]: row["count"] for row in examples.groupBy("lang").count().collect()}
    names = tuple(sorted(counts))
    if not names:
        return LanguageModel((), np.zeros((1 << _BUCKET_BITS, 0), np.float32))
    marked = examples.orderBy(*order).limit(landmarks).select("marks").toArrow()["marks"].combine_chunks()
    base = _unit(_unpacked(marked))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(base), len(base) + len(names)))
        for batch in (b.slice(at, _ROWS_AT_ONCE) for b in batches for at in range(0, len(b), _ROWS_AT_ONCE)):
            similar = (_unit(_unpacked(batch.column(0))) @ base.T).astype(float)
            languages = batch.column(1).to_pylist()
            answers = np.array([[name == n for n in names] for name in languages], float)
            # Each language weighs the same, however many examples it has.
            weighed = similar / np.array([[counts[name]] for name in languages])
            total += weighed.T @ np.concatenate([similar, answers], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    dealt = examples.repartition(_PARTS, "place").sortWithinPartitions(*order).select("marks", "lang")
    total = sum(np.frombuffer(row["total"]) for row in dealt.mapInArrow(add_up, "total binary").collect()).reshape(len(base), -1)
    system = total[:, : len(base)] + ridge * (base @ base.T) + 1e-9 * np.eye(len(base))
    return LanguageModel(names, (base.T @ np.linalg.lstsq(system, total[:, len(base) :], rcond=None)[0]).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text of ``docs``; only ``text`` is looked at.

    A null text, or one without a letter, is ``und`` with the score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, score = model.predict(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
