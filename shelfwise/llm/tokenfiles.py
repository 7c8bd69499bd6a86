"""Token files: a corpus as range-coded token ids, in document order.

A token file is a folder of Parquet files whose rows are segments.  A segment holds
whole documents of together about eight million ids, cut into blocks that are coded
and checksummed on their own (see ``idcoder``), with the documents' ids and lengths beside them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.idcoder import BLOCK_IDS, LANES, Frequencies, decode_blocks, encode_blocks

SEGMENT_IDS = BLOCK_IDS * LANES
_SEGMENT = (
    "part int, segment int, n_ids long, docs array<long>, lengths array<long>, order0 binary, "
    "block_ids array<long>, checksums array<long>, codes array<binary>"
)
_SEGMENT_ARROW = pa.schema(
    [("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()), ("docs", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
     ("order0", pa.binary()), ("block_ids", pa.list_(pa.int64())), ("checksums", pa.list_(pa.int64())), ("codes", pa.list_(pa.binary()))]
)
_REMEMBERED = 150_000
_TEXTS_AT_ONCE = 256
#: White space other than single spaces and line feeds.
_UNEVEN = ("  ", " \n", "\n ", "\n\n", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"))


class TextEncoder:
    """Token ids of whole texts, remembering the ids of words met before.

    Byte-level vocabularies never join text across a single space or line feed between
    other signs, nor a letter with a digit or sign after it, so words can be encoded on their own.  A text
    with other or repeated white space goes to the tokenizer as a whole.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._line_feed = self._tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}  # words met before the last time that there were too many
        self._words = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^\x00-\x7F])| ?[^ \n]+|\n| ").findall

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint16) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``; those of an earlier generation are taken over, not encoded again."""
        self._known.update((w, self._older[w]) for w in words if w in self._older)
        rest = [w for w in words if w not in self._known]
        for space in (w for w in rest if w.isspace()):
            self._known[space] = self._encode([space])[0].tobytes()
        # Words go to the tokenizer as the lines of one text, which costs much less than a text each.
        lines = [w for w in rest if not w.isspace()]
        ids = self._encode(["\n".join(lines)])[0]
        ends = np.r_[2 * np.flatnonzero(ids == self._line_feed), 2 * len(ids)].tolist()
        code, start = ids.tobytes(), 0
        for word, end in zip(lines, ends, strict=bool(lines)):
            self._known[word] = code[start:end]
            start = end + 2

    def __call__(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            some = [t or "" for t in texts[at : at + _TEXTS_AT_ONCE]]
            uneven = [any(s in t for s in _UNEVEN) for t in some]
            whole = iter(self._encode([t for t, u in zip(some, uneven, strict=True) if u]))
            split = [[] if u else self._words(t) for t, u in zip(some, uneven, strict=True)]
            if len(self._known) > _REMEMBERED:
                self._known, self._older = {}, self._known
            self._learn(set(chain.from_iterable(split)).difference(self._known))
            ids_of = self._known.__getitem__
            for words, u in zip(split, uneven, strict=True):
                yield next(whole) if u else np.frombuffer(b"".join(map(ids_of, words)), np.uint16)


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per Python worker, which serves its later tasks too."""
    return TextEncoder(tokenizer_file)


def _segment(part: int, number: int, docs: list[int | None], ids: list[np.ndarray]) -> pa.RecordBatch:
    stream = np.concatenate(ids)
    order0 = Frequencies.of(stream)
    sizes, checksums, codes = zip(*encode_blocks(stream, order0), strict=True)
    row = {"part": part, "segment": number, "n_ids": len(stream), "docs": docs, "lengths": [len(x) for x in ids], "order0": order0.to_bytes()}
    return pa.RecordBatch.from_pylist([row | {"block_ids": sizes, "checksums": checksums, "codes": codes}], _SEGMENT_ARROW)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, order_by: Sequence[str | Column] = ("doc_id",), end_id: int = 0
) -> None:
    """Encode every whole text of ``docs`` and write the ids to the new folder ``path``.

    Documents follow each other in the order of ``order_by``, and of a hash of their text where that is equal;
    ``end_id`` ends each of them.
    A null text is empty: its document consists of ``end_id`` alone.  Repeated rows are
    written as often as they come, and columns other than ``doc_id``, ``text`` and those in
    ``order_by`` are ignored.  ``tokenizer_file`` is a byte-level vocabulary of the tokenizers
    library with ids below 65,536, in a folder that every machine has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = _encoder(tokenizer_file), TaskContext.get().partitionId()
        end, number, held, names, ids = np.array([end_id], np.uint16), 0, 0, [], []
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist()), strict=True):
                names.append(name)
                ids.append(np.concatenate([text, end]))
                held += len(ids[-1])
                if held >= SEGMENT_IDS:
                    yield _segment(part, number, names, ids)
                    number, held, names, ids = number + 1, 0, [], []
        if names:
            yield _segment(part, number, names, ids)

    keys = [*(F.col(c) if isinstance(c, str) else c for c in order_by), F.xxhash64("text")]
    names = [f"_k{i}" for i in range(len(keys))]
    rows = docs.select(F.col("doc_id").cast("long").alias("_doc"), F.col("text").alias("_text"), *(k.alias(n) for k, n in zip(keys, names, strict=True)))
    ordered = rows.repartitionByRange(*names).sortWithinPartitions(*names).select("_doc", "_text")
    ordered.mapInArrow(run, _SEGMENT).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: ``doc_id, part, segment, offset, ids``.

    ``ids`` are the document's ids as little-endian unsigned 32-bit integers, its end id included.
    The next two columns say in which segment it lies, and ``offset`` counts the ids before it there;
    :func:`add_starts` turns them into places in the whole file.  A damaged block is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            blocks = list(zip(row["block_ids"], row["checksums"], row["codes"], strict=True))
            stream = np.concatenate(decode_blocks(blocks, Frequencies.from_bytes(row["order0"]))).astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            for at in range(0, len(ends), 1000):
                part = slice(at, at + 1000)
                ids = pa.array([stream[a:b].tobytes() for a, b in zip(starts[part], ends[part], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[c]] * len(ids), pa.int32()) for c in ("part", "segment")]
                    + [pa.array(row["docs"][part], pa.int64()), pa.array(starts[part]), ids],
                    ["part", "segment", "doc_id", "offset", "ids"],
                )

    segments = spark.read.schema(_SEGMENT).parquet(path)
    return segments.mapInArrow(run, "part int, segment int, doc_id long, offset long, ids binary")


def add_starts(documents: DataFrame, path: str) -> DataFrame:
    """``documents`` of a token file with ``start``, the number of ids before it in the file, for its place in a segment.

    Columns are shuffled here, so ``ids`` are better used or dropped before.
    """
    segments = documents.sparkSession.read.schema(_SEGMENT).parquet(path)
    before = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)  # a row per eight million ids
    firsts = segments.select("part", "segment", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("_first"))
    placed = documents.join(firsts, ["part", "segment"]).withColumn("start", F.col("_first") + F.col("offset"))
    return placed.drop("part", "segment", "offset", "_first")
