"""Near-duplicate documents by SimHash, linked through a Gray-order hierarchical index.

A fingerprint has one bit per position of the shingles' 64-bit hashes: 1 if set
in over half of them.  Fingerprints that differ in few bits belong to similar texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import components
from shelfwise.llm.groups import whole_groups
from shelfwise.session import ensure_checkpoint_dir

_SHINGLES_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a whole text.

    A-Z are lower-cased; words end at ASCII white space; shingles are runs of
    ``shingle_words`` words, repeats included.  A shorter text is one shingle.  A text
    without a word, or null, has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    ones, total, digest = np.zeros(64, np.int64), 0, xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), seed) for s in shingles), np.uint64)
    for at in range(0, len(hashes), _SHINGLES_AT_ONCE):
        part = hashes[at : at + _SHINGLES_AT_ONCE]
        bits = np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(part)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id`` and its SimHash as the signed long ``code``, from whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter((fingerprint(t.as_py(), shingle_words, seed) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, code long")


def _gray_rank(code: np.ndarray) -> np.ndarray:
    """Position of a code in Gray order, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code ^ (code >> np.uint64(shift))
    return code


def _range_tables(values: np.ndarray, join: np.ufunc) -> list[np.ndarray]:
    """``join`` over each run of 1, 2, 4, ... neighbours, from which any run's value follows."""
    tables = [values]
    while 2 ** len(tables) <= len(values):
        last, half = tables[-1], 2 ** (len(tables) - 1)
        tables.append(join(last[:-half], last[half:]))
    return tables


def near_pairs(code: np.ndarray, group: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i < j) of codes of one group that differ in ``bits`` bits at most.

    ``code`` is sorted by group and Gray rank.  A node of the index is a run of
    neighbours, halved down to single codes; the bits on which all its codes
    agree are factored out into the node.  Two nodes are compared in the bits that
    both have factored out, and all pairs below them are dropped together once more
    than ``bits`` of these differ.  Only surviving nodes are halved.
    """
    if not len(code):
        return
    ands, ors = _range_tables(code, np.bitwise_and), _range_tables(code, np.bitwise_or)

    def shared(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        level = np.frexp((end - start).astype(float))[1] - 1
        all_ones, any_ones = np.empty(len(start), np.uint64), np.empty(len(start), np.uint64)
        for k in np.unique(level):
            at = level == k
            left, right = start[at], end[at] - (1 << int(k))
            all_ones[at] = ands[k][left] & ands[k][right]
            any_ones[at] = ors[k][left] | ors[k][right]
        return all_ones, all_ones | ~any_ones  # the pattern, and the bits on which it holds

    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    last = np.r_[first[1:], len(group)]
    many = last - first > 1
    stack = [np.stack([first[many], last[many], first[many], last[many]])]
    while stack:
        nodes = stack.pop()
        if nodes.shape[1] > _PAIRS_AT_ONCE:
            stack += np.array_split(nodes, -(-nodes.shape[1] // _PAIRS_AT_ONCE), axis=1)
            continue
        a, a_end, b, b_end = nodes
        (ones_a, on_a), (ones_b, on_b) = shared(a, a_end), shared(b, b_end)
        near = np.bitwise_count((ones_a ^ ones_b) & on_a & on_b) <= bits
        a, a_end, b, b_end = nodes[:, near]
        leaf = (a_end - a == 1) & (b_end - b == 1)
        pair = leaf & (a < b)
        if pair.any():
            yield a[pair], b[pair]
        a, a_end, b, b_end = (x[~leaf] for x in (a, a_end, b, b_end))
        if not len(a):
            continue
        a_mid, b_mid = (a + a_end + 1) // 2, (b + b_end + 1) // 2
        parts = np.concatenate(
            [np.stack(x) for x in ((a, a_mid, b, b_mid), (a, a_mid, b_mid, b_end), (a_mid, a_end, b, b_mid), (a_mid, a_end, b_mid, b_end))], axis=1
        )
        real = (parts[0] < parts[1]) & (parts[2] < parts[3]) & (parts[0] <= parts[2])
        stack.append(parts[:, real])


def _spanning_links(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """For each code that has a near one in its group, a link to the smallest node tied to it there."""

    for batch in whole_groups(batches):
        group, code, node = (c.to_numpy() for c in batch.columns)
        code = code.view(np.uint64)
        order = np.lexsort((_gray_rank(code), group))
        code, group, node = code[order], group[order], node[order]
        label = node.copy()
        pairs = [np.stack(p) for p in near_pairs(code, group, bits)]
        if pairs:
            i, j = np.concatenate(pairs, axis=1)
            while True:
                low = np.minimum(label[i], label[j])
                if (low == label[i]).all() and (low == label[j]).all():
                    break
                np.minimum.at(label, i, low)
                np.minimum.at(label, j, low)
        tied = label != node
        yield pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(label[tied])], ["a", "b"])


def near_code_links(codes: DataFrame, bits: int = 2, blocks: int = 8) -> DataFrame:
    """Links ``a, b`` that tie together the nodes of all codes within ``bits`` differing bits.

    ``codes`` has distinct longs ``code``, each with its ``node``.  The 64 bits fall into
    ``blocks`` blocks; codes that differ in ``bits`` bits agree on all but ``bits`` blocks.  So
    for every choice of that many blocks to ignore, codes meet in an upper node made of the
    other bits, and each upper node is searched as an index of its own.  No near pair is
    missed.  A group holds as many codes as the ignored bits have values at most
    (65,536 for 2 bits and 8 blocks), however many copies the corpus has.
    """
    width = 64 // blocks
    masks = []
    for ignored in combinations(range(blocks), bits):
        mask = (1 << 64) - 1
        for k in ignored:
            mask &= ~(((1 << width) - 1) << k * width)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    upper = F.array(*[F.xxhash64(F.lit(k), F.col("code").bitwiseAND(F.lit(mask))) for k, mask in enumerate(masks)])
    spread = codes.select("code", "node", F.explode(upper).alias("upper")).select("upper", "code", "node")
    grouped = spread.repartition("upper").sortWithinPartitions("upper")
    return grouped.mapInArrow(lambda batches: _spanning_links(batches, bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, bits: int = 2, seed: int = 42) -> DataFrame:
    """Group documents whose fingerprints are linked: ``doc_id, fingerprint, component_id``.

    Fingerprints link at ``bits`` or fewer differing bits; ``component_id`` is the
    smallest ``doc_id`` reachable over links, the document itself included.  Texts without
    words, nulls too, share the fingerprint 0 and link like any others.  Every row of ``docs``
    comes back once; columns besides ``doc_id`` and ``text`` are ignored.

    Equal fingerprints meet in one row before the search, so copies cost nothing there.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words, seed).checkpoint()
    codes = marked.groupBy("code").agg(F.min("doc_id").alias("node")).checkpoint()
    found = components(near_code_links(codes, bits))
    groups = codes.join(found, "node", "left").select(F.col("code").alias("_code"), F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups, F.col("code") == F.col("_code")).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )
