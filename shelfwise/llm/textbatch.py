"""Texts of an Arrow column as byte arrays, for work that numpy does in bulk."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: 0 white space, 1 letters, digits and all of UTF-8 above ASCII, 2 any other sign
_KIND = np.full(256, 2, np.uint8)
_KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_KIND[_SPACE] = 0
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def _text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text begins and ends in the bytes of all."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return offsets, np.frombuffer(column.buffers()[2] or b"", np.uint8)


def column_bytes(column: pa.Array) -> np.ndarray:
    """The bytes in which :class:`Words` have their places."""
    return _text_bytes(column)[1]


def text_pieces(column: pa.Array, size: int = PIECE_BYTES, overlap: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, starts, bytes) pieces of about ``size`` bytes that cover every text of ``column``.

    ``starts`` holds where each row's text begins in ``bytes``.  Short texts share a
    piece.  A text longer than ``size`` comes as several pieces of its own, cut
    after white space (or, in an endless word, after a whole character), so memory
    does not grow with the longest text; each piece of it but the first begins with the ``overlap`` bytes
    before.  A null is an empty text.
    """
    offsets, data = _text_bytes(column)
    row = 0
    while row < len(column):
        start = offsets[row]
        end = max(row + 1, int(np.searchsorted(offsets, start + size, "right")) - 1)
        if offsets[end] - start <= size:
            yield row, offsets[row:end] - start, data[start : offsets[end]]
        else:
            while start < offsets[end]:
                stop = min(start + size, offsets[end])
                if stop < offsets[end]:
                    tail = data[stop - min(size, 4096) : stop]
                    cuts = np.flatnonzero(_SPACE[tail])
                    if not len(cuts):
                        cuts = np.flatnonzero((data[stop - 3 : stop + 1] & 0xC0) != 0x80)[-1:] - 4 + len(tail)
                    stop += int(cuts[-1]) + 1 - len(tail)
                yield row, np.zeros(1, np.int64), data[max(start - overlap, offsets[row]) : stop]
                start = stop
        row = end


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = (np.cumprod(np.r_[np.uint64(1), np.full(length, b, np.uint64)]) for b in (_BASE, inverse))
    return up, down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that their upper bits can number buckets."""
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def token_hashes(starts: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of each token: a run of letters and digits, or a run of other signs.

    The hash is a polynomial over the token's bytes, read off one running sum over
    the whole piece, so that no token becomes a Python object.
    """
    kind = _KIND[data]
    first = np.ones(len(data) + 1, bool)
    first[1:-1] = kind[1:] != kind[:-1]
    first[starts] = True
    edges = np.flatnonzero(first)
    begin, end = edges[:-1], edges[1:]
    solid = kind[begin] > 0
    begin, end = begin[solid], end[solid]
    up, down = _powers(1 << max(10, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin]), np.searchsorted(starts, begin, "right") - 1


@dataclass(frozen=True)
class Words:
    """The words of some texts, in order; each array has an entry per word."""

    row: np.ndarray  #: number of the text
    run: np.ndarray  #: equal for words between which no byte ends a run
    hash: np.ndarray  #: 64-bit hash of the bytes, A-Z lower-cased
    place: np.ndarray  #: first byte of the word, counted from the start of the column's bytes
    length: np.ndarray  #: bytes
    old: int  #: so many words at the start came at the end of the block before


def word_blocks(column: pa.Array, breaks: np.ndarray, context: int = 0, size: int = PIECE_BYTES) -> Iterator[Words]:
    """Every word of ``column``, in blocks of about ``size`` bytes.

    ``breaks`` says for each byte value whether it belongs to words (0), parts them (1), or ends a run of
    words (2).  A longer text comes in several blocks, cut between words; each repeats the last
    ``context`` words before it, so that what spans words can be seen whole.  A null is an empty text.
    """
    offsets, data = _text_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        start = fresh = int(offsets[row])
        last, old = int(offsets[end]), 0
        while True:
            stop = last
            if last - fresh > size:
                stop = _end_of_word(data, breaks, fresh, fresh + size, last)
            block = _words(data[start:stop], np.maximum(offsets[row:end] - start, 0), breaks, row, start, old)
            yield block
            if stop == last:
                break
            old = min(context, len(block.place))
            start, fresh = int(block.place[-old]) if old else stop, stop
        row = end


def _end_of_word(data: np.ndarray, breaks: np.ndarray, start: int, at: int, last: int) -> int:
    """The last place up to ``at``, or else the first after it, that is not inside a word."""
    cuts = np.flatnonzero(breaks[data[start:at]])
    if len(cuts):
        return start + int(cuts[-1]) + 1
    while at < last:
        cuts = np.flatnonzero(breaks[data[at : min(at + PIECE_BYTES, last)]])
        if len(cuts):
            return at + int(cuts[0]) + 1
        at += PIECE_BYTES
    return last


def _words(data: np.ndarray, starts: np.ndarray, breaks: np.ndarray, row: int, offset: int, old: int) -> Words:
    kind = breaks[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = (kind[1:] == 0) != (kind[:-1] == 0)
    edge[starts] = True
    edges = np.flatnonzero(edge)
    begin, end = edges[:-1], edges[1:]
    inside = kind[begin] == 0
    begin, end = begin[inside], end[inside]
    text = np.searchsorted(starts, begin, "right") - 1
    ends = np.flatnonzero(kind == 2)
    up, down = _powers(1 << max(10, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    run = np.searchsorted(ends, begin) + text
    return Words(row + text, run, mix((sums[end] - sums[begin]) * down[begin]), begin + offset, end - begin, old)
