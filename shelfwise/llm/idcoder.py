"""Adaptive context-mixing range coder for token ids.

Ids are cut into blocks, each coded from a fresh model, so any block can be read
alone.  Blocks advance in step: one numpy operation handles the same position of
a thousand blocks.

For each id, three orders predict.  Order 2 and order 1 name the id that last followed
the same two ids, or the same id, in the block.  Order 0 knows how often each id comes in the
stretch of text that the blocks belong to.  The mixture gives each named id a share of the
probability that follows how often predictions as confident as these came true so far;
order 0 spreads the rest over all ids.  All arithmetic is on whole numbers, so every
machine decodes alike.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np

BLOCK_IDS = 1 << 13
LANES = 1 << 10
_BITS = np.uint64(16)  # probabilities are shares of 2**16, and code is written in words of 16 bits
_TOTAL = 1 << 16
_CONTEXTS = 1 << 11  # remembered per order and block
_RATE = 5  # each outcome moves a share by 1/32
_SHORT, _REST = np.uint64(1 << 32), np.uint64((1 << 32) - 1)


class Frequencies:
    """Order 0: the shares of the more frequent ids; all others share one escape."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids, self.sizes = ids.astype("<u2"), sizes.astype("<u2")
        order = np.r_[self.ids.astype(np.int64), _TOTAL]  # the escape comes last
        ends = np.cumsum(self.sizes, dtype=np.int64)
        used = int(ends[-1]) if len(ends) else 0
        self.size_of = np.zeros(_TOTAL + 1, np.int64)
        self.start_of = np.full(_TOTAL + 1, used)
        self.size_of[order] = np.r_[self.sizes.astype(np.int64), _TOTAL - used]
        self.start_of[order] = np.r_[ends - self.sizes, used]
        self.at = np.repeat(order, self.size_of[order])
        self.symbol_of = np.where(self.size_of[:-1] > 0, np.arange(_TOTAL), _TOTAL)

    @classmethod
    def of(cls, ids: np.ndarray) -> Frequencies:
        counts = np.bincount(ids, minlength=1)
        sizes = np.minimum(counts * (_TOTAL - 64) // max(len(ids), 1), _TOTAL - 64)
        return cls(np.flatnonzero(sizes), sizes[sizes > 0])

    def to_bytes(self) -> bytes:
        return zlib.compress(self.ids.tobytes() + self.sizes.tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> Frequencies:
        return cls(*np.frombuffer(zlib.decompress(data), "<u2").reshape(2, -1))


class _Writer:
    reading = False

    def __init__(self, lanes: int, longest: int) -> None:
        self.low = np.zeros(lanes, np.uint64)
        self.range = np.full(lanes, (1 << 48) - 1, np.uint64)
        self.width = 3 * longest + 4  # an id takes three steps at most, and a step one word
        self.words = np.zeros(lanes * self.width, np.uint32)  # 16 bits each, and a carry until the end
        self.at = np.arange(lanes) * self.width

    def narrow(self, lanes: np.ndarray | slice, start: np.ndarray, size: np.ndarray) -> None:
        unit = self.range[lanes] >> _BITS
        low, span = self.low[lanes] + unit * start.view(np.uint64), unit * size.view(np.uint64)
        short = np.flatnonzero(span < _SHORT)
        who = short if isinstance(lanes, slice) else lanes[short]
        at, part = self.at[who], low[short]
        self.words[at] = part >> np.uint64(32)
        self.at[who] = at + 1
        low[short] = (part & _REST) << _BITS
        span[short] <<= _BITS
        self.low[lanes], self.range[lanes] = low, span

    def finish(self) -> list[bytes]:
        for shift, mask in ((32, (1 << 32) - 1), (16, 0xFFFF), (0, 0xFFFF)):
            self.words[self.at] = (self.low >> np.uint64(shift)) & np.uint64(mask)
            self.at += 1
        while (carried := np.flatnonzero(self.words > 0xFFFF)).size:
            self.words[carried] &= 0xFFFF
            self.words[carried - 1] += 1
        first = np.arange(len(self.low)) * self.width
        return [self.words[a:b].astype("<u2").tobytes() for a, b in zip(first, self.at, strict=True)]


class _Reader:
    reading = True

    def __init__(self, blocks: Sequence[bytes]) -> None:
        sizes = np.array([len(b) // 2 for b in blocks])
        self.words = np.r_[np.frombuffer(b"".join(blocks), "<u2"), np.zeros(4, "<u2")]
        self.at = np.r_[0, np.cumsum(sizes)[:-1]]
        a, b, c = (self.words[self.at + k].astype(np.uint64) for k in range(3))
        self.value = (a << np.uint64(32)) | (b << _BITS) | c
        self.at += 3
        self.range = np.full(len(blocks), (1 << 48) - 1, np.uint64)

    def point(self, lanes: np.ndarray | slice) -> np.ndarray:
        return np.minimum(self.value[lanes] // (self.range[lanes] >> _BITS), np.uint64(_TOTAL - 1)).view(np.int64)

    def narrow(self, lanes: np.ndarray | slice, start: np.ndarray, size: np.ndarray) -> None:
        unit = self.range[lanes] >> _BITS
        value, span = self.value[lanes] - unit * start.view(np.uint64), unit * size.view(np.uint64)
        short = np.flatnonzero(span < _SHORT)
        who = short if isinstance(lanes, slice) else lanes[short]
        at = self.at[who]
        value[short] = (value[short] << _BITS) | self.words[np.minimum(at, len(self.words) - 1)]
        self.at[who] = at + 1
        span[short] <<= _BITS
        self.value[lanes], self.range[lanes] = value, span


def _run(coder: _Writer | _Reader, lengths: np.ndarray, ids: np.ndarray, order0: Frequencies) -> None:
    """Code ``ids`` (position x block), or fill it when ``coder`` reads.  ``lengths`` fall from block to block."""
    lanes = len(lengths)
    named = np.zeros(2 * lanes * _CONTEXTS, np.int32)  # 4 * id + how often in a row it came true, 3 at most
    ends = [np.full(lanes * 16, _TOTAL // 8), np.full(lanes * 16, _TOTAL // 4)]  # of the shares of order 2 and order 1
    slots = np.arange(2 * lanes).reshape(2, lanes) * _CONTEXTS
    states, context = np.arange(lanes) * 16, np.zeros((2, lanes), np.int64)
    active = np.searchsorted(-lengths, -np.arange(len(ids)), "left")
    for t, n in enumerate(active.tolist()):
        every = slice(0, n)
        where = (slots[:, :n] + ((context[:, :n] * 0x9E3779B1 >> 16) & (_CONTEXTS - 1))).ravel()
        known = named.take(where).astype(np.int64)
        guess, trust = known >> 2, known & 3
        one, two = guess[:n], guess[n:]
        state = states[:n] + trust[:n] + 4 * trust[n:]
        own_two, end_one = ends[0].take(state), ends[1].take(state)
        end_two = own_two + (one == two) * (end_one - own_two)  # both name the same id: it gets both shares
        if coder.reading:
            point = coder.point(every)
            not_two, neither = point >= end_two, point >= end_one
            now = two + not_two * (one - two)
        else:
            now = ids[t, :n].astype(np.int64)
            not_two = now != two
            neither = not_two & (now != one)
        between = end_one - end_two
        start = not_two * end_two + neither * between
        coder.narrow(every, start, end_two + not_two * between + neither * (_TOTAL - end_one) - start)
        rest = neither.nonzero()[0]
        if len(rest):
            if coder.reading:
                symbol = order0.at.take(coder.point(rest))
                now[rest] = symbol
            else:
                symbol = order0.symbol_of.take(now.take(rest))
            coder.narrow(rest, order0.start_of.take(symbol), order0.size_of.take(symbol))
            rare = rest[symbol == _TOTAL]
            if len(rare):
                value = coder.point(rare) if coder.reading else now[rare]
                coder.narrow(rare, value, np.ones_like(value))
                now[rare] = value
        ends[0][state] = own_two + ((_TOTAL - 2 - not_two * (_TOTAL - 3) - own_two) >> _RATE)
        ends[1][state] = end_one + ((_TOTAL - 1 - neither * (_TOTAL - 3) - end_one) >> _RATE)
        both = np.concatenate([now, now])
        named[where] = both * 4 + (guess == both) * np.minimum(trust + 1, 3)
        context[1, :n] = (context[0, :n] + 1) * 50_021 + now
        context[0, :n] = now
        if coder.reading:
            ids[t, :n] = now


def encode_blocks(ids: np.ndarray, order0: Frequencies, block_ids: int = BLOCK_IDS) -> list[tuple[int, int, bytes]]:
    """(number of ids, checksum, code) of each block of ``ids``, which are below 2**16."""
    if len(ids) and int(ids.max()) >= _TOTAL:
        raise ValueError(f"ids must be below {_TOTAL}")
    blocks = [ids[a : a + block_ids] for a in range(0, len(ids), block_ids)]
    coded = []
    for group in (blocks[a : a + LANES] for a in range(0, len(blocks), LANES)):
        lengths = np.array([len(b) for b in group])  # only the last one can be shorter
        table = np.zeros((lengths[0], len(group)), np.uint16)
        for lane, block in enumerate(group):
            table[: len(block), lane] = block
        writer = _Writer(len(group), int(lengths[0]))
        _run(writer, lengths, table, order0)
        coded += [(len(b), zlib.crc32(code), code) for b, code in zip(group, writer.finish(), strict=True)]
    return coded


def decode_blocks(blocks: Sequence[tuple[int, int, bytes]], order0: Frequencies) -> list[np.ndarray]:
    """The ids of each block.  A block whose checksum does not fit its code is an error."""
    for number, (_, checksum, code) in enumerate(blocks):
        if zlib.crc32(code) != checksum:
            raise ValueError(f"block {number} is damaged")
    order = sorted(range(len(blocks)), key=lambda k: -blocks[k][0])
    decoded: list[np.ndarray] = [np.zeros(0, np.uint16)] * len(blocks)
    for group in (order[a : a + LANES] for a in range(0, len(order), LANES)):
        lengths = np.array([blocks[k][0] for k in group])
        table = np.zeros((lengths[0], len(group)), np.uint16)
        _run(_Reader([blocks[k][2] for k in group]), lengths, table, order0)
        for lane, k in enumerate(group):
            decoded[k] = table[: blocks[k][0], lane].copy()
    return decoded
