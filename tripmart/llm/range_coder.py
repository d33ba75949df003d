"""Adaptive range coder for token ids in independently decodable blocks.

Three predictions are mixed for every id.  Tables keyed by the last two ids and by the last
one each name the id they expect; what neither expects is left to the frequencies of id
ranges.  How far to trust each is learned from how often it was right in the block so far.
A block starts with an empty model, so any block can be read alone.  Many blocks are coded
side by side, one array element per block.

An id becomes a symbol (expected by the first table, by the second, or its range), which is
range coded, and its place within the range in plain bits, which stand at the block's end.

Numbers that fix the format: 12-bit shares, 16-bit output words, ranges as wide as a 64th to
a 128th of their ids, shares renewed at doubling distances up to 1,536 ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_IDS = 8192
MOST_IDS = 1 << 18
RENEW_FIRST, RENEW = 64, 1536
ONE_BITS, TWO_BITS = 11, 12
FINE = 6
SHARES = 4096
# Sizes and positions of the coder are whole numbers below 2^49, which floats hold exactly.
_FULL, _LEAST, _WORD = 2.0**48, 2.0**32, 2.0**16


def _ranges() -> tuple[np.ndarray, np.ndarray]:
    """First id and number of place bits of every id range."""
    starts, bits = list(range(2 << FINE)), [0] * (2 << FINE)
    while (first := starts[-1] + (1 << bits[-1])) < MOST_IDS:
        starts.append(first)
        bits.append(first.bit_length() - 1 - FINE)
    return np.array(starts), np.array(bits)


_START, _BITS = _ranges()
_OF = np.repeat(np.arange(2, len(_BITS) + 2, dtype=np.int16), 1 << _BITS)
# The first two symbols are ids that a table expects.
_START, _BITS = np.append([0, 0], _START), np.append([0, 0], _BITS)
_SYMBOLS = len(_BITS)


def _slots(last: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the tables keep what follows the last two ids, and the last one."""
    mixed = last * 40503
    return (mixed ^ before * 60493) >> 3 & (1 << TWO_BITS) - 1, mixed >> 4 & (1 << ONE_BITS) - 1


def _expected(ids: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """What a table expects at each place of a whole block: the id that came last at its slot, or 0."""
    order = np.argsort(slots.astype(np.uint16), kind="stable")
    sorted_slots, found = slots[order], np.zeros_like(ids)
    found[order[1:]] = ids[order[:-1]] * (sorted_slots[1:] == sorted_slots[:-1])
    return found


class _Shares:
    """How much of the coder's range each symbol of each block gets."""

    def __init__(self, blocks: int):
        self.seen = np.ones((blocks, _SYMBOLS), np.float32)
        self.lane = np.arange(blocks) * _SYMBOLS

    def stretches(self, symbols: np.ndarray) -> Iterator[slice]:
        """The steps between two renewals; symbols of earlier ones must be known by then."""
        first = 0
        while first < len(symbols):
            share = np.floor(self.seen * ((SHARES - _SYMBOLS) / self.seen.sum(axis=1, keepdims=True))) + 1
            share[np.arange(len(share)), share.argmax(axis=1)] += SHARES - share.sum(axis=1)
            self.share = share.astype(float).ravel()
            self.below = np.cumsum(self.share) - self.share
            self.below.reshape(share.shape)[:] -= np.arange(len(share))[:, None] * float(SHARES)
            last = min(len(symbols), first + min(max(first, RENEW_FIRST), RENEW))
            yield slice(first, last)
            if last < len(symbols):
                at = (symbols[first:last] + self.lane).ravel()
                self.seen += 8 * np.bincount(at, minlength=self.seen.size).reshape(self.seen.shape)
            first = last


def _pack(places: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Numbers of the given widths, one after the other, as 16-bit words."""
    ends = np.cumsum(bits)
    at = ends - bits
    shifted, words = places << (at & 15), (int(ends[-1]) + 15 >> 4) + 2
    packed = np.bincount(at >> 4, shifted & 65535, words) + np.bincount((at >> 4) + 1, shifted >> 16, words)
    return packed[:-2].astype("<u2")


def _unpack(words: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The numbers that ``_pack`` put at the end of ``words``."""
    ends = np.cumsum(bits)
    at = ends - bits
    words = np.append(words[len(words) - (int(ends[-1]) + 15 >> 4) :], [0, 0]).astype(np.int64)
    return (words[:-1] | words[1:] << 16)[at >> 4] >> (at & 15) & (1 << bits) - 1


def _code(symbols: np.ndarray) -> list[np.ndarray]:
    """Range code each column of symbols."""
    length, blocks = symbols.shape
    low, size, unit, moved = np.zeros(blocks), np.full(blocks, _FULL), np.zeros(blocks), np.zeros(blocks)
    words, full = np.zeros((length + 3, blocks), np.int32), np.ones((length + 3, blocks), bool)
    shares = _Shares(blocks)
    for steps in shares.stretches(symbols):
        at = symbols[steps] + shares.lane
        for start, part, word, out in zip(shares.below[at], shares.share[at], words[steps], full[steps]):
            np.floor(np.multiply(size, 1 / SHARES, out=unit), out=unit)
            low += np.multiply(unit, start, out=moved)
            np.multiply(unit, part, out=size)
            np.less(size, _LEAST, out=out)
            top = np.floor(np.multiply(low, 1 / _LEAST, out=moved), out=moved)
            word[:] = top
            top *= out
            top *= _LEAST
            low -= top
            grow = np.multiply(out, _WORD - 1, out=unit)
            grow += 1
            low *= grow
            size *= grow
    for word in words[length:]:
        word[:] = top = np.floor(low / _LEAST)
        low = (low - top * _LEAST) * _WORD
    coded = words.T[full.T]
    while len(over := np.flatnonzero(coded > 65535)):  # carry into the word before
        coded[over] -= 65536
        coded[over - 1] += 1
    return np.split(coded.astype("<u2"), np.cumsum(full.sum(axis=0))[:-1])


def _decode(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The symbols of blocks whose words begin at ``at``."""
    blocks = len(at)
    words = words.astype(float)
    code = (words[at] * _WORD + words[at + 1]) * _WORD + words[at + 2]
    at = at + 3
    size, unit, moved, place = np.full(blocks, _FULL), np.zeros(blocks), np.zeros(blocks), np.zeros(blocks, np.int64)
    symbols, shares, slot = np.zeros((length, blocks), np.int16), _Shares(blocks), np.arange(blocks) * SHARES
    for steps in shares.stretches(symbols):
        at_slot = np.repeat(np.tile(np.arange(_SYMBOLS, dtype=np.int16), blocks), shares.share.astype(np.int64))
        for out in symbols[steps]:
            np.floor(np.multiply(size, 1 / SHARES, out=unit), out=unit)
            place[:] = np.divide(code, unit, out=moved)
            place += slot
            at_slot.take(place, out=out, mode="clip")
            held = out + shares.lane
            code -= np.multiply(unit, shares.below.take(held), out=moved)
            np.multiply(unit, shares.share.take(held), out=size)
            small = size < _LEAST
            grow = np.multiply(small, _WORD - 1, out=unit)
            grow += 1
            code *= grow
            size *= grow
            code += np.multiply(words.take(at, mode="clip"), small, out=moved)
            at += small
    return symbols


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Code each row of a matrix of ids by itself."""
    if ids.size and ids.max() >= MOST_IDS:
        raise ValueError(f"token ids must be below {MOST_IDS}")
    symbols, places = np.zeros(ids.shape[::-1], np.int16), []
    for block, row in enumerate(ids):
        now = row.astype(np.int64)
        last = np.append(0, now[:-1])
        at_two, at_one = _slots(last, np.append(0, last[:-1]))
        kinds = np.where(now == _expected(now, at_two), 0, np.where(now == _expected(now, at_one), 1, _OF[now]))
        bits = _BITS[kinds]
        symbols[:, block] = kinds
        places.append(_pack(now & (1 << bits) - 1, bits))
    return [coded.tobytes() + place.tobytes() for coded, place in zip(_code(symbols), places)]


def decode_blocks(coded: list[bytes], length: int) -> np.ndarray:
    """The matrix of ids that ``encode_blocks`` coded."""
    words = np.frombuffer(b"".join(coded) + bytes(8), "<u2")
    ends = np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)) // 2)
    symbols = _decode(words, np.append(0, ends[:-1]), length)
    ids = np.zeros((len(coded), length), np.int32)
    for row, kinds, end in zip(ids, np.ascontiguousarray(symbols.T), ends):
        row[:] = _START[kinds] + _unpack(words[:end], _BITS[kinds])
    columns = np.ascontiguousarray(ids.T)
    lane = np.arange(len(coded))
    lane_two, lane_one = lane << TWO_BITS, lane << ONE_BITS
    two, one = np.zeros(len(coded) << TWO_BITS, np.int32), np.zeros(len(coded) << ONE_BITS, np.int32)
    last = before = np.zeros(len(coded), np.int64)
    for now, by_two, by_one in zip(columns, symbols == 0, symbols == 1):
        at_two, at_one = _slots(last, before)
        at_two += lane_two
        at_one += lane_one
        np.copyto(now, two.take(at_two), where=by_two)
        np.copyto(now, one.take(at_one), where=by_one)
        two[at_two] = one[at_one] = now
        before, last = last, now.astype(np.int64)
    return columns.T.view(np.uint32)
