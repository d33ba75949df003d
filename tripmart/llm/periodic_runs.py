"""Stretches of words that repeat with a period, found through a grammar of the texts.

1. Re-Pair: pairs of neighbouring symbols that occur again are replaced by a new symbol, the
   most frequent first.  Pairs that do not touch a more frequent one are replaced together.
   What is left of each text, without repeated pairs, is joined two by two to a single symbol.
2. A run lies across the middle of exactly one symbol of those it is cut into: the smallest
   one that holds all of it.  So the runs across the middle of each symbol are computed once,
   in the first place where it stands.
3. They are moved to all places where the symbol stands.  Those that go on beyond it there are
   dropped: a larger symbol has them whole.

One grammar covers many texts, so copies share their symbols, and no symbol crosses texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_WORDS = 400_000
PLACES_AT_ONCE = 1_000_000
SCATTER = 0x9E3779B1  # odd, so different pairs stay different
PRIMES, BASE = (2_147_483_647, 2_147_483_629), 1_000_003


class Symbols(NamedTuple):
    """Places of symbols in the texts: where each begins, divides and ends, and its rule."""

    rule: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def _best_pairs(score: np.ndarray) -> np.ndarray:
    """Left ends of pairs to replace: higher score than both neighbours, every other one in ``aaaa``."""
    change = np.flatnonzero(np.diff(score, prepend=-1))
    height = score[change]
    around = np.concatenate([[0], height, [0]])
    best = (height > 0) & (height > around[:-2]) & (height > around[2:])
    sizes = np.diff(change, append=len(score))[best]
    take = (sizes + 1) // 2
    ends = np.cumsum(take)
    return np.repeat(change[best] - 2 * (ends - take), take) + 2 * np.arange(ends[-1] if len(ends) else 0)


def grammar(words: np.ndarray, text_ends: np.ndarray, least: int) -> Symbols:
    """All places of symbols of at least ``least`` words, for texts that end before ``text_ends``."""
    symbol, start = words.astype(np.int64), np.arange(len(words))
    end = start + 1
    last = np.zeros(len(words), bool)
    last[text_ends - 1] = True
    may_repeat = ~last
    symbols, found = int(words.max(initial=0)) + 1, []
    repeats = True
    while not last.all():
        if repeats:
            at = np.flatnonzero(may_repeat)
            pair, _ = pd.factorize(symbol[at] * symbols + symbol[at + 1])
            count = np.bincount(pair)[pair] if len(at) else pair
            # A pair that stands only once never returns: later pairs hold later symbols.
            may_repeat[at[count < 2]] = False
            score = np.zeros(len(symbol), np.int64)
            # Equal counts are told apart in scattered order, so that long copies shrink all along.
            score[at] = np.where(count < 2, 0, (count << 32) + (pair * SCATTER & 0xFFFFFFFF))
            left = _best_pairs(score)
            if not len(left):
                repeats = False
                continue
            rule = symbols + pair[np.searchsorted(at, left)]
        else:
            first = np.flatnonzero(np.concatenate([[True], last[:-1]]))
            place = np.arange(len(symbol)) - np.repeat(first, np.diff(first, append=len(symbol)))
            left = np.flatnonzero((place % 2 == 0) & ~last)
            rule = symbols + np.arange(len(left))
        long = end[left + 1] - start[left] >= least
        found.append((rule[long], start[left[long]], end[left[long]], end[left[long] + 1]))
        symbols += len(symbol)
        symbol[left], end[left], last[left] = rule, end[left + 1], last[left + 1]
        may_repeat[left] = True
        may_repeat[left[left > 0] - 1] = True
        keep = np.ones(len(symbol), bool)
        keep[left + 1] = False
        symbol, start, end, last = symbol[keep], start[keep], end[keep], last[keep]
        may_repeat = may_repeat[keep] & ~last
    none = np.zeros(0, np.int64)
    return Symbols(*(np.concatenate(parts) for parts in zip((none,) * 4, *found)))


@cache
def _powers(prime: int, size: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < size:
        step = powers[-1] * BASE % prime
        powers = np.concatenate([powers, powers * step % prime])
    return powers


class SameWords:
    """Compares stretches of words by two checksums modulo primes (62 bits together)."""

    def __init__(self, words: np.ndarray):
        size = 1 << len(words).bit_length()
        self.sums = [
            (prime, _powers(prime, size), np.concatenate([[0], np.cumsum((words + 1) * _powers(prime, size)[: len(words)] % prime)]))
            for prime in PRIMES
        ]

    def equal(self, at: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``at`` are those ``shift`` words later."""
        same = np.ones(len(at), bool)
        for prime, powers, sums in self.sums:
            here, there = sums[at + length] - sums[at], sums[at + shift + length] - sums[at + shift]
            same &= here % prime * powers[shift] % prime == there % prime
        return same

    def reach(self, at: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """The most words after (or before) ``at`` that are equal to those ``shift`` words later."""
        good, bad = np.zeros_like(most), most + 1
        while len(open_ := np.flatnonzero(bad - good > 1)):
            length = (good[open_] + bad[open_]) // 2
            same = self.equal(at[open_] - length * back, shift[open_], length)
            good[open_] = np.where(same, length, good[open_])
            bad[open_] = np.where(same, bad[open_], length)
        return good


def _crossing_runs(words: np.ndarray, symbols: Symbols, least: int) -> tuple[np.ndarray, ...]:
    """(symbol index, start, end, period) of runs across the middles, as far as the symbols reach.

    In a run of ``least`` words or more, at least half as many stand next to each other and
    return a period later, the word before the middle among them.  So all places of the short
    stretches around the middle give all periods to try.
    """
    size = (least + 1) // 2
    n = len(words) - size + 1
    gram = sum(words[i : n + i].astype(np.uint64) * np.uint64(pow(BASE, 3 * i + 3, 1 << 64) | 1) for i in range(size))
    gram, _ = pd.factorize(gram)
    again = np.flatnonzero(np.bincount(gram)[gram] > 1)
    places = np.sort(gram[again] * n + again)
    known = np.zeros(n, bool)
    known[again] = True

    index = np.repeat(np.arange(len(symbols.start)), size)
    at = (symbols.middle[:, None] - np.arange(size, 0, -1)).ravel()
    low, high = symbols.start[index], symbols.end[index]
    fits = np.flatnonzero((at >= low) & (at + size <= high))
    fits = fits[known[at[fits]]]
    index, at, low, high = index[fits], at[fits], low[fits], high[fits]
    reach = (high - low) // 2
    base = gram[at] * n
    first = np.searchsorted(places, base + np.maximum(low, at - reach))
    count = np.searchsorted(places, base + np.minimum(high - size, at + reach), "right") - first
    count[count == 1] = 0  # only the stretch itself

    same, found = SameWords(words), []
    ends = np.cumsum(count)
    while len(count):  # a bounded number of places at once
        taken = max(1, int(np.searchsorted(ends, ends[0] - count[0] + PLACES_AT_ONCE, "right")))
        part = count[:taken]
        row = np.repeat(np.arange(taken), part)
        other = places[np.repeat(first[:taken] - np.cumsum(part) + part, part) + np.arange(part.sum())] % n
        here, middle = at[row], symbols.middle[index[row]]
        # The stretch before this one gives the same period, unless it lies outside.
        before = (here > np.maximum(low[row], middle - size)) & (other > low[row])
        fresh = np.flatnonzero((other != here) & ~(before & (gram[here - 1] == gram[other - 1])))
        row, here, other, middle = row[fresh], here[fresh], other[fresh], middle[fresh]
        left, period = np.minimum(here, other), np.abs(here - other)
        end = left + period + same.reach(left, period, high[row] - left - period)
        start = left - same.reach(left, period, left - low[row], back=True)
        run = (end - start >= np.maximum(least, 2 * period)) & (start < middle) & (middle < end)
        found.append((index[row[run]], start[run], end[run], period[run]))
        index, at, low, high, first, count, ends = (a[taken:] for a in (index, at, low, high, first, count, ends))
    return tuple(map(np.concatenate, zip((np.zeros(0, np.int64),) * 4, *found)))


def find_runs(words: np.ndarray, text_ends: np.ndarray, least: int = 12) -> np.ndarray:
    """Rows (start, end, period) of all runs in texts of word ids, by start, then period.

    A run has ``least`` words and two periods at least, its smallest period counts, and no
    neighbouring word of its text continues it.  ``text_ends`` are ascending; texts have words.
    """
    symbols = grammar(words, text_ends, least)
    if not len(symbols.rule):
        return np.zeros((0, 3), np.int64)
    order = np.argsort(symbols.rule, kind="stable")
    symbols = Symbols(*(part[order] for part in symbols))
    first = np.flatnonzero(np.diff(symbols.rule, prepend=-1))
    places = np.diff(first, append=len(order))
    index, start, end, period = _crossing_runs(words, Symbols(*(part[first] for part in symbols)), least)

    repeat = places[index]
    copy = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
    moved = symbols.start[np.repeat(first[index], repeat) + copy] - np.repeat(symbols.start[first[index]], repeat)
    start, end, period = np.repeat(start, repeat) + moved, np.repeat(end, repeat) + moved, np.repeat(period, repeat)

    text = np.searchsorted(text_ends, start, "right")
    text_start = np.concatenate([[0], text_ends])[text]
    goes_on = (start > text_start) & (words[start - 1] == words[start - 1 + period])
    goes_on |= (end < text_ends[text]) & (words[np.minimum(end, len(words) - 1)] == words[end - period])
    runs = np.stack([start, end, period], axis=1)[~goes_on]
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    runs = runs[(np.diff(runs[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]  # smallest period of a stretch
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _collapse(texts: list[list[bytes]], least: int) -> Iterator[tuple[list[dict], str]]:
    """Runs and remaining words of each text."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    number = _Numbers()
    words = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    ends = np.cumsum(sizes)
    runs = find_runs(words, ends[sizes > 0], least) if len(words) >= least else np.zeros((0, 3), np.int64)
    first = np.searchsorted(runs[:, 0], ends - sizes)
    after = np.searchsorted(runs[:, 0], ends)
    for words, begin, a, b in zip(texts, (ends - sizes).tolist(), first.tolist(), after.tolist()):
        held = [(s - begin, e - begin, p) for s, e, p in runs[a:b].tolist()]
        if held:
            keep = np.ones(len(words), bool)
            for start, end, period in held:
                keep[start + period : end] = False
            words = [words[i] for i in np.flatnonzero(keep)]
        yield [{"start": s, "length": e - s, "period": p} for s, e, p in held], b" ".join(words).decode()


def collapse_runs(docs: DataFrame, least: int = 12, name: str = "periodic") -> DataFrame:
    """``docs`` (text) with a struct column: runs (start, length, period) and collapsed.

    Words are what ASCII white space divides, numbered from 0.  Runs are those of ``find_runs``;
    ``collapsed`` is the text with one period left of each, its words joined by single spaces.
    NULL, empty and blank texts have no runs and collapse to an empty text.  Texts may be of any
    length and repeat; a column that is already called ``name`` is replaced.
    """

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def collapse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, held, count = [], [], 0
            for text in batch:
                held.append(text.encode().split() if text else [])
                count += len(held[-1])
                if count >= BATCH_WORDS:
                    rows.extend(_collapse(held, least))
                    held, count = [], 0
            rows.extend(_collapse(held, least))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    return docs.withColumn(name, collapse(F.col("text").cast("string")))


def run_report(collapsed: DataFrame) -> DataFrame:
    """Per document of ``collapse_runs``: how many runs, the longest one, and checksums.

    Of equally long runs the first, then the shorter period, counts; without a run its four
    columns are NULL.  ``runs_sha256`` is over lines ``start,length,period``.
    """
    runs = F.col("periodic.runs")
    longest = F.array_min(F.transform(runs, lambda r: F.struct((-r["length"]).alias("shorter"), r["start"], r["period"], r["length"])))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), longest.alias("run"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("periodic.collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "run.start", "run.length", "run.period",
        F.floor(F.lit(1000) * F.col("run.length") / F.col("run.period")).cast("long").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )
