"""Finding and removing benchmark passages in training documents.

The words of all benchmark items form one generalised suffix automaton.  A document's
words stream through it; after each word the automaton knows the longest passage that
ends there and occurs in some item.  Matches as long as a window mark the words they
cover and name the items.  Words are compared in lower case without punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import checkpoint_root

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
PIECE_WORDS = 10_000
BLOCK_WORDS = 200_000
HIT_COLUMNS = {
    "n_words": "long",
    "hit_spans": "array<struct<first:long,last:long>>",
    "hit_items": "array<string>",
}


def words_of(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8, ASCII letters in lower case."""
    return (text or "").encode().lower().translate(_FOLD).split()


class PassageIndex:
    """Generalised suffix automaton of items, answering which windows a text contains."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        coded = []
        for name, words in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
            coded.append((name, ids))
            last = 0
            for word in ids:
                last = self._extend(last, word)
        #: State of a window -> items holding it, by the window's length.
        self.holders: dict[tuple[int, int], set[str]] = {}
        for name, ids in coded:
            size = min(window, len(ids))
            for end, state, matched in self._walk(ids):
                if matched >= size and end + 1 >= size:
                    self.holders.setdefault((self._suffix(state, size), size), set()).add(name)
        self.sizes = sorted({size for _, size in self.holders})

    def _state(self, length: int, next_: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.next.append(next_)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state of exactly ``state``'s longest passage plus ``word``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def _suffix(self, state: int, size: int) -> int:
        """The state holding the last ``size`` words of a match in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _walk(self, ids: list[int]) -> Iterator[tuple[int, int, int]]:
        """(position, state, longest matching length) after each word."""
        state = matched = 0
        for at, word in enumerate(ids):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            yield at, state, matched

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans (first, last word) covered by windows, and the items they come from."""
        if not self.sizes:
            return [], set()
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        # A word that no item has ends every match, so only runs of known words are walked.
        edges = np.flatnonzero(np.diff(np.concatenate([[0], ids >= 0, [0]])))
        spans, names = [], set()
        for start, end in edges.reshape(-1, 2):
            if end - start < self.sizes[0]:
                continue
            for at, state, matched in self._walk(ids[start:end].tolist()):
                for size in self.sizes:
                    if size > matched:
                        break
                    held = self.holders.get((self._suffix(state, size), size))
                    if held:
                        names |= held
                        spans.append((int(start) + at - size + 1, int(start) + at))
        return merge_spans(spans), names


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of inclusive spans as sorted, separate ones; touching spans join."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def _item_blocks(benchmark: DataFrame, window: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Benchmark items in blocks of bounded size; long items come as overlapping pieces."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.item_id, batch.text):
                words = words_of(text)
                for start in range(0, max(1, len(words) - window + 1), PIECE_WORDS):
                    part = words[start : start + PIECE_WORDS + window - 1]
                    if part:
                        rows.append((item, start, b" ".join(part), len(part)))
            yield pd.DataFrame(rows, columns=["item_id", "start", "words", "n"])

    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    pieces = items.mapInPandas(cut, "item_id string, start long, words binary, n long").distinct().checkpoint()
    total = pieces.agg(F.sum("n")).collect()[0][0] or 0
    blocks = 1 if total <= BLOCK_WORDS else -(-2 * total // BLOCK_WORDS)
    for block in range(blocks):
        rows = pieces.filter(F.pmod(F.xxhash64("item_id", "start", "words"), F.lit(blocks)) == block).collect()
        yield [(r["item_id"], bytes(r["words"]).split(b" ")) for r in rows]


def _searcher(items: Broadcast, window: int, cut: bool) -> Callable:
    """A function over texts, spans and items found so far; it adds what these items have."""

    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = PassageIndex(items.value, window)
        for texts, old_spans, old_items in batches:
            found = []
            for text, spans, held in zip(texts, old_spans, old_items):
                words = words_of(text)
                new, names = index.search(words)
                if spans is not None:
                    new = merge_spans(new + [(s["first"], s["last"]) for s in spans])
                names = sorted({n for n in names if n is not None} | set(() if held is None else held))
                new = [{"first": a, "last": b} for a, b in new]
                found.append((len(words), new, names, _without(text, new) if cut else None))
            yield pd.DataFrame(found, columns=[*HIT_COLUMNS, "text"])

    return search


def _search(docs: DataFrame, benchmark: DataFrame, window: int, cut: bool) -> DataFrame:
    """``docs`` plus a struct column ``hits__``; its text is without the passages if ``cut``."""
    checkpoint_root(docs.sparkSession)
    fields = ", ".join(f"{name} {kind}" for name, kind in HIT_COLUMNS.items())
    rows = docs.select(F.struct("*").alias("doc"), *[F.lit(None).cast(kind).alias(name) for name, kind in HIT_COLUMNS.items()])
    first = True
    for items in _item_blocks(benchmark, window):
        shared = docs.sparkSession.sparkContext.broadcast(items)
        if not first:
            rows = rows.checkpoint()
        first = False
        # Called deterministic, it would run again for each filter on its results.
        search = F.pandas_udf(_searcher(shared, window, cut), f"{fields}, text string").asNondeterministic()
        found = search(F.col("doc.text").cast("string"), "hit_spans", "hit_items")
        rows = rows.select("doc", found.alias("hits__")).select("doc", "hits__", *[f"hits__.{name}" for name in HIT_COLUMNS])
    return rows.select("doc.*", "hits__")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` plus n_words, hit_spans (word positions) and hit_items (sorted ids).

    A window is ``window`` consecutive words of an item; a shorter item is one window, an
    item without words none.  Columns of those names are replaced; repeated rows and NULL
    ids are rows like any other, NULL texts have no words; items with a NULL id mark words
    but are not named.  The benchmark is read in blocks of bounded size, each one pass over
    the documents, so it may be of any size, as may the texts.
    """
    docs = docs.drop(*HIT_COLUMNS)
    return _search(docs, benchmark, window, cut=False).select("*", *[f"hits__.{name}" for name in HIT_COLUMNS]).drop("hits__")


def _without(text: str | None, spans: list[dict]) -> str | None:
    """``text`` without the words of the spans and what stands between them."""
    if text is None or not len(spans):
        return text
    places = [m.span() for m in WORD.finditer(text.translate(_LOWER))]
    kept, end = [], 0
    for span in spans:
        kept.append(text[end : places[span["first"]][0]])
        end = places[span["last"]][1]
    return "".join([*kept, text[end:]])


_LOWER = {c: c + 32 for c in range(65, 91)}


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5
) -> DataFrame:
    """``docs`` without benchmark passages: matched spans are cut out of the texts.

    Documents with more than ``max_coverage`` of their words inside passages are dropped.
    Rows without a passage are unchanged.
    """

    covered = F.aggregate("hits__.hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    found = _search(docs, benchmark, window, cut=True)
    return found.filter(covered <= F.col("hits__.n_words") * max_coverage).select(
        *[F.col("hits__.text").alias(c) if c == "text" else F.col(c) for c in docs.columns]
    )
