"""Removing long byte strings that occur earlier in the corpus.

Two steps find every repeated string of ``length`` bytes without sorting all suffixes.

First, each string is filed under an anchor, the stretch inside it with the smallest
hash, so equal strings share an anchor.  Strings in a row with one anchor form a snippet.
Anchors that occur once need no further look, and of equal snippets all but the earliest
are repeats as a whole.

Second, different snippets around one anchor may still share strings.  They are cut into
shards, each shard gets its Burrows-Wheeler transform, and the transforms are merged:
starting from any interleaving, sorting by the preceding symbol again and again refines it
by one symbol a time.  Borders appear where prefixes begin to differ, so after ``length``
rounds each interval without a border is one repeated string, and its earliest copy stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.packed import pack, unpack
from tripmart.session import checkpoint_root

SHARD_ANCHORS = 1_000_000
TASK_BYTES = 20_000_000
BUCKET_BYTES = 16_000_000
SHARD_SNIPPETS = 500
HOT_SNIPPETS = 20_000
PART = 1 << 18
STEP = 10
NO_ID = np.iinfo(np.int64).min

_BASE = np.uint64(0x9E3779B97F4A7C15)
ANCHOR_COLUMNS = {"anchor": "<u8", "content": "<u8", "doc": "<i8", "digest": "<i8", "start": "<u4", "windows": "<u4", "left": "<u4"}
ROW = list(ANCHOR_COLUMNS.items())


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)


_BYTES = _mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


class _Hashes:
    """Hashes of all stretches of a byte array, by doubling."""

    def __init__(self, data: np.ndarray):
        self.levels, self.powers, size = {1: _BYTES[data]}, {1: _BASE}, 1
        while 2 * size <= len(data):
            last, power = self.levels[size], self.powers[size]
            self.levels[2 * size] = last[:-size] * power + last[size:]
            with np.errstate(over="ignore"):
                self.powers[2 * size] = power * power
            size *= 2

    def all(self, size: int) -> np.ndarray:
        """Hash of each stretch of ``size`` bytes."""
        count, out, at = len(self.levels[1]) - size + 1, None, 0
        for level in sorted(self.levels, reverse=True):
            if size - at >= level:
                part = self.levels[level][at : at + count]
                out = part if out is None else out * self.powers[level] + part
                at += level
        return out

    def some(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Hash of stretches of various sizes, each from overlapping power-of-two parts."""
        level = max(k for k in self.levels if k <= sizes.min())
        out, last = _mix(sizes.astype(np.uint64)), sizes - level
        for at in range(0, int(last.max()) + level, level):
            out = _mix(out ^ self.levels[level][starts + np.minimum(at, last)])
        return out


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(anchor hash, content hash, start, strings, bytes left of the anchor) of each snippet."""
    size = length // 2
    spread = length - size + 1
    hashes = _Hashes(data)
    values = _mix(hashes.all(size))
    low = np.uint64((1 << 19) - 1)
    least = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    strings, reach = len(values) - spread + 1, 1
    while 2 * reach <= spread:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:strings], least[spread - reach : spread - reach + strings])
    at = (least & low).astype(np.int64)
    start = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
    count = np.diff(np.append(start, strings))
    return values[at[start]], hashes.some(start, count + length - 1), start, count, at[start] - start


def _document_anchors(doc: int, digest: int, text: str, length: int) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    found = []
    for part in range(0, len(data) - length + 1, PART):
        anchor, content, start, count, left = anchors(data[part : part + PART + length - 1], length)
        rows = np.zeros(len(anchor), ROW)
        for name, column in zip(("anchor", "content", "start", "windows", "left"), (anchor, content, start + part, count, left)):
            rows[name] = column
        found.append(rows)
    if not found:
        return np.zeros(0, ROW)
    rows = np.concatenate(found)
    rows["doc"], rows["digest"] = doc, digest
    return rows


def _earliest(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows sorted by (anchor, content, place) without repeats, and which are first of their content."""
    rows = rows[np.lexsort([rows[k] for k in ("start", "digest", "doc", "content", "anchor")])]
    same = (rows["anchor"][1:] == rows["anchor"][:-1]) & (rows["content"][1:] == rows["content"][:-1])
    again = same & (rows["doc"][1:] == rows["doc"][:-1]) & (rows["digest"][1:] == rows["digest"][:-1]) & (rows["start"][1:] == rows["start"][:-1])
    first = np.append(True, ~same)[: len(rows)]
    keep = np.append(True, ~again)[: len(rows)]
    return rows[keep], first[keep]


def _packed(rows: np.ndarray, **key) -> pd.DataFrame:
    """One row holding the columns of ``rows`` under ``key``."""
    return pd.DataFrame({**{k: [v] for k, v in key.items()}, **{k: [pack(np.ascontiguousarray(rows[k]))] for k in rows.dtype.names}})


def _unpacked(packed: pd.DataFrame) -> np.ndarray:
    rows = [np.zeros(0, ROW)]
    for row in packed[list(ANCHOR_COLUMNS)].itertuples(index=False):
        columns = [unpack(data, kind) for data, kind in zip(row, ANCHOR_COLUMNS.values())]
        rows.append(np.zeros(len(columns[0]), ROW))
        for name, column in zip(ANCHOR_COLUMNS, columns):
            rows[-1][name] = column
    return np.concatenate(rows)


def _to_buckets(rows: np.ndarray, kind: str, buckets: int) -> Iterator[pd.DataFrame]:
    """Rows packed for the buckets of their documents."""
    bucket = (rows["doc"] ^ rows["digest"].view(np.int64)) % buckets
    order = np.lexsort([rows["start"], rows["digest"], rows["doc"], bucket])
    rows, bucket = rows[order], bucket[order]
    borders = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
    for a, b in zip(borders, borders[1:]):
        yield _packed(rows[a:b], kind=kind, bucket=int(bucket[a]))


COLUMNS_SCHEMA = ", ".join(f"`{name}` binary" for name in ANCHOR_COLUMNS)
FOUND_SCHEMA = f"kind string, bucket long, {COLUMNS_SCHEMA}"
NOTHING = pd.DataFrame({name: [] for name in ("kind", "bucket", *ANCHOR_COLUMNS)})


def _shared_snippets(texts: DataFrame, length: int, size: int, buckets: int) -> DataFrame:
    """Packed snippets: ``repeat`` as a whole, or ``near`` and ``hot``, the earliest of each
    differing one around a shared or a very common anchor."""
    shards = max(1, size * 2 // (length // 2 * SHARD_ANCHORS))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.concatenate([_document_anchors(*row, length) for row in batch.itertuples(index=False)])
            rows, first = _earliest(rows)
            if not first.all():  # later copies within the batch are settled here
                yield _packed(np.sort(rows[~first], order=["doc", "digest", "start"]), shard=-1 - int(rows["anchor"][0] >> np.uint64(2)))
            rows = rows[first]
            shard = (rows["anchor"] % np.uint64(shards)).astype(np.int64)
            order = np.lexsort([rows["start"], rows["doc"], shard])
            rows, shard = rows[order], shard[order]
            borders = np.flatnonzero(np.diff(shard, prepend=-1, append=shards))
            for a, b in zip(borders, borders[1:]):
                yield _packed(rows[a:b], shard=int(shard[a]))

    def compare(packed: pd.DataFrame) -> pd.DataFrame:
        rows = _unpacked(packed)
        if packed.shard.iloc[0] < 0:
            return pd.concat(_to_buckets(rows, "repeat", buckets), ignore_index=True)
        rows, first = _earliest(rows)
        later, rows = rows[~first], rows[first]
        _, of, contents = np.unique(rows["anchor"], return_inverse=True, return_counts=True)
        held = contents[of]
        parts = [(later, "repeat"), (rows[(held > 1) & (held <= HOT_SNIPPETS)], "near"), (rows[held > HOT_SNIPPETS], "hot")]
        return pd.concat([NOTHING, *[f for part, kind in parts for f in _to_buckets(part, kind, buckets)]], ignore_index=True)

    return texts.mapInPandas(deal, f"shard long, {COLUMNS_SCHEMA}").groupBy("shard").applyInPandas(compare, FOUND_SCHEMA).checkpoint()


def _snippet_rows(text: bytes, snippet: np.void, hot: bool, length: int) -> Iterator[tuple[int, int, bytes]]:
    """(key, start, bytes) to compare a snippet under.

    Around a very common anchor, strings are told apart by where the anchor lies in them,
    in steps of a few bytes, and by what all strings of a step have in common.
    """
    start, windows, left = (int(snippet[k]) for k in ("start", "windows", "left"))
    anchor = int(snippet["anchor"].view(np.int64))
    if not hot:
        yield anchor, start, text[start : start + windows + length - 1]
        return
    for near in range(0, length - length // 2 + 1, STEP):
        first, last = max(0, left - near - STEP + 1), min(windows - 1, left - near)
        if first <= last:
            common = text[start + left - near : start + left - near + length - STEP + 1]
            key = hashlib.blake2b(common + b"%d %d" % (anchor, near), digest_size=8).digest()
            yield int.from_bytes(key, "little", signed=True), start + first, text[start + first : start + last + length]


def transform(snippets: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of UTF-8 snippets: (suffix array, preceding symbols, next ranks).

    Each snippet ends in a mark of its own that sorts by its number, before all bytes.
    Symbol 0 is a mark; the last array maps a suffix to the one a symbol longer.
    """
    data = np.frombuffer(b"\xff".join([*snippets, b""]), np.uint8)
    ends = np.flatnonzero(data == 255)
    rank = data.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    size = 1
    while True:
        key = rank * (rank.max() + 2)
        key[:-size] += rank[size:] + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(data), np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if rank[order[-1]] == len(data) - 1:
            break
        size *= 2
    before = np.where(data == 255, 0, data + 1).astype(np.uint8)[order - 1]
    return order, before, rank[order - 1]


def merged_intervals(shards: list[list[bytes]], length: int) -> list[np.ndarray]:
    """For each shard, the interval number of every byte's string of ``length``; equal strings share it."""
    parts = [transform(shard) for shard in shards]
    sizes = np.array([len(order) for order, _, _ in parts])
    offsets = np.cumsum(sizes) - sizes
    before = np.concatenate([b for _, b, _ in parts])
    longer = np.concatenate([n + o for (_, _, n), o in zip(parts, offsets)]).astype(np.int32)
    marks = np.concatenate([o + np.arange(len(s)) for s, o in zip(shards, offsets)])
    woven, interval = np.arange(len(before), dtype=np.int32), np.zeros(len(before), np.int32)
    border = np.ones(len(before), bool)
    for _ in range(length):
        symbols = before[woven]
        order = np.argsort(symbols, kind="stable")
        symbols, held = symbols[order], interval[order]
        border[1:] = (symbols[1:] != symbols[:-1]) | (held[1:] != held[:-1])
        woven = longer[woven[order]]
        # Marks sort by snippet, and no two are equal.
        woven[: len(marks)], border[: len(marks) + 1] = marks, True
        interval = np.cumsum(border, dtype=np.int32)
    by_suffix = np.empty(len(before), np.int32)
    by_suffix[woven] = interval
    out = []
    for (order, _, _), offset in zip(parts, offsets):
        held = np.empty(len(order), np.int32)
        held[order] = by_suffix[offset : offset + len(order)]
        out.append(held)
    return out


def _worth_merging(rows: pd.DataFrame, length: int) -> np.ndarray:
    """Whether a snippet shares a key and nearly ``length`` bytes around the anchor with another."""
    keys, owners = [], []
    for number, (key, left, data) in enumerate(zip(rows.key, rows.left_in, rows.data)):
        for near in range(0, length - length // 2 + 1, STEP):
            if left >= near and len(data) >= left - near + length - STEP + 1:
                keys.append(hash((key, near, data[left - near : left - near + length - STEP + 1])))
                owners.append(number)
    keys, owners = np.array(keys, np.int64), np.array(owners, np.int64)
    _, of, held = np.unique(keys, return_inverse=True, return_counts=True)
    worth = np.zeros(len(rows), bool)
    worth[owners[held[of] > 1]] = True
    return worth


def _later_strings(rows: pd.DataFrame, length: int, buckets: int) -> pd.DataFrame:
    """Strings of the snippets in ``rows`` that another snippet under the same key has earlier."""
    rows = rows[_worth_merging(rows, length)].sort_values(["doc_id", "digest", "start"], ignore_index=True)
    if len(rows) < 2:
        return NOTHING
    data = [bytes(d) for d in rows.data]
    shards = [data[i : i + SHARD_SNIPPETS] for i in range(0, len(data), SHARD_SNIPPETS)]
    interval = np.concatenate(merged_intervals(shards, length))
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    windows = sizes - length + 1
    owner = np.repeat(np.arange(len(data)), windows)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    interval = interval[np.repeat(np.cumsum(sizes + 1) - sizes - 1, windows) + inside]
    start = rows.start.to_numpy()[owner] + inside
    # Snippets are in order of place, but those of one document may overlap.
    doc = np.cumsum((rows.doc_id.diff().ne(0) | rows.digest.diff().ne(0)).to_numpy())[owner]
    order = np.lexsort([start, doc, interval])
    same = interval[order][1:] == interval[order][:-1]
    first = np.maximum.accumulate(np.where(np.append(True, ~same), np.arange(len(order)), 0))
    first = order[first]
    later = order[(doc[order] != doc[first]) | (start[order] != start[first])]
    later = later[np.lexsort([start[later], doc[later]])]
    runs = np.append(True, (np.diff(doc[later]) != 0) | (np.diff(start[later]) > 1))[: len(later)]
    begin = later[runs]
    ends = later[np.append(runs[1:], True)[: len(later)]]
    found = np.zeros(len(begin), ROW)
    found["doc"], found["digest"] = rows.doc_id.to_numpy()[owner[begin]], rows.digest.to_numpy()[owner[begin]].view(np.uint64)
    found["start"], found["windows"] = start[begin], start[ends] - start[begin] + 1
    return pd.concat([NOTHING, *_to_buckets(found, "repeat", buckets)], ignore_index=True)


def _by_document(packed: pd.DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Unpacked rows of each (doc_id, digest)."""
    rows = _unpacked(packed)
    rows = rows[np.lexsort([rows["digest"], rows["doc"]])]
    new = (rows["doc"][1:] != rows["doc"][:-1]) | (rows["digest"][1:] != rows["digest"][:-1])
    return {(int(part["doc"][0]), int(part["digest"][0].view(np.int64))): part for part in np.split(rows, np.flatnonzero(new) + 1) if len(part)}


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, text_bytes, n_bytes, n_removed, n_spans) per row of ``docs`` (doc_id, text).

    Every byte covered by a string of ``length`` bytes that also starts earlier (a smaller
    doc_id, or earlier in the document) is removed; ``text_bytes`` is the rest, which may cut
    a character.  Strings are judged on the input and never cross documents.  Rows equal in
    doc_id and text are one document and are cut alike; a NULL doc_id comes before all
    others; a NULL text is empty.  ``length`` is at least 20.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"),
        F.xxhash64("text").alias("digest"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    size = texts.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))
    found = _shared_snippets(texts, length, size, buckets)
    by_bucket = texts.withColumn("bucket", F.pmod(F.col("doc_id").bitwiseXOR(F.col("digest")), F.lit(buckets))).groupBy("bucket")
    tasks = max(1, size // TASK_BYTES)

    def fetch(texts: pd.DataFrame, packed: pd.DataFrame) -> pd.DataFrame:
        wanted = {hot: _by_document(packed[(packed.kind == "hot") == hot]) for hot in (False, True)} if len(packed) else {}
        rows = []
        for doc_id, digest, text in texts.drop_duplicates(["doc_id", "digest"])[["doc_id", "digest", "text"]].itertuples(index=False):
            for hot, held in wanted.items():
                snippets = held.get((doc_id, digest), ())
                data = text.encode() if len(snippets) else b""
                for snippet in snippets:
                    left = int(snippet["start"]) + int(snippet["left"])
                    rows += [(doc_id, digest, key, start, left - start, part) for key, start, part in _snippet_rows(data, snippet, hot, length)]
        return pd.DataFrame(rows, columns=["doc_id", "digest", "key", "start", "left_in", "data"])

    merged = (
        by_bucket.cogroup(found.filter("kind != 'repeat'").groupBy("bucket"))
        .applyInPandas(fetch, "doc_id long, digest long, key long, start long, left_in long, data binary")
        .withColumn("task", F.pmod(F.xxhash64("key"), F.lit(tasks)))
        .groupBy("task")
        .applyInPandas(lambda rows: _later_strings(rows, length, buckets), FOUND_SCHEMA)
    )

    def cut(texts: pd.DataFrame, packed: pd.DataFrame) -> pd.DataFrame:
        found, rows = _by_document(packed), []
        for doc_id, digest, text in texts[["doc_id", "digest", "text"]].itertuples(index=False):
            data = np.frombuffer(text.encode(), np.uint8)
            spans = found.get((doc_id, digest), np.zeros(0, ROW))
            edge = np.zeros(len(data) + 1, np.int32)
            np.add.at(edge, spans["start"], 1)
            np.add.at(edge, spans["start"].astype(np.int64) + spans["windows"] + length - 1, -1)
            gone = np.cumsum(edge)[:-1] > 0
            runs = int((gone & ~np.append(False, gone[:-1])[: len(gone)]).sum())
            rows.append((None if doc_id == NO_ID else doc_id, data[~gone].tobytes(), len(data), int(gone.sum()), runs))
        return pd.DataFrame(rows, columns=["doc_id", "text_bytes", "n_bytes", "n_removed", "n_spans"]).astype({"doc_id": "Int64"})

    return by_bucket.cogroup(found.filter("kind = 'repeat'").unionByName(merged).groupBy("bucket")).applyInPandas(
        cut, "doc_id long, text_bytes binary, n_bytes long, n_removed long, n_spans long"
    )
