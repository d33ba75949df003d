"""Near-duplicate documents by SimHash fingerprints at a small bit distance.

A fingerprint is cut into short segments and represented by their bit counts.  The
Manhattan distance of two such vectors never exceeds the fingerprints' bit distance, so
only vectors close to each other need a look.  Segments are grouped into blocks; when
fingerprints differ in at most d bits, all but d blocks have equal counts, so close
vectors meet in a grid cell named by the counts of the other blocks.  What meets is
checked exactly.  Equal fingerprints are one item throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.links import components
from tripmart.operators.network import smallest_reachable
from tripmart.session import checkpoint_root

SEED = 42
SEGMENT_BITS = 2
SHARED_BLOCKS = 4
CELL_SHARE = 8192


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of word shingles (A-Z folded), as a signed integer; no words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    count = len(words) - size + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts[:count].tolist(), ends[size - 1 :].tolist())), np.uint64, count
    )
    ones = np.zeros(64, np.int64)
    for part in range(0, count, 65536):
        held = hashes[part : part + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(held, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits) per row of ``docs``; bits holds the fingerprint as a long."""

    @F.pandas_udf("long")
    def bits(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in text], dtype="int64")

    return docs.select(F.col("doc_id").cast("long"), bits(F.col("text").cast("string")).alias("bits"))


def _cells(items: DataFrame, max_distance: int) -> DataFrame:
    """Rows (cell, bits): each fingerprint in every grid cell that a close one may share."""
    segments = [
        F.bit_count(F.shiftrightunsigned("bits", at).bitwiseAND((1 << SEGMENT_BITS) - 1)).cast("long")
        for at in range(0, 64, SEGMENT_BITS)
    ]
    blocks = max_distance + SHARED_BLOCKS
    counts = [
        reduce(lambda key, n: key * F.lit(SEGMENT_BITS + 1) + n, segments[i::blocks]) for i in range(blocks)
    ]
    with_counts = items.select("bits", F.array(*counts).alias("counts"))
    choices = F.array(*[
        F.xxhash64(F.lit(number), *[F.col("counts")[i] for i in chosen])
        for number, chosen in enumerate(combinations(range(blocks), SHARED_BLOCKS))
    ])
    return with_counts.select("bits", F.explode(choices).alias("cell"))


def _close_in_cells(rows: pd.DataFrame, max_distance: int) -> np.ndarray:
    """Component labels of rows (cell, bits) sorted by cell, linked within cells."""
    cell, bits = rows.cell.to_numpy(), rows.bits.to_numpy().view(np.uint64)
    shifts = range(0, 64, SEGMENT_BITS)
    counts = np.stack([np.bitwise_count(bits >> np.uint64(s) & np.uint64((1 << SEGMENT_BITS) - 1)) for s in shifts], axis=1).astype(np.int8)

    def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        step, left = 1, np.arange(len(rows) - 1)
        while len(left := left[left + step < len(rows)]):
            left = left[cell[left] == cell[left + step]]
            near = left[np.abs(counts[left] - counts[left + step]).sum(axis=1) <= max_distance]
            near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= max_distance]
            yield near, near + step
            step += 1

    return components(len(rows), pairs())


def fingerprint_links(items: DataFrame, max_distance: int) -> DataFrame:
    """Links (src, dst) between distinct fingerprints that join all within ``max_distance`` bits.

    ``items`` has distinct ``bits``.  Links keep what is connected, not every pair.  A cell
    with very many fingerprints is compared share by share in separate groups.
    """
    cells = _cells(items, max_distance)
    shared = (
        cells.groupBy("cell")
        .agg(F.count(F.lit(1)).alias("held"))
        .filter("held > 1")
        .withColumn("shares", F.ceil(F.col("held") / CELL_SHARE).cast("int"))
    )
    own = F.pmod(F.xxhash64("bits"), F.col("shares")).cast("int")
    met = cells.join(shared, "cell").select(
        "cell", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("other")
    )
    met = met.select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "bits")
    groups = max(1, int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["cell", "bits"], ignore_index=True)
        labels = _close_in_cells(rows, max_distance)
        moved = np.flatnonzero(labels != np.arange(len(rows)))
        return pd.DataFrame({"src": rows.bits.to_numpy()[moved], "dst": rows.bits.to_numpy()[labels[moved]]})

    return (
        met.withColumn("task", F.pmod("cell", F.lit(groups * 8)))
        .groupBy("task")
        .applyInPandas(lambda rows: link(rows[["cell", "bits"]]), "src long, dst long")
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest doc_id reachable by links.  Texts without words share
    fingerprint zero and are linked like any other.  Rows with one doc_id are one document;
    rows with a NULL doc_id are linked too but never name a group.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    items = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = fingerprint_links(items.select("bits"), max_distance)
    roots = smallest_reachable(links)
    # Components of fingerprints, then the smallest document of each.
    placed = items.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "root").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with the smallest doc_id of each near-duplicate group only.

    Repeated rows of a kept document leave one.  Rows without a doc_id cannot be named and
    all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance).checkpoint()
    named = groups.filter("doc_id IS NOT NULL")
    dropped = named.filter("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    if named.groupBy("doc_id").count().filter("count > 1").limit(1).count():
        unnamed = kept.filter("doc_id IS NULL")
        kept = kept.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).unionByName(unnamed)
    return kept
