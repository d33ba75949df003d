"""Removing repeated runs of lines, wherever they stand in the corpus.

Every line gets an id, and distributed prefix doubling ranks all line sequences: the
rank of the next 2k lines is the sorted place of the pair (rank of k lines, rank of the k
lines after them).  Suffixes whose first L lines are equal form one interval of common
prefix length L, named by L and the ranks of its first and last power-of-two stretch.
The earliest member of an interval stays; the same run anywhere later is deleted.

Only runs with enough words count: a lone bracket or one-word heading that many texts share
is left alone, a boilerplate sentence is not.  A repeated run is covered by its shortest sufficient stretches, forwards
from each of its lines and backwards from its last, so those are all that is looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.ids import known_id
from tripmart.session import checkpoint_root

#: A document: rows equal in id and text are one.
DOC = ["doc_id", "digest"]
PLACE = [*DOC, "line"]


def _digest() -> Column:
    return F.xxhash64("text").alias("digest")


def stretches(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the shortest stretch with ``least`` words from each line on, and up to it; 0 if none."""
    total = np.concatenate([[0], np.cumsum(words)])
    lines = np.arange(len(words))
    end = np.searchsorted(total, total[:-1] + least)
    start = np.searchsorted(total, total[1:] - least, side="right") - 1
    return np.where(end <= len(words), end - lines, 0), np.where(start >= 0, lines + 1 - start, 0)


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line: its id and the lengths of its shortest sufficient stretches."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch.text:
                lines = text.encode().split(b"\n")
                words = np.fromiter((len(line.split()) for line in lines), np.int64, len(lines))
                ids = np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines)).view(np.int64)
                found.append((np.arange(len(lines)), ids, *stretches(words, min_words)))
            rows = batch[DOC].loc[batch.index.repeat([len(ids) for _, ids, _, _ in found])].reset_index(drop=True)
            for name, column in zip(("line", "id", "ahead", "behind"), zip(*found)):
                rows[name] = np.concatenate(column)
            yield rows

    texts = docs.select(known_id(), _digest(), F.col("text").cast("string")).filter("text IS NOT NULL")
    return texts.mapInPandas(split, "doc_id long, digest long, line long, id long, ahead long, behind long")


def _ranked(rows: DataFrame, keys: list[str], *others: str) -> DataFrame:
    """Places whose keys occur more than once, with ``rank``: the keys' place in sorted order."""
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("held")).filter("held > 1").drop("held")
    places = repeated.orderBy(*keys).withColumn("rank", F.monotonically_increasing_id()).checkpoint()
    return rows.join(places, keys).select(*PLACE, *others, "rank").checkpoint()


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Runs that also start earlier: (doc_id, digest, line, length), possibly overlapping.

    Earlier means a smaller doc_id, or an earlier line of the document.
    """
    checkpoint_root(docs.sparkSession)
    lines = _lines(docs, min_words).dropDuplicates(PLACE).checkpoint()
    ranks = _ranked(lines, ["id"], "ahead", "behind")
    runs = (
        ranks.select(*PLACE, F.col("ahead").alias("length"))
        .unionByName(ranks.select(*DOC, (F.col("line") - F.col("behind") + 1).alias("line"), F.col("behind").alias("length")))
        .filter("length > 0")
        .distinct()
        .checkpoint()
    )
    longest = runs.agg(F.max("length")).collect()[0][0] or 0
    found, size = None, 1
    while True:
        now = runs.filter((F.col("length") >= size) & (F.col("length") < 2 * size))
        named = _with_rank(_with_rank(now, ranks, F.lit(0), "head"), ranks, F.col("length") - size, "tail")
        place = F.struct(*PLACE)
        first = named.groupBy("length", "head", "tail").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("held"))
        later = (
            named.join(first.filter("held > 1"), ["length", "head", "tail"])
            .filter(place > F.col("first"))
            .select(*PLACE, "length")
        )
        found = later if found is None else found.unionByName(later)
        if longest < 2 * size:
            return found
        pairs = _with_rank(ranks.select(*PLACE, F.col("rank").alias("head")), ranks, F.lit(size), "tail")
        ranks = _ranked(pairs, ["head", "tail"])
        size *= 2


def _with_rank(rows: DataFrame, ranks: DataFrame, ahead: Column, name: str) -> DataFrame:
    """``rows`` plus the rank of the stretch ``ahead`` lines further on; rows without one drop."""
    other = ranks.select(*[F.col(c).alias(f"to_{c}") for c in PLACE], F.col("rank").alias(name))
    there = (
        F.col("doc_id").eqNullSafe(F.col("to_doc_id"))
        & (F.col("digest") == F.col("to_digest"))
        & (F.col("line") + ahead == F.col("to_line"))
    )
    return rows.join(other, there).select(*rows.columns, name)


def remove_repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from ``text``, plus three counts.

    Adds n_lines, n_removed (lines) and n_runs (separate removed stretches), replacing
    columns so named.  A run counts if it has at least ``min_words`` words; it may repeat
    inside one document.  Rows equal in doc_id and text are one document and are cut
    alike; a NULL doc_id comes before all others.  NULL texts have no lines.
    """
    spans = F.array_sort(F.collect_set(F.struct("line", "length")))
    cuts = repeated_runs(docs, min_words).groupBy(*DOC).agg(spans.alias("cuts"))
    named = docs.drop("n_lines", "n_removed", "n_runs").withColumn("digest__", _digest())
    joined = named.join(
        cuts.select(F.col("doc_id").alias("cut_id__"), F.col("digest").alias("cut_digest__"), F.col("cuts").alias("cuts__")),
        (known_id() == F.col("cut_id__")) & (F.col("digest__") == F.col("cut_digest__")),
        "left",
    )

    @F.pandas_udf("struct<text:string,n_lines:long,n_removed:long,n_runs:long>")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, cuts):
            if text is None:
                rows.append((None, 0, 0, 0))
                continue
            if spans is None:
                rows.append((text, text.count("\n") + 1, 0, 0))
                continue
            lines = text.split("\n")
            gone = np.zeros(len(lines) + 1, bool)
            for span in spans:
                gone[span["line"] : span["line"] + span["length"]] = True
            kept = "\n".join(line for line, out in zip(lines, gone) if not out)
            rows.append((kept, len(lines), int(gone.sum()), int((gone[:-1] & ~np.append(False, gone[:-2])).sum())))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_removed", "n_runs"])

    columns = [F.col(f"cut__.{c}") if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_removed", "n_runs")]
    # Called deterministic, it would run again for each filter on its results.
    return joined.withColumn("cut__", cut.asNondeterministic()(F.col("text").cast("string"), F.col("cuts__"))).select(
        *columns, "cut__.n_lines", "cut__.n_removed", "cut__.n_runs"
    )
