"""Quality scores from compression: is a text cheaper to write down after good or after bad text?

Two zstandard dictionaries are built from labelled good and bad texts.  A text is
compressed in chunks with each; the difference of the sizes, divided by the text's own
size, becomes a probability by logistic calibration on labelled texts that the
dictionaries have not seen.  Chunking makes every part of a long text count alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import checkpoint_root

CHUNK = 2048
PIECE = 512
DICTIONARY_BYTES = 400_000


def _excess(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """(size after bad text - size after good text) / own size, per text; 0 for empty ones."""
    sizes = [
        zstandard.ZstdCompressor(
            level=3,
            dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            write_content_size=False,
            write_dict_id=False,
        ).compress
        for d in (bad, good)
    ]
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        chunks = [raw[k : k + CHUNK] for k in range(0, len(raw), CHUNK)]
        if chunks:
            after_bad, after_good = (sum(len(size(c)) for c in chunks) for size in sizes)
            out[i] = (after_bad - after_good) / len(raw)
    return out


@dataclass(frozen=True)
class QualityModel:
    """Dictionary contents and the calibration ``logit = intercept + slope * excess``."""

    good: bytes
    bad: bytes
    intercept: float
    slope: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.intercept + self.slope * _excess(texts, self.good, self.bad))))


def _calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one feature by Newton steps, lightly ridged."""
    spread = x.std() or 1.0
    design = np.column_stack([np.ones(len(x)), x / spread])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 0.1 * beta
        bend = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        beta = beta + step
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1] / spread)


def _contents(texts: DataFrame) -> dict[tuple[int, int], list[tuple[int, bytes]]]:
    """Hashed pieces for the dictionaries of each label and half, from all places of the texts.

    Pieces are chosen by a hash of their bytes, about twice as much as a dictionary holds.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for quality, half, text in zip(batch.quality, batch.half, batch.text):
                raw = text.encode()
                pieces = [raw[k : k + PIECE] for k in range(0, len(raw), PIECE)]
                yield pd.DataFrame({"quality": quality, "half": half, "piece": pieces})

    pieces = texts.mapInPandas(cut, "quality int, half int, piece binary").distinct()
    pieces = pieces.withColumn("digest", F.xxhash64("piece"))
    sizes = pieces.groupBy("quality", "half").agg(F.sum(F.length("piece")).alias("size"))
    part = F.pmod("digest", F.lit(1 << 20)) / (1 << 20)
    chosen = pieces.join(F.broadcast(sizes), ["quality", "half"]).filter(part * F.col("size") < 2 * DICTIONARY_BYTES)
    out = {(label, half): [] for label in (0, 1) for half in (0, 1)}
    for row in chosen.collect():
        out[row["quality"], row["half"]].append((row["digest"], bytes(row["piece"])))
    return out


def _dictionary(pieces: list[tuple[int, bytes]]) -> bytes:
    """Contents of a dictionary: the pieces in order of their hashes, as much as fits."""
    return b"".join(piece for _, piece in sorted(set(pieces)))[:DICTIONARY_BYTES]


def learn_quality(texts: DataFrame, shares: dict[int, float]) -> QualityModel:
    """Model from texts (quality: 1 good, 0 bad; half: 0 or 1; text); ``shares`` are the labels' true shares.

    For calibration each half of the texts is measured against dictionaries of the other.
    Texts are cut and measured on the executors, so they may be of any length.
    """
    pieces = _contents(texts)
    others = {half: [_dictionary(pieces[label, 1 - half]) for label in (1, 0)] for half in (0, 1)}

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (quality, half), held in batch.groupby(["quality", "half"]).text:
                yield pd.DataFrame({"quality": quality, "excess": _excess(held.tolist(), *others[half])})

    rows = sorted((r["quality"], r["excess"]) for r in texts.mapInPandas(measure, "quality int, excess double").collect())
    y, x = np.array(rows, float).T
    weight = np.where(y == 1, shares[1] / max(1, (y == 1).sum()), shares[0] / max(1, (y == 0).sum())) * len(y)
    intercept, slope = _calibrate(x, y, weight)
    good, bad = (_dictionary(pieces[label, 0] + pieces[label, 1]) for label in (1, 0))
    return QualityModel(good, bad, intercept, slope)


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_label: int = 2000) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good, 0 bad).

    The model needs few texts: at most ``rows_per_label`` of each label are used, chosen by a
    hash of the id among those that are not empty, weighted back to the labels' true shares.
    Other label values are ignored.  With one label or none the score is that label's, or
    one half.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", F.col("text").cast("string")).filter("text <> ''")
    labels = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int"))
    counts = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    usable = labels.join(docs.select("doc_id"), "doc_id", "left_semi").checkpoint()
    first = lambda label: usable.filter(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label)
    sample = F.broadcast(first(0).unionByName(first(1)))  # at most twice rows_per_label
    texts = docs.join(sample, "doc_id").select("quality", F.xxhash64("text").alias("digest"), "text").checkpoint()
    digests = {0: [], 1: []}
    for row in texts.select("quality", "digest").distinct().collect():
        digests[row["quality"]].append(row["digest"])
    if not digests[0] or not digests[1]:
        return QualityModel(b"", b"", 3.0 * (bool(digests[1]) - bool(digests[0])), 0.0)
    # Equal texts are in one half, so that none is measured against itself.
    bad, good = (sorted(digests[label])[len(digests[label]) // 2] for label in (0, 1))
    half = F.col("digest") >= F.when(F.col("quality") == 1, good).otherwise(bad)
    return learn_quality(texts.withColumn("half", half.cast("int")), {label: n / sum(counts.values()) for label, n in counts.items()})


def score_quality(docs: DataFrame, model: QualityModel, output: str = "quality_score") -> DataFrame:
    """``docs`` with a column of probabilities that a text is good; replaces ``output`` if present.

    NULL and empty texts get the score of a text without evidence.
    """

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(model.score(text.tolist()))

    return docs.withColumn(output, score(F.col("text").cast("string")))
