"""Language identification for texts that may mix languages.

Each language is a distribution over letter trigrams.  A text is seen as a mixture:
expectation-maximisation estimates how much of it each language wrote, and of the sets
of leading languages the one with the best penalised likelihood is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import checkpoint_root

UNDETERMINED = "und"
BUCKET_BITS = 15
# ASCII letters in lower case; every other ASCII byte is a word break.
_FOLD = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of the lower-cased letters, with counts; breaks count once."""
    data = np.frombuffer(b" " + text.lower().encode().translate(_FOLD) + b" ", np.uint8)
    gap = data == 32
    data = data[np.append(True, ~(gap[1:] & gap[:-1]))].astype(np.uint32)
    code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)
    counts = np.bincount(code, minlength=1)
    found = np.flatnonzero(counts)
    return found, counts[found].astype(float)


@dataclass(frozen=True)
class LanguageModel:
    """Languages and their trigram probabilities, one row per language."""

    languages: list[str]
    chances: np.ndarray

    def shares(self, text: str | None, steps: int = 12, penalty: float = 8.0) -> dict[str, float]:
        """Estimated share of each language in the text; empty without letters.

        Languages are ranked by their share in the full mixture.  Starting from the first
        alone, the next joins as long as the likelihood gains more than ``penalty`` times
        the usual half log of the text's length.
        """
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return {}
        grams, counts = _trigrams(text)
        seen, total = self.chances[:, grams], counts.sum()

        def fit(rows: np.ndarray, steps: int) -> tuple[np.ndarray, float]:
            chance, part = seen[rows], np.full(len(rows), 1 / len(rows))
            for _ in range(steps if len(rows) > 1 else 0):
                part = part * (chance @ (counts / (part @ chance))) / total
            return part, float(counts @ np.log(part @ chance))

        order = np.argsort(-fit(np.arange(len(seen)), steps)[0], kind="stable")
        best, (part, likelihood) = 1, fit(order[:1], 0)
        for size in range(2, len(order) + 1):
            wider, gained = fit(order[:size], steps)
            if gained - likelihood <= penalty * 0.5 * np.log(total + 1):
                break
            best, part, likelihood = size, wider, gained
        return {self.languages[i]: float(p) for i, p in zip(order[:best], part)}


def fit_languages(docs: DataFrame, rows_per_language: int = 1000) -> LanguageModel:
    """Learn trigram distributions from rows (doc_id, text, lang); rows lacking any are ignored.

    At most ``rows_per_language`` texts of each language are used, chosen by a hash of the
    id among those with letters; counting happens on the executors.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.withColumn("text", F.col("text").cast("string")).filter(r"text RLIKE '\\p{L}'")
    named = docs.filter("lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang").checkpoint()
    languages = [r["lang"] for r in named.select("lang").distinct().collect()]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang").text:
                total = np.zeros(1 << BUCKET_BITS, np.int64)
                for text in texts:
                    grams, counts = _trigrams(text)
                    total[grams] += counts.astype(np.int64)
                found = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "gram": found, "n": total[found]})

    if not languages:
        return LanguageModel([], np.zeros((0, 1 << BUCKET_BITS)))
    samples = [
        named.filter(F.col("lang") == lang).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_language) for lang in languages
    ]
    # A bounded number of ids for each language.
    sample = F.broadcast(reduce(DataFrame.unionByName, samples))
    texts = docs.select("doc_id", "text").join(sample, "doc_id")
    table = (
        texts.select("lang", "text")
        .mapInPandas(count, "lang string, gram int, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(table.lang.unique())
    counts = np.full((len(languages), 1 << BUCKET_BITS), 0.2)
    np.add.at(counts, (np.searchsorted(languages, table.lang), table.gram), table.n)
    return LanguageModel(languages, counts / counts.sum(axis=1, keepdims=True))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` plus lang_pred, score and lang_shares (a map); columns so named are replaced.

    ``lang_pred`` is the language with the largest share and ``score`` that share.  NULL
    texts and texts without letters are ``und`` with score 0.
    """

    @F.pandas_udf("map<string,double>")
    def shares(text: pd.Series) -> pd.Series:
        return pd.Series([model.shares(t) for t in text], dtype=object)

    largest_first = lambda a, b: F.when(a.value > b.value, -1).when(a.value < b.value, 1).otherwise(0)
    found = F.get(F.array_sort(F.map_entries("lang_shares"), largest_first), F.lit(0))
    return (
        docs.withColumn("lang_shares", shares(F.col("text").cast("string")))
        .withColumn("lang_pred", F.coalesce(found["key"], F.lit(UNDETERMINED)))
        .withColumn("score", F.least(F.lit(1.0), F.coalesce(found["value"], F.lit(0.0))))
    )
