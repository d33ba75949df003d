"""Held-out accuracy and odd rows of the two text classifiers."""

import os
import random

from pyspark.sql import functions as F

from tripmart.llm.language_mix import fit_languages, identify_languages
from tripmart.llm.quality import fit_quality, score_quality

ENGLISH = "the ships that were waiting in the harbour left with the morning tide and the wind "
GERMAN = "die schiffe warteten im hafen und fuhren mit der flut am morgen hinaus auf das meer "


def _tables(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    )
    return docs, spark.read.parquet(os.path.join(folder, "labels.parquet"))


def test_languages_of_unseen_documents(spark, data_dir):
    docs, _ = _tables(spark, os.path.join(data_dir, "sf0.01"))
    found = identify_languages(docs.filter("held_out"), fit_languages(docs.filter("NOT held_out")))
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).collect()[0][0]
    assert right >= 0.97


def test_mixed_and_odd_texts(spark):
    learn = spark.createDataFrame([(1, ENGLISH * 3, "en"), (2, GERMAN * 3, "de"), (3, None, "en"), (4, "x", None)], "doc_id long, text string, lang string")
    model = fit_languages(learn)
    mixed = model.shares(ENGLISH * 10 + GERMAN * 5)
    assert set(mixed) == {"en", "de"} and 0.55 < mixed["en"] < 0.8
    rows = [(1, ENGLISH, 5), (2, None, 5), (3, "", 5), (4, "123 !? _ ²", 5), (None, GERMAN, 5), (None, GERMAN, 5)]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, score int"), model).collect()
    assert [r.lang_pred for r in found] == ["en", "und", "und", "und", "de", "de"]
    assert all(0 <= r.score <= 1 for r in found)
    unlearned = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, score int"), fit_languages(learn.limit(0)))
    assert {r.lang_pred for r in unlearned.collect()} == {"und"}


def test_quality_of_unseen_documents(spark, data_dir):
    docs, labels = _tables(spark, os.path.join(data_dir, "sf0.1"))
    learn = labels.join(docs.filter("NOT held_out").select("doc_id"), "doc_id")
    scored = score_quality(docs.join(labels, "doc_id").filter("held_out"), fit_quality(docs, learn))
    kept = {
        r["quality"]: r["kept"]
        for r in scored.groupBy("quality").agg(F.avg((F.col("quality_score") >= 0.7).cast("int")).alias("kept")).collect()
    }
    assert kept[1] >= 0.95 and kept[0] <= 0.1


def test_quality_of_odd_rows(spark):
    rows = [(1, ENGLISH, 1), (2, "BUY!! NOW!! " * 9, 0), (3, None, 1), (4, GERMAN, None), (5, "?", 7), (None, "x", 1)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    docs = spark.createDataFrame([(1, None, "a"), (1, "", "a"), (None, ENGLISH, "b")], "doc_id long, text string, quality_score string")
    for labels in (labelled, labelled.filter("quality = 1"), labelled.limit(0)):
        model = fit_quality(labelled.select("doc_id", "text"), labels)
        scores = [r.quality_score for r in score_quality(docs, model).collect()]
        assert scores[0] == scores[1] and all(0 <= s <= 1 for s in scores)
    assert score_quality(docs.limit(0), model).count() == 0


def _ending_apart(count, opening_words):
    """Made-up texts (doc_id, text, quality) of random words; only their last words differ by quality."""
    rng = random.Random(4)
    word = lambda letters: "".join(rng.choices(letters, k=6))
    endings = [[word("abcdefghij") for _ in range(60)], [word("abcdefghij") for _ in range(60)]]
    return [
        (i, " ".join([*(word("klmnopqrst") for _ in range(opening_words)), *rng.choices(endings[i % 2], k=200)]), i % 2)
        for i in range(count)
    ]


def _scores_apart(spark, rows):
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    learn = labelled.filter("doc_id % 5 > 0")
    scored = score_quality(labelled.filter("doc_id % 5 = 0"), fit_quality(labelled.select("doc_id", "text"), learn.drop("text"))).collect()
    return min(r.quality_score for r in scored if r.quality) > 0.7 > 0.3 > max(r.quality_score for r in scored if not r.quality)


def test_quality_that_shows_late_in_the_texts(spark):
    assert _scores_apart(spark, _ending_apart(600, 300))


def test_quality_from_long_texts_only(spark):
    assert _scores_apart(spark, _ending_apart(60, 3000))


def test_quality_when_many_labelled_texts_are_empty(spark):
    rows = _ending_apart(60, 20)
    empty = [(i, "", i % 2) for i in range(100, 3100)]
    labelled = spark.createDataFrame(rows + empty, "doc_id long, text string, quality int")
    docs, labels = labelled.select("doc_id", "text"), labelled.select("doc_id", "quality")
    model = fit_quality(docs, labels, rows_per_label=10)
    good, bad = (model.score([text for _, text, quality in rows if quality == label]) for label in (1, 0))
    assert good.min() > bad.max()


def test_languages_of_long_and_empty_texts(spark):
    rows = [(1, ENGLISH * 300, "en"), (2, GERMAN, "de"), *[(i, " 12 ", "de") for i in range(3, 40)]]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows_per_language=1)
    assert set(model.shares(ENGLISH)) == {"en"} and set(model.shares(GERMAN)) == {"de"}
