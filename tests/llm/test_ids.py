"""Ids that no float can hold, beside a NULL one, in every operator that takes ids through pandas."""

import os

import pytest
from pyspark.sql import functions as F

from tripmart.llm.decontaminate import find_passages
from tripmart.llm.line_runs import remove_repeated_lines
from tripmart.llm.lm_scoring import score_texts
from tripmart.llm.packing import pack_documents
from tripmart.llm.token_files import read_token_files, write_token_files

BIG = 1152921504606846977
TEXT = "a line of five words"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(None, TEXT), (BIG, TEXT), (BIG + 1, TEXT)], "doc_id long, text string").coalesce(1)


def test_ids_stay_exact(spark, docs, scratch):
    words, pieces = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    write_token_files(docs, f"{scratch}/ids", pieces)
    benchmark = docs.select(F.lit("i").alias("item_id"), "text")
    results = {
        "scores": score_texts(docs, F.lit(True)), "places": pack_documents(docs, words),
        "token files": read_token_files(spark, f"{scratch}/ids"), "passages": find_passages(docs, benchmark, 4),
    }
    got = {name: {r.doc_id for r in rows.collect()} for name, rows in results.items()}
    assert got == dict.fromkeys(results, {None, BIG, BIG + 1})
    kept = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert kept == {None: TEXT, BIG: "", BIG + 1: ""}
