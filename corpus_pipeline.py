"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, with the columns of ``documents``; the last
returns the place of every piece in its sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.decontaminate import remove_passages
from tripmart.llm.jobs import GOOD_SCORE, quality_model, tokenizer_file
from tripmart.llm.line_runs import remove_repeated_lines
from tripmart.llm.packing import pack_documents
from tripmart.llm.quality import score_quality
from tripmart.llm.simhash import drop_near_duplicates
from tripmart.session import scratch_path


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = score_quality(docs, quality_model(spark, sf_dir), "quality_score__")
    return scored.filter(F.col("quality_score__") >= GOOD_SCORE).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs; those left without words go."""
    cut = remove_repeated_lines(docs)
    return cut.filter("n_removed = 0 OR text RLIKE '[^ \\t\\n\\r]'").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; those that are mostly benchmark go."""
    return remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of each document in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, sequence_length=4096)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmark_passages),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
