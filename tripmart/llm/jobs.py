"""Corpus jobs over a data folder: functions of (spark, folder) that return full results.

Rows to hold out are chosen by a checksum of the document id, so every run and every job
agrees on them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.byte_repeats import remove_repeated_bytes
from tripmart.llm.decontaminate import find_passages
from tripmart.llm.fill_middle import fill_in_middle, original_text
from tripmart.llm.language_mix import fit_languages, identify_languages
from tripmart.llm.line_runs import remove_repeated_lines
from tripmart.llm.lm_scoring import score_texts
from tripmart.llm.packing import pack_documents
from tripmart.llm.quality import QualityModel, fit_quality, score_quality
from tripmart.llm.sharding import even_tree, number_in_groups, shard_of, with_own_region
from tripmart.llm.simhash import near_duplicate_groups
from tripmart.llm.token_files import read_token_files, write_token_files
from tripmart.llm.vector_pairs import near_duplicate_vectors
from tripmart.session import scratch_path

GOOD_SCORE = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a backoff model of four fifths of them."""
    return score_texts(_table(spark, folder, "documents"), _remainder(5) != 1)


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings with equal labels at cosine 0.93 or more."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), 0.93)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as compressed files and report what they hold."""
    path = scratch_path(spark, "token-ids")
    write_token_files(_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path, with_ids=False)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, max_distance=2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and of which items."""
    found = find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with later copies of repeated line runs removed, and what was removed."""
    return remove_repeated_lines(_table(spark, folder, "documents"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 100-byte strings that occur earlier."""
    rows = remove_repeated_bytes(_table(spark, folder, "documents"), 100)
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text_bytes", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _remainder(4) == 2
    model = fit_languages(docs.filter(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_shares")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document, or piece of one, in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1, sequence_length=4096)


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Quality model of the labelled documents that are not held out."""
    learn = _remainder(4) != 2
    return fit_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels").filter(learn))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is good text, learned from three quarters of the labels."""
    scored = score_quality(_table(spark, folder, "documents"), quality_model(spark, folder), "score")
    return scored.select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def documents_with_middle_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and checksums of both directions."""
    done = fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "fim.*")
    restored = original_text(F.col("output"), F.col("form"))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document among eight, its place there, and its shard among nine."""
    tree = even_tree(8)
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), with_own_region(tree)).alias("grown_shard"),
    )
    return number_in_groups(rows, "shard", "slot")
