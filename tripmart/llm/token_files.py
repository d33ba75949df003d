"""Compressed token-id files: documents in id order, coded in blocks that stand alone.

A file set is a Parquet table whose rows are segments: runs of whole documents with their
ids, lengths and coded blocks.  Every block has its own model and checksum, so damage
stays within it and segments are read in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.ids import id_column, known_id
from tripmart.llm.range_coder import BLOCK_IDS, decode_blocks, encode_blocks
from tripmart.llm.tokens import text_encoder

TASK_BYTES = 32_000_000
SEGMENT_IDS = 8_000_000
SEGMENT_SCHEMA = (
    "task int, segment int, n_ids long, doc_ids binary, lengths binary, block_ids int, "
    "blocks array<binary>, checksums array<long>"
)


def _segment(task: int, number: int, doc_ids: list, texts_ids: list[np.ndarray]) -> tuple:
    """Code whole documents as equally long blocks; the last ones may be filled up with zeros."""
    ids = np.concatenate(texts_ids)
    blocks = max(1, -(-len(ids) // BLOCK_IDS))
    length = -(-len(ids) // blocks)
    matrix = np.zeros(blocks * length, np.uint32)
    matrix[: len(ids)] = ids
    matrix = matrix.reshape(blocks, length)
    names = np.array(doc_ids, "<i8")
    lengths = np.fromiter(map(len, texts_ids), "<i8", len(texts_ids))
    return (
        task, number, len(ids), names.tobytes(), lengths.tobytes(), length,
        encode_blocks(matrix), [zlib.crc32(row.astype("<u4").tobytes()) for row in matrix],
    )


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Write the token ids of ``docs`` (doc_id, text), each with an end id, to a new folder.

    Documents are in ascending doc_id order, NULL first; rows repeating a doc_id follow each
    other.  A NULL or empty text is the end id alone.
    """
    texts = docs.select(known_id(), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder, task, number = text_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        doc_ids, held, count = [], [], 0
        columns = [c.split()[0] for c in SEGMENT_SCHEMA.split(", ")]
        for batch in batches:
            for doc_id, ids in zip(batch.doc_id.tolist(), encoder.each(batch.text.tolist())):
                doc_ids.append(doc_id)
                held.append(np.append(ids, np.uint32(end_id)))
                count += len(ids) + 1
                if count >= SEGMENT_IDS:
                    yield pd.DataFrame([_segment(task, number, doc_ids, held)], columns=columns)
                    doc_ids, held, count, number = [], [], 0, number + 1
        encoder.forget()
        if held:
            yield pd.DataFrame([_segment(task, number, doc_ids, held)], columns=columns)

    (
        texts.repartitionByRange(max(1, -(-size // TASK_BYTES)), "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInPandas(code, SEGMENT_SCHEMA)
        .write.option("compression", "none")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a folder: doc_id, start, n_tokens, ids_crc32 and, if wanted, ids.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of the
    ids as little-endian 32-bit integers.  A block that fails its own checksum is an error.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One short row per segment.
    before = Window.orderBy("task", "segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select("task", "segment", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))
    schema = "task int, segment int, doc_id long, within long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                matrix = decode_blocks(list(row.blocks), row.block_ids)
                for number, (ids, checksum) in enumerate(zip(matrix, row.checksums)):
                    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
                        raise ValueError(f"block {number} of segment {row.segment} of task {row.task} is damaged")
                ids = matrix.reshape(-1).astype("<u4")
                lengths = np.frombuffer(row.lengths, "<i8")
                ends = np.cumsum(lengths)
                parts = [ids[a:b] for a, b in zip(ends - lengths, ends)]
                out = pd.DataFrame({
                    "task": row.task, "segment": row.segment, "doc_id": id_column(np.frombuffer(row.doc_ids, "<i8")), "within": ends - lengths,
                    "n_tokens": lengths, "ids_crc32": [zlib.crc32(p) for p in parts],
                })
                yield out.assign(ids=[p.astype(np.int32) for p in parts]) if with_ids else out

    return (
        segments.drop("n_ids")
        .mapInPandas(decode, schema)
        .join(starts, ["task", "segment"])
        .select("doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
    )
