"""Packing of documents into fixed-length training sequences.

Documents become token ids plus an end id; only documents longer than a sequence are
cut.  Pieces are placed by bounded-space online best fit: a fixed number of sequences
is open, a bitset keyed by free space finds the tightest one that still holds the
piece, and when too many are open the fullest closes first.  Tasks pack independent
shares of the pieces.  What each share leaves open is packed once more, whole, as if
every open sequence were one piece, so splitting the work costs almost no space.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.ids import NO_ID, known_id
from tripmart.llm.tokens import text_encoder
from tripmart.session import checkpoint_root

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, sequence_length: int
) -> DataFrame:
    """Pieces of at most ``sequence_length`` ids per row of ``docs`` (doc_id, text).

    A NULL or empty text is the end id alone; repeated rows give repeated pieces.  A NULL
    doc_id is ``NO_ID`` here.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.doc_id, encoder.each(batch.text.tolist())):
                ids = np.append(ids, end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), sequence_length)):
                    part = ids[start : start + sequence_length]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out
        encoder.forget()

    return docs.select(known_id(), F.col("text").cast("string")).mapInPandas(cut, PIECE_SCHEMA)


class OpenSequences:
    """At most ``limit`` open sequences; each placement takes the tightest fit."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit = size, limit
        self.by_space: list[list[int]] = [[] for _ in range(size + 1)]
        self.spaces = 0
        self.open = self.made = 0

    def _put(self, sequence: int, space: int) -> None:
        self.by_space[space].append(sequence)
        self.spaces |= 1 << space
        self.open += 1

    def _take(self, space: int) -> int:
        held = self.by_space[space]
        sequence = held.pop()
        if not held:
            self.spaces &= ~(1 << space)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of this length."""
        fits = self.spaces >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.size, self.made
            self.made += 1
        if space > length:
            self._put(sequence, space - length)
            if self.open > self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return sequence, self.size - space

    def still_open(self) -> dict[int, int]:
        """Free space of each open sequence."""
        return {s: space for space, held in enumerate(self.by_space) for s in held}


def _pack_round(pieces: DataFrame, sequence_length: int, open_limit: int, share: int) -> DataFrame:
    """Adds sequence_id, place and open_space (NULL once closed) to rows with a length."""
    tasks = max(1, -(-pieces.count() // share))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        held = list(batches)
        if not held:
            return
        rows = pd.concat(held, ignore_index=True)
        sequences = OpenSequences(sequence_length, open_limit)
        placed = [sequences.place(n) for n in rows.length.tolist()]
        left = sequences.still_open()
        base = TaskContext.get().partitionId() << 32
        rows["sequence_id"] = [base + s for s, _ in placed]
        rows["place"] = [o for _, o in placed]
        rows["open_space"] = pd.array([left.get(s) for s, _ in placed], dtype="Int64")
        yield rows

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(tasks).mapInPandas(
        pack, f"{schema}, sequence_id long, place long, open_space long"
    )


def pack_pieces(
    pieces: DataFrame, sequence_length: int = 4096, open_limit: int = 2048, share: int = 50_000
) -> DataFrame:
    """Place rows (with a ``length``) into sequences: adds ``sequence_id`` and ``offset``.

    Offsets fill each sequence from 0 without gaps.  ``share`` is how many pieces one
    task packs; lengths above ``sequence_length`` are an error of the caller.
    """
    checkpoint_root(pieces.sparkSession)
    first = _pack_round(pieces, sequence_length, open_limit, share).checkpoint()
    rest = (
        first.filter("open_space IS NOT NULL")
        .groupBy("sequence_id")
        .agg((F.lit(sequence_length) - F.first("open_space")).alias("length"))
        .withColumnRenamed("sequence_id", "part")
        .checkpoint()
    )
    again = _pack_round(rest, sequence_length, open_limit, share).select(
        "part", F.col("sequence_id").alias("joined"), F.col("place").alias("shift")
    )
    # Sequences of the second round get negative numbers, apart from those of the first.
    return first.join(again.checkpoint(), F.col("sequence_id") == F.col("part"), "left").select(
        *pieces.columns,
        F.coalesce(-F.col("joined") - 1, "sequence_id").alias("sequence_id"),
        (F.col("place") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int = 1, sequence_length: int = 4096
) -> DataFrame:
    """Whole documents packed into sequences: one row per piece with its place and checksum.

    ``docs`` has doc_id and text.  Documents keep together unless longer than a
    sequence.  An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_file, end_id, sequence_length).checkpoint()
    return pack_pieces(pieces, sequence_length).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
