"""A live board of trips, kept while their files land.

The stream turns each clean row into the two things that it tells: a segment, and a start of
a leg.  Spark's state store holds every such record once, for good, so a copy counts only
when it is the first, however late and in whatever form it lands again.  What a batch brings
for the first time is stored as changes per trip and landed file; the board is their sum.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.timestamps import FORM_CLOCK, time_text_form
from tripmart.operators.feed import clean_feed_rows
from tripmart.operators.routes import SEGMENT
from tripmart.streaming.landed import FILES_PER_BATCH, read_landed_stream

CHANGES_SCHEMA = (
    "trip_uuid string, landed_at timestamp_ntz, source_file string, segments bigint, delay_so_far bigint, "
    "last_leg_start timestamp_ntz, last_center string, batch int"
)


def first_seen_records(landed: DataFrame, run_date: _dt.date | str) -> DataFrame:
    """Segments and leg starts of a stream of landed rows, each only in the batch that first has it.

    Columns are those of a segment and last_leg_start; a segment has no start, and a start has
    only trip and center.  ``file`` is the first landed file of the batch that holds the record.
    """
    segment = F.struct(*SEGMENT, F.lit(None).cast("timestamp_ntz").alias("last_leg_start"))
    start = F.struct(
        *[F.col(c) if c in ("trip_uuid", "destination_center") else F.lit(None).cast("string" if c == "source_center" else "int").alias(c) for c in SEGMENT],
        F.col("od_start_time").alias("last_leg_start"),
    )
    dated = time_text_form("od_start_time_text") != FORM_CLOCK
    clean = clean_feed_rows(landed, run_date)
    records = clean.select(
        F.explode(F.array(segment, F.when(dated, start))).alias("record"),
        F.struct("landed_at", "source_file").alias("file"),
        F.current_timestamp().alias("now"),  # the same for all of a batch, also when it is repeated
    ).filter("record IS NOT NULL")
    seen = records.select("record.*", "file", "now").groupBy(*SEGMENT, "last_leg_start")
    known = seen.agg(F.min("file").alias("file"), F.min("now").alias("first"), F.max("now").alias("latest"))
    return known.filter("first = latest").drop("first", "latest")


def _sum_up(changes: DataFrame, *keys: str | Column) -> DataFrame:
    """Totals per key; the latest start brings its center, the smallest if several have it."""
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("segments", "delay_so_far")]
    by_start = changes.groupBy(*keys, "last_leg_start").agg(*sums, F.min("last_center").alias("last_center"))
    last = F.max(F.struct("last_leg_start", "last_center")).alias("last")
    return by_start.groupBy(*keys).agg(*sums, last).select(*keys, "segments", "delay_so_far", "last.*")


class TripBoard:
    """The board's changes under ``work_dir``, one folder a batch, which a repeated batch replaces."""

    def __init__(self, spark: SparkSession, work_dir: str, run_date: _dt.date | str):
        self.spark = spark
        self.path = f"{work_dir.rstrip('/')}/trip_changes.parquet"
        self.run_date = str(run_date)

    def handle(self, records: DataFrame, batch_id: int) -> None:
        is_segment = F.col("source_center").isNotNull()
        changes = records.select(
            "trip_uuid", "file.*",
            is_segment.cast("int").alias("segments"),
            F.when(is_segment, F.col("segment_actual_time") - F.col("segment_osrm_time")).otherwise(0).alias("delay_so_far"),
            "last_leg_start",
            F.when(~is_segment, F.col("destination_center")).alias("last_center"),
        )
        totals = _sum_up(changes, "trip_uuid", "landed_at", "source_file")
        totals.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self, landed_at: _dt.datetime | None = None) -> DataFrame:
        """One row per trip: segments, delay_so_far, last_leg_start and last_center.

        With ``landed_at``, the board as it stood once all files up to that time had landed.
        """
        changes = self.spark.read.schema(CHANGES_SCHEMA).parquet(self.path)
        if landed_at is not None:
            changes = changes.filter(F.col("landed_at") <= F.lit(landed_at).cast("timestamp_ntz"))
        board = _sum_up(changes, "trip_uuid")
        return board.filter("segments > 0")


def start_trip_board(
    spark: SparkSession,
    landing_dir: str,
    board: TripBoard,
    checkpoint_location: str,
    fmt: str = "parquet",
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start keeping the board; it resumes from ``checkpoint_location`` without counting twice."""
    records = first_seen_records(read_landed_stream(spark, landing_dir, fmt, files_per_batch), board.run_date)
    writer = records.writeStream.outputMode("update").foreachBatch(board.handle).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
