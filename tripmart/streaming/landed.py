"""Structured Streaming over landed trip files.

Landed files are read as a file stream with the declared schema, in the order the file
source lists them (modification time).  A waiting backlog is taken many files at a time;
landing time and file name rank the files of a micro-batch, and every result is that of
taking them one by one.

* ``start_stream_load`` runs the insert-only daily load on the new files against the
  tables left by earlier ones.  New rows are staged under the batch id before any append,
  so a batch run again after a failure reuses exactly the same rows; the stream's
  checkpoint makes a restart resume after the last committed batch.
* The same handler keeps the trips-per-state report current: it writes the exact change that
  each landed file makes (new fact rows paired with all locations, plus earlier fact rows
  paired with new locations), so the report can be read as it stood after any file.
* ``start_hourly_leg_starts`` counts leg starts per center and hour with a per-file
  watermark: a row is late when its start is more than the allowed delay before the latest
  start in files that landed earlier.  (Spark's built-in watermark compares with the batch
  before the previous one, which lets rows through that this rule drops.)

Every per-batch write overwrites that batch's own folder, so reruns are idempotent.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.timestamps import FORM_CLOCK, time_text_form
from tripmart.operators.feed import clean_feed_rows
from tripmart.operators.joins import role_pairs, with_location
from tripmart.operators.reports import trips_by_state
from tripmart.plans.loading import run_daily_load
from tripmart.plans.warehouse import Warehouse
from tripmart.schemas import FEED_SCHEMA, RAW_COLUMNS
from tripmart.sources.tables import conform

FILES_PER_BATCH = 1000
REPORT_SCHEMA = "landed_file struct<landed_at: timestamp_ntz, source_file: string>, location_state string, total_trips bigint"


def read_landed_stream(
    spark: SparkSession, landing_dir: str, fmt: str = "parquet", files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Landed files as a stream, at most ``files_per_batch`` a micro-batch, declared columns only."""
    reader = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
    )
    if fmt == "csv":
        reader = reader.option("header", True)
    return conform(reader.format(fmt).load(landing_dir), FEED_SCHEMA)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _state_change(
    fact_new: DataFrame, loc_new: DataFrame, fact_now: DataFrame, loc_now: DataFrame
) -> DataFrame:
    """Exact change of trips per state that each file of a batch makes.

    New fact rows pair with every location after the batch; fact rows from before the
    batch pair with the batch's new locations.  A pair counts from the file that completes
    it.  ``*_now`` may already hold the batch's rows (a rerun), so the before/after sets are
    rebuilt from the batch's own rows.
    """
    fact_before = fact_now.join(fact_new.select("trip_uuid").distinct(), "trip_uuid", "left_anti")
    loc_new = loc_new.withColumnRenamed("landed_file", "location_file")
    loc_after = loc_now.join(loc_new.select("location_id"), "location_id", "left_anti").unionByName(loc_new, allowMissingColumns=True)
    part_new = with_location(role_pairs(fact_new, ["landed_file"]), loc_after, ["location_state", "location_file"])
    if not loc_new.isEmpty():
        part_old = with_location(role_pairs(fact_before), loc_new, ["location_state", "location_file"])
        part_new = part_new.unionByName(part_old, allowMissingColumns=True)
    return (
        part_new
        .groupBy(F.greatest("landed_file", "location_file").alias("landed_file"), "location_state")
        .agg(F.count(F.lit(1)).alias("total_trips"))
    )


def _landed(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """A micro-batch's rows, stored and read back through the normal session.

    Streams run without adaptive execution; small files are loaded much faster with it.
    """
    batch.select(*FEED_SCHEMA.names).write.mode("overwrite").parquet(path)
    return spark.read.schema(FEED_SCHEMA).parquet(path)


class StreamLoad:
    """Paths of one stream load: warehouse, per-batch staging and the report changes."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, work_dir: str, run_date: _dt.date | str):
        self.spark = spark
        self.warehouse = warehouse
        self.work_dir = work_dir.rstrip("/")
        self.run_date = str(run_date)

    def prepare(self) -> None:
        """Create the tables and write the base report."""
        self.warehouse.create()
        self.write_base_report()

    def staging(self, batch_id: int) -> str:
        return f"{self.work_dir}/staging/batch={batch_id}"

    @property
    def report_path(self) -> str:
        return f"{self.work_dir}/trips_by_state_changes.parquet"

    def write_base_report(self) -> None:
        """The report over the tables before the stream (batch -1); written once."""
        path = f"{self.report_path}/batch=-1"
        if not _exists(self.spark, path):
            base = trips_by_state(self.warehouse.read("fact_trip_metrics"), self.warehouse.read("dim_location"))
            base.write.mode("overwrite").parquet(path)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        staging = self.staging(batch_id)
        landed = _landed(self.spark, batch, f"{self.work_dir}/input/batch={batch_id}")
        ranked = landed.select(*RAW_COLUMNS, F.struct("landed_at", "source_file").alias("landed_file"))
        load_id = f"{self.work_dir.rsplit('/', 1)[-1]}-{batch_id}"
        run_daily_load(
            self.spark, ranked, self.warehouse, self.run_date, staging=staging, create=False, file="landed_file", load_id=load_id
        )
        staged = {
            name: self.spark.read.parquet(f"{staging}/{name}.parquet")
            for name in ("fact_trip_metrics", "dim_location")
        }
        change = _state_change(
            staged["fact_trip_metrics"],
            staged["dim_location"],
            self.warehouse.read("fact_trip_metrics"),
            self.warehouse.read("dim_location"),
        )
        change.write.mode("overwrite").parquet(f"{self.report_path}/batch={batch_id}")

    def current_trips_by_state(self, after: tuple[_dt.datetime, str] | None = None) -> DataFrame:
        """Trips per state over the stored tables plus everything the stream appended.

        ``after`` names a landed file by landing time and name: the report is then given as it
        stood once that file was loaded.
        """
        changes = self.spark.read.schema(REPORT_SCHEMA).parquet(self.report_path)
        if after:
            landed_at, source_file = after
            last = F.struct(F.lit(landed_at).cast("timestamp_ntz").alias("landed_at"), F.lit(source_file).alias("source_file"))
            changes = changes.filter(F.col("landed_file").isNull() | (F.col("landed_file") <= last))
        return changes.groupBy("location_state").agg(F.sum("total_trips").cast("bigint").alias("total_trips"))


def start_stream_load(
    spark: SparkSession,
    landing_dir: str,
    load: StreamLoad,
    checkpoint_location: str,
    fmt: str = "parquet",
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start loading landed files; restartable from ``checkpoint_location``."""
    load.prepare()
    writer = (
        read_landed_stream(spark, landing_dir, fmt, files_per_batch)
        .writeStream.foreachBatch(load.handle)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


STARTS_SCHEMA = "od_start_time timestamp_ntz, source_center string, landed_at timestamp_ntz"
PEAKS_SCHEMA = "landed_at timestamp_ntz, latest timestamp_ntz"
COUNTS_SCHEMA = "window_start timestamp_ntz, source_center string, rows bigint"


class HourlyLegStarts:
    """Per-file watermarked hourly counts of leg starts per source center.

    The state is two small tables per batch: the latest start of every landing time
    (``peaks``) and the hourly counts.  Late rows never hold the latest start, so peaks
    need not know which rows were late.
    """

    def __init__(self, spark: SparkSession, work_dir: str, run_date: _dt.date | str, delay_hours: int = 24):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.run_date = str(run_date)
        self.delay = F.make_dt_interval(F.lit(0), F.lit(delay_hours))

    def _path(self, what: str, batch_id: int) -> str:
        return f"{self.work_dir}/{what}.parquet/batch={batch_id}"

    def _state(self, what: str, schema: str) -> DataFrame:
        return self.spark.read.schema(f"{schema}, batch int").parquet(f"{self.work_dir}/{what}.parquet")

    def prepare(self) -> None:
        """Make sure that the state can be read before the first file."""
        for what, schema in (("peaks", PEAKS_SCHEMA), ("counts", COUNTS_SCHEMA)):
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self._path(what, -1))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        (
            clean_feed_rows(batch, self.run_date)
            .filter(time_text_form(F.col("od_start_time_text")) != FORM_CLOCK)
            .select("od_start_time", "source_center", "landed_at")
            .write.mode("overwrite")
            .parquet(self._path("starts", batch_id))
        )
        starts = self.spark.read.schema(STARTS_SCHEMA).parquet(self._path("starts", batch_id))
        starts.groupBy("landed_at").agg(F.max("od_start_time").alias("latest")).write.mode("overwrite").parquet(
            self._path("peaks", batch_id)
        )
        peaks = self._state("peaks", PEAKS_SCHEMA).filter(F.col("batch") <= batch_id)
        # One short row per landing time; files that landed together do not make each other late.
        earlier = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
        marks = (
            peaks.groupBy("landed_at")
            .agg(F.max("latest").alias("latest"), F.max("batch").alias("batch"))
            .select("landed_at", "batch", F.max("latest").over(earlier).alias("mark"))
        )
        kept = starts.join(marks.filter(F.col("batch") == batch_id), "landed_at").filter(
            F.col("mark").isNull() | (F.col("od_start_time") >= F.col("mark") - self.delay)
        )
        hour = F.window("od_start_time", "1 hour").start.alias("window_start")
        kept.groupBy(hour, "source_center").agg(F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            self._path("counts", batch_id)
        )
        self._emit_closed(batch_id, marks)

    def _emit_closed(self, batch_id: int, marks: DataFrame) -> None:
        """Write the windows that no later file can add to and that were still open before."""
        before, after = marks.agg(
            F.max(F.when(F.col("batch") < batch_id, F.col("mark"))).cast("string"), F.max("mark").cast("string")
        ).collect()[0]
        if after is None or before == after:
            return
        hour = F.make_dt_interval(F.lit(0), F.lit(1))

        def closed(mark: str) -> Column:
            return F.col("window_start") <= F.lit(mark).cast("timestamp_ntz") - self.delay - hour

        counts = self._state("counts", COUNTS_SCHEMA).filter(F.col("batch") <= batch_id)
        closing = counts.filter(closed(after) if before is None else closed(after) & ~closed(before))
        self._total(closing).write.mode("overwrite").parquet(self._path("emitted", batch_id))

    @staticmethod
    def _total(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start", "source_center").agg(F.sum("rows").cast("bigint").alias("rows"))

    def totals(self) -> DataFrame:
        """Counts per (window_start, source_center) over every committed file."""
        return self._total(self._state("counts", COUNTS_SCHEMA))


def start_hourly_leg_starts(
    spark: SparkSession,
    landing_dir: str,
    job: HourlyLegStarts,
    checkpoint_location: str,
    fmt: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start the watermarked hourly count over landed files; restartable."""
    job.prepare()
    return (
        read_landed_stream(spark, landing_dir, fmt, files_per_batch)
        .writeStream.foreachBatch(job.handle)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
