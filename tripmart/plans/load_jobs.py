"""Jobs that load or repair a warehouse, each a function of ``(spark, folder)``.

They copy the stored star tables of the data folder into a new warehouse under the
session's shared checkpoint folder (``spark.checkpoint.dir``), so the source tables
are never changed, and run the load there.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import reports
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.star import fill_location_states
from tripmart.plans import corrections, migration
from tripmart.plans.jobs import run_date
from tripmart.plans.loading import LoadInterrupted, run_daily_load
from tripmart.plans.warehouse import Warehouse
from tripmart.schemas import DIM_LOCATION, RAW_COLUMNS, STAR_TABLES
from tripmart.session import scratch_path
from tripmart.sources.tables import trip_export, trip_feed


def seeded_warehouse(spark: SparkSession, folder: str, purpose: str) -> Warehouse:
    """A fresh warehouse holding a copy of the folder's stored star tables."""
    return Warehouse.seeded(spark, folder, scratch_path(spark, purpose))


def daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw export into a copy of the stored warehouse; rows inserted per table."""
    wh = seeded_warehouse(spark, folder, "daily-load")
    return run_daily_load(spark, trip_export(spark, folder), wh, run_date(spark))


def reload_same_run_date(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily load twice with the same input and run date; the second summary (all zero)."""
    wh = seeded_warehouse(spark, folder, "reload")
    raw = trip_export(spark, folder)
    run_daily_load(spark, raw, wh, run_date(spark)).collect()
    return run_daily_load(spark, raw, wh, run_date(spark))


def table_fingerprints(wh: Warehouse) -> DataFrame:
    """Row count and an order-independent content hash of every star table."""
    parts = []
    for name in STAR_TABLES:
        df = wh.read(name)
        parts.append(
            df.select(F.xxhash64(*df.columns).alias("h")).agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                F.sum(F.col("h").cast("decimal(38,0)")).cast("string").alias("content_hash"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def retry_after_partial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a load after the time dimension is appended, rerun it, and compare with an unbroken load.

    Returns per table: rows after the retry, rows after an unbroken load, and whether the
    two tables hold exactly the same rows.
    """
    raw = trip_export(spark, folder)
    day = run_date(spark)
    broken = seeded_warehouse(spark, folder, "retry")
    try:
        run_daily_load(spark, raw, broken, day, stop_after="dim_time")
    except LoadInterrupted:
        pass
    run_daily_load(spark, raw, broken, day).collect()
    clean_run = seeded_warehouse(spark, folder, "unbroken")
    run_daily_load(spark, raw, clean_run, day).collect()
    a = table_fingerprints(broken).alias("a")
    b = table_fingerprints(clean_run).alias("b")
    return a.join(b, "table_name").select(
        "table_name",
        F.col("a.rows").alias("rows_after_retry"),
        F.col("b.rows").alias("rows_unbroken"),
        ((F.col("a.rows") == F.col("b.rows")) & (F.col("a.content_hash") == F.col("b.content_hash"))).alias(
            "identical"
        ),
    )


def landed_on(feed: DataFrame, day: _dt.date | str) -> DataFrame:
    """Raw load columns of the landed rows whose file landed on ``day`` (midnight to midnight)."""
    start = F.lit(str(day)).cast("date").cast("timestamp_ntz")
    end = F.lit(str(day)).cast("date").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    return feed.filter((F.col("landed_at") >= start) & (F.col("landed_at") < end)).select(*RAW_COLUMNS)


# Landing day caught up by ``load_feed_day`` when the session names none.
DEFAULT_FEED_DAY = "2026-04-20"
FEED_DAY_CONF = "spark.tripmart.feedDay"


def load_feed_day(spark: SparkSession, folder: str) -> DataFrame:
    """Load all files landed on one day as one batch into a copy of the stored warehouse."""
    day = spark.conf.get(FEED_DAY_CONF, DEFAULT_FEED_DAY)
    wh = seeded_warehouse(spark, folder, "feed-day")
    return run_daily_load(spark, landed_on(trip_feed(spark, folder), day), wh, run_date(spark))


def trips_by_state_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily load, then report trips per state over the tables as written."""
    wh = seeded_warehouse(spark, folder, "after-load")
    run_daily_load(spark, trip_export(spark, folder), wh, run_date(spark)).collect()
    return reports.trips_by_state(wh.read("fact_trip_metrics"), wh.read("dim_location"))


def dedupe_stored_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Repair a copy of the stored fact after a retried append: keep each distinct row once.

    The deduplicated rows are written completely before the table is replaced.
    """
    wh = seeded_warehouse(spark, folder, "dedupe-fact")
    deduped = wh.read("fact_trip_metrics").dropDuplicates()
    wh.replace("fact_trip_metrics", deduped, scratch_path(spark, "dedupe-staging"))
    return wh.read("fact_trip_metrics")


def backfill_location_states(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the state of stored locations that predate the state column, in a copy of the table."""
    wh = seeded_warehouse(spark, folder, "backfill")
    clean = clean_trips(trip_export(spark, folder), run_date(spark))
    filled = fill_location_states(wh.read("dim_location"), clean)
    wh.replace("dim_location", filled, scratch_path(spark, "backfill-staging"))
    return wh.read("dim_location")


def migrate_stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The fact of a copy of the warehouse after its time and cutoff ids became content keys."""
    wh = seeded_warehouse(spark, folder, "migrate")
    migration.migrate_keys(wh, scratch_path(spark, "migrate-staging"))
    return wh.read("fact_trip_metrics")


def reload_corrected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of trips that the daily load set aside, loaded after correction by majority."""
    wh = seeded_warehouse(spark, folder, "corrected")
    run_daily_load(spark, trip_export(spark, folder), wh, run_date(spark))
    return corrections.reload_corrected_trips(wh, run_date(spark))


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    """Rows and trips set aside per run date and reason."""
    return quarantine.groupBy(F.col("run_date").cast("date").alias("run_date"), "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("trip_uuid").alias("trips")
    )


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export, then all landed rows on the next day, and sum up what both set aside."""
    wh = seeded_warehouse(spark, folder, "quarantine")
    day = _dt.date.fromisoformat(run_date(spark))
    run_daily_load(spark, trip_export(spark, folder), wh, day)
    run_daily_load(spark, trip_feed(spark, folder).select(*RAW_COLUMNS), wh, day + _dt.timedelta(days=1))
    return quarantine_counts(wh.read_quarantine())


def location_state_column(spark: SparkSession, location_table: str) -> DataFrame:
    """Add the nullable state column to a stored location table written before it existed.

    Appends a zero-row file that carries the full declared schema, so every reader of
    the table sees the column; rows written before it read NULL.  Idempotent.
    """
    current = spark.read.parquet(location_table)
    if "location_state" not in current.columns:
        spark.createDataFrame([], DIM_LOCATION).write.mode("append").parquet(location_table)
    return spark.read.option("mergeSchema", "true").parquet(location_table).select(
        *[f.name for f in DIM_LOCATION.fields]
    )
