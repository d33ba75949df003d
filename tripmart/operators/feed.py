"""Landed trip files: exactly-once views, resent-file detection and per-file audits."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.labels import label_state
from tripmart.functions.timestamps import FORM_CLOCK, time_text_form
from tripmart.operators.cleaning import junk_condition, parsed_name, with_parsed_times
from tripmart.schemas import RAW_COLUMNS, TIME_COLUMNS


def dedupe_landed_rows(feed: DataFrame) -> DataFrame:
    """Each distinct record once (equal in all 22 load columns, NULL equal to NULL).

    Attributed to its earliest copy (smallest landed_at, ties by file name), with the
    number of copies.  One aggregation with map-side combining.
    """
    first = F.min(F.struct(F.col("landed_at"), F.col("source_file"))).alias("first")
    return feed.groupBy(*RAW_COLUMNS).agg(first, F.count(F.lit(1)).alias("copies")).select(
        "trip_uuid",
        "od_start_time",
        "segment_actual_time",
        F.col("first.source_file").alias("first_file"),
        F.col("first.landed_at").alias("first_landed_at"),
        "copies",
    )


def _row_hash(cols: list[str], seed_text: str) -> Column:
    # Hash of the whole record; NULLs and the text 'NULL' hash differently because
    # every value is wrapped in a struct with an explicit null marker.
    marked = [F.struct(F.col(c).isNull().alias("n"), F.col(c).cast("string").alias("v")) for c in cols]
    return F.xxhash64(F.lit(seed_text), *marked)


def resent_files(feed: DataFrame) -> DataFrame:
    """Pairs (file, earlier file) whose contents are the same bag of records.

    Each file is fingerprinted by its row count and two order-independent sums of
    record hashes; files with equal fingerprints are candidates, and every candidate
    pair is then confirmed exactly by matching its records with their multiplicities.
    """
    per_record = feed.groupBy("source_file", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_record = per_record.withColumn("h1", _row_hash(RAW_COLUMNS, "a")).withColumn(
        "h2", _row_hash(RAW_COLUMNS, "b")
    )
    landed = feed.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    prints = (
        per_record.groupBy("source_file")
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("records"),
            F.sum(F.col("h1").cast("decimal(38,0)") * F.col("n")).alias("s1"),
            F.sum(F.col("h2").cast("decimal(38,0)") * F.col("n")).alias("s2"),
        )
        .join(landed, "source_file")
    )
    a = prints.alias("a")
    b = prints.alias("b")
    candidates = a.join(
        b,
        (F.col("a.rows") == F.col("b.rows"))
        & (F.col("a.records") == F.col("b.records"))
        & (F.col("a.s1") == F.col("b.s1"))
        & (F.col("a.s2") == F.col("b.s2"))
        & (F.col("b.landed_at") < F.col("a.landed_at")),
    ).select(
        F.col("a.source_file").alias("source_file"),
        F.col("b.source_file").alias("earlier_file"),
        F.col("a.rows").alias("rows"),
        F.col("a.records").alias("records"),
    )
    ra = per_record.alias("ra")
    rb = per_record.alias("rb")
    same_record = reduce(
        lambda x, y: x & y,
        [F.col(f"ra.{c}").eqNullSafe(F.col(f"rb.{c}")) for c in RAW_COLUMNS],
    )
    matched = (
        candidates.alias("c")
        .join(ra, F.col("ra.source_file") == F.col("c.source_file"))
        .join(
            rb,
            (F.col("rb.source_file") == F.col("c.earlier_file"))
            & (F.col("rb.h1") == F.col("ra.h1"))
            & (F.col("rb.n") == F.col("ra.n"))
            & same_record,
        )
        .groupBy("c.source_file", "c.earlier_file", "c.rows", "c.records")
        .agg(F.count(F.lit(1)).alias("matched"))
    )
    return matched.filter(F.col("matched") == F.col("records")).select(
        "source_file", "earlier_file", F.col("rows").cast("bigint").alias("rows")
    )


def feed_row_flags(feed: DataFrame, run_date: _dt.date | str) -> DataFrame:
    """Landed rows with flags: null_key, bad_time, clean (passes every cleaning rule)."""
    parsed = with_parsed_times(feed, run_date)
    incomplete = reduce(lambda x, y: x | y, [F.col(c).isNull() for c in RAW_COLUMNS])
    null_key = F.col("trip_uuid").isNull()
    bad_time = ~null_key & F.col("__bad_time")
    clean = ~null_key & ~F.col("__bad_time") & ~incomplete & ~junk_condition()
    # Filters on a generator's values stay above it.  Pushed below, their many conditions would
    # multiply with every renamed column while the plan is optimised.
    flags = F.struct(null_key.alias("null_key"), bad_time.alias("bad_time"), clean.alias("is_clean"))
    return parsed.select("*", F.inline(F.array(flags)))


def _count_true(c: Column) -> Column:
    return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")


def feed_file_audit(feed: DataFrame, stored_fact: DataFrame, run_date: _dt.date | str) -> DataFrame:
    """Per landed file: rows, rows without key, rows with unreadable times, clean rows,
    and clean rows for trips the stored fact already holds."""
    flags = feed_row_flags(feed, run_date)
    stored = stored_fact.select("trip_uuid").distinct().withColumn("__stored", F.lit(True))
    marked = flags.join(stored, "trip_uuid", "left")
    return marked.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        _count_true(F.col("null_key")).alias("null_key_rows"),
        _count_true(F.col("bad_time")).alias("bad_time_rows"),
        _count_true(F.col("is_clean")).alias("clean_rows"),
        _count_true(F.col("is_clean") & F.col("__stored").isNotNull()).alias("stored_trip_rows"),
    )


def clean_feed_rows(feed: DataFrame, run_date: _dt.date | str) -> DataFrame:
    """Landed rows passing every cleaning rule, times parsed, with file name and landing time."""
    flags = feed_row_flags(feed, run_date).filter("is_clean")
    return flags.select(
        *[F.col(parsed_name(c)).alias(c) if c in TIME_COLUMNS else F.col(c) for c in RAW_COLUMNS],
        *[F.col(c).alias(f"{c}_text") for c in TIME_COLUMNS],
        "source_file",
        "landed_at",
    )


def late_rows_for_stored_trips(
    feed: DataFrame, stored_fact: DataFrame, run_date: _dt.date | str
) -> DataFrame:
    """Clean landed rows of trips the stored fact already holds, per trip and file."""
    clean = clean_feed_rows(feed, run_date)
    stored = stored_fact.select("trip_uuid").distinct()
    return (
        clean.join(stored, "trip_uuid", "left_semi")
        .groupBy("trip_uuid", "source_file")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("od_start_time").alias("first_od_start"))
    )


def sliding_delay_by_source_state(
    feed: DataFrame, run_date: _dt.date | str, size: str = "24 hours", slide: str = "6 hours"
) -> DataFrame:
    """Mean segment delay per source state over sliding windows of landed clean rows.

    Rows whose start text was a clock string (date lost) are left out.  Each row falls in
    every window [start, start + size) that contains its start; windows start at whole
    multiples of ``slide``.  The state is split from the source label.
    """
    rows = clean_feed_rows(feed, run_date).filter(
        ~(time_text_form(F.col("od_start_time_text")) == FORM_CLOCK)
    )
    return (
        rows.select(
            F.window("od_start_time", size, slide).alias("w"),
            label_state("source_name").alias("source_state"),
            (F.col("segment_actual_time") - F.col("segment_osrm_time")).alias("delay"),
        )
        .groupBy(F.col("w.start").alias("window_start"), "source_state")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("delay").alias("avg_delay"))
    )
