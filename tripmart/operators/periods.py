"""Distinct trips and schedules per center for any range of days, from small stored summaries.

A summary is a pair of HyperLogLog sketches per center and day.  Sketches of many days merge
into one that counts what they share once, so a range needs no trip rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: 2^14 registers: a standard error below 1%, and exact for small numbers.
PRECISION = 14
SKETCHES = {"trips": "trip_uuid", "schedules": "route_schedule_uuid"}


def daily_summaries(clean: DataFrame) -> DataFrame:
    """(center, day, trips, schedules): sketches of what a center sent or received on a day."""
    ends = F.array(
        F.struct(F.col("source_center").alias("center"), F.to_date("od_start_time").alias("day")),
        F.struct(F.col("destination_center").alias("center"), F.to_date("od_end_time").alias("day")),
    )
    handled = clean.select(*SKETCHES.values(), F.inline(ends))
    return handled.groupBy("center", "day").agg(*[F.hll_sketch_agg(c, PRECISION).alias(n) for n, c in SKETCHES.items()])


def add_to_summaries(spark: SparkSession, path: str, clean: DataFrame) -> None:
    """Add cleaned rows to the summaries stored at ``path``, which keeps one per center and day.

    Only days that the rows touch are read and written, and adding rows again changes nothing.
    """
    new = daily_summaries(clean).checkpoint()
    days = [r.day for r in new.select("day").distinct().collect()]  # calendar days, a few bytes each
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:  # nothing stored yet
        stored = None
    if stored is not None:
        same_days = stored.filter(F.col("day").isin(days)).select(*new.columns)
        merged = [F.hll_union_agg(n).alias(n) for n in SKETCHES]
        new = new.unionByName(same_days).groupBy("center", "day").agg(*merged).checkpoint()
    new.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def center_trips_in_periods(summaries: DataFrame, periods: list[tuple[_dt.date, _dt.date]]) -> DataFrame:
    """Estimated distinct trips and schedules per center for ranges of days, both ends included."""
    ranges = F.array(*[F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in periods])
    asked = summaries.select("center", "day", *SKETCHES, F.inline(ranges)).filter("day BETWEEN first_day AND last_day")
    return asked.groupBy("center", "first_day", "last_day").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(n)).alias(f"approx_{n}") for n in SKETCHES]
    )
