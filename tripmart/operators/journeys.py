"""Trip journeys from cleaned rows: legs, whole-journey totals, gaps and deviations.

A trip has several legs (origin-destination pairs) and each leg several
segment rows with cumulative measures.  Everything here aggregates with
map-side combining keyed on the trip or leg, so even a trip with a very
large number of rows is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.schemas import DECIMAL, RAW_COLUMNS

LEG_KEY = ["trip_uuid", "source_center", "destination_center", "od_start_time"]


def leg_summary(clean: DataFrame, extra_aggs: list | None = None) -> DataFrame:
    """One row per leg (trip, source, destination, start) over distinct cleaned rows.

    ``segments`` counts the leg's distinct rows; end time and the cumulative measures
    are their largest values, which is where the last segment ends.
    """
    distinct_rows = clean.dropDuplicates()
    aggs = [
        F.max("od_end_time").alias("od_end_time"),
        F.count(F.lit(1)).alias("segments"),
        F.max("actual_time").alias("leg_actual_time"),
        F.max("osrm_time").alias("leg_osrm_time"),
        F.max("start_scan_to_end_scan").alias("start_scan_to_end_scan"),
    ]
    return distinct_rows.groupBy(*LEG_KEY).agg(*aggs, *(extra_aggs or []))


def trip_journey_totals(clean: DataFrame) -> DataFrame:
    """Whole-journey totals per trip from its distinct cleaned rows."""
    distinct_rows = clean.select(*RAW_COLUMNS).dropDuplicates()
    per_leg = distinct_rows.groupBy(*LEG_KEY).agg(
        F.count(F.lit(1)).alias("segments"),
        F.sum("segment_actual_time").alias("seg_actual"),
        F.sum("segment_osrm_time").alias("seg_osrm"),
        F.sum("segment_osrm_distance").alias("seg_dist"),
        F.max("od_end_time").alias("last_end"),
    )
    return per_leg.groupBy("trip_uuid").agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum("segments").cast("bigint").alias("segments"),
        F.sum("seg_actual").cast("bigint").alias("total_segment_actual_time"),
        F.sum("seg_osrm").cast("bigint").alias("total_segment_osrm_time"),
        F.sum("seg_dist").cast(DECIMAL).alias("total_segment_osrm_distance"),
        F.min("od_start_time").alias("first_od_start"),
        F.max("last_end").alias("last_od_end"),
    )


def trip_leg_gaps(clean_with_forms: DataFrame) -> DataFrame:
    """Idle minutes between consecutive legs of a trip (next start minus this end).

    Rows whose start or end text was a clock string (date lost) are left out before
    legs are formed.  Legs are ordered by start, then source and destination center.
    """
    dated = clean_with_forms.filter(~F.col("od_start_time_is_clock") & ~F.col("od_end_time_is_clock"))
    legs = leg_summary(dated.select(*RAW_COLUMNS))
    w = Window.partitionBy("trip_uuid").orderBy("od_start_time", "source_center", "destination_center")
    nxt = legs.select(
        "trip_uuid",
        "od_start_time",
        "od_end_time",
        F.lead("od_start_time").over(w).alias("next_od_start_time"),
    ).filter(F.col("next_od_start_time").isNotNull())
    gap_us = F.timestamp_diff("MICROSECOND", F.col("od_end_time"), F.col("next_od_start_time"))
    return nxt.select(
        "trip_uuid",
        "od_start_time",
        "next_od_start_time",
        (gap_us / F.lit(60_000_000.0)).alias("gap_minutes"),
    )


def hub_daily_throughput(clean_with_forms: DataFrame) -> DataFrame:
    """Legs departing and arriving per center and day.

    A leg departs on the date of its start and arrives on the date of its end; a date
    that came from a clock string is left out for that event.
    """
    legs = leg_summary(
        clean_with_forms,
        extra_aggs=[
            F.max(~F.col("od_start_time_is_clock")).alias("start_dated"),
            F.max(
                F.struct(
                    F.col("od_end_time").alias("t"), (~F.col("od_end_time_is_clock")).alias("dated")
                )
            ).alias("end_row"),
        ],
    )
    events = F.array(
        F.when(
            F.col("start_dated"),
            F.struct(
                F.col("source_center").alias("center"),
                F.to_date("od_start_time").alias("day"),
                F.lit(1).alias("dep"),
                F.lit(0).alias("arr"),
            ),
        ),
        F.when(
            F.col("end_row.dated"),
            F.struct(
                F.col("destination_center").alias("center"),
                F.to_date("od_end_time").alias("day"),
                F.lit(0).alias("dep"),
                F.lit(1).alias("arr"),
            ),
        ),
    )
    return (
        legs.select(F.explode(events).alias("e"))
        .filter(F.col("e").isNotNull())
        .select("e.*")
        .groupBy("center", "day")
        .agg(
            F.sum("dep").cast("bigint").alias("departures"),
            F.sum("arr").cast("bigint").alias("arrivals"),
        )
    )


def trip_deviations(survivors: DataFrame) -> DataFrame:
    """Per trip, actual minus estimated time and distance from the row the fact keeps."""
    return survivors.select(
        "trip_uuid",
        "route_type",
        "source_center",
        (F.col("actual_time") - F.col("osrm_time")).alias("time_diff"),
        # One digit of room before the point keeps all 18 places of the difference.
        (F.col("actual_distance_to_destination").cast("decimal(37,18)") - F.col("osrm_distance").cast("decimal(37,18)"))
        .cast(DECIMAL)
        .alias("distance_diff"),
    )


def distance_discrepancy(deviations: DataFrame) -> DataFrame:
    """Per route type as given: trips and mean distance discrepancy."""
    return deviations.groupBy("route_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("distance_diff").cast("double").alias("avg_distance_diff"),
    )


def top_delayed_trips(deviations: DataFrame, k: int = 100) -> DataFrame:
    """The k trips with the largest time_diff, ties by trip_uuid."""
    return (
        deviations.orderBy(F.col("time_diff").desc_nulls_last(), F.col("trip_uuid").asc())
        .limit(k)
        .select("trip_uuid", "source_center", "time_diff")
    )


def stored_vs_raw_trip_drift(fact: DataFrame, survivors: DataFrame) -> DataFrame:
    """For trips stored and present again in raw rows, compare the stored fact with the survivor row."""
    stored = fact.dropDuplicates()
    joined = stored.alias("f").join(survivors.alias("s"), "trip_uuid", "inner")
    same = F.coalesce(
        (F.col("f.source_location_id") == F.col("s.source_center"))
        & (F.col("f.destination_location_id") == F.col("s.destination_center")),
        F.lit(False),
    )
    return joined.select(
        "trip_uuid",
        same.alias("same_endpoints"),
        (F.col("s.actual_time") - F.col("f.actual_time")).alias("actual_time_change"),
    )


def hub_throughput_anomalies(throughput: DataFrame, days: int = 14) -> DataFrame:
    """Centers and days with less than half the center's median departures of the days before.

    Takes rows of ``hub_daily_throughput``.  Days without departures count 0, up to the
    last day on which any center has one.
    """
    departures = throughput.filter("departures > 0").select("center", "day", "departures")
    last = departures.agg(F.max("day").alias("last"))
    # After so many days without departures the median is 0, and nothing falls below it.
    until = F.least(F.date_add("day", days), "last")
    calendar = departures.crossJoin(F.broadcast(last)).select("center", F.explode(F.sequence("day", until)).alias("day")).distinct()
    # Rows of a center are calendar days, few however many trips it has.
    before = Window.partitionBy("center").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    daily = calendar.join(departures, ["center", "day"], "left").withColumn(
        "departures", F.coalesce("departures", F.lit(0).cast("bigint"))
    )
    held = daily.withColumn("held", F.collect_list("departures").over(before))
    ranked = F.sort_array(F.concat("held", F.array_repeat(F.lit(0).cast("bigint"), F.lit(days) - F.size("held"))))
    middle = ranked[(days - 1) // 2] + ranked[days // 2]
    return held.select("center", "day", "departures", (middle / 2).alias("trailing_median")).filter(
        "departures < trailing_median / 2"
    )
