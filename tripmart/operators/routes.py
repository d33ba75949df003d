"""Legs with their true times, and what follows from them: journeys and routes over states."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.star import center_states

LEG = ["trip_uuid", "source_center", "destination_center"]
SEGMENT = [*LEG, "actual_time", "osrm_time", "segment_actual_time", "segment_osrm_time"]


def restore_leg_times(clean_with_forms: DataFrame) -> DataFrame:
    """One row per leg (trip and both centers) with its creation, start and end time.

    All rows of a leg were written from one start and one end, and all rows of a trip from one
    creation time, but many texts lost the date, the time of day or the seconds.  The largest
    value of the texts that kept their date is the most complete one.  Clock strings give no
    value, so nothing depends on a run date; a time that only they hold is NULL.
    """

    def dated(name: str):
        return F.max(F.when(~F.col(f"{name}_is_clock"), F.col(name))).alias(name)

    legs = clean_with_forms.groupBy(*LEG).agg(*map(dated, ("trip_creation_time", "od_start_time", "od_end_time")))
    # The legs of a trip are few, however many rows it has.
    created = F.max("trip_creation_time").over(Window.partitionBy("trip_uuid")).alias("trip_creation_time")
    return legs.select(*LEG, created, "od_start_time", "od_end_time")


def trip_delays(clean: DataFrame) -> DataFrame:
    """(trip_uuid, delay): minutes over the estimate, each segment once however often it was sent."""
    return (
        clean.select(*SEGMENT)
        .distinct()
        .groupBy("trip_uuid")
        .agg(F.sum(F.col("segment_actual_time") - F.col("segment_osrm_time")).alias("delay"))
    )


def _state_of(rows: DataFrame, center: str, states: DataFrame, name: str) -> DataFrame:
    known = states.select(F.col("location_id").alias(center), F.col("state").alias(name))
    return rows.join(known, center, "left").withColumn(name, F.coalesce(name, F.lit("")))


def journey_delay_by_state_lane(clean_with_forms: DataFrame) -> DataFrame:
    """Trips and mean delay of whole journeys per first and final state."""
    legs = restore_leg_times(clean_with_forms).filter("od_start_time IS NOT NULL")
    place = F.struct("od_start_time", "source_center", "destination_center")
    ends = legs.groupBy("trip_uuid").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    journeys = ends.select("trip_uuid", "first.source_center", "last.destination_center")
    states = center_states(clean_with_forms)
    placed = _state_of(_state_of(journeys, "source_center", states, "origin_state"), "destination_center", states, "final_state")
    return (
        placed.join(trip_delays(clean_with_forms), "trip_uuid")
        .groupBy("origin_state", "final_state")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("delay").alias("avg_delay"))
    )


def joined_legs(legs: DataFrame, states: DataFrame) -> DataFrame:
    """(trip_uuid, passed): states passed on each stretch of legs that join at their centers.

    Legs without a start are left out.  ``passed`` begins with the first leg's source state.
    """
    in_trip = Window.partitionBy("trip_uuid").orderBy("od_start_time", "source_center", "destination_center")
    started = legs.filter("od_start_time IS NOT NULL")
    places = started.select(
        *LEG,
        F.row_number().over(in_trip).alias("place"),
        F.coalesce(F.lag("destination_center").over(in_trip) != F.col("source_center"), F.lit(True)).alias("breaks"),
    )
    numbered = places.withColumn("stretch", F.sum(F.col("breaks").cast("int")).over(Window.partitionBy("trip_uuid").orderBy("place")))
    with_states = _state_of(_state_of(numbered, "source_center", states, "origin"), "destination_center", states, "next")
    ordered = F.sort_array(F.collect_list(F.struct("place", "origin", "next")))
    return with_states.groupBy("trip_uuid", "stretch").agg(ordered.alias("legs")).select(
        "trip_uuid", F.concat(F.slice("legs.origin", 1, 1), "legs.next").alias("passed")
    )


def top_state_routes(legs: DataFrame, states: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` routes of two or more joined legs that most trips take: (route, legs, trips).

    Routes are counted by length.  A longer route holds a shorter one of at least as many
    trips, so counting stops at a length of which no route could still get into the list.
    Ties go to the smaller route, then to fewer legs.
    """
    stretches = joined_legs(legs, states).filter(F.size("passed") > 2).checkpoint()
    longest = stretches.agg(F.max(F.size("passed"))).collect()[0][0] or 0
    order = [F.desc("trips"), "route", "legs"]
    found: list[DataFrame] = []
    for length in range(2, longest):
        runs = F.expr(f"transform(sequence(1, size(passed) - {length}), i -> array_join(slice(passed, i, {length + 1}), ' > '))")
        counts = (
            stretches.filter(F.size("passed") > length)
            .select("trip_uuid", F.explode(runs).alias("route"))
            .distinct()
            .groupBy("route")
            .agg(F.lit(length).alias("legs"), F.count(F.lit(1)).alias("trips"))
        )
        found.append(counts.orderBy(*order).limit(k).checkpoint())
        best = reduce(DataFrame.unionByName, found).orderBy(*order).limit(k)
        least, size = best.agg(F.min("trips"), F.count(F.lit(1))).collect()[0]
        most = found[-1].agg(F.max("trips")).collect()[0][0]
        if size == k and most < least:
            break
    if not found:
        return stretches.select(F.lit("").alias("route"), F.lit(0).alias("legs"), F.lit(0).cast("long").alias("trips")).limit(0)
    return best
