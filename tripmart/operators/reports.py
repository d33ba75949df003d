"""Reports over the stored star schema.

Endpoint roll-ups (trips, time and delay per state) scan the fact once,
emit each row in both roles, join the small location dimension and aggregate with map-side combining, so a hot center never
lands whole in one task.  Lane rankings count per pair the same way and
finish with a top-k that keeps only k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.joins import role_pairs, with_endpoints, with_location


def _delay() -> Column:
    return F.col("actual_time") - F.col("osrm_time")


def trips_by_state(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Departures plus arrivals per state; a trip within one state counts twice."""
    pairs = with_location(role_pairs(fact), locations, ["location_state"])
    return (
        pairs.groupBy("location_state")
        .agg(F.count(F.lit(1)).alias("total_trips"))
        .orderBy(F.col("total_trips").desc(), F.col("location_state").asc_nulls_first())
    )


def _role_mean(fact: DataFrame, locations: DataFrame, measure: Column, name: str) -> DataFrame:
    """Per state, the equal-weight mean of the source-role and destination-role means."""
    pairs = with_location(
        role_pairs(fact.withColumn("__measure", measure), ["__measure"]),
        locations,
        ["location_state"],
    )
    per_role = pairs.groupBy("location_state", "role").agg(F.avg("__measure").alias("role_mean"))
    return (
        per_role.groupBy("location_state")
        .agg(F.avg("role_mean").alias(name))
        .orderBy(F.col(name).desc_nulls_first(), F.col("location_state").asc_nulls_first())
    )


def avg_time_by_state(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Per state, the unweighted mean of the outbound and inbound mean actual_time."""
    return _role_mean(fact, locations, F.col("actual_time"), "avg_actual_time")


def avg_delay_by_state(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Per state, the unweighted mean of outbound and inbound mean delay (actual - estimate)."""
    return _role_mean(fact, locations, _delay(), "avg_delay")


def _lane_counts(fact: DataFrame, locations: DataFrame, col: str, out: tuple[str, str]) -> DataFrame:
    lanes = with_endpoints(fact, locations, col)
    return lanes.groupBy(
        F.col(f"source_{col}").alias(out[0]), F.col(f"destination_{col}").alias(out[1])
    ).agg(F.count(F.lit(1)).alias("total_trips"))


def top_k(df: DataFrame, by: str, keys: list[str], k: int) -> DataFrame:
    """The k rows with the largest ``by``, ties broken by ``keys`` ascending, NULL first."""
    return df.orderBy(
        F.col(by).desc_nulls_first(), *[F.col(c).asc_nulls_first() for c in keys]
    ).limit(k)


def top_state_lanes(fact: DataFrame, locations: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest directed state-to-state lanes, same-state lanes included."""
    keys = ["source_state", "destination_state"]
    return top_k(_lane_counts(fact, locations, "location_state", tuple(keys)), "total_trips", keys, k)


def top_location_lanes(fact: DataFrame, locations: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest directed lanes by location name; centers sharing a name merge."""
    keys = ["source_location", "destination_location"]
    return top_k(_lane_counts(fact, locations, "location_name", tuple(keys)), "total_trips", keys, k)


def top_lanes_per_source_state(fact: DataFrame, locations: DataFrame, k: int = 3) -> DataFrame:
    """For each source state, its k busiest destination states with their rank."""
    counts = _lane_counts(fact, locations, "location_state", ("source_state", "destination_state"))
    w = Window.partitionBy("source_state").orderBy(
        F.col("total_trips").desc(), F.col("destination_state").asc_nulls_first()
    )
    return (
        counts.withColumn("lane_rank", F.row_number().over(w))
        .filter(F.col("lane_rank") <= k)
        .select("source_state", "destination_state", "total_trips", "lane_rank")
    )


def on_time_rate_by_lane(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Per directed state lane: trips and the share with actual_time <= osrm_time."""
    lanes = with_endpoints(fact, locations, "location_state")
    on_time = F.when(
        F.col("actual_time").isNotNull() & F.col("osrm_time").isNotNull(),
        F.when(F.col("actual_time") <= F.col("osrm_time"), 1.0).otherwise(0.0),
    )
    return lanes.groupBy(
        F.col("source_location_state").alias("source_state"),
        F.col("destination_location_state").alias("destination_state"),
    ).agg(F.count(F.lit(1)).alias("trips"), F.avg(on_time).alias("on_time_share"))


def cutoff_impact(fact: DataFrame, dim_cutoff: DataFrame) -> DataFrame:
    """Trips and mean delay by cutoff flag (fact rows without a cutoff row drop)."""
    joined = fact.join(dim_cutoff.select("cutoff_id", "is_cutoff"), "cutoff_id", "inner")
    return joined.groupBy("is_cutoff").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(_delay()).alias("avg_delay")
    )


def cutoff_rate_by_source_state(
    fact: DataFrame, dim_cutoff: DataFrame, locations: DataFrame
) -> DataFrame:
    """Per source state: trips and the share flagged as cutoff."""
    joined = fact.join(dim_cutoff.select("cutoff_id", "is_cutoff"), "cutoff_id", "inner")
    loc = locations.select(
        F.col("location_id").alias("source_location_id"),
        F.col("location_state").alias("source_state"),
    )
    share = F.when(F.col("is_cutoff"), 1.0).when(~F.col("is_cutoff"), 0.0)
    return (
        joined.join(loc, "source_location_id", "inner")
        .groupBy("source_state")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg(share).alias("cutoff_share"))
    )


def route_type_mix_by_state(fact: DataFrame, dim_trip: DataFrame, locations: DataFrame) -> DataFrame:
    """Stored trips per source state and route type (every matching trip row pairs)."""
    joined = fact.select("trip_uuid", "source_location_id").join(
        dim_trip.select("trip_uuid", "route_type"), "trip_uuid", "inner"
    )
    loc = locations.select(
        F.col("location_id").alias("source_location_id"),
        F.col("location_state").alias("source_state"),
    )
    return (
        joined.join(loc, "source_location_id", "inner")
        .groupBy("source_state", "route_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def daily_trip_volume(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Fact rows and distinct trips per calendar date of trip creation."""
    joined = fact.select("trip_uuid", "time_id").join(
        dim_time.select("time_id", "trip_creation_time"), "time_id", "inner"
    )
    per_trip = joined.groupBy(
        F.to_date("trip_creation_time").alias("creation_date"), "trip_uuid"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_trip.groupBy("creation_date").agg(
        F.sum("n").cast("bigint").alias("fact_rows"), F.count(F.lit(1)).alias("trips")
    )


def delay_quantiles_by_state(
    fact: DataFrame, locations: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of delay per source state.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches across
    partitions, so a hot state costs no more memory than a small one; with the default
    accuracy the returned ranks are within 1/10,000 of the exact ones.
    """
    loc = locations.select(
        F.col("location_id").alias("source_location_id"),
        F.col("location_state").alias("source_state"),
    )
    delays = fact.select("source_location_id", _delay().alias("delay")).filter(
        F.col("delay").isNotNull()
    )
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    return (
        delays.join(loc, "source_location_id", "inner")
        .groupBy("source_state")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "source_state",
            "rows",
            F.col("q")[0].cast("double").alias("p50_delay"),
            F.col("q")[1].cast("double").alias("p90_delay"),
        )
    )


def schedule_usage(dim_trip: DataFrame) -> DataFrame:
    """Per route schedule: distinct trips and distinct non-NULL route types."""
    return dim_trip.groupBy("route_schedule_uuid").agg(
        F.count_distinct("trip_uuid").alias("trips"),
        F.count_distinct("route_type").alias("route_types"),
    )


def lane_delay_trend(fact: DataFrame, locations: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Mean delay per directed state lane and week of creation, beside the week before.

    Weeks start on Monday.  ``previous_avg_delay`` is NULL when the lane has no trip in the
    week before; NULL states are lanes of their own.
    """
    created = dim_time.select("time_id", F.to_date("trip_creation_time").alias("day")).filter("day IS NOT NULL")
    lane = ["source_state", "destination_state"]
    weekly = (
        with_endpoints(fact, locations, "location_state")
        .join(created, "time_id")
        .groupBy(
            F.col("source_location_state").alias("source_state"),
            F.col("destination_location_state").alias("destination_state"),
            F.trunc("day", "week").alias("week_start"),
        )
        .agg(F.count(F.lit(1)).alias("trips"), F.avg(_delay()).alias("avg_delay"))
    )
    week_before = Window.partitionBy(*lane).orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    return weekly.withColumn("previous_avg_delay", F.max("avg_delay").over(week_before))
