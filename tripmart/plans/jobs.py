"""Batch jobs over a data folder, each a function of ``(spark, folder)``.

A data folder holds the raw export (``trip_data``), landed files
(``trip_feed``) and the stored star tables, one Parquet table each.  Every
job reads whole tables and returns a DataFrame plan; at most a scalar (a row
count, a start node, a convergence measure) reaches the Spark driver.
Jobs that clean raw rows anchor date-less clock strings on the run date,
taken from the session setting ``spark.tripmart.runDate``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import cleaning, feed, forecast, journeys, models, network, periods, quality, reports, routes, sketches, spellings, star
from tripmart.functions.keys import cutoff_key, time_key
from tripmart.functions.labels import label_name, label_state
from tripmart.plans.dashboard import dashboard_rows, read_dashboard, write_dashboard
from tripmart.plans.loading import empty_star_tables, prepare_load
from tripmart.schemas import PRIMARY_KEYS, RAW_COLUMNS, STAR_TABLES
from tripmart.session import checkpoint_root, computed_once, scratch_path
from tripmart.sources.tables import raw_trips, read_table, trip_export, trip_feed

RUN_DATE_CONF = "spark.tripmart.runDate"
# Run date used when the session names none: the day the current exports were loaded.
DEFAULT_RUN_DATE = "2026-05-04"
# Departures after this day are not yet complete when the weekly forecast is made.
LAST_KNOWN_DAY = "2026-04-12"


def run_date(spark: SparkSession) -> str:
    return spark.conf.get(RUN_DATE_CONF, DEFAULT_RUN_DATE)


def _stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_trips(trip_export(spark, folder), run_date(spark))


def _clean_with_forms(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_trips_with_forms(trip_export(spark, folder), run_date(spark))


def _survivors(spark: SparkSession, folder: str) -> DataFrame:
    return star.trip_survivor_rows(_clean(spark, folder))


# --- Reading and staging ------------------------------------------------------------


def read_trip_export(spark: SparkSession, folder: str) -> DataFrame:
    """The raw export with the declared 22 columns, times as text, other columns dropped."""
    return trip_export(spark, folder)


def stage_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with a trip key, 22 load columns."""
    return cleaning.stage_trips(trip_export(spark, folder))


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows with all four time columns read as timestamps; unreadable rows set aside."""
    return cleaning.normalize_timestamps(
        cleaning.stage_trips(trip_export(spark, folder)), run_date(spark)
    )


def quarantine_bad_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """(trip_uuid, column_name, bad_value) for every unreadable time of a staged row."""
    return cleaning.quarantine_bad_timestamps(
        cleaning.stage_trips(trip_export(spark, folder)), run_date(spark)
    )


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned staging rows."""
    return _clean(spark, folder)


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with a value in every load column (junk tokens count as values)."""
    return cleaning.drop_incomplete(trip_export(spark, folder)).select(
        "trip_uuid", "source_center", "destination_center", "od_start_time", "actual_time", "osrm_time"
    )


def drop_junk_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with no missing-value token in a text column (NULLs kept)."""
    return cleaning.drop_junk_tokens(trip_export(spark, folder)).select(
        "trip_uuid", "route_type", "source_name", "destination_name"
    )


def cleaning_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per first failing cleaning rule, and rows kept."""
    return cleaning.cleaning_rejects_by_reason(trip_export(spark, folder), run_date(spark))


# --- Logical tables -------------------------------------------------------------------


def logical_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trip and endpoint columns of every raw row."""
    return trip_export(spark, folder).select(
        "trip_uuid", "route_schedule_uuid", "route_type", "source_center", "destination_center"
    )


def logical_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (center id, label) pairs from both ends of raw rows."""
    return star.all_locations(trip_export(spark, folder)).select(
        F.col("location_id").alias("locations_id"), F.col("location_label").alias("locations_name")
    )


def logical_route_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Time and distance measures of every raw row."""
    return trip_export(spark, folder).select(
        "actual_time",
        "osrm_time",
        F.col("actual_distance_to_destination").alias("actual_distance"),
        "segment_actual_time",
        "segment_osrm_time",
        "segment_osrm_distance",
    )


def logical_cutoff_info(spark: SparkSession, folder: str) -> DataFrame:
    """Cutoff flag, factor and parsed cutoff time of every readable staged row."""
    return normalize_timestamps(spark, folder).select("is_cutoff", "cutoff_factor", "cutoff_timestamp")


def logical_time_info(spark: SparkSession, folder: str) -> DataFrame:
    """The three trip time texts (unparsed) and scan duration of every raw row."""
    return trip_export(spark, folder).select(
        "trip_creation_time", "od_start_time", "od_end_time", "start_scan_to_end_scan"
    )


# --- Star-table builds ------------------------------------------------------------------


def split_location_label(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw label split into location name and state."""
    return star.split_location_labels(star.distinct_labels(trip_export(spark, folder)))


def all_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (center id, label) pairs at either end of cleaned rows."""
    return star.all_locations(_clean(spark, folder))


def location_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Centers under several labels in cleaned rows, with the label a load keeps."""
    return star.location_label_conflicts(_clean(spark, folder))


def build_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """New location rows for centers the stored dimension lacks."""
    return star.build_dim_location(_clean(spark, folder), _stored(spark, folder, "dim_location"))


def build_dim_trip(spark: SparkSession, folder: str) -> DataFrame:
    """New trip rows from keyed raw rows for trips the stored dimension lacks."""
    staged = cleaning.stage_trips(trip_export(spark, folder))
    return star.build_dim_trip(staged, _stored(spark, folder, "dim_trip"))


def build_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """New time rows keyed by content hash."""
    return star.build_dim_time(_clean(spark, folder), _stored(spark, folder, "dim_time"))


def build_dim_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """New cutoff rows keyed by content hash."""
    return star.build_dim_cutoff(_clean(spark, folder), _stored(spark, folder, "dim_cutoff"))


def trip_survivor_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The one cleaned row per trip that the fact keeps."""
    return _survivors(spark, folder)


def build_fact_trip_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """New fact rows, one per trip the stored fact lacks."""
    return star.build_fact_trip_metrics(
        _survivors(spark, folder), _stored(spark, folder, "fact_trip_metrics")
    )


def new_trip_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trip keys that the stored trip dimension lacks."""
    return star.new_trip_keys(trip_export(spark, folder), _stored(spark, folder, "dim_trip"))


# --- Checks ---------------------------------------------------------------------------


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-key violations of the five stored tables."""
    return quality.check_primary_keys(
        {name: (_stored(spark, folder, name), PRIMARY_KEYS[name]) for name in STAR_TABLES}
    )


def check_location_name_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Stored location rows without a name."""
    return quality.check_not_null(_stored(spark, folder, "dim_location"), ["location_name"])


def check_route_type_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trip rows whose route type is neither FTL nor Carting."""
    return quality.check_domain(_stored(spark, folder, "dim_trip"), "route_type")


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fact references that resolve to no dimension row."""
    s = {name: _stored(spark, folder, name) for name in STAR_TABLES}
    return quality.check_foreign_keys(
        s["fact_trip_metrics"], s["dim_location"], s["dim_trip"], s["dim_time"], s["dim_cutoff"]
    )


def trip_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """New trips whose rows would break the trip dimension's key or domain."""
    staged = cleaning.stage_trips(trip_export(spark, folder))
    return quality.trip_attribute_conflicts(staged, _stored(spark, folder, "dim_trip"))


def raw_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-row repeats in the raw export per trip."""
    return quality.raw_duplicate_rows(raw_trips(spark, folder))


def orphan_dimension_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored time and cutoff rows no fact references."""
    return quality.orphan_dimension_rows(
        _stored(spark, folder, "dim_time"),
        _stored(spark, folder, "dim_cutoff"),
        _stored(spark, folder, "fact_trip_metrics"),
    )


def trips_missing_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trips with no fact row."""
    return quality.trips_missing_facts(
        _stored(spark, folder, "dim_trip"), _stored(spark, folder, "fact_trip_metrics")
    )


# --- Reports over the stored star -------------------------------------------------------


def _fact_loc(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return _stored(spark, folder, "fact_trip_metrics"), _stored(spark, folder, "dim_location")


def trips_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Departures plus arrivals per state."""
    return reports.trips_by_state(*_fact_loc(spark, folder))


def top_state_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Ten busiest directed state lanes."""
    return reports.top_state_lanes(*_fact_loc(spark, folder))


def avg_time_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-weight mean of outbound and inbound mean actual time per state."""
    return reports.avg_time_by_state(*_fact_loc(spark, folder))


def avg_delay_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-weight mean of outbound and inbound mean delay per state."""
    return reports.avg_delay_by_state(*_fact_loc(spark, folder))


def top_location_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Ten busiest directed lanes by location name."""
    return reports.top_location_lanes(*_fact_loc(spark, folder))


def top_lanes_per_source_state(spark: SparkSession, folder: str) -> DataFrame:
    """Three busiest destination states of each source state."""
    return reports.top_lanes_per_source_state(*_fact_loc(spark, folder))


def on_time_rate_by_lane(spark: SparkSession, folder: str) -> DataFrame:
    """Per directed state lane: trips and on-time share."""
    return reports.on_time_rate_by_lane(*_fact_loc(spark, folder))


def lane_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly mean delay per directed state lane, beside the week before."""
    return reports.lane_delay_trend(*_fact_loc(spark, folder), _stored(spark, folder, "dim_time"))


def cutoff_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean delay by cutoff flag."""
    return reports.cutoff_impact(
        _stored(spark, folder, "fact_trip_metrics"), _stored(spark, folder, "dim_cutoff")
    )


def cutoff_rate_by_source_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per source state: trips and cutoff share."""
    return reports.cutoff_rate_by_source_state(
        _stored(spark, folder, "fact_trip_metrics"),
        _stored(spark, folder, "dim_cutoff"),
        _stored(spark, folder, "dim_location"),
    )


def route_type_mix_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trips per source state and route type."""
    return reports.route_type_mix_by_state(
        _stored(spark, folder, "fact_trip_metrics"),
        _stored(spark, folder, "dim_trip"),
        _stored(spark, folder, "dim_location"),
    )


def daily_trip_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows and distinct trips per creation day."""
    return reports.daily_trip_volume(
        _stored(spark, folder, "fact_trip_metrics"), _stored(spark, folder, "dim_time")
    )


def delay_quantiles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile delay per source state."""
    return reports.delay_quantiles_by_state(*_fact_loc(spark, folder))


def schedule_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per route schedule: trips and distinct route types."""
    return reports.schedule_usage(_stored(spark, folder, "dim_trip"))


def avg_delay_by_state_fresh_build(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delay per state over a warehouse built from the raw export alone."""
    new_rows, _ = prepare_load(trip_export(spark, folder), empty_star_tables(spark), run_date(spark))
    return reports.avg_delay_by_state(new_rows["fact_trip_metrics"], new_rows["dim_location"])


# --- Journeys and deviations ----------------------------------------------------------------


def leg_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trip leg with its final cumulative times and segment count."""
    return journeys.leg_summary(_clean(spark, folder)).select(
        "trip_uuid",
        "source_center",
        "destination_center",
        "od_start_time",
        "od_end_time",
        "segments",
        "leg_actual_time",
        "leg_osrm_time",
        "start_scan_to_end_scan",
    )


def trip_journey_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-journey totals per trip."""
    return journeys.trip_journey_totals(_clean(spark, folder))


def trip_leg_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Idle time between consecutive legs of each trip."""
    return journeys.trip_leg_gaps(_clean_with_forms(spark, folder))


def hub_daily_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Legs departing and arriving per center and day."""
    return journeys.hub_daily_throughput(_clean_with_forms(spark, folder))


def hub_throughput_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Centers and days whose departures fall far below the center's own trailing median."""
    return journeys.hub_throughput_anomalies(hub_daily_throughput(spark, folder))


def forecast_center_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Expected departures per center in the week after the last known day."""
    return forecast.forecast_departures(hub_daily_throughput(spark, folder), LAST_KNOWN_DAY)


def trip_dashboard_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored warehouse as one flat table, a folder per day, and read it back."""
    path = scratch_path(spark, "dashboard")
    write_dashboard(dashboard_rows({name: _stored(spark, folder, name) for name in STAR_TABLES}), path)
    return read_dashboard(spark, path)


def trip_deviations(spark: SparkSession, folder: str) -> DataFrame:
    """Per trip, actual minus estimated time and distance of the kept row."""
    return journeys.trip_deviations(_survivors(spark, folder))


def distance_discrepancy(spark: SparkSession, folder: str) -> DataFrame:
    """Per route type: trips and mean distance discrepancy."""
    return journeys.distance_discrepancy(journeys.trip_deviations(_survivors(spark, folder)))


def top_delayed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred trips with the largest delay of their kept row."""
    return journeys.top_delayed_trips(journeys.trip_deviations(_survivors(spark, folder)))


def stored_vs_raw_trip_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fact versus the row a fresh load would keep, for trips in both."""
    return journeys.stored_vs_raw_trip_drift(
        _stored(spark, folder, "fact_trip_metrics"), _survivors(spark, folder)
    )


# --- Landed files -------------------------------------------------------------------------


def dedupe_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct landed record once, attributed to its first file."""
    return feed.dedupe_landed_rows(trip_feed(spark, folder))


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that repeat an earlier file's records exactly."""
    return feed.resent_files(trip_feed(spark, folder))


def feed_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: rows, keyless rows, bad-time rows, clean rows, rows of stored trips."""
    return feed.feed_file_audit(
        trip_feed(spark, folder), _stored(spark, folder, "fact_trip_metrics"), run_date(spark)
    )


def late_rows_for_stored_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Clean landed rows of already stored trips, per trip and file."""
    return feed.late_rows_for_stored_trips(
        trip_feed(spark, folder), _stored(spark, folder, "fact_trip_metrics"), run_date(spark)
    )


# --- Sketches and the center network -------------------------------------------------------


def approx_distinct_trips_by_center(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct trips departing each center of the raw export."""
    return sketches.approx_distinct_trips_by_center(trip_export(spark, folder))


def busiest_centers_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Centers that are the source of at least one percent of raw rows."""
    return sketches.busiest_centers_heavy_hitters(trip_export(spark, folder))


def hub_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of centers linked by any cleaned leg, direction ignored."""
    clean = _clean(spark, folder).select("source_center", "destination_center")
    return network.connected_components(network.center_nodes(clean), network.directed_edges(clean))


def hub_hops_from_busiest_center(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest directed legs from the busiest departure center to every reachable center."""
    checkpoint_root(spark)
    clean = _clean(spark, folder).select("source_center", "destination_center").checkpoint(eager=True)
    start = network.busiest_source(clean)
    nodes = network.center_nodes(clean)
    if start is None:
        return nodes.limit(0).select("location_id", F.lit(0).alias("hops"))
    return network.hop_distances(nodes, network.directed_edges(clean), start)


def hub_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of each center, lanes weighted by distinct trips."""
    checkpoint_root(spark)
    clean = _clean(spark, folder).select("trip_uuid", "source_center", "destination_center")
    clean = clean.checkpoint(eager=True)
    return network.page_rank(network.center_nodes(clean), network.lane_trip_weights(clean))


def sliding_delay_by_source_state(spark: SparkSession, folder: str) -> DataFrame:
    """Mean segment delay per source state over 24-hour windows sliding every 6 hours."""
    return feed.sliding_delay_by_source_state(trip_feed(spark, folder), run_date(spark))


# --- Models -----------------------------------------------------------------------------


def eta_correction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted actual time of the trips the daily load would add, from a model of the stored fact."""
    checkpoint_root(spark)
    clean = computed_once(_clean(spark, folder), "clean")
    survivors = computed_once(star.trip_survivor_rows(clean), "survivors")
    stored_fact = _stored(spark, folder, "fact_trip_metrics")
    stored_loc = _stored(spark, folder, "dim_location")
    new_fact = computed_once(star.build_fact_trip_metrics(survivors, stored_fact), "new-fact")
    locations = stored_loc.unionByName(star.build_dim_location(clean, stored_loc))
    return models.eta_correction(
        stored_fact,
        _stored(spark, folder, "dim_trip"),
        locations,
        new_fact,
        survivors.select("trip_uuid", "route_type"),
    )


def delay_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Landed segments scored for unusual delay against their lane and hour of day."""
    landed = feed.clean_feed_rows(trip_feed(spark, folder), run_date(spark))
    return models.delay_anomaly_scores(landed, _stored(spark, folder, "fact_trip_metrics"))


# --- Re-keying legacy dimension ids ---------------------------------------------------------


def rekey_stored_time_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored time id with the content-hash key of its timestamp triple."""
    return _stored(spark, folder, "dim_time").select("time_id", time_key().alias("new_time_id"))


def rekey_stored_cutoff_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored cutoff id with the content-hash key of its cutoff triple."""
    return _stored(spark, folder, "dim_cutoff").select("cutoff_id", cutoff_key().alias("new_cutoff_id"))


# --- Routes -----------------------------------------------------------------------------


def restore_leg_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every leg of the export with its true creation, start and end time."""
    return routes.restore_leg_times(_clean_with_forms(spark, folder))


def journey_delay_by_state_lane(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delay of whole journeys per first and final state, over the export and the landed files."""
    raw = trip_export(spark, folder).unionByName(trip_feed(spark, folder).select(*RAW_COLUMNS))
    return routes.journey_delay_by_state_lane(cleaning.clean_trips_with_forms(raw, run_date(spark)))


def top_state_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred routes over several legs that most trips take, as the states they pass."""
    checkpoint_root(spark)
    clean = _clean_with_forms(spark, folder)
    return routes.top_state_routes(routes.restore_leg_times(clean), star.center_states(clean))


# --- Summaries and spellings --------------------------------------------------------------

PERIODS = [(_dt.date(2026, 3, 1), _dt.date(2026, 3, 31)), (_dt.date(2026, 3, 23), _dt.date(2026, 4, 19))]


def center_trips_in_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trips and schedules per center in two periods, from stored daily summaries."""
    path = scratch_path(spark, "center-days")
    periods.add_to_summaries(spark, path, _clean(spark, folder))
    return periods.center_trips_in_periods(spark.read.parquet(path), PERIODS)


def suggest_location_merges(spark: SparkSession, folder: str) -> DataFrame:
    """Names of stored and newly seen locations that are probably one center spelled differently."""
    seen = star.all_locations(_clean(spark, folder)).select(
        label_name("location_label").alias("location_name"), label_state("location_label").alias("location_state")
    )
    return spellings.similar_names(_stored(spark, folder, "dim_location").drop("location_id").unionByName(seen))
