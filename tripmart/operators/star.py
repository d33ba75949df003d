"""Builders of new star-schema rows from cleaned trips, insert-only.

Each builder returns only rows whose key the stored table lacks, so a load
appends and never changes a stored row.  Keys of time and cutoff rows are
content hashes, which lets the fact compute its foreign keys from its own
row instead of joining back to those growing dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.keys import cutoff_key, time_key
from tripmart.functions.labels import label_name, label_state
from tripmart.schemas import CLEAN_SCHEMA, RAW_COLUMNS

FACT_MEASURES = [
    "actual_time",
    "osrm_time",
    "actual_distance",
    "segment_actual_time",
    "segment_osrm_time",
    "segment_osrm_distance",
    "start_scan_to_end_scan",
]


def location_pairs(clean: DataFrame, *others: str) -> DataFrame:
    """(location_id, location_label) of both ends of every row, beside its ``others`` columns."""
    ends = F.array(
        F.struct(F.col("source_center").alias("location_id"), F.col("source_name").alias("location_label")),
        F.struct(
            F.col("destination_center").alias("location_id"),
            F.col("destination_name").alias("location_label"),
        ),
    )
    return clean.select(*others, F.inline(ends))


def all_locations(clean: DataFrame) -> DataFrame:
    """Distinct (center id, label) pairs seen at either end of the rows."""
    return location_pairs(clean).distinct()


def location_label_conflicts(clean: DataFrame) -> DataFrame:
    """Centers seen under several labels, with the label a load keeps (smallest by code point)."""
    return (
        all_locations(clean)
        .groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("label_count"), F.min("location_label").alias("kept_label"))
        .filter(F.col("label_count") > 1)
    )


def split_location_labels(labels: DataFrame, label_col: str = "label") -> DataFrame:
    """Add location_name and location_state split from a 'Name (State)' label column."""
    return labels.select(
        F.col(label_col),
        label_name(label_col).alias("location_name"),
        label_state(label_col).alias("location_state"),
    )


def distinct_labels(raw: DataFrame) -> DataFrame:
    """Every distinct non-NULL source or destination label of raw rows."""
    return (
        location_pairs(raw)
        .select(F.col("location_label").alias("label"))
        .filter(F.col("label").isNotNull())
        .distinct()
    )


def first_file_rows(rows: DataFrame, key: str, file: str) -> DataFrame:
    """Rows of each key that stand in the first landed file holding it."""
    first = rows.groupBy(key).agg(F.min(file).alias(file))
    return rows.join(first, [key, file], "left_semi")


def build_dim_location(clean: DataFrame, stored: DataFrame, file: str | None = None) -> DataFrame:
    """New location rows: one per center the stored dimension lacks.

    The smallest label wins, among those of the center's first file if ``file`` ranks files;
    that file then stays beside the row.
    """
    files = [F.min(file).alias(file)] if file else []
    pairs = first_file_rows(location_pairs(clean, file), "location_id", file) if file else location_pairs(clean)
    chosen = (
        pairs
        .groupBy("location_id")
        .agg(F.min("location_label").alias("location_label"), *files)
    )
    new = chosen.join(stored.select("location_id"), "location_id", "left_anti")
    return new.select(
        "location_id",
        label_name("location_label").alias("location_name"),
        label_state("location_label").alias("location_state"),
        *[file] * bool(file),
    )


def center_states(clean: DataFrame) -> DataFrame:
    """(location_id, state): the non-empty state that a center's labels give most often.

    The smallest wins a tie; a center whose labels give none is left out.
    """
    return (
        location_pairs(clean)
        .select("location_id", label_state("location_label").alias("state"))
        .filter("state != ''")
        .groupBy("location_id", "state")
        .count()
        .groupBy("location_id")
        .agg(F.min(F.struct(-F.col("count"), "state"))["state"].alias("state"))
    )


def fill_location_states(locations: DataFrame, clean: DataFrame) -> DataFrame:
    """Stored locations with NULL states filled from the labels of cleaned rows."""
    return locations.join(center_states(clean), "location_id", "left").select(
        "location_id", "location_name", F.coalesce("location_state", "state").alias("location_state")
    )


def build_dim_trip(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """New trip rows: distinct (trip, schedule, route type) of keyed raw rows for unstored trips.

    Reads staged rows before cleaning, so a trip whose every row is dirty is still recorded.
    """
    triples = staged.select("trip_uuid", "route_schedule_uuid", "route_type").distinct()
    return triples.join(stored.select("trip_uuid"), "trip_uuid", "left_anti")


def _unstored(values: DataFrame, stored: DataFrame, key: str, content_key: Column) -> DataFrame:
    """Values with their content key, where the stored table lacks it.

    Keys are far longer than the values, so two 64-bit hashes of them take part in the join, and
    values are dealt out by these before they stand beside them.
    """

    def hashes(c: Column) -> list[Column]:
        return [F.xxhash64(F.lit(seed), c) for seed in (1, 2)]

    names = ["__hash_1", "__hash_2"]
    hashed = values.repartition(*hashes(content_key)).select("*", *map(Column.alias, hashes(content_key), names))
    held = stored.select(*map(Column.alias, hashes(F.col(key)), names))
    return hashed.join(held, names, "left_anti").select(content_key.alias(key), *values.columns)


def build_dim_time(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """New time rows: one per distinct timestamp triple, keyed by its content hash."""
    triples = clean.select("trip_creation_time", "od_start_time", "od_end_time").distinct()
    return _unstored(triples, stored, "time_id", time_key())


def build_dim_cutoff(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """New cutoff rows: one per distinct cutoff triple, keyed by its content hash."""
    triples = clean.select("is_cutoff", "cutoff_factor", "cutoff_timestamp").distinct()
    return _unstored(triples, stored, "cutoff_id", cutoff_key())


def trip_survivor_rows(clean: DataFrame) -> DataFrame:
    """The one cleaned row per trip that the fact keeps.

    Earliest od_start_time, ties broken by the other columns ascending in load order
    (text by code point, false before true).  Implemented as a ``min`` over a struct
    that leads with od_start_time, so whole rows are never mixed, the choice is
    deterministic, and the aggregate is combined map-side before the shuffle, which
    keeps a trip with very many rows from overloading one task.
    """
    order = ["od_start_time"] + [c for c in RAW_COLUMNS if c not in ("od_start_time", "trip_uuid")]
    best = clean.groupBy("trip_uuid").agg(F.min(F.struct(*order)).alias("row"))
    return best.select("trip_uuid", "row.*").select(*[F.col(f.name).cast(f.dataType) for f in CLEAN_SCHEMA.fields])


def fact_rows(survivors: DataFrame) -> DataFrame:
    """Fact columns of survivor rows: endpoints, content keys and copied measures."""
    return survivors.select(
        "trip_uuid",
        F.col("source_center").alias("source_location_id"),
        F.col("destination_center").alias("destination_location_id"),
        time_key().alias("time_id"),
        cutoff_key().alias("cutoff_id"),
        "actual_time",
        "osrm_time",
        F.col("actual_distance_to_destination").alias("actual_distance"),
        "segment_actual_time",
        "segment_osrm_time",
        "segment_osrm_distance",
        "start_scan_to_end_scan",
    )


def build_fact_trip_metrics(survivors: DataFrame, stored_fact: DataFrame) -> DataFrame:
    """New fact rows: one per survivor whose trip the stored fact lacks (a stored row always wins)."""
    new = survivors.join(stored_fact.select("trip_uuid"), "trip_uuid", "left_anti")
    return fact_rows(new)


def new_trip_keys(raw: DataFrame, stored_trip: DataFrame) -> DataFrame:
    """Distinct non-NULL trip keys of raw rows that the stored trip dimension lacks."""
    keys = raw.select("trip_uuid").filter(F.col("trip_uuid").isNotNull()).distinct()
    return keys.join(stored_trip.select("trip_uuid"), "trip_uuid", "left_anti")
