"""Declared schemas of the raw trip export and of the star-schema warehouse.

Every reader applies these by column name, so extra columns in a source are
ignored and a missing column fails loudly instead of shifting positions.
"""

from __future__ import annotations

from pyspark.sql import types as T

DECIMAL = T.DecimalType(38, 18)

# The 22 load columns of a raw trip record, in load order.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("trip_creation_time", T.StringType()),
    ("route_schedule_uuid", T.StringType()),
    ("route_type", T.StringType()),
    ("trip_uuid", T.StringType()),
    ("source_center", T.StringType()),
    ("source_name", T.StringType()),
    ("destination_center", T.StringType()),
    ("destination_name", T.StringType()),
    ("od_start_time", T.StringType()),
    ("od_end_time", T.StringType()),
    ("start_scan_to_end_scan", T.IntegerType()),
    ("is_cutoff", T.BooleanType()),
    ("cutoff_factor", T.IntegerType()),
    ("cutoff_timestamp", T.StringType()),
    ("actual_distance_to_destination", DECIMAL),
    ("actual_time", T.IntegerType()),
    ("osrm_time", T.IntegerType()),
    ("osrm_distance", DECIMAL),
    ("factor", DECIMAL),
    ("segment_actual_time", T.IntegerType()),
    ("segment_osrm_time", T.IntegerType()),
    ("segment_osrm_distance", DECIMAL),
]

RAW_COLUMNS: list[str] = [name for name, _ in RAW_FIELDS]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

# Time columns arrive as text in mixed formats and become wall-clock timestamps.
TIME_COLUMNS: list[str] = [
    "trip_creation_time",
    "od_start_time",
    "od_end_time",
    "cutoff_timestamp",
]

# Text columns that the cleaning step screens for missing-value tokens.
TEXT_COLUMNS: list[str] = [
    "route_schedule_uuid",
    "route_type",
    "trip_uuid",
    "source_center",
    "source_name",
    "destination_center",
    "destination_name",
]

# Exact spellings that mean "missing" in the text columns (no trimming, no case folding).
JUNK_TOKENS: list[str] = ["NaN", "nan", "NULL", "null", ""]

# Allowed values of dim_trip.route_type.
ROUTE_TYPES: list[str] = ["FTL", "Carting"]

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(n, T.TimestampNTZType() if n in TIME_COLUMNS else t, True)
        for n, t in RAW_FIELDS
    ]
)

# Landed files carry the raw columns plus their file name and landing time.
FEED_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ]
)

DIM_LOCATION = T.StructType(
    [
        T.StructField("location_id", T.StringType(), True),
        T.StructField("location_name", T.StringType(), True),
        T.StructField("location_state", T.StringType(), True),
    ]
)

DIM_TRIP = T.StructType(
    [
        T.StructField("trip_uuid", T.StringType(), True),
        T.StructField("route_schedule_uuid", T.StringType(), True),
        T.StructField("route_type", T.StringType(), True),
    ]
)

DIM_TIME = T.StructType(
    [
        T.StructField("time_id", T.StringType(), True),
        T.StructField("trip_creation_time", T.TimestampNTZType(), True),
        T.StructField("od_start_time", T.TimestampNTZType(), True),
        T.StructField("od_end_time", T.TimestampNTZType(), True),
    ]
)

DIM_CUTOFF = T.StructType(
    [
        T.StructField("cutoff_id", T.StringType(), True),
        T.StructField("is_cutoff", T.BooleanType(), True),
        T.StructField("cutoff_factor", T.IntegerType(), True),
        T.StructField("cutoff_timestamp", T.TimestampNTZType(), True),
    ]
)

FACT_TRIP_METRICS = T.StructType(
    [
        T.StructField("trip_uuid", T.StringType(), True),
        T.StructField("source_location_id", T.StringType(), True),
        T.StructField("destination_location_id", T.StringType(), True),
        T.StructField("time_id", T.StringType(), True),
        T.StructField("cutoff_id", T.StringType(), True),
        T.StructField("actual_time", T.IntegerType(), True),
        T.StructField("osrm_time", T.IntegerType(), True),
        T.StructField("actual_distance", DECIMAL, True),
        T.StructField("segment_actual_time", T.IntegerType(), True),
        T.StructField("segment_osrm_time", T.IntegerType(), True),
        T.StructField("segment_osrm_distance", DECIMAL, True),
        T.StructField("start_scan_to_end_scan", T.IntegerType(), True),
    ]
)

# Warehouse tables in load order: dimensions first, the fact last.
STAR_TABLES: dict[str, T.StructType] = {
    "dim_location": DIM_LOCATION,
    "dim_trip": DIM_TRIP,
    "dim_time": DIM_TIME,
    "dim_cutoff": DIM_CUTOFF,
    "fact_trip_metrics": FACT_TRIP_METRICS,
}

# Primary key of each warehouse table (its first column).
PRIMARY_KEYS: dict[str, str] = {
    name: schema.fields[0].name for name, schema in STAR_TABLES.items()
}
