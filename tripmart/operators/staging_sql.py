"""Reference SQL (DuckDB dialect) for reading, staging and the logical tables of raw rows."""

from tripmart.schemas import RAW_COLUMNS, TEXT_COLUMNS

_COLS = ", ".join(RAW_COLUMNS)
_TOKENS = "('NaN', 'nan', 'NULL', 'null', '')"

READ_TRIP_EXPORT_SQL = f"SELECT {_COLS} FROM trip_data"

STAGE_TRIPS_SQL = f"SELECT {_COLS} FROM trip_data WHERE trip_uuid IS NOT NULL"

DROP_INCOMPLETE_ROWS_SQL = (
    "SELECT trip_uuid, source_center, destination_center, od_start_time, actual_time, osrm_time "
    "FROM trip_data WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in RAW_COLUMNS)
)

DROP_JUNK_TOKENS_SQL = (
    "SELECT trip_uuid, route_type, source_name, destination_name FROM trip_data WHERE NOT ("
    + " OR ".join(f"coalesce({c} IN {_TOKENS}, false)" for c in TEXT_COLUMNS)
    + ")"
)

LOGICAL_TRIPS_SQL = """
SELECT trip_uuid, route_schedule_uuid, route_type, source_center, destination_center FROM trip_data
"""

LOGICAL_LOCATIONS_SQL = """
SELECT source_center AS locations_id, source_name AS locations_name FROM trip_data
UNION
SELECT destination_center, destination_name FROM trip_data
"""

LOGICAL_ROUTE_METRICS_SQL = """
SELECT actual_time, osrm_time, actual_distance_to_destination AS actual_distance,
       segment_actual_time, segment_osrm_time, segment_osrm_distance
FROM trip_data
"""

LOGICAL_TIME_INFO_SQL = """
SELECT trip_creation_time, od_start_time, od_end_time, start_scan_to_end_scan FROM trip_data
"""

SPLIT_LOCATION_LABEL_SQL = """
SELECT label,
       trim(split_part(label, '(', 1)) AS location_name,
       trim(replace(split_part(label, '(', 2), ')', '')) AS location_state
FROM (SELECT source_name AS label FROM trip_data UNION SELECT destination_name FROM trip_data)
WHERE label IS NOT NULL
"""

DEDUPE_LANDED_ROWS_SQL = f"""
SELECT trip_uuid, od_start_time, segment_actual_time,
       min({{'l': landed_at, 'f': source_file}}).f AS first_file,
       min(landed_at) AS first_landed_at,
       count(*) AS copies
FROM trip_feed
GROUP BY {_COLS}
"""

_TS = "coalesce(strftime({c}, '%Y-%m-%d %H:%M:%S.%f'), '<null>')"

REKEY_STORED_TIME_IDS_SQL = (
    "SELECT time_id, 'TIME_' || sha256(concat_ws('|', "
    + ", ".join(_TS.format(c=c) for c in ("trip_creation_time", "od_start_time", "od_end_time"))
    + ")) AS new_time_id FROM dim_time"
)

REKEY_STORED_CUTOFF_IDS_SQL = (
    "SELECT cutoff_id, 'CUTOFF_' || sha256(concat_ws('|', "
    "CASE WHEN is_cutoff THEN 'true' WHEN NOT is_cutoff THEN 'false' ELSE '<null>' END, "
    "coalesce(CAST(cutoff_factor AS VARCHAR), '<null>'), "
    + _TS.format(c="cutoff_timestamp")
    + ")) AS new_cutoff_id FROM dim_cutoff"
)

BUILD_DIM_TRIP_SQL = """
SELECT DISTINCT trip_uuid, route_schedule_uuid, route_type FROM trip_data r
WHERE trip_uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_trip d WHERE d.trip_uuid = r.trip_uuid)
"""
