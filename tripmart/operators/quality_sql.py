"""Reference SQL (DuckDB dialect) for the data-quality checks over the stored tables."""

_KEYS = [
    ("dim_location", "location_id"),
    ("dim_trip", "trip_uuid"),
    ("dim_time", "time_id"),
    ("dim_cutoff", "cutoff_id"),
    ("fact_trip_metrics", "trip_uuid"),
]

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS row_count "
    f"FROM {t} GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
    for t, k in _KEYS
)

CHECK_LOCATION_NAME_NOT_NULL_SQL = """
SELECT location_id, location_name, location_state FROM dim_location WHERE location_name IS NULL
"""

CHECK_ROUTE_TYPE_DOMAIN_SQL = """
SELECT trip_uuid, route_schedule_uuid, route_type FROM dim_trip
WHERE route_type IS NOT NULL AND route_type NOT IN ('FTL', 'Carting')
"""

_REFS = [
    ("trip_uuid", "dim_trip", "trip_uuid"),
    ("source_location_id", "dim_location", "location_id"),
    ("destination_location_id", "dim_location", "location_id"),
    ("time_id", "dim_time", "time_id"),
    ("cutoff_id", "dim_cutoff", "cutoff_id"),
]

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT f.trip_uuid, '{c}' AS column_name, f.{c} AS missing_value FROM fact_trip_metrics f "
    f"WHERE f.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} x WHERE x.{k} = f.{c})"
    for c, p, k in _REFS
)

TRIPS_MISSING_FACTS_SQL = """
SELECT trip_uuid, count(*) AS trip_rows FROM dim_trip d
WHERE NOT EXISTS (SELECT 1 FROM fact_trip_metrics f WHERE f.trip_uuid = d.trip_uuid)
GROUP BY trip_uuid
"""

ORPHAN_DIMENSION_ROWS_SQL = """
SELECT 'dim_time' AS table_name,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fact_trip_metrics f WHERE f.time_id = t.time_id))
           AS orphan_rows,
       count(*) AS total_rows
FROM dim_time t
UNION ALL
SELECT 'dim_cutoff',
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fact_trip_metrics f WHERE f.cutoff_id = c.cutoff_id)),
       count(*)
FROM dim_cutoff c
"""

NEW_TRIP_KEYS_SQL = """
SELECT DISTINCT trip_uuid FROM trip_data r
WHERE trip_uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_trip d WHERE d.trip_uuid = r.trip_uuid)
"""

RAW_DUPLICATE_ROWS_SQL = """
WITH counted AS (SELECT *, count(*) AS n FROM trip_data GROUP BY ALL)
SELECT trip_uuid, CAST(sum(n - 1) AS BIGINT) AS repeated_rows FROM counted WHERE n > 1 GROUP BY trip_uuid
"""

TRIP_ATTRIBUTE_CONFLICTS_SQL = """
WITH pairs AS (
    SELECT trip_uuid, route_schedule_uuid, route_type,
           bool_or(route_type IS NOT NULL AND route_type NOT IN ('FTL', 'Carting')) AS bad
    FROM trip_data WHERE trip_uuid IS NOT NULL
    GROUP BY trip_uuid, route_schedule_uuid, route_type),
new_pairs AS (
    SELECT * FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM dim_trip d WHERE d.trip_uuid = p.trip_uuid))
SELECT trip_uuid, count(*) AS attribute_sets, bool_or(bad) AS bad_route_type
FROM new_pairs GROUP BY trip_uuid
HAVING count(*) > 1 OR bool_or(bad)
"""
