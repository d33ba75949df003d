"""Reference SQL (DuckDB dialect) for the star-schema reports, one constant per report.

Each reads the stored tables as views named after them and states the same result
as the DataFrame report of the same name; tests compare the two.
"""

_ROLE_ROWS = """
    SELECT l.location_state, 'source' AS role, {measure} AS m
    FROM fact_trip_metrics f JOIN dim_location l ON f.source_location_id = l.location_id
    UNION ALL
    SELECT l.location_state, 'destination' AS role, {measure} AS m
    FROM fact_trip_metrics f JOIN dim_location l ON f.destination_location_id = l.location_id
"""

TRIPS_BY_STATE_SQL = """
SELECT l.location_state, count(*) AS total_trips
FROM (SELECT source_location_id AS location_id FROM fact_trip_metrics
      UNION ALL
      SELECT destination_location_id AS location_id FROM fact_trip_metrics) p
JOIN dim_location l ON p.location_id = l.location_id
GROUP BY l.location_state
"""

AVG_TIME_BY_STATE_SQL = f"""
WITH r AS ({_ROLE_ROWS.format(measure="f.actual_time")}),
     per_role AS (SELECT location_state, role, avg(m) AS role_mean FROM r GROUP BY location_state, role)
SELECT location_state, avg(role_mean) AS avg_actual_time FROM per_role GROUP BY location_state
"""

AVG_DELAY_BY_STATE_SQL = f"""
WITH r AS ({_ROLE_ROWS.format(measure="f.actual_time - f.osrm_time")}),
     per_role AS (SELECT location_state, role, avg(m) AS role_mean FROM r GROUP BY location_state, role)
SELECT location_state, avg(role_mean) AS avg_delay FROM per_role GROUP BY location_state
"""

_LANES = """
FROM fact_trip_metrics f
JOIN dim_location s ON f.source_location_id = s.location_id
JOIN dim_location d ON f.destination_location_id = d.location_id
"""

TOP_STATE_LANES_SQL = f"""
SELECT s.location_state AS source_state, d.location_state AS destination_state, count(*) AS total_trips
{_LANES}
GROUP BY 1, 2
ORDER BY total_trips DESC, source_state ASC NULLS FIRST, destination_state ASC NULLS FIRST
LIMIT 10
"""

TOP_LOCATION_LANES_SQL = f"""
SELECT s.location_name AS source_location, d.location_name AS destination_location, count(*) AS total_trips
{_LANES}
GROUP BY 1, 2
ORDER BY total_trips DESC, source_location ASC NULLS FIRST, destination_location ASC NULLS FIRST
LIMIT 10
"""

TOP_LANES_PER_SOURCE_STATE_SQL = f"""
WITH lanes AS (
    SELECT s.location_state AS source_state, d.location_state AS destination_state, count(*) AS total_trips
    {_LANES}
    GROUP BY 1, 2),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_state
                                 ORDER BY total_trips DESC, destination_state ASC NULLS FIRST) AS lane_rank
    FROM lanes)
SELECT source_state, destination_state, total_trips, CAST(lane_rank AS INTEGER) AS lane_rank
FROM ranked WHERE lane_rank <= 3
"""

ON_TIME_RATE_BY_LANE_SQL = f"""
SELECT s.location_state AS source_state, d.location_state AS destination_state, count(*) AS trips,
       avg(CASE WHEN f.actual_time IS NOT NULL AND f.osrm_time IS NOT NULL
                THEN CASE WHEN f.actual_time <= f.osrm_time THEN 1.0 ELSE 0.0 END END) AS on_time_share
{_LANES}
GROUP BY 1, 2
"""

CUTOFF_IMPACT_SQL = """
SELECT c.is_cutoff, count(*) AS trips, avg(f.actual_time - f.osrm_time) AS avg_delay
FROM fact_trip_metrics f JOIN dim_cutoff c ON f.cutoff_id = c.cutoff_id
GROUP BY c.is_cutoff
"""

CUTOFF_RATE_BY_SOURCE_STATE_SQL = """
SELECT l.location_state AS source_state, count(*) AS trips,
       avg(CASE WHEN c.is_cutoff THEN 1.0 WHEN NOT c.is_cutoff THEN 0.0 END) AS cutoff_share
FROM fact_trip_metrics f
JOIN dim_cutoff c ON f.cutoff_id = c.cutoff_id
JOIN dim_location l ON f.source_location_id = l.location_id
GROUP BY l.location_state
"""

ROUTE_TYPE_MIX_BY_STATE_SQL = """
SELECT l.location_state AS source_state, t.route_type, count(*) AS trips
FROM fact_trip_metrics f
JOIN dim_trip t ON f.trip_uuid = t.trip_uuid
JOIN dim_location l ON f.source_location_id = l.location_id
GROUP BY 1, 2
"""

DAILY_TRIP_VOLUME_SQL = """
SELECT CAST(t.trip_creation_time AS DATE) AS creation_date, count(*) AS fact_rows,
       count(DISTINCT f.trip_uuid) AS trips
FROM fact_trip_metrics f JOIN dim_time t ON f.time_id = t.time_id
GROUP BY 1
"""

SCHEDULE_USAGE_SQL = """
SELECT route_schedule_uuid, count(DISTINCT trip_uuid) AS trips, count(DISTINCT route_type) AS route_types
FROM dim_trip
GROUP BY route_schedule_uuid
"""
