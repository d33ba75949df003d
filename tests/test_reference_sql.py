"""Each job checked against its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from tripmart.operators import quality_sql, reports_sql, staging_sql
from tripmart.plans import jobs

TABLES = ["trip_data", "trip_feed", "dim_location", "dim_trip", "dim_time", "dim_cutoff", "fact_trip_metrics"]

CASES = {
    "trips_by_state": reports_sql.TRIPS_BY_STATE_SQL,
    "avg_time_by_state": reports_sql.AVG_TIME_BY_STATE_SQL,
    "avg_delay_by_state": reports_sql.AVG_DELAY_BY_STATE_SQL,
    "top_state_lanes": reports_sql.TOP_STATE_LANES_SQL,
    "top_location_lanes": reports_sql.TOP_LOCATION_LANES_SQL,
    "top_lanes_per_source_state": reports_sql.TOP_LANES_PER_SOURCE_STATE_SQL,
    "on_time_rate_by_lane": reports_sql.ON_TIME_RATE_BY_LANE_SQL,
    "cutoff_impact": reports_sql.CUTOFF_IMPACT_SQL,
    "cutoff_rate_by_source_state": reports_sql.CUTOFF_RATE_BY_SOURCE_STATE_SQL,
    "route_type_mix_by_state": reports_sql.ROUTE_TYPE_MIX_BY_STATE_SQL,
    "daily_trip_volume": reports_sql.DAILY_TRIP_VOLUME_SQL,
    "schedule_usage": reports_sql.SCHEDULE_USAGE_SQL,
    "check_primary_keys": quality_sql.CHECK_PRIMARY_KEYS_SQL,
    "check_location_name_not_null": quality_sql.CHECK_LOCATION_NAME_NOT_NULL_SQL,
    "check_route_type_domain": quality_sql.CHECK_ROUTE_TYPE_DOMAIN_SQL,
    "check_foreign_keys": quality_sql.CHECK_FOREIGN_KEYS_SQL,
    "trips_missing_facts": quality_sql.TRIPS_MISSING_FACTS_SQL,
    "orphan_dimension_rows": quality_sql.ORPHAN_DIMENSION_ROWS_SQL,
    "new_trip_keys": quality_sql.NEW_TRIP_KEYS_SQL,
    "raw_duplicate_rows": quality_sql.RAW_DUPLICATE_ROWS_SQL,
    "trip_attribute_conflicts": quality_sql.TRIP_ATTRIBUTE_CONFLICTS_SQL,
    "build_dim_trip": staging_sql.BUILD_DIM_TRIP_SQL,
    "read_trip_export": staging_sql.READ_TRIP_EXPORT_SQL,
    "stage_trips": staging_sql.STAGE_TRIPS_SQL,
    "drop_incomplete_rows": staging_sql.DROP_INCOMPLETE_ROWS_SQL,
    "drop_junk_tokens": staging_sql.DROP_JUNK_TOKENS_SQL,
    "logical_trips": staging_sql.LOGICAL_TRIPS_SQL,
    "logical_locations": staging_sql.LOGICAL_LOCATIONS_SQL,
    "logical_route_metrics": staging_sql.LOGICAL_ROUTE_METRICS_SQL,
    "logical_time_info": staging_sql.LOGICAL_TIME_INFO_SQL,
    "split_location_label": staging_sql.SPLIT_LOCATION_LABEL_SQL,
    "dedupe_landed_rows": staging_sql.DEDUPE_LANDED_ROWS_SQL,
    "rekey_stored_time_ids": staging_sql.REKEY_STORED_TIME_IDS_SQL,
    "rekey_stored_cutoff_ids": staging_sql.REKEY_STORED_CUTOFF_IDS_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} data set")
    return path


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, con, folder, name):
    got = getattr(jobs, name)(spark, folder)
    want = con.execute(CASES[name])
    want_cols = [d[0] for d in want.description]
    assert got.columns == want_cols
    got_rows = Counter(tuple(_norm(v) for v in r) for r in got.collect())
    want_rows = Counter(tuple(_norm(v) for v in r) for r in want.fetchall())
    assert got_rows == want_rows
