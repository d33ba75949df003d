"""A nine-row case through cleaning, the star builds and all five reports."""

import pytest

from tripmart.operators import cleaning, reports
from tripmart.plans.loading import empty_star_tables, prepare_load
from trip_rows import GOLDEN, raw_frame

RUN_DATE = "2024-01-01"


@pytest.fixture(scope="module")
def built(spark):
    raw = raw_frame(spark, GOLDEN)
    new_rows, _ = prepare_load(raw, empty_star_tables(spark), RUN_DATE)
    return raw, new_rows, cleaning.clean_trips(raw, RUN_DATE)


def test_counts(built):
    raw, new_rows, clean = built
    assert cleaning.stage_trips(raw).count() == 8
    assert clean.count() == 7
    counts = {k: v.count() for k, v in new_rows.items()}
    assert counts == {"dim_location": 5, "dim_trip": 6, "dim_time": 2, "dim_cutoff": 1, "fact_trip_metrics": 5}


def _rows(df):
    return [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect()]


def test_reports(built):
    _, new_rows, _ = built
    fact, loc = new_rows["fact_trip_metrics"], new_rows["dim_location"]
    assert _rows(reports.trips_by_state(fact, loc)) == [("North", 5), ("South", 3), ("", 1), ("West", 1)]
    assert _rows(reports.top_state_lanes(fact, loc)) == [
        ("", "North", 1), ("North", "North", 1), ("North", "South", 1), ("South", "North", 1), ("West", "South", 1)]
    assert _rows(reports.avg_time_by_state(fact, loc)) == [("West", 70.0), ("South", 50.0), ("North", 23.333333), ("", 20.0)]
    assert _rows(reports.avg_delay_by_state(fact, loc)) == [("West", 30.0), ("South", 5.0), ("North", 1.666667), ("", 0.0)]
    assert _rows(reports.top_location_lanes(fact, loc)) == [
        ("Alpha", "Gamma", 2), ("Alpha", "Beta", 1), ("Depot", "Alpha", 1), ("Gamma", "Alpha", 1)]


def test_fact_keeps_earliest_row_and_sums_nothing(built):
    _, new_rows, _ = built
    t1 = new_rows["fact_trip_metrics"].filter("trip_uuid = 't1'").first()
    assert (t1.source_location_id, t1.actual_time, t1.osrm_time) == ("A", 10, 8)
