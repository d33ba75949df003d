"""Trends and repairs against results worked out by hand; all rows are made up for the tests."""

import datetime as dt

from tripmart.operators.journeys import hub_throughput_anomalies
from tripmart.operators.reports import lane_delay_trend
from tripmart.operators.star import fill_location_states
from tripmart.schemas import DIM_LOCATION
from trip_rows import raw_frame


def test_lane_delay_trend(spark):
    fact = spark.createDataFrame(
        [("A", "B", "t1", 10, 4), ("A", "B", "t1", 20, 4), ("A", "B", "t2", 5, 5), ("A", "N", "t1", 1, None),
         ("A", "N", "t3", 9, 8), ("A", "B", "t4", 1, 1), ("A", "B", "none", 1, 1), ("A", "X", "t1", 1, 1)],
        "source_location_id string, destination_location_id string, time_id string, actual_time int, osrm_time int",
    )
    places = spark.createDataFrame([("A", "a", "North"), ("B", "b", "South"), ("N", "n", None)], DIM_LOCATION)
    # 2026-03-02 is a Monday; the third week is two weeks after the first.
    times = spark.createDataFrame(
        [("t1", dt.datetime(2026, 3, 8, 23, 59)), ("t2", dt.datetime(2026, 3, 9)), ("t3", dt.datetime(2026, 3, 16)), ("t4", None)],
        "time_id string, trip_creation_time timestamp_ntz",
    )
    got = {tuple(r) for r in lane_delay_trend(fact, places, times).collect()}
    first, second, third = dt.date(2026, 3, 2), dt.date(2026, 3, 9), dt.date(2026, 3, 16)
    assert got == {
        ("North", "South", first, 2, 11.0, None),
        ("North", "South", second, 1, 0.0, 11.0),
        ("North", None, first, 1, None, None),
        ("North", None, third, 1, 1.0, None),
    }


def test_a_silent_center_is_reported_until_its_median_is_zero(spark):
    day = lambda n: dt.date(2026, 3, 1) + dt.timedelta(days=n)
    rows = [("A", day(n), 4, 0) for n in range(14)] + [("B", day(30), 1, 0), ("A", day(31), 0, 3)]
    throughput = spark.createDataFrame(rows, "center string, day date, departures bigint, arrivals bigint")
    got = {tuple(r) for r in hub_throughput_anomalies(throughput).collect()}
    # Seven silent days leave seven zeros and seven fours among the fourteen days before: median 2.
    assert got == {("A", day(n), 0, 4.0 if n < 21 else 2.0) for n in range(14, 22)}


def test_states_are_filled_by_majority_and_only_where_missing(spark):
    labels = ["One (East)", "One (West)", "One (West)", "None", "Two (B)", "Two (A)"]
    centers = ["1", "1", "1", "3", "2", "2"]
    rows = [dict(source_center=c, source_name=n, destination_center="kept") for c, n in zip(centers, labels)]
    stored = [("1", "One", None), ("1", None, ""), ("2", "Two", None), ("3", "Three", None), ("kept", "K", "Old")]
    raw = raw_frame(spark, rows)
    filled = fill_location_states(spark.createDataFrame(stored, DIM_LOCATION), raw)
    want = {("1", "One", "West"), ("1", None, ""), ("2", "Two", "A"), ("3", "Three", None), ("kept", "K", "Old")}
    assert {tuple(r) for r in filled.collect()} == want
    assert {tuple(r) for r in fill_location_states(filled, raw).collect()} == want
