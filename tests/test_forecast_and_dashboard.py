"""Forecasts and the flat trip table; rows written here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tripmart.operators.forecast import forecast_departures
from tripmart.plans.dashboard import dashboard_rows, read_dashboard, write_dashboard
from tripmart.plans.jobs import LAST_KNOWN_DAY, hub_daily_throughput
from tripmart.schemas import STAR_TABLES

THROUGHPUT = "center string, day date, departures bigint, arrivals bigint"


def test_forecast_is_mean_times_weekday_share(spark):
    day = lambda n: dt.date(2026, 4, 12) - dt.timedelta(days=n)  # a Sunday
    rows = [("A", day(0), 8, 0), ("A", day(1), 4, 1), ("B", day(7), 2, 0), ("old", day(30), 5, 0), ("in", day(0), 0, 9)]
    later = [("A", day(-1), 99, 0), ("new", day(-2), 7, 0), (None, day(2), 5, 0)]
    got = [
        {(r.center, r.day): r.expected_departures for r in forecast_departures(part, day(0), weeks=2).collect()}
        for part in (spark.createDataFrame(rows, THROUGHPUT), spark.createDataFrame(rows + later, THROUGHPUT))
    ]
    assert got[0] == got[1] and len(got[0]) == 21
    assert got[0]["A", day(-7)] == 12 / 14 * 7 * 10 / 14 and got[0]["B", day(-6)] == 2 / 14 * 7 * 4 / 14
    assert got[0]["A", day(-1)] == 0 and {v for (c, _), v in got[0].items() if c == "old"} == {0}
    assert forecast_departures(spark.createDataFrame([], THROUGHPUT), day(0)).count() == 0


def test_forecast_beats_repeating_last_week(spark, data_dir):
    seen = hub_daily_throughput(spark, f"{data_dir}/sf0.01").select("center", "day", "departures").cache()
    week_later = seen.select("center", F.date_add("day", 7).alias("day"), F.col("departures").alias("before"))
    rows = forecast_departures(seen, LAST_KNOWN_DAY).join(seen, ["center", "day"], "left").join(week_later, ["center", "day"], "left")
    rows = rows.fillna(0, ["departures", "before"])
    error, baseline = rows.agg(
        F.sqrt(F.avg((F.col("expected_departures") - F.col("departures")) ** 2)),
        F.sqrt(F.avg((F.col("before") - F.col("departures")) ** 2)),
    ).collect()[0]
    assert error <= 0.85 * baseline


def test_dashboard_holds_every_trip_once_by_day(spark, scratch):
    day = dt.datetime(2026, 3, 1, 23, 59)
    fact = ("t1", "A", "B", "time1", "cut1", 10, 4, 1, 1, None, None, 1)
    columns = ["trip_uuid", "source_location_id", "destination_location_id", "time_id", "cutoff_id", "actual_time", "osrm_time"]
    rows = {
        "fact_trip_metrics": [dict(zip(columns, fact)), dict(zip(columns, fact)), {"trip_uuid": "t2", "source_location_id": "none", "actual_time": 5}],
        "dim_location": [dict(location_id="A", location_name=None, location_state="a"), dict(location_id="A", location_name="x", location_state=None),
                         dict(location_id="A", location_name="x", location_state="z"), dict(location_id="B", location_name="", location_state="b")],
        "dim_trip": [dict(trip_uuid="t1", route_schedule_uuid="s2", route_type="Air"), dict(trip_uuid="t1", route_schedule_uuid="s1", route_type="FTL")],
        "dim_time": [dict(time_id="time1", trip_creation_time=day)],
        "dim_cutoff": [dict(cutoff_id="cut1", is_cutoff=False)],
    }
    tables = {
        name: spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows[name]], schema)
        for name, schema in STAR_TABLES.items()
    }
    write_dashboard(dashboard_rows(tables), f"{scratch}/flat")
    flat = read_dashboard(spark, f"{scratch}/flat")
    assert {tuple(r) for r in flat.collect()} == {
        ("t1", day.date(), "FTL", "x", "z", "", "b", False, 10, 4, 6, None),
        ("t2", None, None, None, None, None, None, None, 5, None, None, None),
    }
    one_day = flat.filter(F.col("trip_day") == F.lit("2026-03-01").cast("date"))
    assert one_day.count() == 1
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trip_day" in plan
