from tripmart.plans.corrections import reload_corrected_trips
from tripmart.plans.load_jobs import quarantine_counts
from tripmart.plans.loading import run_daily_load
from tripmart.plans.warehouse import Warehouse
from trip_rows import raw_frame

RUN_DATE = "2024-01-01"


def _rows(trip, *pairs, **others):
    return [dict(trip_uuid=trip, route_schedule_uuid=s, route_type=t, actual_time=i, **others) for i, (s, t) in enumerate(pairs)]


def test_trips_are_corrected_by_majority_and_leave_the_quarantine(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    rows = (
        _rows("most", ("s1", "FTL"), ("s1", "FTL"), ("s2", "FTL"), (None, "FTL"), ("nan", "FTL"), ("s9", "Air"))
        + _rows("tie", ("s1", "FTL"), ("s2", "FTL"))
        + _rows("half", ("s1", "FTL"), ("s1", "FTL"), ("s2", "FTL"), ("s3", "FTL"))
        + _rows("never", ("s1", "Air"))
        + _rows("dirty", ("s1", "FTL"), ("s1", "Air"), source_name="nan")
        + _rows("fine", ("s1", "FTL"))
    )
    run_daily_load(spark, raw_frame(spark, rows), wh, RUN_DATE)
    held = wh.read_quarantine().count()
    assert held == len(rows) - 1
    got = reload_corrected_trips(wh, RUN_DATE).collect()
    assert [(r.trip_uuid, r.actual_time) for r in got] == [("most", 0)]
    trips = {(r.trip_uuid, r.route_schedule_uuid, r.route_type) for r in wh.read("dim_trip").collect()}
    assert trips == {("most", "s1", "FTL"), ("dirty", "s1", "FTL"), ("fine", "s1", "FTL")}
    assert {r.trip_uuid for r in wh.read_quarantine().collect()} == {"tie", "half", "never"}
    assert reload_corrected_trips(wh, RUN_DATE).count() == 0
    assert wh.read("fact_trip_metrics").count() == 2


def test_no_load_replaces_what_another_set_aside(spark, scratch):
    """Two days of one feed come from the same files, and have the same run date here."""
    feed = raw_frame(spark, [dict(trip_uuid=t, route_type="Air", actual_time=i) for i, t in enumerate("abc")])
    feed.write.parquet(f"{scratch}/feed")
    stored = spark.read.parquet(f"{scratch}/feed")
    wh = Warehouse(spark, f"{scratch}/wh")
    for day in ("actual_time = 0", "actual_time > 0", "actual_time > 0"):
        run_daily_load(spark, stored.filter(day), wh, RUN_DATE)
    assert [(r.rows, r.trips) for r in quarantine_counts(wh.read_quarantine()).collect()] == [(3, 3)]
    run_daily_load(spark, stored.filter("actual_time = 0"), wh, RUN_DATE, load_id="a load of its own")
    run_daily_load(spark, stored.filter("actual_time = 0"), wh, RUN_DATE, load_id="a load of its own")
    assert wh.read_quarantine().count() == 4
