import os

import pytest

from tripmart.plans.loading import LoadInterrupted, run_daily_load
from tripmart.plans.load_jobs import table_fingerprints
from tripmart.plans.warehouse import Warehouse
from tripmart.schemas import STAR_TABLES
from trip_rows import GOLDEN, raw_frame

RUN_DATE = "2024-01-01"


def _summary(df):
    return {r.table_name: r.rows_inserted for r in df.collect()}


def test_reload_adds_nothing(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    raw = raw_frame(spark, GOLDEN)
    first = _summary(run_daily_load(spark, raw, wh, RUN_DATE))
    assert first["fact_trip_metrics"] == 5
    second = _summary(run_daily_load(spark, raw, wh, RUN_DATE))
    assert second == {name: 0 for name in STAR_TABLES}


def test_empty_input_creates_typed_tables(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    summary = _summary(run_daily_load(spark, raw_frame(spark, []), wh, RUN_DATE))
    assert summary == {name: 0 for name in STAR_TABLES}
    for name, schema in STAR_TABLES.items():
        assert wh.read(name).schema == schema


def test_retry_after_partial_load_converges(spark, scratch):
    raw = raw_frame(spark, GOLDEN)
    broken = Warehouse(spark, f"{scratch}/broken")
    with pytest.raises(LoadInterrupted):
        run_daily_load(spark, raw, broken, RUN_DATE, stop_after="dim_time")
    run_daily_load(spark, raw, broken, RUN_DATE).collect()
    whole = Warehouse(spark, f"{scratch}/whole")
    run_daily_load(spark, raw, whole, RUN_DATE).collect()
    assert table_fingerprints(broken).collect() == table_fingerprints(whole).collect()


def test_stored_rows_win_and_never_change(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    run_daily_load(spark, raw_frame(spark, [dict(trip_uuid="t1", od_start_time="9/20/2018 5:00", actual_time=7)]),
                   wh, RUN_DATE).collect()
    # A later batch has an earlier row for the stored trip and relabels its location.
    later = raw_frame(spark, [dict(trip_uuid="t1", od_start_time="9/20/2018 1:00", actual_time=99,
                                   source_name="Renamed (East)")])
    summary = _summary(run_daily_load(spark, later, wh, RUN_DATE))
    assert summary["fact_trip_metrics"] == 0 and summary["dim_location"] == 0
    assert wh.read("fact_trip_metrics").first().actual_time == 7
    assert wh.read("dim_location").filter("location_id = 'A'").first().location_name == "Alpha"


def test_conflicting_new_trips_are_quarantined(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    rows = [dict(trip_uuid="air", route_type="Air"),
            dict(trip_uuid="two", route_schedule_uuid="s1"), dict(trip_uuid="two", route_schedule_uuid="s2"),
            dict(trip_uuid="ok")]
    summary = _summary(run_daily_load(spark, raw_frame(spark, rows), wh, RUN_DATE))
    assert summary["dim_trip"] == 1 and summary["fact_trip_metrics"] == 1
    reasons = {(r.trip_uuid, r.reason) for r in wh.read_quarantine().collect()}
    assert reasons == {("air", "trip_conflict"), ("two", "trip_conflict")}


def test_smallest_label_wins(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    rows = [dict(trip_uuid="a", source_name="Zed (North)"), dict(trip_uuid="b", source_name="Alpha (North)")]
    run_daily_load(spark, raw_frame(spark, rows), wh, RUN_DATE).collect()
    assert wh.read("dim_location").filter("location_id = 'A'").first().location_name == "Alpha"


def test_every_dirty_row_trip_has_dimension_row_but_no_fact(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    rows = [dict(trip_uuid="dirty", source_name="nan"), dict(trip_uuid="dirty", actual_time=None)]
    summary = _summary(run_daily_load(spark, raw_frame(spark, rows), wh, RUN_DATE))
    assert summary["dim_trip"] == 1 and summary["fact_trip_metrics"] == 0


def test_two_batches_of_a_day_keep_their_quarantined_rows(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    one, two = (raw_frame(spark, [dict(trip_uuid=name, route_type="Air")]) for name in ("one", "two"))
    for batch in (one, two, two):
        run_daily_load(spark, batch, wh, RUN_DATE)
    assert sorted(r.trip_uuid for r in wh.read_quarantine().collect()) == ["one", "two"]


def test_failed_check_writes_nothing_on_the_rerun_either(spark, scratch, monkeypatch):
    from tripmart.plans import loading

    wh = Warehouse(spark, f"{scratch}/wh")
    broken = spark.createDataFrame([("forced", "dim_trip", "x")], "check string, table_name string, detail string")
    monkeypatch.setattr(loading, "check_new_rows", lambda new, stored: broken)
    for _ in range(2):
        with pytest.raises(loading.LoadCheckError):
            run_daily_load(spark, raw_frame(spark, GOLDEN), wh, RUN_DATE, staging=f"{scratch}/batch")
    assert all(wh.read(name).isEmpty() for name in STAR_TABLES)


def _stored_bytes(folder):
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)


def test_a_load_stores_its_steps_compressed(spark, scratch):
    # Made-up rows of twenty trips.
    raw = raw_frame(spark, [dict(trip_uuid=f"t{i}") for i in range(20)]).crossJoin(spark.range(1000)).drop("id")
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = _stored_bytes(folder)
    summary = _summary(run_daily_load(spark, raw, Warehouse(spark, f"{scratch}/wh"), RUN_DATE))
    assert summary["fact_trip_metrics"] == 20
    assert _stored_bytes(folder) - before < 20_000 * 50


def test_repeated_and_missing_keys_of_new_rows_are_found(spark):
    from tripmart.plans.loading import check_new_rows, empty_star_tables

    stored = empty_star_tables(spark)
    trips = spark.createDataFrame([("a", "s", "FTL"), ("a", "s", "Carting"), (None, "s", "FTL"), ("b", "s", "FTL")], STAR_TABLES["dim_trip"])
    found = check_new_rows({**stored, "dim_trip": trips}, stored).collect()
    assert sorted((r.check, r.table_name, r.detail or "") for r in found) == [
        ("primary_key", "dim_trip", ""), ("primary_key", "dim_trip", "a")
    ]
