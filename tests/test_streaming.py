"""Watermarked hourly counts over three made-up landed files, with a restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tripmart.schemas import FEED_SCHEMA
from tripmart.streaming.landed import HourlyLegStarts, start_hourly_leg_starts
from trip_rows import raw_frame

RUN_DATE = "2024-01-01"


def _land(spark, landing, i, starts):
    rows = [dict(trip_uuid=f"f{i}-{k}", od_start_time=s) for k, s in enumerate(starts)]
    df = raw_frame(spark, rows).withColumn("source_file", F.lit(f"file{i}.csv")).withColumn(
        "landed_at", F.lit(dt.datetime(2026, 4, 1, i)).cast("timestamp_ntz")
    )
    out = f"{landing}/f{i}"
    df.select(*[f.name for f in FEED_SCHEMA.fields]).coalesce(1).write.parquet(out)
    for name in os.listdir(out):
        if name.endswith(".parquet"):
            os.utime(os.path.join(out, name), (1_000_000 + i * 100, 1_000_000 + i * 100))


def test_per_file_watermark_and_restart(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, 0, ["2026-04-02 06:30:00"])
    # 24 hours before 04-02 06:30 is 04-01 06:30: 06:29 is late, 06:30 is kept.
    _land(spark, landing, 1, ["2026-04-01 06:29:00", "2026-04-01 06:30:00", "19:24"])
    job = HourlyLegStarts(spark, f"{scratch}/work", RUN_DATE)
    ckpt = f"{scratch}/ckpt"
    start_hourly_leg_starts(spark, landing, job, ckpt).awaitTermination()
    _land(spark, landing, 2, ["2026-04-01 07:15:00", "2026-04-03 10:00:00"])
    start_hourly_leg_starts(spark, landing, job, ckpt).awaitTermination()
    got = {(r.window_start, r.rows) for r in job.totals().collect()}
    assert got == {
        (dt.datetime(2026, 4, 2, 6), 1),
        (dt.datetime(2026, 4, 1, 6), 1),
        (dt.datetime(2026, 4, 1, 7), 1),
        (dt.datetime(2026, 4, 3, 10), 1),
    }


def test_stream_load_keeps_report_current_across_restart(spark, scratch):
    from tripmart.operators.reports import trips_by_state
    from tripmart.plans.warehouse import Warehouse
    from tripmart.streaming.landed import StreamLoad, start_stream_load

    landing = f"{scratch}/landing"

    def land(i, rows):
        df = raw_frame(spark, rows).withColumn("source_file", F.lit(f"file{i}.csv")).withColumn(
            "landed_at", F.lit(dt.datetime(2026, 4, 1, i)).cast("timestamp_ntz")
        )
        out = f"{landing}/f{i}"
        df.select(*[f.name for f in FEED_SCHEMA.fields]).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            if name.endswith(".parquet"):
                os.utime(os.path.join(out, name), (1_000_000 + i * 100, 1_000_000 + i * 100))

    land(0, [dict(trip_uuid="t1"), dict(trip_uuid="t2", destination_center="C", destination_name="Gamma (South)")])
    # t1 again with an earlier start: the stored fact row from file 0 must not change.
    land(1, [dict(trip_uuid="t1", od_start_time="9/20/2018 1:00", actual_time=99),
             dict(trip_uuid="t3", source_center="D", source_name="Delta (West)")])
    wh = Warehouse(spark, f"{scratch}/wh")
    load = StreamLoad(spark, wh, f"{scratch}/work", RUN_DATE)
    ckpt = f"{scratch}/ckpt"
    start_stream_load(spark, landing, load, ckpt).awaitTermination()
    land(2, [dict(trip_uuid="t4", source_center="E", source_name="Depot")])
    start_stream_load(spark, landing, load, ckpt).awaitTermination()

    fact = wh.read("fact_trip_metrics")
    assert sorted(r.trip_uuid for r in fact.collect()) == ["t1", "t2", "t3", "t4"]
    assert fact.filter("trip_uuid = 't1'").first().actual_time == 1
    live = {(r.location_state, r.total_trips) for r in load.current_trips_by_state().collect()}
    recomputed = {(r.location_state, r.total_trips) for r in trips_by_state(fact, wh.read("dim_location")).collect()}
    assert live == recomputed
    # A rerun of a committed batch reuses its staged rows and appends nothing new.
    load.handle(spark.createDataFrame([], FEED_SCHEMA), 1)
    assert wh.read("fact_trip_metrics").count() == 4


def test_a_backlog_gives_the_same_as_file_by_file(spark, scratch):
    from tripmart.plans.warehouse import Warehouse
    from tripmart.streaming.landed import StreamLoad, start_stream_load

    landing = f"{scratch}/landing"
    files = [
        # "two" conflicts with itself, "late" has no clean row yet, Alpha has its first label.
        [dict(trip_uuid="two", route_type="FTL"), dict(trip_uuid="two", route_type="Carting"),
         dict(trip_uuid="late", actual_time=None), dict(trip_uuid="ok", source_name="Zed (North)")],
        [dict(trip_uuid="two", actual_time=5), dict(trip_uuid="late", actual_time=6),
         dict(trip_uuid="ok", od_start_time="9/20/2018 1:00", actual_time=99), dict(trip_uuid="bad", od_end_time="??")],
        # Stored by now, so another route type is no conflict, and nothing of it is new.
        [dict(trip_uuid="two", route_type="Air", od_start_time="9/20/2018 1:00", actual_time=7)],
    ]
    for i, rows in enumerate(files):
        df = raw_frame(spark, rows).withColumn("source_file", F.lit(f"file{i}.csv")).withColumn(
            "landed_at", F.lit(dt.datetime(2026, 4, 1, i)).cast("timestamp_ntz")
        )
        out = f"{landing}/f{i}"
        df.select(*FEED_SCHEMA.names).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            if name.endswith(".parquet"):
                os.utime(os.path.join(out, name), (1_000_000 + i * 100, 1_000_000 + i * 100))

    tables, reports = [], []
    for count in (1, 3):
        wh = Warehouse(spark, f"{scratch}/wh{count}")
        load = StreamLoad(spark, wh, f"{scratch}/work{count}", RUN_DATE)
        start_stream_load(spark, landing, load, f"{scratch}/ckpt{count}", files_per_batch=count).awaitTermination()
        frames = [*wh.tables().values(), wh.read_quarantine().drop("batch"), load.current_trips_by_state()]
        tables.append([sorted(map(repr, df.collect())) for df in frames])
        after = [load.current_trips_by_state((dt.datetime(2026, 4, 1, i), f"file{i}.csv")) for i in range(len(files))]
        reports.append([{r.location_state: r.total_trips for r in df.collect()} for df in after])
    assert tables[0] == tables[1]
    # Trip "ok" comes with the first file, "late" and "two" with the second, nothing with the last.
    assert reports == [[{"North": n} for n in (2, 6, 6)]] * 2
    fact = {r.trip_uuid: r.actual_time for r in wh.read("fact_trip_metrics").collect()}
    assert fact == {"two": 5, "late": 6, "ok": 1}
    assert wh.read("dim_location").filter("location_id = 'A'").first().location_name == "Zed"
    assert sorted((r.trip_uuid, r.reason) for r in wh.read_quarantine().collect()) == [
        ("bad", "bad_time"), ("two", "trip_conflict"), ("two", "trip_conflict")
    ]
