import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart.functions.timestamps import parse_trip_time, time_text_form
from tripmart.operators.cleaning import with_parsed_times

RUN_DATE = "2024-01-01"

CASES = [
    ("9/20/2018 2:35", dt.datetime(2018, 9, 20, 2, 35)),
    ("01/02/2018 2:5", dt.datetime(2018, 1, 2, 2, 5)),
    ("9/20/2018", dt.datetime(2018, 9, 20)),
    ("9/20/2018 2:35:59", dt.datetime(2018, 9, 20, 2, 35)),
    ("19:24.2", dt.datetime(2024, 1, 1, 0, 19, 24, 200000)),
    ("19:24", dt.datetime(2024, 1, 1, 19, 24)),
    ("35:36", dt.datetime(2024, 1, 2, 11, 36)),
    ("19:24:30", dt.datetime(2024, 1, 1, 19, 24, 30)),
    ("2018-09-20 02:35:36.476840", dt.datetime(2018, 9, 20, 2, 35, 36, 476840)),
    ("2018-09-20 02:35:00+05:30", dt.datetime(2018, 9, 20, 2, 35)),
    ("2018-09-20 02:35", dt.datetime(2018, 9, 20, 2, 35)),
    ("00:05.2", dt.datetime(2024, 1, 1, 0, 0, 5, 200000)),
    ("0:08", dt.datetime(2024, 1, 1, 0, 8)),
    (None, None),
]

UNREADABLE = ["20/9/2018 2:35", "2/30/2018 2:35", "19:75", "75:10.5", "19:24:30.5", "NaN", "",
              "2018", "n/a", "??", "31/3/2026 4:15", "9/20/2018 24:00", " 19:24", "2018-09-20 02:35:60"]


def test_readable_forms(spark):
    df = spark.createDataFrame([(v,) for v, _ in CASES], "t string")
    got = df.select("t", parse_trip_time("t", RUN_DATE).alias("ts")).collect()
    assert {r.t: r.ts for r in got} == dict(CASES)


def test_unreadable_values_give_null(spark):
    df = spark.createDataFrame([(v,) for v in UNREADABLE], "t string")
    got = df.select("t", parse_trip_time("t", RUN_DATE).alias("ts")).collect()
    assert [r.t for r in got if r.ts is not None] == []


def test_forms(spark):
    df = spark.createDataFrame([("4/5/2026 20:13",), ("50:18.4",), ("2026-03-21 20:40:51",), ("x",)], "t string")
    assert [r.f for r in df.select(time_text_form("t").alias("f")).collect()] == ["slash", "clock", "full", None]


def test_staged_parse_matches_single_expression(spark):
    values = [v for v, _ in CASES] + UNREADABLE
    df = spark.createDataFrame([(v, v, v, v) for v in values],
                               "trip_creation_time string, od_start_time string, od_end_time string, cutoff_timestamp string")
    staged = with_parsed_times(df, RUN_DATE).select("trip_creation_time", "__parsed_od_end_time", "__bad_time")
    single = df.select("trip_creation_time", parse_trip_time("trip_creation_time", RUN_DATE).alias("ts"))
    a = {(r[0], r[1]) for r in staged.collect()}
    b = {(r[0], r[1]) for r in single.collect()}
    assert a == b
    bad = {r[0] for r in staged.collect() if r[2]}
    assert bad == set(UNREADABLE)


@pytest.mark.parametrize("run_date,expected", [("2024-01-01", dt.datetime(2024, 1, 1, 19, 24)),
                                               ("2026-05-04", dt.datetime(2026, 5, 4, 19, 24))])
def test_clock_strings_follow_run_date(spark, run_date, expected):
    df = spark.createDataFrame([("19:24",)], "t string")
    assert df.select(parse_trip_time(F.col("t"), run_date)).first()[0] == expected
