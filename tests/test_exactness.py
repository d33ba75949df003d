"""Values that must not lose precision or depend on the session's time zone."""

from pyspark.sql import functions as F

from tripmart.functions.keys import time_key
from tripmart.operators.journeys import distance_discrepancy, trip_deviations


def test_keys_do_not_depend_on_summer_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.createDataFrame([("2026-03-08 02:30:00",), ("2026-03-08 03:30:00",), ("2026-03-08 03:30:00.5",)], "t string")
    keys = times.select(time_key(*[F.col("t").cast("timestamp_ntz")] * 3).alias("k"))
    plain = [r.k for r in keys.collect()]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r.k for r in keys.select("k").collect()] == plain
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert len(set(plain)) == 3


def test_distance_differences_keep_eighteen_places(spark):
    rows = spark.sql(
        "SELECT 'a' trip_uuid, 'FTL' route_type, 'H' source_center, 5 actual_time, 3 osrm_time,"
        " CAST('1.000000000000000007' AS decimal(38,18)) actual_distance_to_destination, CAST(1 AS decimal(38,18)) osrm_distance"
    )
    found = trip_deviations(rows)
    assert str(found.first().distance_diff) in ("7E-18", "0.000000000000000007")
    assert distance_discrepancy(found).first().trips == 1
