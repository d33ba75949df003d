import os

from pyspark.sql import functions as F

from tripmart.plans import jobs
from tripmart.plans.loading import run_daily_load
from tripmart.plans.warehouse import Warehouse
from tripmart.sources.tables import read_table
from trip_rows import GOLDEN, raw_frame


def test_travel_times_beat_the_scaled_estimate(spark, data_dir):
    """Mean error over new trips against the estimate times the overall ratio of stored ones."""
    folder = os.path.join(data_dir, "sf0.01")
    new = jobs.build_fact_trip_metrics(spark, folder).select("trip_uuid", "actual_time", "osrm_time")
    got = jobs.eta_correction_model(spark, folder)
    stored = read_table(spark, folder, "fact_trip_metrics").filter("actual_time IS NOT NULL AND osrm_time IS NOT NULL")
    ratio = stored.agg(F.sum("actual_time") / F.sum("osrm_time")).first()[0]
    rows = new.join(got, "trip_uuid").select(
        F.abs(F.col("predicted_actual_time") - F.col("actual_time")).alias("error"),
        F.abs(F.col("osrm_time") * ratio - F.col("actual_time")).alias("baseline"),
    )
    count, error, baseline = rows.agg(F.count("error"), F.avg("error"), F.avg("baseline")).first()
    assert count == new.count()
    assert error <= 0.9 * baseline


def test_scoring_new_trips_reads_the_export_once(spark, scratch):
    stored = Warehouse(spark, scratch)
    run_daily_load(spark, raw_frame(spark, GOLDEN), stored, "2024-01-01")
    new = [dict(trip_uuid="new", osrm_time=30), dict(trip_uuid="newer", source_center="G", source_name="Gap (East)")]
    raw_frame(spark, [*GOLDEN, *new]).write.parquet(f"{scratch}/trip_data.parquet")
    scored = jobs.eta_correction_model(spark, scratch)
    assert not [file for file in scored.inputFiles() if "trip_data" in file]
    assert sorted(row.trip_uuid for row in scored.collect()) == ["new", "newer"]
