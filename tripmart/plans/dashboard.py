"""One flat table of all stored trips for dashboards, stored by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DASHBOARD_SCHEMA = (
    "trip_uuid string, trip_day date, route_type string, source_name string, source_state string, "
    "destination_name string, destination_state string, is_cutoff boolean, actual_time int, osrm_time int, "
    "time_diff int, actual_distance decimal(38,18)"
)


def _smallest_row(table: DataFrame) -> DataFrame:
    """One row per key (the first column): the smallest by the other columns in order, NULL last."""
    key, *values = table.columns
    parts: list[Column] = [c for v in values for c in (F.col(v).isNull().alias(f"no_{v}"), F.col(v))]
    return table.groupBy(key).agg(F.min(F.struct(*parts)).alias("row")).select(key, *[f"row.{v}" for v in values])


def dashboard_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Every stored trip once, with what the dimensions say about it, NULL where they say nothing.

    A dimension that holds an id several times gives its smallest row, so no trip multiplies.
    """
    places = _smallest_row(tables["dim_location"].select("location_id", "location_name", "location_state"))
    rows = tables["fact_trip_metrics"].dropDuplicates(["trip_uuid"])
    for role in ("source", "destination"):
        rows = rows.join(places.toDF(f"{role}_location_id", f"{role}_name", f"{role}_state"), f"{role}_location_id", "left")
    trips = tables["dim_trip"].select("trip_uuid", "route_schedule_uuid", "route_type")
    days = tables["dim_time"].select("time_id", F.to_date("trip_creation_time").alias("trip_day"))
    cutoffs = tables["dim_cutoff"].select("cutoff_id", "is_cutoff")
    for dimension in (cutoffs, days, trips):
        rows = rows.join(_smallest_row(dimension), dimension.columns[0], "left")
    return rows.withColumn("time_diff", F.col("actual_time") - F.col("osrm_time")).select(
        *[c.split()[0] for c in DASHBOARD_SCHEMA.split(", ")]
    )


def write_dashboard(rows: DataFrame, path: str) -> None:
    """Write the table with a folder for each day; reading one day opens no file of another.

    Rows of a day are brought together before writing; Spark splits days that are too large for
    one task and joins small ones.
    """
    rows.hint("rebalance", "trip_day").write.mode("overwrite").partitionBy("trip_day").parquet(path)


def read_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """The written table; a filter on ``trip_day`` chooses the folders to read."""
    columns = [c.split()[0] for c in DASHBOARD_SCHEMA.split(", ")]
    return spark.read.schema(DASHBOARD_SCHEMA).parquet(path).select(*columns)
