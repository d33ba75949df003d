"""The daily load for exports delivered as CSV files."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans.loading import content_name, run_daily_load
from tripmart.plans.warehouse import Warehouse
from tripmart.session import checkpoint_root, computed_once
from tripmart.sources.csv_exports import read_csv_records, readable_rows


def load_csv_export(spark: SparkSession, path: str, warehouse: Warehouse, run_date: _dt.date | str) -> DataFrame:
    """Load the readable records of CSV files and keep the others complete, with column and value.

    Returns rows appended per table, and under table_name ``quarantine`` the unreadable records
    per bad column and value.
    """
    checkpoint_root(spark)
    records = read_csv_records(spark, path)
    unreadable = computed_once(records.filter("bad_column IS NOT NULL"), "unreadable")
    warehouse.write_unreadable(
        unreadable.select("*", F.lit(str(run_date)).alias("run_date"), F.lit(content_name(unreadable)).alias("batch"))
    )
    loaded = run_daily_load(spark, readable_rows(records), warehouse, run_date)
    nothing = F.lit(None).cast("string")
    return loaded.select(
        "table_name", nothing.alias("bad_column"), nothing.alias("bad_value"), F.col("rows_inserted").alias("rows")
    ).unionByName(
        unreadable.groupBy(F.lit("quarantine").alias("table_name"), "bad_column", "bad_value").agg(F.count(F.lit(1)).alias("rows"))
    )
