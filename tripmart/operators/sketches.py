"""Approximate and heavy-hitter summaries of the raw export.

All are single aggregations with map-side combining: each task folds its rows
into small per-group sketches (HyperLogLog++ registers, counters) before the
shuffle, so a center holding a third of all rows costs one small state per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_trips_by_center(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct trips departing each center (HyperLogLog++, relative sd ``rsd``)."""
    return (
        raw.filter(F.col("source_center").isNotNull() & F.col("trip_uuid").isNotNull())
        .groupBy("source_center")
        .agg(F.approx_count_distinct("trip_uuid", rsd).alias("approx_trips"))
    )


def busiest_centers_heavy_hitters(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Centers that are the source of at least ``share`` of all raw rows, with their row counts.

    Counts per center are exact (a combined count per task, then per center); the total
    row count is a scalar subquery, so the threshold is applied without a join.
    """
    total = raw.agg(F.count(F.lit(1))).scalar()
    return (
        raw.filter(F.col("source_center").isNotNull())
        .groupBy("source_center")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
        .filter(F.col("approx_rows") >= F.lit(share) * total)
    )
