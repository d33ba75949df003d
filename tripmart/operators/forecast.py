"""Forecast of departures per center from the weeks before."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKS = 6


def forecast_departures(throughput: DataFrame, last_day: _dt.date | str, days: int = 7, weeks: int = WEEKS) -> DataFrame:
    """Expected departures of each center on each of the ``days`` after ``last_day``.

    Takes rows of ``hub_daily_throughput`` and uses none after ``last_day``.  A forecast is the
    center's daily mean over the last ``weeks``, days without departures counting 0, times how
    busy that weekday is over all centers.  Single centers have too few departures for a weekly
    pattern of their own.  A center without departures in those weeks is expected to have none.
    """
    last = F.lit(str(last_day)).cast("date")
    known = throughput.filter((F.col("departures") > 0) & (F.col("day") <= last) & F.col("center").isNotNull())
    recent = F.when(F.col("day") > F.date_sub(last, 7 * weeks), F.col("departures")).otherwise(0)
    means = known.groupBy("center").agg((F.sum(recent) / (7 * weeks)).alias("daily_mean"))
    coming = means.select("center", "daily_mean", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, days))).alias("day"))
    by_weekday = known.groupBy(F.weekday("day").alias("weekday")).agg(F.sum(recent).alias("departures"))
    # At most seven rows, whatever the input.
    total = by_weekday.agg(F.sum("departures").alias("total"))
    shares = by_weekday.crossJoin(F.broadcast(total)).select(
        "weekday", F.try_divide(F.col("departures") * 7, F.col("total")).alias("share")
    )
    return coming.join(F.broadcast(shares), F.weekday("day") == F.col("weekday"), "left").select(
        "center", "day", (F.col("daily_mean") * F.coalesce("share", F.lit(0.0))).alias("expected_departures")
    )
