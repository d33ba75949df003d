"""Approximate summaries against exact answers on the sf0.01 tables."""

import math

from pyspark.sql import functions as F

from tripmart.operators import sketches
from tripmart.plans import jobs
from tripmart.sources.tables import read_table, trip_export


def test_approx_distinct_trips_within_bounds(spark, data_dir):
    raw = trip_export(spark, f"{data_dir}/sf0.01")
    approx = {r.source_center: r.approx_trips for r in sketches.approx_distinct_trips_by_center(raw).collect()}
    exact = {
        r.source_center: r.n
        for r in raw.filter("source_center IS NOT NULL AND trip_uuid IS NOT NULL")
        .groupBy("source_center").agg(F.countDistinct("trip_uuid").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for center, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(approx[center] - n) <= allowed


def test_heavy_hitters_threshold(spark, data_dir):
    raw = trip_export(spark, f"{data_dir}/sf0.01")
    total = raw.count()
    got = {r.source_center: r.approx_rows for r in sketches.busiest_centers_heavy_hitters(raw).collect()}
    exact = {r.source_center: r["count"] for r in raw.filter("source_center IS NOT NULL").groupBy("source_center").count().collect()}
    for center, c in exact.items():
        if c >= 0.01 * total:
            assert center in got
        if c < 0.009 * total:
            assert center not in got
    for center, a in got.items():
        assert abs(a - exact[center]) <= 0.001 * total


def test_delay_quantiles_near_exact_ranks(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.source_state: r for r in jobs.delay_quantiles_by_state(spark, folder).collect()}
    fact = read_table(spark, folder, "fact_trip_metrics")
    loc = read_table(spark, folder, "dim_location")
    pairs = fact.join(loc, fact.source_location_id == loc.location_id).select(
        "location_state", (F.col("actual_time") - F.col("osrm_time")).alias("d")
    ).filter("d IS NOT NULL")
    groups = {}
    for r in pairs.collect():
        groups.setdefault(r.location_state, []).append(r.d)
    assert got.keys() == groups.keys()
    for state, values in groups.items():
        values.sort()
        n = len(values)
        assert got[state].rows == n
        tol = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50_delay"), (0.9, "p90_delay")):
            target = math.ceil(q * n)
            v = got[state][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol
