import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart.functions.keys import time_key
from tripmart.plans.loading import LoadInterrupted
from tripmart.plans.migration import migrate_keys
from tripmart.plans.warehouse import Warehouse
from tripmart.schemas import STAR_TABLES

DAY = dt.datetime(2026, 3, 1, 5)
LATER = dt.datetime(2026, 3, 2, 5, 0, 0, 10)


@pytest.fixture()
def warehouse(spark, scratch):
    """Made-up tables: a repeated time, an unused one, and references that lead nowhere."""
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create()
    times = [("TIME_a", DAY, None, LATER), ("TIME_b", DAY, None, LATER), ("TIME_c", LATER, DAY, DAY), ("TIME_unused", None, None, None)]
    cutoffs = [("CUTOFF_a", True, 5, DAY), ("CUTOFF_b", True, 5, DAY), ("CUTOFF_c", None, None, None)]
    wh.append("dim_time", spark.createDataFrame(times, STAR_TABLES["dim_time"]))
    wh.append("dim_cutoff", spark.createDataFrame(cutoffs, STAR_TABLES["dim_cutoff"]))
    keys = [("t1", "TIME_a", "CUTOFF_a"), ("t1", "TIME_b", "CUTOFF_b"), ("t2", "TIME_c", "CUTOFF_c"), ("t3", "TIME_gone", None)]
    facts = [(trip, "A", None, time, cutoff, 1, 2, None, 3, 4, None, 5) for trip, time, cutoff in keys]
    wh.append("fact_trip_metrics", spark.createDataFrame(facts, STAR_TABLES["fact_trip_metrics"]))
    return wh


def _values(wh):
    """What each fact row says once its references are followed."""
    fact = wh.read("fact_trip_metrics").join(wh.read("dim_time"), "time_id", "left").join(wh.read("dim_cutoff"), "cutoff_id", "left")
    return {repr(r) for r in fact.drop("time_id", "cutoff_id").collect()}


def _tables(wh):
    return {name: sorted(map(repr, df.collect())) for name, df in wh.tables().items()}


def test_facts_keep_their_values_and_repeated_rows_merge(warehouse, scratch):
    before = _values(warehouse)
    migrate_keys(warehouse, f"{scratch}/one")
    assert _values(warehouse) == before
    assert [warehouse.read(n).count() for n in ("dim_time", "dim_cutoff", "fact_trip_metrics")] == [3, 2, 3]
    assert warehouse.read("dim_time").filter(time_key() != F.col("time_id")).isEmpty()
    lost = warehouse.read("fact_trip_metrics").filter("trip_uuid = 't3'").first()
    assert (lost.time_id, lost.cutoff_id) == ("TIME_gone", None)
    once = _tables(warehouse)
    migrate_keys(warehouse, f"{scratch}/two")
    assert _tables(warehouse) == once


@pytest.mark.parametrize("table", ["fact_trip_metrics", "dim_time"])
def test_a_stopped_migration_keeps_references_and_can_be_finished(warehouse, scratch, table):
    before = _values(warehouse)
    with pytest.raises(LoadInterrupted):
        migrate_keys(warehouse, f"{scratch}/staging", stop_after=table)
    assert _values(warehouse) == before
    migrate_keys(warehouse, f"{scratch}/staging")
    assert _values(warehouse) == before
    assert [warehouse.read(n).count() for n in ("dim_time", "dim_cutoff", "fact_trip_metrics")] == [3, 2, 3]
