"""Second chance for trips that a load set aside because their rows disagree."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from tripmart.operators.quality import majority_attributes
from tripmart.plans.loading import run_daily_load
from tripmart.plans.warehouse import Warehouse
from tripmart.schemas import RAW_COLUMNS
from tripmart.session import computed_once


def reload_corrected_trips(warehouse: Warehouse, run_date: _dt.date | str) -> DataFrame:
    """Correct quarantined trips by majority, load them, and return the fact rows this appends.

    All rows of a trip get the schedule and route type that more than half of its valid rows
    hold.  Trips without such a majority stay in the quarantine; the others are released from
    it once they are loaded, so running this again appends nothing.  Rows that are unclean for
    another reason stay unclean, so a trip may add no fact row.
    """
    conflicting = computed_once(warehouse.read_quarantine().filter("reason = 'trip_conflict'"), "conflicting")
    pairs = computed_once(majority_attributes(conflicting), "majorities")
    others = [c for c in RAW_COLUMNS if c not in pairs.columns]
    corrected = conflicting.select("trip_uuid", *others).join(pairs, "trip_uuid").select(*RAW_COLUMNS)
    without_fact = computed_once(
        pairs.select("trip_uuid").join(warehouse.read("fact_trip_metrics"), "trip_uuid", "left_anti"), "without-fact"
    )
    run_daily_load(warehouse.spark, corrected, warehouse, run_date)
    warehouse.release(conflicting.join(pairs, "trip_uuid", "left_semi"))
    return warehouse.read("fact_trip_metrics").join(without_fact, "trip_uuid", "left_semi")
