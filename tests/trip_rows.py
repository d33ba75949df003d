"""Builders of small raw trip frames for tests.  All rows are made up for the tests."""

from decimal import Decimal

from tripmart.schemas import RAW_COLUMNS, RAW_SCHEMA

DEFAULTS = {
    "trip_creation_time": "9/20/2018 2:35",
    "route_schedule_uuid": "s1",
    "route_type": "FTL",
    "trip_uuid": "t1",
    "source_center": "A",
    "source_name": "Alpha (North)",
    "destination_center": "B",
    "destination_name": "Beta (North)",
    "od_start_time": "9/20/2018 3:00",
    "od_end_time": "9/20/2018 9:00",
    "start_scan_to_end_scan": 1,
    "is_cutoff": True,
    "cutoff_factor": 1,
    "cutoff_timestamp": "9/20/2018 4:00",
    "actual_distance_to_destination": Decimal("1"),
    "actual_time": 1,
    "osrm_time": 1,
    "osrm_distance": Decimal("1"),
    "factor": Decimal("1"),
    "segment_actual_time": 1,
    "segment_osrm_time": 1,
    "segment_osrm_distance": Decimal("1"),
}


def raw_frame(spark, rows):
    """A raw trip frame from dicts that override the defaults above."""
    full = [tuple({**DEFAULTS, **r}[c] for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


# Nine made-up rows that exercise every load rule and both report shapes.
GOLDEN = [
    dict(trip_uuid="t1", source_center="A", source_name="Alpha (North)", destination_center="B",
         destination_name="Beta (North)", od_start_time="9/20/2018 3:00", actual_time=10, osrm_time=8),
    dict(trip_uuid="t1", source_center="B", source_name="Beta (North)", destination_center="C",
         destination_name="Gamma (South)", od_start_time="9/20/2018 5:00", actual_time=99, osrm_time=50),
    dict(trip_uuid="t2", source_center="A", source_name="Alpha (North)", destination_center="C",
         destination_name="Gamma (South)", od_start_time="9/20/2018 3:00", actual_time=30, osrm_time=20),
    dict(trip_uuid="t2", source_center="A", source_name="Alpha (North)", destination_center="C",
         destination_name="Gamma (South)", od_start_time="9/20/2018 3:00", actual_time=30, osrm_time=20),
    dict(trip_uuid="t3", source_center="C", source_name="Gamma (South)", destination_center="A",
         destination_name="Alpha (North)", od_start_time="9/20/2018 3:00", actual_time=50, osrm_time=60),
    dict(trip_uuid="t4", source_center="D", source_name="Alpha (West)", destination_center="C",
         destination_name="Gamma (South)", od_start_time="9/20/2018 3:00", actual_time=70, osrm_time=40),
    dict(trip_uuid="t5", source_center="E", source_name="Depot", destination_center="A",
         destination_name="Alpha (North)", od_start_time="9/20/2018 3:00", actual_time=20, osrm_time=20),
    dict(trip_uuid="t6", source_center="F", source_name="nan", destination_center="A",
         destination_name="Alpha (North)", od_start_time="9/20/2018 3:00", actual_time=40, osrm_time=30),
    dict(trip_uuid=None, source_center="A", source_name="Alpha (North)", destination_center="B",
         destination_name="Beta (North)", od_start_time="9/20/2018 3:00", actual_time=40, osrm_time=30),
]
