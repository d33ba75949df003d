import datetime as dt
import os

from pyspark.sql import functions as F

from tripmart.schemas import FEED_SCHEMA
from tripmart.streaming.progress import TripBoard, start_trip_board
from trip_rows import raw_frame


def _land(spark, landing, i, rows):
    df = raw_frame(spark, rows).withColumn("source_file", F.lit(f"file{i}.csv")).withColumn(
        "landed_at", F.lit(dt.datetime(2026, 4, 1, i)).cast("timestamp_ntz")
    )
    out = f"{landing}/f{i}"
    df.select(*FEED_SCHEMA.names).coalesce(1).write.parquet(out)
    for name in os.listdir(out):
        if name.endswith(".parquet"):
            os.utime(os.path.join(out, name), (1_000_000 + i * 100, 1_000_000 + i * 100))


def _board(board, hour=None):
    rows = board.read(dt.datetime(2026, 4, 1, hour) if hour is not None else None).collect()
    return {r.trip_uuid: tuple(r)[1:] for r in rows}


def test_each_record_counts_once_across_files_and_a_restart(spark, scratch):
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    first = dict(trip_uuid="t", od_start_time="50:18.4", segment_actual_time=9, segment_osrm_time=4)
    dated = {**first, "od_start_time": "2026-03-01 05:00:00", "cutoff_factor": None}
    _land(spark, landing, 0, [first, first, dict(trip_uuid="u", actual_time=None)])
    # The same segment again, now with its date, and another one that starts at the same time.
    _land(spark, landing, 1, [{**dated, "cutoff_factor": 2}, {**dated, "cutoff_factor": 2, "destination_center": "A0", "actual_time": 7}])
    board = TripBoard(spark, f"{scratch}/work", "2024-01-01")
    start_trip_board(spark, landing, board, checkpoint).awaitTermination()
    start = dt.datetime(2026, 3, 1, 5)
    assert _board(board, 0) == {"t": (1, 5, None, None)}
    assert _board(board, 1) == _board(board) == {"t": (2, 10, start, "A0")}

    _land(spark, landing, 2, [first, {**dated, "cutoff_factor": 3}])
    _land(spark, landing, 3, [{**first, "actual_time": 8}, dict(trip_uuid="v", od_start_time="3/1/2026")])
    start_trip_board(spark, landing, board, checkpoint, files_per_batch=1).awaitTermination()
    assert _board(board, 2) == {"t": (2, 10, start, "A0")}
    assert _board(board) == {"t": (3, 15, start, "A0"), "v": (1, 0, dt.datetime(2026, 3, 1), "B")}
