import pytest

from tripmart.operators import cleaning
from tripmart.schemas import RAW_COLUMNS, TEXT_COLUMNS
from tripmart.sources.tables import read_trip_export, trip_export
from trip_rows import raw_frame

RUN_DATE = "2024-01-01"


def test_null_in_any_column_drops_the_row(spark):
    rows = [dict(trip_uuid=f"t-{c}", **{c: None}) for c in RAW_COLUMNS if c != "trip_uuid"]
    rows.append(dict(trip_uuid="kept"))
    clean = cleaning.clean_trips(raw_frame(spark, rows), RUN_DATE)
    assert [r.trip_uuid for r in clean.collect()] == ["kept"]


@pytest.mark.parametrize("token", ["NaN", "nan", "NULL", "null", ""])
def test_junk_tokens_drop_rows_in_every_text_column(spark, token):
    rows = [dict(trip_uuid=f"t-{c}", **{c: token}) for c in TEXT_COLUMNS if c != "trip_uuid"]
    rows.append(dict(trip_uuid=token))
    clean = cleaning.clean_trips(raw_frame(spark, rows), RUN_DATE)
    assert clean.count() == 0


@pytest.mark.parametrize("token", ["NAN", "Null", "None", " nan", " "])
def test_near_miss_tokens_stay(spark, token):
    rows = [dict(trip_uuid=f"t-{c}", **{c: token}) for c in TEXT_COLUMNS if c != "trip_uuid"]
    clean = cleaning.clean_trips(raw_frame(spark, rows), RUN_DATE)
    assert clean.count() == len(rows)


def test_junk_screen_keeps_nulls(spark):
    df = raw_frame(spark, [dict(source_name=None), dict(source_name="nan")])
    assert cleaning.drop_junk_tokens(df).count() == 1


def test_repeated_rows_stay_repeated(spark):
    clean = cleaning.clean_trips(raw_frame(spark, [dict(), dict()]), RUN_DATE)
    assert clean.count() == 2


def test_bad_time_is_detected_before_rows_are_deleted(spark):
    # The row is also incomplete, but its unreadable time is still reported.
    df = raw_frame(spark, [dict(od_end_time="NaN", actual_time=None), dict()])
    bad = cleaning.quarantine_bad_timestamps(cleaning.stage_trips(df), RUN_DATE).collect()
    assert [(r.column_name, r.bad_value) for r in bad] == [("od_end_time", "NaN")]
    with pytest.raises(cleaning.BadTimestampsError):
        cleaning.normalize_timestamps(cleaning.stage_trips(df), RUN_DATE, on_error="fail")
    assert cleaning.normalize_timestamps(cleaning.stage_trips(df), RUN_DATE).count() == 1


def test_reject_reasons_add_up(spark, data_dir):
    raw = trip_export(spark, f"{data_dir}/sf0.001")
    reasons = {r.reason: r.rows for r in cleaning.cleaning_rejects_by_reason(raw, "2026-05-04").collect()}
    assert sum(reasons.values()) == raw.count()
    assert reasons["kept"] == cleaning.clean_trips(raw, "2026-05-04").count()


def test_read_trip_export_keeps_declared_columns(spark, data_dir):
    raw = trip_export(spark, f"{data_dir}/sf0.001")
    assert raw.columns == RAW_COLUMNS
    assert raw.count() == spark.read.parquet(f"{data_dir}/sf0.001/trip_data.parquet").count()


def test_csv_export_reads_by_name(spark, scratch):
    df = raw_frame(spark, [dict(actual_time=14)]).selectExpr("'x' AS extra", "*")
    df.selectExpr(*[f"CAST({c} AS STRING) AS {c}" for c in df.columns]).write.option("header", True).csv(
        f"{scratch}/csv"
    )
    back = cleaning.stage_trips(read_trip_export(spark, f"{scratch}/csv", fmt="csv"))
    row = back.first()
    assert back.columns == RAW_COLUMNS and row.actual_time == 14 and row.is_cutoff is True
