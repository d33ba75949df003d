import csv
from decimal import Decimal

from tripmart.plans.csv_load import load_csv_export
from tripmart.plans.warehouse import UNREADABLE, Warehouse
from tripmart.schemas import RAW_COLUMNS, RAW_SCHEMA
from tripmart.sources.tables import read_trip_export
from trip_rows import DEFAULTS

TEXT = ' odd "name", with\nline \r\n breaks \\ and \\" blanks '


def _line(**values):
    return [{**DEFAULTS, "is_cutoff": "true", **values}[c] for c in RAW_COLUMNS]


def _write(folder, name, lines, columns=RAW_COLUMNS):
    with open(f"{folder}/{name}.csv", "w", newline="") as f:
        f.write(",".join(columns) + "\n")
        csv.writer(f, lineterminator="\n", quoting=csv.QUOTE_NOTNULL).writerows(lines)


def test_readable_records_come_back_exactly(spark, scratch):
    _write(scratch, "one", [_line(source_name=TEXT, actual_time="14.0", factor="0.5"), _line(source_name=None, destination_name="", osrm_time=None)])
    _write(scratch, "two", [_line(trip_uuid="t2")])
    got = read_trip_export(spark, scratch, fmt="csv")
    assert got.schema == RAW_SCHEMA
    rows = {r.source_name: r for r in got.collect()}
    assert (rows[TEXT].actual_time, rows[TEXT].factor, rows[TEXT].is_cutoff) == (14, Decimal("0.5"), True)
    assert (rows[None].destination_name, rows[None].osrm_time) == ("", None)
    assert len(rows) == 3


def test_unreadable_records_are_kept_and_the_rest_loads(spark, scratch):
    lines = [
        _line(trip_uuid="good"), _line(trip_uuid="nan", actual_time="NaN", factor="x"), _line(trip_uuid="half", actual_time="7.5"),
        _line(trip_uuid="short")[:20], _line(trip_uuid="short2", osrm_time="NaN")[:20], _line(trip_uuid="huge", osrm_time="3000000000"),
        _line(trip_uuid="flag", is_cutoff="maybe"), _line(trip_uuid="long") + ["extra"],
    ]
    _write(scratch, "export", lines)
    wh = Warehouse(spark, f"{scratch}/wh")
    for appended in (1, 0):
        summary = {tuple(r)[:3]: r.rows for r in load_csv_export(spark, f"{scratch}/export.csv", wh, "2024-01-01").collect()}
        bad = {key[1:]: n for key, n in summary.items() if key[0] == "quarantine"}
        record = next(value for column, value in bad if column == "record")
        assert "long" in record and record.rstrip().endswith("extra") or '"extra"' in record
        assert {k: n for k, n in bad.items() if k[0] != "record"} == {
            ("actual_time", "NaN"): 1, ("actual_time", "7.5"): 1, ("segment_osrm_time", None): 1,
            ("osrm_time", "NaN"): 1, ("osrm_time", "3000000000"): 1, ("is_cutoff", "maybe"): 1,
        }
        assert summary["fact_trip_metrics", None, None] == appended
    kept = {r.trip_uuid: r for r in spark.read.parquet(wh.path(UNREADABLE)).collect()}
    assert len(kept) == 7 and (kept["nan"].actual_time, kept["nan"].factor, kept["nan"].source_name) == ("NaN", "x", "Alpha (North)")
