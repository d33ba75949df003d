import datetime as dt
import random

from tripmart.operators.cleaning import clean_trips
from tripmart.operators.joins import with_stored_key
from tripmart.operators.periods import add_to_summaries, center_trips_in_periods
from tripmart.operators.spellings import similar_names
from trip_rows import raw_frame

MARCH, APRIL = (dt.date(2026, 3, 1), dt.date(2026, 3, 31)), (dt.date(2026, 3, 20), dt.date(2026, 4, 10))


def test_periods_are_answered_from_growing_summaries(spark, scratch):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        start = dt.datetime(2026, 3, 1) + dt.timedelta(hours=rng.randrange(45 * 24))
        rows.append(dict(trip_uuid=f"t{rng.randrange(1500)}", route_schedule_uuid=f"s{rng.randrange(30)}", source_center=rng.choice("ABBBB"),
                         destination_center="B", od_start_time=str(start), od_end_time=str(start + dt.timedelta(hours=9))))
    path = f"{scratch}/summaries"
    for part in (rows[:2000], rows[2000:], rows[1000:2500]):
        add_to_summaries(spark, path, clean_trips(raw_frame(spark, part), "2024-01-01"))
    stored = spark.read.parquet(path)
    assert stored.select("center", "day").distinct().count() == stored.count()
    got = {(r.center, r.first_day): r for r in center_trips_in_periods(stored, [MARCH, APRIL]).collect()}
    assert len(got) == 4
    for (center, first), r in got.items():
        handled = [
            row for row in rows
            if any(row[c] == center and first <= dt.date.fromisoformat(row[t][:10]) <= r.last_day
                   for c, t in (("source_center", "od_start_time"), ("destination_center", "od_end_time")))
        ]
        for estimate, key in ((r.approx_trips, "trip_uuid"), (r.approx_schedules, "route_schedule_uuid")):
            exact = len({row[key] for row in handled})
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_no_similar_pair_is_missed(spark):
    rng = random.Random(2)
    names = {"".join(rng.choices("abÉ ", k=rng.randint(0, 9))) for _ in range(150)} | {"Depot", "depot ", "Dépot", " ", "x" * 150, "x" * 148 + "yz"}
    places = [(name, state) for name in sorted(names) for state in ("North", " north")[: rng.randint(1, 2)]]
    places += [(None, "North"), ("Depot", None), ("Depot", " "), ("Dep0t", "South")]
    want = set()
    plain = {name: name.strip(" ").lower() for name in names}
    for a in names:
        for b in names:
            if a < b and plain[a] and plain[b] and edits(plain[a], plain[b]) <= 2:
                want.add(("north", a, b, edits(plain[a], plain[b])))
    got = [tuple(r) for r in similar_names(spark.createDataFrame(places, "location_name string, location_state string")).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_stored_keys_are_found_by_value(spark):
    schema = "time_id string, trip_creation_time string, od_start_time string"
    stored = spark.createDataFrame([("b", "x", None), ("a", "x", None), ("c", "x", "y")], schema)
    rows = spark.createDataFrame([(1, "x", None), (2, "x", "y"), (3, None, None)], "n int, trip_creation_time string, od_start_time string")
    assert {r.n: r.time_id for r in with_stored_key(rows, stored).collect()} == {1: "a", 2: "c", 3: None}
