import datetime as dt
from collections import defaultdict

from tripmart.operators.cleaning import clean_trips_with_forms
from tripmart.operators.routes import journey_delay_by_state_lane, restore_leg_times, top_state_routes
from tripmart.operators.star import center_states
from trip_rows import raw_frame

NAMES = {c: f"{c} ({s})" for c, s in zip("ABCDE", ["North", "North", "South", "West", "South"])}
NAMES["F"] = "Depot"


def leg(trip, a, b, start, **others):
    return dict(trip_uuid=trip, source_center=a, source_name=NAMES[a], destination_center=b, destination_name=NAMES[b],
                od_start_time=start, **others)


def clean(spark, rows, run_date="2024-01-01"):
    return clean_trips_with_forms(raw_frame(spark, rows), run_date)


def test_lost_dates_come_back_from_other_rows(spark):
    rows = [
        leg("t", "A", "B", "50:18.4", od_end_time="3/4/2026", trip_creation_time="2026-03-03 20:40:51.5"),
        leg("t", "A", "B", "3/3/2026 23:10", od_end_time="2026-03-04 02:46:20+05:30", trip_creation_time="3/3/2026 20:40"),
        leg("t", "A", "B", "2026-03-03 23:10:09", od_end_time="23:00", trip_creation_time="12:00"),
        leg("t", "B", "C", "23:00", od_end_time="23:00", trip_creation_time="12:00"),
    ]
    want = {
        "B": (dt.datetime(2026, 3, 3, 20, 40, 51, 500000), dt.datetime(2026, 3, 3, 23, 10, 9), dt.datetime(2026, 3, 4, 2, 46, 20)),
        "C": (dt.datetime(2026, 3, 3, 20, 40, 51, 500000), None, None),
    }
    for run_date, copies in (("2024-01-01", 1), ("2030-12-31", 3)):
        got = restore_leg_times(clean(spark, rows[::-1] * copies, run_date)).collect()
        assert {r.destination_center: tuple(r)[3:] for r in got} == want


def test_routes_match_plain_counting(spark):
    trips = {f"t{i}": ["ABCDE", "ABC", "CDE", "BCDEF", "ABAB", "FA"][i % 6] for i in range(20)}
    rows = [leg(t, a, b, f"2026-03-01 0{i}:00:00") for t, stops in trips.items() for i, (a, b) in enumerate(zip(stops, stops[1:]))]
    rows += [leg("gap", "A", "B", "2026-03-01 01:00:00"), leg("gap", "C", "D", "2026-03-01 02:00:00"), leg("gap", "D", "E", "23:00")]
    state = {c: n.partition("(")[2].rstrip(")") for c, n in NAMES.items()}
    taken = defaultdict(set)
    for trip, stops in trips.items():
        # ABAB goes from A to B twice, which is one leg.
        legs = [("A", "B"), ("B", "A")] if stops == "ABAB" else list(zip(stops, stops[1:]))
        for i in range(len(legs)):
            for j in range(i + 2, len(legs) + 1):
                if stops != "ABAB":
                    taken[" > ".join(state[c] for c in stops[i : j + 1]), j - i].add(trip)
    ordered = clean(spark, rows)
    # With its latest start, the repeated leg follows the way back.
    for trip, stops in trips.items():
        if stops == "ABAB":
            taken["North > North > North", 2].add(trip)
    want = sorted((-len(t), route, n) for (route, n), t in taken.items())
    for k in (3, 100):
        got = top_state_routes(restore_leg_times(ordered), center_states(ordered), k).collect()
        assert [(-r.trips, r.route, r.legs) for r in got] == want[:k]
    assert top_state_routes(restore_leg_times(ordered).limit(0), center_states(ordered)).count() == 0


def test_journeys_count_each_segment_once(spark):
    segment = dict(segment_actual_time=9, segment_osrm_time=4)
    rows = [
        leg("t", "A", "B", "2026-03-01 01:00:00", **segment),
        leg("t", "A", "B", "01:00", **segment),  # sent again, its date lost
        leg("t", "B", "F", "2026-03-01 05:00:00", **segment),
        leg("u", "A", "B", "01:00", **segment),
        leg("v", "A", "F", "2026-03-01 01:00:00", segment_actual_time=1, segment_osrm_time=1),
    ]
    got = journey_delay_by_state_lane(clean(spark, rows)).collect()
    assert [tuple(r) for r in got] == [("North", "", 2, 5.0)]
