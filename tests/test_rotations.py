"""Test aircraft rotations against a reference that matches each airport's arrivals to departures in LIFO order."""

from collections import defaultdict
from datetime import timedelta

from ontime.plans.operations.rotations import (
    build_rotations,
    compute_tight_turnaround_stats,
)
from tests.support.datasets import make_df
from tests.support.timetables import make_flight_record, make_utc_zones

MINUTE = timedelta(minutes=1)


def expected_predecessors(dataset):
    utc_records = {
        record["record_id"]: record for record in dataset.by_sql("flight_info_utc")
    }
    events, predecessors = defaultdict(list), {}
    for flight in dataset.by_sql("finished_flights"):
        link = flight["link"]
        times = utc_records.get(flight["record_id"], {})
        takeoff, landing, predecessors[link] = (
            times.get("departure_actual_utc"),
            times.get("arrival_actual_utc"),
            None,
        )
        if None in (
            takeoff,
            landing,
            flight["takeoff_delay"],
            flight["delay"],
            flight["flight_type"],
        ):
            continue
        planned_takeoff = takeoff - flight["takeoff_delay"] * MINUTE
        planned_landing = landing - flight["delay"] * MINUTE
        if (
            MINUTE <= landing - takeoff <= 1440 * MINUTE
            and planned_takeoff < planned_landing
        ):
            fleet = flight["corp"], flight["flight_type"]
            events[fleet, flight["arrival_airport_code"]].append(
                (planned_landing + 30 * MINUTE, "lands", link, landing)
            )
            events[fleet, flight["departure_airport_code"]].append(
                (planned_takeoff, "leaves", link, takeoff)
            )
    for timetable in events.values():
        inbound_stack = []
        for _, event_type, link, actual_time in sorted(timetable):
            if event_type == "lands":
                inbound_stack.append((link, actual_time))
            elif inbound_stack:
                inbound_link, landed_at = inbound_stack.pop()
                predecessors[link] = (
                    inbound_link
                    if 30 <= (actual_time - landed_at) / MINUTE <= 1440
                    else None
                )
    return predecessors


def test_each_flight_maps_to_exactly_one_rotation_leg(dataset):
    rows = dataset.answer("aircraft_rotations")
    legs = {leg["link"]: leg for leg in rows}
    assert {
        link: leg["previous_link"] for link, leg in legs.items()
    } == expected_predecessors(dataset)
    assert (
        len({(leg["rotation"], leg["leg"]) for leg in rows}) == len(rows) == len(legs)
    )
    for link, leg in legs.items():
        inbound = legs.get(leg["previous_link"])
        if inbound is None:
            assert (
                leg["rotation"],
                leg["leg"],
                leg["planned_too_short"],
                leg["squeezed"],
            ) == (link, 1, None, None)
        else:
            assert (leg["rotation"], leg["leg"]) == (
                inbound["rotation"],
                inbound["leg"] + 1,
            )
            assert (
                leg["takeoff_utc"] - inbound["landing_utc"]
                == leg["ground_minutes"] * MINUTE
            )
            planned_minutes = leg["planned_ground_minutes"]
            available_minutes = leg["ground_minutes"] - leg["takeoff_delay"]
            assert (leg["planned_too_short"], leg["squeezed"]) == (
                planned_minutes < 60,
                planned_minutes >= 60 > available_minutes,
            )


def test_distinguishes_short_planned_turnaround_from_late_inbound(spark):
    timetable = [
        make_flight_record(
            1, "A", "B", takeoff=("06:00", "06:00"), landing=("07:00", "07:00")
        ),
        make_flight_record(
            2, "B", "C", takeoff=("07:35", "07:35"), landing=("09:00", "13:50")
        ),
        make_flight_record(
            3, "C", "D", takeoff=("14:00", "14:40"), landing=("16:00", "16:30")
        ),
        make_flight_record(
            4, "D", "E", takeoff=("18:00", "18:20"), landing=("19:00", "19:20")
        ),
    ]
    rotations_df = build_rotations(
        make_df(spark, "flight_info", timetable), make_utc_zones(spark, "ABCDE")
    )
    assert sorted(
        compute_tight_turnaround_stats(rotations_df).drop("corp").collect()
    ) == [
        ("B", 1, 1, 1.0, 0, 0, 0.0, 0),
        ("C", 1, 0, 0.0, 0, 1, 1.0, 40),
        ("D", 1, 0, 0.0, 0, 0, 0.0, 0),
    ]
