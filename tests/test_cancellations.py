"""Test cancellations and rebookings on hand-written timetables and against a brute-force search."""

from datetime import datetime, timedelta
from itertools import count

from ontime.plans.delays.flights import DESTINATION, ORIGIN, ROUTE
from ontime.plans.operations.cancellations import (
    find_best_rebookings,
    compute_cancellation_rates,
)
from tests.support.datasets import assert_same_rows, make_df, select_columns
from tests.support.timetables import make_flight_record, make_utc_zones

MINUTE = timedelta(minutes=1)


def flown(number, route, takeoff, landing, **overrides):
    return make_flight_record(
        number, *route, (takeoff, takeoff), (landing, landing), **overrides
    )


def cancelled(number, route, takeoff, landing, **overrides):
    return make_flight_record(
        number, *route, (takeoff, None), (landing, None), **overrides
    )


def test_identifies_cancelled_flights(spark):
    records = [
        cancelled(1, "AB", "10:00", "11:00"),
        cancelled(1, "AB", "10:00", "11:00"),
        cancelled(2, "AB", "10:00", "11:00", fetched_at=datetime(2025, 10, 5, 23, 59)),
        cancelled(3, "AB", "10:00", "11:00", departure_time_actual=""),
        cancelled(4, "AC", "10:00", "11:00"),
        flown(5, "AB", "10:00", "11:00", link="/4"),
        flown(6, "AD", "10:00", "11:00", link="/4"),
        cancelled(7, "AB", "10:00", "11:00"),
        cancelled(
            8,
            ["A", None],
            "10:00",
            "11:00",
            link="/7",
            fetched_at=datetime(2025, 10, 4),
        ),
    ]
    rates_df = compute_cancellation_rates(make_df(spark, "flight_info", records)).drop(
        "corp"
    )
    assert set(rates_df.collect()) == {("A", "B", 1, 1, 0.5), ("A", None, 0, 1, 1.0)}


def test_finds_earliest_arriving_rebookings(spark):
    records = [
        flown(1, "AD", "09:59", "10:30"),
        flown(2, "AB", "10:00", "11:00"),
        flown(3, "BD", "11:44", "12:00"),
        flown(4, "BC", "11:45", "12:00"),
        flown(5, "CD", "12:45", "14:00"),
        flown(6, "AD", "10:30", "14:01"),
        flown(7, "AC", "11:00", "12:00"),
        flown(8, "DA", "08:00", "09:00", day=9),
        cancelled(11, "AD", "10:00", "15:00"),
        cancelled(12, "BA", "10:00", "09:00"),
        cancelled(13, "AA", "10:00", "09:00"),
        cancelled(14, "AB", "10:01", "11:00"),
        cancelled(15, "AD", "10:00", None),
    ]
    rebookings_df = find_best_rebookings(
        make_df(spark, "flight_info", records), make_utc_zones(spark, "ABCD")
    )
    assert sorted(rebookings_df.drop("corp", *ROUTE).collect()) == [
        ("/11", datetime(2025, 10, 4, 14), 2, -60),
        ("/12", datetime(2025, 10, 9, 9), 2, 5 * 1440),
        ("/13", datetime(2025, 10, 9, 9), 2, 5 * 1440),
        ("/14", None, None, None),
        ("/15", None, None, None),
    ]


def test_rebookings_match_brute_force_search(dataset):
    dataset.begin(["rebooking_delays"])
    utc_times_by_id = {
        record["record_id"]: record for record in dataset.by_sql("flight_info_utc")
    }
    flights = [
        utc_times_by_id.get(flight["record_id"], {}) | flight
        for flight in dataset.by_sql("decided_flights")
    ]
    legs_by_origin, expected = {}, []
    for flight in flights:
        takeoff, landing = flight.get("departure_actual_utc"), flight.get(
            "arrival_actual_utc"
        )
        if (
            None not in (takeoff, landing, flight[ORIGIN], flight[DESTINATION])
            and MINUTE <= landing - takeoff <= 1440 * MINUTE
        ):
            legs_by_origin.setdefault(flight[ORIGIN], []).append(
                (takeoff, landing, flight[DESTINATION])
            )

    for trip in (flight for flight in flights if flight["is_cancelled"]):
        scheduled_departure = trip.get("departure_estimate_utc")
        scheduled_arrival = trip.get("arrival_estimate_utc")
        frontier, earliest = (
            {trip[ORIGIN]: scheduled_departure}
            if scheduled_departure and scheduled_arrival
            else {}
        ), {}
        for num_legs in count(1):
            reachable_legs = [
                leg
                for airport, ready_at in frontier.items()
                for leg in legs_by_origin.get(airport, [])
                if leg[0] >= ready_at
            ]
            for _, landing, airport in reachable_legs:
                earliest[airport] = min(
                    earliest.get(airport, (landing, num_legs)), (landing, num_legs)
                )
            if not (
                frontier := {
                    airport: landing + 45 * MINUTE
                    for airport, (landing, legs_taken) in earliest.items()
                    if legs_taken == num_legs
                }
            ):
                break
        arrival, num_legs = earliest.get(trip[DESTINATION], (None, None))
        expected.append(
            trip
            | {
                "arrival_utc": arrival,
                "legs": num_legs,
                "delay": arrival and (arrival - scheduled_arrival) // MINUTE,
            }
        )
    columns = ["link", "corp", *ROUTE, "arrival_utc", "legs", "delay"]
    assert_same_rows(
        dataset.answer("rebooking_delays"), select_columns(expected, *columns)
    )
