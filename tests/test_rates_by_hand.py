"""Test the main delay reports against hand-calculated results for a few dozen flights."""

from itertools import count

import pytest

from tests.support.datasets import Dataset, assert_same_rows, write_tables
from tests.support.timetables import make_flight_record

# (carrier, flight number, route, actual landing times). All flights are scheduled to land at 23:50.
LANDINGS = [
    ("AAA", "A1", "XY", ["23:50"] * 8 + ["00:05", "00:06"]),
    ("AAA", "A2", "XY", ["23:40"] * 9),
    ("AAA", None, ["X", None], ["11:50"]),
    ("BBB", "B1", "XY", ["23:50"] * 18 + ["00:50"] * 2),
    ("BBB", "B1", "YX", ["23:20", "24:00", None]),
]
EXPECTED = {
    "delay_rate_by_carrier": [
        ("AAA", 20, 2, 0.1, 661 / 20, 368.0),
        ("BBB", 21, 2, 2 / 21, 90 / 21, 60.0),
    ],
    "delay_rate_by_flight": [
        ("AAA", "A2", 9, 0, 0.0, -10.0, 1),
        ("AAA", "A1", 10, 1, 0.1, 3.1, 2),
        ("AAA", None, 1, 1, 1.0, 720.0, 3),
        ("BBB", "B1", 21, 2, 2 / 21, 90 / 21, 1),
    ],
    "delay_rate_by_route": [
        ("X", "Y", "AAA", 19, 1, 1 / 19, 2, 0.1),
        ("X", "Y", "BBB", 20, 2, 0.1, 2, 1 / 19),
        ("Y", "X", "BBB", 1, 0, 0.0, 1, None),
    ],
    "delay_rate_levels": [
        ("all", None, None, None, None, 41, 4, 4 / 41),
        ("carrier", "AAA", None, None, None, 20, 2, 0.1),
        ("carrier", "BBB", None, None, None, 21, 2, 2 / 21),
        ("flight", "AAA", "A1", None, None, 10, 1, 0.1),
        ("flight", "AAA", "A2", None, None, 9, 0, 0.0),
        ("flight", "AAA", None, None, None, 1, 1, 1.0),
        ("flight", "BBB", "B1", None, None, 21, 2, 2 / 21),
        ("route", "AAA", None, "X", "Y", 19, 1, 1 / 19),
        ("route", "AAA", None, "X", None, 1, 1, 1.0),
        ("route", "BBB", None, "X", "Y", 20, 2, 0.1),
        ("route", "BBB", None, "Y", "X", 1, 0, 0.0),
    ],
    "lowest_risk_flights": [
        ("X", "Y", 1, "BBB", "B1", 20, 2, 0.1),
        ("X", "Y", 2, "AAA", "A1", 10, 1, 0.1),
    ],
    "delay_distribution": [
        ("AAA", 20, -10, 0.0, 15.1, 586.24, 720),
        ("BBB", 21, -30, 0.0, 0.0, 60.0, 60),
    ],
}


@pytest.fixture(scope="module")
def by_hand(spark, pool, tmp_path_factory):
    record_ids = count()
    records = [
        make_flight_record(
            next(record_ids),
            *route,
            landing=("23:50", actual_time),
            corp=corp,
            flight_no=flight_no
        )
        for corp, flight_no, route, landings in LANDINGS
        for actual_time in landings
    ]
    ignored = [
        make_flight_record(
            next(record_ids), *"XY", landing=("23:50", "03:00"), link=link
        )
        for link in ["/0", None]
    ]
    tables = {"flight_info": [*records, records[9], *ignored]}
    return Dataset(
        spark, write_tables(tmp_path_factory.mktemp("by_hand"), tables), pool
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(by_hand, name):
    rows = by_hand.answer(name)
    assert_same_rows(
        rows, [dict(zip(rows[0], values, strict=True)) for values in EXPECTED[name]]
    )


def test_landed_records_include_null_links(by_hand):
    links = [record["link"] for record in by_hand.answer("landed_records")]
    assert (len(links), links.count(None)) == (45, 1)
