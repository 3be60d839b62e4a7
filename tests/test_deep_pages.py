"""Test parsing of hand-written pages with arbitrarily deep element nesting."""

import pytest

from ontime.functions.markup import Selector
from ontime.plans.pages.details import parse_detail_pages
from ontime.plans.pages.lists import BASE_URL, extract_list_rows
from tests.support.datasets import assert_same_rows, make_df

DEPTHS = [0, 41, 200, 2000]


def nest_in_tags(depth, content, *tags):
    return (
        "".join(f"<{tag}>" for tag in tags) * depth
        + content
        + "".join(f"</{tag}>" for tag in tags[::-1]) * depth
    )


def make_list_page(depth):
    def make_airport_cell(name, codes):
        return f"<td><span dir=ltr>{nest_in_tags(depth, name, 'span')} Field</span><span dir=ltr>{codes}</span></td>"

    def make_row(flight_no):
        ident_cell = f"<td>{nest_in_tags(depth, '', 'table', 'tr', 'td')}<span><a href='/{flight_no}'>{flight_no}</a></span></td>"
        aircraft_cell = (
            f"<td><span>{nest_in_tags(depth, '', 'span')}<a>A321</a></span></td>"
        )
        return f"<tr>{ident_cell}{aircraft_cell}{make_airport_cell('North', '(NOR / XNOR)')}{make_airport_cell('South', '(SOU)')}</tr>"

    return f"<table class='prettyTable fullWidth'><tr></tr><tr></tr>{make_row('AA1')}{make_row('AA2')}</table>"


def make_detail_page(depth):
    def make_time_block(scheduled, actual):
        actual_div = f"<div class=flightPageDataActualTimeText>{nest_in_tags(depth, '', 'div')}<span>{actual} JST</span></div>"
        return f"<div class=flightPageDataTimesChild>{nest_in_tags(depth, '', 'div')}{actual_div}<span>{scheduled} JST</span></div>"

    return (
        f"<div class=flightPageIdent>{nest_in_tags(depth, '', 'div')}<h1>AA1</h1></div>"
        f"<span class=flightPageSummaryDepartureDay>{nest_in_tags(depth, '2025年', 'span')} 10月 4日</span>"
        f"<div>{nest_in_tags(depth, '', 'div')}Gate 5</div>"
        f"{make_time_block('10:00', '10:05')}{make_time_block('10:15', '10:20')}{make_time_block('12:00', '12:50')}{make_time_block('12:10', '13:00')}"
    )


def test_parses_deeply_nested_list_pages(spark):
    pages_df = make_df(
        spark,
        "list_pages",
        [{"page_id": depth, "html": make_list_page(depth)} for depth in DEPTHS],
    )
    common_fields = {
        "flight_type": "A321",
        "departure_airport": "North Field",
        "departure_airport_code_2": "XNOR",
        "arrival_airport": "South Field",
        "arrival_airport_code_1": "SOU",
        "reject_reason": None,
    }
    expected = [
        {
            "page_id": depth,
            "position": position,
            "flight_no": flight_no,
            "link": f"{BASE_URL}/{flight_no}",
            **common_fields,
        }
        for depth in DEPTHS
        for position, flight_no in enumerate(["AA1", "AA2"])
    ]
    assert_same_rows(extract_list_rows(pages_df).select(*expected[0]), expected)


def test_parses_deeply_nested_detail_pages(spark):
    pages_df = make_df(
        spark,
        "detail_pages",
        [{"page_id": depth, "html": make_detail_page(depth)} for depth in DEPTHS],
    )
    expected_record = {
        "status": "ok",
        "flight_no": "AA1",
        "departure_date": "2025年 10月 4日",
        "leave_gate_actual": "10:05",
        "departure_time_estimate": "10:15",
        "departure_time_actual": "10:20",
        "landing_time_estimate": "12:00",
        "landing_time_actual": "12:50",
        "arrive_gate_actual": "13:00",
        "arrive_timezone": "JST",
    }
    assert_same_rows(
        parse_detail_pages(pages_df).select(*expected_record),
        [expected_record] * len(DEPTHS),
    )


def test_selector_rejects_unsupported_tag():
    with pytest.raises(ValueError, match="section"):
        Selector("section")
