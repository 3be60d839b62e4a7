"""Test list page queries against a brute-force reference parser."""

from collections import defaultdict
from functools import cache
from operator import itemgetter

from ontime.plans.loads.day_lists import DAY_LIST
from ontime.plans.pages.lists import OBSERVATION_COLUMNS
from ontime.schemas import LIST_FIELDS, ROUTE_COLUMNS
from tests.support.datasets import assert_same_rows, first_row_per_key, select_columns
from tests.support.page_trees import parse_list_page, parse_list_row, parse_html


@cache
def pages_of(dataset):
    return [parse_list_page(page) for page in dataset.rows("list_pages")]


def expected_list_rows(dataset):
    return [
        {**row, "dt": row["query_date"].date()}
        for page in pages_of(dataset)
        for row in page["rows"]
    ]


def expected_sightings(dataset):
    return [row for row in expected_list_rows(dataset) if row["reject_reason"] is None]


def test_list_page_rows(dataset):
    expected = select_columns(
        expected_list_rows(dataset), *OBSERVATION_COLUMNS, "reject_reason"
    )
    assert {row["reject_reason"] for row in expected} == {None, "no_link", "bad_code"}
    assert_same_rows(dataset.answer("list_page_rows"), expected)


def test_list_page_status(dataset):
    expected = select_columns(
        pages_of(dataset),
        "page_id",
        "corp",
        "query_date",
        "page_offset",
        "status",
        "flight_rows",
    )
    assert {page["status"] for page in expected} == {"ok", "end", "failed", "no_table"}
    assert_same_rows(dataset.answer("list_page_status"), expected)


def test_poll_completeness(dataset):
    pages_by_poll, expected = defaultdict(list), []
    for page in pages_of(dataset):
        pages_by_poll[page["corp"], page["query_date"]].append(page)
    for (corp, query_date), pages in pages_by_poll.items():
        end_offset = min(
            (page["page_offset"] for page in pages if page["status"] == "end"),
            default=None,
        )
        expected_offsets = range(
            0,
            (
                max(page["page_offset"] for page in pages) + 1
                if end_offset is None
                else end_offset
            ),
            20,
        )
        ok_offsets = {
            page["page_offset"]
            for page in pages
            if page["status"] == "ok" and page["page_offset"] in expected_offsets
        }
        expected.append(
            {
                "corp": corp,
                "query_date": query_date,
                "pages": len(pages),
                "end_offset": end_offset,
                "missing_pages": len(expected_offsets) - len(ok_offsets),
                "first_missing": next(
                    (offset for offset in expected_offsets if offset not in ok_offsets),
                    None,
                ),
                "complete": end_offset is not None
                and len(expected_offsets) == len(ok_offsets),
            }
        )
    assert_same_rows(dataset.answer("poll_completeness"), expected)


def test_hourly_load(dataset):
    carrier_order = {
        carrier["corp"]: carrier["corp_order"] for carrier in dataset.rows("carriers")
    }
    expected = first_row_per_key(
        (row for row in expected_sightings(dataset) if row["corp"] in carrier_order),
        itemgetter("dt", "link"),
        lambda row: (
            row["query_date"].hour,
            carrier_order[row["corp"]],
            row["page_id"],
            row["position"],
        ),
    )
    assert_same_rows(
        dataset.answer("hourly_list_load"), select_columns(expected, *DAY_LIST.names)
    )


def test_merge_into_day_lists(dataset):
    existing_rows = [
        {
            **row,
            "dt": row["query_date"].date(),
            "is_new": False,
            "place": (0, row["row_id"]),
        }
        for row in dataset.rows("flight_list")
    ]
    new_rows = [
        {**row, "is_new": True, "place": (1, row["page_id"], row["position"])}
        for row in expected_sightings(dataset)
    ]
    expected = first_row_per_key(
        existing_rows + new_rows, itemgetter("dt", "corp", "link"), itemgetter("place")
    )
    assert_same_rows(
        dataset.answer("incremental_list_merge"),
        select_columns(expected, *DAY_LIST.names, "is_new"),
    )


def test_stream_keeps_latest_observation(dataset):
    flights = {}
    for row in sorted(
        expected_sightings(dataset), key=itemgetter("query_date", "page_id", "position")
    ):
        first_seen = flights.get(row["link"], {}).get("first_seen", row["query_date"])
        flights[row["link"]] = {
            **row,
            "first_seen": first_seen,
            "last_seen": row["query_date"],
        }
    columns = [
        "link",
        "corp",
        "flight_no",
        "flight_type",
        *ROUTE_COLUMNS,
        "first_seen",
        "last_seen",
    ]
    assert_same_rows(
        dataset.answer("stream_page_ingest"), select_columns(flights.values(), *columns)
    )


def test_rejects_include_all_invalid_pages_and_rows(awkward):
    invalid_pages = [
        {**page, "reason": page["status"]}
        for page in pages_of(awkward)
        if page["status"] not in ("ok", "end")
    ]
    invalid_rows = [
        {**row, "reason": row["reject_reason"]}
        for row in expected_list_rows(awkward)
        if row["reject_reason"]
    ]
    rejects = awkward.answer("list_rejects")
    columns = ["page_id", "position", "corp", "query_date", "reason"]
    assert_same_rows(
        select_columns(rejects, *columns),
        select_columns(invalid_pages + invalid_rows, *columns),
    )
    assert all(
        (reject["html"] is None) == (reject["reason"] == "failed") for reject in rejects
    )


def test_intermediate_parsing_steps(awkward):
    rows = expected_list_rows(awkward)
    key = ["page_id", "position"]
    pages_before_end = [
        page for page in pages_of(awkward) if page["status"] in ("ok", "no_table")
    ]
    airport_rows = [
        {**row, "side": side, "codes": row[f"{side}_codes"]}
        | {name: row[f"{side}_airport_{name}"] for name in ["code_1", "code_2"]}
        for row in rows
        for side in ["departure", "arrival"]
    ]
    cell_columns = [*key, "href", "departure_codes", "arrival_codes"]
    assert_same_rows(
        select_columns(awkward.answer("list_pages_before_end"), "page_id"),
        select_columns(pages_before_end, "page_id"),
    )
    parsed_rows = [
        {**row, **parse_list_row(parse_html(row["row"]))}
        for row in awkward.answer("list_row_markup")
    ]
    assert_same_rows(
        select_columns(parsed_rows, *key, *LIST_FIELDS),
        select_columns(rows, *key, *LIST_FIELDS),
    )
    assert_same_rows(
        select_columns(awkward.answer("list_cell_texts"), *cell_columns),
        select_columns(rows, *cell_columns),
    )
    assert_same_rows(
        awkward.answer("list_row_links"), select_columns(rows, *key, "href", "link")
    )
    assert_same_rows(
        awkward.answer("list_airport_codes"),
        select_columns(airport_rows, *key, "side", "codes", "code_1", "code_2"),
    )
