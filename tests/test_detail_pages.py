"""Test detail page queries against the reference page parser."""

import re
from collections import Counter, defaultdict
from functools import cache
from operator import itemgetter

from ontime.plans.pages.details import SUMMARY_FIELDS, TIME_FIELDS, MONITORED_CLASSES
from ontime.schemas import DETAIL_FIELDS
from tests.support.datasets import assert_same_rows, first_row_per_key, select_columns
from tests.support.page_trees import (
    MISSING_NODE,
    clean_time_text,
    parse_detail_page,
    squeezed,
)


@cache
def pages_of(dataset):
    return [parse_detail_page(page) for page in dataset.rows("detail_pages")]


def fetched_pages(dataset):
    return [page for page in pages_of(dataset) if page["html"] is not None]


def first_valid_pages(dataset):
    valid_pages = (page for page in pages_of(dataset) if page["status"] == "ok")
    return first_row_per_key(valid_pages, itemgetter("link"), itemgetter("page_id"))


def test_extracts_summary_fields(dataset):
    assert_same_rows(
        dataset.answer("detail_page_fields"),
        select_columns(fetched_pages(dataset), "page_id", "link", *SUMMARY_FIELDS),
    )


def test_extracts_time_fields(dataset):
    expected = select_columns(
        fetched_pages(dataset), "page_id", "has_gate", *TIME_FIELDS, "bad_time"
    )
    assert_same_rows(dataset.answer("detail_page_times"), expected)


def test_assigns_status_and_refetch_flag(dataset):
    collected_links = {page["link"] for page in first_valid_pages(dataset)}
    pages = [
        {**page, "refetch": page["link"] not in collected_links}
        for page in pages_of(dataset)
    ]
    assert len({page["status"] for page in pages}) == 6
    assert_same_rows(
        dataset.answer("detail_page_status"),
        select_columns(pages, "page_id", "corp", "link", "status", "refetch"),
    )


def test_extracts_last_value_per_label(dataset):
    expected, occurrences = {}, Counter()
    for page in pages_of(dataset):
        for position, row in enumerate(page["root"].all("div", "flightPageDataRow")):
            label, value = (
                squeezed(row.first("div", name))
                for name in ["flightPageDataLabel", "flightPageData"]
            )
            if label:
                key = page["page_id"], label
                occurrences[key] += 1
                columns = ["page_id", "label", "value", "position", "occurrences"]
                expected[key] = dict(
                    zip(columns, [*key, value or None, position, occurrences[key]])
                )
    assert_same_rows(dataset.answer("detail_page_labels"), expected.values())


def test_reports_layout_drift(dataset):
    element_counts = defaultdict(list)
    for page in fetched_pages(dataset):
        for name in MONITORED_CLASSES:
            element_counts[page["fetched_at"].date(), name].append(
                len(page["root"].all(class_name=name))
            )
    expected = [
        {"dt": day, "class_name": name, "pages": len(counts), "elements": sum(counts)}
        | {
            "pages_without": counts.count(0),
            "missing_share": counts.count(0) / len(counts),
        }
        for (day, name), counts in element_counts.items()
    ]
    assert_same_rows(dataset.answer("page_layout_drift"), expected)


def test_ingest_adds_only_new_listed_flights(dataset):
    listed_links = {row["link"] for row in dataset.rows("flight_list")}
    details = {
        page["link"]: {**page, "is_new": True}
        for page in first_valid_pages(dataset)
        if page["link"] in listed_links
    }
    details |= {
        flight["link"]: {**flight, "is_new": False}
        for flight in dataset.by_sql("finished_flights")
    }
    assert any(row["is_new"] for row in details.values())
    assert_same_rows(
        dataset.answer("detail_ingest"),
        select_columns(details.values(), "corp", *DETAIL_FIELDS, "is_new"),
    )


def test_computes_delay_rates_from_pages(dataset):
    counts_by_carrier = defaultdict(
        lambda: Counter(pages=0, ok_pages=0, flights=0, late_flights=0)
    )
    for page in pages_of(dataset):
        counts_by_carrier[page["corp"]].update(pages=1, ok_pages=page["status"] == "ok")
    for page in first_valid_pages(dataset):
        landing_times = page["landing_time_estimate"] or "", page["landing_time_actual"]
        if all(
            re.fullmatch("([01][0-9]|2[0-3]):[0-5][0-9]", time)
            for time in landing_times
        ):
            scheduled, actual = (
                int(time[:2]) * 60 + int(time[3:]) for time in landing_times
            )
            counts_by_carrier[page["corp"]].update(
                flights=1, late_flights=15 < (actual - scheduled) % 1440 <= 720
            )
    expected = [
        {
            "corp": corp,
            **counts,
            "late_rate": (
                counts["late_flights"] / counts["flights"]
                if counts["flights"]
                else None
            ),
        }
        for corp, counts in counts_by_carrier.items()
    ]
    assert_same_rows(dataset.answer("pages_to_delay_rates"), expected)


def test_parses_full_records_and_reports_missing_fields(awkward):
    columns = ["page_id", "corp", "fetched_at", "status", *DETAIL_FIELDS]
    missing_fields = [
        {**page, "field": name}
        for page in fetched_pages(awkward)
        for name in SUMMARY_FIELDS
        if page[name] is None
    ]
    assert_same_rows(
        awkward.answer("detail_records"), select_columns(pages_of(awkward), *columns)
    )
    assert_same_rows(
        awkward.answer("detail_missing_fields"),
        select_columns(missing_fields, "page_id", "field"),
    )


def test_intermediate_parsing_steps(awkward):
    page_rows, time_rows = [], []
    for page in fetched_pages(awkward):
        distance = (
            None
            if page["distance_value"] is MISSING_NODE
            else squeezed(page["distance_value"])
        )
        blocks = page["root"].all("div", "flightPageDataTimesChild")
        page_rows.append({**page, "time_blocks": len(blocks), "distance": distance})
        for position, node in enumerate(
            page["root"].all("div", "flightPageDataActualTimeText")
        ):
            tokens = clean_time_text(node.text).split(" ")
            time_row = {
                **page,
                "position": position,
                "shown": node.text,
                "cleaned": clean_time_text(node.text),
            }
            time_rows.append(
                time_row
                | (dict(zip(["clock", "abbrev"], tokens)) if len(tokens) == 2 else {})
            )
    common_columns = ["page_id", "position", "cleaned"]
    assert_same_rows(
        awkward.answer("detail_layouts"),
        select_columns(page_rows, "page_id", "has_gate", "time_blocks"),
    )
    assert_same_rows(
        awkward.answer("detail_distances"),
        select_columns(page_rows, "page_id", "distance"),
    )
    assert_same_rows(
        awkward.answer("detail_time_texts"),
        select_columns(time_rows, *common_columns, "shown"),
    )
    assert_same_rows(
        awkward.answer("detail_clocks_and_zones"),
        select_columns(time_rows, *common_columns, "clock", "abbrev"),
    )
