"""Test places and opening hours against a pure Python reference implementation."""

import ast
import json
import re
from collections import Counter
from datetime import UTC, datetime
from operator import itemgetter

from ontime.functions.text import WHITE_SPACE
from ontime.plans.places.lookups import PLACE_FILE_SCHEMA, flatten_places
from tests.support.datasets import (
    assert_same_rows,
    first_row_per_key,
    make_df,
    select_columns,
)
from tests.support.page_trees import parse_html


def minutes_open(entry):
    value = entry.split(": ", 1)[1].strip(WHITE_SPACE)
    if value in ("休息", "24 小時營業"):
        return 0 if value == "休息" else 1440
    total = 0
    for period in value.split(","):
        start, end = (
            datetime.strptime(time.strip(WHITE_SPACE), "%H:%M")
            for time in re.split("[-–]", period)
        )
        total += (end - start).seconds // 60
    return total


def week(value):
    """Parse opening hours from a list, string or number and return (weekly hours, malformed flag)."""
    try:
        if isinstance(value, str):
            value = (
                []
                if value.lower() in ("", "0", "nan", "na", "null", "none")
                else ast.literal_eval(value)
            )
            value = [entry + "" for entry in value]
        if isinstance(value, list):
            return (
                sum(map(minutes_open, value)) / 60 if set(value) - {None} else 0.0
            ), False
    except (AttributeError, IndexError, SyntaxError, TypeError, ValueError):
        return 0.0, True
    return value if value and value > 0 else 0.0, False


def flatten(lookup):
    place_id = None if lookup["place_id"] in (None, "", "nan") else lookup["place_id"]
    place = {"lookup_id": lookup["lookup_id"], "place_id": place_id}
    try:
        result = json.loads(lookup["response"] if place_id else "").get("result") or {}
    except (AttributeError, TypeError, ValueError):
        return {**place, "name": lookup["ori_name"]}
    location = result.get("geometry", {}).get("location", {})
    phone = result.get("formatted_phone_number")
    review_times = [
        review["time"] for review in result.get("reviews", []) if "time" in review
    ]
    parsed_address = (
        parse_html(result["adr_address"]).text if result.get("adr_address") else None
    )
    return {
        **result,
        **place,
        "address": result.get("formatted_address") or parsed_address,
        "phone": phone and phone.replace(" ", ""),
        "opening_hours": result.get("opening_hours", {}).get("weekday_text"),
        "rating_total": result.get("user_ratings_total"),
        "map_url": result.get("url"),
        "newest_review": (
            datetime.fromtimestamp(max(review_times), UTC).date()
            if review_times
            else None
        ),
        "rating": float(result["rating"]) if "rating" in result else None,
        "longitude": float(location["lng"]) if "lng" in location else None,
        "latitude": float(location["lat"]) if "lat" in location else None,
    }


def expected_weekly_hours(dataset):
    form_columns = {
        "list": "weekday_text",
        "text": "hours_text",
        "number": "hours_number",
    }
    for place in dataset.rows("place_hours"):
        form = next(
            (
                form
                for form, column in form_columns.items()
                if place[column] is not None
            ),
            "none",
        )
        hours, malformed = week(place.get(form_columns.get(form)))
        yield {
            "entry_id": place["entry_id"],
            "form": form,
            "hours": hours,
            "malformed": malformed,
        }


def test_flatten(dataset):
    expected = select_columns(
        map(flatten, dataset.rows("place_lookups")), *PLACE_FILE_SCHEMA.names
    )
    assert_same_rows(dataset.answer("place_flatten"), expected)


def test_type_mismatch_nulls_only_affected_field(spark):
    response = json.dumps(
        {"result": {"rating": "high", "name": "Kept", "reviews": 3, "url": "u"}}
    )
    lookups_df = make_df(
        spark,
        "place_lookups",
        [{"lookup_id": 1, "ori_name": "x", "place_id": "p", "response": response}],
    )
    place = flatten_places(lookups_df).first()
    assert (place.name, place.map_url, place.rating, place.newest_review) == (
        "Kept",
        "u",
        None,
        None,
    )


def test_csv_round_trip(dataset):
    matched_places = (
        place
        for place in map(flatten, dataset.rows("place_lookups"))
        if place["place_id"]
    )
    expected = []
    for place in first_row_per_key(
        matched_places, itemgetter("place_id"), itemgetter("lookup_id")
    ):
        string_fields = {
            name: place.get(name) or None
            for name in ["place_id", "name", "address", "phone"]
        }
        hours = dict(
            zip(["weekly_hours", "malformed"], week(place.get("opening_hours")))
        )
        expected.append(
            {
                "lookup_id": place["lookup_id"],
                "rating": place.get("rating"),
                **string_fields,
                **hours,
            }
        )
    assert any(place["phone"] and place["phone"].startswith("00") for place in expected)
    assert_same_rows(dataset.answer("place_csv_reload"), expected)


def test_weekly_hours(dataset):
    assert_same_rows(
        dataset.answer("open_hours_week"),
        select_columns(
            expected_weekly_hours(dataset), "entry_id", "hours", "malformed"
        ),
    )


def test_intermediate_queries(awkward):
    places = [flatten(lookup) for lookup in awkward.rows("place_lookups")]
    reviews = [
        {**place, **review} for place in places for review in place.get("reviews", [])
    ]
    review_counts = [
        {**place, "reviews": len(place["reviews"]) if "reviews" in place else None}
        for place in places
    ]
    period_cols = ["start_minute", "end_minute", "hours"]
    period_counts = Counter(
        map(itemgetter(*period_cols), awkward.by_sql("open_hours_periods"))
    )
    expected = {
        "place_addresses": select_columns(
            places, "lookup_id", "formatted_address", "adr_address", "address"
        ),
        "place_phones": select_columns(
            places, "lookup_id", "formatted_phone_number", "phone"
        ),
        "place_reviews": select_columns(reviews, "lookup_id", "time"),
        "place_newest_reviews": select_columns(
            review_counts, "lookup_id", "reviews", "newest_review"
        ),
        "hours_by_input_form": expected_weekly_hours(awkward),
        "common_opening_periods": [
            {**dict(zip(period_cols, values)), "uses": uses}
            for values, uses in period_counts.items()
        ],
    }
    for name, rows in expected.items():
        assert_same_rows(awkward.answer(name), rows)
