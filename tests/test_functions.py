"""Test column expressions on hand-picked edge cases."""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, struct

from ontime.functions import airports, clocks, markup
from ontime.functions.ids import IdFormat, extract_id_number


def assert_function_outputs(spark, function, cases):
    """Assert that a function of one or more string columns maps each key of ``cases`` to its value."""
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    columns = {
        f"c{index}": pa.array(values, pa.string())
        for index, values in enumerate(zip(*inputs))
    }
    result = function(*map(col, columns))
    result_df = spark.createDataFrame(pa.table(columns)).select(
        struct(*result) if isinstance(result, tuple) else result
    )
    assert dict(zip(cases, (row[0] for row in result_df.collect()))) == cases


def test_minutes_between_returns_shortest_signed_difference(spark):
    cases = {
        ("23:50", "00:20"): 30,
        ("00:20", "23:50"): -30,
        ("00:00", "12:00"): 720,
        ("12:00", "00:00"): 720,
        ("00:00", "12:01"): -719,
        ("10:00", "10:00"): 0,
        ("10:00", "24:00"): None,
        ("10:00", "10:05\n"): None,
        ("9:00", "10:00"): None,
        (None, "10:00"): None,
    }
    assert_function_outputs(spark, clocks.minutes_between, cases)


def test_parses_page_dates(spark):
    valid = {
        "2025年 11月 02日(星期日)": date(2025, 11, 2),
        "\u3000 2024年 2月 9日\u00a0(a)(b)": date(2024, 2, 9),
    }
    invalid = [
        "2025年 02月 29日",
        "2025年11月02日",
        "0000年 1月 1日",
        "２０２５年 11月 02日",
        "2025-11-02",
        "",
        None,
    ]
    assert_function_outputs(spark, clocks.page_date, valid | dict.fromkeys(invalid))


def test_splits_time_and_timezone(spark):
    cases = {
        "\n\t23:50\u00a0CST (+1)": ("23:50", "CST"),
        "--:-- +07": ("--:--", "+07"),
        "23:50": (None, None),
        "23:50  CST": (None, None),
    }
    assert_function_outputs(
        spark,
        lambda text: clocks.split_clock_and_zone(clocks.bare_time_text(text)),
        cases,
    )


@pytest.mark.parametrize(
    "zone",
    ["America/Los_Angeles", "Europe/London", "Australia/Lord_Howe", "Asia/Kathmandu"],
)
def test_utc_conversion_uses_standard_time_for_dst_gaps_and_overlaps(spark, zone):
    start_minute = (datetime(2025, 1, 1) - datetime(1970, 1, 1)) // timedelta(minutes=1)
    year_df = spark.range(start_minute, start_minute + 365 * 1440, 15)
    minute_columns = ["id", clocks.to_utc_minutes("id", lit(zone))]
    for local, utc in year_df.select(
        *map(clocks.time_of_minute, minute_columns)
    ).collect():
        standard = min(
            (local.replace(tzinfo=ZoneInfo(zone), fold=fold) for fold in (0, 1)),
            key=datetime.utcoffset,
        )
        assert utc == standard.astimezone(UTC).replace(tzinfo=None)


def test_splits_airport_codes(spark):
    cases = {
        "(TPE / RCTP)": ("TPE", "RCTP"),
        "( KIX )": ("KIX", "KIX"),
        "(TPE / )": ("TPE", None),
        "(A / B / C)": (None, None),
        None: (None, None),
    }
    assert_function_outputs(spark, airports.split_airport_codes, cases)


def test_cleans_airport_names(spark):
    cases = {
        "Taoyuan Int'l": "Taoyuan",
        "\tA Intl North\u3000": "A  North",
        "B INT'L": "B INT'L",
        "InInt'ltl": "",
    }
    assert_function_outputs(spark, airports.clean_airport_name, cases)


def test_converts_distances_to_km(spark):
    cases = {
        " 1,000 mi\n": 1000 * 1.609344,
        "612 公里": 612.0,
        "7 KM": None,
        "1.5 km": None,
        "km": None,
        "": None,
    }
    assert_function_outputs(spark, airports.distance_km, cases)


def test_ids_are_zero_padded_without_truncation(spark):
    cases = {
        "A7": "X%007",
        "A12b34": "X%012",
        "A1000": "X%1000",
        f"A{2**63 - 1}": f"X%{2**63 - 1}",
        "A": None,
    }
    assert_function_outputs(
        spark, lambda text: IdFormat("id", "X%").spell(extract_id_number(text)), cases
    )
    with pytest.raises(ValueError, match="digit"):
        IdFormat("id", "A3_")


def test_html_entities_are_decoded_once(spark):
    cases = {
        "&amp;lt; &#39;&#X27;&#0039 &NewLine;&nvlt;": "&lt; ''' \n<\u20d2",
        "&#60;b&#62; &&#97;mp; &AMP;lt;": "<b> &amp; &lt;",
        "&#146;&#x1F600;&#27231;": "’😀機",
        "?a=1&copy=2 &copy x": "?a=1&copy=2 © x",
        "&#xD800; &#1114112; &#; & &nothing;": "&#xD800; &#1114112; &#; & &nothing;",
        None: None,
    }
    assert_function_outputs(
        spark, lambda html: markup.extract_text(markup.normalize_html(html)), cases
    )


def test_fully_parses_large_deeply_nested_and_malformed_pages(spark):
    target_html = "<div class=x>found</div>"
    depth = 50_000
    cases = {
        "<b>filler</b>" * 200_000 + target_html: "found",
        "<script>" + "if (a<b) {}" * 200_000 + "</script>" + target_html: "found",
        "<div class=x>" + "<div></div>" * 200_000 + "end</div>after": "end",
        "<div class=x>" + "<div>" * depth + "</div>" * depth + "end</div>after": "end",
        "<div class=x>" + "<div>" * 100_000 + "never closed": "never closed",
        "<a <a " * 100_000 + ">" + target_html: "found",
        "<!-- never closed " + target_html: None,
    }
    selector = markup.Selector("div").of_class("x")
    assert_function_outputs(
        spark,
        lambda html: markup.extract_text(selector.first(markup.normalize_html(html))),
        cases,
    )
