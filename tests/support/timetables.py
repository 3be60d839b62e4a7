"""Builders for test flights between airports that all use UTC."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tests.support.datasets import make_df


def make_flight_record(
    number: int,
    origin,
    destination,
    takeoff=("10:00", "10:00"),
    landing=("12:00", "12:00"),
    **overrides,
):
    """Build a detail record with scheduled and actual times, by default dated 4 October and fetched two days later."""
    day = overrides.pop("day", 4)
    return {
        "record_id": number,
        "link": f"/{number}",
        "corp": "AAA",
        "dt": date(2025, 10, day),
        "fetched_at": datetime(2025, 10, day + 2),
        "flight_type": "A321",
        "departure_airport_code": origin,
        "arrival_airport_code": destination,
        **dict.fromkeys(["departure_date", "arrival_date"], f"2025年 10月 {day}日"),
        **dict.fromkeys(["departure_timezone", "arrive_timezone"], "UTC"),
        **dict(zip(["departure_time_estimate", "departure_time_actual"], takeoff)),
        **dict(zip(["landing_time_estimate", "landing_time_actual"], landing)),
        **overrides,
    }


def make_utc_zones(spark: SparkSession, airport_codes) -> DataFrame:
    zones = [
        {"airport_code": code, "abbrev": "UTC", "zone_id": "UTC"}
        for code in airport_codes
    ]
    return make_df(spark, "airport_zones", zones)
