"""Convert the local dates, times and time zone abbreviations of detail records to UTC timestamps.

Time zones are never resolved from the abbreviation alone: CST means Taipei at one airport and Chicago at another.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    count_distinct,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from ontime.functions.clocks import (
    parse_clock_hour,
    is_valid_timezone,
    to_epoch_minutes,
    page_date,
    time_of_minute,
    to_utc_minutes,
)
from ontime.operators.columns import drop_columns, unpivot
from ontime.operators.dedup import deduplicate_by_id
from ontime.session import run_concurrently
from ontime.sources.tables import read_tables
from ontime.sources.warehouse import Warehouse


class FlightEndpoint(NamedTuple):
    """Column names for a flight's departure or arrival. ``clocks`` maps each UTC column to its local time column."""

    airport: str
    abbrev: str
    date: str
    zone: str
    clocks: dict[str, str]


FLIGHT_ENDPOINTS = [
    FlightEndpoint(
        "departure_airport_code",
        "departure_timezone",
        "departure_date",
        "departure_zone",
        {
            "departure_estimate_utc": "departure_time_estimate",
            "departure_actual_utc": "departure_time_actual",
        },
    ),
    FlightEndpoint(
        "arrival_airport_code",
        "arrive_timezone",
        "arrival_date",
        "arrival_zone",
        {
            "arrival_estimate_utc": "landing_time_estimate",
            "arrival_actual_utc": "landing_time_actual",
        },
    ),
]

UTC_COLUMNS = [name for endpoint in FLIGHT_ENDPOINTS for name in endpoint.clocks]
LOCAL_COLUMNS = [
    name
    for endpoint in FLIGHT_ENDPOINTS
    for name in [endpoint.date, endpoint.abbrev, *endpoint.clocks.values()]
]


def with_zones(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``departure_zone`` and ``arrival_zone``, looked up by airport and abbreviation (null if unmatched).

    Zone ids that the JVM does not recognize are treated as unknown instead of failing the conversion.
    """
    zones = zones.filter(is_valid_timezone("zone_id"))
    for endpoint in FLIGHT_ENDPOINTS:
        lookup = zones.select("airport_code", "abbrev", "zone_id").toDF(
            endpoint.airport, endpoint.abbrev, endpoint.zone
        )
        records = records.join(
            lookup, [endpoint.airport, endpoint.abbrev], "left"
        ).select(*records.columns, endpoint.zone)
    return records


def with_utc_minutes(
    records_with_zones: DataFrame, columns: Sequence[str] = UTC_COLUMNS
) -> DataFrame:
    """Add the given UTC ``columns`` as epoch minutes. Estimated and actual times both use their endpoint's date."""
    endpoints = {
        name: endpoint
        for endpoint in FLIGHT_ENDPOINTS
        for name in endpoint.clocks
        if name in columns
    }
    local = records_with_zones.withColumns(
        {
            name: to_epoch_minutes(endpoint.date, endpoint.clocks[name])
            for name, endpoint in endpoints.items()
        }
    )
    return local.withColumns(
        {
            name: to_utc_minutes(name, endpoint.zone)
            for name, endpoint in endpoints.items()
        }
    )


def with_airborne_span(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the actual ``takeoff`` and ``landing`` times as UTC epoch minutes."""
    renames = {"departure_actual_utc": "takeoff", "arrival_actual_utc": "landing"}
    return with_utc_minutes(
        with_zones(records, zones), list(renames)
    ).withColumnsRenamed(renames)


def filter_arrived(records: DataFrame) -> DataFrame:
    """Return the records that have an arrival date. Only these are converted to UTC."""
    return records.filter("arrival_date IS NOT NULL")


def convert_to_utc(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Deduplicate arrived records and replace their local dates, times and zones with four UTC timestamps."""
    utc_minutes = with_utc_minutes(
        with_zones(deduplicate_by_id(filter_arrived(records), "record_id"), zones)
    )
    converted = utc_minutes.withColumns(
        {name: time_of_minute(name) for name in UTC_COLUMNS}
    )
    return drop_columns(
        converted,
        [
            *LOCAL_COLUMNS,
            *(endpoint.zone for endpoint in FLIGHT_ENDPOINTS),
            "fetched_at",
        ],
    )


def find_conversion_errors(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row for each arrived record and column whose value prevents a UTC conversion."""
    checks = {}
    for endpoint in FLIGHT_ENDPOINTS:
        checks[endpoint.date] = [
            when(isnull(page_date(endpoint.date)), "bad_date"),
            endpoint.date,
        ]
        checks[endpoint.abbrev] = [
            when(isnull(endpoint.zone), "unknown_zone"),
            endpoint.abbrev,
        ]
        for time_column in endpoint.clocks.values():
            checks[time_column] = [
                when(isnull(parse_clock_hour(time_column)), "bad_clock"),
                time_column,
            ]
    records_with_zones = with_zones(filter_arrived(records), zones)
    results = unpivot(
        records_with_zones,
        ["record_id", "corp", "dt"],
        "column_name",
        ["problem", "value"],
        checks,
    )
    return results.filter("problem IS NOT NULL").distinct()


def publish_utc(
    records: DataFrame, zones: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the UTC table and the conversion error report, and return the table."""
    table, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.save(
            "flight_info_utc", convert_to_utc(records, zones).drop("dt")
        ),
        lambda: warehouse.save(
            "reports/utc_errors", find_conversion_errors(records, zones)
        ),
    )
    return table


def resolve_zones(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each airport and abbreviation pair in use, with its time zone or the reason it is unresolved."""
    join_keys = ["airport_code", "abbrev"]
    sides = {
        endpoint.zone: [endpoint.airport, endpoint.abbrev]
        for endpoint in FLIGHT_ENDPOINTS
    }
    endpoints = unpivot(
        deduplicate_by_id(records, "record_id"), [], "side", join_keys, sides
    )
    usage_counts = endpoints.dropna().groupBy(*join_keys).agg(count("*").alias("uses"))
    zone_counts = zones.groupBy("abbrev").agg(
        count_distinct("zone_id").alias("candidates")
    )
    candidate_count = zeroifnull("candidates")
    status = (
        when(isnotnull("zone_id"), "resolved")
        .when(candidate_count == 0, "unknown_abbrev")
        .when(candidate_count == 1, "unknown_airport")
        .otherwise("ambiguous")
    )
    resolved = usage_counts.join(zones, join_keys, "left").join(
        zone_counts, "abbrev", "left"
    )
    return resolved.select(
        *join_keys,
        "uses",
        "zone_id",
        candidate_count.alias("candidates"),
        status.alias("status")
    )


def flight_info_utc(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish and return all carriers' detail records with their takeoff and landing times in UTC."""
    records, zones = read_tables(spark, data_dir, "flight_info", "airport_zones")
    return publish_utc(records, zones, Warehouse.at(spark, warehouse_dir))


def zone_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the time zone of each airport and abbreviation, flagging unknown and ambiguous pairs."""
    return resolve_zones(*read_tables(spark, data_dir, "flight_info", "airport_zones"))
