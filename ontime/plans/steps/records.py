"""Pipeline steps that convert a detail record's local time strings to UTC timestamps and delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ontime.functions.clocks import (
    parse_local_time,
    to_epoch_minutes,
    page_date,
    time_of_minute,
    to_utc_minutes,
)
from ontime.operators.columns import drop_columns
from ontime.operators.dedup import deduplicate_by_id
from ontime.plans.delays.flights import DELAY_COLUMNS, with_all_delays
from ontime.plans.loads.utc import LOCAL_COLUMNS, with_zones, zone_resolution
from ontime.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_by_id(read_table(spark, data_dir, "flight_info"), "record_id")


def _read_records_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_zones(
        _records(spark, data_dir), read_table(spark, data_dir, "airport_zones")
    )


def landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of finished flights, which have an actual landing time and an arrival date."""
    return read_table(spark, data_dir, "flight_info").dropna(
        subset=["landing_time_actual", "arrival_date"]
    )


def record_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's departure and arrival dates."""
    parsed_dates = (
        page_date(f"{side}_date").alias(f"{side}_day")
        for side in ["departure", "arrival"]
    )
    return _records(spark, data_dir).select("record_id", *parsed_dates)


def record_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's actual takeoff and landing times as local timestamps."""
    return _records(spark, data_dir).select(
        "record_id",
        parse_local_time("departure_date", "departure_time_actual").alias(
            "takeoff_local"
        ),
        parse_local_time("arrival_date", "landing_time_actual").alias("landing_local"),
    )


def record_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's resolved departure and arrival time zones."""
    return _read_records_with_zones(spark, data_dir).select(
        "record_id", "departure_zone", "arrival_zone"
    )


def abbreviation_meanings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every time zone that each abbreviation in use resolves to, with airport and usage counts."""
    grouped = zone_resolution(spark, data_dir).groupBy("abbrev", "zone_id")
    return grouped.agg(count("*").alias("airports"), F.sum("uses").alias("uses"))


def record_takeoffs_in_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's local takeoff time and time zone with the equivalent UTC time."""
    local_minutes = to_epoch_minutes("departure_date", "departure_time_actual")
    return _read_records_with_zones(spark, data_dir).select(
        "record_id",
        "departure_zone",
        time_of_minute(local_minutes).alias("takeoff_local"),
        time_of_minute(to_utc_minutes(local_minutes, "departure_zone")).alias(
            "takeoff_utc"
        ),
    )


def records_without_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of each record that the UTC conversion passes through unchanged."""
    return drop_columns(read_table(spark, data_dir, "flight_info"), LOCAL_COLUMNS)


def record_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four delays for every record, including unfinished and superseded ones."""
    return with_all_delays(_records(spark, data_dir)).select(
        "record_id", *DELAY_COLUMNS
    )
