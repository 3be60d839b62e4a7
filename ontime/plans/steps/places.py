"""Pipeline steps that parse place lookup responses and compute weekly opening hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, count, floor, inline

from ontime.functions.hours import is_no_hours_marker
from ontime.plans.places.lookups import (
    coalesce_address,
    normalize_phone,
    get_latest_date,
    with_results,
)
from ontime.plans.places.opening_hours import parse_opening_periods, weekly_hours
from ontime.sources.tables import read_table


def _read_lookup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_results(read_table(spark, data_dir, "place_lookups")).select(
        "lookup_id", "result.*"
    )


def place_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both address fields of each response with the coalesced address."""
    address_columns = ["formatted_address", "adr_address"]
    return _read_lookup_results(spark, data_dir).select(
        "lookup_id",
        *address_columns,
        coalesce_address(*address_columns).alias("address")
    )


def place_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized phone number of each response."""
    phone_column = "formatted_phone_number"
    return _read_lookup_results(spark, data_dir).select(
        "lookup_id", phone_column, normalize_phone(phone_column).alias("phone")
    )


def place_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the responses into one row per review, with its time in epoch seconds."""
    reviews_df = _read_lookup_results(spark, data_dir).select(
        "lookup_id", inline("reviews")
    )
    return reviews_df.withColumn("time", floor("time"))


def place_newest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and latest review date of each response."""
    review_count = array_size("reviews").alias("reviews")
    latest_date = get_latest_date("reviews.time").alias("newest_review")
    return _read_lookup_results(spark, data_dir).select(
        "lookup_id", review_count, latest_date
    )


def common_opening_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct opening period with its duration and occurrence count."""
    periods_df = parse_opening_periods(read_table(spark, data_dir, "place_hours"))
    return periods_df.groupBy("start_minute", "end_minute", "hours").agg(
        count("*").alias("uses")
    )


def hours_by_input_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's weekly hours with the input format they were parsed from, such as list or text."""
    return weekly_hours(read_table(spark, data_dir, "place_hours")).select(
        "entry_id", "form", "hours", "malformed"
    )


def hours_texts_without_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries whose opening hours text is only a missing-value marker."""
    places_df = read_table(spark, data_dir, "place_hours")
    return places_df.filter(is_no_hours_marker("hours_text")).select(
        "entry_id", "hours_text"
    )
