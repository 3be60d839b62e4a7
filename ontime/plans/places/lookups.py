"""Build the place table from the JSON responses of a place-details API."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    date_from_unix_date,
    expr,
    floor,
    from_json,
    isnotnull,
    isnull,
    length,
    try_parse_json,
    when,
)

from ontime.functions.hours import sum_weekly_hours
from ontime.functions.markup import normalize_html, extract_text
from ontime.functions.text import empty_to_null, matches, without, nullify_markers
from ontime.operators.columns import repartition_if_needed, with_pushdown_barrier
from ontime.operators.dedup import keep_first
from ontime.plans.places.opening_hours import flag_malformed
from ontime.schemas import DATE, DOUBLE, LONG, schema_of
from ontime.sources.csv_files import read_csv, write_csv
from ontime.sources.scratch import new_scratch_path
from ontime.sources.tables import read_table

# Sentinel place IDs indicating that the search returned no results.
MISSING_PLACE_ID_VALUES = ["", "nan"]

RESPONSE_SCHEMA = """
    result struct<
        name: string, business_status: string, formatted_address: string, adr_address: string,
        formatted_phone_number: string, url: string, rating: double, user_ratings_total: double,
        geometry: struct<location: struct<lat: double, lng: double>>,
        opening_hours: struct<weekday_text: array<string>>,
        reviews: array<struct<time: double>>
    >,
    unfitting string
"""

PLACE_FILE_SCHEMA = schema_of(
    ("lookup_id", LONG),
    "name",
    "place_id",
    "business_status",
    "address",
    "phone",
    "opening_hours",
    ("rating", DOUBLE),
    ("rating_total", LONG),
    ("longitude", DOUBLE),
    ("latitude", DOUBLE),
    "map_url",
    ("newest_review", DATE),
)

_SECONDS_PER_DAY = 86400


def with_results(lookups: DataFrame) -> DataFrame:
    """Add ``answered`` (the lookup has a place ID and a JSON object response) and the parsed ``result``."""
    normalized = repartition_if_needed(lookups, "lookup_id").withColumn(
        "place_id", nullify_markers("place_id", MISSING_PLACE_ID_VALUES)
    )
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "unfitting"}
    parsed = with_pushdown_barrier(
        normalized, "answer", from_json("response", RESPONSE_SCHEMA, options)
    )
    # Reparse corrupt records to distinguish field type mismatches from malformed JSON.
    is_json = isnull("answer.unfitting") | isnotnull(try_parse_json("response"))
    has_valid_response = (
        isnotnull("place_id") & matches("response", r"(?s)\s*\{.*\}\s*") & is_json
    )
    flagged = parsed.withColumn("answered", has_valid_response.eqNullSafe(True))
    return flagged.withColumn(
        "result", when(col("answered"), col("answer.result"))
    ).drop("answer")


def coalesce_address(
    formatted_address: Column | str, html_address: Column | str
) -> Column:
    """Return the formatted address, falling back to the text of the HTML address."""
    return coalesce(
        empty_to_null(formatted_address),
        when(length(html_address) > 0, extract_text(normalize_html(html_address))),
    )


def normalize_phone(phone: Column | str) -> Column:
    return without(phone, " ")


def get_latest_date(epoch_seconds: Column | str) -> Column:
    """Return the UTC date of the latest Unix timestamp in an array, or null if the array is empty."""
    return date_from_unix_date(
        floor(array_max(epoch_seconds) / _SECONDS_PER_DAY).try_cast("int")
    )


def flatten_places(lookups: DataFrame) -> DataFrame:
    """Flatten each lookup into one row. Without a valid response, only the search name and any IDs are populated."""
    columns = {
        "name": expr("if(answered, result.name, ori_name)"),
        "business_status": col("result.business_status"),
        "address": coalesce_address("result.formatted_address", "result.adr_address"),
        "phone": normalize_phone("result.formatted_phone_number"),
        "opening_hours": col("result.opening_hours.weekday_text"),
        "rating": col("result.rating"),
        "rating_total": col("result.user_ratings_total").try_cast("long"),
        "longitude": col("result.geometry.location.lng"),
        "latitude": col("result.geometry.location.lat"),
        "map_url": col("result.url"),
        "newest_review": get_latest_date("result.reviews.time"),
    }
    return with_results(lookups).withColumns(columns).select(*PLACE_FILE_SCHEMA.names)


def deduplicate_places(places: DataFrame) -> DataFrame:
    """Keep the first lookup for each non-null ``place_id``."""
    return keep_first(
        places.filter("place_id IS NOT NULL"), ["place_id"], ["lookup_id"]
    )


def save_places(places: DataFrame, path: str) -> None:
    """Write places to CSV, serializing the opening hours as a JSON array."""
    write_csv(places.select(*PLACE_FILE_SCHEMA.names), path)


def load_places(spark: SparkSession, path: str) -> DataFrame:
    """Read places from the CSV files written by ``save_places``."""
    raw_places = read_csv(spark, path, PLACE_FILE_SCHEMA)
    return raw_places.withColumn(
        "opening_hours", from_json("opening_hours", "array<string>")
    )


def place_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each place lookup into one row, with fallbacks for missing IDs and failed requests."""
    return flatten_places(read_table(spark, data_dir, "place_lookups"))


def place_csv_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip deduplicated places through CSV, preserving phone numbers as strings, and add weekly hours."""
    path = new_scratch_path(spark, "places")
    save_places(deduplicate_places(place_flatten(spark, data_dir)), path)
    hours = sum_weekly_hours("opening_hours").alias("weekly_hours")
    places = load_places(spark, path).select(
        "place_id", "lookup_id", "name", "address", "phone", "rating", hours
    )
    return flag_malformed(places, "weekly_hours")
