"""Pipeline steps that parse fetched pages into records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode, size

from ontime.functions.airports import split_airport_codes
from ontime.functions.clocks import bare_time_text, split_clock_and_zone
from ontime.functions.markup import extract_text, extract_texts, strip_depth_markers
from ontime.functions.text import squeeze
from ontime.operators.columns import unpivot
from ontime.plans.pages import details, lists
from ontime.plans.pages.reading import BODY, with_body
from ontime.sources.tables import read_table

_ROW_KEY = ["page_id", "position"]


def _read_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return lists.flight_rows(read_table(spark, data_dir, "list_pages")).select(
        *_ROW_KEY, "row"
    )


def list_pages_before_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched list pages, excluding end pages."""
    pages_df = with_body(read_table(spark, data_dir, "list_pages"))
    return pages_df.filter(~lists.is_end_page(BODY)).drop("html", BODY)


def list_row_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTML of each flight row."""
    return _read_flight_rows(spark, data_dir).withColumn(
        "row", strip_depth_markers("row")
    )


def list_cell_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw cell text of each flight row."""
    return lists.with_cell_texts(_read_flight_rows(spark, data_dir)).drop("row")


def list_row_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight row's href with the absolute URL built from it."""
    return list_cell_texts(spark, data_dir).select(
        *_ROW_KEY, "href", lists.absolute_link("href").alias("link")
    )


def list_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight row's raw departure and arrival code text with the two codes parsed from each."""
    columns_by_side = {side: [f"{side}_codes"] for side in ["departure", "arrival"]}
    raw_codes_df = unpivot(
        list_cell_texts(spark, data_dir), _ROW_KEY, "side", ["codes"], columns_by_side
    )
    return raw_codes_df.withColumns(
        dict(zip(["code_1", "code_2"], split_airport_codes("codes")))
    )


def list_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed list pages and invalid rows that the loads reject, with the reason and the HTML."""
    return lists.parse_list_pages(read_table(spark, data_dir, "list_pages")).rejects


def detail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full parsed record of every detail page, regardless of status."""
    return details.parse_detail_pages(read_table(spark, data_dir, "detail_pages")).drop(
        "html"
    )


def detail_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each summary field missing from a fetched detail page."""
    pages_df = details.detail_page_fields(spark, data_dir)
    fields_df = unpivot(
        pages_df,
        ["page_id"],
        "field",
        ["value"],
        {name: [name] for name in details.SUMMARY_FIELDS},
    )
    return fields_df.filter("value IS NULL").drop("value")


def detail_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout inferred from each fetched detail page's text, with its time block count."""
    block_count = size(details.TIME_BLOCK.every(BODY)).alias("time_blocks")
    pages_df = details.read_fetched_pages(spark, data_dir)
    return pages_df.select(
        "page_id", details.mentions_gate(BODY).alias("has_gate"), block_count
    )


def detail_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full value of each fetched detail page's distance row, including its qualifier."""
    distance_row = details.find_row_by_label(
        details.DATA_ROW.every(BODY), details.DISTANCE_LABEL
    )
    distance = squeeze(extract_text(details.DATA_VALUE.first(distance_row))).alias(
        "distance"
    )
    return details.read_fetched_pages(spark, data_dir).select("page_id", distance)


def detail_time_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned text of each actual time on a detail page."""
    raw_times = posexplode(extract_texts(details.ACTUAL_TIME.every(BODY))).alias(
        "position", "shown"
    )
    times_df = details.read_fetched_pages(spark, data_dir).select("page_id", raw_times)
    return times_df.withColumn("cleaned", bare_time_text("shown"))


def detail_clocks_and_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned actual time with its parsed time of day and time zone abbreviation."""
    times_df = detail_time_texts(spark, data_dir).drop("shown")
    return times_df.withColumns(
        dict(zip(["clock", "abbrev"], split_clock_and_zone("cleaned")))
    )
