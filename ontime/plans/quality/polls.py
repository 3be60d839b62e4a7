"""Completeness checks for the hourly crawl: missed polls and missing pages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    when,
)

from ontime.functions.clocks import to_epoch_hours, time_of_minute
from ontime.operators.ordering import with_row_number
from ontime.plans.pages.lists import classify_list_pages
from ontime.sources.scratch import materialize
from ontime.sources.tables import read_table

# Page size of the site's paginated flight lists.
ROWS_PER_PAGE = 20

_POLL_KEY = ["corp", "query_date"]


def find_polling_gaps(flight_list_df: DataFrame) -> DataFrame:
    """Find each carrier's gaps in hourly observations, and count the hours in each with no data for any carrier.

    Hours with data for any carrier get a row number, so the difference between two row numbers gives the count
    of such hours within a gap. Each window partition holds at most one row per calendar hour.
    """
    carrier_hours_df = materialize(
        flight_list_df.select(
            "corp", to_epoch_hours("query_date").alias("hour")
        ).distinct()
    )
    active_hours_df = with_row_number(
        carrier_hours_df.select("hour").distinct(), ["hour"], "heard"
    )
    carrier_window = Window.partitionBy("corp").orderBy("hour")
    gap_columns = {
        f"{name}_skipped": col(name) - lag(name).over(carrier_window) - 1
        for name in ["hour", "heard"]
    }
    gaps_df = (
        carrier_hours_df.join(active_hours_df, "hour")
        .withColumns(gap_columns)
        .filter("hour_skipped > 0")
    )
    return gaps_df.select(
        "corp",
        time_of_minute(expr("(hour - hour_skipped) * 60")).alias("gap_start"),
        time_of_minute(expr("hour * 60")).alias("gap_end"),
        expr("int(hour_skipped) AS missed_hours"),
        expr("int(hour_skipped - heard_skipped) AS all_silent_hours"),
    )


def check_polls(pages_df: DataFrame, rows_per_page: int = ROWS_PER_PAGE) -> DataFrame:
    """Report each poll's end offset, the number of pages missing before it and the first missing offset.

    Repeated fetches are aggregated first, so each window partition holds one small row per page of one poll.
    """
    offset = col("page_offset")
    status = col("status")
    poll_window = Window.partitionBy(*_POLL_KEY)
    classified_df = classify_list_pages(pages_df)
    offsets_df = classified_df.groupBy(*_POLL_KEY, offset).agg(
        count("*").alias("pages"),
        bool_or(status == "end").alias("is_end"),
        bool_or(status == "ok").alias("is_good"),
    )
    end_offset = F.min(when(col("is_end"), offset)).over(poll_window)
    upper_bound = coalesce(end_offset, F.max(offset).over(poll_window).cast("long") + 1)
    is_valid_page = (
        col("is_good")
        & (offset >= 0)
        & (offset < col("bound"))
        & (offset % rows_per_page == 0)
    )
    is_contiguous = (
        count_if(is_valid_page).over(poll_window.orderBy(offset))
        == offset / rows_per_page + 1
    )
    checked_df = offsets_df.withColumns(
        {"end_offset": end_offset, "bound": upper_bound}
    )
    checked_df = checked_df.withColumn("unbroken", is_valid_page & is_contiguous)
    expected_count = greatest(ceil(F.max("bound") / rows_per_page), lit(0))
    missing_count = expected_count - count_if(is_valid_page)
    return checked_df.groupBy(*_POLL_KEY).agg(
        F.sum("pages").alias("pages"),
        F.max("end_offset").alias("end_offset"),
        missing_count.alias("missing_pages"),
        when(missing_count > 0, count_if("unbroken") * rows_per_page)
        .cast("int")
        .alias("first_missing"),
        (bool_or("is_end") & (missing_count == 0)).alias("complete"),
    )


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour ranges in which the crawl produced no data for a carrier."""
    return find_polling_gaps(read_table(spark, data_dir, "flight_list"))


def poll_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each poll fetched every list page from offset zero to the end page."""
    return check_polls(read_table(spark, data_dir, "list_pages"))
