"""Pipeline steps that transform flight list rows into tables with surrogate IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, expr, lit, sequence

from ontime.functions.airports import clean_airport_name
from ontime.functions.ids import FLIGHT_IDS, extract_id_number
from ontime.operators.columns import rename_columns, select_columns, union_by_name
from ontime.operators.dedup import keep_first
from ontime.operators.lookup import Salting, flag_matching_rows, rows_not_in
from ontime.operators.numbering import assign_ids, get_max_id_number
from ontime.plans.delays.flights import filter_finished_records
from ontime.plans.loads.archive import with_source
from ontime.plans.loads.daily import get_input_days, get_run_date_range
from ontime.plans.loads.day_lists import DAY_LIST, deduplicate_daily_observations
from ontime.plans.loads.details import filter_due_observations
from ontime.plans.loads.flights import DIMENSION_IDS, FLIGHTS, with_dimension_ids
from ontime.plans.loads.lists import (
    find_missing_lists,
    unpivot_airports,
    deduplicate_observations,
    filter_configured_carriers,
    with_poll_date,
)
from ontime.schemas import AIRPORT_COLUMNS, DEPARTURE_COLUMNS, ROUTE_COLUMNS
from ontime.sources.tables import read_table, read_tables


def crawl_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each stage from list pages to stored flights."""
    table_names = [
        "list_pages",
        "flight_list",
        "detail_pages",
        "flight_info",
        "stored_flights",
    ]
    count_dfs = (
        read_table(spark, data_dir, name).agg(lit(name), count("*"))
        for name in table_names
    )
    return union_by_name(
        *(
            rename_columns(count_df, ["table_name", "row_count"])
            for count_df in count_dfs
        )
    )


def run_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run date needed to process the lists, with the list and detail dates that each run loads."""
    date_range_df = get_run_date_range(read_table(spark, data_dir, "flight_list"))
    return date_range_df.select(
        explode(sequence("first", "last")).alias("run_date")
    ).withColumns(get_input_days("run_date"))


def skipped_day_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and carriers that the loads skip because their list is missing."""
    return find_missing_lists(*read_tables(spark, data_dir, "flight_list", "carriers"))


def tagged_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation with the source, date and carrier that it is stored under."""
    tagged_df = with_source(
        with_poll_date(read_table(spark, data_dir, "flight_list")), "live"
    )
    return tagged_df.select("row_id", "source", "dt", "corp", "link")


def combined_day_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the observations of all configured carriers into one list per day, deduplicated by link."""
    observations_df = filter_configured_carriers(
        *read_tables(spark, data_dir, "flight_list", "carriers")
    )
    sort_key = expr("hour(query_date) * 100000000000000000000BD + row_id")
    deduplicated_df = deduplicate_observations(
        with_poll_date(observations_df), sort_key
    )
    return deduplicate_daily_observations(deduplicated_df, arrival=["row_id"]).select(
        *DAY_LIST.names
    )


def listed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw route columns of each observation."""
    return select_columns(read_table(spark, data_dir, "flight_list"), ROUTE_COLUMNS)


def listed_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each observation's departure columns, renamed to match the airport table."""
    return rename_columns(
        read_table(spark, data_dir, "flight_list").select(*DEPARTURE_COLUMNS),
        AIRPORT_COLUMNS,
    )


def listed_airport_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each observation into its raw departure and arrival airports."""
    return unpivot_airports(read_table(spark, data_dir, "flight_list"), ["row_id"])


def airport_name_cleanups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw airport name in the lists with its cleaned form and occurrence count."""
    name_counts_df = (
        listed_airport_ends(spark, data_dir)
        .groupBy("airport")
        .agg(count("*").alias("mentions"))
    )
    return name_counts_df.select(
        "airport", clean_airport_name("airport").alias("clean_airport"), "mentions"
    )


def sightings_in_table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the flight table's columns from the observations, in table order and excluding the ID."""
    return select_columns(
        read_table(spark, data_dir, "flight_list"), FLIGHTS.columns[1:]
    )


def complete_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations that have no nulls and are therefore eligible for the flight table."""
    return read_table(spark, data_dir, "flight_list").drop("sync").dropna()


def first_sighting_per_flight_and_route(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the first observation for each carrier, flight number and route."""
    keys = ["corp", "flight_no", "departure_airport_code_1", "arrival_airport_code_1"]
    return keep_first(
        deduplicate_observations(read_table(spark, data_dir, "flight_list")),
        keys,
        ["row_id"],
    )


def stored_and_listed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored flights with all observations, without deduplicating."""
    return union_by_name(*read_tables(spark, data_dir, "stored_flights", "flight_list"))


def largest_flight_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum stored flight ID number, after which the next load continues the sequence."""
    return get_max_id_number(read_table(spark, data_dir, "stored_flights"), FLIGHT_IDS)


def ids_for_unstored_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the IDs for links missing from the flight table, in ingestion order and including incomplete rows."""
    flight_list_df, stored_df = read_tables(
        spark, data_dir, "flight_list", "stored_flights"
    )
    links_df = keep_first(
        flight_list_df.filter("link IS NOT NULL").select("link", "row_id"),
        ["link"],
        ["row_id"],
    )
    with_ids_df = assign_ids(
        links_df.join(stored_df, "link", "left_anti"),
        ["row_id"],
        FLIGHT_IDS,
        after=stored_df,
    )
    return with_ids_df.select("flight_id", "link")


def gapless_flight_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored flight's ID to the one it would get if the table were renumbered without gaps."""
    stored_df = read_table(spark, data_dir, "stored_flights").selectExpr(
        "flight_id AS old_id", "link"
    )
    return assign_ids(
        stored_df, [extract_id_number("old_id").asc_nulls_last(), "old_id"], FLIGHT_IDS
    )


def stored_flights_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each stored flight's dimension IDs in the stored airport and route tables."""
    tables = read_tables(
        spark, data_dir, "stored_flights", "stored_airports", "stored_routes"
    )
    return with_dimension_ids(*tables).select("flight_id", "link", *DIMENSION_IDS)


def sightings_due_for_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unsynced observations that are old enough for a detail crawl."""
    due_df = filter_due_observations(read_table(spark, data_dir, "flight_list"))
    return due_df.select(
        "row_id", "corp", "flight_no", "link", "query_date", "age_days"
    )


def sightings_without_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations whose flight has no finished detail record."""
    flight_list_df, records_df = read_tables(
        spark, data_dir, "flight_list", "flight_info"
    )
    observations_df = flight_list_df.select("row_id", "corp", "query_date", "link")
    salting = Salting.of(flight_list_df, ["link"], "row_id")
    return rows_not_in(
        observations_df, filter_finished_records(records_df), ["link"], salting
    )


def sightings_with_collected_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's stored ``sync`` flag and whether its flight actually has a finished detail record."""
    flight_list_df, records_df = read_tables(
        spark, data_dir, "flight_list", "flight_info"
    )
    observations_df = flight_list_df.select("row_id", "link", "sync")
    salting = Salting.of(flight_list_df, ["link"], "row_id")
    return flag_matching_rows(
        observations_df,
        filter_finished_records(records_df),
        ["link"],
        "collected",
        salting,
    )
