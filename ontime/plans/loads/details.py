"""Load the flight details table and track which listed flights still need their detail page crawled."""

import logging
from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    extract,
    isnotnull,
    lit,
    zeroifnull,
)

from ontime.functions.clocks import on_days, wall_time_literal
from ontime.operators.columns import union_by_name
from ontime.operators.dedup import keep_first
from ontime.operators.lookup import Salting, flag_matching_rows, semi_join
from ontime.operators.ordering import range_partition
from ontime.plans.delays.flights import finished_flights, filter_finished_records
from ontime.plans.loads.lists import STORED_ORDER, with_poll_date
from ontime.plans.pages.details import parse_valid_pages, quarantine_invalid_pages
from ontime.schemas import BOOLEAN, DETAIL_FIELDS, LONG, TABLE_SCHEMAS, schema_of
from ontime.session import run_concurrently
from ontime.sources.scratch import materialize, write_through
from ontime.sources.tables import read_tables
from ontime.sources.warehouse import StoredTable, Warehouse, distinct_days

log = logging.getLogger(__name__)

DETAILS = schema_of("corp", *DETAIL_FIELDS, ("is_new", BOOLEAN))
# ``marked_in`` is the sequence number of the update that set the row's ``sync`` flag.
SYNC_LIST_SCHEMA = schema_of(*TABLE_SCHEMAS["flight_list"], ("marked_in", LONG))

# Time to wait after a flight is observed before crawling its detail page, so that it is sure to have landed.
CRAWL_LAG = timedelta(days=2)


def open_details(
    warehouse: Warehouse, seed_records: DataFrame | None = None
) -> StoredTable:
    """Open the table of finished flights, initializing it on first use from ``seed_records`` if given."""
    table = warehouse.table("details", DETAILS)
    if seed_records is not None and not table.version:
        table.replace(finished_flights(seed_records).withColumn("is_new", lit(False)))
    return table


def ingest_detail_pages(
    pages: DataFrame,
    lists: DataFrame,
    warehouse: Warehouse,
    fetch_days: Collection[date] | None = None,
) -> DataFrame:
    """Insert the first valid page of each listed flight missing from the details table, and return the table.

    If ``fetch_days`` is given, only pages fetched on those days are read. Invalid pages are quarantined and pages
    of unlisted links are reported. Unfinished flights are not stored, so they can be loaded from a later page.
    Pages are parsed before any join to avoid shuffling their HTML.
    """
    table = open_details(warehouse)
    pages = (
        pages if fetch_days is None else pages.filter(on_days("fetched_at", fetch_days))
    )
    salting = Salting.of(pages, ["link"], "page_id")
    parsed = materialize(
        flag_matching_rows(
            parse_valid_pages(pages), lists, ["link"], "is_listed", salting
        )
    )
    records = keep_first(
        parsed.filter("is_listed AND status = 'ok'"), ["link"], ["page_id"]
    )
    unlisted = parsed.filter("NOT is_listed").select(
        "page_id", "corp", "link", "status"
    )
    skipped_count, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.save("reports/unlisted_pages", unlisted).count(),
        lambda: table.add_missing(records.withColumn("is_new", lit(True)), ["link"]),
        lambda: quarantine_invalid_pages(parsed, warehouse),
    )
    log.info("%d pages were skipped because their link is on no list", skipped_count)
    return table.read()


def count_crawl_attempts(records: DataFrame) -> DataFrame:
    """Count the crawl ``attempts`` per link and flag whether any of them found the flight ``finished``."""
    with_link = records.filter("link IS NOT NULL")
    return with_link.groupBy("link").agg(
        count_distinct("record_id").alias("attempts"),
        bool_or(isnotnull("landing_time_actual")).alias("finished"),
    )


def filter_due_observations(
    lists: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Return uncrawled observations at least ``CRAWL_LAG`` old at ``run_time`` (default: the latest poll time)."""
    now = wall_time_literal(run_time or lists.agg(F.max("query_date")).first()[0])
    polled_at = col("query_date")
    due = lists.filter(
        expr("link IS NOT NULL AND sync = 0") & (polled_at <= now - lit(CRAWL_LAG))
    )
    return due.withColumn("age_days", extract(lit("DAY"), now - polled_at))


def find_flights_to_crawl(
    lists: DataFrame, records: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Return the first due observation of each flight that has no finished record, with its attempt count."""
    due = keep_first(filter_due_observations(lists, run_time), ["link"], ["row_id"])
    unfinished = due.join(count_crawl_attempts(records), "link", "left").filter(
        "finished IS NOT TRUE"
    )
    return unfinished.select(
        "link",
        "row_id",
        "corp",
        "flight_no",
        "query_date",
        "age_days",
        zeroifnull("attempts").alias("attempts"),
    )


def open_sync_list(warehouse: Warehouse, lists: DataFrame) -> StoredTable:
    """Open the date-partitioned flight list table, initializing it on first use from the deduplicated ``lists``."""
    table = warehouse.table("flight_list", SYNC_LIST_SCHEMA, day="query_date")
    if not table.version:
        table.replace(
            lists.withColumn("marked_in", lit(None).cast(LONG)), once_by=STORED_ORDER
        )
    return table


def update_sync_flags(table: StoredTable, records: DataFrame) -> DataFrame:
    """Set ``sync`` to 1 for flights with a finished record. Return the list with updated rows flagged ``changed``.

    Change detection scans only three columns. Only the affected date partitions are read in full and rewritten.
    """
    update_number = table.notes.get("updates", 0) + 1
    unsynced = (
        with_poll_date(table.read().filter("sync IS DISTINCT FROM 1"))
        .select("link", "dt")
        .distinct()
    )
    keys_to_sync = write_through(
        semi_join(unsynced, filter_finished_records(records), ["link"])
    )
    affected_days = distinct_days(keys_to_sync, "dt")
    flagged = _flag_collected(with_poll_date(table.read(affected_days)), keys_to_sync)
    column_updates = {
        "sync": expr("if(collected, 1, sync)"),
        "marked_in": expr(
            f"if(collected AND sync IS DISTINCT FROM 1, {update_number}, marked_in)"
        ),
    }
    table.replace_days(
        flagged.withColumns(column_updates),
        affected_days,
        grouped=True,
        updates=update_number,
    )
    return (
        table.read()
        .withColumn("changed", col("marked_in").eqNullSafe(update_number))
        .drop("marked_in")
    )


def _flag_collected(observations: DataFrame, keys_to_sync: DataFrame) -> DataFrame:
    """Add ``collected``, which is true if the observation's date and link are in ``keys_to_sync``.

    Uses a range-partitioned union and a window instead of a join, so the output is grouped by date for writing.
    """
    salted_rows, salted_keys = Salting.of(observations, ["link"], "row_id").apply(
        observations, keys_to_sync, ["link"]
    )
    key_columns = ["dt", *salted_keys.drop("dt").columns]
    combined = range_partition(
        union_by_name(salted_rows, salted_keys.withColumn("is_mark", lit(True))),
        key_columns,
    )
    flagged = combined.withColumn(
        "collected", count("is_mark").over(Window.partitionBy(*key_columns)) > 0
    )
    return flagged.filter("is_mark IS NULL").select(*observations.columns, "collected")


def detail_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the fetched pages of listed, finished flights into the details table, and return the table."""
    pages, lists, records = read_tables(
        spark, data_dir, "detail_pages", "flight_list", "flight_info"
    )
    warehouse = Warehouse.at(spark, warehouse_dir)
    open_details(warehouse, records)
    return ingest_detail_pages(pages, lists, warehouse)


def pending_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl queue: flights listed at least two days ago that have no finished record."""
    return find_flights_to_crawl(
        *read_tables(spark, data_dir, "flight_list", "flight_info")
    )


def mark_synced(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Mark observations as synced if their flight's details have been collected, and return the stored list."""
    lists, records = read_tables(spark, data_dir, "flight_list", "flight_info")
    updated = update_sync_flags(
        open_sync_list(Warehouse.at(spark, warehouse_dir), lists), records
    )
    return updated.select("row_id", "corp", "query_date", "link", "sync", "changed")
