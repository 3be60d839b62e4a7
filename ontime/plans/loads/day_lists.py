"""Build daily flight lists from fetched list pages."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_if, hour, lit

from ontime.functions.clocks import in_hours, on_days
from ontime.operators.columns import union_by_name
from ontime.operators.dedup import keep_first
from ontime.operators.lookup import lookup_join, semi_join
from ontime.plans.loads.lists import (
    deduplicate_observations,
    filter_configured_carriers,
    with_poll_date,
)
from ontime.plans.pages.lists import parse_list_pages
from ontime.schemas import BOOLEAN, DATE, INT, LIST_FIELDS, LONG, TIMESTAMP, schema_of
from ontime.session import run_concurrently
from ontime.sources.changes import Changes
from ontime.sources.day_folders import DatePartitionedTable
from ontime.sources.scratch import materialize
from ontime.sources.tables import read_tables
from ontime.sources.warehouse import StoredTable, Warehouse, distinct_days

log = logging.getLogger(__name__)

DAY_LIST = schema_of(("dt", DATE), "corp", ("query_date", TIMESTAMP), *LIST_FIELDS)
CARRIER_DAY_LIST = schema_of(*DAY_LIST, ("is_new", BOOLEAN))

_RANKED_DAY_LIST = schema_of(
    *DAY_LIST, ("corp_order", INT), ("page_id", LONG), ("position", INT)
)
_CARRIER_DAY_KEY = ["dt", "corp"]
_DAY_LINK_KEY = ["dt", "link"]
_PAGE_ORDER = ("page_id", "position")
# Row sources for a carrier's daily list, from highest to lowest deduplication priority.
_IN_FOLDER, _EARLIER, _POLLED = range(3)


def open_published_day_lists(spark: SparkSession, root: str) -> DatePartitionedTable:
    """Open the date-partitioned CSV table that the hourly load publishes under ``root``."""
    return DatePartitionedTable(
        spark, root, DAY_LIST, "csv", by_carrier=False, byte_order_mark=True
    )


def deduplicate_daily_observations(
    observations: DataFrame, arrival: Sequence[str] = _PAGE_ORDER
) -> DataFrame:
    """Keep the first observation per day and link, ordered by poll hour, carrier poll order and ``arrival``."""
    return keep_first(observations, _DAY_LINK_KEY, _poll_order(arrival))


def _poll_order(arrival: Sequence[str]) -> list[Column | str]:
    return [hour("query_date"), "corp_order", *arrival]


def load_hours(
    pages: DataFrame,
    carriers: DataFrame,
    hours: Collection[datetime] | None,
    warehouse: Warehouse,
    csv_roots: Sequence[str],
) -> list[date]:
    """Merge the pages polled in ``hours`` (None for all) into the daily lists and return the published days.

    The warehouse table stores the deduplication sort keys, so hours can be replayed or loaded out of order.
    Each changed day is then exported from its files to all ``csv_roots`` without a shuffle. A failed export
    fails the run; the table metadata tracks the unpublished days, and the next run publishes them.
    """
    spark = warehouse.spark
    parsed = parse_list_pages(
        pages if hours is None else pages.filter(in_hours("query_date", hours))
    )
    table = warehouse.table("day_lists", _RANKED_DAY_LIST, day="dt")
    observations = with_poll_date(
        filter_configured_carriers(parsed.sightings, carriers)
    )
    run_concurrently(
        spark,
        lambda: _merge_observations(table, observations),
        lambda: parsed.quarantine(warehouse),
    )
    days = [date.fromisoformat(day) for day in table.notes["unpublished"]]
    if days:
        merged = table.read(days)
        sinks = [open_published_day_lists(spark, root) for root in csv_roots]
        run_concurrently(
            spark, *(partial(sink.replace, merged, grouped=True) for sink in sinks)
        )
        table.note(unpublished=[])
    log.info("published %d day lists to %s", len(days), ", ".join(csv_roots))
    return days


def _merge_observations(table: StoredTable, observations: DataFrame) -> None:
    existing_rows = table.read(
        distinct_days(observations, "dt") if table.folders else []
    )
    matched_rows = semi_join(existing_rows, observations, _DAY_LINK_KEY)
    changes = Changes.keeping_first(
        table, matched_rows, observations, _DAY_LINK_KEY, _poll_order(_PAGE_ORDER)
    )
    changes.commit(
        unpublished=sorted(
            {*table.notes.get("unpublished", []), *map(str, changes.days)}
        )
    )


@dataclass(frozen=True)
class CarrierDayLists:
    """Flight lists partitioned by day and carrier, with one row per link in each list.

    ``earlier`` holds read-only observations that predate the warehouse. A list is written to its own partition
    when it first receives pages. Existing rows always take precedence, so later merges are append-only:
    an interruption cannot lose rows, and a retry adds only the missing ones.
    """

    earlier: DataFrame
    warehouse: Warehouse

    @property
    def folders(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.warehouse.spark,
            self.warehouse.path("carrier_day_lists"),
            CARRIER_DAY_LIST,
        )

    def read(self) -> DataFrame:
        """Read all lists. ``is_new`` marks the rows that came from pages."""
        deduplicated = keep_first(
            self._stored(), [*_CARRIER_DAY_KEY, "link"], ["source", "arrival"]
        )
        return deduplicated.select(*CARRIER_DAY_LIST.names)

    def merge_pages(self, pages: DataFrame) -> DataFrame:
        """Insert new links from the pages and return the total and added row counts for each affected list."""
        parsed = parse_list_pages(pages)
        polled_rows = _with_source_metadata(
            with_poll_date(parsed.sightings), _POLLED, "page_id"
        )
        # Safe to broadcast: one small row per list, regardless of the list's size.
        affected_keys = broadcast(polled_rows.select(*_CARRIER_DAY_KEY).distinct())
        existing_rows = lookup_join(
            self._stored(distinct_days(polled_rows, "dt")),
            affected_keys,
            _CARRIER_DAY_KEY,
            "left_semi",
        )
        source = col("source")
        merged = keep_first(
            union_by_name(existing_rows, polled_rows),
            [*_CARRIER_DAY_KEY, "link"],
            [source, "arrival", "position"],
        )
        merged = materialize(merged.select(*CARRIER_DAY_LIST.names, source))
        aggregates = count("*").alias("row_count"), count_if(source == _POLLED).alias(
            "added"
        )
        report, *_ = run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.save(
                "reports/merged_lists",
                merged.groupBy(*_CARRIER_DAY_KEY).agg(*aggregates),
            ),
            lambda: self.folders.append(merged.filter(source != _IN_FOLDER)),
            lambda: parsed.quarantine(self.warehouse),
        )
        return report

    def _stored(self, days: Collection[date] | None = None) -> DataFrame:
        historical_rows = (
            self.earlier
            if days is None
            else self.earlier.filter(on_days("query_date", days))
        )
        warehouse_rows = self.folders.read(days).withColumn("source", lit(_IN_FOLDER))
        return union_by_name(
            warehouse_rows,
            _with_source_metadata(
                deduplicate_observations(with_poll_date(historical_rows)),
                _EARLIER,
                "row_id",
            ),
        )


def _with_source_metadata(df: DataFrame, source: int, arrival: str) -> DataFrame:
    return df.withColumns(
        {
            "source": lit(source),
            "arrival": col(arrival),
            "is_new": lit(source == _POLLED),
        }
    )


def hourly_list_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the hourly load over all fetched pages and read the deduplicated daily lists from the published CSVs."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    csv_roots = [warehouse.path("published"), warehouse.path("mirror")]
    load_hours(
        *read_tables(spark, data_dir, "list_pages", "carriers"),
        None,
        warehouse,
        csv_roots
    )
    return open_published_day_lists(spark, csv_roots[0]).read()


def incremental_list_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge newly polled pages into each carrier's daily lists and return the lists. Existing rows take precedence."""
    historical_rows, pages = read_tables(spark, data_dir, "flight_list", "list_pages")
    lists = CarrierDayLists(historical_rows, Warehouse.at(spark, warehouse_dir))
    lists.merge_pages(pages)
    return lists.read()
