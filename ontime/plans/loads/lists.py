"""Prepare flight list rows for loading and detect missing daily lists."""

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count_distinct,
    explode,
    isnull,
    lit,
    to_date,
    zeroifnull,
)

from ontime.functions.airports import clean_airport_name
from ontime.functions.clocks import format_compact_date, date_array_literal, date_range
from ontime.functions.text import as_column
from ontime.operators.columns import unpivot
from ontime.operators.dedup import deduplicate_by_rank
from ontime.schemas import AIRPORT_COLUMNS, ARRIVAL_COLUMNS, DEPARTURE_COLUMNS
from ontime.sources.scratch import materialize
from ontime.sources.tables import read_tables
from ontime.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Daily list files are named {yyyyMMdd}_{corp} followed by this suffix.
LIST_FILE_SUFFIX = "_FlightList.csv"

# List rows are loaded by date, then by carrier, then in ingestion order.
LOAD_ORDER = ["dt", "corp_order", "row_id"]
# Sort order on disk. Observations of the same flight are similar, so storing them together improves compression.
STORED_ORDER = ["link", "row_id"]


def with_poll_date(lists: DataFrame) -> DataFrame:
    """Add ``dt``, the poll date."""
    return lists.withColumn("dt", to_date("query_date"))


def with_clean_names(lists: DataFrame) -> DataFrame:
    return lists.withColumns(
        {
            name: clean_airport_name(name)
            for name in ["departure_airport", "arrival_airport"]
        }
    )


def filter_configured_carriers(df: DataFrame, carriers: DataFrame) -> DataFrame:
    """Filter to configured carriers and add ``corp_order``, the carrier's position in the carrier list."""
    return df.join(carriers.select("corp", "corp_order"), "corp")


def prepare_lists(lists: DataFrame, carriers: DataFrame) -> DataFrame:
    """Filter to configured carriers, clean the airport names and add the columns needed for ``LOAD_ORDER``."""
    return with_clean_names(with_poll_date(filter_configured_carriers(lists, carriers)))


def deduplicate_observations(
    lists: DataFrame, rank: Column | str = "row_id"
) -> DataFrame:
    """Drop ``sync`` and deduplicate observations that are identical across polls, keeping the first by ``rank``."""
    return deduplicate_by_rank(
        lists.drop("sync"), ["row_id", "query_date"], as_column(rank)
    )


def unpivot_airports(
    lists: DataFrame,
    id_columns: Sequence[str] = (),
    columns: Sequence[str] = AIRPORT_COLUMNS,
) -> DataFrame:
    """Unpivot each row into a departure (``side`` 0) and an arrival (``side`` 1) with the given airport ``columns``."""
    indices = [AIRPORT_COLUMNS.index(name) for name in columns]
    sides = {
        side: [names[i] for i in indices]
        for side, names in enumerate([DEPARTURE_COLUMNS, ARRIVAL_COLUMNS])
    }
    return unpivot(lists, id_columns, "side", columns, sides)


def build_expected_lists(
    existing: DataFrame, carriers: DataFrame, days: Collection[date] | None = None
) -> DataFrame:
    """Return ``dt`` and ``corp`` for every configured carrier on ``days`` (default: the date range of ``existing``)."""
    if days is None:
        start_date, end_date = existing.agg(F.min("dt"), F.max("dt")).first()
        days = date_range(start_date, end_date) if start_date else []
    return carriers.select(explode(date_array_literal(days)).alias("dt"), "corp")


def find_missing_lists(
    lists: DataFrame, carriers: DataFrame, days: Collection[date] | None = None
) -> DataFrame:
    """Return each combination of date and configured carrier that has no flight list."""
    existing = materialize(with_poll_date(lists).select("dt", "corp").distinct())
    return build_expected_lists(existing, carriers, days).join(
        existing, ["dt", "corp"], "left_anti"
    )


def report_missing_lists(
    lists: DataFrame,
    carriers: DataFrame,
    warehouse: Warehouse,
    days: Collection[date] | None = None,
) -> None:
    """Write a report of the missing daily lists. Missing lists do not fail the load."""
    missing = warehouse.save(
        "reports/missing_lists", find_missing_lists(lists, carriers, days)
    )
    log.info(
        "%d day lists of configured carriers are missing and were skipped",
        missing.count(),
    )


def compute_day_list_sizes(lists: DataFrame, carriers: DataFrame) -> DataFrame:
    """Return every expected daily list with its file name, observation and link counts, and a ``missing`` flag."""
    counts = count_distinct("row_id").alias("sightings"), count_distinct("link").alias(
        "links"
    )
    sizes = materialize(with_poll_date(lists).groupBy("dt", "corp").agg(*counts))
    expected = build_expected_lists(sizes, carriers).join(sizes, ["dt", "corp"], "left")
    return expected.select(
        "dt",
        "corp",
        concat(
            format_compact_date("dt"), lit("_"), "corp", lit(LIST_FILE_SUFFIX)
        ).alias("file_name"),
        zeroifnull("sightings").alias("sightings"),
        zeroifnull("links").alias("links"),
        isnull("sightings").alias("missing"),
    )


def missing_day_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight list's size, and whether it is missing, for every date and configured carrier."""
    return compute_day_list_sizes(
        *read_tables(spark, data_dir, "flight_list", "carriers")
    )
