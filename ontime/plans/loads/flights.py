"""Load the flight fact table (one row and id per link) and the denormalized reporting table."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from ontime.functions.ids import FLIGHT_IDS, IdFormat, extract_id_number
from ontime.operators.columns import rename_columns, select_columns, union_by_name
from ontime.operators.dedup import keep_first
from ontime.operators.lookup import lookup_join
from ontime.operators.numbering import assign_ids
from ontime.plans.delays.flights import delay_at, finished_flights
from ontime.plans.loads.dimensions import (
    AIRPORTS,
    FIRST_LISTED,
    ROUTES,
    NewRowFinder,
    DimensionTable,
    flag_new,
    new_airports,
    new_routes,
)
from ontime.plans.loads.lists import (
    LOAD_ORDER,
    STORED_ORDER,
    deduplicate_observations,
    prepare_lists,
    report_missing_lists,
)
from ontime.schemas import (
    ARRIVAL_COLUMNS,
    DEPARTURE_COLUMNS,
    LANDING,
    LIST_FIELDS,
    ROUTE_COLUMNS,
)
from ontime.session import run_concurrently
from ontime.sources.day_folders import DatePartitionedTable
from ontime.sources.tables import read_table, read_tables
from ontime.sources.warehouse import StoredTable, Warehouse

log = logging.getLogger(__name__)

FLIGHTS = DimensionTable("flights", "stored_flights", FLIGHT_IDS, ["link"])
DIMENSION_IDS = ["departure_apt_id", "arrival_apt_id", "arl_id"]


def reassign_flight_ids(
    stored: DataFrame, prepared: DataFrame, ids: IdFormat = FLIGHT_IDS
) -> DataFrame:
    """Assign ids from 1 to stored flights, then listed ones. Links whose first row is incomplete are dropped."""
    order = ["is_listed", asc_nulls_last("stored_number"), ids.column, *LOAD_ORDER]
    listed = prepared.select("corp", "query_date", *LIST_FIELDS, *LOAD_ORDER)
    combined = union_by_name(
        stored.withColumns(
            {"is_listed": lit(False), "stored_number": extract_id_number(ids.column)}
        ),
        listed.withColumns({"is_listed": lit(True), FIRST_LISTED: col("dt")}),
    )
    complete = keep_first(combined, ["link"], order).dropna(
        subset=[*LIST_FIELDS, "query_date"]
    )
    return select_columns(
        assign_ids(complete, order, ids), [*FLIGHTS.columns, FIRST_LISTED]
    )


def new_flights(
    stored: DataFrame,
    prepared: DataFrame,
    largest: int | None = None,
    ids: IdFormat = FLIGHT_IDS,
) -> DataFrame:
    """Return the new flights in the prepared list rows, with ids continuing from the stored flights.

    Only the first row per link and day is considered, so a multi-day batch gives the same result as daily loads.
    """
    incoming = keep_first(
        deduplicate_observations(prepared), ["link", "dt"], LOAD_ORDER[1:]
    ).dropna(subset=LIST_FIELDS)
    return replace(FLIGHTS, ids=ids).new_rows(stored, incoming, LOAD_ORDER, largest)


# The target tables for flight list rows, each paired with the function that finds its new rows.
LIST_LOADS: list[tuple[DimensionTable, NewRowFinder]] = [
    (AIRPORTS, new_airports),
    (ROUTES, new_routes),
    (FLIGHTS, new_flights),
]


def rebuild_flights(
    lists: DataFrame, carriers: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load the lists into the warehouse's flight table, reassign all flight ids, and return the table."""
    table = FLIGHTS.open(warehouse)
    prepared = prepare_lists(lists, carriers)
    cleaned = DatePartitionedTable(
        warehouse.spark,
        warehouse.path("cleaned_lists"),
        prepared.drop("corp_order").schema,
    )
    run_concurrently(
        warehouse.spark,
        lambda: table.replace(
            reassign_flight_ids(table.read(), deduplicate_observations(prepared))
        ),
        lambda: cleaned.replace(prepared, once_by=STORED_ORDER),
        lambda: report_missing_lists(lists, carriers, warehouse),
    )
    return select_columns(table.read(), FLIGHTS.columns)


def append_flights(
    table: StoredTable, prepared: DataFrame, ids: IdFormat = FLIGHT_IDS
) -> None:
    """Append only the new flights. Their ids are reserved in the same commit, which prevents gaps and duplicates."""
    FLIGHTS.extend(table, partial(new_flights, ids=ids), prepared)


def with_dimension_ids(
    flights: DataFrame, airports: DataFrame, routes: DataFrame
) -> DataFrame:
    """Add the ``DIMENSION_IDS`` foreign keys, which are null where no airport or route matches exactly."""

    def build_id_lookup(df: DataFrame, table: DimensionTable) -> DataFrame:
        id_column = table.ids.column
        return keep_first(
            df, table.key, [extract_id_number(id_column), id_column]
        ).select(*table.key, id_column)

    for name, join_keys in zip(DIMENSION_IDS, [DEPARTURE_COLUMNS, ARRIVAL_COLUMNS]):
        flights = lookup_join(
            flights,
            rename_columns(build_id_lookup(airports, AIRPORTS), [*join_keys, name]),
            join_keys,
        )
    return lookup_join(flights, build_id_lookup(routes, ROUTES), ROUTE_COLUMNS)


def publish_star_schema(
    airports: DataFrame,
    routes: DataFrame,
    flights: DataFrame,
    records: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Write every flight with its airport ids, route id and landing delay, and report counts of missing ids."""
    delays = finished_flights(records).select("link", delay_at(LANDING).alias("delay"))
    joined = with_dimension_ids(flights, airports, routes).join(delays, "link", "left")
    columns = ["flight_id", "link", "corp", "flight_no", *DIMENSION_IDS, "delay"]
    star = warehouse.save("flight_star", joined.select(*columns))
    missing_id_counts = star.selectExpr(
        "count(*) AS flights",
        "count_if(departure_apt_id IS NULL OR arrival_apt_id IS NULL) AS without_airport_id",
        "count_if(arl_id IS NULL) AS without_route_id",
    )
    log.info(
        "joined flight table: %s",
        warehouse.save("reports/flight_star_gaps", missing_id_counts).first(),
    )
    return star


def flight_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the flight fact table from the stored flights and the lists, reassigning all ids."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    FLIGHTS.open(warehouse, data_dir)
    return rebuild_flights(
        *read_tables(spark, data_dir, "flight_list", "carriers"), warehouse
    )


def flight_fact_append(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    id_prefix: str = FLIGHT_IDS.prefix,
    id_width: int = FLIGHT_IDS.width,
) -> DataFrame:
    """Incrementally load the lists into the flight fact table, preserving existing ids."""
    table = FLIGHTS.open(Warehouse.at(spark, warehouse_dir), data_dir)
    prepared = prepare_lists(*read_tables(spark, data_dir, "flight_list", "carriers"))
    append_flights(table, prepared, IdFormat(FLIGHT_IDS.column, id_prefix, id_width))
    return flag_new(table.read())


def flight_star(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the reporting table of flights with their airport ids, route id and landing delay."""
    prepared = prepare_lists(*read_tables(spark, data_dir, "flight_list", "carriers"))

    def build_table(table: DimensionTable, find_new_rows: NewRowFinder) -> DataFrame:
        stored = read_table(spark, data_dir, table.earlier_loads)
        return union_by_name(stored, find_new_rows(stored, prepared))

    tables = run_concurrently(
        spark, *(partial(build_table, *load) for load in LIST_LOADS)
    )
    return publish_star_schema(
        *tables,
        read_table(spark, data_dir, "flight_info"),
        Warehouse.at(spark, warehouse_dir)
    )
