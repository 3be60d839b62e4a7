"""Load archived daily lists into the airport, route and flight tables of a SQL database."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from ontime.operators.columns import select_columns, union_by_name
from ontime.plans.loads.archive import (
    validate_files,
    parse_typed_rows,
    with_date_and_carrier,
)
from ontime.plans.loads.dimensions import AIRPORTS, ROUTES, new_airports, new_routes
from ontime.plans.loads.flights import FLIGHTS, reassign_flight_ids
from ontime.plans.loads.lists import (
    filter_configured_carriers,
    report_missing_lists,
    with_clean_names,
)
from ontime.session import run_concurrently
from ontime.sources.csv_files import write_csv
from ontime.sources.database import Database
from ontime.sources.publishing import publish
from ontime.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MASTER_TABLES = [AIRPORTS, ROUTES, FLIGHTS]


class TableNames(NamedTuple):
    """Names of the three master tables in the database."""

    airports: str = "airport"
    routes: str = "airline"
    flights: str = "flights_list"


def load_master_tables(
    files: DataFrame,
    carriers: DataFrame,
    database: Database,
    csv_dir: str,
    warehouse: Warehouse,
    names: TableNames = TableNames(),
) -> dict[str, int]:
    """Merge daily list CSV files into the three master tables, overwrite each, and return their row counts.

    Airports and routes keep their ids and are also exported to ``csv_dir``; flight ids are reassigned.
    Skipped files, skipped carriers and over-long records are recorded in the warehouse. Each table is replaced
    atomically and the load is idempotent, so an interrupted load can safely be rerun.
    """
    stored = [
        select_columns(database.read(name), table.columns)
        for name, table in zip(names, _MASTER_TABLES)
    ]
    parsed = parse_typed_rows(validate_files(files, warehouse)).withColumn(
        "row_id", struct("file_id", "record_no")
    )
    prepared = with_clean_names(filter_configured_carriers(parsed, carriers))
    merge_fns = [
        lambda airports: union_by_name(airports, new_airports(airports, prepared)),
        lambda routes: union_by_name(routes, new_routes(routes, prepared)),
        lambda flights: reassign_flight_ids(flights, prepared),
    ]

    def merge_and_overwrite(name: str, existing: DataFrame, merge_fn) -> int:
        database.replace(name, merge_fn(existing).select(*existing.columns))
        return database.read(name).count()

    def export_dimensions(output_dir: str) -> None:
        for name in (names.airports, names.routes):
            write_csv(database.read(name), f"{output_dir}/{name}")

    loads = (
        partial(merge_and_overwrite, *args) for args in zip(names, stored, merge_fns)
    )
    *counts, _ = run_concurrently(
        database.spark,
        *loads,
        partial(_report_carrier_mismatches, files, carriers, warehouse),
    )
    publish(database.spark, csv_dir, export_dimensions)
    counts_by_table = dict(zip(names, counts))
    log.info("the master tables now hold these numbers of rows: %s", counts_by_table)
    return counts_by_table


def read_master_tables(
    database: Database, names: TableNames = TableNames()
) -> DataFrame:
    """Return the union of the three master tables, with each row's ``table_name`` and ``id``."""
    dfs = (
        database.read(name)
        .withColumnRenamed(table.ids.column, "id")
        .withColumn("table_name", lit(name))
        for name, table in zip(names, _MASTER_TABLES)
    )
    return union_by_name(*dfs).select(
        "table_name", "id", *AIRPORTS.key, *FLIGHTS.columns[1:]
    )


def _report_carrier_mismatches(
    files: DataFrame, carriers: DataFrame, warehouse: Warehouse
) -> None:
    """Report files from unconfigured carriers and dates on which a configured carrier has no file."""
    file_metadata = with_date_and_carrier(files.drop("csv_text")).filter(
        "dt IS NOT NULL"
    )
    warehouse.save(
        "reports/skipped_carriers", file_metadata.join(carriers, "corp", "left_anti")
    )
    report_missing_lists(
        file_metadata.withColumnRenamed("dt", "query_date"), carriers, warehouse
    )
