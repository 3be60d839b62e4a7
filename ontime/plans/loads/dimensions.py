"""Load the airport and route dimension tables, keeping their surrogate keys stable."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, zeroifnull

from ontime.functions.ids import AIRPORT_IDS, ROUTE_IDS, IdFormat, extract_id_number
from ontime.operators.columns import union_by_name
from ontime.operators.dedup import keep_first
from ontime.operators.numbering import assign_ids
from ontime.plans.loads.lists import (
    LOAD_ORDER,
    unpivot_airports,
    prepare_lists,
    report_missing_lists,
)
from ontime.schemas import (
    AIRPORT_COLUMNS,
    DATE,
    ROUTE_COLUMNS,
    TABLE_SCHEMAS,
    schema_of,
)
from ontime.session import run_concurrently
from ontime.sources.csv_files import write_csv
from ontime.sources.tables import read_tables, table_path
from ontime.sources.warehouse import StoredTable, Warehouse

log = logging.getLogger(__name__)

# The date of the flight list that added the row; null for seed rows.
FIRST_LISTED = "first_listed"

# Takes a table's stored rows, prepared list rows and, if known, its ``largest`` id number. Returns the rows to insert.
NewRowFinder = Callable[..., DataFrame]


@dataclass(frozen=True)
class DimensionTable:
    """A warehouse table with one id per natural key, seeded from the input table named by ``earlier_loads``."""

    name: str
    earlier_loads: str
    ids: IdFormat
    key: Sequence[str]

    @property
    def columns(self) -> list[str]:
        return TABLE_SCHEMAS[self.earlier_loads].names

    def open(self, warehouse: Warehouse, data_dir: str | None = None) -> StoredTable:
        """Open the warehouse table, initializing it on first use from the seed table in ``data_dir`` if given."""
        table = warehouse.table(
            self.name,
            schema_of(*TABLE_SCHEMAS[self.earlier_loads], (FIRST_LISTED, DATE)),
        )
        return (
            table.start_from(table_path(data_dir, self.earlier_loads))
            if data_dir
            else table
        )

    def extend(
        self, table: StoredTable, find_new_rows: NewRowFinder, prepared: DataFrame
    ) -> Counter[str]:
        """Append new rows and return the whole table's row counts by ``first_listed`` date ("" for seed rows).

        The counts and the maximum id are committed with the rows. They are recomputed with a table scan only if
        another job made the last change.
        """
        has_current_stats = table.notes.get("tallied_version") == table.version
        counts, max_id = (
            table.notes["tally"] if has_current_stats else self._tally(table.read())
        )
        new_rows = find_new_rows(table.read(), prepared, largest=max_id)
        new_counts, _ = self._tally(new_rows)
        counts = Counter(counts) + new_counts
        if new_counts:
            table.append(
                new_rows,
                tally=[counts, max_id + new_counts.total()],
                tallied_version=table.version + 1,
            )
        return counts

    def new_rows(
        self,
        stored: DataFrame,
        incoming: DataFrame,
        order: Sequence[str],
        largest: int | None,
    ) -> DataFrame:
        """Return the first incoming row for each new key without nulls, assigning the next ids in ``order``.

        Incoming rows are deduplicated map-side before the join with the stored table, so hub airports do not cause
        skew. Only the new rows are then sorted and assigned ids.
        """
        key_columns = list(self.key)
        required_columns = dict.fromkeys(
            name for name in [*self.columns, "dt", *order] if name != self.ids.column
        )
        deduplicated = keep_first(
            incoming.dropna(subset=key_columns).select(*required_columns),
            key_columns,
            order,
        )
        # Use an outer join because Spark would push an anti join down below the aggregation.
        joined = deduplicated.join(
            stored.select(*key_columns, lit(True).alias("is_stored")),
            key_columns,
            "left",
        )
        start_after = stored if largest is None else largest
        with_ids = assign_ids(
            joined.filter("is_stored IS NULL"), order, self.ids, start_after
        )
        return with_ids.select(*self.columns, col("dt").alias(FIRST_LISTED))

    def _tally(self, df: DataFrame) -> tuple[Counter[str], int]:
        aggregates = count("*"), zeroifnull(F.max(extract_id_number(self.ids.column)))
        stats = df.groupBy(FIRST_LISTED).agg(*aggregates).collect()
        return Counter({str(day or ""): n for day, n, _ in stats}), max(
            (max_id for *_, max_id in stats), default=0
        )


AIRPORTS = DimensionTable("airports", "stored_airports", AIRPORT_IDS, AIRPORT_COLUMNS)
ROUTES = DimensionTable("routes", "stored_routes", ROUTE_IDS, ROUTE_COLUMNS)


def new_airports(
    stored: DataFrame, prepared: DataFrame, largest: int | None = None
) -> DataFrame:
    """Return the new airports in the prepared list rows. Within each list, departures get ids before arrivals."""
    *list_order, row_order = LOAD_ORDER
    # An airport appears many times per list. Deduplicating by hash aggregation is cheaper than sorting.
    grouped = unpivot_airports(prepared, LOAD_ORDER).groupBy(
        *AIRPORT_COLUMNS, *list_order, "side"
    )
    incoming = grouped.agg(F.min(row_order).alias(row_order))
    return AIRPORTS.new_rows(
        stored, incoming, [*list_order, "side", row_order], largest
    )


def new_routes(
    stored: DataFrame, prepared: DataFrame, largest: int | None = None
) -> DataFrame:
    """Return the new routes in the prepared list rows."""
    *list_order, row_order = LOAD_ORDER
    incoming = prepared.groupBy(*ROUTE_COLUMNS, *list_order).agg(
        F.min(row_order).alias(row_order)
    )
    return ROUTES.new_rows(stored, incoming, LOAD_ORDER, largest)


def flag_new(df: DataFrame) -> DataFrame:
    """Replace ``first_listed`` with ``is_new``, which is true for rows added from a list and false for seed rows."""
    return df.withColumn("is_new", isnotnull(FIRST_LISTED)).drop(FIRST_LISTED)


def publish_dimension(table: StoredTable, new_rows: DataFrame) -> int:
    """Rewrite the table with ``new_rows`` added, export that version as CSV under its path, and return its row count."""
    table.replace(union_by_name(table.read(), new_rows))
    current = table.read().drop(FIRST_LISTED)
    write_csv(current, f"{table.path}/csv/version={table.version}")
    row_count = current.count()
    log.info("%s now holds %d rows", table.path, row_count)
    return row_count


def load_airports(
    lists: DataFrame, carriers: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load new airports from the flight lists into the airport dimension, and return the table."""
    return _load_dimension(
        AIRPORTS.open(warehouse), new_airports, lists, carriers, warehouse
    )


def load_routes(
    lists: DataFrame, carriers: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load new routes from the flight lists into the route dimension, and return the table."""
    return _load_dimension(
        ROUTES.open(warehouse), new_routes, lists, carriers, warehouse
    )


def _load_dimension(
    table: StoredTable,
    find_new_rows: NewRowFinder,
    lists: DataFrame,
    carriers: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    run_concurrently(
        warehouse.spark,
        lambda: publish_dimension(
            table, find_new_rows(table.read(), prepare_lists(lists, carriers))
        ),
        lambda: report_missing_lists(lists, carriers, warehouse),
    )
    return table.read()


def airport_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the airport dimension from the stored airports and the lists, assigning the next ids to new airports."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    AIRPORTS.open(warehouse, data_dir)
    return flag_new(
        load_airports(
            *read_tables(spark, data_dir, "flight_list", "carriers"), warehouse
        )
    )


def route_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the route dimension from the stored routes and the lists, assigning the next ids to new routes."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    ROUTES.open(warehouse, data_dir)
    return flag_new(
        load_routes(*read_tables(spark, data_dir, "flight_list", "carriers"), warehouse)
    )
