"""Streaming jobs that ingest list rows and list pages into the flight list, airport and route tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ontime.operators.columns import share_via_shuffle
from ontime.operators.dedup import deduplicate_by_id
from ontime.plans.loads.dimensions import (
    AIRPORTS,
    ROUTES,
    flag_new,
    new_airports,
    new_routes,
)
from ontime.plans.loads.lists import with_clean_names, with_poll_date
from ontime.plans.pages.lists import ParsedLists, extract_observations_and_rejects
from ontime.schemas import (
    DATE,
    INT,
    LIST_FIELDS,
    LONG,
    ROUTE_COLUMNS,
    TABLE_SCHEMAS,
    TIMESTAMP,
    schema_of,
)
from ontime.session import run_concurrently
from ontime.sources.warehouse import Warehouse
from ontime.streaming.job import StreamJob
from ontime.streaming.link_days import LinkedBatch, with_link_days

_LATEST_FIELDS = ["corp", "flight_no", "flight_type", *ROUTE_COLUMNS]

FIRST_SIGHTINGS = schema_of(
    ("dt", DATE), ("row_id", LONG), "corp", ("query_date", TIMESTAMP), *LIST_FIELDS
)
LIVE_FLIGHTS = schema_of(
    "link",
    *_LATEST_FIELDS,
    ("first_seen", TIMESTAMP),
    ("last_seen", TIMESTAMP),
    ("page_id", LONG),
    ("position", INT)
)


class FirstSightings(StreamJob):
    """Stores the first row per link in arrival order, partitioned by day. Quarantines rows with a null link."""

    name = "first_sightings"
    inputs = {"flight_list": ["row_id", "corp", "query_date", *LIST_FIELDS]}

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = warehouse.table(self.name, FIRST_SIGHTINGS, day="dt")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_link_days(stream, "query_date")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = LinkedBatch.of(batch_df)
        linked_df = with_poll_date(batch.rows.filter("link IS NOT NULL"))
        unlinked_df = deduplicate_by_id(batch.rows.filter("link IS NULL"), "row_id")
        run_concurrently(
            self.warehouse.spark,
            lambda: batch.firsts_in(self.table, linked_df, ["row_id"]).commit(),
            lambda: self.warehouse.quarantine(
                "unlinked_sightings", unlinked_df, ["row_id"]
            ),
        )

    def result(self) -> DataFrame:
        return self.table.read()


class LiveFlights(StreamJob):
    """Parses list pages and upserts each flight's latest observation, with first-seen and last-seen timestamps."""

    name = "live_flights"
    inputs = {"list_pages": TABLE_SCHEMAS["list_pages"].names}

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = warehouse.table(self.name, LIVE_FLIGHTS, day="last_seen")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_link_days(
            share_via_shuffle(extract_observations_and_rejects(stream), "page_id"),
            "query_date",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = LinkedBatch.of(batch_df)
        parsed = ParsedLists.of(batch.rows)
        observations_df = parsed.sightings.withColumnRenamed("query_date", "last_seen")
        updates_df = observations_df.withColumn("first_seen", col("last_seen"))
        run_concurrently(
            self.warehouse.spark,
            lambda: batch.changes_to(
                self.table, updates_df, self._latest_per_link
            ).commit(),
            lambda: parsed.quarantine(self.warehouse),
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("page_id", "position")

    @staticmethod
    def _latest_per_link(observations_df: DataFrame) -> DataFrame:
        latest = F.max(
            struct("last_seen", "page_id", "position", *_LATEST_FIELDS)
        ).alias("latest")
        flights_df = observations_df.groupBy("link").agg(
            F.min("first_seen").alias("first_seen"), latest
        )
        return flights_df.select("link", "first_seen", "latest.*")


class AirportsAndRoutes(StreamJob):
    """Inserts each batch's new airports and routes into the dimension tables. Replaying a batch is a no-op."""

    name = "airports_and_routes"
    inputs = {"flight_list": ["row_id", "query_date", *ROUTE_COLUMNS]}

    @classmethod
    def starting_from(cls, warehouse: Warehouse, data_dir: str | None) -> StreamJob:
        for dimension in (AIRPORTS, ROUTES):
            dimension.open(warehouse, data_dir)
        return cls(warehouse)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # This job includes every carrier, so give them all the same load priority.
        prepared_df = with_clean_names(with_poll_date(batch_df)).withColumn(
            "corp_order", lit(0)
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: AIRPORTS.extend(
                AIRPORTS.open(self.warehouse), new_airports, prepared_df
            ),
            lambda: ROUTES.extend(ROUTES.open(self.warehouse), new_routes, prepared_df),
        )

    def result(self) -> DataFrame:
        return flag_new(AIRPORTS.open(self.warehouse).read())


def stream_list_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the list rows and return each flight's first observation."""
    return FirstSightings.over_history(spark, data_dir)


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and parse the list pages and return each flight's latest observation."""
    return LiveFlights.over_history(spark, data_dir)


def stream_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the list rows into the airport and route dimensions and return the airport table."""
    return AirportsAndRoutes.over_history(spark, data_dir)
