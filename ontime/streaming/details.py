"""Streaming jobs that maintain each flight's current detail record and the daily delay rates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, when

from ontime.functions.clocks import on_days
from ontime.operators.columns import union_by_name
from ontime.operators.dedup import deduplicate_by_id
from ontime.plans.delays.flights import (
    LATE_THRESHOLD_MINUTES,
    finished_flights,
    filter_finished_records,
    compute_late_rates,
    with_landing_delay,
)
from ontime.schemas import BOOLEAN, DATE, DETAIL_FIELDS, DOUBLE, INT, LONG, schema_of
from ontime.session import run_concurrently
from ontime.sources.warehouse import Warehouse
from ontime.streaming.job import StreamJob
from ontime.streaming.link_days import LinkedBatch, with_link_days

_RECORD_FIELDS = [("record_id", LONG), "corp", ("dt", DATE)]

CURRENT_DETAILS = schema_of(*_RECORD_FIELDS, *DETAIL_FIELDS, ("finished", BOOLEAN))
LANDINGS = schema_of(
    *_RECORD_FIELDS, "link", "landing_time_estimate", "landing_time_actual"
)
DAILY_RATES = schema_of(
    "corp",
    ("dt", DATE),
    ("flights", LONG),
    ("late_flights", LONG),
    ("late_rate", DOUBLE),
    ("max_delay", INT),
)


class CurrentDetails(StreamJob):
    """Upserts each flight's first finished record, falling back to its latest. Quarantines records with a null link."""

    name = "current_details"
    inputs = {"flight_info": ["record_id", "corp", "dt", *DETAIL_FIELDS]}

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = warehouse.table(self.name, CURRENT_DETAILS, day="dt")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_link_days(stream, "dt")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = LinkedBatch.of(batch_df)
        linked_df = batch.rows.filter("link IS NOT NULL").withColumn(
            "finished", isnotnull("landing_time_actual")
        )
        unlinked_df = deduplicate_by_id(batch.rows.filter("link IS NULL"), "record_id")
        priority_order = [
            when(col("finished"), col("record_id")).asc_nulls_last(),
            desc("record_id"),
        ]
        run_concurrently(
            self.warehouse.spark,
            lambda: batch.firsts_in(self.table, linked_df, priority_order).commit(),
            lambda: self.warehouse.quarantine(
                "unlinked_records", unlinked_df, ["record_id"]
            ),
        )

    def result(self) -> DataFrame:
        return self.table.read()


class DailyDelayRates(StreamJob):
    """Maintains each carrier's daily late rate, recomputing only the days affected by each batch."""

    name = "daily_delay_rates"
    inputs = {"flight_info": LANDINGS.names}

    def __init__(self, warehouse: Warehouse, late_after: int = LATE_THRESHOLD_MINUTES):
        super().__init__(warehouse)
        self.late_after = late_after
        self.landings = warehouse.table(f"state/{self.name}", LANDINGS, day="dt")
        self.rates = warehouse.table(self.name, DAILY_RATES)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_link_days(filter_finished_records(stream), "dt")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = LinkedBatch.of(batch_df)
        # A flight can move to another day. Store the affected days in the commit metadata, because a retried
        # batch could no longer determine the flight's previous partition.
        if self.landings.notes.get("batch") != batch_id:
            changes = batch.changes_to(self.landings, batch.rows, finished_flights)
            if not changes.days:
                return
            changes.commit(batch=batch_id, touched=list(map(str, changes.days)))
        affected_days = [
            date.fromisoformat(day) for day in self.landings.notes["touched"]
        ]
        flights_df = with_landing_delay(
            self.landings.read(affected_days), self.late_after
        )
        rates_df = compute_late_rates(
            flights_df, ["corp", "dt"], F.max("delay").alias("max_delay")
        )
        self.rates.replace(
            union_by_name(
                self.rates.read().filter(~on_days("dt", affected_days)), rates_df
            ).hint("rebalance")
        )

    def result(self) -> DataFrame:
        return self.rates.read()


def stream_detail_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's current detail record, using a streaming upsert that replaces unfinished records."""
    return CurrentDetails.over_history(spark, data_dir)


def stream_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the detail records and return each carrier's daily late rate."""
    return DailyDelayRates.over_history(spark, data_dir)
