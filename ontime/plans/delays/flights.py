"""Shared definitions for the delay reports: finished flights, delay columns and the late threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from ontime.functions.clocks import to_epoch_minutes, minutes_between
from ontime.operators.dedup import keep_first
from ontime.schemas import GATE_IN, GATE_OUT, LANDING, TAKEOFF
from ontime.sources.tables import read_table

# A flight is late if it lands more than this many minutes after its scheduled time.
LATE_THRESHOLD_MINUTES = 15

ORIGIN, DESTINATION = ROUTE = ["departure_airport_code", "arrival_airport_code"]
FLIGHT_NUMBER_KEY = ["corp", "flight_no"]

DELAY_COLUMNS = {
    "gate_out_delay": GATE_OUT,
    "takeoff_delay": TAKEOFF,
    "landing_delay": LANDING,
    "gate_in_delay": GATE_IN,
}


def delay_at(event: str) -> Column:
    """Return the delay of a flight event in minutes, or null if its scheduled or actual time is invalid."""
    return minutes_between(f"{event}_estimate", f"{event}_actual")


def takeoff_minute() -> Column:
    """Return the actual takeoff in local wall-clock time, as epoch minutes."""
    return to_epoch_minutes("departure_date", "departure_time_actual")


def landing_minute() -> Column:
    """Return the actual landing in local wall-clock time, as epoch minutes."""
    return to_epoch_minutes("arrival_date", "landing_time_actual")


def filter_finished_records(records: DataFrame) -> DataFrame:
    """Keep detail records that have a link and an actual landing time."""
    return records.filter("link IS NOT NULL AND landing_time_actual IS NOT NULL")


def finished_flights(records: DataFrame) -> DataFrame:
    """Deduplicate finished records by link, keeping the first record and ignoring later crawls."""
    return keep_first(filter_finished_records(records), ["link"], ["record_id"])


def with_landing_delay(
    flights: DataFrame, late_after: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Add the landing ``delay`` and ``is_late``, dropping flights with a null delay."""
    return _with_late_flag(flights.withColumn("delay", delay_at(LANDING)), late_after)


def timed_flights(
    records: DataFrame, late_after: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Return finished flights with their landing ``delay`` and ``is_late``, the input to most reports.

    The delay is computed before deduplication to shuffle one number instead of two time columns.
    """
    return _with_late_flag(
        finished_flights(records.withColumn("delay", delay_at(LANDING))), late_after
    )


def _with_late_flag(flights: DataFrame, late_after: int) -> DataFrame:
    return flights.filter("delay IS NOT NULL").withColumn(
        "is_late", col("delay") > late_after
    )


def with_all_delays(flights: DataFrame) -> DataFrame:
    """Add the gate-out, takeoff, landing and gate-in delay columns."""
    return flights.withColumns(
        {name: delay_at(event) for name, event in DELAY_COLUMNS.items()}
    )


def filter_known_routes(flights: DataFrame) -> DataFrame:
    """Keep flights with a non-null origin and destination."""
    return flights.dropna(subset=ROUTE)


def build_late_aggregates(count_alias: str = "flights") -> list[Column]:
    """Build the total count, late count and late rate aggregates for rows with an ``is_late`` column."""
    total_count = count("*")
    late_count = count_if("is_late")
    return [
        total_count.alias(count_alias),
        late_count.alias(f"late_{count_alias}"),
        (late_count / total_count).alias("late_rate"),
    ]


def compute_late_rates(
    flights: DataFrame, keys: Sequence[Column | str], *extra_aggregates: Column
) -> DataFrame:
    """Compute ``flights``, ``late_flights``, ``late_rate`` and any extra aggregates, grouped by ``keys``."""
    return flights.groupBy(*keys).agg(*build_late_aggregates(), *extra_aggregates)


def mean_delay() -> Column:
    return avg("delay").alias("mean_delay")


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read finished flights from the input directory."""
    return finished_flights(read_table(spark, data_dir, "flight_info"))


def read_timed_flights(
    spark: SparkSession, data_dir: str, late_after: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Read finished flights from the input directory, with their landing ``delay`` and ``is_late``."""
    return timed_flights(read_table(spark, data_dir, "flight_info"), late_after)


def flight_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each finished flight's gate-out, takeoff, landing and gate-in delays."""
    is_late = (col("landing_delay") > LATE_THRESHOLD_MINUTES).alias("is_late")
    flights = with_all_delays(read_flights(spark, data_dir))
    return flights.select("link", "corp", "dt", "flight_no", *DELAY_COLUMNS, is_late)
