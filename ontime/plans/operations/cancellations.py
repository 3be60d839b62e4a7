"""Cancellation rates and rebooking options for cancelled flights, which are excluded from all delay rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    min_by,
    struct,
    when,
)

from ontime.functions.clocks import MINUTES_PER_DAY, time_of_minute
from ontime.operators.journeys import TRIP_KEY, find_earliest_arrivals
from ontime.operators.lookup import lookup_join
from ontime.plans.delays.flights import ROUTE, finished_flights
from ontime.plans.loads.utc import (
    LOCAL_COLUMNS,
    with_airborne_span,
    with_utc_minutes,
    with_zones,
)
from ontime.sources.scratch import materialize
from ontime.sources.tables import read_table, read_tables

# A flight is treated as cancelled if it has not taken off this many days after its flight list date.
CANCELLATION_CUTOFF_DAYS = 2
MIN_TRANSFER_MINUTES = 45


def decided_flights(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per landed or cancelled ``link``, with an ``is_cancelled`` flag.

    ``columns`` come from the flight's first finished record, or from its latest record if none is finished.
    """
    is_finished = isnotnull("landing_time_actual")
    sort_key = struct(
        ~is_finished,
        when(is_finished, col("record_id")).otherwise(bitwise_not("record_id")),
    )
    by_link = records.filter("link IS NOT NULL").groupBy("link")
    statuses = by_link.agg(
        min_by(struct(*columns), sort_key).alias("record"),
        bool_or(is_finished).alias("landed"),
        bool_or(isnotnull("departure_time_actual")).alias("took_off"),
        bool_or(datediff("fetched_at", "dt") >= CANCELLATION_CUTOFF_DAYS).alias(
            "overdue"
        ),
    )
    landed_or_cancelled = statuses.filter("landed OR overdue AND NOT took_off")
    return landed_or_cancelled.selectExpr(
        "link", "record.*", "NOT landed AS is_cancelled"
    )


def compute_cancellation_rates(records: DataFrame) -> DataFrame:
    """Compute flown and cancelled flight counts and the cancellation rate per carrier and route."""
    by_carrier_route = decided_flights(records, ["corp", *ROUTE]).groupBy(
        "corp", *ROUTE
    )
    return by_carrier_route.agg(
        count_if(~col("is_cancelled")).alias("flown"),
        count_if("is_cancelled").alias("cancelled"),
        (count_if("is_cancelled") / count("*")).alias("cancel_rate"),
    )


def find_best_rebookings(
    records: DataFrame, zones: DataFrame, min_transfer: int = MIN_TRANSFER_MINUTES
) -> DataFrame:
    """Find the earliest arrival, its minimum leg count and its delay for each cancelled flight.

    Itineraries use only flights that operated and start at or after the planned take-off. All three values are
    null if the planned times are missing or no itinerary exists.
    """
    planned_cols = {"departure_estimate_utc": "start", "arrival_estimate_utc": "due"}
    cancelled = decided_flights(records, ["corp", *ROUTE, *LOCAL_COLUMNS]).filter(
        "is_cancelled"
    )
    cancelled_utc = with_utc_minutes(
        with_zones(cancelled, zones), list(planned_cols)
    ).withColumnsRenamed(planned_cols)
    trips = materialize(
        cancelled_utc.select("link", "corp", "due", *ROUTE, "start").toDF(
            "link", "corp", "due", *TRIP_KEY
        )
    )

    spans = with_airborne_span(finished_flights(records), zones)
    legs = materialize(
        spans.select(*ROUTE, "takeoff", "landing").toDF(
            "stop", "next_stop", "departure", "arrival"
        )
    )
    valid_legs = legs.filter(
        expr("arrival - departure").between(1, MINUTES_PER_DAY)
    ).dropna()
    arrivals = find_earliest_arrivals(
        trips.dropna(subset=["due", *TRIP_KEY]), valid_legs, min_transfer
    )

    rebooking = struct(
        time_of_minute("arrival").alias("arrival_utc"),
        "legs",
        expr("bigint(arrival - due)").alias("delay"),
    )
    rebooked = lookup_join(trips, arrivals, TRIP_KEY).withColumn(
        "answer", when(isnotnull("due"), rebooking)
    )
    return rebooked.withColumnsRenamed(dict(zip(TRIP_KEY, ROUTE))).select(
        "link", "corp", *ROUTE, "answer.*"
    )


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation rate per carrier and route."""
    return compute_cancellation_rates(read_table(spark, data_dir, "flight_info"))


def rebooking_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-case arrival delay after rebooking for each cancelled flight."""
    return find_best_rebookings(
        *read_tables(spark, data_dir, "flight_info", "airport_zones")
    )
