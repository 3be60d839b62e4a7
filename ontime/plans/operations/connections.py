"""Missed connection rates for planned transfers between flights of the same carrier."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide, zeroifnull

from ontime.operators.columns import union_by_name
from ontime.operators.timeline import TIME_BUCKET, get_time_bucket, explode_time_buckets
from ontime.plans.delays.flights import (
    DESTINATION,
    ORIGIN,
    delay_at,
    landing_minute,
    read_flights,
    takeoff_minute,
)
from ontime.schemas import LANDING, TAKEOFF
from ontime.sources.scratch import materialize

_HUB_KEY = ["corp", "airport_code"]


def count_missed_connections(
    flights: DataFrame,
    min_layover: int = 60,
    max_layover: int = 180,
    transfer_minutes: int = 45,
) -> DataFrame:
    """Count planned and missed connections per carrier and airport.

    A connection is a pair of finished flights with a planned layover in the given range. It is missed if the
    actual layover is shorter than ``transfer_minutes``.

    The number of pairs is quadratic in a hub's traffic, so they are counted without being materialized. Arrivals
    with the same planned minute (a slot) connect to the same departures. A running total over each slot, ordered
    by actual time, counts the departures that left before each arrival's passengers were ready to board.
    """
    flight_times = materialize(
        flights.select(
            "corp",
            ORIGIN,
            DESTINATION,
            takeoff_minute().alias("takeoff"),
            landing_minute().alias("landing"),
            delay_at(TAKEOFF).alias("takeoff_delay"),
            delay_at(LANDING).alias("landing_delay"),
        )
    )
    planned_takeoff = expr("takeoff - takeoff_delay")
    planned_landing = expr("landing - landing_delay")
    ready_minute = col("landing") + transfer_minutes
    arrivals = _count_movements(
        flight_times.select("corp", DESTINATION, planned_landing, ready_minute),
        "slot",
        "arrivals",
    )
    departures = _count_movements(
        flight_times.select("corp", ORIGIN, planned_takeoff, "takeoff"),
        "planned",
        "departures",
    )

    slot_window = Window.partitionBy(*_HUB_KEY, "slot")
    preceding_window = slot_window.orderBy("minute").rangeBetween(
        Window.unboundedPreceding, -1
    )
    pair_counts = union_by_name(
        arrivals,
        _count_departures_by_slot(departures, arrivals, min_layover, max_layover),
    ).select(
        *_HUB_KEY,
        (col("arrivals") * F.sum("departures").over(slot_window)).alias("connections"),
        (
            col("arrivals") * zeroifnull(F.sum("departures").over(preceding_window))
        ).alias("missed"),
    )
    # Invalid dates can make a flight connect to itself. Subtract these self-pairs from the counts above.
    in_range = (planned_takeoff - planned_landing).between(min_layover, max_layover)
    self_pair_corrections = flight_times.filter(
        (col(ORIGIN) == col(DESTINATION)) & in_range
    ).select(
        "corp",
        col(ORIGIN).alias("airport_code"),
        lit(-1).alias("connections"),
        (-(col("takeoff") < ready_minute).cast("int")).alias("missed"),
    )
    return (
        union_by_name(pair_counts, self_pair_corrections)
        .groupBy(*_HUB_KEY)
        .agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
        .filter("connections > 0")
        .withColumn("missed_rate", try_divide("missed", "connections"))
    )


def _count_movements(
    movements: DataFrame, planned_col: str, count_col: str
) -> DataFrame:
    """Count movements by carrier, airport, planned minute and actual minute."""
    keys = [*_HUB_KEY, planned_col, "minute"]
    return (
        movements.toDF(*keys).dropna().groupBy(*keys).agg(count("*").alias(count_col))
    )


def _count_departures_by_slot(
    departures: DataFrame, arrivals: DataFrame, min_layover: int, max_layover: int
) -> DataFrame:
    """Count the connecting departures for each arrival slot by actual departure minute.

    Join fan-out is bounded regardless of traffic: each row matches at most one slot per minute of the layover range.
    """
    bucket_width = max_layover - min_layover + 1
    slot, planned = col("slot"), col("planned")
    slots = explode_time_buckets(
        arrivals.select(*_HUB_KEY, slot).distinct(),
        slot + min_layover,
        slot + max_layover,
        bucket_width,
    )
    return (
        departures.withColumn(TIME_BUCKET, get_time_bucket(planned, bucket_width))
        .join(slots, [*_HUB_KEY, TIME_BUCKET])
        .filter((planned - slot).between(min_layover, max_layover))
        .groupBy(*_HUB_KEY, "slot", "minute")
        .agg(F.sum("departures").alias("departures"))
    )


def connection_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of planned connections that would have been missed, per carrier and airport."""
    return count_missed_connections(read_flights(spark, data_dir))
