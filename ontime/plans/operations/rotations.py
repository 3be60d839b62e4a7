"""Reconstruct aircraft rotations from the flight schedule and identify tight turnarounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr

from ontime.functions.clocks import MINUTES_PER_DAY, time_of_minute
from ontime.operators.columns import unpivot
from ontime.operators.graph import find_roots
from ontime.operators.ordering import with_lag, with_running_totals
from ontime.plans.delays.flights import (
    DESTINATION,
    LATE_THRESHOLD_MINUTES,
    ORIGIN,
    ROUTE,
    delay_at,
    read_flights,
)
from ontime.plans.loads.utc import with_airborne_span
from ontime.plans.operations.knock_on import MIN_GROUND_MINUTES, STATION_KEY
from ontime.schemas import LANDING, TAKEOFF
from ontime.sources.scratch import materialize
from ontime.sources.tables import read_table

# An aircraft parked for longer than this starts a new rotation.
MAX_PARKED_MINUTES = MINUTES_PER_DAY
# Time required between landing and takeoff in normal operations.
REQUIRED_TURNAROUND_MINUTES = 60


def build_rotations(
    flights: DataFrame, zones: DataFrame, late_after: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Assign each completed flight a ``leg`` number and a ``rotation``, identified by its first flight's link.

    Each flight has at most one predecessor and one successor. A turnaround is ``planned_too_short`` if its
    scheduled ground time is below the required minimum, regardless of actual times. It is ``squeezed`` if the
    scheduled time was sufficient but an inbound delay reduced it below the minimum. A flight with an unknown
    aircraft type, times or time zones forms a single-leg rotation.
    """
    flight_cols = ["link", "corp", "flight_type", "flight_no", *ROUTE]
    delays = delay_at(TAKEOFF).alias("takeoff_delay"), delay_at(LANDING).alias(
        "landing_delay"
    )
    legs = materialize(
        with_airborne_span(flights, zones).select(
            *flight_cols, "takeoff", "landing", *delays
        )
    )
    linked_legs = materialize(legs.join(_match_turnarounds(legs), "link", "left"))
    roots = find_roots(
        linked_legs.selectExpr("link AS node", "previous_link AS parent")
    )
    rotation_legs = linked_legs.join(
        roots.selectExpr("node AS link", "root AS rotation", "depth + 1 AS leg"), "link"
    )
    is_too_short = col("planned_ground_minutes") < REQUIRED_TURNAROUND_MINUTES
    is_squeezed = ~is_too_short & (
        expr("planned_ground_minutes - inbound_delay") < REQUIRED_TURNAROUND_MINUTES
    )
    return rotation_legs.select(
        "rotation",
        "leg",
        *flight_cols,
        time_of_minute("takeoff").alias("takeoff_utc"),
        time_of_minute("landing").alias("landing_utc"),
        "previous_link",
        "planned_ground_minutes",
        "ground_minutes",
        "inbound_delay",
        "takeoff_delay",
        is_too_short.alias("planned_too_short"),
        is_squeezed.alias("squeezed"),
    )


def _match_turnarounds(legs: DataFrame) -> DataFrame:
    """Match departures one-to-one with earlier arrivals at the same station, using scheduled times.

    Matching is LIFO: each departure uses the most recently available aircraft, so a missing flight affects only
    its own turnaround. As in bracket matching, a running count of aircraft on the ground gives the stack depth,
    and each arrival pairs with the next departure at that depth. Pairs whose actual ground time is out of range
    are dropped.
    """
    planned_takeoff = expr("takeoff - takeoff_delay")
    planned_landing = expr("landing - landing_delay")
    has_valid_times = expr("landing - takeoff").between(1, MINUTES_PER_DAY) & (
        planned_takeoff < planned_landing
    )
    movements = {
        1: [
            DESTINATION,
            planned_landing + MIN_GROUND_MINUTES,
            "landing",
            "landing_delay",
        ],
        -1: [ORIGIN, planned_takeoff, "takeoff", "takeoff_delay"],
    }
    value_cols = ["airport", "due", "minute", "delay"]
    events = unpivot(
        legs.filter(has_valid_times),
        ["link", "corp", "flight_type"],
        "change",
        value_cols,
        movements,
    ).dropna()
    order_by = ["due", desc("change"), "link"]
    ground_counts = with_running_totals(
        events, STATION_KEY, order_by, {"on_ground": col("change")}
    )
    events_with_depth = ground_counts.selectExpr(
        "*",
        "on_ground + int(change < 0) AS height",
        "struct(link, minute, delay) AS event",
    )
    matched = with_lag(
        events_with_depth, [*STATION_KEY, "height"], order_by, "event", "inbound"
    ).filter("change < 0")
    turnarounds = matched.selectExpr(
        "link",
        "inbound.link AS previous_link",
        "int((minute - delay) - (inbound.minute - inbound.delay)) AS planned_ground_minutes",
        "int(minute - inbound.minute) AS ground_minutes",
        "inbound.delay AS inbound_delay",
    )
    return turnarounds.filter(
        col("ground_minutes").between(MIN_GROUND_MINUTES, MAX_PARKED_MINUTES)
    )


def compute_tight_turnaround_stats(rotations: DataFrame) -> DataFrame:
    """Count turnarounds per carrier and airport, with the count and rate of tight turnarounds by cause.

    Lost minutes are the sum of the positive takeoff delays following those turnarounds.
    """
    agg_exprs = [
        agg_expr
        for cause in ["planned_too_short", "squeezed"]
        for agg_expr in [
            f"count_if({cause}) AS {cause}",
            f"count_if({cause}) / count(*) AS {cause}_rate",
            f"sum(if({cause}, greatest(takeoff_delay, 0), 0)) AS {cause}_lost_minutes",
        ]
    ]
    by_station = rotations.filter("previous_link IS NOT NULL").groupBy(
        "corp", col(ORIGIN).alias("airport_code")
    )
    return by_station.agg(count("*").alias("turnarounds"), *map(expr, agg_exprs))


def aircraft_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain all flights into per-aircraft rotations and flag tight turnarounds."""
    return build_rotations(
        read_flights(spark, data_dir), read_table(spark, data_dir, "airport_zones")
    )


def tight_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tight turnarounds caused by scheduling or inbound delays, per carrier and airport."""
    return compute_tight_turnaround_stats(aircraft_rotations(spark, data_dir))
