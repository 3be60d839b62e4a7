"""Delay propagation between consecutive flights of the same aircraft."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, isnotnull, last, lit, struct, when

from ontime.operators.columns import union_by_name
from ontime.operators.dedup import keep_top_n
from ontime.operators.graph import find_roots
from ontime.operators.lookup import Salting, lookup_join
from ontime.operators.timeline import TIME_BUCKET, get_time_bucket, explode_time_buckets
from ontime.plans.delays.flights import (
    DESTINATION,
    LATE_THRESHOLD_MINUTES,
    ORIGIN,
    ROUTE,
    landing_minute,
    read_timed_flights,
    takeoff_minute,
)
from ontime.sources.scratch import materialize

# Assumed minimum and maximum ground time, in minutes, between consecutive flights of an aircraft.
MIN_GROUND_MINUTES = 30
MAX_GROUND_MINUTES = 360

# The source pages have no tail numbers, so aircraft are matched by carrier, type and airport.
STATION_KEY = ["corp", "flight_type", "airport"]


def with_inbound(
    flights: DataFrame,
    *extra_cols: str,
    min_ground: int = MIN_GROUND_MINUTES,
    max_ground: int = MAX_GROUND_MINUTES
) -> DataFrame:
    """Match each timed flight to the latest other arrival at its station within the allowed ground time.

    Returns ``link``, ``corp``, ``delay`` and ``extra_cols``, plus ``inbound_link``, ``inbound_delay`` and
    ``ground_minutes``. Ties between arrivals in the same minute are broken by the lowest link.
    """
    required_cols = dict.fromkeys(
        ["link", "corp", "delay", "flight_type", *ROUTE, *extra_cols]
    )
    flight_times = materialize(
        flights.select(
            *required_cols,
            takeoff_minute().alias("takeoff"),
            landing_minute().alias("landing"),
        )
    )
    arrivals = flight_times.withColumn("airport", col(DESTINATION)).select(
        *STATION_KEY, "landing", "link", "delay"
    )
    departures = flight_times.withColumns(
        {"airport": col(ORIGIN), "minute": col("takeoff") - min_ground}
    )
    join_keys = [*STATION_KEY, "minute"]
    cutoffs = departures.select(*join_keys).dropna().distinct()
    candidates = _asof_join_arrivals(
        arrivals.dropna(), cutoffs, max_ground - min_ground
    )
    # Exclude self-matches: invalid dates can make a flight land at its own origin before it takes off.
    candidate = when(col("latest.link") == col("link"), col("runner_up")).otherwise(
        col("latest")
    )
    inbound = when(col("takeoff") - candidate["landing"] <= max_ground, candidate)
    return lookup_join(
        departures,
        candidates,
        join_keys,
        salting=Salting.of(departures, join_keys, "link"),
    ).select(
        "link",
        "corp",
        "delay",
        *extra_cols,
        inbound["link"].alias("inbound_link"),
        inbound["delay"].alias("inbound_delay"),
        (col("takeoff") - inbound["landing"]).cast("int").alias("ground_minutes"),
    )


def _asof_join_arrivals(
    arrivals: DataFrame, cutoffs: DataFrame, lookback_minutes: int
) -> DataFrame:
    """Find the ``latest`` and second-latest (``runner_up``) arrival at each station as of each cutoff ``minute``.

    Each window partition covers one station and day, with at most two arrivals and one cutoff per minute.
    Arrivals are also replicated into any day that starts within ``lookback_minutes`` after they land.
    """
    landing = col("landing")
    top_arrivals = keep_top_n(arrivals, [*STATION_KEY, "landing"], ["link"], 2, "place")
    events = union_by_name(
        explode_time_buckets(top_arrivals, landing, landing + lookback_minutes).select(
            *STATION_KEY,
            TIME_BUCKET,
            landing.alias("minute"),
            "place",
            struct("link", "delay", landing).alias("arrival"),
        ),
        cutoffs.withColumns(
            {TIME_BUCKET: get_time_bucket(col("minute")), "place": lit(0)}
        ),
    )
    station_window = Window.partitionBy(*STATION_KEY, TIME_BUCKET).orderBy(
        "minute", desc("place")
    )
    preceding_window = station_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_arrival = when(isnotnull("arrival"), col("latest"))
    return (
        events.withColumn(
            "latest", last("arrival", ignorenulls=True).over(preceding_window)
        )
        .withColumn(
            "runner_up", last(previous_arrival, ignorenulls=True).over(preceding_window)
        )
        .filter("arrival IS NULL AND latest IS NOT NULL")
        .select(*STATION_KEY, "minute", "latest", "runner_up")
    )


def trace_late_chains(
    paired_flights: DataFrame, late_threshold: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Trace each late flight from ``with_inbound`` through late inbound flights to the root of its delay chain."""
    parent = when(col("inbound_delay") > late_threshold, col("inbound_link"))
    late_flights = materialize(
        paired_flights.filter(col("delay") > late_threshold).select(
            col("link").alias("node"), parent.alias("parent"), "delay"
        )
    )
    traced = find_roots(late_flights)
    root_delays = late_flights.filter("parent IS NULL").selectExpr(
        "node AS root", "delay AS root_delay"
    )
    tree_stats = (
        traced.groupBy("root")
        .agg(count("*").alias("tree_flights"))
        .join(root_delays, "root")
    )
    return lookup_join(
        traced, tree_stats, ["root"], salting=Salting.of(traced, ["root"], "node")
    ).selectExpr(
        "node AS link", "root AS root_link", "depth", "root_delay", "tree_flights"
    )


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight with its most likely inbound flight and the delays of both."""
    return with_inbound(read_timed_flights(spark, data_dir))


def delay_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root flight of each late flight's delay chain."""
    return trace_late_chains(knock_on_delays(spark, data_dir))
