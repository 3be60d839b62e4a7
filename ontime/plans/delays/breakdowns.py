"""Delay breakdowns by airport, time of week, aircraft, distance and flight phase."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    expr,
    grouping_id,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from ontime.functions.airports import distance_km
from ontime.functions.clocks import parse_clock_hour, page_date
from ontime.operators.columns import unpivot
from ontime.plans.delays.flights import (
    DELAY_COLUMNS,
    DESTINATION,
    LATE_THRESHOLD_MINUTES,
    ORIGIN,
    ROUTE,
    delay_at,
    build_late_aggregates,
    compute_late_rates,
    mean_delay,
    read_flights,
    read_timed_flights,
    with_all_delays,
)
from ontime.schemas import LANDING, TAKEOFF
from ontime.sources.scratch import materialize

SHORT_HAUL_LIMIT_KM = 1500
MEDIUM_HAUL_LIMIT_KM = 4000

PATTERN_FEATURES = ["corp", "flight_type", *ROUTE, "hour"]


def compute_airport_rates(
    flights: DataFrame, late_threshold: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Compute take-off and landing late rates per airport from completed flights."""
    directions = {
        "departure": [ORIGIN, delay_at(TAKEOFF)],
        "arrival": [DESTINATION, delay_at(LANDING)],
    }
    movements = unpivot(
        flights, [], "direction", ["airport_code", "delay"], directions
    ).dropna()
    flagged = movements.withColumn("is_late", col("delay") > late_threshold)
    return flagged.groupBy("airport_code", "direction").agg(
        *build_late_aggregates("movements"), mean_delay()
    )


def compute_weekday_hour_rates(flights: DataFrame) -> DataFrame:
    """Compute late rates of timed flights by local weekday (Monday is 1) and scheduled take-off hour.

    The weekday or hour is null if it cannot be parsed.
    """
    weekday = (F.weekday(page_date("departure_date")) + 1).alias("weekday")
    return compute_late_rates(
        flights,
        [weekday, parse_clock_hour("departure_time_estimate").alias("hour")],
        mean_delay(),
    )


def compute_aircraft_distance_rates(flights: DataFrame) -> DataFrame:
    """Compute late rates of timed flights by aircraft type and distance band (short, medium, long or unknown)."""
    km = col("km")
    band = (
        when(km.isNull(), "unknown")
        .when(km < SHORT_HAUL_LIMIT_KM, "short")
        .when(km < MEDIUM_HAUL_LIMIT_KM, "medium")
        .otherwise("long")
    )
    with_distance = flights.withColumn("km", distance_km("fly_distance"))
    return compute_late_rates(
        with_distance, ["flight_type", band.alias("band")], avg(km).alias("mean_km")
    )


def compute_phase_delays(flights: DataFrame) -> DataFrame:
    """Sum the minutes lost or gained per carrier and flight phase, over completed flights with no missing times."""
    phases = {
        "gate_minutes": "gate_out_delay",
        "taxi_out_minutes": "takeoff_delay - gate_out_delay",
        "air_minutes": "landing_delay - takeoff_delay",
        "taxi_in_minutes": "gate_in_delay - landing_delay",
        "total_minutes": "gate_in_delay",
    }
    valid_flights = with_all_delays(flights).dropna(subset=list(DELAY_COLUMNS))
    sums = (F.sum(expr(delay_expr)).alias(name) for name, delay_expr in phases.items())
    return valid_flights.groupBy("corp").agg(F.count("*").alias("flights"), *sums)


def find_frequent_late_patterns(
    flights: DataFrame,
    max_features: int = 3,
    min_flights: int = 20,
    min_support: float = 0.001,
    min_lift: float = 1.5,
) -> DataFrame:
    """Find frequent ``PATTERN_FEATURES`` combinations with a late rate at least ``min_lift`` times the overall rate.

    Timed flights are pre-aggregated by all features, so only those counts are expanded into grouping sets.
    """
    with_hour = flights.withColumn("hour", parse_clock_hour("departure_time_estimate"))
    counts = materialize(
        compute_late_rates(with_hour, PATTERN_FEATURES).drop("late_rate")
    )
    total_flights, total_late = counts.agg(
        zeroifnull(F.sum("flights")), zeroifnull(F.sum("late_flights"))
    ).first()
    subsets = [
        list(subset)
        for size in range(1, max_features + 1)
        for subset in combinations(PATTERN_FEATURES, size)
    ]
    grouped = counts.groupingSets(subsets, *PATTERN_FEATURES).agg(
        F.sum("flights").alias("flights"),
        F.sum("late_flights").alias("late_flights"),
        bit_count(grouping_id()).alias("open_traits"),
    )
    count = col("flights")
    late = col("late_flights")
    has_no_null_keys = sum(
        isnull(feature).cast("int") for feature in PATTERN_FEATURES
    ) == col("open_traits")
    lift = try_divide(late * float(total_flights), count * float(total_late))
    is_frequent = (count >= min_flights) & (
        try_divide(count, lit(total_flights)) >= min_support
    )
    patterns = grouped.filter(has_no_null_keys & is_frequent & (lift >= min_lift))
    return patterns.select(
        *PATTERN_FEATURES,
        count,
        late,
        (late / count).alias("late_rate"),
        lift.alias("lift")
    )


def delay_rate_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report take-off and landing late rates by airport."""
    return compute_airport_rates(read_flights(spark, data_dir))


def delay_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late rates by local weekday and scheduled take-off hour."""
    return compute_weekday_hour_rates(read_timed_flights(spark, data_dir))


def delay_by_aircraft_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late rates by aircraft type for short-, medium- and long-haul flights."""
    return compute_aircraft_distance_rates(read_timed_flights(spark, data_dir))


def delay_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's delay by flight phase: gate, taxi-out, airborne and taxi-in."""
    return compute_phase_delays(read_flights(spark, data_dir))


def delay_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report combinations of carrier, aircraft, airports and hour with unusually high late rates."""
    return find_frequent_late_patterns(read_timed_flights(spark, data_dir))
