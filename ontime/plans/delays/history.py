"""Delays over time: trends, streaks and timetable changes. All reports use the output of ``timed_flights``."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    isnotnull,
    lead,
    sequence,
    struct,
    try_divide,
    unix_date,
)

from ontime.functions.clocks import is_clock_time
from ontime.operators.ordering import with_run_number
from ontime.plans.delays.flights import (
    FLIGHT_NUMBER_KEY,
    compute_late_rates,
    read_timed_flights,
)
from ontime.sources.scratch import materialize

_FLIGHT_ORDER = ["dt", "link"]


def compute_daily_trend(flights: DataFrame) -> DataFrame:
    """Compute gap-filled daily counts per carrier, with current and previous rolling 7-day late rates."""
    carrier_window = Window.partitionBy("corp").orderBy(unix_date("dt"))

    def rolling_late_rate(start_offset: int, end_offset: int) -> Column:
        frame = carrier_window.rangeBetween(start_offset, end_offset)
        return try_divide(
            F.sum("late_flights").over(frame), F.sum("flights").over(frame)
        )

    daily_rates = compute_late_rates(flights, ["corp", "dt"])
    date_ranges = daily_rates.withColumn(
        "until", coalesce(date_sub(lead("dt").over(carrier_window), 1), "dt")
    )
    gap_filled = date_ranges.withColumn(
        "day", explode(sequence("dt", "until"))
    ).selectExpr(
        "corp",
        "day AS dt",
        "if(day = dt, flights, 0) AS flights",
        "if(day = dt, late_flights, 0) AS late_flights",
    )
    return gap_filled.withColumns(
        {
            "week_rate": rolling_late_rate(-6, 0),
            "previous_week_rate": rolling_late_rate(-13, -7),
        }
    )


def find_late_streaks(flights: DataFrame, min_flights: int = 2) -> DataFrame:
    """Find streaks of at least ``min_flights`` consecutive late flights per flight number."""
    eligible_flights = flights.filter("flight_no IS NOT NULL").select(
        *FLIGHT_NUMBER_KEY, *_FLIGHT_ORDER, "delay", "is_late"
    )
    late_flights = with_run_number(
        eligible_flights, FLIGHT_NUMBER_KEY, _FLIGHT_ORDER, "is_late", "run"
    ).filter("is_late")
    streaks = late_flights.groupBy(*FLIGHT_NUMBER_KEY, "run").agg(
        F.min(struct(*_FLIGHT_ORDER))["link"].alias("first_link"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        count("*").alias("flights"),
        F.sum("delay").alias("total_delay"),
    )
    return streaks.filter(col("flights") >= min_flights).drop("run")


def build_timetable_versions(flights: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each flight number's scheduled takeoff time, with a late rate per version."""
    scheduled_col = "departure_time_estimate"
    scheduled_flights = flights.filter(
        isnotnull("flight_no") & is_clock_time(scheduled_col)
    )
    projected = scheduled_flights.select(
        *FLIGHT_NUMBER_KEY, *_FLIGHT_ORDER, scheduled_col, "is_late"
    )
    runs = with_run_number(
        projected, FLIGHT_NUMBER_KEY, _FLIGHT_ORDER, scheduled_col, "run"
    )
    version = col("run").cast("int").alias("version")
    versions = materialize(
        compute_late_rates(
            runs,
            [*FLIGHT_NUMBER_KEY, version, scheduled_col],
            F.min("dt").alias("valid_from"),
        )
    )
    next_versions = versions.selectExpr(
        *FLIGHT_NUMBER_KEY, "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(
        next_versions.filter("version > 0"), [*FLIGHT_NUMBER_KEY, "version"], "left"
    ).select(
        *FLIGHT_NUMBER_KEY,
        "version",
        scheduled_col,
        "valid_from",
        "valid_to",
        "flights",
        "late_flights",
        "late_rate"
    )


def delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current and previous rolling 7-day late rates per carrier and day."""
    return compute_daily_trend(read_timed_flights(spark, data_dir))


def late_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streaks of consecutive late landings per flight number."""
    return find_late_streaks(read_timed_flights(spark, data_dir))


def schedule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late rate per flight number and timetable version, to show whether rescheduling helped."""
    return build_timetable_versions(read_timed_flights(spark, data_dir))
