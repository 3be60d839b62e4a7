"""Delay durations: percentiles, long delays and outliers. All reports use the output of ``timed_flights``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    greatest,
    lit,
    percentile_approx,
    when,
)

from ontime.operators.columns import unpivot
from ontime.operators.lookup import Salting, lookup_join
from ontime.operators.percentiles import (
    FREQUENCY,
    build_histogram,
    histogram_percentile,
)
from ontime.plans.delays.flights import (
    FLIGHT_NUMBER_KEY,
    LATE_THRESHOLD_MINUTES,
    ROUTE,
    filter_known_routes,
    read_timed_flights,
)
from ontime.sources.scratch import materialize

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_carrier_percentiles(flights: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and exact percentiles of each carrier's delays."""
    histogram = build_histogram(flights, ["corp"], "delay")
    return histogram.groupBy("corp").agg(
        F.sum(FREQUENCY).alias("flights"),
        F.min("delay").alias("min_delay"),
        *(
            histogram_percentile("delay", quantile).alias(name)
            for name, quantile in PERCENTILES.items()
        ),
        F.max("delay").alias("max_delay"),
    )


def estimate_route_percentiles(
    flights: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate delay percentiles using one sketch per route, with a relative rank error of at most ``rank_error``."""
    approx_percentiles = percentile_approx(
        "delay", list(PERCENTILES.values()), round(1 / rank_error)
    )
    route_stats = (
        filter_known_routes(flights)
        .groupBy(*ROUTE)
        .agg(count("*").alias("flights"), approx_percentiles.alias("points"))
    )
    return route_stats.withColumns(
        {name: get("points", index) for index, name in enumerate(PERCENTILES)}
    ).drop("points")


def long_delays(
    flights: DataFrame, thresholds: Sequence[int] = (60, 120, 240)
) -> DataFrame:
    """Compute the count, rate and mean excess of delays at or above each threshold, per carrier and route."""
    aggregates = [count("*").alias("flights")]
    metrics_by_threshold = {}
    for threshold in thresholds:
        excess = when(col("delay") >= threshold, col("delay") - threshold)
        count_col = f"count_{threshold}"
        mean_col = f"mean_{threshold}"
        aggregates += [count(excess).alias(count_col), avg(excess).alias(mean_col)]
        metrics_by_threshold[threshold] = [
            "flights",
            count_col,
            col(count_col) / col("flights"),
            mean_col,
        ]
    route_stats = filter_known_routes(flights).groupBy("corp", *ROUTE).agg(*aggregates)
    metric_names = ["flights", "long_delays", "long_rate", "mean_excess"]
    return unpivot(
        route_stats, ["corp", *ROUTE], "threshold", metric_names, metrics_by_threshold
    )


def find_delay_outliers(
    flights: DataFrame, min_flights: int = 10, min_score: float = 5
) -> DataFrame:
    """Find flights more than ``min_score`` median absolute deviations (MAD) from their route's median delay."""
    route_flights = materialize(
        filter_known_routes(flights).select("link", "corp", *ROUTE, "delay")
    )
    median = histogram_percentile("delay", 0.5).over(Window.partitionBy(*ROUTE))
    deviation = col("delay") - col("route_median")
    route_stats = (
        build_histogram(route_flights, ROUTE, "delay")
        .withColumn("route_median", median)
        .groupBy(*ROUTE, "route_median")
        .agg(
            histogram_percentile(F.abs(deviation), 0.5).alias("route_spread"),
            F.sum(FREQUENCY).alias("flights"),
        )
        .filter(col("flights") >= min_flights)
        .drop("flights")
    )
    score = deviation / greatest("route_spread", lit(1))
    flights_with_stats = lookup_join(
        route_flights,
        route_stats,
        ROUTE,
        "inner",
        Salting.of(route_flights, ROUTE, "link"),
    )
    return flights_with_stats.withColumn("score", score).filter(
        F.abs("score") > min_score
    )


def compute_required_padding(
    flights: DataFrame,
    on_time_target: float = 0.85,
    min_flights: int = 10,
    late_after: int = LATE_THRESHOLD_MINUTES,
) -> DataFrame:
    """Find flight numbers that miss the target on-time rate, with the minimum number of minutes to add to
    the scheduled landing time to meet it.
    """
    keys = [*FLIGHT_NUMBER_KEY, *ROUTE]
    histogram = build_histogram(
        filter_known_routes(flights).filter("flight_no IS NOT NULL"), keys, "delay"
    )
    window = Window.partitionBy(*keys)
    delay = col("delay")
    flight_count = F.sum(FREQUENCY)
    delay_cdf = histogram.withColumn(
        "covered", flight_count.over(window.orderBy(delay)) / flight_count.over(window)
    )
    flight_number_stats = delay_cdf.groupBy(*keys).agg(
        flight_count.alias("flights"),
        (F.sum(when(delay > late_after, col(FREQUENCY))) / flight_count).alias(
            "late_rate"
        ),
        (F.min(when(col("covered") >= on_time_target, delay)) - late_after).alias(
            "minutes_to_add"
        ),
    )
    return flight_number_stats.filter(
        (col("flights") >= min_flights) & (col("minutes_to_add") > 0)
    )


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minimum, maximum, exact median and upper percentiles of each carrier's landing delays."""
    return compute_carrier_percentiles(read_timed_flights(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report low-cost approximate delay percentiles per route, with a bounded rank error."""
    return estimate_route_percentiles(read_timed_flights(spark, data_dir))


def long_delay_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often delays reach one, two and four hours per carrier and route, for insurers."""
    return long_delays(read_timed_flights(spark, data_dir))


def timetable_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minutes of schedule padding each below-target flight number needs for an 85% on-time rate."""
    return compute_required_padding(read_timed_flights(spark, data_dir))


def delay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delay outliers per route, which indicate incidents or data errors."""
    return find_delay_outliers(read_timed_flights(spark, data_dir))
