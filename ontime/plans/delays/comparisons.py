"""Carrier comparisons that account for route mix and sampling error. All operate on timed flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    percentile,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from ontime.operators.lookup import lookup_join
from ontime.operators.ordering import with_running_totals
from ontime.plans.delays.flights import (
    FLIGHT_NUMBER_KEY,
    ROUTE,
    compute_late_rates,
    filter_known_routes,
    read_timed_flights,
)
from ontime.plans.delays.rates import count_by_route_and_carrier
from ontime.sources.scratch import materialize


def compute_route_adjusted_rates(flights: DataFrame) -> DataFrame:
    """Compute each carrier's ratio of observed to expected late flights, based on each route's average late rate."""
    routes = count_by_route_and_carrier(flights)
    carriers = routes.groupBy("corp").agg(
        F.sum("flights").alias("flights"),
        F.sum("late_flights").alias("late_flights"),
        expr("sum(if(route_carriers > 1, flights, 0))").alias("shared_flights"),
        expr("sum(flights * (route_late / route_flights))").alias("expected_late"),
    )
    return carriers.withColumn(
        "late_ratio", try_divide("late_flights", "expected_late")
    )


def run_pairwise_z_tests(
    flights: DataFrame, min_flights: int = 5, critical_z: float = 1.96
) -> DataFrame:
    """Run a two-proportion z-test on the late rates of each pair of carriers on a route.

    The self-join uses one row per route and carrier, so the number of pairs does not grow with flight volume.
    """
    rates = compute_late_rates(filter_known_routes(flights), [*ROUTE, "corp"]).filter(
        col("flights") >= min_flights
    )
    rates_a, rates_b = (
        rates.toDF(
            *ROUTE, f"corp_{side}", f"flights_{side}", f"late_{side}", f"rate_{side}"
        )
        for side in "ab"
    )
    pooled_rate = expr("(late_a + late_b) / (flights_a + flights_b)")
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * expr("1 / flights_a + 1 / flights_b")
    )
    z_score = col("z_score")
    better_carrier = when(z_score < -critical_z, col("corp_a")).when(
        z_score > critical_z, col("corp_b")
    )
    return (
        rates_a.join(rates_b, ROUTE)
        .filter("corp_a < corp_b")
        .withColumn("z_score", try_divide(expr("rate_a - rate_b"), standard_error))
        .withColumn("better", better_carrier)
        .select(
            *ROUTE,
            "corp_a",
            "corp_b",
            "flights_a",
            "flights_b",
            "rate_a",
            "rate_b",
            "z_score",
            "better",
        )
    )


def bootstrap_rate_intervals(
    flights: DataFrame, confidence: float = 0.95, num_resamples: int = 2000
) -> DataFrame:
    """Compute a cluster bootstrap confidence interval for each carrier's late rate.

    Whole days are resampled because weather affects whole days, so flights are pre-aggregated by carrier and date.
    Draws are hashes of the carrier, resample and draw index, so results are deterministic across clusters and retries.
    """
    daily = compute_late_rates(flights, ["corp", "dt"])
    carriers = daily.groupBy("corp").agg(
        count("*").alias("days"),
        (F.sum("late_flights") / F.sum("flights")).alias("late_rate"),
        sort_array(collect_list(struct("flights", "late_flights"))).alias("counts"),
    )
    sampled_day = expr("counts[int(pmod(xxhash64(corp, resample, turn), days))]")
    tail_prob = (1 - confidence) / 2
    return (
        carriers.withColumn("resample", explode(sequence(lit(1), lit(num_resamples))))
        .repartition(
            flights.sparkSession.sparkContext.defaultParallelism, "corp", "resample"
        )
        .withColumn("turn", explode(sequence(lit(1), "days")))
        .withColumn("drawn", sampled_day)
        .groupBy("corp", "days", "late_rate", "resample")
        .agg(expr("sum(drawn.late_flights) / sum(drawn.flights) AS rate"))
        .groupBy("corp", "days", "late_rate")
        .agg(percentile("rate", [tail_prob, 1 - tail_prob]).alias("bounds"))
        .selectExpr(
            "corp",
            "days",
            "late_rate",
            "bounds[0] AS rate_low",
            "bounds[1] AS rate_high",
        )
    )


def find_top_delay_contributors(
    flights: DataFrame, target_share: float = 0.8
) -> DataFrame:
    """Return each carrier's top flight numbers by delay minutes, until they cumulatively reach ``target_share``."""
    late = flights.filter("is_late AND flight_no IS NOT NULL")
    flight_delays = materialize(
        late.groupBy(*FLIGHT_NUMBER_KEY).agg(
            count("*").alias("late_flights"), F.sum("delay").alias("lost_minutes")
        )
    )
    amounts = {"place": lit(1), "lost_so_far": col("lost_minutes")}
    ranked = with_running_totals(
        flight_delays, ["corp"], [desc("lost_minutes"), "flight_no"], amounts
    )
    totals = flight_delays.groupBy("corp").agg(F.sum("lost_minutes").alias("all_lost"))
    top_flights = lookup_join(ranked, totals, ["corp"]).filter(
        expr("(lost_so_far - lost_minutes) / all_lost") < target_share
    )
    return top_flights.selectExpr(
        *FLIGHT_NUMBER_KEY,
        "place",
        "late_flights",
        "lost_minutes",
        "lost_so_far / all_lost AS cumulative_share",
    )


def route_adjusted_carrier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's late flights against the number expected for its route mix."""
    return compute_route_adjusted_rates(read_timed_flights(spark, data_dir))


def carrier_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether late rates differ significantly between each pair of carriers on a route."""
    return run_pairwise_z_tests(read_timed_flights(spark, data_dir))


def delay_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a 95% confidence interval for each carrier's late rate, accounting for day-to-day variation."""
    return bootstrap_rate_intervals(read_timed_flights(spark, data_dir))


def priority_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the flight numbers each carrier should prioritise: those that account for 80% of its delay minutes."""
    return find_top_delay_contributors(read_timed_flights(spark, data_dir))
