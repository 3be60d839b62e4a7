"""Late rates by carrier, flight number and route. The reports use the output of ``timed_flights``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping,
    when,
    zeroifnull,
)

from ontime.operators.dedup import keep_first, keep_top_n
from ontime.operators.lookup import lookup_join
from ontime.plans.delays.flights import (
    FLIGHT_NUMBER_KEY,
    LATE_THRESHOLD_MINUTES,
    ORIGIN,
    ROUTE,
    build_late_aggregates,
    compute_late_rates,
    mean_delay,
    filter_known_routes,
    read_timed_flights,
    with_landing_delay,
)
from ontime.plans.pages.details import classify_detail_pages, quarantine_invalid_pages
from ontime.session import run_concurrently
from ontime.sources.scratch import materialize
from ontime.sources.tables import read_table
from ontime.sources.warehouse import Warehouse


def compute_carrier_rates(flights: DataFrame) -> DataFrame:
    """Compute each carrier's late rate, overall mean delay and mean delay of late flights."""
    mean_late_delay = avg(when(col("is_late"), col("delay"))).alias("mean_late_delay")
    return compute_late_rates(flights, ["corp"], mean_delay(), mean_late_delay)


def compute_flight_number_rates(flights: DataFrame) -> DataFrame:
    """Compute each flight number's late rate and rank within its carrier. Ties share a rank.

    The ranking window runs over a carrier's distinct rates, so it stays small even with many flight numbers.
    """
    flight_number_rates = materialize(
        compute_late_rates(flights, FLIGHT_NUMBER_KEY, mean_delay())
    )
    lower_rates_window = (
        Window.partitionBy("corp")
        .orderBy("late_rate")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (zeroifnull(F.sum("count").over(lower_rates_window)) + 1).alias(
        "rank_in_carrier"
    )
    ranks = (
        flight_number_rates.groupBy("corp", "late_rate")
        .count()
        .select("corp", "late_rate", rank)
    )
    return lookup_join(flight_number_rates, ranks, ["corp", "late_rate"])


def count_by_route_and_carrier(flights: DataFrame) -> DataFrame:
    """Count late flights per route and carrier, adding ``route_flights``, ``route_late`` and ``route_carriers``."""
    route_window = Window.partitionBy(*ROUTE)
    return compute_late_rates(
        filter_known_routes(flights), [*ROUTE, "corp"]
    ).withColumns(
        {
            "route_carriers": count("*").over(route_window),
            "route_flights": F.sum("flights").over(route_window),
            "route_late": F.sum("late_flights").over(route_window),
        }
    )


def compute_route_rates(flights: DataFrame) -> DataFrame:
    """Compute each carrier's late rate per route and the combined rate of the other carriers on that route."""
    others_late_rate = expr(
        "try_divide(route_late - late_flights, route_flights - flights)"
    )
    return (
        count_by_route_and_carrier(flights)
        .withColumn("others_late_rate", others_late_rate)
        .drop("route_flights", "route_late")
    )


def compute_multilevel_rates(flights: DataFrame) -> DataFrame:
    """Compute late rates overall and by carrier, flight number and route in one pass, using grouping sets."""
    level = (
        when(grouping("corp") == 1, "all")
        .when(grouping("flight_no") == 0, "flight")
        .when(grouping(ORIGIN) == 0, "route")
        .otherwise("carrier")
    )
    keys = [*FLIGHT_NUMBER_KEY, *ROUTE]
    grouped = flights.groupingSets(
        [[], ["corp"], FLIGHT_NUMBER_KEY, ["corp", *ROUTE]], *keys
    )
    rates = grouped.agg(level.alias("level"), *build_late_aggregates())
    return rates.select("level", *keys, "flights", "late_flights", "late_rate")


def find_most_punctual_flights(
    flights: DataFrame, top_n: int = 3, min_flights: int = 10
) -> DataFrame:
    """Find each route's ``top_n`` flight numbers by lowest late rate, requiring at least ``min_flights`` flights."""
    flight_number_rates = compute_late_rates(
        filter_known_routes(flights).filter("flight_no IS NOT NULL"),
        [*ROUTE, *FLIGHT_NUMBER_KEY],
    )
    candidates = flight_number_rates.filter(col("flights") >= min_flights)
    top_ranked = keep_top_n(
        candidates,
        ROUTE,
        ["late_rate", desc("flights"), *FLIGHT_NUMBER_KEY],
        top_n,
        "place",
    )
    return top_ranked.select(
        *ROUTE, "place", *FLIGHT_NUMBER_KEY, "flights", "late_flights", "late_rate"
    )


def compute_smoothed_rates(flights: DataFrame, prior_flights: int = 20) -> DataFrame:
    """Smooth each flight number's late rate by adding ``prior_flights`` pseudo-observations at its carrier's rate."""
    flight_number_counts = materialize(
        compute_late_rates(flights, FLIGHT_NUMBER_KEY).drop("late_rate")
    )
    carrier_rates = flight_number_counts.groupBy("corp").agg(
        (F.sum("late_flights") / F.sum("flights")).alias("carrier_rate")
    )
    smoothed_rate = (col("late_flights") + prior_flights * col("carrier_rate")) / (
        col("flights") + prior_flights
    )
    return lookup_join(
        flight_number_counts.filter("flight_no IS NOT NULL"), carrier_rates, ["corp"]
    ).withColumn("risk", smoothed_rate)


def report_rates_from_pages(
    pages: DataFrame, warehouse: Warehouse, late_after: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Compute and save carrier late rates directly from detail pages, with the page count after each step."""
    required_columns = [
        "page_id",
        "corp",
        "link",
        "status",
        "html",
        "landing_time_estimate",
        "landing_time_actual",
    ]
    classified = materialize(classify_detail_pages(pages).select(*required_columns))
    flights = with_landing_delay(
        keep_first(classified.filter("status = 'ok'"), ["link"], ["page_id"]),
        late_after,
    )
    report = (
        classified.groupBy("corp")
        .agg(
            count("*").alias("pages"), count_if(col("status") == "ok").alias("ok_pages")
        )
        .join(compute_late_rates(flights, ["corp"]), "corp", "left")
        .fillna(0, ["flights", "late_flights"])
    )
    saved_report, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.save("reports/carrier_rates_from_pages", report),
        lambda: quarantine_invalid_pages(classified, warehouse),
    )
    return saved_report


def delay_rate_by_carrier(
    spark: SparkSession, data_dir: str, late_after: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Report the late rate of each carrier's finished flights. This is the primary report."""
    return compute_carrier_rates(read_timed_flights(spark, data_dir, late_after))


def delay_rate_by_flight(
    spark: SparkSession, data_dir: str, late_after: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Rank each carrier's flight numbers by late rate."""
    return compute_flight_number_rates(read_timed_flights(spark, data_dir, late_after))


def delay_rate_by_route(
    spark: SparkSession, data_dir: str, late_after: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Compare each carrier's late rate with that of the other carriers on the same route."""
    return compute_route_rates(read_timed_flights(spark, data_dir, late_after))


def delay_rate_levels(
    spark: SparkSession, data_dir: str, late_after: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Report late rates overall and by carrier, flight number and route."""
    return compute_multilevel_rates(read_timed_flights(spark, data_dir, late_after))


def lowest_risk_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three most punctual flight numbers on each route, for travellers."""
    return find_most_punctual_flights(read_timed_flights(spark, data_dir))


def flight_risk_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each flight number's risk of landing late, with shrinkage toward the carrier rate for small samples."""
    return compute_smoothed_rates(read_timed_flights(spark, data_dir))


def pages_to_delay_rates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report carrier late rates from raw detail pages, with counts showing how many pages were dropped."""
    pages = read_table(spark, data_dir, "detail_pages")
    return report_rates_from_pages(pages, Warehouse.at(spark, warehouse_dir))
