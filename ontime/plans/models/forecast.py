"""Forecast each carrier's daily late rate one week ahead."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    date_diff,
    expr,
    least,
    lit,
    try_divide,
    weekday,
    zeroifnull,
)

from ontime.operators.columns import unpivot
from ontime.plans.delays.flights import compute_late_rates, timed_flights
from ontime.plans.models.training import is_coming, report_metrics
from ontime.sources.scratch import materialize
from ontime.sources.tables import read_table
from ontime.sources.warehouse import Warehouse

HALF_LIFE_DAYS = 28
# Prior strength: the history needed for a carrier or weekday estimate to have the same weight as the global rate.
PRIOR_FLIGHTS = 60
PRIOR_WEEKS = 52


def with_forecast(carrier_days: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``forecast_rate`` to rows keyed by ``corp`` and ``dt``, using historical daily late counts per carrier.

    The forecast is the carrier's exponentially weighted late rate multiplied by a weekday seasonality factor.
    Both estimates are shrunk toward the global rate, which is also the fallback for carriers without history.
    """
    age_days = date_diff(history.agg(F.max("dt")).scalar(), "dt")
    weighted = history.withColumns(
        {"weight": F.pow(0.5, age_days / HALF_LIFE_DAYS), "weekday": weekday("dt")}
    )
    late_count = expr("sum(weight * late_flights)")
    flight_count = expr("sum(weight * flights)")
    global_rate = lit(
        weighted.agg(coalesce(late_count / flight_count, lit(0.5))).first()[0]
    )
    level = (late_count + PRIOR_FLIGHTS * global_rate) / (flight_count + PRIOR_FLIGHTS)
    num_weeks = count_distinct("dt")
    weekday_effect = (
        (try_divide(late_count, flight_count * global_rate) - 1)
        * num_weeks
        / (num_weeks + PRIOR_WEEKS)
    )
    joined = (
        carrier_days.withColumn("weekday", weekday("dt"))
        .join(weighted.groupBy("corp").agg(level.alias("level")), "corp", "left")
        .join(
            weighted.groupBy("weekday").agg(weekday_effect.alias("surplus")),
            "weekday",
            "left",
        )
    )
    forecast = least(
        coalesce("level", global_rate) * (1 + zeroifnull("surplus")), lit(1.0)
    )
    return joined.select(*carrier_days.columns, forecast.alias("forecast_rate"))


def forecast_last_week(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Forecast the test period from earlier days and report the error against a global late rate baseline."""
    daily_rates = materialize(
        compute_late_rates(timed_flights(records), ["corp", "dt"]).withColumn(
            "is_coming", is_coming(records)
        )
    )
    train = daily_rates.filter("NOT is_coming")
    test = daily_rates.filter("is_coming").select("corp", "dt", "flights", "late_rate")
    forecasts = materialize(with_forecast(test, train))
    with_baseline = forecasts.withColumn(
        "past_share", train.selectExpr("sum(late_flights) / sum(flights)").scalar()
    )
    predictors = {"model": ["forecast_rate"], "past_late_share": ["past_share"]}
    rates = unpivot(
        with_baseline, ["flights", "late_rate"], "predictor", ["rate"], predictors
    )
    error = expr("sum(flights * pow(rate - late_rate, 2)) / sum(flights)").alias(
        "weighted_squared_error"
    )
    report_metrics(
        rates.groupBy("predictor").agg(F.sum("flights").alias("flights"), error),
        "forecast",
        warehouse,
    )
    return forecasts


def daily_delay_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the forecast and actual late rate for each carrier and day of the last week."""
    return forecast_last_week(
        read_table(spark, data_dir, "flight_info"), Warehouse.at(spark, warehouse_dir)
    )
