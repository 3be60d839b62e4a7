"""Regression models, in minutes, for an airborne flight's landing delay and an upcoming flight's delay buffer."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    percentile,
    percentile_approx,
)

from ontime.operators.columns import unpivot
from ontime.plans.delays.flights import delay_at
from ontime.plans.models.training import (
    SCHEDULE_FEATURES,
    fit_ridge_regression,
    report_metrics,
    save_and_reload_model,
    split_by_time,
)
from ontime.schemas import TAKEOFF
from ontime.sources.scratch import materialize
from ontime.sources.tables import read_table
from ontime.sources.warehouse import Warehouse

# Fraction of flights winsorised in each tail, so that outliers from incorrect times do not distort the fit.
_TAIL_FRACTION = 0.05
# Lower bound, in minutes, on the expected excess delay used to scale a flight's buffer.
_MIN_SCALE = 1


def fit_landing_model(train: DataFrame) -> PipelineModel:
    """Fit a model for ``predicted_delay``: the take-off delay plus the expected in-flight change in delay."""
    delay_change = expr("delay - takeoff_delay")
    bounds = train.agg(
        percentile(delay_change, [_TAIL_FRACTION, 1 - _TAIL_FRACTION])
    ).first()[0]
    if bounds is None:
        return PipelineModel(
            [_build_sql_transformer("double(takeoff_delay) AS predicted_delay")]
        )
    stages = fit_ridge_regression(
        train, SCHEDULE_FEATURES, _clip(delay_change, *bounds)
    )
    return PipelineModel(
        [
            *stages,
            _build_sql_transformer("takeoff_delay + prediction AS predicted_delay"),
        ]
    )


def predict_landing_delays(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit and save the landing model, score the test set, and report metrics against a take-off delay baseline."""
    split = split_by_time(records, delay_at(TAKEOFF).alias("takeoff_delay"))
    train, test = (flights.filter("takeoff_delay IS NOT NULL") for flights in split)
    model = save_and_reload_model(fit_landing_model(train), "landing_delay", warehouse)
    scored = materialize(
        model.transform(test).select(
            "link", "takeoff_delay", "delay", "predicted_delay"
        )
    )
    residuals = _compute_residuals(
        scored, model=col("predicted_delay"), takeoff_delay=col("takeoff_delay")
    )
    metrics = count("*").alias("flights"), avg(F.abs("miss")).alias(
        "mean_absolute_error"
    )
    report_metrics(
        residuals.groupBy("predictor").agg(*metrics), "landing_delay_model", warehouse
    )
    return scored


def fit_buffer_model(train: DataFrame, safety: float) -> PipelineModel:
    """Fit a model for ``buffer_minutes``, the ``safety`` quantile of the delay of similar flights.

    A single flight number has too few samples to estimate a tail quantile. Its mean excess over the median delay
    is much more stable, so the model learns that as a scale and converts it to a buffer with one global factor.
    A factor calibrated on the training set is optimistic, so it is floored at the value that gives an average
    flight the global delay quantile as its buffer.
    """
    quantiles = train.agg(percentile("delay", [0.5, safety])).first()[0]
    if quantiles is None:
        return PipelineModel([_build_sql_transformer("0D AS buffer_minutes")])
    median, global_buffer = quantiles
    excess = col("delay") - median
    stages = fit_ridge_regression(
        train, SCHEDULE_FEATURES, _clip(excess, 0, global_buffer - median)
    )
    scale = f"greatest(prediction, {_MIN_SCALE})"
    factors = percentile_approx(excess / expr(scale), safety), (
        global_buffer - median
    ) / avg(expr(scale))
    factor = PipelineModel(stages).transform(train).agg(greatest(*factors)).first()[0]
    return PipelineModel(
        [
            *stages,
            _build_sql_transformer(
                f"{median!r}D + {factor!r}D * {scale} AS buffer_minutes"
            ),
        ]
    )


def predict_buffers(
    records: DataFrame, warehouse: Warehouse, safety: float = 0.9
) -> DataFrame:
    """Fit and save the buffer model, score the test set, and report metrics against a constant buffer baseline."""
    train, test = split_by_time(records)
    model = save_and_reload_model(
        fit_buffer_model(train, safety), "delay_buffer", warehouse
    )
    scored = materialize(
        model.transform(test).select("link", "delay", "buffer_minutes")
    )
    with_baseline = scored.withColumn(
        "overall", train.agg(percentile("delay", safety)).scalar()
    )
    residuals = _compute_residuals(
        with_baseline, model=col("buffer_minutes"), one_for_all=col("overall")
    )
    residual = col("miss")
    metrics = residuals.groupBy("predictor").agg(
        count("*").alias("flights"),
        avg((residual <= 0).cast("double")).alias("covered_share"),
        avg(greatest(safety * residual, (safety - 1) * residual)).alias(
            "mean_pinball_loss"
        ),
    )
    report_metrics(metrics, "delay_buffer_model", warehouse)
    return scored


def _build_sql_transformer(select_expr: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {select_expr} FROM __THIS__")


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _compute_residuals(scored: DataFrame, **predictors: Column) -> DataFrame:
    """Return the actual minus the predicted delay, in minutes, for each flight and ``predictor``."""
    residuals = {
        name: [(col("delay") - prediction).cast("double")]
        for name, prediction in predictors.items()
    }
    return unpivot(scored, [], "predictor", ["miss"], residuals)


def landing_delay_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the landing delay predicted at take-off and the actual delay for each flight of the last week."""
    return predict_landing_delays(
        read_table(spark, data_dir, "flight_info"), Warehouse.at(spark, warehouse_dir)
    )


def delay_buffer_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the buffer minutes (predicted 90th percentile delay) for each flight of the last week."""
    return predict_buffers(
        read_table(spark, data_dir, "flight_info"), Warehouse.at(spark, warehouse_dir)
    )
