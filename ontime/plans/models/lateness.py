"""Predict the probability that a flight lands late from features available before departure."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, lit, try_divide

from ontime.operators.columns import unpivot
from ontime.operators.ordering import with_running_totals
from ontime.plans.models.training import (
    SCHEDULE_FEATURES,
    fit_late_classifier,
    report_metrics,
    save_and_reload_model,
    split_by_time,
)
from ontime.sources.scratch import materialize
from ontime.sources.tables import read_table
from ontime.sources.warehouse import Warehouse


def with_late_probability(flights: DataFrame, model: PipelineModel) -> DataFrame:
    """Score flights with a saved model. The input must contain the ``SCHEDULE_FEATURES`` columns."""
    probability = vector_to_array("probability")[1].alias("late_probability")
    return model.transform(flights).select(*flights.columns, probability)


def compute_classification_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC and mean squared error of ``probability`` against ``is_late`` for each ``predictor``."""
    class_counts = expr("count_if(is_late) AS late"), expr(
        "count_if(NOT is_late) AS punctual"
    )
    scores = predictions.groupBy("predictor", "probability").agg(*class_counts)
    ranked = with_running_totals(
        scores, ["predictor"], ["probability"], {"punctual_so_far": col("punctual")}
    )
    concordant_pairs = expr("sum(late * (punctual_so_far - punctual / 2))")
    squared_errors = expr(
        "sum(late * pow(1 - probability, 2) + punctual * pow(probability, 2))"
    )
    flight_count = expr("sum(late + punctual)")
    return ranked.groupBy("predictor").agg(
        flight_count.alias("flights"),
        try_divide(concordant_pairs, expr("double(sum(late)) * sum(punctual)")).alias(
            "area_under_roc"
        ),
        (squared_errors / flight_count).alias("mean_squared_error"),
    )


def predict_lateness(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit and save the model, score the test set, and report metrics against a historical late rate baseline.

    If the training set is empty, every flight gets a probability of 0.5.
    """
    train, test = split_by_time(records)
    baseline_rate = train.agg(avg(col("is_late").cast("double"))).first()[0]
    if baseline_rate is None:
        return test.select("link", "is_late", lit(0.5).alias("late_probability"))
    model = save_and_reload_model(
        PipelineModel(fit_late_classifier(train, SCHEDULE_FEATURES)),
        "lateness",
        warehouse,
    )
    scored = materialize(
        with_late_probability(test, model).select("link", "is_late", "late_probability")
    )
    predictors = {
        "model": ["late_probability"],
        "past_late_share": [lit(baseline_rate)],
    }
    predictions = unpivot(scored, ["is_late"], "predictor", ["probability"], predictors)
    report_metrics(
        compute_classification_metrics(predictions), "lateness_model", warehouse
    )
    return scored


def late_flight_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the predicted probability of landing late and the actual outcome for each flight of the last week."""
    return predict_lateness(
        read_table(spark, data_dir, "flight_info"), Warehouse.at(spark, warehouse_dir)
    )
