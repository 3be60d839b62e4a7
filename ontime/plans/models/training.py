"""Shared model utilities: time-based train/test split, feature extraction, fitting, persistence and reporting.

Feature hashing avoids collecting a vocabulary of airports or flight numbers, and null or unseen values
contribute nothing. Flights with identical features are aggregated into one weighted row before fitting,
so the cost of an optimiser pass scales with the size of the timetable rather than the number of days flown.
"""

import logging
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, date_sub

from ontime.functions.clocks import parse_clock_hour
from ontime.plans.delays.flights import FLIGHT_NUMBER_KEY, ROUTE, timed_flights
from ontime.sources.scratch import materialize
from ontime.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TEST_DAYS = 7

# Features available before departure.
SCHEDULE_FEATURES = ["corp", "flight_type", *ROUTE, "route", "number", "hour"]

# Ridge penalty, expressed as a prior of this many flights with zero effect for each feature value.
PRIOR_FLIGHTS = 30

# Size of the hashed feature vector, independent of data volume. With tens of thousands of routes and flight
# numbers, pass a larger value to the fitting functions to limit hash collisions.
NUM_FEATURES = 1 << 16

# Fitting normally stops at the tolerance. The iteration limit only guards against non-convergence.
_OPTIMISER_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 300,
    "tol": 1e-5,
}


class TrainTestSplit(NamedTuple):
    """Timed flights split into a training set (``past``) and a later test set (``coming``)."""

    past: DataFrame
    coming: DataFrame


def is_coming(records: DataFrame, test_days: int = TEST_DAYS) -> Column:
    """Return whether a row's ``dt`` is in the test period, the last ``test_days`` days of the records."""
    return col("dt") > date_sub(records.agg(F.max("dt")).scalar(), test_days)


def split_by_time(records: DataFrame, *extra_cols: Column) -> TrainTestSplit:
    """Hold out the last ``TEST_DAYS`` days as the test set.

    Both sets include ``link``, ``delay``, ``is_late``, ``SCHEDULE_FEATURES`` and ``extra_cols``.
    """
    derived_cols = {
        "route": concat_ws(" ", *ROUTE),
        "number": concat_ws(" ", *FLIGHT_NUMBER_KEY),
        "hour": parse_clock_hour("departure_time_estimate").cast("string"),
        "is_coming": is_coming(records),
    }
    features = timed_flights(records).withColumns(derived_cols)
    flights = materialize(
        features.select(
            "link", "delay", "is_late", "is_coming", *SCHEDULE_FEATURES, *extra_cols
        )
    )
    return TrainTestSplit(flights.filter("NOT is_coming"), flights.filter("is_coming"))


def fit_late_classifier(
    flights: DataFrame, feature_cols: Sequence[str], num_features: int = NUM_FEATURES
) -> list[Transformer]:
    """Fit an L2-regularised logistic regression of ``is_late`` on string features and return its pipeline stages.

    Requires at least one flight.
    """
    label = col("is_late").cast("double").alias("label")
    samples = materialize(
        flights.groupBy(*feature_cols, label).agg(count("*").alias("weight"))
    )
    total_weight, variance = _compute_label_stats(samples)
    estimator = LogisticRegression(
        family="binomial",
        regParam=PRIOR_FLIGHTS * variance / total_weight,
        **_OPTIMISER_PARAMS,
    )
    return _fit_stages(estimator, samples, feature_cols, num_features)


def fit_ridge_regression(
    flights: DataFrame,
    feature_cols: Sequence[str],
    target: Column,
    num_features: int = NUM_FEATURES,
) -> list[Transformer]:
    """Fit a ridge regression of ``target`` and return pipeline stages that add a ``prediction`` column.

    Requires at least one flight.
    """
    samples = materialize(
        flights.groupBy(*feature_cols).agg(
            avg(target).alias("label"), count("*").alias("weight")
        )
    )
    total_weight, variance = _compute_label_stats(samples)
    # Spark divides the penalty by the standard deviation of the label.
    estimator = LinearRegression(
        solver="l-bfgs",
        regParam=PRIOR_FLIGHTS * variance**0.5 / total_weight,
        **_OPTIMISER_PARAMS,
    )
    return _fit_stages(estimator, samples, feature_cols, num_features)


def save_and_reload_model(
    model: PipelineModel, name: str, warehouse: Warehouse
) -> PipelineModel:
    """Save a model to a new directory under ``models/<name>`` and reload it, so evaluation uses the saved model."""
    model_path = warehouse.path(f"models/{name}/{uuid.uuid4().hex}")
    model.save(model_path)
    log.info("saved the model to %s", model_path)
    return PipelineModel.load(model_path)


def report_metrics(metrics: DataFrame, name: str, warehouse: Warehouse) -> None:
    """Write and log a model's test metrics: one row for the model and one for its baseline."""
    for row in warehouse.save(f"reports/{name}", metrics).collect():
        log.info("%s: %s", name, row.asDict())


def _compute_label_stats(samples: DataFrame) -> tuple[int, float]:
    """Return the total sample weight and the weighted variance of the label."""
    mean = "sum(weight * label) / sum(weight)"
    mean_square = "sum(weight * label * label) / sum(weight)"
    return samples.selectExpr(
        "sum(weight)", f"greatest({mean_square} - pow({mean}, 2), 0)"
    ).first()


def _fit_stages(
    estimator: LogisticRegression | LinearRegression,
    samples: DataFrame,
    feature_cols: Sequence[str],
    num_features: int,
) -> list[Transformer]:
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=num_features
    )
    model = estimator.fit(hasher.transform(samples))
    if model.summary.totalIterations >= estimator.getMaxIter():
        log.warning(
            "the fit stopped after %d iterations without converging",
            estimator.getMaxIter(),
        )
    return [hasher, model]
