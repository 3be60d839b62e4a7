"""Attribute each carrier's lateness to timetable, airport, aircraft and inbound delay factors."""

from itertools import combinations
from math import comb

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, try_divide, weekday, zeroifnull

from ontime.functions.clocks import parse_clock_hour
from ontime.operators.columns import unpivot
from ontime.plans.delays.flights import (
    ROUTE,
    delay_at,
    compute_late_rates,
    read_timed_flights,
)
from ontime.plans.models.training import fit_late_classifier
from ontime.plans.operations.knock_on import with_inbound
from ontime.schemas import TAKEOFF
from ontime.sources.scratch import materialize

# Maps each factor to its feature columns.
FACTORS = {
    "timetable": ["hour", "weekday", "planned_turnaround"],
    "airport": ROUTE,
    "aircraft": ["flight_type"],
    "inbound": ["inbound_lateness"],
}
_FEATURES = [
    "corp",
    *(feature for features in FACTORS.values() for feature in features),
]

# Inclusive upper bounds, in minutes, of the planned turnaround and inbound delay buckets.
TURNAROUND_BUCKET_BOUNDS = [60, 90, 120, 180]
INBOUND_DELAY_BUCKET_BOUNDS = [0, 15, 30, 60, 120]


def with_factor_features(flights: DataFrame) -> DataFrame:
    """Return ``is_late``, the carrier and all ``FACTORS`` features for each timed flight."""
    derived_cols = {
        "hour": parse_clock_hour("departure_time_estimate").cast("string"),
        "weekday": weekday("dt").cast("string"),
        "takeoff_delay": delay_at(TAKEOFF),
    }
    paired = with_inbound(
        flights.withColumns(derived_cols),
        "is_late",
        "flight_type",
        *ROUTE,
        *derived_cols,
    )
    bucket_cols = {
        "planned_turnaround": _bucketize(
            F.expr("ground_minutes + inbound_delay - takeoff_delay"),
            TURNAROUND_BUCKET_BOUNDS,
        ),
        "inbound_lateness": _bucketize(
            F.col("inbound_delay"), INBOUND_DELAY_BUCKET_BOUNDS
        ),
    }
    return paired.withColumns(bucket_cols).select("is_late", *_FEATURES)


def explain_lateness(flights: DataFrame) -> DataFrame:
    """Compute each factor's contribution to the probability of a late flight, per carrier.

    A single logistic regression is fitted on all timed flights. Each flight's risk is then decomposed into
    ``base_risk``, the carrier's risk with every factor at its global mean, and one Shapley value per factor.
    ``added_risk`` is a factor's mean Shapley value, so the four factors and the base sum to the carrier's
    modelled late rate. ``swing`` is the mean absolute Shapley value, and ``share`` is the factor's fraction
    of the total swing.
    """
    features = materialize(with_factor_features(flights))
    scored = materialize(
        _with_log_odds(compute_late_rates(features, _FEATURES), features)
    )

    def weighted_mean(expr: str) -> Column:
        return F.expr(f"sum(flights * {expr}) / sum(flights)")

    means = scored.agg(
        *(zeroifnull(weighted_mean(factor)) for factor in FACTORS)
    ).first()
    centred = scored.withColumns(
        {
            "base": F.col("base") + sum(means),
            **{name: F.col(name) - mean for name, mean in zip(FACTORS, means)},
        }
    )
    shapley_values = centred.selectExpr(
        "*", *(f"{_build_shapley_sql(factor)} AS {factor}_value" for factor in FACTORS)
    )
    carriers = shapley_values.groupBy("corp").agg(
        F.sum("flights").alias("flights"),
        weighted_mean("late_rate").alias("late_rate"),
        weighted_mean(_build_risk_sql()).alias("base_risk"),
        *(
            weighted_mean(f"{factor}_value").alias(f"{factor}_added")
            for factor in FACTORS
        ),
        *(
            weighted_mean(f"abs({factor}_value)").alias(f"{factor}_swing")
            for factor in FACTORS
        ),
    )
    total_swing = sum(F.col(f"{factor}_swing") for factor in FACTORS)
    metrics = {
        name: [
            f"{name}_added",
            f"{name}_swing",
            try_divide(f"{name}_swing", total_swing),
        ]
        for name in FACTORS
    }
    id_cols = ["corp", "flights", "late_rate", "base_risk"]
    return unpivot(
        carriers, id_cols, "factor", ["added_risk", "swing", "share"], metrics
    )


def _with_log_odds(aggregated: DataFrame, flights: DataFrame) -> DataFrame:
    """Add the carrier-only log odds as ``base``, plus one column per factor with its log-odds contribution.

    The model is linear in the features and ignores nulls, so masking some features isolates the effect of the rest.
    """
    if flights.isEmpty():
        return aggregated.withColumns({name: lit(0.0) for name in ["base", *FACTORS]})
    model = PipelineModel(fit_late_classifier(flights, _FEATURES))
    scored = aggregated.withColumn("traits", struct(*_FEATURES))
    for name, feature_cols in {"base": [], **FACTORS}.items():
        masked = {
            col: F.expr(f"traits.{col}" if col in feature_cols else "string(NULL)")
            for col in _FEATURES[1:]
        }
        log_odds = vector_to_array("rawPrediction")[1] - (
            F.col("base") if feature_cols else 0
        )
        scored = model.transform(scored.withColumns(masked)).select(
            *scored.columns, log_odds.alias(name)
        )
    # If all flights have the same label, the log odds are infinite and every factor's contribution is set to zero.
    return scored.drop("traits").fillna(0.0, list(FACTORS))


def _bucketize(minutes: Column, upper_bounds: list[int]) -> Column:
    return sum((minutes > bound).cast("int") for bound in upper_bounds).cast("string")


def _build_risk_sql(*factors: str) -> str:
    return f"1 / (1 + exp(-({' + '.join(['base', *factors])})))"


def _build_shapley_sql(factor: str) -> str:
    """Build SQL for a factor's Shapley value: its marginal risk averaged over all factor orderings."""
    other_factors = [name for name in FACTORS if name != factor]
    return " + ".join(
        f"({_build_risk_sql(*subset, factor)} - {_build_risk_sql(*subset)}) / {len(FACTORS) * comb(len(other_factors), size)}"
        for size in range(len(FACTORS))
        for subset in combinations(other_factors, size)
    )


def delay_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timetable, airport, aircraft and inbound delay contributions to each carrier's lateness risk."""
    return explain_lateness(read_timed_flights(spark, data_dir))
