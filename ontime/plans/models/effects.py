"""Estimate carrier and route effects on delay minutes with a two-way ridge regression.

Given the carrier effects, each route effect is a regularised mean, so only the carrier effects need to be solved
for, using the conjugate gradient method. As in Spark's own regressions, only these coefficients, one per carrier,
are collected to the driver. Each iteration runs one aggregation over the routes.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    inline,
    lit,
    struct,
    try_element_at,
)

from ontime.operators.columns import union_by_name
from ontime.operators.ordering import with_row_number
from ontime.plans.delays.flights import ROUTE, filter_known_routes, read_timed_flights
from ontime.sources.scratch import materialize

_MAX_ITERATIONS = 1000


def estimate_carrier_route_effects(
    flights: DataFrame, penalty: float = 20.0, tolerance: float = 0.001
) -> DataFrame:
    """Estimate each carrier's and route's effect on the delay of timed flights, to within ``tolerance`` minutes."""
    totals = count("*").alias("flights"), F.sum("delay").alias("minutes")
    carrier_routes = materialize(
        filter_known_routes(flights).groupBy("corp", *ROUTE).agg(*totals)
    )
    carriers = with_row_number(
        carrier_routes.groupBy("corp").agg(F.sum("flights").alias("flights")),
        ["corp"],
        "number",
    )
    mean_delay = carrier_routes.selectExpr("sum(minutes) / sum(flights)").scalar()
    centred = carrier_routes.withColumn(
        "surplus", col("minutes") - col("flights") * mean_delay
    )
    indexed = centred.join(
        carriers.selectExpr("corp", "int(number - 1) AS carrier"), "corp"
    )
    routes = materialize(
        indexed.groupBy(*ROUTE).agg(
            F.sum("flights").alias("route_flights"),
            F.sum("surplus").alias("route_surplus"),
            collect_list(struct("carrier", "flights", "surplus")).alias("cells"),
        )
    )
    num_carriers = carriers.count()
    regularised_count = col("route_flights") + penalty

    def sum_by_carrier(df: DataFrame, value: Column) -> np.ndarray:
        sums = np.zeros(num_carriers)
        for carrier, total in (
            df.select("*", inline("cells"))
            .groupBy("carrier")
            .agg(F.sum(value))
            .collect()
        ):
            sums[carrier] = total
        return sums

    def matvec(effects: np.ndarray) -> np.ndarray:
        absorbed = routes.withColumn(
            "absorbed", _carrier_effect_minutes(effects) / regularised_count
        )
        coefficient = get(_array_literal(effects), "carrier")
        return penalty * effects + sum_by_carrier(
            absorbed, col("flights") * (coefficient - col("absorbed"))
        )

    rhs = sum_by_carrier(
        routes, col("surplus") - expr("flights * route_surplus") / regularised_count
    )
    diagonal = penalty + sum_by_carrier(
        routes, col("flights") * (1 - col("flights") / regularised_count)
    )
    # No eigenvalue of the system is below the penalty, so this residual bounds the error of every effect.
    effects = _solve_conjugate_gradient(matvec, rhs, diagonal, penalty * tolerance)

    carrier_effect = try_element_at(_array_literal(effects), col("number").cast("int"))
    route_effect = (
        col("route_surplus") - _carrier_effect_minutes(effects)
    ) / regularised_count
    return union_by_name(
        carriers.withColumns({"kind": lit("carrier"), "effect": carrier_effect}),
        routes.withColumns(
            {
                "kind": lit("route"),
                "effect": route_effect,
                "flights": col("route_flights"),
            }
        ),
    ).select("kind", "corp", *ROUTE, "flights", "effect")


def _array_literal(values: np.ndarray) -> Column:
    return from_json(lit(json.dumps(values.tolist())), "array<double>")


def _carrier_effect_minutes(effects: np.ndarray) -> Column:
    """Return the total delay minutes on a route that are explained by carrier effects."""
    coefficients = _array_literal(effects)
    return aggregate(
        "cells",
        lit(0.0),
        lambda acc, cell: acc + cell["flights"] * coefficients[cell["carrier"]],
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    max_residual: float,
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / diagonal
    for _ in range(_MAX_ITERATIONS):
        if np.linalg.norm(residual) <= max_residual:
            return solution
        product = matvec(direction)
        rho = residual @ (residual / diagonal)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / diagonal + (residual @ (residual / diagonal)) / rho * direction
        )
    raise ArithmeticError(
        f"the carrier effects did not settle in {_MAX_ITERATIONS} steps"
    )


def carrier_route_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay minutes attributable to each carrier and each route, controlling for the other."""
    return estimate_carrier_route_effects(read_timed_flights(spark, data_dir))
