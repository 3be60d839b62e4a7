"""The exact one-sided binomial test as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    when,
)

_LARGEST_FACTORIAL = 20


def lower_tail_p_value(
    successes: Column, trials: Column, probability: Column
) -> Column:
    """Return ``P(X <= successes)``, or 1 if ``successes`` exceeds the expected count and so cannot be significant.

    The p-value is at most alpha if and only if the Clopper-Pearson upper bound at alpha is at most ``probability``.
    Terms more than ten standard deviations below ``successes`` are negligible in double precision and are skipped.
    """
    failures = trials - successes
    log_coefficient = (
        _log_factorial(trials) - _log_factorial(successes) - _log_factorial(failures)
    )
    pmf = exp(
        log_coefficient + successes * log(probability) + failures * log1p(-probability)
    )
    min_successes = greatest(lit(0), successes - ceil(10 * sqrt(successes)) - 40)
    cdf_to_pmf_ratio = aggregate(
        sequence(min_successes, successes),
        lit(0.0),
        lambda acc, k: 1
        + acc * k * (1 - probability) / ((trials - k + 1) * probability),
    )
    return when(successes <= trials * probability, pmf * cdf_to_pmf_ratio).otherwise(
        1.0
    )


def _log_factorial(number: Column) -> Column:
    """Return ``log(number!)``, using Stirling's series (accurate to 12 places) if the factorial overflows a long."""
    n = number.cast("double")
    series = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
    stirling = (n + 0.5) * log(n) - n + math.log(2 * math.pi) / 2 + series
    return when(
        number <= _LARGEST_FACTORIAL, log(factorial(number.cast("int")))
    ).otherwise(stirling)
