"""Exact percentiles of low-cardinality values, such as delay in minutes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, percentile

FREQUENCY = "frequency"


def build_histogram(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Count occurrences of each value per key. Value cardinality bounds the output rows per key, even for hot keys."""
    return df.groupBy(*keys, value_column).agg(count("*").alias(FREQUENCY))


def histogram_percentile(value_column: Column | str, quantile: float) -> Column:
    """Aggregate ``build_histogram`` output to the linearly interpolated value at position ``quantile * (n - 1)``."""
    return percentile(value_column, quantile, col(FREQUENCY))
