"""Skew-tolerant many-to-one joins.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle. A
side just grouped by the join key does not, as Spark reuses its partitioning. Null-safe equality hashes differently,
so each side gets its own shuffle, or is broadcast if its runtime size is small enough.
Null keys therefore match each other; filter them out of the lookup table if they should not match.

AQE detects skew by compressed size, so it can miss a hot key whose rows compress well. When both tables are
large, also pass a ``Salting``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

_SALT_COLUMN = "_salt"
_NUM_SALTS = 1024
_SAMPLE_FRACTION = 0.02


class Salting(NamedTuple):
    """Salting configuration for a skewed join: the hot key hashes and the column used to derive the salt."""

    hot_hashes: list[int]
    spread_by: str

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        spread_by: str,
        min_fraction: float = 0.01,
    ) -> "Salting":
        """Detect hot keys that make up at least ``min_fraction`` of a sample (at most ``1 / min_fraction`` keys).

        The keys selected affect only the join's partitioning, never its result.
        """
        hashes = rows.select(xxhash64(*keys).alias("key")).sample(
            _SAMPLE_FRACTION, seed=0
        )
        counts = hashes.groupBy("key").count()
        threshold = greatest(
            counts.agg(F.sum("count")).scalar() * min_fraction,
            lit(_NUM_SALTS * _SAMPLE_FRACTION),
        )
        return cls(
            [row.key for row in counts.filter(col("count") >= threshold).collect()],
            spread_by,
        )

    def apply(
        self, rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Salt rows with hot keys and replicate the matching lookup rows for every salt value.

        The salt includes the partition id, which spreads even exact duplicates and is stable across task retries.
        """
        typed_keys = (col(key).cast(rows.schema[key].dataType) for key in keys)
        num_salts = when(
            xxhash64(*typed_keys).isin(self.hot_hashes), _NUM_SALTS
        ).otherwise(1)
        return (
            rows.withColumn(
                _SALT_COLUMN,
                pmod(F.hash(self.spread_by, spark_partition_id()), num_salts),
            ),
            lookup_df.withColumn(
                _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
            ),
        )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salting: Salting | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` with null-safe equality. ``lookup_df`` must be unique on ``keys``."""
    if salting and salting.hot_hashes:
        return lookup_join(
            *salting.apply(rows, lookup_df, keys), [*keys, _SALT_COLUMN], how
        ).drop(_SALT_COLUMN)
    right_keys = {key: f"_their_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(right_keys), join_condition, how
    ).drop(*right_keys.values())


def semi_join(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    salting: Salting | None = None,
) -> DataFrame:
    """Return the rows whose keys occur in ``others`` (left semi join)."""
    return lookup_join(
        rows, others.select(*keys).distinct(), keys, "left_semi", salting
    )


def rows_not_in(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    salting: Salting | None = None,
) -> DataFrame:
    """Return the rows whose keys do not occur in ``others`` (left anti join)."""
    return lookup_join(
        rows, others.select(*keys).distinct(), keys, "left_anti", salting
    )


def flag_matching_rows(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    flag_column: str,
    salting: Salting | None = None,
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each row's keys occur in ``others``."""
    flagged_keys = others.select(*keys).distinct().withColumn(flag_column, lit(True))
    return lookup_join(rows, flagged_keys, keys, "left", salting).withColumn(
        flag_column, isnotnull(flag_column)
    )
