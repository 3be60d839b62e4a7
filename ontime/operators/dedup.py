"""Deduplication and top-N selection per key, with explicit ordering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, min_by, row_number, struct, when


def keep_top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_column``. Null keys compare as equal.

    Spark plans this as a window group limit on both sides of the shuffle. Each map task emits at most ``n``
    rows per key, so a hot key does not overload one reducer.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_column) <= n)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, with all its columns. Rows that tie on ``order_by`` must be exact duplicates."""
    return keep_top_n(df, keys, order_by, 1, "_place").drop("_place")


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate on ``id_column``. Rows with the same id must be exact duplicates."""
    return keep_first(df, [id_column], [id_column])


def deduplicate_by_rank(
    df: DataFrame, value_columns: Sequence[str], rank: Column
) -> DataFrame:
    """Deduplicate rows that differ only in ``value_columns``, keeping the one with the lowest numeric ``rank``.

    The value columns must be numeric or temporal. Hash aggregation holds one entry per group, whereas
    ``keep_first`` would sort every input row. Rows with a null rank are kept, except for exact duplicates.
    """
    keyed = df.withColumn("_unranked", when(rank.isNull(), struct(*value_columns)))
    deduped = keyed.groupBy(*keyed.drop(*value_columns).columns).agg(
        *(min_by(c, rank).alias(c) for c in value_columns)
    )
    return deduped.withColumns(
        {c: coalesce(c, f"_unranked.{c}") for c in value_columns}
    ).select(*df.columns)
