"""Row numbers, lags and running totals that scale to groups of any size.

A window function processes a whole group in one task. These operators first range-partition the data into sorted
partitions of similar size, so a large group spans many of them. Each partition is processed independently, using
one small row that summarises the preceding partitions. Only exact duplicates may tie on ``order_by``.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    get,
    lag,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from ontime.operators.lookup import lookup_join
from ontime.sources.scratch import materialize

_SLICE, _INDEX = "_slice", "_index"
# ``monotonically_increasing_id`` stores the row index within a partition in its low 33 bits.
_INDEX_MASK = (1 << 33) - 1
# Target bounds on rows per partition for ``range_partition``.
_MAX_RANGE_ROWS, _MIN_RANGE_ROWS = 500_000, 5_000

Order = Sequence[Column | str]


def range_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys``, scaling the partition count with the row count so each task can sort in memory."""
    count = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(
        max(count // _MAX_RANGE_ROWS + 1, min(count // _MIN_RANGE_ROWS, parallelism)),
        *keys,
    )


def with_row_number(df: DataFrame, order_by: Order, name: str) -> DataFrame:
    """Add a global, consecutive row number starting at 1."""
    sorted_df = _sort_into_partitions(df, order_by)
    partition_sizes = dict(sorted_df.groupBy(_SLICE).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), _SLICE
    )
    return sorted_df.withColumn(name, offset + col(_INDEX)).drop(_SLICE, _INDEX)


def with_lag(
    df: DataFrame, keys: Sequence[str], order_by: Order, column: str, name: str
) -> DataFrame:
    """Add the previous row's value of ``column``, or null for the first row of each key."""
    sorted_df = _sort_into_partitions(df, [*keys, *order_by])
    summaries = sorted_df.groupBy(*keys, _SLICE).agg(
        max_by(column, _INDEX).alias("_last")
    )
    joined = _propagate_across_partitions(
        sorted_df,
        keys,
        summaries,
        {"_carried": lag("_last").over(_across_partitions_window(keys))},
    )
    window = _within_partition_window(keys)
    previous = when(row_number().over(window) == 1, col("_carried")).otherwise(
        lag(column).over(window)
    )
    return joined.withColumn(name, previous).select(*df.columns, name)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a per-key cumulative sum, including the current row, for each named expression in ``amounts``."""
    sorted_df = _sort_into_partitions(df, [*keys, *order_by])
    sums = sorted_df.groupBy(*keys, _SLICE).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    preceding = _across_partitions_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    joined = _propagate_across_partitions(
        sorted_df,
        keys,
        sums,
        {f"_{name}": F.sum(name).over(preceding) for name in amounts},
    )
    running_window = _within_partition_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {
        name: F.sum(amount).over(running_window) + zeroifnull(f"_{name}")
        for name, amount in amounts.items()
    }
    return joined.withColumns(totals).select(*df.columns, *amounts)


def with_run_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, column: str, name: str
) -> DataFrame:
    """Number runs of consecutive rows with the same non-null ``column`` value, starting at 1 for each key."""
    within = _within_partition_window(keys)
    across = _across_partitions_window(keys)
    num_changes = count_if(col("_before") != col(column))
    sorted_df = _sort_into_partitions(df, [*keys, *order_by]).withColumn(
        "_before", lag(column).over(within)
    )
    summaries = sorted_df.groupBy(*keys, _SLICE).agg(
        min_by(column, _INDEX).alias("_first"),
        max_by(column, _INDEX).alias("_last"),
        num_changes.alias("_inner"),
    )
    summaries = summaries.withColumn(
        "_changes_at_start", lag("_last").over(across) != col("_first")
    )
    offset = (
        count_if("_changes_at_start").over(across)
        + F.sum("_inner").over(across)
        - col("_inner")
    )
    joined = _propagate_across_partitions(
        sorted_df.withColumn(name, num_changes.over(within)),
        keys,
        summaries,
        {"_earlier": offset},
    )
    return joined.withColumn(name, col(name) + zeroifnull("_earlier") + 1).select(
        *df.columns, name
    )


def _sort_into_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition, sort and index the rows. Checkpoint, since sampled boundaries can shift on recomputation."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index = monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
    return materialize(
        sorted_df.withColumns({_SLICE: spark_partition_id(), _INDEX: index})
    )


def _within_partition_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, _SLICE).orderBy(_INDEX)


def _across_partitions_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(_SLICE)


def _propagate_across_partitions(
    sorted_df: DataFrame,
    keys: Sequence[str],
    summaries: DataFrame,
    values: Mapping[str, Column],
) -> DataFrame:
    """Compute ``values`` over per-key partition summaries and join them to keys that began in an earlier partition.

    Only a partition's first key can have begun earlier, so the broadcast holds at most one row per partition.
    """
    numbered = summaries.withColumns(
        {**values, "_part": row_number().over(_across_partitions_window(keys))}
    )
    carryover = numbered.filter("_part > 1").select(*keys, _SLICE, *values)
    return lookup_join(sorted_df, broadcast(carryover), [*keys, _SLICE])
