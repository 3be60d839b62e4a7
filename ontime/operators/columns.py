"""Column operations that fail fast and name the offending columns, where Spark would continue or fail obscurely."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, inline_outer, lit, struct

from ontime.functions.text import as_column


def _require_columns(rows: DataFrame, names: Sequence[str]) -> None:
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise ValueError(f"the table has no column {', '.join(missing)}")


def _require_same_count(columns: Sequence, names: Sequence[str]) -> None:
    if len(columns) != len(names):
        raise ValueError(
            f"{len(columns)} columns cannot take the {len(names)} names {', '.join(names)}"
        )


def select_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select exactly these columns, in this order."""
    _require_columns(rows, names)
    return rows.select(*names)


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop these columns, all of which must exist."""
    _require_columns(rows, names)
    return rows.drop(*names)


def rename_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    _require_same_count(rows.columns, names)
    return rows.toDF(*names)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot(
    rows: DataFrame,
    id_columns: Sequence[Column | str],
    label_column: str,
    names: Sequence[str],
    variants: Mapping[str | int, Sequence[Column | str]],
) -> DataFrame:
    """Unpivot each row into one row per variant, such as departure and arrival, in a single scan.

    Each variant lists the values for the output columns ``names``; its key is stored in ``label_column``.
    """
    structs = []
    for key, values in variants.items():
        _require_same_count(values, names)
        fields = (as_column(value).alias(name) for value, name in zip(values, names))
        structs.append(struct(lit(key).alias(label_column), *fields))
    return rows.select(*id_columns, inline(array(*structs)))


def with_pushdown_barrier(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column behind a predicate pushdown barrier, so downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the expressions it depends on, which would reparse a
    page for every reference. It does not push a filter through the generator that produces its input.
    """
    return rows.withColumn(name, explode(array(value)))


def share_via_shuffle(rows: DataFrame, partition_column: str) -> DataFrame:
    """Share an expensive result across query branches via exchange reuse, as streams do not support ``checkpoint()``.

    Spark reuses an exchange only if its plan is identical in every branch. Rows are packed into an array for the
    shuffle to block branch-specific predicate pushdown and column pruning.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    packed = rows.select(array(struct(*rows.columns)).alias("_row"))
    return packed.repartition(parallelism, col("_row")[0][partition_column]).select(
        inline_outer("_row")
    )


def repartition_if_needed(rows: DataFrame, unique_column: str) -> DataFrame:
    """Repartition so expensive parsing uses every core. No-op for streams and inputs with enough partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() >= parallelism:
        return rows
    return rows.repartition(parallelism, unique_column)
