"""Column profiling for the flight list, and detection of changes lost by keeping only a flight's first observation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    when,
)

from ontime.functions.text import empty_to_null, trim
from ontime.operators.columns import unpivot
from ontime.operators.dedup import deduplicate_by_id
from ontime.operators.lookup import Salting, semi_join
from ontime.operators.ordering import with_lag
from ontime.schemas import LIST_FIELDS
from ontime.sources.tables import read_table

MONITORED_FIELDS = ["flight_type", "arrival_airport_code_2"]


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per string column with its null, blank and exact distinct counts and its maximum length.

    ``only_null`` counts the rows that dropping incomplete rows would lose because of this column alone.
    """
    nulls_in_row = expr(" + ".join(f"int({name} IS NULL)" for name in columns))
    flagged_df = df.withColumn("one_null", nulls_in_row == 1)
    unpivoted_df = unpivot(
        flagged_df,
        ["one_null"],
        "column_name",
        ["value"],
        {name: [name] for name in columns},
    )
    frequency_exprs = count("*").alias("uses"), count_if("one_null").alias("alone")
    value_counts_df = unpivoted_df.groupBy("column_name", "value").agg(*frequency_exprs)
    metrics = {
        "row_count": F.sum("uses"),
        "nulls": expr("sum(uses) FILTER (WHERE value IS NULL)"),
        "blanks": F.sum(when(trim("value") == "", col("uses"))),
        "distinct_values": count("value"),
        "only_null": expr("sum(alone) FILTER (WHERE value IS NULL)"),
    }
    profiles_df = value_counts_df.groupBy("column_name").agg(
        *(metric.alias(name) for name, metric in metrics.items()),
        F.max(length("value")).alias("max_length"),
    )
    column_names_df = df.sparkSession.tvf.explode(lit(list(columns))).toDF(
        "column_name"
    )
    return column_names_df.join(profiles_df, "column_name", "left").fillna(
        0, list(metrics)
    )


def detect_changes_between_polls(
    flight_list_df: DataFrame, fields: Sequence[str] = MONITORED_FIELDS
) -> DataFrame:
    """Return one row per observation and field whose value differs from the flight's last non-empty value.

    Most flights never change, so only those with multiple distinct values are sorted. A duplicate row sorts
    directly after the original and has the same value, so it is not reported as a change.
    """
    linked_df = flight_list_df.filter("link IS NOT NULL")
    change_flags = array(
        *(F.min(empty_to_null(name)) != F.max(empty_to_null(name)) for name in fields)
    )
    changed_links_df = (
        linked_df.groupBy("link")
        .agg(array_contains(change_flags, True).alias("varies"))
        .filter("varies")
    )
    observations_df = semi_join(
        linked_df, changed_links_df, ["link"], Salting.of(linked_df, ["link"], "row_id")
    )
    unpivoted_df = unpivot(
        observations_df,
        ["link", "row_id", "query_date"],
        "field",
        ["value"],
        {name: [name] for name in fields},
    )
    non_empty_df = unpivoted_df.filter("value <> ''")
    lagged_df = with_lag(
        non_empty_df, ["link", "field"], ["query_date", "row_id"], "value", "old_value"
    )
    return lagged_df.filter("value <> old_value").selectExpr(
        "link",
        "field",
        "row_id",
        "query_date AS changed_at",
        "old_value",
        "value AS new_value",
    )


def flight_list_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, blanks and distinct values in each column of the flight list."""
    return profile_columns(
        deduplicate_by_id(read_table(spark, data_dir, "flight_list"), "row_id"),
        LIST_FIELDS,
    )


def list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect aircraft type and destination changes between polls of the same flight."""
    return detect_changes_between_polls(read_table(spark, data_dir, "flight_list"))
