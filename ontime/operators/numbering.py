"""Assign sequential, human-readable ids to rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from ontime.functions.ids import IdFormat, extract_id_number
from ontime.operators.ordering import Order, with_row_number


def get_max_id_number(existing_df: DataFrame, ids: IdFormat) -> DataFrame:
    """Return one row with ``max_number``: the highest sequence number among existing ids, or 0 if there are none."""
    return existing_df.agg(
        zeroifnull(F.max(extract_id_number(ids.column))).alias("max_number")
    )


def assign_ids(
    df: DataFrame, order_by: Order, ids: IdFormat, after: DataFrame | int = 0
) -> DataFrame:
    """Assign sequential ids in sort order, starting after the given number or the given DataFrame's highest id."""
    id_number = col("_position") + (
        after if isinstance(after, int) else get_max_id_number(after, ids).scalar()
    )
    return (
        with_row_number(df, order_by, "_position")
        .withColumn(ids.column, ids.spell(id_number))
        .drop("_position")
    )
