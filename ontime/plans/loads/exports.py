"""Export tables for downstream systems as CSV and JSON that round-trip without data loss."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ontime.functions.clocks import on_days
from ontime.plans.loads.lists import STORED_ORDER, with_poll_date
from ontime.schemas import DATE, LONG, TABLE_SCHEMAS, schema_of
from ontime.sources.day_folders import DatePartitionedTable
from ontime.sources.json_lines import read_json_lines, write_json_lines
from ontime.sources.scratch import new_scratch_path
from ontime.sources.tables import read_table

RAW_LIST_SCHEMA = schema_of(
    ("row_id", LONG), ("dt", DATE), *TABLE_SCHEMAS["flight_list"][1:]
)


def raw_zone(spark: SparkSession, root: str) -> DatePartitionedTable:
    """Return the raw flight list table, stored as CSV partitioned by date and carrier."""
    return DatePartitionedTable(spark, root, RAW_LIST_SCHEMA, "csv")


def export_raw_lists(
    lists: DataFrame, root: str, days: Collection[date] | None = None
) -> None:
    """Export deduplicated observations for ``days`` (default: all), overwriting only those date partitions."""
    to_export = lists if days is None else lists.filter(on_days("query_date", days))
    raw_zone(lists.sparkSession, root).replace(
        with_poll_date(to_export), days or [], once_by=STORED_ORDER
    )


def raw_zone_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flight list as CSV partitioned by date and carrier, then read it back."""
    root = new_scratch_path(spark, "raw-zone")
    export_raw_lists(read_table(spark, data_dir, "flight_list"), root)
    return raw_zone(spark, root).read()


def flight_records_json(
    spark: SparkSession, data_dir: str, table: str = "stored_flights"
) -> DataFrame:
    """Export ``table`` as JSON Lines and read it back, returning each JSON record with its parsed columns."""
    df = read_table(spark, data_dir, table)
    output_dir = new_scratch_path(spark, "records")
    write_json_lines(df, output_dir)
    id_column, *other_columns = df.columns
    return read_json_lines(spark, output_dir, df.schema).select(
        id_column, "record", *other_columns
    )
