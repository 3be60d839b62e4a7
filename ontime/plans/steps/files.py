"""Pipeline steps that read tables from files and write them to files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ontime.functions.clocks import parse_strict_timestamp
from ontime.plans.delays.flights import flight_delays
from ontime.plans.loads.archive import (
    map_fields_by_header,
    split_files_into_records,
    with_date_and_carrier,
)
from ontime.sources.csv_files import read_csv, write_csv
from ontime.sources.day_folders import DatePartitionedTable
from ontime.sources.json_lines import to_json_record
from ontime.sources.scratch import new_scratch_path
from ontime.sources.tables import read_table


def archive_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived file's path with the date and carrier parsed from it."""
    return with_date_and_carrier(read_table(spark, data_dir, "list_files")).drop(
        "csv_text"
    )


def archive_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived records as strings, with missing-value markers converted to null."""
    return map_fields_by_header(
        split_files_into_records(read_table(spark, data_dir, "list_files"))
    )


def archive_poll_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived poll time as raw text and as a parsed timestamp."""
    raw_time = col("query_date").alias("written")
    parsed_time = parse_strict_timestamp("query_date").alias("query_date")
    return archive_text_fields(spark, data_dir).select(
        "file_id", "record_no", raw_time, parsed_time
    )


def flight_delays_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all flight delays as spreadsheet-compatible CSV and read them back."""
    delays_df = flight_delays(spark, data_dir)
    output_dir = new_scratch_path(spark, "delays-csv")
    write_csv(delays_df, output_dir, byte_order_mark=True)
    return read_csv(spark, output_dir, delays_df.schema)


def records_in_day_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the detail records partitioned by date and read them back."""
    records_df = read_table(spark, data_dir, "flight_info")
    table = DatePartitionedTable(
        spark,
        new_scratch_path(spark, "records-by-day"),
        records_df.schema,
        by_carrier=False,
    )
    table.replace(records_df)
    return table.read()


def records_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each detail record as a JSON object."""
    records_df = read_table(spark, data_dir, "flight_info")
    return records_df.select(
        "record_id", to_json_record(*records_df.columns).alias("record")
    )
