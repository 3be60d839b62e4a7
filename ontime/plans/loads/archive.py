"""Import archived daily flight lists, stored as one CSV file per day and carrier."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get, isnotnull, lit, regexp_extract, when

from ontime.functions.clocks import parse_compact_date, parse_strict_timestamp
from ontime.functions.csv_text import NULL_MARKERS, parse_csv_fields, split_csv_records
from ontime.functions.text import nullify_markers
from ontime.operators.columns import (
    select_columns,
    repartition_if_needed,
    union_by_name,
    with_pushdown_barrier,
)
from ontime.operators.lookup import rows_not_in
from ontime.plans.loads.lists import LIST_FILE_SUFFIX
from ontime.schemas import LIST_FIELDS
from ontime.session import run_concurrently
from ontime.sources.day_folders import DatePartitionedTable
from ontime.sources.publishing import complete_pending_publish
from ontime.sources.scratch import materialize
from ontime.sources.tables import read_table, read_tables
from ontime.sources.warehouse import Warehouse, distinct_days

log = logging.getLogger(__name__)

FILE_COLUMNS = ["query_date", *LIST_FIELDS]
HISTORY_COLUMNS = [
    "source",
    "corp",
    *FILE_COLUMNS,
    "row_id",
    "sync",
    "flight_id",
    "file_id",
]


def read_archive_folder(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read a directory recursively into the ``list_files`` schema. ``file_id`` is a hash of the file path."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(archive_dir)
    )
    return files.selectExpr(
        "xxhash64(path) AS file_id", "path AS file_path", "string(content) AS csv_text"
    )


def with_date_and_carrier(
    files: DataFrame, suffix: str = LIST_FILE_SUFFIX
) -> DataFrame:
    """Extract ``dt`` and ``corp`` from file names matching {yyyyMMdd}_{corp}{suffix}. Both are null otherwise."""
    name_pattern = rf"(?:\A|/)([0-9]{{8}})_([^/]+){re.escape(suffix)}\z"
    dated_files = files.withColumn(
        "dt", parse_compact_date(regexp_extract("file_path", name_pattern, 1))
    )
    return dated_files.withColumn(
        "corp", when(isnotnull("dt"), regexp_extract("file_path", name_pattern, 2))
    )


def split_files_into_records(
    files: DataFrame, suffix: str = LIST_FILE_SUFFIX
) -> DataFrame:
    """Explode daily files into one row per ``record``, with ``record_no``, ``fields``, ``header`` and ``too_long``."""
    records = (
        repartition_if_needed(
            with_date_and_carrier(files, suffix).filter("dt IS NOT NULL"), "file_id"
        )
        .withColumn("records", split_csv_records("csv_text"))
        .withColumn("header", parse_csv_fields(get("records", 0)))
        .selectExpr(
            "file_id",
            "dt",
            "corp",
            "header",
            "posexplode(slice(records, 2, size(records))) AS (at, record)",
        )
    )
    parsed = with_pushdown_barrier(records, "fields", parse_csv_fields("record"))
    return parsed.selectExpr(
        "* EXCEPT (at)",
        "at + 1 AS record_no",
        "size(fields) > size(header) AS too_long",
    )


def map_fields_by_header(
    records: DataFrame, columns: Sequence[str] = FILE_COLUMNS
) -> DataFrame:
    """Extract ``columns`` as strings by header name, dropping records with more fields than their header."""
    field_exprs = (
        f"get(fields, int(array_position(header, '{name}')) - 1) AS {name}"
        for name in columns
    )
    mapped = records.filter("NOT too_long").selectExpr(
        "file_id", "record_no", "dt", "corp", *field_exprs
    )
    return mapped.withColumns(
        {name: nullify_markers(name, NULL_MARKERS) for name in columns}
    )


def parse_typed_rows(records: DataFrame) -> DataFrame:
    """Apply ``map_fields_by_header`` and parse the poll time as a timestamp."""
    return map_fields_by_header(records).withColumn(
        "query_date", parse_strict_timestamp("query_date")
    )


def validate_files(
    files: DataFrame, warehouse: Warehouse, suffix: str = LIST_FILE_SUFFIX
) -> DataFrame:
    """Apply ``split_files_into_records``, reporting invalid file names and quarantining records with extra fields."""
    records = materialize(
        split_files_into_records(files, suffix).withColumn(
            "record", expr("if(too_long, record, NULL)")
        )
    )
    skipped_files = (
        with_date_and_carrier(files, suffix)
        .filter("dt IS NULL")
        .select("file_id", "file_path")
    )
    malformed_records = records.filter("too_long").select(
        "file_id", "record_no", "record"
    )
    skipped_count, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.save("reports/skipped_files", skipped_files).count(),
        lambda: warehouse.quarantine(
            "archive_records", malformed_records, ["file_id", "record_no"]
        ),
    )
    log.info(
        "%d files were skipped because their names do not end in a day, a carrier and %s",
        skipped_count,
        suffix,
    )
    return records


def import_archive(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the archive rows partitioned by day and carrier, and return them.

    Existing rows with the same ``file_id`` are replaced. Rows from other files are kept, even if the file names match.
    """
    rows = parse_typed_rows(validate_files(files, warehouse))
    table = DatePartitionedTable(
        warehouse.spark, warehouse.path("archived_lists"), rows.schema
    )
    complete_pending_publish(warehouse.spark, table.root)
    days = distinct_days(with_date_and_carrier(files).filter("dt IS NOT NULL"), "dt")
    table.replace(
        union_by_name(rows_not_in(table.read(days), files, ["file_id"]), rows), days
    )
    return rows


def with_source(df: DataFrame, source: str) -> DataFrame:
    return df.withColumn("source", lit(source))


def union_history(**sources: DataFrame) -> DataFrame:
    """Union all sources into ``HISTORY_COLUMNS``, tagging each row with its ``source`` name."""
    tagged_dfs = (with_source(df, name) for name, df in sources.items())
    return select_columns(union_by_name(*tagged_dfs), HISTORY_COLUMNS)


def list_csv_import(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Import the archived CSV lists into one typed table, taking the day and carrier from the file names."""
    return import_archive(
        read_table(spark, data_dir, "list_files"), Warehouse.at(spark, warehouse_dir)
    )


def list_history_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the live list, stored flights and CSV archive by column name into one history."""
    live, stored, files = read_tables(
        spark, data_dir, "flight_list", "stored_flights", "list_files"
    )
    return union_history(
        live=live,
        stored=stored,
        archive=parse_typed_rows(split_files_into_records(files)),
    )
