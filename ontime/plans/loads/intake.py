"""Ingest pages or CSV files into ``flight_list`` and ``flight_info``, the two tables that most jobs read.

Ids follow ingestion order. Pass the current maximum id as ``after_id`` so that a batch can be appended to the
table's directory or written to a streaming source directory. Invalid pages, invalid rows and over-long records are
quarantined in the warehouse with a reason. Files with unrecognized names are listed in the warehouse's reports.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    expr,
    lit,
    lower,
    to_date,
    transform,
)

from ontime.operators.columns import select_columns
from ontime.operators.ordering import with_row_number
from ontime.plans.loads.archive import (
    map_fields_by_header,
    validate_files,
    parse_typed_rows,
)
from ontime.plans.loads.daily import DETAIL_LAG_DAYS
from ontime.plans.loads.detail_files import DETAIL_FILE_SUFFIX
from ontime.plans.pages.details import (
    ERROR_STATUSES,
    parse_detail_pages,
    quarantine_invalid_pages,
)
from ontime.plans.pages.lists import parse_list_pages
from ontime.schemas import DETAIL_FIELDS, TABLE_SCHEMAS
from ontime.sources.scratch import materialize
from ontime.sources.warehouse import Warehouse

_FILE_ORDER = ["dt", "file_id", "record_no"]


def sightings_from_pages(
    pages: DataFrame, warehouse: Warehouse, after_id: int = 0
) -> DataFrame:
    """Parse list pages and return the valid observations, flagged as not yet crawled."""
    parsed = parse_list_pages(pages)
    parsed.quarantine(warehouse)
    observations = parsed.sightings.withColumn("sync", lit(0))
    return _assign_sequential_ids(
        observations, "flight_list", ["page_id", "position"], after_id
    )


def sightings_from_files(
    files: DataFrame, warehouse: Warehouse, after_id: int = 0
) -> DataFrame:
    """Parse daily list CSV files into observations. An unparseable poll time defaults to the start of the file's day."""
    overrides = {
        "query_date": expr("coalesce(query_date, cast(dt AS timestamp_ntz))"),
        "sync": expr("int(NULL)"),
    }
    observations = parse_typed_rows(validate_files(files, warehouse))
    return _assign_sequential_ids(
        observations.withColumns(overrides), "flight_list", _FILE_ORDER, after_id
    )


def records_from_pages(
    pages: DataFrame, warehouse: Warehouse, after_id: int = 0
) -> DataFrame:
    """Parse valid detail pages into records, with ``dt`` set to the list date (fetch date minus ``DETAIL_LAG_DAYS``)."""
    parsed = materialize(parse_detail_pages(pages))
    quarantine_invalid_pages(parsed, warehouse)
    records = parsed.filter(~col("status").isin(ERROR_STATUSES))
    dated = records.withColumn("dt", date_sub(to_date("fetched_at"), DETAIL_LAG_DAYS))
    return _assign_sequential_ids(dated, "flight_info", ["page_id"], after_id)


def records_from_files(
    files: DataFrame, warehouse: Warehouse, after_id: int = 0
) -> DataFrame:
    """Parse detail CSV files, ignoring header case. ``fetched_at`` is the file date plus ``DETAIL_LAG_DAYS``."""
    validated = validate_files(files, warehouse, DETAIL_FILE_SUFFIX).withColumn(
        "header", transform("header", lower)
    )
    fetched_at = date_add("dt", DETAIL_LAG_DAYS).cast("timestamp_ntz")
    records = map_fields_by_header(validated, DETAIL_FIELDS).withColumn(
        "fetched_at", fetched_at
    )
    return _assign_sequential_ids(records, "flight_info", _FILE_ORDER, after_id)


def _assign_sequential_ids(
    df: DataFrame, table_name: str, order: Sequence[str], after_id: int
) -> DataFrame:
    id_column, *_ = columns = TABLE_SCHEMAS[table_name].names
    numbered = with_row_number(df, order, id_column)
    return select_columns(
        numbered.withColumn(id_column, col(id_column) + after_id), columns
    )
