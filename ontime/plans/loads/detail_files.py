"""Export finished detail records as one CSV file per list day and carrier, for file-based tools."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    concat,
    lit,
    regexp_extract,
)

from ontime.functions.clocks import parse_compact_date, format_compact_date, on_days
from ontime.functions.text import percent_decode
from ontime.operators.columns import union_by_name
from ontime.operators.dedup import keep_first
from ontime.operators.lookup import Salting, semi_join
from ontime.plans.delays.flights import filter_finished_records
from ontime.plans.loads.lists import (
    filter_configured_carriers,
    report_missing_lists,
    with_poll_date,
)
from ontime.plans.pages.details import parse_valid_pages, quarantine_invalid_pages
from ontime.schemas import DETAIL_FIELDS, schema_of
from ontime.session import run_concurrently
from ontime.sources.csv_files import escape_glob_path, read_csv, write_named_csv
from ontime.sources.publishing import entries, complete_pending_publish, publish
from ontime.sources.scratch import materialize, write_through
from ontime.sources.tables import read_tables
from ontime.sources.warehouse import Warehouse

# Daily detail files are named {yyyyMMdd}_{corp} followed by this suffix.
DETAIL_FILE_SUFFIX = "_FlightsTable.csv"
# Maps column names to CSV headers where the two differ.
_HEADER_ALIASES = {"flight_no": "flight_NO"}

_RECORD_KEY = ["dt", "corp", "link"]


@dataclass(frozen=True)
class DetailFiles:
    """Reads and writes the daily detail CSV files in one directory."""

    spark: SparkSession
    folder: str

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read ``days`` (None for all), taking ``dt`` and ``corp`` from the file names. Empty if no files match."""
        date_pattern = (
            "[0-9]{8}" if days is None else "|".join(f"{day:%Y%m%d}" for day in days)
        )
        name_pattern = f"(?s)({date_pattern})_(.*){re.escape(DETAIL_FILE_SUFFIX)}"
        file_names = (
            name
            for name in entries(self.spark, self.folder)
            if re.fullmatch(name_pattern, name)
        )
        paths = [escape_glob_path(f"{self.folder}/{name}") for name in file_names]
        records = read_csv(
            self.spark, paths, schema_of(*DETAIL_FIELDS), with_file_name=True
        )
        day, corp = (
            regexp_extract("file_name", name_pattern, group) for group in (1, 2)
        )
        return records.select(
            parse_compact_date(day).alias("dt"),
            percent_decode(corp).alias("corp"),
            *DETAIL_FIELDS,
        )

    def replace(self, records: DataFrame) -> None:
        """Overwrite only the files for the day and carrier pairs present in ``records``."""
        file_name = concat(
            format_compact_date("dt"), lit("_"), "corp", lit(DETAIL_FILE_SUFFIX)
        ).alias("file_name")
        csv_rows = records.select(file_name, *DETAIL_FIELDS).withColumnsRenamed(
            _HEADER_ALIASES
        )
        publish(
            self.spark,
            self.folder,
            lambda staging_dir: write_named_csv(csv_rows, staging_dir),
        )


def update_detail_files(
    data_dir: str,
    files: DetailFiles,
    warehouse: Warehouse,
    days: Collection[date] | None = None,
) -> None:
    """Update the detail files for the given list days (None for all).

    A link is written for each day and carrier that listed it. Its first crawled record takes precedence, then the
    existing row in the file, then its first valid page. Only pages for links listed on these days are parsed.
    Invalid pages are quarantined, and unfinished flights are deferred to a later run.
    """
    table_names = ["flight_list", "detail_pages", "flight_info", "carriers"]
    lists, pages, records, carriers = read_tables(files.spark, data_dir, *table_names)
    if days is not None:
        lists, records = lists.filter(on_days("query_date", days)), records.filter(
            on_days("dt", days)
        )
    listed_keys = write_through(
        with_poll_date(filter_configured_carriers(lists, carriers))
        .select(*_RECORD_KEY)
        .distinct()
    )
    parsed = materialize(
        parse_valid_pages(
            semi_join(
                pages, listed_keys, ["link"], Salting.of(pages, ["link"], "page_id")
            )
        )
    )
    page_records = listed_keys.join(
        keep_first(parsed.filter("status = 'ok'"), ["link"], ["page_id"]).drop("corp"),
        "link",
    )

    complete_pending_publish(files.spark, files.folder)
    # Only non-null links are written, so a null read back from CSV was originally an empty string.
    existing_records = files.read(days).fillna({"link": ""})
    dedup_order = [asc_nulls_last("record_id"), asc_nulls_first("page_id")]
    run_concurrently(
        files.spark,
        lambda: files.replace(
            keep_first(
                union_by_name(
                    filter_finished_records(records), existing_records, page_records
                ),
                _RECORD_KEY,
                dedup_order,
            )
        ),
        lambda: quarantine_invalid_pages(parsed, warehouse),
        lambda: report_missing_lists(lists, carriers, warehouse, days),
    )


def detail_day_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export finished detail records as one CSV file per list day and carrier, and read them back."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    files = DetailFiles(spark, warehouse.path("detail_files"))
    update_detail_files(data_dir, files, warehouse)
    return files.read()
