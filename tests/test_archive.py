"""Test the CSV archive import against Python's built-in CSV reader."""

import csv
import io
import re
from datetime import datetime

from ontime.functions.csv_text import NULL_MARKERS
from ontime.plans.loads.archive import FILE_COLUMNS, HISTORY_COLUMNS, import_archive
from ontime.sources.day_folders import DatePartitionedTable
from tests.support.datasets import assert_same_rows, make_df, select_columns

COLUMNS = ["file_id", "record_no", "dt", "corp", *FILE_COLUMNS]


def parse_time(text, fmt):
    try:
        parsed = datetime.strptime(text or "", fmt)
    except ValueError:
        return None
    return parsed if parsed.strftime(fmt) == text else None


def read_archive(dataset):
    """Return the valid rows, the rows with more fields than their header, and the skipped files."""
    valid_rows = []
    malformed_rows = []
    skipped_files = []
    for file in dataset.rows("list_files"):
        name_match = re.fullmatch(
            r"(.{8})_(.+)_FlightList\.csv", file["file_path"].split("/")[-1]
        )
        day = name_match and parse_time(name_match[1], "%Y%m%d")
        if not day:
            skipped_files.append(file)
            continue
        records = list(
            filter(
                None,
                csv.reader(
                    io.StringIO(file["csv_text"].removeprefix("\ufeff"), newline="")
                ),
            )
        )
        for record_no, record in enumerate(records[1:], start=1):
            fields = {
                column: value
                for column, value in zip(records[0], record)
                if value not in NULL_MARKERS
            }
            raw_query_date = fields.get("query_date")
            row = {
                **file,
                **fields,
                "record_no": record_no,
                "dt": day.date(),
                "corp": name_match[2],
                "written": raw_query_date,
            }
            row["query_date"] = parse_time(raw_query_date, "%Y-%m-%d %H:%M:%S")
            (malformed_rows if len(record) > len(records[0]) else valid_rows).append(
                row
            )
    return valid_rows, malformed_rows, skipped_files


def test_import_matches_python_csv_reader(dataset):
    assert_same_rows(
        dataset.answer("list_csv_import"),
        select_columns(read_archive(dataset)[0], *COLUMNS),
    )


def test_history_unions_all_sources(dataset):
    sources = {
        "live": dataset.rows("flight_list"),
        "stored": dataset.rows("stored_flights"),
        "archive": select_columns(read_archive(dataset)[0], *COLUMNS),
    }
    expected = [
        {**row, "source": source} for source, rows in sources.items() for row in rows
    ]
    assert_same_rows(
        dataset.answer("list_history_union"), select_columns(expected, *HISTORY_COLUMNS)
    )


def test_import_is_idempotent_for_table_report_and_quarantine(awkward, warehouse):
    valid_rows, malformed_rows, skipped_files = read_archive(awkward)
    for _ in range(2):
        imported_df = import_archive(awkward.table("list_files"), warehouse)
    stored_df = DatePartitionedTable(
        warehouse.spark, warehouse.path("archived_lists"), imported_df.schema
    ).read()
    assert malformed_rows and skipped_files
    assert_same_rows(stored_df, select_columns(valid_rows, *COLUMNS))
    assert_same_rows(
        warehouse.read("quarantine/archive_records").drop("record"),
        select_columns(malformed_rows, *COLUMNS[:2]),
    )
    assert_same_rows(
        warehouse.read("reports/skipped_files"),
        select_columns(skipped_files, "file_id", "file_path"),
    )


def test_incremental_import_replaces_only_reimported_files(spark, warehouse):
    def make_file(file_id, *links):
        path = f"folder{file_id}/20250901_AAA_FlightList.csv"
        return {
            "file_id": file_id,
            "file_path": path,
            "csv_text": "\n".join(["link", *links]),
        }

    def import_and_read_links(*files):
        schema = import_archive(
            make_df(spark, "list_files", list(files)), warehouse
        ).schema
        return sorted(
            row.link
            for row in DatePartitionedTable(
                spark, warehouse.path("archived_lists"), schema
            )
            .read()
            .collect()
        )

    assert import_and_read_links(make_file(1, "a", "b")) == ["a", "b"]
    assert import_and_read_links(make_file(2, "c")) == ["a", "b", "c"]
    assert import_and_read_links(make_file(1)) == ["c"]


def test_intermediate_parsing_steps(awkward):
    rows = read_archive(awkward)[0]
    raw_rows = [{**row, "query_date": row["written"]} for row in rows]
    assert_same_rows(
        awkward.answer("archive_text_fields"), select_columns(raw_rows, *COLUMNS)
    )
    assert_same_rows(
        awkward.answer("archive_poll_times"),
        select_columns(rows, "file_id", "record_no", "written", "query_date"),
    )
