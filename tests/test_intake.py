"""Test ingestion of pages and CSV files into the tables that downstream jobs read."""

import csv
from datetime import datetime, time, timedelta
from operator import itemgetter

from ontime.cli import main
from ontime.plans.delays.rates import delay_rate_by_carrier
from ontime.plans.loads.intake import sightings_from_files, sightings_from_pages
from ontime.schemas import DETAIL_FIELDS, TABLE_SCHEMAS
from ontime.sources.tables import read_table, table_path
from tests.support.datasets import assert_same_rows, select_columns


def assign_ids(rows, table_name, first_id=1):
    id_column, *_ = columns = TABLE_SCHEMAS[table_name].names
    return select_columns(
        ({**row, id_column: row_id} for row_id, row in enumerate(rows, first_id)),
        *columns,
    )


def test_list_page_ingest_continues_from_last_id(awkward, warehouse):
    valid_rows = [
        {**row, "sync": 0}
        for row in awkward.answer("list_page_rows")
        if row["reject_reason"] is None
    ]
    expected = assign_ids(
        sorted(valid_rows, key=itemgetter("page_id", "position")),
        "flight_list",
        first_id=101,
    )
    assert_same_rows(
        sightings_from_pages(awkward.table("list_pages"), warehouse, after_id=100),
        expected,
    )
    assert_same_rows(
        warehouse.read("quarantine/list_rows"), awkward.answer("list_rejects")
    )


def test_list_file_ingest_defaults_missing_poll_time_to_midnight(awkward, warehouse):
    rows = sorted(
        awkward.answer("list_csv_import"), key=itemgetter("dt", "file_id", "record_no")
    )
    filled_rows = (
        {**row, "query_date": row["query_date"] or datetime.combine(row["dt"], time())}
        for row in rows
    )
    assert_same_rows(
        sightings_from_files(awkward.table("list_files"), warehouse),
        assign_ids(filled_rows, "flight_list"),
    )


def test_detail_page_ingest_preserves_delay_rates(spark, awkward, warehouse, tmp_path):
    pages_path = table_path(awkward.path, "detail_pages")
    path_args = [
        "--warehouse",
        warehouse.root,
        "--out",
        table_path(str(tmp_path), "flight_info"),
    ]
    main(["intake", "detail-pages", pages_path, *path_args])
    columns = ["corp", "flights", "late_flights", "late_rate"]
    expected = select_columns(
        (
            carrier
            for carrier in awkward.answer("pages_to_delay_rates")
            if carrier["flights"]
        ),
        *columns,
    )
    assert_same_rows(
        delay_rate_by_carrier(spark, str(tmp_path)).select(*columns), expected
    )


def test_detail_records_round_trip_through_csv(spark, awkward, warehouse, tmp_path):
    day = awkward.rows("flight_info")[0]["dt"]
    records = [
        row
        for row in awkward.rows("flight_info")
        if (row["dt"], row["corp"]) == (day, "AAA")
    ]
    (tmp_path / "files").mkdir()
    with open(
        tmp_path / "files" / f"{day:%Y%m%d}_AAA_FlightsTable.csv",
        "w",
        encoding="utf-8",
        newline="",
    ) as file:
        csv.writer(file).writerows(
            [map(str.upper, DETAIL_FIELDS), *map(itemgetter(*DETAIL_FIELDS), records)]
        )

    path_args = [
        "--warehouse",
        warehouse.root,
        "--out",
        table_path(str(tmp_path), "flight_info"),
    ]
    main(["intake", "detail-files", f"{tmp_path}/files", *path_args])
    fetch_metadata = {"fetched_at": datetime.combine(day + timedelta(days=2), time())}
    expected = (
        {name: value or None for name, value in row.items()} | fetch_metadata
        for row in records
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), "flight_info"),
        assign_ids(expected, "flight_info"),
    )
