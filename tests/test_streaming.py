"""Test that streams interrupted at a critical commit and then restarted produce the same result as a single batch."""

import os
import time
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ontime.sources.warehouse import StoredTable
from ontime.streaming.arrivals import read_file_stream, replay
from ontime.streaming.details import CurrentDetails, DailyDelayRates
from ontime.streaming.lists import AirportsAndRoutes, FirstSightings, LiveFlights
from ontime.streaming.monitoring import ListingSessions, OverdueDetails, PollCounts
from tests.support.datasets import (
    make_arrow_table,
    assert_same_rows,
    select_columns,
    collect_dicts,
)
from tests.support.stops import stopping_at
from tests.support.timetables import make_flight_record

NUM_FILES = 3


def write_input_files(dataset, table, input_dir):
    """Split the table's unordered rows round-robin into Parquet files and return a stream that reads them."""
    input_dir.mkdir()
    for part in range(NUM_FILES):
        pq.write_table(
            make_arrow_table(table, dataset.rows(table)[part::NUM_FILES]),
            input_dir / f"{part}.parquet",
        )
    return read_file_stream(dataset.spark, str(input_dir), table, files_per_batch=1)


@pytest.fixture
def resumed(awkward, warehouse, tmp_path):
    """Return a runner that interrupts a job right after its second commit to a table and resumes in a new instance."""

    def run(job, table):
        streams = [
            write_input_files(awkward, name, tmp_path / name) for name in job.inputs
        ]
        with stopping_at(table, commit=2, after=True):
            job.starting_from(warehouse, awkward.path).catch_up(*streams)
        return job.starting_from(warehouse, awkward.path).catch_up(*streams)

    return run


@pytest.mark.parametrize(
    "job, table, query",
    [
        (DailyDelayRates, "state/daily_delay_rates", "stream_delay_rates"),
        (PollCounts, "state/poll_counts", "stream_poll_counts"),
        (OverdueDetails, "detail_statuses", "stream_overdue_details"),
        (ListingSessions, "listing_sessions", "stream_flight_sessions"),
        (ListingSessions, "state/listing_sessions", "stream_flight_sessions"),
    ],
)
def test_resumed_stream_processes_rows_exactly_once(
    awkward, resumed, job, table, query
):
    assert_same_rows(resumed(job, table), awkward.by_sql(query))


@pytest.mark.parametrize(
    "job, query, quarantine",
    [
        (FirstSightings, "stream_list_ingest", "unlinked_sightings"),
        (CurrentDetails, "stream_detail_upsert", "unlinked_records"),
    ],
)
def test_rows_with_null_link_are_quarantined_once(
    awkward, warehouse, resumed, job, query, quarantine
):
    ((source, columns),) = job.inputs.items()
    unlinked_df = (
        awkward.table(source).filter("link IS NULL").select(*columns).distinct()
    )
    assert_same_rows(resumed(job, job.name), awkward.by_sql(query))
    assert_same_rows(warehouse.read(f"quarantine/{quarantine}"), unlinked_df)


def test_malformed_pages_and_rows_are_quarantined_once(awkward, warehouse, resumed):
    assert_same_rows(
        resumed(LiveFlights, "quarantine/list_rows"),
        awkward.answer("stream_page_ingest"),
    )
    assert_same_rows(
        warehouse.read("quarantine/list_rows"), awkward.answer("list_rejects")
    )


def test_new_airports_and_routes_get_unique_sequential_ids(awkward, warehouse, resumed):
    airports = collect_dicts(resumed(AirportsAndRoutes, "airports"))
    endpoints = [
        [
            tuple(
                row[f"{prefix}_airport{suffix}"]
                for suffix in ["", "_code_1", "_code_2"]
            )
            for prefix in ["departure", "arrival"]
        ]
        for row in awkward.by_sql("cleaned_lists")
    ]
    airport_keys = {key for pair in endpoints for key in pair}
    cases = [
        (airports, "stored_airports", airport_keys, "APT{:03}", 998),
        (
            awkward.answer("stream_dim_upsert"),
            "stored_airports",
            airport_keys,
            "APT{:03}",
            998,
        ),
        (
            collect_dicts(warehouse.read("routes")),
            "stored_routes",
            {origin + destination for origin, destination in endpoints},
            "ARL{:03}",
            1,
        ),
    ]
    for actual, stored_table, incoming_keys, id_format, max_id in cases:
        stored_rows = {tuple(row.values()) for row in awkward.rows(stored_table)}
        rows = [
            tuple(row.values())
            for row in select_columns(actual, *awkward.rows(stored_table)[0])
        ]
        new_rows = [row for row in rows if row not in stored_rows]
        new_keys = {key for key in incoming_keys if None not in key} - {
            row[1:] for row in stored_rows
        }
        assert len(rows) == len(stored_rows) + len(new_keys)
        assert {row[1:] for row in new_rows} == new_keys
        assert {row[0] for row in new_rows} == {
            id_format.format(max_id + 1 + offset) for offset in range(len(new_keys))
        }


def test_multi_file_table_is_replayed_in_place(spark, awkward, warehouse, tmp_path):
    write_input_files(awkward, "flight_list", tmp_path / "flight_list.parquet")
    query = FirstSightings(warehouse).start(replay(spark, str(tmp_path), "flight_list"))
    query.awaitTermination()
    assert [
        str(tmp_path) in batch.sources[0].description for batch in query.recentProgress
    ] == [True] * NUM_FILES


def write_and_process_file(job, input_dir, file_index, days):
    """Write one file per input, backdated by 30 days per file index, then run the job until it catches up.
    Each day has two rows: a flight unique to that day and one with the placeholder link shared by hidden flights.
    """
    rows = []
    for day in days:
        for row_id, link in enumerate([f"/{day}", "/hidden"], start=2 * day):
            html = f"<table class='prettyTable fullWidth'><tr></tr><tr></tr><tr><td><span><a href={link}>"
            list_fields = {
                "row_id": row_id,
                "page_id": row_id,
                "query_date": datetime(2025, 10, day, 12),
                "html": html,
            }
            rows.append(
                make_flight_record(row_id, "A", "B", day=day, link=link, **list_fields)
            )
    for table in job.inputs:
        (input_dir / table).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows), input_dir / table / f"{file_index}.parquet"
        )
        os.utime(
            input_dir / table / f"{file_index}.parquet",
            (time.time() - file_index * 30 * 86_400,) * 2,
        )
    return job.catch_up(
        *(
            read_file_stream(job.warehouse.spark, str(input_dir / table), table)
            for table in job.inputs
        )
    )


@pytest.mark.parametrize(
    "kind",
    [
        FirstSightings,
        LiveFlights,
        CurrentDetails,
        DailyDelayRates,
        PollCounts,
        OverdueDetails,
        ListingSessions,
    ],
)
def test_batch_is_processed_incrementally_regardless_of_file_age(
    warehouse, tmp_path, monkeypatch, kind
):
    job = kind(warehouse)
    original_read = StoredTable.read
    days_read = set()
    initial_count = write_and_process_file(job, tmp_path, 0, range(1, 21)).count()

    def spy_read(table, days=None):
        df = original_read(table, days)
        days_read.update(
            int(file.split("/")[-2][-2:]) for file in df.inputFiles() if table.day
        )
        return df

    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "read", spy_read)
        patch.setattr(kind, "result", lambda job: None)
        write_and_process_file(job, tmp_path, 1, [21])
    assert job.result().count() > initial_count
    assert days_read.isdisjoint(range(3, 17))

    partition_dirs = set(Path(warehouse.root).rglob("day=*"))
    write_and_process_file(job, tmp_path, 2, [5, 21])
    assert set(Path(warehouse.root).rglob("day=*")) == partition_dirs
