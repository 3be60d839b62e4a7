"""End-to-end tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from ontime.cli import main
from ontime.plans.loads.day_lists import open_published_day_lists
from ontime.plans.places.lookups import load_places
from tests.support.datasets import (
    QUERIES,
    make_arrow_table,
    assert_same_rows,
    select_columns,
)


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_query_rejects_unknown_name(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "anywhere"])
    assert "no_such_query" in capsys.readouterr().err


def test_query_writes_to_output_directory(spark, awkward, tmp_path):
    main(
        [
            "query",
            "delay_rate_by_carrier",
            "--data",
            awkward.path,
            "--out",
            f"{tmp_path}/rates",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rates"), awkward.by_sql("delay_rate_by_carrier")
    )


def test_query_writes_array_column_to_csv(spark, awkward, tmp_path):
    main(
        [
            "query",
            "place_flatten",
            "--data",
            awkward.path,
            "--out",
            f"{tmp_path}/places",
            "--format",
            "csv",
        ]
    )
    hours_df = load_places(spark, f"{tmp_path}/places").select(
        "lookup_id", "opening_hours"
    )
    assert_same_rows(
        hours_df, select_columns(awkward.answer("place_flatten"), *hours_df.columns)
    )


def test_query_stores_tables_in_given_warehouse(awkward, warehouse):
    main(
        [
            "query",
            "list_page_status",
            "--data",
            awkward.path,
            "--warehouse",
            warehouse.root,
        ]
    )
    invalid_pages = [
        page
        for page in awkward.answer("list_page_status")
        if page["status"] in ("failed", "no_table")
    ]
    quarantined_df = warehouse.read("quarantine/list_pages").drop("html")
    assert_same_rows(
        quarantined_df, select_columns(invalid_pages, *quarantined_df.columns)
    )


def test_query_rejects_unsupported_option():
    with pytest.raises(SystemExit, match="taxi_times takes no --late-after"):
        main(["query", "taxi_times", "--data", "anywhere", "--late-after", "30"])


def test_hourly_loads_single_hour(spark, awkward, warehouse, tmp_path):
    path_args = ["--data", awkward.path, "--warehouse", warehouse.root]
    main(
        [
            "hourly",
            *path_args,
            "--hours",
            "2025-10-05T02",
            "--publish-to",
            f"{tmp_path}/csv",
        ]
    )
    expected = [row for row in awkward.answer("hourly_list_load") if row["dt"].day == 5]
    assert_same_rows(
        open_published_day_lists(spark, f"{tmp_path}/csv").read(), expected
    )


def test_daily_runs_single_date(awkward, warehouse):
    path_args = ["--data", awkward.path, "--warehouse", warehouse.root]
    main(["daily", *path_args, "--first", "2025-10-04", "--last", "2025-10-04"])
    expected = [row for row in awkward.by_sql("daily_runs") if row["run_date"].day == 4]
    assert_same_rows(warehouse.read("run_log"), expected)


def test_import_archive_loads_csv_directory(spark, warehouse, tmp_path):
    (tmp_path / "lists" / "old").mkdir(parents=True)
    (tmp_path / "lists" / "old" / "20250901_AAA_FlightList.csv").write_bytes(
        '\ufefflink\r\n"機,場"\r\n'.encode()
    )
    main(["import-archive", f"{tmp_path}/lists", "--warehouse", warehouse.root])
    (row,) = spark.read.parquet(warehouse.path("archived_lists")).collect()
    assert (str(row.dt), row.corp, row.link) == ("2025-09-01", "AAA", "機,場")


def test_publish_registers_table_in_catalog(spark, awkward, warehouse):
    warehouse.save("airports", awkward.table("stored_airports"))
    main(["publish", "airports", "--warehouse", warehouse.root])
    assert_same_rows(spark.table("airports"), awkward.rows("stored_airports"))


def test_stream_processes_new_files_on_each_run(awkward, warehouse, tmp_path):
    (tmp_path / "flight_info").mkdir()
    for batch_index in range(2):
        batch = make_arrow_table(
            "flight_info", awkward.rows("flight_info")[batch_index::2]
        )
        pq.write_table(batch, tmp_path / "flight_info" / f"{batch_index}.parquet")
        main(
            [
                "stream",
                "daily_delay_rates",
                "--arrivals",
                str(tmp_path),
                "--warehouse",
                warehouse.root,
            ]
        )
    assert_same_rows(
        warehouse.read("daily_delay_rates"), awkward.by_sql("stream_delay_rates")
    )
