"""Test load outputs, and that incremental, repeated and resumed runs produce the same tables."""

from datetime import date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, count, expr, lit

from ontime.functions.clocks import on_days
from ontime.plans.delays.rates import delay_rate_by_carrier
from ontime.plans.loads.daily import run_daily_loads, get_run_date_range
from ontime.plans.loads.day_lists import (
    CarrierDayLists,
    load_hours,
    open_published_day_lists,
)
from ontime.plans.loads.details import (
    find_flights_to_crawl,
    ingest_detail_pages,
    open_details,
    open_sync_list,
    update_sync_flags,
)
from ontime.plans.loads.dimensions import (
    AIRPORTS,
    ROUTES,
    flag_new,
    load_airports,
    load_routes,
)
from ontime.plans.loads.exports import export_raw_lists, raw_zone
from ontime.plans.loads.flights import (
    FLIGHTS,
    append_flights,
    flight_fact_append,
    publish_star_schema,
    rebuild_flights,
)
from ontime.plans.loads.lists import prepare_lists
from ontime.plans.loads.utc import UTC_COLUMNS, publish_utc
from ontime.plans.pages.details import ERROR_STATUSES
from ontime.plans.quality.details import validate_records
from ontime.schemas import TABLE_SCHEMAS
from ontime.sources.csv_files import read_csv
from tests.support.datasets import assert_same_rows, select_columns, collect_dicts
from tests.support.stops import stopping_at


def list_files(directory, pattern="part-*"):
    return set(Path(directory).rglob(pattern))


def values(df, column):
    return sorted(row[column] for row in df.collect())


def test_hourly_load_is_order_independent_and_idempotent(
    spark, awkward, warehouse, tmp_path
):
    tables = [awkward.table("list_pages"), awkward.table("carriers")]
    roots = [f"{tmp_path}/a", f"{tmp_path}/b"]
    later_hours = [
        datetime(2025, 10, 4, 2),
        datetime(2025, 10, 5, 2),
        datetime(2025, 10, 20),
    ]
    load_hours(*tables, later_hours, warehouse, roots)
    other_partition_files = list_files(f"{roots[0]}/dt=2025-10-05")
    assert load_hours(
        *tables, [datetime(2025, 10, 4, 1), later_hours[0]], warehouse, roots
    ) == [date(2025, 10, 4)]

    assert (
        other_partition_files
        and list_files(f"{roots[0]}/dt=2025-10-05") == other_partition_files
    )
    for root in roots:
        assert_same_rows(
            open_published_day_lists(spark, root).read(),
            awkward.answer("hourly_list_load"),
        )
        assert all(
            file.read_bytes().startswith(b"\xef\xbb\xbfcorp,query_date,")
            for file in list_files(root)
        )
    assert_same_rows(
        warehouse.read("quarantine/list_rows"), awkward.answer("list_rejects")
    )

    files_before_rerun = list_files(warehouse.path("day_lists"), "*") | list_files(
        roots[0]
    )
    assert load_hours(*tables, later_hours, warehouse, roots) == []
    assert (
        list_files(warehouse.path("day_lists"), "*") | list_files(roots[0])
        == files_before_rerun
    )


def test_hourly_load_raises_on_failed_copy_and_completes_on_retry(
    spark, awkward, warehouse, tmp_path
):
    tables = awkward.table("list_pages"), awkward.table("carriers")
    (tmp_path / "file").touch()
    with pytest.raises(Py4JJavaError):
        load_hours(*tables, None, warehouse, [f"{tmp_path}/a", f"{tmp_path}/file/b"])
    load_hours(*tables, None, warehouse, [f"{tmp_path}/a", f"{tmp_path}/b"])
    for root in "ab":
        assert_same_rows(
            open_published_day_lists(spark, f"{tmp_path}/{root}").read(),
            awkward.answer("hourly_list_load"),
        )


def test_merge_pages_is_incremental_and_idempotent(awkward, warehouse):
    day_lists = CarrierDayLists(awkward.table("flight_list"), warehouse)
    pages_df = awkward.table("list_pages")
    day_lists.merge_pages(pages_df.filter("page_id < 60"))
    initial_files = list_files(day_lists.folders.root)
    day_lists.merge_pages(pages_df)
    report_df = day_lists.merge_pages(pages_df)

    assert initial_files < list_files(day_lists.folders.root)
    assert set(values(report_df, "added")) == {0}
    assert_same_rows(day_lists.read(), awkward.answer("incremental_list_merge"))
    row_counts_df = (
        day_lists.folders.read()
        .groupBy("dt", "corp")
        .agg(count("*").alias("row_count"))
    )
    assert_same_rows(report_df.drop("added"), row_counts_df)


def test_detail_ingest_resumes_after_interruption(awkward, warehouse):
    pages_df = awkward.table("detail_pages")
    lists_df = awkward.table("flight_list")
    open_details(warehouse, awkward.table("flight_info"))
    with stopping_at("details", after=True):
        ingest_detail_pages(pages_df.filter("page_id < 150"), lists_df, warehouse)
    assert_same_rows(
        ingest_detail_pages(pages_df, lists_df, warehouse),
        awkward.answer("detail_ingest"),
    )

    statuses = awkward.answer("detail_page_status")
    listed_links = {row["link"] for row in awkward.rows("flight_list")}
    error_pages = [page for page in statuses if page["status"] in ERROR_STATUSES]
    unlisted_pages = [page for page in statuses if page["link"] not in listed_links]
    columns = ["page_id", "corp", "link", "status"]
    assert_same_rows(
        warehouse.read("quarantine/detail_pages").drop("html"),
        select_columns(error_pages, *columns),
    )
    assert_same_rows(
        warehouse.read("reports/unlisted_pages"),
        select_columns(unlisted_pages, *columns),
    )


@pytest.mark.parametrize(
    "table, load, query",
    [(AIRPORTS, load_airports, "airport_dim"), (ROUTES, load_routes, "route_dim")],
)
def test_dimension_load_is_idempotent(spark, awkward, warehouse, table, load, query):
    table.open(warehouse, awkward.path)
    for _ in range(2):
        loaded_df = load(
            awkward.table("flight_list"), awkward.table("carriers"), warehouse
        )
    exported_df = read_csv(
        spark,
        warehouse.path(f"{table.name}/csv/version=3"),
        TABLE_SCHEMAS[table.earlier_loads],
    )
    assert_same_rows(flag_new(loaded_df), awkward.by_sql(query))
    assert_same_rows(exported_df.fillna(""), loaded_df.select(*table.columns))
    assert_same_rows(
        warehouse.read("reports/missing_lists"), awkward.by_sql("skipped_day_lists")
    )


def test_airport_ids_start_at_one_for_empty_table(awkward, warehouse):
    ids = values(
        load_airports(
            awkward.table("flight_list"), awkward.table("carriers"), warehouse
        ),
        "apt_id",
    )
    assert ids == [f"APT{number:03}" for number in range(1, len(ids) + 1)]


def test_interrupted_rebuild_preserves_existing_flights_and_cleaned_lists(
    spark, awkward, warehouse
):
    lists_df = awkward.table("flight_list")
    carriers_df = awkward.table("carriers")
    FLIGHTS.open(warehouse, awkward.path)
    with stopping_at("flights"):
        rebuild_flights(lists_df, carriers_df, warehouse)
    cleaned_df = spark.read.parquet(
        warehouse.path("cleaned_lists/dt=2025-10-04/corp=AAA")
    )
    assert_same_rows(
        warehouse.read("flights").select(*FLIGHTS.columns),
        awkward.rows("stored_flights"),
    )
    expected = [
        row
        for row in awkward.by_sql("prepared_lists")
        if (row["dt"].day, row["corp"]) == (4, "AAA")
    ]
    assert_same_rows(
        cleaned_df,
        select_columns(
            {row["row_id"]: row for row in expected}.values(), *cleaned_df.columns
        ),
    )


def test_incremental_flight_append_matches_single_load_after_interruption(
    awkward, warehouse
):
    prepared_df = prepare_lists(awkward.table("flight_list"), awkward.table("carriers"))
    first_batch_df = prepared_df.filter(
        on_days("dt", [date(2025, 10, 3), date(2025, 10, 4)])
    )
    append_flights(FLIGHTS.open(warehouse, awkward.path), first_batch_df)
    with stopping_at("flights"):
        append_flights(FLIGHTS.open(warehouse), prepared_df)
    append_flights(FLIGHTS.open(warehouse), prepared_df)
    assert_same_rows(
        flag_new(warehouse.read("flights")), awkward.by_sql("flight_fact_append")
    )


def test_id_prefix_and_width_are_configurable(spark, awkward):
    new_flights_df = flight_fact_append(
        spark, awkward.path, id_prefix="F-", id_width=12
    ).filter("is_new")
    assert values(new_flights_df, "flight_id")[0] == "F-005000000001"


def test_daily_runs_resume_after_interruption_and_skip_completed_dates(
    awkward, warehouse
):
    start_date, end_date = get_run_date_range(awkward.table("flight_list")).first()
    with stopping_at("routes", commit=3):
        run_daily_loads(awkward.path, warehouse, start_date, end_date, dates_per_pass=3)
    assert warehouse.read("run_log").count() == 3

    assert_same_rows(
        run_daily_loads(awkward.path, warehouse, start_date, end_date, 2),
        awkward.by_sql("daily_runs"),
    )
    for table, query in {
        "airports": "airport_dim",
        "routes": "route_dim",
        "flights": "flight_fact_append",
    }.items():
        assert_same_rows(flag_new(warehouse.read(table)), awkward.by_sql(query))
    files_before_rerun = list_files(warehouse.root, "*")
    run_daily_loads(awkward.path, warehouse, start_date, end_date)
    assert list_files(warehouse.root, "*") == files_before_rerun


def test_reexport_overwrites_only_requested_date_partition(spark, awkward, tmp_path):
    lists_df = awkward.table("flight_list")
    root = str(tmp_path / "raw")
    assert raw_zone(spark, root).read().count() == 0
    export_raw_lists(lists_df, root)
    other_partition_files = list_files(f"{root}/dt=2025-10-05/corp=AAA")
    export_raw_lists(lists_df, root, [date(2025, 10, 4)])
    assert (
        other_partition_files
        and list_files(f"{root}/dt=2025-10-05/corp=AAA") == other_partition_files
    )
    assert_same_rows(raw_zone(spark, root).read(), awkward.by_sql("raw_zone_export"))


def test_reexport_removes_stale_carrier_and_date_partitions(spark, awkward, tmp_path):
    lists_df = awkward.table("flight_list")
    root = str(tmp_path / "raw")
    days = [date(2025, 10, 4), date(2025, 10, 5)]
    export_raw_lists(lists_df, root, days)
    export_raw_lists(
        lists_df.filter("corp <> 'AAA' AND day(query_date) = 4"), root, days
    )
    expected = [
        row
        for row in awkward.by_sql("raw_zone_export")
        if row["corp"] != "AAA" and row["dt"] == days[0]
    ]
    assert_same_rows(raw_zone(spark, root).read(), expected)


def test_update_sync_flags_rewrites_only_changed_partitions(awkward, warehouse):
    table = open_sync_list(warehouse, awkward.table("flight_list"))
    records_df = awkward.table("flight_info")
    flags_by_id = {row["row_id"]: row for row in awkward.by_sql("mark_synced")}
    deferred_link = max(
        (row for row in flags_by_id.values() if row["changed"]),
        key=lambda row: row["link"],
    )["link"]
    is_deferred = {
        row_id: row["changed"] and row["link"] == deferred_link
        for row_id, row in flags_by_id.items()
    }
    update_sync_flags(table, records_df.filter(col("link") != deferred_link))

    partition_dirs = set(table.folders)
    rows_by_id = {row["row_id"]: row for row in awkward.rows("flight_list")}
    expected = [
        {**rows_by_id[row_id], "sync": row["sync"], "changed": is_deferred[row_id]}
        for row_id, row in flags_by_id.items()
    ]
    assert_same_rows(update_sync_flags(table, records_df), expected)
    assert len(partition_dirs - set(table.folders)) == len(
        {row["query_date"].date() for row in expected if row["changed"]}
    )

    partition_dirs = set(table.folders)
    assert_same_rows(
        update_sync_flags(table, records_df),
        [row | {"changed": False} for row in expected],
    )
    assert set(table.folders) == partition_dirs


def test_detail_ingest_filters_pages_by_fetch_date(awkward, warehouse):
    pages_df = awkward.table("detail_pages").withColumn(
        "fetched_at", expr("make_timestamp_ntz(2025, 10, 6, 0, 0, 0)")
    )
    lists_df = awkward.table("flight_list")
    open_details(warehouse, awkward.table("flight_info"))
    assert (
        ingest_detail_pages(pages_df, lists_df, warehouse, [date(2025, 10, 5)])
        .filter("is_new")
        .count()
        == 0
    )
    assert_same_rows(
        ingest_detail_pages(pages_df, lists_df, warehouse, [date(2025, 10, 6)]),
        awkward.answer("detail_ingest"),
    )


def test_utc_error_report_matches_records_with_null_timestamps(awkward, warehouse):
    converted_rows = collect_dicts(
        publish_utc(
            awkward.table("flight_info"), awkward.table("airport_zones"), warehouse
        )
    )
    incomplete_ids = {
        row["record_id"]
        for row in converted_rows
        if any(row[name] is None for name in UTC_COLUMNS)
    }
    errors_df = warehouse.read("reports/utc_errors")
    assert set(values(errors_df, "record_id")) == incomplete_ids
    assert set(values(errors_df, "problem")) == {
        "bad_date",
        "bad_clock",
        "unknown_zone",
    }


def test_invalid_time_zone_yields_null_timestamps_without_raising(awkward, warehouse):
    zones_df = awkward.table("airport_zones").withColumn("zone_id", lit("Mars/Olympus"))
    assert (
        publish_utc(awkward.table("flight_info"), zones_df, warehouse)
        .dropna(how="all", subset=UTC_COLUMNS)
        .isEmpty()
    )


def test_validation_routes_each_record_to_exactly_one_output(awkward, warehouse):
    validate_records(awkward.table("flight_info"), warehouse)
    combined_df = warehouse.read("valid_records").unionByName(
        warehouse.read("quarantine/records").drop("faults")
    )
    assert_same_rows(combined_df, awkward.table("flight_info").distinct())


def test_star_schema_reports_flights_with_missing_dimension_keys(awkward, warehouse):
    publish_star_schema(
        *map(
            awkward.table,
            ["stored_airports", "stored_routes", "stored_flights", "flight_info"],
        ),
        warehouse,
    )
    expected = {"flights": 6, "without_airport_id": 0, "without_route_id": 2}
    assert_same_rows(warehouse.read("reports/flight_star_gaps"), [expected])


def test_find_flights_to_crawl_accepts_explicit_run_time(awkward):
    pending_df = find_flights_to_crawl(
        awkward.table("flight_list"),
        awkward.table("flight_info"),
        datetime(2025, 10, 5, 20),
    )
    assert {(row.query_date, row.age_days) for row in pending_df.collect()} == {
        (datetime(2025, 10, 3, 20), 2)
    }


def test_lateness_threshold_is_configurable(spark, awkward):
    late_count = sum(
        values(
            delay_rate_by_carrier(spark, awkward.path, late_after=60), "late_flights"
        )
    )
    assert late_count == sum(
        flight["delay"] > 60 for flight in awkward.by_sql("timed_flights")
    )
