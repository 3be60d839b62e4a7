"""Test how often loads shuffle and sort full-width list rows, which drives disk and memory usage at scale."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame

from ontime.operators.dedup import deduplicate_by_rank
from ontime.operators.ordering import range_partition
from ontime.plans.pages.lists import END_OF_LIST, extract_list_rows
from ontime.schemas import LIST_FIELDS
from ontime.sql_text import has_sql
from ontime.streaming.arrivals import replay_copy
from ontime.streaming.lists import LiveFlights
from tests.support.datasets import QUERIES, Dataset, assert_same_rows, write_tables
from tests.support.plans import get_operator_input_columns, get_executed_plan


@pytest.fixture(scope="module")
def polled(spark, pool, tmp_path_factory):
    """Build a dataset of hourly flight observations, with later hours first and every observation duplicated."""
    observations = [
        dict.fromkeys(LIST_FIELDS, f"x{i % 3}")
        | {
            "row_id": i,
            "corp": "AAA",
            "query_date": datetime(2025, 10, 4 + i % 2, 23 - i // 3),
            "sync": 0,
        }
        for i in range(60)
    ]
    record = {
        "record_id": 1,
        "corp": "AAA",
        "link": "x1",
        "landing_time_actual": "10:00",
    }
    carrier = {"corp": "AAA", "company": "A", "corp_order": 1}
    tables = {
        "flight_list": observations * 2,
        "flight_info": [record],
        "carriers": [carrier],
    }
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("polled"), tables), pool)


@pytest.fixture
def computed_by(spark, polled, monkeypatch):
    """Provide a query runner that captures every DataFrame a query writes, checkpoints or returns.

    The runner also checks the result against the query's reference SQL, if it has any.
    """
    captured_dfs = []

    def spy_on(method):
        def wrapper(self, *args, **kwargs):
            captured_dfs.append(
                self._df if isinstance(self, DataFrameWriter) else self.select("*")
            )
            return method(self, *args, **kwargs)

        return wrapper

    for cls, method_name in [
        (DataFrameWriter, "save"),
        (DataFrameWriter, "parquet"),
        (DataFrame, "checkpoint"),
    ]:
        monkeypatch.setattr(cls, method_name, spy_on(getattr(cls, method_name)))

    def run_query(query_name, dataset=polled):
        result_df = QUERIES[query_name](spark, dataset.path)
        if has_sql(query_name):
            assert_same_rows(result_df, dataset.by_sql(query_name))
        return [*captured_dfs, result_df.select("*")]

    return run_query


def count_full_list_shuffles(dfs):
    return sum(
        {"sync", "flight_type"} <= columns
        for df in dfs
        for columns in get_operator_input_columns(df, "Exchange")
    )


def first_operators_after_list_scans(dfs):
    """Collect the first Sort, Exchange or HashAggregate downstream of each flight list scan into a set."""
    first_operators = set()
    for df in dfs:
        ancestors = {}
        for indent, operator, details in re.findall(
            r"(?m)^([ :]*)[+:]- (\w+)(.*)", get_executed_plan(df)
        ):
            ancestors = {
                depth: name for depth, name in ancestors.items() if depth < len(indent)
            } | {len(indent): operator}
            if operator == "FileScan" and "row_id#" in details:
                first_operators.update(
                    [
                        name
                        for name in ancestors.values()
                        if name in ("Sort", "Exchange", "HashAggregate")
                    ][-1:]
                )
    return first_operators


def test_range_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("ontime.operators.ordering._MAX_RANGE_ROWS", 100)
    sizes_df = (
        range_partition(spark.range(3000), ["id"])
        .select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    assert max(size for _, size in sizes_df.collect()) < 150


def test_mark_synced_shuffles_list_once_per_write(computed_by):
    assert count_full_list_shuffles(computed_by("mark_synced")) == 2


def test_raw_zone_export_shuffles_list_once(computed_by):
    assert count_full_list_shuffles(computed_by("raw_zone_export")) == 1


def test_deduplicate_by_rank_keeps_first_row_and_distinct_null_rank_rows(spark):
    expected = [
        ("a", 1, None),
        ("b", 3, 3),
        (None, 4, 9),
        ("a", None, 7),
        ("a", None, 8),
        ("a", None, None),
    ]
    df = spark.createDataFrame(
        [("a", 2, 5), (None, 6, 1), *expected, *expected],
        "text string, id long, time long",
    )
    assert_same_rows(
        deduplicate_by_rank(df, ["id", "time"], col("id")),
        spark.createDataFrame(expected, df.schema),
    )


def test_flight_rebuild_shuffles_list_once_without_sorting_scan_output(computed_by):
    captured_dfs = computed_by("flight_fact")
    assert count_full_list_shuffles(captured_dfs) == 1
    assert first_operators_after_list_scans(captured_dfs) == {
        "Exchange",
        "HashAggregate",
    }


def test_page_stream_parses_each_page_once(spark, awkward, warehouse):
    page_stream = replay_copy(
        spark, awkward.path, "list_pages", LiveFlights.inputs["list_pages"], batches=1
    )
    job = LiveFlights(warehouse)
    query = job.start(page_stream)
    query.awaitTermination()
    assert query._jsq.explainInternal(False).count(END_OF_LIST) == 1
    valid_df = extract_list_rows(awkward.table("list_pages")).filter(
        "reject_reason IS NULL"
    )
    assert_same_rows(job.result().select("link"), valid_df.select("link").distinct())


def test_first_observation_query_deduplicates_before_sorting(computed_by):
    assert first_operators_after_list_scans(
        computed_by("first_sighting_per_flight_and_route")
    ) == {"HashAggregate"}


def test_flight_fact_append_deduplicates_before_sorting(computed_by):
    assert first_operators_after_list_scans(computed_by("flight_fact_append")) == {
        "HashAggregate"
    }


def test_combined_day_lists_deduplicates_before_sorting(computed_by):
    assert first_operators_after_list_scans(computed_by("combined_day_lists")) == {
        "HashAggregate"
    }


def test_daily_loads_do_not_sort_full_list(computed_by):
    assert first_operators_after_list_scans(computed_by("daily_runs")) == {
        "HashAggregate"
    }


def test_incremental_merge_deduplicates_existing_lists_first(computed_by, awkward):
    assert first_operators_after_list_scans(
        computed_by("incremental_list_merge", awkward)
    ) == {"HashAggregate"}
