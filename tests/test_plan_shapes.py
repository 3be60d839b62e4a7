"""Test the physical plan properties that determine whether a job scales to large, skewed data."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import count, expr, spark_partition_id

from ontime.functions.clocks import in_hours, on_days
from ontime.operators.dedup import keep_first
from ontime.operators.lookup import Salting, flag_matching_rows, rows_not_in
from ontime.operators.ordering import with_lag
from ontime.plans.delays.rates import delay_rate_by_carrier
from ontime.plans.loads.dimensions import new_airports
from ontime.plans.loads.lists import prepare_lists
from ontime.plans.pages.lists import END_OF_LIST, extract_list_rows
from ontime.session import run_concurrently
from ontime.sources.scratch import materialize, write_through
from ontime.sources.tables import read_tables
from tests.support.datasets import assert_same_rows
from tests.support.plans import get_executed_plan, unscalable_steps


@pytest.fixture
def hot(cluster_like):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    cluster_like.conf.set("spark.sql.shuffle.partitions", 32)
    return cluster_like.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) AS key"
    )


@pytest.mark.parametrize("hide", [materialize, write_through])
def test_detects_unscalable_steps_upstream_of_checkpoints_and_writes(spark, hide):
    cross_joined_df = spark.range(3).crossJoin(spark.range(3).toDF("other"))
    ranked_df = spark.range(9).selectExpr("rank() OVER (ORDER BY -id) AS place")
    with unscalable_steps(spark, hide.__name__) as steps:
        run_concurrently(
            spark,
            lambda: hide(cross_joined_df).collect(),
            lambda: hide(ranked_df).collect(),
        )
    assert set(steps) == {"BroadcastNestedLoopJoin", "Window"}


def test_candidate_airports_are_deduplicated_before_join(
    cluster_like, awkward, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        "ontime.operators.ordering.materialize",
        lambda df: plans.append(get_executed_plan(df)) or df,
    )
    stored_df, *input_dfs = read_tables(
        cluster_like, awkward.path, "stored_airports", "flight_list", "carriers"
    )
    new_airports(stored_df, prepare_lists(*input_dfs))
    assert re.search(
        r"(?s)SortMergeJoin \[airport.*Exchange[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial",
        plans[0],
    )


def test_delay_rate_by_carrier_reads_five_columns_and_shuffles_twice(
    cluster_like, awkward
):
    plan = get_executed_plan(delay_rate_by_carrier(cluster_like, awkward.path))
    assert re.search(r"FileScan parquet \[(.*?)\]", plan)[1].count(",") == 4
    assert "IsNotNull(link), IsNotNull(landing_time_actual)" in plan
    assert plan.count("Exchange") == 2


def test_day_and_hour_filters_are_pushed_down(awkward):
    filters = [
        ("flight_list", on_days("query_date", [date(2025, 10, 4)])),
        ("flight_info", on_days("dt", [date(2025, 10, 4), date(2025, 10, 6)])),
        ("list_pages", in_hours("query_date", [datetime(2025, 10, 4, 2)])),
    ]
    for table, condition in filters:
        assert re.search(
            r"PushedFilters: \[[^\]]*GreaterThan",
            get_executed_plan(awkward.table(table).filter(condition)),
        )


def test_filtering_parsed_rows_does_not_reparse_pages(awkward):
    valid_df = extract_list_rows(awkward.table("list_pages")).filter(
        "reject_reason IS NULL"
    )
    assert get_executed_plan(valid_df).count(END_OF_LIST) == 1


def test_keep_first_partially_deduplicates_before_shuffle(hot):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_executed_plan(keep_first(hot, ["key"], ["id"])),
    )


@pytest.mark.parametrize(
    "look_up", [rows_not_in, lambda *args: flag_matching_rows(*args, "found")]
)
def test_lookup_uses_aqe_skew_join(cluster_like, hot, look_up):
    for config_key in [
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ]:
        cluster_like.conf.set(f"spark.sql.adaptive.{config_key}", "16k")
    joined_df = look_up(hot, hot.filter("id < 100"), ["key"])
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("hot_key", ["'0'", "NULL"])
def test_salting_distributes_hot_key_without_changing_results(hot, hot_key):
    df = hot.withColumn("key", expr(f"if(key = '0', {hot_key}, key)"))
    lookup_df = df.filter("id < 100")
    salting = Salting.of(df, ["key"], "id")
    salted_df = flag_matching_rows(df, lookup_df, ["key"], "found", salting)
    partition_counts = (
        salted_df.withColumn("task", spark_partition_id())
        .groupBy("task", "found")
        .count()
        .collect()
    )
    assert len(salting.hot_hashes) == 1
    assert max(row["count"] for row in partition_counts) < 60_000 / 16
    assert_same_rows(salted_df, flag_matching_rows(df, lookup_df, ["key"], "found"))


def test_with_lag_distributes_hot_key_across_partitions(hot):
    lagged_df = with_lag(hot, ["key"], ["id"], "id", "before")
    partition_counts = (
        lagged_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("before"))
        .collect()
    )
    assert max(row_count for _, row_count in partition_counts) < 60_000 / 8
