"""Test that every query with a SQL equivalent returns the same rows as that SQL does in DuckDB."""

import pytest

from ontime.sql_text import has_sql
from tests.support.datasets import QUERIES, assert_same_rows

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]

# Queries with dependencies across partitions, buckets or passes, which small single-partition data would not exercise.
MULTI_PARTITION_QUERIES = [
    "airport_congestion",
    "connection_risk",
    "flight_fact_append",
    "knock_on_delays",
    "late_streaks",
    "list_changes",
    "poll_gaps",
    "priority_flights",
    "schedule_history",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(dataset, name, selected_queries):
    dataset.begin(selected_queries)
    expected = dataset.by_sql(name)
    assert expected, "the input should give the query something to return"
    assert_same_rows(dataset.answer(name), expected)


@pytest.mark.parametrize("name", MULTI_PARTITION_QUERIES)
def test_result_does_not_depend_on_partitioning(awkward, cluster_like, name):
    assert_same_rows(QUERIES[name](cluster_like, awkward.path), awkward.by_sql(name))
