"""Test that jobs return the same rows when shuffle output is lost, as happens on executor failure."""

import pytest

from tests.support.datasets import QUERIES, assert_same_rows


@pytest.mark.parametrize(
    "name",
    ["flight_fact_append", "late_streaks", "mark_synced", "stream_flight_sessions"],
)
def test_result_is_unchanged_after_shuffle_output_loss(
    awkward, cluster_like, losing_shuffles, name
):
    assert_same_rows(QUERIES[name](cluster_like, awkward.path), awkward.by_sql(name))
