"""Test that multi-stage corpus jobs return the same rows after losing shuffle output, as happens on executor loss."""

import pytest

from ontime.llm.queries import (
    mixture_usage,
    near_duplicate_groups,
    repeated_byte_removal,
    shard_placement,
)
from tests.llm.support import collect_sorted_tuples


@pytest.mark.parametrize(
    "query",
    [repeated_byte_removal, near_duplicate_groups, shard_placement, mixture_usage],
)
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, cluster_like, corpus_dir, request, query
):
    expected = collect_sorted_tuples(query(spark, corpus_dir))
    request.getfixturevalue("losing_shuffles")
    assert collect_sorted_tuples(query(cluster_like, corpus_dir)) == expected
