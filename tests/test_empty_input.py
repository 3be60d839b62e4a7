"""Test that every query handles empty input without failing."""

import pytest

from tests.support.datasets import QUERIES

# Reports that have a fixed number of rows.
EXPECTED_ROW_COUNTS = {
    "id_audit": 3,
    "flight_list_profile": 9,
    "crawl_table_sizes": 5,
    "largest_flight_number": 1,
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(empty, name, selected_queries):
    empty.begin(selected_queries)
    assert len(empty.answer(name)) == EXPECTED_ROW_COUNTS.get(name, 0)
