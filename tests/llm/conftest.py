import os

import duckdb
import pytest

from ontime.llm.tables import SCHEMAS
from ontime.sql_text import build_sql
from tests.llm.support import sort_rows


@pytest.fixture(scope="session")
def corpus_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def by_sql(corpus_dir):
    """Return a function that runs a named library query on the sample corpus in DuckDB and returns sorted rows."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return lambda query_name: sort_rows(
        connection.sql(build_sql(query_name)).fetchall()
    )
