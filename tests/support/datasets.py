"""Helpers for building test datasets and comparing Spark results with reference implementations."""

import math
from concurrent.futures import Executor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ontime.catalog import get_named_queries
from ontime.schemas import TABLE_SCHEMAS
from ontime.sources.tables import read_table, table_path
from ontime.sql_text import build_sql
from tests.support.plans import unscalable_steps

QUERIES = get_named_queries()


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(output_dir, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Any table missing from `tables` is written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


class Dataset:
    """A directory of input tables. Named queries can run concurrently; each runs once and its result is cached."""

    def __init__(
        self, spark: SparkSession, path: str, pool: Executor, watch_plans: bool = False
    ):
        self._watch_plans = watch_plans
        self.spark = spark
        self.path = path
        self._pool = pool
        self._runs = {}
        self.duck = duckdb.connect()
        for name in TABLE_SCHEMAS:
            self.duck.read_parquet(table_path(path, name)).create_view(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name)

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(table_path(self.path, name)).to_pylist()

    def by_sql(self, name: str) -> list[dict]:
        return self.select(build_sql(name))

    def select(self, statement: str) -> list[dict]:
        result = self.duck.sql(statement)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]

    def begin(self, names) -> None:
        for name in names:
            if name not in self._runs:
                self._runs[name] = self._pool.submit(self._run, name)

    def answer(self, name: str) -> list[dict]:
        self.begin([name])
        return self._runs[name].result()[1]

    def unscalable_steps(self, name: str) -> list[str]:
        assert self._watch_plans
        self.begin([name])
        return self._runs[name].result()[0]

    def _run(self, name: str):
        with unscalable_steps(
            self.spark, f"{self.path} {name}" if self._watch_plans else None
        ) as steps:
            return steps, collect_dicts(QUERIES[name](self.spark, self.path))


def select_columns(rows, *columns: str) -> list[dict]:
    return [{name: row.get(name) for name in columns} for row in rows]


def first_row_per_key(rows, group_key, sort_key) -> list[dict]:
    first_by_key = {}
    for row in sorted(rows, key=sort_key):
        first_by_key.setdefault(group_key(row), row)
    return list(first_by_key.values())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""
    actual, expected = (
        collect_dicts(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )

    def sort_key(row):
        values = [row[name] for name in sorted(row)]
        floats = [round(value, 6) for value in values if isinstance(value, float)]
        return repr([value for value in values if not isinstance(value, float)]), floats

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return type(left) is type(right) and left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
