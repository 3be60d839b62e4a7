"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterator
from contextlib import contextmanager
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ontime.llm.tables import SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash key row words size start end first stop bytes copies digest draw rank stratum kept spans fingerprint "
    "shingles upper block tokens cuts host path lines"
).split()


def table(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with a corpus table's schema in up to three partitions. Omitted trailing values are null."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with internal column names."""
    return with_conflicting_columns(table(spark, "documents", rows))


def random_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, an exact duplicate, a reused ID and null IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r"),
        (903, random_text(903, 60_000)),
        (904, random_text(904, 70)),
        (904, random_text(904, 70)),
        (905, random_text(905, 70)),
        (905, random_text(906, 70)),
        (None, random_text(907, 70)),
        (None, random_text(908, 70)),
        (909, "Zwölf Boxkämpfer 😀 機場 \0 ÉCOLE"),
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


@contextmanager
def join_sizes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with Spark's output row count metric for each join run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    row_counts = []
    previous_execution_id = get_last_execution_id()
    yield row_counts
    for execution_id in range(previous_execution_id + 1, get_last_execution_id() + 1):
        metric_values = {
            entry._1(): entry._2()
            for entry in as_java(status_store.executionMetrics(execution_id).toList())
        }
        joins = (
            node
            for node in as_java(status_store.planGraph(execution_id).allNodes())
            if "Join" in node.name()
        )
        row_metrics = (
            metric
            for join in joins
            for metric in as_java(join.metrics())
            if metric.name() == "number of output rows"
        )
        row_counts.extend(
            int(metric_values.get(metric.accumulatorId(), "0").replace(",", ""))
            for metric in row_metrics
        )
