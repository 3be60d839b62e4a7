"""Read input tables with their declared schemas. Each table is one Parquet file or directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ontime.schemas import TABLE_SCHEMAS
from ontime.session import setting


class UnknownTableError(LookupError):
    """Raised when the requested table does not exist in the source."""

    def __init__(self, name: str, source: str):
        super().__init__(f"there is no table {name!r} in {source}")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that the optimizer can prune from unions and joins."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .filter("false")
    )


def table_path(data_dir: str, name: str) -> str:
    if name not in TABLE_SCHEMAS:
        raise UnknownTableError(name, data_dir)
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_paths(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read files or directories, listing them with one task per core instead of Spark's default of one per path."""
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    with setting(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        listing_parallelism,
    ):
        return spark.read.load(paths, file_format, schema, **(options or {}))
