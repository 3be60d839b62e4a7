"""Read input tables as Parquet file streams."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ontime.schemas import TABLE_SCHEMAS
from ontime.sources.scratch import new_scratch_path
from ontime.sources.tables import read_table, table_path

# Spark ignores files older than maxFileAge (default: one week), measured from the newest file it has seen.
_MAX_FILE_AGE = "365000d"


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files that land in ``folder`` with an input table's schema, regardless of file age."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(spark: SparkSession, folder: str, table: str, batches: int = 3) -> DataFrame:
    """Stream an input table in place, in at most ``batches`` micro-batches. The table must be a directory of files."""
    num_files = len(read_table(spark, folder, table).inputFiles())
    return read_file_stream(
        spark, table_path(folder, table), table, math.ceil(num_files / batches)
    )


def replay_copy(
    spark: SparkSession,
    folder: str,
    table: str,
    columns: Sequence[str],
    batches: int = 3,
) -> DataFrame:
    """Replay a table in any layout by first copying ``columns`` to files range-partitioned by arrival order."""
    df = read_table(spark, folder, table)
    scratch_dir = new_scratch_path(spark, "replay")
    num_files = batches * spark.sparkContext.defaultParallelism
    df.repartitionByRange(num_files, df.columns[0]).select(*columns).write.parquet(
        table_path(scratch_dir, table)
    )
    return replay(spark, scratch_dir, table, batches)
