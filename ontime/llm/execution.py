"""Helpers for applying Python functions to Arrow batches and materializing results between job phases."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ontime.sources.scratch import new_scratch_path

_ROW_BATCH_SIZE = 128


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and emit every tuple it returns as an output row.

    Rows are converted to Python objects in small chunks, so a worker needs little more memory than one batch.
    Invalid UTF-8 bytes in string columns are replaced with U+FFFD.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                columns = [
                    column.to_pylist()
                    for column in batch.slice(start, _ROW_BATCH_SIZE).columns
                ]
                results = [
                    result for values in zip(*columns) for result in func(*values)
                ]
                if results:
                    yield pa.record_batch(list(zip(*results)), schema=arrow_schema)

    renamed_df = df.toDF(*(f"value_{i}" for i in range(len(df.columns))))
    input_columns = (
        make_valid_utf8(name) if dtype == "string" else name
        for name, dtype in renamed_df.dtypes
    )
    return renamed_df.select(*input_columns).mapInArrow(map_batches, schema)


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and let Spark clean up its upstream shuffle files.

    Spark only cleans up a shuffle after its handle is garbage collected, which can take 30 minutes on an idle
    heap. Without an explicit GC, a job would need disk space for all of its phases at once.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(df.sparkSession, "phase")
    df.write.parquet(scratch_path, compression="zstd")
    # Spark's listeners retain the last query plan until another query runs.
    spark.range(0).collect()
    spark._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(scratch_path)
