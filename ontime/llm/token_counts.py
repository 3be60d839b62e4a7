"""Count tokens per document in flat, unindexed token files delimited by an end-of-document (EOD) token.

Files are split into blocks that tasks read by byte range and search with one vectorised comparison, so a file of
any size is processed in parallel. A prefix scan over one summary row per block then gives each block the number
of documents that ended before it and the position of the previous EOD token.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, zeroifnull

from ontime.operators.columns import union_by_name
from ontime.sources.scratch import write_through

_BLOCKS_PER_TASK = 16


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return each document's ``file``, 0-based ``ordinal`` in that file, ``start`` and ``n_tokens`` (excluding EOD).

    ``path`` is a file, directory or glob on a file system supported by both Spark and PyArrow, ``end_id`` is the
    EOD token id, and ``dtype`` is the NumPy type of a token. Consecutive EOD tokens delimit an empty document, a
    document may span any number of blocks, and duplicate documents are counted separately. Tokens after a file's
    last EOD token form a document with ``terminated`` set to false; trailing bytes that do not fill a token are
    ignored. Empty files and empty directories produce no rows.
    """
    token_bytes = np.dtype(dtype).itemsize
    binary_files = spark.read.format("binaryFile").load(path)
    files = binary_files.selectExpr(
        "_metadata.file_path AS file", f"length div {token_bytes} AS file_tokens"
    )
    offsets = explode(sequence(lit(0), col("file_tokens") - 1, lit(block_tokens)))
    blocks = files.filter("file_tokens > 0").withColumn("offset", offsets)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, blocks.count() // _BLOCKS_PER_TASK
    )
    scan_blocks = partial(
        _find_document_ends, end_id=end_id, dtype=dtype, block_tokens=block_tokens
    )
    schema = "file string, file_tokens long, offset long, found long, last_end long, ends array<long>"
    scanned = write_through(
        blocks.repartition(num_partitions, "file", "offset").mapInArrow(
            scan_blocks, schema
        )
    )

    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = scanned.select(
        "file",
        "offset",
        zeroifnull(F.sum("found").over(preceding_blocks)).alias("ended_before"),
        zeroifnull(F.max("last_end").over(preceding_blocks) + 1).alias("open_since"),
    )
    terminated_docs = scanned.join(prefix_stats, ["file", "offset"]).selectExpr(
        "file",
        "inline(transform(ends, (end, at) -> "
        "struct(ended_before + at AS ordinal, coalesce(get(ends, at - 1) + 1, open_since) AS start, end AS end)))",
        "true AS terminated",
    )
    trailing_docs = scanned.groupBy("file", col("file_tokens").alias("end")).agg(
        F.sum("found").alias("ordinal"),
        (F.max("last_end") + 1).alias("start"),
        lit(False).alias("terminated"),
    )
    documents = union_by_name(terminated_docs, trailing_docs.filter("start < end"))
    return documents.selectExpr(
        "file", "ordinal", "start", "end - start AS n_tokens", "terminated"
    )


def _find_document_ends(
    batches: Iterator[pa.RecordBatch], end_id: int, dtype: str, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block with the file positions of its EOD tokens, their count, and the last position (-1 if none)."""
    token_bytes = np.dtype(dtype).itemsize
    for block in (block for batch in batches for block in batch.to_pylist()):
        filesystem, path = FileSystem.from_uri(block["file"])
        count = min(block_tokens, block["file_tokens"] - block["offset"])
        with filesystem.open_input_file(path) as file:
            tokens = np.frombuffer(
                file.read_at(count * token_bytes, block["offset"] * token_bytes),
                dtype,
                count,
            )
        ends = np.flatnonzero(tokens == end_id) + block["offset"]
        summary = block | {
            "found": len(ends),
            "last_end": int(ends.max(initial=-1)),
            "ends": ends,
        }
        yield pa.RecordBatch.from_pylist([summary])
