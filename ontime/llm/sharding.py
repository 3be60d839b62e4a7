"""Shard by proportional stratified interleaving, so every contiguous range of a shard has the corpus's source mix.

Rows are shuffled within their source by a seeded hash. The ``r``-th of a source's ``n`` rows gets the fractional
rank ``(r - 1/2) / n``. All rows are then sorted by that rank and split into equal shards. Both rankings run over
range partitions of narrow rows, so no source is confined to one task. Only built-in DataFrame functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    md5,
    sequence,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from ontime.operators.columns import union_by_name
from ontime.operators.dedup import deduplicate_by_id
from ontime.operators.lookup import lookup_join
from ontime.operators.ordering import with_row_number, with_running_totals
from ontime.sources.scratch import write_through

# Exact duplicate rows are processed in batches of this size, so any number of them can be distributed across tasks.
_COPIES_PER_BATCH = 1024
# JSON serialization drops microseconds by default, which would give distinct rows the same digest.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def interleave_shards(
    df: DataFrame, num_shards: int, source_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive, zero-based ``slot`` within that shard to every row.

    Shard sizes differ by at most one row. Assignments depend on row content and the seed, never on input
    partitioning. Null sources form their own stratum, and ties in fractional rank are broken by the seeded hash.
    Duplicate texts and rows are shuffled independently, like any others. Other columns may hold anything; existing
    ``shard`` and ``slot`` columns are replaced. With fewer rows than shards, some shards are empty. Empty input
    produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    packed = df.select(
        col(source_col).alias("source"),
        struct("*").dropFields("shard", "slot").alias("row"),
    )
    packed = packed.withColumn(
        "digest", unhex(md5(to_json("row", _MICROSECOND_TIMESTAMP_OPTIONS)))
    )
    batches = write_through(_batch_duplicates(packed))
    assignments = _places(batches, num_shards, seed)
    distinct_rows = deduplicate_by_id(packed.select("digest", "row"), "digest")
    # The join for batch 0 reuses the partitioning from deduplication. Only rows with more batches are reshuffled.
    overflow_rows = distinct_rows.join(
        batches.filter("batch > 0"), "digest"
    ).repartition("digest", "batch")
    sharded = union_by_name(
        assignments.filter("batch = 0").join(distinct_rows, "digest"),
        assignments.join(overflow_rows, ["digest", "batch"]),
    )
    return sharded.select("row.*", "shard", "slot")


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_part: int = 100_000
) -> None:
    """Write a new Parquet dataset partitioned as ``shard=S/part=P`` and sorted by slot.

    Splitting into parts avoids writing a large shard from a single task.
    """
    parts = sharded.withColumn("part", expr(f"slot div {rows_per_part}"))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(output_dir)


def _batch_duplicates(packed: DataFrame) -> DataFrame:
    row_counts = packed.groupBy("source", "digest").count()
    batches = row_counts.withColumn(
        "batch", expr(f"explode(sequence(0, (count - 1) div {_COPIES_PER_BATCH}))")
    )
    copies = expr(f"least(count - batch * {_COPIES_PER_BATCH}, {_COPIES_PER_BATCH})")
    return batches.select(
        "source", "digest", "batch", copies.alias("copies")
    ).repartition("digest", "batch")


def _places(batches: DataFrame, num_shards: int, seed: int) -> DataFrame:
    source_counts = write_through(
        batches.groupBy("source").agg(F.sum("copies").alias("source_rows"))
    )
    total_rows = source_counts.agg(F.sum("source_rows")).first()[0] or 1
    exploded = batches.withColumn("copy", explode(sequence(lit(1), "copies")))
    hashed = exploded.select(
        "source",
        "digest",
        "batch",
        xxhash64(lit(seed), "digest", "batch", "copy").alias("draw"),
    )
    ranked = with_running_totals(
        hashed, ["source"], ["draw", "digest"], {"rank": lit(1)}
    )
    fractional_rank = (col("rank") - 0.5) / col("source_rows")
    sort_keys = lookup_join(ranked, source_counts, ["source"]).select(
        fractional_rank.alias("fraction"), "draw", "digest", "batch"
    )
    ordered = with_row_number(sort_keys, sort_keys.columns, "position")
    sharded = ordered.withColumn(
        "shard", expr(f"(position - 1) * {num_shards} div {total_rows}")
    )
    first_position = f"(shard * {total_rows} + {num_shards - 1}) div {num_shards} + 1"
    return sharded.selectExpr(
        "digest",
        "batch",
        "int(shard) AS shard",
        f"position - ({first_position}) AS slot",
    )
