"""Test that shards contain every row exactly once, are balanced in size and preserve the source distribution."""

from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
from pyspark.sql.functions import lit, spark_partition_id

from ontime.llm.queries import shard_placement
from ontime.llm.sharding import interleave_shards, write_shards
from ontime.llm.tables import read_corpus
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    stored,
    collect_sorted_tuples,
)

SOURCES = ["hot"] * 10 + ["b"] * 5 + ["c", "c", "", None]
ROWS = [(i, "same text", "en", SOURCES[i % 19]) for i in range(1000, 3003)] + [
    (7, "repeated", None, "b")
] * 40


def group_by_shard(sharded_df, n_shards):
    rows_by_shard = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: row.slot):
        rows_by_shard[row.shard].append(row)
    sizes = [len(rows_by_shard[shard]) for shard in range(n_shards)]
    assert len(rows_by_shard) == n_shards and max(sizes) - min(sizes) <= 1
    assert all(
        [row.slot for row in rows] == list(range(len(rows)))
        for rows in rows_by_shard.values()
    )
    return rows_by_shard.values()


def test_each_shard_and_its_first_half_preserve_source_distribution(cluster_like):
    docs_df = documents(cluster_like, ROWS + edge_case_rows())
    sharded_df = interleave_shards(docs_df.withColumn("shard", lit("old")), 7)
    assert collect_sorted_tuples(
        sharded_df.drop("shard", "slot")
    ) == collect_sorted_tuples(docs_df)
    totals = Counter(row.source for row in docs_df.collect())
    for rows in group_by_shard(sharded_df, 7):
        assert sum(row.doc_id == 7 for row in rows) < 20
        for prefix in (rows, rows[: len(rows) // 2]):
            counts = Counter(row.source for row in prefix)
            assert all(
                abs(counts[source] - n * len(prefix) / totals.total()) < 3
                for source, n in totals.items()
            )


def test_shard_assignments_are_deterministic_per_seed(spark, cluster_like):
    def get_assignments(docs_df, seed):
        return collect_sorted_tuples(
            interleave_shards(docs_df, 7, seed=seed), "doc_id", "shard", "slot"
        )

    baseline = get_assignments(documents(spark, ROWS), 0)
    assert (
        baseline
        == get_assignments(documents(cluster_like, ROWS[::-1]).repartition(5), 0)
        != get_assignments(documents(spark, ROWS), 1)
    )


def test_heavily_duplicated_rows_are_spread_across_partitions(cluster_like):
    df = cluster_like.range(0, 30_000, numPartitions=3).selectExpr(
        "'hot' AS source", "least(id, 100) AS doc_id"
    )
    sharded_df = interleave_shards(df, 7).withColumn("task", spark_partition_id())
    sharded_rows = [row for shard in group_by_shard(sharded_df, 7) for row in shard]
    assert Counter(row.doc_id for row in sharded_rows) == Counter(
        min(i, 100) for i in range(30_000)
    )
    assert max(Counter(row.task for row in sharded_rows).values()) < 10_000


def test_rows_one_microsecond_apart_remain_distinct(spark):
    df = spark.range(3).selectExpr(
        "'s' AS source", "timestamp_micros(id) AS seen", "map('a', 1) AS notes"
    )
    assert collect_sorted_tuples(
        interleave_shards(df, 2).drop("shard", "slot")
    ) == collect_sorted_tuples(df)


def test_fewer_rows_than_shards_and_empty_input(spark):
    group_by_shard(interleave_shards(documents(spark, ROWS[:3]), 40), 40)
    assert interleave_shards(documents(spark, []), 40).count() == 0


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        spark.range(50).selectExpr("id % 2 AS shard", "24 - id div 2 AS slot"),
        f"{tmp_path}/out",
        10,
    )
    parts = sorted(tmp_path.glob("out/shard=1/part=*/*.parquet"))
    assert [
        slot for part in parts for slot in pq.read_table(part)["slot"].to_pylist()
    ] == list(range(25))


def test_shard_placement_matches_sharding_full_documents(spark, corpus_dir):
    sharded_df = interleave_shards(read_corpus(spark, corpus_dir), 40)
    columns = ["doc_id", "shard", "slot"]
    assert collect_sorted_tuples(
        shard_placement(spark, corpus_dir), *columns
    ) == collect_sorted_tuples(sharded_df, *columns)


def test_sample_corpus_shards_are_balanced_and_complete(spark, corpus_dir):
    placement_df = shard_placement(spark, corpus_dir)
    group_by_shard(placement_df, 40)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in stored(corpus_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 16, crc32(text), "rows", None) for doc_id, text in texts
    ]
    assert collect_sorted_tuples(
        placement_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sort_rows(expected)
