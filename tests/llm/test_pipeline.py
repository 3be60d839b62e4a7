"""Test that each pipeline stage transforms the output of the previous stage. All text is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from ontime.llm.execution import materialize_and_release_shuffles
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    table,
    collect_sorted_tuples,
)

BENCHMARK_ITEM = random_text(5000, 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "labels": [(doc_id, int(doc_id < 250)) for doc_id in range(260)],
        "benchmark": [(0, BENCHMARK_ITEM)],
        "documents": [],
    }
    for table_name, rows in tables.items():
        table(spark, table_name, rows).write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, folder):
    clean_rows = [
        (doc_id, random_text(doc_id, 80), "en", f"source{doc_id % 3}")
        for doc_id in range(250)
    ]
    low_quality_rows = [
        (doc_id, random_text(doc_id, 80).replace(" ", " ## "), "en", "source0")
        for doc_id in range(250, 270)
    ]
    duplicate_rows = [
        (300, *clean_rows[0][1:]),
        (301, clean_rows[1][1].replace("a", "A")),
        (950, random_text(903, 60_000) + " more"),
    ]
    contaminated_rows = [
        (302, f"{random_text(302, 900)} {BENCHMARK_ITEM}", "en", "source1")
    ]
    long_edge_cases = edge_case_rows()[3:-1]
    retained_rows = clean_rows + list(dict.fromkeys(long_edge_cases))

    docs = documents(
        spark,
        clean_rows
        + low_quality_rows
        + duplicate_rows
        + contaminated_rows
        + edge_case_rows(),
    )
    stage_outputs = [
        docs := materialize_and_release_shuffles(stage(spark, docs, folder))
        for _, stage in corpus_pipeline.STAGES
    ]
    *filtered_dfs, mixed_df, sharded_df = stage_outputs
    for result, expected_rows in zip(
        filtered_dfs,
        [
            clean_rows + duplicate_rows + contaminated_rows + long_edge_cases,
            retained_rows + contaminated_rows,
            retained_rows,
        ],
        strict=True,
    ):
        assert collect_sorted_tuples(result) == collect_sorted_tuples(
            documents(spark, expected_rows)
        )

    assert mixed_df.dtypes == documents(spark, []).dtypes
    counts_before, counts_after = (
        Counter(
            token
            for (text,) in collect_sorted_tuples(df, "text")
            for token in text.split()
        )
        for df in (filtered_dfs[-1], mixed_df)
    )
    assert (
        counts_after <= counts_before + counts_before
        and abs(counts_after.total() - 1.5 * counts_before.total()) <= 2
    )
    assert collect_sorted_tuples(
        sharded_df.drop("shard", "slot")
    ) == collect_sorted_tuples(mixed_df)
    assert collect_sorted_tuples(sharded_df.filter("slot = 0"), "shard") == sort_rows(
        (shard,) for shard in range(40)
    )


def test_empty_corpus(spark, folder):
    sharded_df = corpus_pipeline.run(spark, folder)
    assert (sharded_df.count(), sharded_df.columns[-2:]) == (0, ["shard", "slot"])
