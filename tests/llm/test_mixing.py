"""Test that a mixture meets its token targets and that its blocks, documents and usage report are consistent."""

from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from ontime.llm.mixing import compute_capped_targets, mix_sources
from ontime.llm.queries import mixture_usage
from ontime.llm.sampling import permute_indices, compute_shard_counts
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    stored,
    collect_sorted_tuples,
)
from tests.support.plans import get_operator_input_columns

SETTINGS = {"budget": 1.5, "max_epochs": 2, "block_tokens": 16, "shard_blocks": 20}
SOURCES = ["é", "B", "a", None]
# Each token encodes its document ID and its position in that document.
ROWS = [
    (
        doc_id,
        " "
        + "\n ".join(
            f"{doc_id}:{position}" for position in range(Random(doc_id).randrange(60))
        ),
        None,
        SOURCES[doc_id % 4],
    )
    for doc_id in range(120)
]


def expected_source_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes) - sum(2 * sizes[i] for i in capped)
        uncapped_weight = sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        targets = [
            2 * size if i in capped else remaining_budget * weights[i] / uncapped_weight
            for i, size in enumerate(sizes)
        ]
        if not (
            over_cap := {i for i, size in enumerate(sizes) if targets[i] > 2 * size}
        ):
            return targets
        capped |= over_cap


def assert_usage_matches_targets(usage):
    sources = sorted(
        {row.source for row in usage}, key=lambda source: (source is None, source)
    )
    rows_by_source = [
        [row for row in usage if row.source == source] for source in sources
    ]
    sizes = [sum(row.size for row in rows) for rows in rows_by_source]
    for rows, size, target in zip(
        rows_by_source,
        sizes,
        expected_source_targets(sizes, ([5, 2, 1] * len(sizes))[: len(sizes)]),
    ):
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - target) <= 0.501
        assert all(
            target // size * row.size <= row.taken <= 2 * row.size for row in rows
        )


def test_capped_targets_match_reference():
    for seed in range(200):
        sizes = Random(seed).choices([0, 1, 30, 500], k=6)
        weights = Random(-seed).choices([1, 2, 5], k=6)
        assert compute_capped_targets(sizes, weights, 1.5, 2) == pytest.approx(
            expected_source_targets(sizes, weights)
        )
    assert compute_capped_targets([10, 10], [1, 0], 5, 2) == [20, 0]


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1000])
def test_index_permutations(size):
    permutation = permute_indices(np.arange(size), size, [1]).tolist()
    assert sorted(permutation) == list(range(size))
    assert permute_indices(np.array([size - 1]), size, [1]).tolist() == permutation[-1:]
    assert (
        size < 16
        or sorted(permutation)
        != permutation
        != permute_indices(np.arange(size), size, [2]).tolist()
    )


def test_shard_counts_approximate_multinomial_and_sum_to_quotas():
    quotas = np.array([50_000, 0, 30_000, 19_950])
    offsets, counts = map(
        np.array,
        zip(
            *(compute_shard_counts(quotas, shard, 100, seed=3) for shard in range(1000))
        ),
    )
    assert counts.sum(axis=1).tolist() == [100] * 999 + [50]
    assert (counts.sum(axis=0) == quotas).all() and (
        counts.cumsum(axis=0) - counts == offsets
    ).all()
    assert 20 < counts[:-1, 0].var() < 60


def test_blocks_documents_and_usage_are_consistent(spark, cluster_like):
    mixture = mix_sources(documents(cluster_like, ROWS), (5, 2, 1), **SETTINGS)
    usage = mixture.usage().collect()
    blocks = mixture.blocks().collect()
    mixed_docs = mixture.documents().collect()
    assert_usage_matches_targets(usage)
    token_counts = Counter(token for block in blocks for token in block.tokens)
    assert max(token_counts.values()) == 2
    assert token_counts == Counter(
        token for row in mixed_docs for token in row.text.split()
    )
    assert Counter(
        int(token.split(":")[0]) for token in token_counts.elements()
    ) == +Counter({row[0]: row.taken for row in usage})
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(i, 20) for i in range(len(blocks))
    ]
    assert sum(len(block.tokens) != 16 for block in blocks) <= 2 * 4

    two_epoch_doc_ids = {row.doc_id for row in usage if row.taken == 2 * row.size}
    assert all(
        row.text == ROWS[row.doc_id][1]
        for row in mixed_docs
        if row.doc_id in two_epoch_doc_ids
    )
    assert all(
        row.n_chars == len(row.text) and row.tokens == "extra" for row in mixed_docs
    )
    reversed_input_mixture = mix_sources(
        documents(spark, ROWS[::-1]), (5, 2, 1), **SETTINGS
    )
    assert collect_sorted_tuples(reversed_input_mixture.blocks()) == sort_rows(
        map(tuple, blocks)
    )


def test_usage_matches_block_token_counts(spark):
    mixture = mix_sources(documents(spark, ROWS), (5, 2, 1), **SETTINGS)
    filtered_mixture = replace(mixture, docs=mixture.docs.filter("doc_id < 60"))
    tokens_per_doc = Counter()
    for block in filtered_mixture.blocks().collect():
        token_doc_ids = [int(token.split(":")[0]) for token in block.tokens]
        assert token_doc_ids == [
            part.doc_id for part in block.parts for _ in range(part.taken)
        ]
        tokens_per_doc.update(token_doc_ids)
    assert tokens_per_doc and tokens_per_doc == +Counter(
        {row.doc_id: row.taken for row in filtered_mixture.usage().collect()}
    )


def test_text_is_shuffled_once_in_full_and_once_as_slices(cluster_like):
    shuffle_inputs = get_operator_input_columns(
        mix_sources(documents(cluster_like, ROWS), (5, 2, 1), **SETTINGS).blocks(),
        "Exchange",
    )
    assert (
        len(
            [
                columns
                for columns in shuffle_inputs
                if "key" in columns and not columns & {"cuts", "start"}
            ]
        )
        == 1
    )
    assert not any({"slot", "buf"} <= columns for columns in shuffle_inputs)


def test_edge_case_rows_with_weights_by_source_name(spark):
    mixture = mix_sources(
        documents(spark, [*edge_case_rows(), (1, "left out", None, "unnamed")]),
        {None: 1},
        budget=2,
    )
    sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in edge_case_rows()
    ]
    assert collect_sorted_tuples(mixture.usage(), "doc_id", "taken") == sort_rows(
        [(1, 0), *((doc_id, 2 * size) for doc_id, size in sizes)]
    )
    assert collect_sorted_tuples(mixture.documents(), "doc_id", "text") == sort_rows(
        edge_case_rows()[3:] * 2
    )


def test_row_in_multiple_sources_is_counted_per_source(spark):
    rows = [
        (doc_id, "one two three", "en", source)
        for doc_id in (7, None)
        for source in ("a", "a", "b", None)
    ]
    mixed_df = mix_sources(
        documents(spark, rows), (2, 1, 1), budget=2, block_tokens=2
    ).documents()
    assert collect_sorted_tuples(
        mixed_df, "doc_id", "text", "lang", "source"
    ) == sort_rows(rows * 2)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_tokens(spark, rows):
    mixture = mix_sources(documents(spark, rows), (1,))
    assert (
        mixture.usage().count(),
        mixture.blocks().count(),
        mixture.documents().count(),
    ) == (len(rows), 0, 0)


def test_sample_corpus_usage_matches_targets(spark, corpus_dir):
    usage = mixture_usage(spark, corpus_dir).collect()
    assert_usage_matches_targets(usage)
    texts = stored(corpus_dir, "documents", "doc_id", "text")
    assert sort_rows(row[:2] for row in usage) == sort_rows(
        (doc_id, len(text.encode().split())) for doc_id, text in texts
    )
