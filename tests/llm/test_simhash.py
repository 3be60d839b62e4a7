"""Test SimHash fingerprints, Golay keys and connected components against their definitions and all-pairs comparison."""

from itertools import combinations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from ontime.llm.components import find_component_roots
from ontime.llm.golay import GolayKeys
from ontime.llm.queries import near_duplicate_groups
from ontime.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    assign_simhash_groups,
)
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    stored,
    collect_sorted_tuples,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_cluster_ids(fingerprints, labels, max_distance=4):
    fingerprints = np.array(fingerprints, np.uint64)
    labels = np.array(labels)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def to_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def test_words_at_hamming_distance_two_share_a_codeword():
    golay = GolayKeys()
    words = np.random.default_rng(0).integers(1 << 23, size=3000)
    codewords = golay.nearby(words)
    assert set((codewords >= 0).sum(axis=1)) == {1, 6}
    for first_bit, second_bit in combinations(range(23), 2):
        other_codewords = golay.nearby(words ^ (1 << first_bit | 1 << second_bit))
        assert (
            (
                (codewords[:, :, None] == other_codewords[:, None])
                & (codewords[:, :, None] >= 0)
            )
            .any(axis=(1, 2))
            .all()
        )


@pytest.mark.parametrize(
    "errors",
    [split for split in product(range(5), repeat=3) if sum(split) in (3, 4)],
    ids=str,
)
def test_fingerprints_share_a_key_for_any_distribution_of_bit_flips(errors):
    golay, rng = GolayKeys(), Random(str(errors))
    for _ in range(40):
        fingerprint, segments = rng.getrandbits(64), [
            range(22),
            range(22, 43),
            range(43, 64),
        ]
        flip_mask = sum(
            1 << bit
            for bits, count in zip(segments, errors)
            for bit in rng.sample(bits, count)
        )
        keys, _ = golay.keys(to_int64([fingerprint, fingerprint ^ flip_mask]))
        assert len(set(keys)) < len(keys)


@pytest.mark.parametrize("distance", [2, 4])
def test_finds_chained_and_dense_components_with_small_tiles(cluster_like, distance):
    rng = Random(distance)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [rng.getrandbits(64)]
    for _ in range(300):
        fingerprints.append(
            flip_bits(fingerprints[-1], rng.choice([1, 2, 3, 4, 4, 4, 5]))
        )
    fingerprints = list(
        {
            *fingerprints,
            *(flip_bits(fingerprints[0], rng.randrange(6)) for _ in range(1200)),
        }
    )
    df = cluster_like.createDataFrame(pa.table({"fingerprint": to_int64(fingerprints)}))
    roots = zip(
        to_int64(fingerprints).tolist(),
        brute_force_cluster_ids(fingerprints, to_int64(fingerprints), distance),
    )
    assert collect_sorted_tuples(
        find_fingerprint_components(df, distance, tile_rows=64)
    ) == sort_rows(p for p in roots if p[0] != p[1])


def test_long_shuffled_chain_is_one_component(cluster_like):
    nodes = Random(0).sample(range(300), 300)
    edges = pa.table(
        {
            "node": list(map(max, nodes, nodes[1:])),
            "lower": list(map(min, nodes, nodes[1:])),
        }
    )
    assert collect_sorted_tuples(
        find_component_roots(cluster_like.createDataFrame(edges))
    ) == sort_rows((n, 0) for n in range(1, 300))


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (1, random_text(903, 60_000) + " more"),
        (2, "One TWO"),
        (3, "one\ttwo"),
        (950, random_text(907, 70)),
    ]
    component_ids = [900, 900, 900, 1, 904, 904, 905, 905, 950, None, 909, 1, 2, 2, 950]
    expected = zip(
        [row[0] for row in rows],
        to_int64([reference_simhash(row[1]) for row in rows]).tolist(),
        component_ids,
    )
    assert collect_sorted_tuples(
        assign_simhash_groups(documents(spark, rows)),
        "doc_id",
        "fingerprint",
        "component_id",
    ) == sort_rows(expected)
    representatives = {
        row for row, component_id in zip(rows, component_ids) if row[0] == component_id
    }
    assert collect_sorted_tuples(
        drop_near_duplicates(documents(spark, rows))
    ) == collect_sorted_tuples(documents(spark, list(representatives)))


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference(spark, corpus_dir):
    ids, texts = zip(*stored(corpus_dir, "documents", "doc_id", "text"))
    fingerprints = [reference_simhash(text) for text in texts]
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        brute_force_cluster_ids(fingerprints, ids),
    )
    assert collect_sorted_tuples(near_duplicate_groups(spark, corpus_dir)) == sort_rows(
        expected
    )
