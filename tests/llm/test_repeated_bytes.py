"""Test suffix arrays against naive sorting, and byte-level deduplication against brute-force window counts."""

import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ontime.llm.anchors import iter_anchored_runs
from ontime.llm.queries import repeated_byte_removal
from ontime.llm.repeated_bytes import remove_repeated_bytes
from ontime.llm.suffix_arrays import Shard, compute_lcp_array, build_suffix_array
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    stored,
    collect_sorted_tuples,
)

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([0, 1, 255]), min_size=1, max_size=150
).map(bytes)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def windows(text, length):
    return [text[offset : offset + length] for offset in range(len(text) - length + 1)]


def reference_byte_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(window) for _, text in texts for window in windows(text, length)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for offset, window in enumerate(windows(text, length)):
            if counts[hash(window)] > 1:
                duplicate_mask[offset : offset + length] = b"x" * length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


def assert_matches_reference(spark, rows, length, **options):
    result = remove_repeated_bytes(documents(spark, rows), length, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(reference_byte_dedup(rows, length))


@deterministic_settings
@given(
    SMALL_ALPHABET_BYTES | st.binary(min_size=1), st.integers(1, 4), st.integers(1, 40)
)
def test_suffix_and_lcp_arrays_match_reference(text, repeats, max_lcp):
    text *= repeats
    expected_order = sorted(range(len(text)), key=lambda offset: text[offset:])
    expected_lcp = [
        0,
        *(
            min(max_lcp, len(commonprefix([text[a:], text[b:]])))
            for a, b in zip(expected_order, expected_order[1:])
        ),
    ]
    array = np.frombuffer(text, np.uint8)
    assert build_suffix_array(array).tolist() == expected_order
    assert (
        compute_lcp_array(array, build_suffix_array(array), max_lcp).tolist()
        == expected_lcp
    )


@deterministic_settings
@given(
    st.lists(SMALL_ALPHABET_BYTES, min_size=1),
    st.lists(SMALL_ALPHABET_BYTES, min_size=1),
    st.integers(1, 7),
)
def test_shard_finds_its_unique_windows_in_another_shard(chunks, other_chunks, length):
    shard = Shard(chunks, length)
    concatenated = b"".join(chunks)
    window_counts, other_window_counts = (
        Counter(w for chunk in side for w in windows(chunk, length))
        for side in (chunks, other_chunks)
    )
    unique_windows = [
        concatenated[offset : offset + length] for offset in shard.lone_windows
    ]
    assert sorted(unique_windows) == sorted(
        window for window, count in window_counts.items() if count == 1
    )
    assert shard.found_in(Shard(other_chunks, length), shard.lone_windows).tolist() == [
        w in other_window_counts for w in unique_windows
    ]


@deterministic_settings
@given(SMALL_ALPHABET_BYTES, st.integers(1, 6))
def test_each_window_has_one_content_defined_anchor(text, ngram_size):
    anchors = [
        anchor
        for start, stop, anchor in iter_anchored_runs(text, 6, ngram_size)
        for _ in range(start, stop)
    ]
    assert len(set(zip(windows(text, 6), anchors, strict=True))) == len(
        set(windows(text, 6))
    )


def test_edge_cases_and_repeats_at_length_threshold(spark):
    passage = random_text(1, 100).replace("é", "e")
    rows = [
        (1, f"<{passage[:200]}>"),
        (2, f"[{passage[:200]}]"),
        (3, f"<{passage[250:449]}>"),
        (4, f"[{passage[250:449]}]"),
        (5, "a" * 200),
        (6, "b" * 201),
        (7, "xyz" * 3000),
        (8, random_text(2, 50) + "|" + random_text(2, 50)),
        (9, random_text(903, 60_000)[65_400:65_800]),
    ]
    assert_matches_reference(spark, rows + edge_case_rows(), 200)


@pytest.mark.parametrize("crowd", [3, 10_000])
def test_finds_repeats_across_shards_and_with_skewed_anchors(cluster_like, crowd):
    rng = Random(crowd)
    noise = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(400)]
    rows = [
        (
            i,
            noise[i]
            + "a line that many texts have in common" * (i % 3 == 0)
            + noise[-i],
        )
        for i in range(200)
    ]
    assert_matches_reference(
        cluster_like, rows + rows[:5], 16, shard_bytes=3000, crowd=crowd
    )


def test_empty_input(spark):
    assert remove_repeated_bytes(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference(spark, corpus_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_byte_dedup(
            stored(corpus_dir, "documents", "doc_id", "text"), 200
        )
    ]
    assert collect_sorted_tuples(repeated_byte_removal(spark, corpus_dir)) == sort_rows(
        expected
    )
