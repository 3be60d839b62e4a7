"""Test sentence span deduplication against handwritten cases and a sequential reference implementation."""

from itertools import accumulate, pairwise
from random import Random

import pytest

from ontime.llm.queries import repeated_sentence_removal
from ontime.llm.sentence_spans import (
    SpanRule,
    remove_repeated_sentences,
    split_sentences,
)
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    stored,
    collect_sorted_tuples,
)


def make_sentences(*seeds, words=6):
    """Return text with one synthetic sentence per seed."""
    return "".join(f"{random_text(seed, words)}. " for seed in seeds)


def minimal_spans(word_counts):
    def is_long_enough(start, stop):
        n_words = sum(word_counts[start:stop])
        return n_words >= 40 or n_words >= 15 and stop - start >= 3

    candidates = (
        (start, stop)
        for start in range(len(word_counts))
        for stop in range(start, min(start + 15, len(word_counts)) + 1)
    )
    return {
        (a, b)
        for a, b in candidates
        if is_long_enough(a, b)
        and not (is_long_enough(a + 1, b) and is_long_enough(a, b - 1))
    }


def reference_sentence_dedup(rows):
    """Deduplicate spans and 51-word windows, yielding (doc_id, remaining words, sentence count, removed sentence count)."""
    seen_spans, seen_windows = set(), set()
    for doc_id, text in sorted(rows):
        word_counts, words, removed_indices = (
            [len(sentence.split()) for sentence in split_sentences(text)],
            text.split(),
            set(),
        )
        offsets = list(accumulate(word_counts, initial=0))
        spans = [
            (offsets[start], offsets[stop])
            for start, stop in sorted(minimal_spans(word_counts))
        ]
        for seen, ranges in (seen_spans, spans), (
            seen_windows,
            [(i, i + 51) for i in range(len(words) - 50)],
        ):
            for start, stop in ranges:
                passage = " ".join(words[start:stop])
                removed_indices.update(range(start, stop) if passage in seen else [])
                seen.add(passage)
        n_removed = sum(
            removed_indices.issuperset(range(*bounds)) for bounds in pairwise(offsets)
        )
        yield doc_id, [
            word for i, word in enumerate(words) if i not in removed_indices
        ], len(word_counts), n_removed


def assert_matches_reference(deduplicated_df, rows):
    actual_by_id = {row.doc_id: row for row in deduplicated_df.collect()}
    texts = dict(rows)
    for doc_id, words, *counts in reference_sentence_dedup(rows):
        row = actual_by_id.pop(doc_id)
        assert row.text.split() == words
        assert row[2:] == (*counts, len(texts[doc_id]) - len(row.text))
    assert not actual_by_id


@pytest.mark.parametrize(
    "sentences",
    [["\n One. ", 'Two 3.5?!" ', "three\n\n", "four"], ["一。", "二！ ", "a.b."], []],
    ids=["marks", "full width", "empty"],
)
def test_split_sentences(sentences):
    assert split_sentences("".join(sentences)) == sentences


def test_spans_are_minimal_and_cover_every_sentence():
    for seed in range(300):
        word_counts = Random(seed).choices([1, 2, 5, 20, 45], k=seed % 12)
        spans = SpanRule().spans(word_counts)
        assert spans == minimal_spans(word_counts)
        assert not spans or {i for span in spans for i in range(*span)} == set(
            range(len(word_counts))
        )


def test_removes_duplicates_and_keeps_first_occurrence(cluster_like):
    cases = [
        (1, make_sentences(1, 2, 3, 4, 5), make_sentences(1, 2, 3, 4, 5)),
        (
            2,
            make_sentences(6)
            + make_sentences(2, 3, 4).replace(" ", "  ")
            + make_sentences(7),
            make_sentences(6, 7),
        ),
        (3, make_sentences(8, 1, 2, 9), make_sentences(8, 1, 2, 9)),
        (4, make_sentences(10, 11, 12, 13, 10, 11, 12), make_sentences(10, 11, 12, 13)),
        (
            5,
            f"{make_sentences(14, 1, 2, 3).strip()}\n{make_sentences(15)}",
            f"{make_sentences(14).strip()}\n{make_sentences(15)}",
        ),
        (
            6,
            "Yes. No. Maybe. " + make_sentences(16, words=55),
            "Yes. No. Maybe. " + make_sentences(16, words=55),
        ),
        (7, make_sentences(16, words=55) + "Yes. No. Maybe.", "Yes. No. Maybe."),
        (
            8,
            f"So {make_sentences(17, 18, words=20)}{random_text(19, 11)} once.",
            f"So {make_sentences(17, 18, words=20)}{random_text(19, 11)} once.",
        ),
        (
            9,
            f"Then {make_sentences(17, 18, words=20)}{random_text(19, 11)}\nagain.",
            "Then\nagain.",
        ),
        (None, make_sentences(3, 4, 5), ""),
        *((i, make_sentences(1, 2, 3, 4, 5), "") for i in range(10, 200)),
        *((doc_id, text, text or "") for doc_id, text in edge_case_rows()),
    ]
    result_df = remove_repeated_sentences(
        documents(cluster_like, [case[:2] for case in cases])
    )
    assert collect_sorted_tuples(result_df, "doc_id", "text") == sort_rows(
        (doc_id, text) for doc_id, _, text in cases
    )


def test_removes_duplicates_not_aligned_to_sentence_boundaries(cluster_like):
    rows = [
        (1000, "la " * 200),
        (1001, f"{random_text(1001, 7)} " * 30),
        (1002, f"{random_text(1002, 51)} and {random_text(1002, 51)}"),
    ]
    for seed in range(60):
        rng = Random(seed)
        words = [
            word + rng.choice([""] * seed + ["."])
            for word in random_text(seed, 160).split()
        ]
        for copy_index, length in enumerate(rng.sample([50, 51, 52, 76, 92, 160], 6)):
            start = rng.randrange(161 - length)
            doc_id = 100 + 6 * seed + copy_index
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [
                            random_text(doc_id, 9),
                            *words[start : start + length],
                            random_text(2000 + doc_id, 9),
                        ]
                    ),
                )
            )
    assert_matches_reference(
        remove_repeated_sentences(documents(cluster_like, rows)), rows
    )


def test_empty_input(spark):
    assert remove_repeated_sentences(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference(spark, corpus_dir):
    rows = stored(corpus_dir, "documents", "doc_id", "text")
    assert_matches_reference(repeated_sentence_removal(spark, corpus_dir), rows)
