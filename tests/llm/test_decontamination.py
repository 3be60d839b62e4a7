"""Test containment search against a brute-force comparison of all document-item pairs. All text is synthetic."""

import re

import pytest

from ontime.llm.decontamination import (
    find_contained_items,
    drop_contaminated,
    flag_contaminated,
)
from ontime.llm.queries import benchmark_contamination
from tests.llm.support import (
    documents,
    sort_rows,
    join_sizes,
    edge_case_rows,
    random_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (item_id, random_text(item_id, num_words))
    for item_id, num_words in enumerate([5, 9, 14, 24, 54, 400])
]
BENCHMARK_ITEMS += [
    (6, None),
    (7, ""),
    (8, "two words"),
    (None, random_text(50, 20)),
    BENCHMARK_ITEMS[2],
]


def word_ngrams(text, length=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))
    } - {()}


def brute_force_contamination(rows, benchmark=BENCHMARK_ITEMS):
    items = [
        (item_id, word_ngrams(text)) for item_id, text in benchmark if word_ngrams(text)
    ]
    docs = [
        (
            doc_id,
            {ngram for length in range(1, 6) for ngram in word_ngrams(text, length)},
        )
        for doc_id, text in rows
    ]
    scored_pairs = {
        (doc_id, item_id, len(item_ngrams & doc_ngrams) / len(item_ngrams))
        for doc_id, doc_ngrams in docs
        for item_id, item_ngrams in items
    }
    return sort_rows(pair for pair in scored_pairs if pair[2] >= 0.8)


def make_contaminated_rows():
    rows = [
        (800, "Two words!"),
        (801, "two words and more"),
        (None, random_text(50, 20).upper().replace(" ", ",\n")),
    ]
    for i in range(240):
        item_words = BENCHMARK_ITEMS[i % 6][1].split()
        leaked_words = item_words[
            : len(item_words)
            - round((len(item_words) - 4) * [0, 0.1, 0.2, 0.3][i // 6 % 4])
        ]
        rows.append(
            (
                i,
                " ".join(
                    [
                        random_text(1000 + i, 3 ** (i // 24)),
                        *leaked_words,
                        random_text(2000 + i, 9),
                    ]
                ),
            )
        )
    split_item_words = BENCHMARK_ITEMS[4][1].split()
    return [
        *rows,
        (
            802,
            " ".join(
                [*split_item_words[:27], random_text(7, 3000), *split_item_words[27:]]
            ),
        ),
        rows[3],
        *edge_case_rows(),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_finds_items_in_documents_of_any_size(cluster_like, broadcast_bytes):
    docs = documents(cluster_like, make_contaminated_rows())
    items = with_conflicting_columns(table(cluster_like, "benchmark", BENCHMARK_ITEMS))
    matches_df = find_contained_items(docs, items, broadcast_bytes=broadcast_bytes)
    expected = brute_force_contamination(make_contaminated_rows())
    assert (
        collect_sorted_tuples(matches_df, "doc_id", "item_id", "containment")
        == expected
    )
    assert {0.8, 0.9, 1.0} <= {containment for *_, containment in expected}


def test_finds_items_shorter_than_a_shingle(spark):
    items = [
        (1, "w1"),
        (2, "x1 x2"),
        (3, "y1 y2 y3"),
        (4, "Z1, z2 z3 z4?"),
        (5, random_text(5, 20)),
    ]
    rows = [
        (
            item_id,
            f"{random_text(10 + item_id, 300)} {text} {random_text(20 + item_id, item_id % 2 * 300)}",
        )
        for item_id, text in items
    ]
    rows.append((6, "w11 x2 x1 y1 y2 and y3 z1 z2 z3"))
    matches_df = find_contained_items(
        documents(spark, rows), table(spark, "benchmark", items)
    )
    assert collect_sorted_tuples(matches_df, "doc_id", "item_id", "containment") == [
        (item_id, item_id, 1.0) for item_id, _ in items
    ]


def test_shared_template_does_not_cause_join_explosion(spark):
    template, count = random_text(1, 24), 400
    items = [
        (i, f"{template} {random_text(100 + i, 10 + i % 3)}") for i in range(count)
    ]
    items += [(count, items[0][1]), (count + 1, f"{template} {random_text(2, 3)}")]
    rows = [
        (i, f"{random_text(1000 + i, 10)} {template} {random_text(2000 + i, 10)}")
        for i in range(count)
    ]
    rows += [(count + i, " ".join(items[i][1].split()[i // 2 :])) for i in range(20)]
    rows += [(count + i, " ".join(items[i][1].split()[:i])) for i in range(20, 36)]
    with join_sizes(spark) as join_row_counts:
        matches_df = find_contained_items(
            documents(spark, rows), table(spark, "benchmark", items)
        )
        assert collect_sorted_tuples(
            matches_df, "doc_id", "item_id", "containment"
        ) == brute_force_contamination(rows, items)
    assert count < max(join_row_counts) < count * count / 10


def test_drop_contaminated_preserves_clean_rows(spark):
    contaminated_rows = [(905, BENCHMARK_ITEMS[3][1]), (None, BENCHMARK_ITEMS[4][1])]
    clean_df = drop_contaminated(
        documents(spark, contaminated_rows + edge_case_rows()),
        table(spark, "benchmark", BENCHMARK_ITEMS),
    )
    assert collect_sorted_tuples(clean_df) == collect_sorted_tuples(
        documents(spark, edge_case_rows())
    )


def test_empty_tables(spark):
    assert collect_sorted_tuples(
        flag_contaminated(documents(spark, [(1, "a")]), table(spark, "benchmark", []))
    ) == [(1, False, 0, 0)]
    assert (
        flag_contaminated(
            documents(spark, []), table(spark, "benchmark", BENCHMARK_ITEMS)
        ).count()
        == 0
    )


def test_sample_corpus_matches_duckdb(spark, corpus_dir, by_sql):
    assert collect_sorted_tuples(benchmark_contamination(spark, corpus_dir)) == by_sql(
        "benchmark_contamination"
    )
