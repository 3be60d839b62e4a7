"""Test quality signals against hand-computed values and SQL, and cutoff guarantees against known distributions."""

from fractions import Fraction
from math import comb

import pytest
from pyspark.sql.functions import col, lit, rand

from ontime.llm.binomial import lower_tail_p_value
from ontime.llm.quality import (
    QualityRule,
    calibrate_cutoffs,
    drop_low_quality,
    evaluate_quality,
    compute_quality_signals,
)
from ontime.llm.queries import quality_verdicts
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    stored,
    table,
    collect_sorted_tuples,
)

SIGNAL_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_signals_match_hand_computed_values(spark):
    numbers = [f"{number:02}" for number in range(60)]
    cases = [
        (None, 0, 0, 0, 0, 0, True),
        (" \n \n", 0, 0, 0, 0, 0, True),
        ("a 😀\x0b<b>", 2, 6, 2, 0, 0, True),
        ("x\nx\nx \n\n\nx\r\nx", 5, 5, 0, 2, 5, True),
        ("a a a", 3, 3, 0, 0, 0, True),
        ("a b c d a b c e A b c", 11, 11, 0, 0, 6, True),
        (" ".join(numbers[:49]), 49, 98, 0, 0, 0, True),
        (" ".join(numbers[:50]), 50, 100, 0, 0, 0, False),
        (" ".join(numbers[:45] + numbers[:15]), 60, 120, 0, 0, 30, False),
        (" ".join(numbers[:44] + numbers[:15]), 59, 118, 0, 0, 30, True),
        ("to be\n" * 50_000, 100_000, 200_000, 0, 49_999, 100_000, True),
    ]
    signals_df = compute_quality_signals(
        documents(spark, [(i, case[0]) for i, case in enumerate(cases)])
    )
    assert collect_sorted_tuples(signals_df, *SIGNAL_COLUMNS) == sort_rows(
        (i, *case[1:]) for i, case in enumerate(cases)
    )


def test_p_values_are_exact(spark):
    cases = [
        (0, 0, 0.05),
        (0, 10, 0.05),
        (1, 21, 0.25),
        (25, 600, 0.05),
        (420, 1800, 0.25),
        (9, 10, 0.5),
    ]
    df = spark.createDataFrame(cases, "hits long, trials long, chance double")
    for successes, trials, probability, p_value in df.withColumn(
        "p", lower_tail_p_value(*map(col, df.columns))
    ).collect():
        p = Fraction(str(probability))
        exact_cdf = sum(
            comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(successes + 1)
        )
        assert p_value == pytest.approx(
            float(exact_cdf) if successes <= trials * probability else 1, rel=1e-9
        )


def test_cutoffs_bound_false_rejection_rate_in_all_strata_simultaneously(spark):
    """Good documents have uniform scores, so the true false rejection rate is 1 - cutoff. Bad documents lower the cutoff."""
    labels_df = spark.range(0, 120_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "id AS text_hash",
        "nullif(id % 40, 0) AS stratum",
        "int(id < 40000) AS quality",
    )
    signals_df = labels_df.withColumns(
        {"score": rand(1), "base_failed": lit(False)}
    ).drop("quality")
    cutoffs = calibrate_cutoffs(
        signals_df, labels_df, [QualityRule("rule", "score", 0.1)], confidence=0.95
    ).collect()
    assert len(cutoffs) == 40
    assert all(0.9 <= row.cutoff < 0.97 and row.p_value <= 0.05 / 40 for row in cutoffs)


def test_cutoffs_apply_only_to_strata_with_enough_labels(spark):
    def make_text(doc_id):
        return random_text(doc_id, 60).replace(" ", " | " if doc_id % 10 == 0 else " ")

    rows = [(i, make_text(i), None if i < 400 else "rare") for i in range(420)]
    labels = [(i, int(i % 10 > 0)) for i in range(100, 420)] + [
        (None, 1),
        (1, None),
        (101, 1),
        (102, 0),
    ]
    filtered_df = drop_low_quality(
        documents(spark, rows + edge_case_rows()), table(spark, "labels", labels)
    )
    expected = [row for row in rows if row[0] % 10 or row[2]] + edge_case_rows()[3:-1]
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        documents(spark, expected)
    )


def test_empty_tables(spark):
    empty_labels_df = table(spark, "labels", [])
    assert evaluate_quality(documents(spark, []), empty_labels_df).count() == 0
    verdicts_df = evaluate_quality(
        documents(spark, [(1, random_text(1, 50)), (2, "")]), empty_labels_df
    )
    assert collect_sorted_tuples(verdicts_df, "doc_id", "kept") == [
        (1, True),
        (2, False),
    ]


def test_sample_corpus_matches_sql_and_limits_false_rejections(
    spark, corpus_dir, by_sql
):
    verdicts_df = quality_verdicts(spark, corpus_dir)
    assert collect_sorted_tuples(verdicts_df, *SIGNAL_COLUMNS) == by_sql(
        "base_quality_signals"
    )
    rejected_ids = {
        row.doc_id
        for row in verdicts_df.filter("NOT kept AND NOT base_failed").collect()
    }
    good_ids = {
        doc_id
        for doc_id, quality in stored(corpus_dir, "labels", "doc_id", "quality")
        if quality
    }
    assert rejected_ids and len(rejected_ids & good_ids) <= 0.05 * len(good_ids)
