"""Test the base PII patterns, the semi-Markov CRF and the tagger. All addresses, numbers and keys are synthetic."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from ontime.llm.personal_data.examples import generate_synthetic_examples
from ontime.llm.personal_data.patterns import BASE_KINDS, Span, find_base_spans
from ontime.llm.personal_data.segments import Passage, passages
from ontime.llm.personal_data.semi_crf import SemiCrf, compute_expected_counts, train
from ontime.llm.personal_data.tagging import tag_personal_data, train_tagger
from ontime.llm.queries import personal_data_spans
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    stored,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def model():
    return train_tagger()


def reference_base_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        return (
            sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def enumerate_labellings(scores, transitions, start=0, prev_label=0):
    """Yield every labelled segmentation of the tokens with its score."""
    if start == len(scores):
        yield [], 0
        return
    for end_offset, label in zip(*np.nonzero(np.isfinite(scores[start]))):
        for suffix, score in enumerate_labellings(
            scores, transitions, start + end_offset + 1, label
        ):
            yield [(start, end_offset, label), *suffix], score + scores[
                start, end_offset, label
            ] + transitions[prev_label, label]


@pytest.mark.parametrize("seed", range(8))
def test_decoding_and_expected_counts_match_brute_force(seed):
    (passage,) = passages("so 12 ab 3 , x9")
    features = [
        f
        for start in range(len(passage))
        for stop in passage.stops(start)
        for f in passage.features(start, stop)
    ]
    feature_index = {f: row for row, f in enumerate(dict.fromkeys(features), 1)}
    rng = np.random.default_rng(seed)
    model = SemiCrf(
        ("a", "b"),
        feature_index,
        rng.normal(0, 0.4, (len(feature_index) + 1, 3)),
        rng.normal(size=(3, 3)),
    )
    scores = np.array(
        [model.segment_scores(passage, start) for start in [*range(len(passage)), 4]]
    )
    paths, path_scores = zip(*enumerate_labellings(scores, model.transitions))

    best_spans = [
        ("ab"[label - 1], *passage.extent(start, start + end_offset + 1))
        for start, end_offset, label in paths[np.argmax(path_scores)]
        if label
    ]
    assert model.decode(passage) == best_spans

    segment_counts = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for path, probability in zip(
        paths, np.exp(path_scores) / np.exp(path_scores).sum()
    ):
        for (*_, prev_label), segment in zip([(0,), *path], path):
            segment_counts[segment] += probability
            transition_counts[prev_label, segment[2]] += probability
    computed_counts = compute_expected_counts(scores[:, :, None], model.transitions)
    assert np.allclose(computed_counts[0][:, :, 0], segment_counts) and np.allclose(
        computed_counts[1], transition_counts
    )


def decode_exhaustively(model, passage):
    """Return the entity spans of the highest-scoring labelling, without pruning any segments."""
    best_paths = [{0: (0, [])}] + [{} for _ in range(len(passage))]
    for start in range(len(passage)):
        scores = model.segment_scores(passage, start)
        for end_offset, label in zip(*np.nonzero(np.isfinite(scores))):
            stop = start + end_offset + 1
            score, spans = max(
                (prev_score + model.transitions[prev_label, label], spans)
                for prev_label, (prev_score, spans) in best_paths[start].items()
            )
            entity = (
                [(model.kinds[label - 1], *passage.extent(start, stop))]
                if label
                else []
            )
            candidate = score + scores[end_offset, label], spans + entity
            best_paths[stop][label] = max(
                candidate, best_paths[stop].get(label, candidate)
            )
    return max(
        (score + model.transitions[label, 0], spans)
        for label, (score, spans) in best_paths[-1].items()
    )[1]


@pytest.mark.parametrize("noise", [0, 0.1, 0.3, 0.6])
def test_pruned_decoding_matches_exhaustive_decoding(model, noise, monkeypatch):
    monkeypatch.setattr("ontime.llm.personal_data.ceilings._TOKENS_AT_ONCE", 37)
    rng = np.random.default_rng(0)
    weights = model.weights + rng.normal(0, noise, model.weights.shape)
    perturbed_model = SemiCrf(
        model.kinds, model.rows, weights, rng.normal(model.transitions, 3 * noise)
    )
    separators = [
        " ",
        "\n",
        "\t",
        " \u00a0",
        " Łukasz İl ",
        " ٣½ ",
        "😀",
        " _ ",
        "(",
        " \r\n ",
    ]
    sentences = [
        text + rng.choice(separators)
        for text, _ in generate_synthetic_examples(150, seed=7)
    ]
    for start in range(0, len(sentences), 10):
        (passage,) = passages("".join(sentences[start : start + 10]))
        assert perturbed_model.decode(passage) == decode_exhaustively(
            perturbed_model, passage
        )


def test_skips_feature_extraction_for_most_plain_text_segments(model, monkeypatch):
    feature_calls = []
    original_features = Passage.features
    monkeypatch.setattr(
        Passage,
        "features",
        lambda *args: feature_calls.append(args) or original_features(*args),
    )
    text = random_text(1, 5000) + " my name is Anna"
    assert model.spans(text) == [("name", len(text) - 4, len(text))]
    assert len(feature_calls) < 100


def test_base_patterns_match_reference():
    parts = [
        "a",
        "_",
        "@",
        "a@b.c",
        ".",
        ".",
        "-",
        " ",
        "+1",
        "(",
        "0",
        "25",
        "256",
        "1.2",
        "4111 1111",
        "٣",
    ]
    for seed in range(4000):
        text = "".join(Random(seed).choices(parts, k=20))
        assert sorted(
            find_base_spans(text), key=lambda span: span.start
        ) == reference_base_spans(text)


def test_very_long_words_are_searched_in_linear_time(model):
    text = "a" * 500_000 + "@ " + "7" * 500_000 + ".1.1.1\n" + "+" * 500_000
    assert find_base_spans(text) == []
    assert model.spans(text + "\nkim@example.org")[-1] == (
        "email",
        len(text) + 1,
        len(text) + 16,
    )


def test_handles_invalid_utf8(spark, model):
    docs = spark.sql(
        "SELECT 1 AS doc_id, concat(string(X'FF'), ' kim@example.org') AS text"
    )
    assert collect_sorted_tuples(tag_personal_data(docs, model), "masked") == [
        ("\ufffd [email]",)
    ]


def test_accuracy_on_held_out_sentences(model):
    held_out = list(enumerate(generate_synthetic_examples(500, seed=99)))
    true_spans = {(i, span) for i, (_, spans) in held_out for span in spans}
    predicted_spans = {
        (i, span) for i, (text, _) in held_out for span in model.spans(text)
    }
    assert len(true_spans & predicted_spans) >= 0.95 * max(
        len(true_spans), len(predicted_spans)
    )


def test_model_extends_base_spans_and_ignores_clean_text(spark, model):
    cases = {
        "😀 mail kim@example.org, or call (555) 010-4477.": "😀 mail [email], or call [phone].",
        "ask Dr. Vera Lanting about it": "ask Dr. [name] about it",
        "with password=9f2c47d1e0b35a86c4 and SSN 000-12-3456": "with password=[secret] and SSN [national_id]",
        "see kim [at] example [dot] com at 12 Linden Street": "see [email] at [address]",
        "from 10.0.0.1@example.org on": "from [email] on",
        "Under the Apache License, Version 2.0. It rose 3.5 points on 2025-10-01 in New Town.": None,
        random_text(1, 40_000)
        + " 4111-1111-1111-1111": random_text(1, 40_000)
        + " [card]",
    }
    tagged_df = tag_personal_data(
        documents(spark, [*enumerate(cases), *edge_case_rows()]), model
    )
    expected = [
        *enumerate(cases.values()),
        *((doc_id, None) for doc_id, _ in edge_case_rows()),
    ]
    assert collect_sorted_tuples(tagged_df, "doc_id", "masked") == sort_rows(expected)
    assert collect_sorted_tuples(
        tagged_df.filter("doc_id = 4"), "spans.kind", "spans.base"
    ) == [(["email", "ip"], [True, True])]
    assert tag_personal_data(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "before, value, kind",
    [
        ("my name is ", "Anna", "name"),
        ("ask Dr. ", "Łukasz", "name"),
        ("password=", "kTqZmWxbRe", "secret"),
    ],
)
def test_detects_values_without_digits(model, before, value, kind):
    # The names and the password are synthetic test data.
    assert model.spans(before + value) == [(kind, len(before), len(before + value))]


def test_learns_labelled_lowercase_words():
    # The passwords are synthetic test data.
    values = [random_text(i, 1) for i in range(80)]
    examples = [
        (
            f"password={value} {random_text(len(value), 4)}",
            [Span("secret", 9, 9 + len(value))],
        )
        for value in values
    ]
    assert train(examples).spans("password=huntertwo was set") == [("secret", 9, 18)]


def test_learns_new_entity_type_from_labelled_rows(spark):
    rows = [
        (f"badge Q/{i:04} {random_text(i, 3)}", [("badge", 6, 12)]) for i in range(80)
    ] + [(None, None)]
    labelled_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    assert train_tagger(labelled_df, max_labelled=60, made_up=200).spans(
        "her badge Q/7781 was"
    ) == [("badge", 10, 16)]


def test_sample_corpus_spans_match_reference(spark, corpus_dir):
    rows_by_doc_id = {
        row.doc_id: row for row in personal_data_spans(spark, corpus_dir).collect()
    }
    for doc_id, text in stored(corpus_dir, "documents", "doc_id", "text"):
        base_spans, row = [
            ":".join(map(str, span)) for span in reference_base_spans(text)
        ], rows_by_doc_id.pop(doc_id)
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in BASE_KINDS] == [
            ",".join(base_spans).count(kind) for kind in BASE_KINDS
        ]
        assert set(base_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(
            base_spans or re.search("AKIA|password=|token = ", text)
        )
    assert not rows_by_doc_id
