"""Deduplicate passages across a corpus using sliding sentence spans and word windows.

The global join uses span digests rather than text. The first occurrence of each span is found with a map-side
combined aggregation, so even a span that appears in a third of all documents does not overload a single task.

Sentence spans cannot detect passages that start or end mid-sentence, so long passages are also matched with an
exhaustive word-level search.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    isnull,
    lit,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from ontime.llm.documents import DOC_KEY, select_with_doc_key, text_or_empty
from ontime.llm.execution import materialize_and_release_shuffles, flat_map
from ontime.llm.word_windows import pieces, windows
from ontime.operators.columns import union_by_name
from ontime.operators.lookup import lookup_join
from ontime.sources.scratch import write_through

# A sentence ends at a newline, a full-width terminator, or .!? followed by optional closing quotes and whitespace.
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?\n。！？](?:(?<=[.!?])["')\]”’»]*+\s++|(?<![.!?])\s*+)"""
)
_WORD_PATTERN = re.compile(r"\S+", re.ASCII)
_MASK_RUN_PATTERN = re.compile(rb"\x00+|\x01+")
_SPAN_SCHEMA = "doc_id long, text_hash long, first int, stop int, digest binary"


@dataclass(frozen=True)
class SpanRule:
    """Minimum span length: either ``sentences`` sentences and ``min_words`` words, or ``long_words`` words.

    ``min_words`` prevents short spans such as "Yes. No. Maybe." from counting as duplicates. ``long_words`` lets
    a passage of one or two long sentences qualify.
    """

    sentences: int = 3
    min_words: int = 15
    long_words: int = 40

    def spans(self, word_counts: list[int]) -> set[tuple[int, int]]:
        """Return the shortest qualifying spans that start or end at each sentence, as ``(first, stop)`` pairs.

        Together they fully cover any repeated run of sentences that meets the minimum length.
        """
        size = len(word_counts)
        backward_spans = (
            (size - stop, size - first)
            for first, stop in self._forwards(word_counts[::-1])
        )
        return {*self._forwards(word_counts), *backward_spans}

    def _forwards(self, word_counts: list[int]) -> Iterator[tuple[int, int]]:
        word_offsets = list(accumulate(word_counts, initial=0))
        for first, offset in enumerate(word_offsets[:-1]):
            default_stop = max(
                first + self.sentences,
                bisect_left(word_offsets, offset + self.min_words, first),
            )
            stop = min(
                default_stop, bisect_left(word_offsets, offset + self.long_words, first)
            )
            if stop < len(word_offsets):
                yield first, stop


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule(), passage_words: int = 51
) -> DataFrame:
    """Remove duplicate spans and passages from each row's ``text``, keeping the first occurrence in the corpus.

    A span is a run of whole sentences that satisfies ``rule``. A passage is any run of at least ``passage_words``
    words; if it starts or ends mid-sentence, the rest of that sentence is kept.

    ``n_sentences`` counts input sentences, ``n_removed`` fully removed sentences, and ``removed_chars`` all removed
    characters. Runs are compared by a 128-bit digest of their words. Occurrences are ordered by ID (nulls last),
    then text hash, then position. Repeats within a document are therefore removed too, and duplicate rows get the
    same result.

    Null text is treated as empty. Text too short for a span is unchanged, and text is never truncated. Other
    columns are ignored, and empty input produces empty output.
    """
    if passage_words < 1:
        raise ValueError("a passage must have at least one word")

    def hash_spans(doc_id: int | None, text_hash: int, text: str) -> Iterator[tuple]:
        tokenized = [sentence.encode().split() for sentence in split_sentences(text)]
        normalized = [b" ".join(sentence) for sentence in tokenized]
        for first, stop in rule.spans([len(sentence) for sentence in tokenized]):
            yield doc_id, text_hash, first, stop, xxh3_128_digest(
                b" ".join(normalized[first:stop])
            )

    texts = select_with_doc_key(docs, text_or_empty().alias("text"))
    spans = _filter_non_unique(
        write_through(flat_map(texts, hash_spans, _SPAN_SCHEMA)), "digest"
    )
    duplicate_spans = materialize_and_release_shuffles(
        _get_later_occurrences(spans, _get_first_occurrences(spans))
    )
    duplicates = union_by_name(
        duplicate_spans.withColumn("by_word", lit(False)),
        _find_duplicate_passages(texts, passage_words).withColumn("by_word", lit(True)),
    )
    bounds = array("first", "stop")
    by_word = col("by_word")
    duplicates_by_doc = duplicates.groupBy(*DOC_KEY).agg(
        collect_set(when(~by_word, bounds)).alias("spans"),
        collect_set(when(by_word, bounds)).alias("passages"),
    )
    return flat_map(
        lookup_join(
            texts, materialize_and_release_shuffles(duplicates_by_doc), DOC_KEY
        ).select("doc_id", "text", "spans", "passages"),
        _remove_duplicate_spans,
        "doc_id long, text string, n_sentences long, n_removed long, removed_chars long",
    )


def split_sentences(text: str) -> list[str]:
    """Split text losslessly into sentences, each with its trailing whitespace. Blank text has no sentences."""
    indent = len(text) - len(text.lstrip())
    if indent == len(text):
        return []
    boundaries = [
        0,
        *(match.end() for match in _SENTENCE_END_PATTERN.finditer(text, indent)),
        len(text),
    ]
    return [text[start:end] for start, end in pairwise(boundaries) if start < end]


def _find_duplicate_passages(texts: DataFrame, length: int) -> DataFrame:
    """Return word ranges that cover exactly the second and later occurrences of every ``length``-word window.

    Duplicate chunks are matched whole. Only distinct chunks that share an anchor are compared window by window.
    """

    def hash_chunks(doc_id: int | None, text_hash: int, text: str) -> Iterator[tuple]:
        return (
            (doc_id, text_hash, *chunk)
            for chunk in pieces(text.encode().split(), length)
        )

    def hash_windows(
        doc_id: int | None, text_hash: int, text: str, runs: list[list[int]]
    ) -> Iterator[tuple]:
        words = text.encode().split()
        return (
            (doc_id, text_hash, *window)
            for run in runs
            for window in windows(words, *run, length)
        )

    chunks = _filter_non_unique(
        materialize_and_release_shuffles(
            flat_map(texts, hash_chunks, f"{_SPAN_SCHEMA}, anchor long")
        ),
        "anchor",
    )
    distinct_chunks = materialize_and_release_shuffles(
        _get_first_occurrences(chunks, "anchor")
    )
    candidates = _filter_non_unique(distinct_chunks, "anchor").select("earliest.*")
    candidates_by_doc = materialize_and_release_shuffles(
        candidates.groupBy(*DOC_KEY).agg(
            collect_list(array("first", "stop")).alias("runs")
        )
    )
    repeated_windows = _filter_non_unique(
        materialize_and_release_shuffles(
            flat_map(
                lookup_join(texts, candidates_by_doc, DOC_KEY, "inner"),
                hash_windows,
                _SPAN_SCHEMA,
            )
        ),
        "digest",
    )
    return union_by_name(
        _get_later_occurrences(chunks, distinct_chunks.drop("anchor")),
        _get_later_occurrences(
            repeated_windows, _get_first_occurrences(repeated_windows)
        ),
    )


def _filter_non_unique(runs: DataFrame, column: str) -> DataFrame:
    """Keep rows whose value in ``column`` occurs more than once."""
    duplicate_keys = materialize_and_release_shuffles(
        runs.groupBy(column).count().filter("count > 1").select(column)
    )
    return materialize_and_release_shuffles(
        lookup_join(runs, duplicate_keys, [column], "left_semi")
    )


def _place() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), *DOC_KEY, "first", "stop")


def _get_first_occurrences(runs: DataFrame, *extra_keys: str) -> DataFrame:
    return runs.groupBy("digest", *extra_keys).agg(F.min(_place()).alias("earliest"))


def _get_later_occurrences(runs: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    return (
        lookup_join(runs, first_occurrences, ["digest"], "inner")
        .filter(_place() > col("earliest"))
        .select(*DOC_KEY, "first", "stop")
    )


def _remove_duplicate_spans(
    doc_id: int | None,
    text: str,
    spans: list[list[int]] | None,
    passages: list[list[int]] | None,
) -> list[tuple]:
    """Remove the given spans and passages, preserving their trailing line breaks so that lines are never merged."""
    sentences = split_sentences(text)
    if not spans and not passages:
        return [(doc_id, text, len(sentences), 0, 0)]
    starts = list(accumulate(map(len, sentences), initial=0))
    removal_mask = bytearray(len(text))
    _mark_removed(removal_mask, spans, starts)
    if passages:
        _mark_removed(
            removal_mask,
            passages,
            [
                0,
                *[word.start() for word in _WORD_PATTERN.finditer(text)][1:],
                len(text),
            ],
        )

    kept_parts, n_removed = [], 0
    for start, end in pairwise(starts):
        n_removed += removal_mask.find(0, start, end) < 0
        for run in _MASK_RUN_PATTERN.finditer(removal_mask, start, end):
            part = text[run.start() : run.end()]
            if not removal_mask[run.start()]:
                kept_parts.append(part)
            elif (
                kept_parts
                and "\n" in _trailing_whitespace(part)
                and "\n" not in _trailing_whitespace(kept_parts[-1])
            ):
                kept_parts[-1] = kept_parts[-1].rstrip() + _trailing_whitespace(part)
    cleaned_text = "".join(kept_parts)
    return [
        (doc_id, cleaned_text, len(sentences), n_removed, len(text) - len(cleaned_text))
    ]


def _mark_removed(
    removal_mask: bytearray, runs: list[list[int]], starts: list[int]
) -> None:
    """Mark each run's characters for removal. ``starts`` holds the character offset of each sentence or word."""
    for first, stop in runs:
        removal_mask[starts[first] : starts[stop]] = b"\1" * (
            starts[stop] - starts[first]
        )


def _trailing_whitespace(sentence: str) -> str:
    return sentence[len(sentence.rstrip()) :]
