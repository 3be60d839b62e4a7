"""Tag and mask personal data (PII) in a corpus. Each text is read once, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, concat_ws, transform, xxhash64

from ontime.llm.documents import text_or_empty
from ontime.llm.execution import flat_map
from ontime.llm.personal_data.examples import generate_synthetic_examples
from ontime.llm.personal_data.patterns import Span, find_base_spans
from ontime.llm.personal_data.semi_crf import SemiCrf, train

_RESULT_SCHEMA = "doc_id long, spans array<struct<kind: string, start: int, end: int, base: boolean>>, masked string"


def train_tagger(
    labelled_df: DataFrame | None = None, max_labelled: int = 2000, made_up: int = 2000
) -> SemiCrf:
    """Fit the model on ``made_up`` synthetic sentences and at most ``max_labelled`` rows, sampled by hash.

    ``labelled_df`` has ``text`` and ``spans`` columns; each span has ``kind``, ``start`` and ``end`` fields.
    """
    examples = list(generate_synthetic_examples(made_up))
    if labelled_df is not None:
        sample = (
            labelled_df.select("text", "spans")
            .dropna()
            .orderBy(xxhash64("text", "spans"))
            .take(max_labelled)
        )
        examples += [
            (text, [Span(span.kind, span.start, span.end) for span in spans])
            for text, spans in sample
        ]
    return train(examples)


def tag_personal_data(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Return each row's personal data ``spans``, as code point offsets, and its ``masked`` text.

    ``masked`` replaces each span with its kind and is null if there are no spans. All ``base`` spans from the regex
    patterns are retained; model spans are added only if they overlap none of them. Spans are sorted by start
    offset, with ties broken in ``BASE_KINDS`` order.

    Null and empty texts have no spans, and long texts are never truncated. Duplicate rows and rows with null IDs
    each produce a result. Other columns are ignored, and empty input produces empty output.
    """

    def tag_document(doc_id: int | None, text: str) -> list[tuple]:
        spans = find_all_spans(text, model)
        return [(doc_id, spans, _mask_spans(text, spans) if spans else None)]

    return flat_map(
        docs.select(col("doc_id").cast("long"), text_or_empty()),
        tag_document,
        _RESULT_SCHEMA,
    )


def find_all_spans(text: str, model: SemiCrf) -> list[tuple[str, int, int, bool]]:
    base_spans = find_base_spans(text)
    base_coverage = bytearray(len(text))
    for _, start, end in base_spans:
        base_coverage[start:end] = b"\1" * (end - start)
    model_spans = [
        span
        for span in model.spans(text)
        if not any(base_coverage[span.start : span.end])
    ]
    return sorted(
        [(*span, True) for span in base_spans]
        + [(*span, False) for span in model_spans],
        key=lambda span: span[1],
    )


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _mask_spans(text: str, spans: list[tuple]) -> str:
    """Replace each span with ``[kind]``. Overlapping spans are merged and use the kind of the first."""
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts.append(f"{text[cursor:start]}[{kind}]")
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
