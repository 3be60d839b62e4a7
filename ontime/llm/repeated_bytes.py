"""Exact substring deduplication with suffix arrays: remove every long byte string that repeats in a corpus.

Each text shard gets its own suffix array. Longest common prefixes (LCP) of adjacent suffixes identify duplicates
within a shard, and binary search in the other shards' arrays identifies the rest. Comparing all pairs of shards
would be quadratic in corpus size, so the text is partitioned first: identical windows share an anchor, chunks are
bucketed by anchor, and only the few shards within a bucket are compared.

Three preprocessing steps keep buckets small without changing the result. Chunks with a unique anchor are pruned.
Identical chunks are deduplicated and counted. Chunks with a skewed anchor are split again on longer n-grams, and
finally on full windows, which spreads them across all buckets. Hashes are used only for routing; matches are
verified on the actual bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ontime.llm.anchors import iter_anchored_runs
from ontime.llm.documents import DOC_KEY, select_with_doc_key, text_or_empty
from ontime.llm.execution import materialize_and_release_shuffles, flat_map
from ontime.llm.suffix_arrays import Shard
from ontime.operators.columns import union_by_name
from ontime.operators.lookup import lookup_join

# A run of consecutive window start offsets in a document, from ``first`` to ``stop`` (exclusive).
_RUN_SCHEMA = "doc_id long, text_hash long, first long, stop long"
_RUN_COLUMNS = [*DOC_KEY, "first", "stop"]
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    shard_bytes: int = 1 << 18,
    bucket_shards: int = 4,
    crowd: int = 2048,
) -> DataFrame:
    """Return each row's ``n_bytes``, removed ``spans`` (maximal, end exclusive) and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a ``length``-byte substring that also occurs elsewhere in the
    input, in the same document or another. All occurrences are removed, so no tie-breaking is needed. A span boundary
    may split a multibyte character. The other arguments affect only performance: a bucket holds about
    ``bucket_shards`` shards of ``shard_bytes`` each, and anchors with more than ``crowd`` chunks are treated as
    skewed and redistributed.

    Null text is treated as empty, and text is never truncated. Duplicate rows count as separate occurrences and
    each produce an output row. Null IDs are treated like any other ID, other columns are ignored, and empty input
    produces empty output.
    """
    texts = select_with_doc_key(docs, text_or_empty().cast("binary").alias("bytes"))
    candidate_runs, pruned_runs, chunks = _route_candidate_runs(texts, length, crowd)
    total_bytes = chunks.agg(F.sum(expr(f"stop - first + {length}"))).first()[0] or 0
    bucket = pmod(xxhash64("anchor"), total_bytes // (shard_bytes * bucket_shards) + 1)

    def find_unique_in_bucket(rows: pa.Table) -> pa.Table:
        return _find_unique_runs(rows, length, shard_bytes)

    unique_runs = (
        chunks.withColumn("bucket", bucket)
        .groupBy("bucket")
        .applyInArrow(find_unique_in_bucket, _RUN_SCHEMA)
    )
    runs = union_by_name(
        candidate_runs.withColumn("sign", lit(1)),
        union_by_name(unique_runs, pruned_runs).withColumn("sign", lit(-1)),
    )
    runs_by_doc = runs.groupBy(*DOC_KEY).agg(
        collect_set(array("first", "stop", "sign")).alias("runs")
    )
    texts_with_runs = lookup_join(
        texts, materialize_and_release_shuffles(runs_by_doc), DOC_KEY
    ).select("doc_id", "bytes", "runs")
    return flat_map(
        texts_with_runs, partial(_remove_repeated_spans, length=length), _RESULT_SCHEMA
    )


def _route_candidate_runs(
    texts: DataFrame, length: int, crowd: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the candidate duplicate runs, those proven unique by a longer n-gram, and the chunks left to index."""
    chunks = texts.select(
        *DOC_KEY, lit(0).alias("first"), "bytes", lit(1).alias("copies")
    )
    runs_by_pass, routed_chunks = [], []
    for gram in (max(1, length // 6), length - length // 12, length):
        split_chunk = partial(_split_on_anchors, length=length, gram=gram)
        runs = materialize_and_release_shuffles(
            flat_map(
                chunks,
                split_chunk,
                f"{_RUN_SCHEMA}, origin long, anchor long, chances long",
            )
        )
        anchor_counts = runs.groupBy("anchor").agg(
            F.sum("chances").alias("all_chances"), count("*").alias("pieces")
        )
        is_skewed = (col("pieces") > crowd) & lit(gram < length)
        repeated_anchors = anchor_counts.filter("all_chances > 1").select(
            "anchor", is_skewed.alias("crowded")
        )
        # The first pass drops runs with a unique anchor. Later passes keep them, with a null, to rule out candidates.
        runs_by_pass.append(
            materialize_and_release_shuffles(
                lookup_join(
                    runs.drop("chances"),
                    repeated_anchors,
                    ["anchor"],
                    "left" if runs_by_pass else "inner",
                )
            )
        )
        distinct_chunks = materialize_and_release_shuffles(
            _deduplicate_chunks(
                chunks, runs_by_pass[-1].filter("crowded IS NOT NULL"), length
            )
        )
        routed_chunks.append(distinct_chunks.filter("NOT crowded"))
        chunks = distinct_chunks.filter("crowded").select(*chunks.columns)
        if chunks.isEmpty():
            break
    pruned_runs = union_by_name(*runs_by_pass).filter("crowded IS NULL")
    return (
        runs_by_pass[0].select(*_RUN_COLUMNS),
        pruned_runs.select(*_RUN_COLUMNS),
        union_by_name(*routed_chunks),
    )


def _split_on_anchors(
    doc_id: int | None,
    text_hash: int,
    origin: int,
    text: bytes,
    copies: int,
    length: int,
    gram: int,
) -> Iterator[tuple]:
    """Yield a chunk's anchored runs. ``chances`` exceeds 1 if a run has duplicates or may repeat within itself."""
    for first, stop, anchor in iter_anchored_runs(text, length, gram):
        possible_occurrences = copies + _may_overlap_itself(text, first, stop, length)
        yield doc_id, text_hash, origin + first, origin + stop, origin, anchor, possible_occurrences


def _may_overlap_itself(text: bytes, first: int, stop: int, length: int) -> bool:
    """Check whether the bytes shared by all windows of a run recur in it, as they must if two windows are equal."""
    shared_bytes = text[stop - 1 : first + length]
    end = stop + length - 1
    return text.find(shared_bytes, stop, end) >= 0


def _deduplicate_chunks(
    parent_chunks: DataFrame, runs: DataFrame, length: int
) -> DataFrame:
    """Extract and deduplicate the bytes of each run. A chunk's location is meaningful only if it has no duplicates."""
    collected_runs = collect_set(struct("first", "stop", "anchor", "crowded")).alias(
        "runs"
    )
    runs_by_parent = runs.groupBy(*DOC_KEY, "origin").agg(collected_runs)
    joined = lookup_join(
        parent_chunks.withColumnRenamed("first", "origin"),
        runs_by_parent,
        [*DOC_KEY, "origin"],
        "inner",
    )
    chunks = flat_map(
        joined.select(
            *DOC_KEY,
            "origin",
            "bytes",
            "copies",
            "runs.first",
            "runs.stop",
            "runs.anchor",
            "runs.crowded",
        ),
        partial(_slice_chunks, length=length),
        f"{_RUN_SCHEMA}, anchor long, crowded boolean, bytes binary, copies long",
    )
    location_aggs = (F.min(name).alias(name) for name in _RUN_COLUMNS)
    deduplicated = chunks.groupBy("anchor", "crowded", "bytes").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )
    return deduplicated.withColumn(
        "text_hash", expr("if(copies > 1, xxhash64(anchor, bytes), text_hash)")
    )


def _slice_chunks(
    doc_id: int | None,
    text_hash: int,
    origin: int,
    text: bytes,
    copies: int,
    *runs: list,
    length: int,
) -> Iterator[tuple]:
    for first, stop, anchor, is_skewed in zip(*runs):
        yield doc_id, text_hash, first, stop, anchor, is_skewed, text[
            first - origin : stop - origin + length - 1
        ], copies


def _find_unique_runs(bucket: pa.Table, length: int, shard_bytes: int) -> pa.Table:
    """Return the runs of windows that are unique within a bucket, and therefore within the corpus."""
    texts = bucket["bytes"].to_pylist()
    copies = bucket["copies"].to_numpy()
    chunk_offsets = bucket["first"].to_numpy()
    shard_ids = np.cumsum([len(text) for text in texts]) // shard_bytes
    rows_by_shard = [
        np.flatnonzero(shard_ids == shard_id) for shard_id in np.unique(shard_ids)
    ]
    shards = [Shard([texts[row] for row in rows], length) for rows in rows_by_shard]

    candidate_windows = [shard.lone_windows for shard in shards]
    window_rows = [
        rows[shard.piece_at(shard.lone_windows)]
        for rows, shard in zip(rows_by_shard, shards)
    ]
    unique_masks = [copies[rows] == 1 for rows in window_rows]
    for probe, target in permutations(range(len(shards)), 2):
        pending = np.flatnonzero(unique_masks[probe])
        unique_masks[probe][pending] = ~shards[probe].found_in(
            shards[target], candidate_windows[probe][pending]
        )

    rows = np.concatenate(
        [row_indices[mask] for row_indices, mask in zip(window_rows, unique_masks)]
    )
    positions = np.concatenate(
        [windows[mask] for windows, mask in zip(candidate_windows, unique_masks)]
    )
    starts = (
        positions
        - np.concatenate([shard.starts for shard in shards])[rows]
        + chunk_offsets[rows]
    )
    run_boundaries = np.flatnonzero(
        (np.diff(rows, prepend=-1) != 0) | (np.diff(starts, prepend=0) != 1)
    )
    stops = starts[run_boundaries] + np.diff(run_boundaries, append=len(starts))
    return pa.table(
        [
            *bucket.select(DOC_KEY).take(rows[run_boundaries]).columns,
            starts[run_boundaries],
            stops,
        ],
        names=_RUN_COLUMNS,
    )


def _remove_repeated_spans(
    doc_id: int | None, text: bytes, runs: list[list[int]] | None, length: int
) -> list[tuple]:
    """Remove windows that are in a candidate run (sign 1) but not in any run proven unique (sign -1)."""
    events = sorted(
        event
        for first, stop, sign in runs or []
        for event in ((first, sign), (stop, -sign))
    )
    spans, coverage = [], 0
    for (start, delta), (stop, _) in zip(events, events[1:]):
        coverage += delta
        if coverage > 0 and start < stop:
            span_start = spans.pop()[0] if spans and start <= spans[-1][1] else start
            spans.append((span_start, stop - 1 + length))
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return [
        (
            doc_id,
            len(text),
            spans,
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        )
    ]
