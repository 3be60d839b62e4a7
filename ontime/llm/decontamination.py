"""Detect short benchmark items in long documents using size-partitioned MinHash search and exact verification.

A document's similarity to an item it contains falls as the document grows, so no single signature length works for
all sizes. Following Zhu et al., "LSH Ensemble", 2016, documents are partitioned by size, and a partition's upper
bound determines how many hashes must be searched for an item of a given size. Signatures are bottom-k MinHash sketches.

If an item must share ``needed`` shingles with a document of at most ``upper`` shingles, the probability that none is
among the document's ``k`` smallest hashes is at most ``(1 - k / upper) ** needed``. The item sketch adds no false
negatives: at most ``size - needed`` shingles can be missing, so the smallest shared hash is among the item's
``size - needed + 1`` smallest.

Items often share a template whose phrases may also be common in the corpus. Such a phrase produces one row per
document rather than one per document-item pair. The implementation uses only DataFrame functions.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    first,
    get,
    lit,
    log,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from ontime.llm.documents import (
    DOC_KEY,
    drop_documents,
    select_with_doc_key,
    shingles,
    text_or_empty,
)
from ontime.operators.columns import with_pushdown_barrier
from ontime.operators.dedup import keep_first
from ontime.operators.lookup import lookup_join
from ontime.sources.scratch import write_through

_ITEM_KEY = ["item_id", "item_hash"]
# Ratio between the upper bounds of consecutive size partitions.
_PARTITION_GROWTH = 1.25


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-6,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Return one row per document and ``item_id`` pair whose ``containment`` is at least ``threshold``.

    Containment is the fraction of the item's distinct shingles found anywhere in the document. Words are lowercased
    runs of letters and digits. There are no false positives, and a pair is missed with probability at most
    ``false_negative_rate``. Items are broadcast if their shingles total at most ``broadcast_bytes``; otherwise a
    shuffle join is used.

    Null and empty texts never match on either side. An item shorter than one shingle matches wherever all its words
    appear consecutively. Null ids are treated as regular ids, duplicate rows produce one row, extra columns are
    ignored, and the result is empty if either input is empty.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    item_shingles = write_through(_build_item_shingles(items, shingle_words, threshold))
    shingle_bytes, min_required_overlap, shingle_lengths = item_shingles.agg(
        F.sum(octet_length(concat_ws(" ", "shingles"))),
        F.min("needed"),
        collect_set("shingle_words"),
    ).first()
    shingle_lengths = sorted(shingle_lengths) or [shingle_words]
    maybe_broadcast = (
        broadcast if (shingle_bytes or 0) <= broadcast_bytes else lambda df: df
    )

    signatures = _build_document_signatures(
        docs, shingle_lengths, min_required_overlap or 1, false_negative_rate
    )
    sketch = F.slice(
        _sorted_hashes(col("shingles")), 1, size("shingles") - col("needed") + 1
    )
    item_hashes = item_shingles.select("needed", explode(sketch).alias("minhash"))
    # Among items that share a hash, the smallest needs the largest document sketch, so its probe covers them all.
    probes = item_hashes.groupBy("minhash").agg(F.min("needed").alias("needed"))
    is_candidate = (col("upper") >= col("needed")) & (
        col("place") < _required_sketch_size(col("needed"), false_negative_rate)
    )
    candidate_keys = (
        signatures.join(maybe_broadcast(probes), "minhash")
        .filter(is_candidate)
        .select(*DOC_KEY)
        .distinct()
    )

    candidate_docs = keep_first(
        lookup_join(
            select_with_doc_key(docs, "text"),
            write_through(candidate_keys),
            DOC_KEY,
            "left_semi",
        ),
        DOC_KEY,
        DOC_KEY,
    )
    return _verify_candidates(
        candidate_docs,
        write_through(_partition_item_shingles(item_shingles)),
        shingle_lengths,
        maybe_broadcast,
    )


def flag_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return each row's ``contaminated`` flag, matching item count and maximum ``containment`` (0 if none match)."""
    matches_by_doc = find_contained_items(docs, items, **options).groupBy(*DOC_KEY)
    match_stats = matches_by_doc.agg(
        count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    flagged = lookup_join(select_with_doc_key(docs), match_stats, DOC_KEY).fillna(
        0, ["n_items", "containment"]
    )
    return flagged.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "containment"
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving the other rows unchanged."""
    return drop_documents(
        docs,
        write_through(find_contained_items(docs, items, **options).select(*DOC_KEY)),
    )


def _build_text_shingles(shingle_lengths: Sequence[int]) -> Column:
    words = regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return reduce(concat, (shingles(words, length) for length in shingle_lengths))


def _sorted_hashes(shingle_array: Column) -> Column:
    return sort_array(
        array_distinct(transform(shingle_array, lambda shingle: xxhash64(shingle)))
    )


def _required_sketch_size(
    required_overlap: Column, false_negative_rate: float
) -> Column:
    """Return the bottom-k sketch size a document needs, given its size partition's ``upper`` bound."""
    return ceil(
        col("upper") * (1 - F.pow(lit(false_negative_rate), 1 / required_overlap))
    ).cast("int")


def _build_item_shingles(items: DataFrame, length: int, threshold: float) -> DataFrame:
    distinct_items = items.select("item_id", text_or_empty().alias("text")).distinct()
    item_shingles = distinct_items.select(
        "item_id",
        xxhash64("text").alias("item_hash"),
        array_distinct(_build_text_shingles([length])).alias("shingles"),
    )
    required_overlap = ceil(F.round(size("shingles") * threshold, 9)).cast("int")
    shingle_words = size(split(get("shingles", 0), " "))
    return item_shingles.withColumns(
        {"needed": required_overlap, "shingle_words": shingle_words}
    ).filter("needed > 0")


def _build_document_signatures(
    docs: DataFrame,
    shingle_lengths: Sequence[int],
    min_required_overlap: int,
    false_negative_rate: float,
) -> DataFrame:
    """Return each document's bottom-k hashes, with k chosen per size partition to detect the smallest item."""
    hashed_docs = with_pushdown_barrier(
        select_with_doc_key(docs, "text"),
        "hashes",
        _sorted_hashes(_build_text_shingles(shingle_lengths)),
    )
    size_partition = ceil(log(_PARTITION_GROWTH, size("hashes") + 1))
    docs_with_bounds = hashed_docs.withColumn(
        "upper", ceil(F.pow(lit(_PARTITION_GROWTH), size_partition))
    )
    signature = F.slice(
        "hashes",
        1,
        _required_sketch_size(lit(min_required_overlap), false_negative_rate),
    )
    return docs_with_bounds.select(
        *DOC_KEY, "upper", posexplode(signature).alias("place", "minhash")
    )


def _partition_item_shingles(item_shingles: DataFrame) -> DataFrame:
    """Return one row per item and ``shingle``, with its count group (``part``) and prefix-filter flag (``telling``).

    Shingles unique to an item form one group, and each shared shingle forms its own. The prefix is the item's
    ``size - needed + 1`` rarest shingles by item frequency; a document with none of them cannot contain the item.
    """
    exploded = item_shingles.selectExpr(
        *_ITEM_KEY, "needed", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    with_frequencies = lookup_join(
        exploded,
        exploded.groupBy("shingle").agg(count("*").alias("holders")),
        ["shingle"],
    )
    frequency_window = Window.partitionBy(*_ITEM_KEY).orderBy("holders", "shingle")
    group_key = when(
        col("holders") == 1, first("shingle").over(frequency_window)
    ).otherwise(col("shingle"))
    in_prefix = row_number().over(frequency_window) <= expr("size - needed + 1")
    return with_frequencies.withColumns({"part": group_key, "telling": in_prefix}).drop(
        "holders"
    )


def _verify_candidates(
    candidate_docs: DataFrame,
    shingle_groups: DataFrame,
    shingle_lengths: Sequence[int],
    maybe_broadcast: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compare shingle strings exactly to rule out false positives from sketches or hash collisions.

    Each document is tokenized once, even if it contains an entire benchmark, and is joined only to the items for
    which it passes the prefix filter.
    """
    doc_shingles = candidate_docs.select(
        *DOC_KEY,
        explode(array_distinct(_build_text_shingles(shingle_lengths))).alias("shingle")
    )
    matched_shingles = doc_shingles.join(
        maybe_broadcast(shingle_groups.select("shingle", "part").distinct()), "shingle"
    )
    doc_group_counts = write_through(matched_shingles.groupBy(*DOC_KEY, "part").count())

    prefix_groups = (
        shingle_groups.filter("telling").select("part", *_ITEM_KEY).distinct()
    )
    candidate_pairs = (
        lookup_join(doc_group_counts, maybe_broadcast(prefix_groups), ["part"], "inner")
        .select(*DOC_KEY, *_ITEM_KEY)
        .distinct()
    )
    pair_groups = lookup_join(
        candidate_pairs,
        maybe_broadcast(
            shingle_groups.select(*_ITEM_KEY, "needed", "size", "part").distinct()
        ),
        _ITEM_KEY,
        "inner",
    )
    matched_groups = lookup_join(
        pair_groups, doc_group_counts, [*DOC_KEY, "part"], "inner"
    )
    overlaps = matched_groups.groupBy(*DOC_KEY, *_ITEM_KEY, "needed", "size").agg(
        F.sum("count").alias("shared")
    )
    return (
        overlaps.filter("shared >= needed")
        .groupBy(*DOC_KEY, "item_id")
        .agg(expr("max(shared / size) AS containment"))
    )
