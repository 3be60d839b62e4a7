"""SimHash near-duplicate detection: block fingerprints on Golay-code keys, then verify their Hamming distance.

Fingerprints are deduplicated before the search. Skewed keys are split into bounded-size tiles that are distributed
across tasks, and each task emits a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ontime.llm.components import EDGE_SCHEMA, UnionFind, find_component_roots
from ontime.llm.documents import DOC_KEY, select_with_doc_key, text_or_empty
from ontime.llm.execution import materialize_and_release_shuffles, flat_map
from ontime.llm.golay import MAX_DISTANCE, GolayKeys
from ontime.operators.dedup import keep_first
from ontime.operators.lookup import lookup_join
from ontime.sources.scratch import write_through

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
# Skewed keys are detected from a 1-in-N sample of fingerprints. This affects partitioning, never which rows match.
_SAMPLE_ONE_IN = 32


def assign_simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return each row's ``fingerprint``, ``component_id``, and whether it is the ``first`` document in its group.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, with no false negatives.
    ``component_id`` is the smallest ID in the connected component. Null, empty and blank texts have fingerprint zero
    and are linked like any others; text is never truncated. Null IDs sort last, ties are broken by text hash, and
    duplicate rows each get the same result. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_with_doc_key(docs, text_or_empty().cast("binary"))
    compute_fingerprint = partial(_fingerprint_row, shingle_words=shingle_words)
    fingerprints = write_through(
        flat_map(
            texts, compute_fingerprint, "doc_id long, text_hash long, fingerprint long"
        )
    )
    roots = find_fingerprint_components(
        fingerprints.select("fingerprint"), max_distance, tile_rows
    )
    with_roots = lookup_join(fingerprints, roots, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOC_KEY)
    members = materialize_and_release_shuffles(with_roots)
    with_representatives = lookup_join(
        members, members.groupBy("root").agg(F.min(sort_key).alias("leader")), ["root"]
    )
    is_first = sort_key == col("leader")
    return with_representatives.select(
        *DOC_KEY,
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        is_first.alias("first"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the row with the smallest ID, unchanged, from each group found by ``assign_simhash_groups``."""
    key = struct(*DOC_KEY).alias("key")
    representative_keys = (
        assign_simhash_groups(docs, **options).filter("first").select(key)
    )
    rows = select_with_doc_key(docs, struct("*").alias("row")).select(key, "row")
    distinct_rows = keep_first(rows, ["key"], [to_json(col("row").dropFields("text"))])
    return distinct_rows.join(representative_keys, "key", "left_semi").select("row.*")


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute a signed 64-bit SimHash. A bit is set if it is set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_fingerprint_components(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = 1024
) -> DataFrame:
    """Map each linked ``fingerprint`` to its ``root``, the smallest in its connected component. Roots are omitted."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find distances from 0 to {MAX_DISTANCE}")
    # An explicit count prevents Spark from coalescing these small partitions, which are about to grow roughly 100x.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_fingerprints = fingerprints.distinct().repartition(
        num_partitions, xxhash64("fingerprint")
    )
    generate_keys = partial(_generate_blocking_keys, code=GolayKeys())
    key_schema = "key long, fingerprint long"

    sample = fingerprints.filter(
        pmod(xxhash64("fingerprint"), _SAMPLE_ONE_IN) == 0
    ).distinct()
    num_blocks = (
        ceil(F.count("*") * 2 * _SAMPLE_ONE_IN / tile_rows).cast("int").alias("blocks")
    )
    skewed_keys = write_through(
        sample.mapInArrow(generate_keys, key_schema)
        .groupBy("key")
        .agg(num_blocks)
        .filter("blocks > 2")
    )

    tiles = _tile_skewed_keys(
        distinct_fingerprints.mapInArrow(generate_keys, key_schema).join(
            skewed_keys, "key", "left"
        )
    )
    verify_edges = partial(_verify_candidate_edges, max_distance=max_distance)
    edges = (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_edges, EDGE_SCHEMA)
    )
    return find_component_roots(edges).toDF("fingerprint", "root")


def _fingerprint_row(
    doc_id: int | None, text_hash: int, text: bytes, shingle_words: int
) -> list[tuple]:
    return [(doc_id, text_hash, fingerprint(text, shingle_words))]


def _generate_blocking_keys(
    batches: Iterator[pa.RecordBatch], code: GolayKeys
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(code.keys(batch.column(0).to_numpy())), names=["key", "fingerprint"]
        )


def _tile_skewed_keys(keys: DataFrame) -> DataFrame:
    """Hash-partition each skewed key's rows into ``blocks`` blocks and create one tile per pair of blocks."""
    num_blocks = coalesce("blocks", lit(2))
    block = pmod(F.hash("fingerprint"), num_blocks)
    replicated = keys.withColumn("step", explode(sequence(lit(1), num_blocks - 1)))
    paired_block = pmod(block + col("step"), num_blocks)
    return replicated.select(
        xxhash64(
            "key", least(block, paired_block), greatest(block, paired_block)
        ).alias("tile"),
        "fingerprint",
    )


def _verify_candidate_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield verified edges from rows sorted by tile.

    The last tile of each batch is buffered because it may continue in the next batch.
    """
    buffered = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(rows[0], rows[0, -1])
        buffered = rows[:, last_tile_start:]
        yield _find_matches_within_tiles(*rows[:, :last_tile_start], max_distance)
    yield _find_matches_within_tiles(*buffered, max_distance)


def _find_matches_within_tiles(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    pair_starts = np.flatnonzero(tiles[:-1] == tiles[1:])
    candidate_rows = np.union1d(pair_starts, pair_starts + 1)
    tiles = tiles[candidate_rows]
    fingerprints = fingerprints[candidate_rows]
    union_find = UnionFind(fingerprints)
    bits = fingerprints.view(np.uint64)
    rows = np.arange(len(tiles))
    remaining_in_tile = np.searchsorted(tiles, tiles, side="right") - rows - 1
    for offset in count(1):
        rows = rows[remaining_in_tile[rows] >= offset]
        if not len(rows):
            return union_find.links()
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        union_find.connect(matches, matches + offset)
