"""Mix sources to target weights in blocks of tokens. Tokens are delimited by ASCII whitespace.

Each source's documents are concatenated in a seeded order and split into fixed-length blocks. Each output shard
samples how many of its slots go to each source. A source's slots are mapped through a pseudorandom permutation of
its block indices, regenerated every epoch, and joined to the blocks by index. Planning uses only token counts;
text is not shuffled until the mixture is read.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    length,
    lit,
    regexp_count,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from ontime.llm.documents import (
    DOC_KEY,
    select_with_doc_key,
    tokenize_text,
    text_or_empty,
)
from ontime.llm.sampling import permute_indices, compute_shard_counts
from ontime.operators.columns import with_pushdown_barrier
from ontime.operators.dedup import keep_first
from ontime.operators.lookup import lookup_join
from ontime.operators.ordering import with_running_totals
from ontime.sources.scratch import write_through

Weights = Mapping[str | None, float] | Sequence[float]

# Every task holds one quota per source. Exceeding this limit raises an error rather than dropping sources.
MAX_SOURCES = 1_000_000
_SLOT_COLUMNS = ["shard", "slot", "source_no", "epoch", "block", "length"]


@dataclass(frozen=True)
class Mixture:
    """A mixture plan: each document's offset within its source and the block assigned to each shard slot."""

    docs: DataFrame
    packed: DataFrame
    slots: DataFrame
    block_tokens: int

    def fragments(self) -> DataFrame:
        """Return the documents in each slot's block, with the token range ``[first, stop)`` sampled from each."""
        block_size = self.block_tokens
        block_indices = expr(
            f"explode(sequence(start div {block_size}, (start + size - 1) div {block_size})) AS block"
        )
        doc_blocks = self.packed.filter("size > 0").select(
            *DOC_KEY, "source", "source_no", "start", "size", block_indices
        )
        bounds = {
            "first": expr(f"greatest(block * {block_size} - start, 0)"),
            "stop": expr(f"least(block * {block_size} + length - start, size)"),
        }
        return (
            doc_blocks.join(self.slots, ["source_no", "block"])
            .withColumns(bounds)
            .filter("first < stop")
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and ``target``, and its sampled token count (``taken``)."""
        join_keys = ["source_no", "start", "size"]
        sampled_counts = (
            self.blocks()
            .select(inline("parts"))
            .groupBy(*join_keys)
            .agg(F.sum("taken").alias("taken"))
        )
        joined = self.packed.join(sampled_counts, join_keys, "left").fillna(
            0, ["taken"]
        )
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the mixture as training blocks, with the ``tokens`` for each ``shard`` and ``slot``.

        ``parts`` lists a block's documents in order: ``doc_id``, position in the source, and token count (``taken``).
        Each block is packed once, however many slots sample it, and then truncated to each slot's length.
        """
        block_key = ["source_no", "block"]
        deduplicated_plan = replace(
            self,
            slots=self.slots.groupBy(*block_key).agg(F.max("length").alias("length")),
        )
        docs_with_spans = deduplicated_plan._with_rows(
            struct(*block_key, "start", "size", "first", "stop")
        )
        tokenized = with_pushdown_barrier(
            docs_with_spans.select("key.doc_id", "row.text", "cuts"),
            "tokens",
            tokenize_text(),
        )
        # Shuffle each part as a single string, which is much smaller than an array of its tokens.
        text_expr = "concat_ws(' ', slice(tokens, int(c.first + 1), int(c.stop - c.first))) AS text"
        offset_expr = f"(c.start + c.first) % {self.block_tokens} AS place"
        part_expr = f"struct(c.source_no, c.block, struct({offset_expr}, c.start, c.size, doc_id, {text_expr}) AS part)"
        parts = tokenized.selectExpr(f"inline(transform(cuts, c -> {part_expr}))")
        packed_blocks = parts.groupBy(*block_key).agg(
            sort_array(collect_list("part")).alias("parts")
        )
        truncated_text_expr = (
            "substring_index(p.text, ' ', int(length - p.place)) AS text"
        )
        truncated_part_expr = (
            f"struct(p.doc_id, source_no, p.start, p.size, {truncated_text_expr})"
        )
        slot_parts_expr = f"transform(filter(parts, p -> p.place < length), p -> {truncated_part_expr})"
        filled_slots = packed_blocks.join(self.slots, block_key).selectExpr(
            "shard", "slot", f"{slot_parts_expr} AS parts"
        )
        space_count_expr = "octet_length(p.text) - octet_length(replace(p.text, ' '))"
        usage_expr = f"struct(p.doc_id, p.source_no, p.start, p.size, {space_count_expr} + 1 AS taken)"
        tokens_expr = "split(concat_ws(' ', parts.text), ' ') AS tokens"
        return filled_slots.selectExpr(
            "shard",
            "slot",
            tokens_expr,
            f"transform(parts, p -> {usage_expr}) AS parts",
        )

    def documents(self) -> DataFrame:
        """Return the mixture with the input columns, one row per document per epoch in which it is sampled.

        Fully sampled texts are unchanged. A text that extends into a block not sampled in that epoch is reduced to
        the sampled tokens, preserving their whitespace. ``n_chars`` is recomputed if the column exists.
        """
        docs_with_spans = self._with_rows(struct("epoch", "first", "stop", "size"))
        doc_epochs = docs_with_spans.selectExpr(
            "row",
            "explode(transform(array_distinct(cuts.epoch), e -> filter(cuts, c -> c.epoch = e))) AS cuts",
        )
        tokens_with_whitespace_expr = (
            r"regexp_extract_all(row.text, r'(?:\A\s++)?\S++\s*+', 0)"
        )
        sampled_tokens_expr = "flatten(transform(cuts, c -> slice(tokens, int(c.first + 1), int(c.stop - c.first))))"
        is_fully_sampled_expr = (
            "aggregate(cuts, 0L, (total, c) -> total + c.stop - c.first) = cuts[0].size"
        )
        text = expr(
            f"if({is_fully_sampled_expr}, row.text, transform(array({tokens_with_whitespace_expr}), tokens -> concat_ws('', {sampled_tokens_expr}))[0])"
        )
        mixed = doc_epochs.select(
            col("row").withField("text", text).alias("row")
        ).select("row.*")
        return (
            mixed.withColumn("n_chars", length("text").cast("long"))
            if "n_chars" in mixed.columns
            else mixed
        )

    def _with_rows(self, span) -> DataFrame:
        """Return each sampled input ``row`` with its token spans (``cuts``). Each text is shuffled once per source.

        Duplicate rows have different start offsets, so each list holds the spans of a single copy.
        """
        # Join keys that differ even in field nullability are cast, which would shuffle the text again.
        join_key = (
            struct(*DOC_KEY, "source")
            .cast("struct<doc_id: long, text_hash: long, source: string>")
            .alias("key")
        )
        spans = (
            self.fragments()
            .groupBy(join_key, "start")
            .agg(sort_array(collect_list(span)).alias("cuts"))
        )
        keyed_docs = select_with_doc_key(
            self.docs, col("source").cast("string"), struct("*").alias("row")
        ).select(join_key, "row")
        tiebreaker = to_json(col("row").dropFields("text"))
        return keep_first(keyed_docs, ["key"], [tiebreaker]).join(spans, "key")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_tokens: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``budget`` times the corpus token count, using each token at most ``max_epochs`` times.

    ``weights`` maps each ``source`` to its weight, defaulting to 0; a sequence is cycled over the sources in code
    point order, nulls last. Each source meets its target to the nearest token, so the last block of each epoch and
    of each source's allocation may be partial.

    A null source is treated as a separate source. Null and empty texts have size 0 and are never sampled; long texts
    span multiple blocks. Duplicate rows are packed separately. Null ids are treated as regular ids, ties in the
    seeded order are broken by id and text hash, extra columns are passed through, and empty input gives an empty
    mixture. Results are deterministic regardless of partitioning.
    """
    spark = docs.sparkSession
    token_count = regexp_count(text_or_empty(), lit(r"\S+")).cast("long")
    doc_sizes = write_through(
        select_with_doc_key(
            docs, col("source").cast("string"), token_count.alias("size")
        )
    )
    source_sizes = _collect_source_sizes(doc_sizes)
    targets = compute_capped_targets(
        list(source_sizes.values()),
        _resolve_weights(list(source_sizes), weights),
        budget,
        max_epochs,
    )

    sources = spark.createDataFrame(
        list(
            zip(
                source_sizes,
                range(len(source_sizes)),
                source_sizes.values(),
                map(float, targets),
            )
        ),
        "source string, source_no long, source_size long, target double",
    )
    sort_keys = [xxhash64(lit(seed), *DOC_KEY), *DOC_KEY]
    end_offsets = with_running_totals(
        doc_sizes, ["source"], sort_keys, {"end": col("size")}
    )
    packed = (
        lookup_join(end_offsets, broadcast(sources), ["source"])
        .withColumn("start", expr("end - size"))
        .drop("end")
    )

    streams = [
        _SourceBlockStream(token_count, round(target), block_tokens)
        for token_count, target in zip(source_sizes.values(), targets)
    ]
    num_shards = -(-sum(stream.slots for stream in streams) // shard_blocks)
    assign_slots = partial(
        _fill_shards, streams=streams, shard_blocks=shard_blocks, seed=seed
    )
    slots = spark.range(num_shards).mapInArrow(
        assign_slots, ", ".join(f"{name} long" for name in _SLOT_COLUMNS)
    )
    # Materialize for accurate size statistics, or Spark would size the slots from the shard range and broadcast them.
    return Mixture(docs, write_through(packed), write_through(slots), block_tokens)


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: int
) -> list[Fraction]:
    """Allocate the budget by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    targets = [Fraction(0)] * len(sizes)
    positive_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight > 0
    }
    remaining_tokens = Fraction(budget) * sum(sizes)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            remaining_tokens * positive_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        remaining_tokens = remaining_tokens - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[str | None, int]:
    totals = doc_sizes.groupBy("source").sum("size").take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    return dict(sorted(totals, key=lambda row: (row.source is None, row.source)))


def _resolve_weights(sources: list[str | None], weights: Weights) -> list[float]:
    if isinstance(weights, Mapping):
        return [weights.get(source, 0) for source in sources]
    return list(islice(cycle(weights), len(sources)))


@dataclass(frozen=True)
class _SourceBlockStream:
    """One source's blocks, repeated across epochs until the target token count (``wanted``) is reached."""

    size: int
    wanted: int
    block_tokens: int

    @property
    def epoch_blocks(self) -> int:
        return -(-self.size // self.block_tokens)

    @property
    def slots(self) -> int:
        epochs, remainder = divmod(self.wanted, max(self.size, 1))
        return epochs * self.epoch_blocks - (-remainder // self.block_tokens)

    def blocks_at(
        self, slot_indices: np.ndarray, key: list[int]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the epoch, block index and length of each given source slot. A partial block is last in its epoch."""
        epochs, blocks = np.divmod(slot_indices, self.epoch_blocks)
        token_offsets = blocks * self.block_tokens
        lengths = np.minimum(
            np.minimum(self.size, self.wanted - epochs * self.size) - token_offsets,
            self.block_tokens,
        )
        num_full_blocks = self.size // self.block_tokens
        for epoch in np.unique(epochs):
            permute_mask = (epochs == epoch) & (blocks < num_full_blocks)
            blocks[permute_mask] = permute_indices(
                blocks[permute_mask], num_full_blocks, [*key, int(epoch)]
            )
        return epochs, blocks, lengths


def _fill_shards(
    batches: Iterator[pa.RecordBatch],
    streams: list[_SourceBlockStream],
    shard_blocks: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    quotas = np.array([stream.slots for stream in streams], np.int64)
    for shard in (shard for batch in batches for shard in batch.column(0).to_pylist()):
        slot_offsets, counts = compute_shard_counts(quotas, shard, shard_blocks, seed)
        sampled_blocks = [
            streams[source].blocks_at(
                slot_offsets[source] + np.arange(counts[source]), [seed, int(source)]
            )
            for source in np.flatnonzero(counts)
        ]
        sources = np.repeat(np.arange(len(streams)), counts)
        slots = np.random.default_rng([seed, shard]).permutation(len(sources))
        columns = [
            np.full(len(sources), shard),
            slots,
            sources,
            *map(np.concatenate, zip(*sampled_blocks)),
        ]
        yield pa.record_batch(columns, names=_SLOT_COLUMNS)
