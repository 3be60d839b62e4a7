"""Named corpus queries. Each applies one operator to a full table using its production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, expr, octet_length, sha2

from ontime.llm.decontamination import flag_contaminated
from ontime.llm.documents import text_or_empty
from ontime.llm.mixing import Mixture, mix_sources
from ontime.llm.page_text import extract_main_text
from ontime.llm.personal_data.patterns import BASE_KINDS
from ontime.llm.personal_data.tagging import listed, tag_personal_data, train_tagger
from ontime.llm.quality import evaluate_quality
from ontime.llm.repeated_bytes import remove_repeated_bytes
from ontime.llm.sentence_spans import remove_repeated_sentences
from ontime.llm.sharding import interleave_shards
from ontime.llm.simhash import assign_simhash_groups
from ontime.llm.tables import read_corpus

SHARDS = 40
# Storage overhead per record, in addition to its text.
_RECORD_OVERHEAD_BYTES = 16


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(read_corpus(spark, data_dir), length=200).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, along with per-kind counts and a hash of the base spans."""
    tagged = tag_personal_data(read_corpus(spark, data_dir), train_tagger())
    counts = (
        expr(f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in BASE_KINDS
    )
    return tagged.withColumn("base", F.filter("spans", lambda span: span.base)).select(
        "doc_id",
        *counts,
        sha2(listed(col("base")), 256).alias("base_sha256"),
        listed(tagged.spans).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles."""
    return flag_contaminated(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the thresholds calibrated for its language."""
    evaluated = evaluate_quality(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *signal_cols, "base_failed", "kept", failed_rules)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its connected component (edges: Hamming distance <= 4)."""
    groups = assign_simhash_groups(
        read_corpus(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards, balanced by row count and stratified by source."""
    sharded = interleave_shards(read_corpus(spark, data_dir), SHARDS)
    record_size = octet_length(text_or_empty()).cast("long") + _RECORD_OVERHEAD_BYTES
    return sharded.withColumns(
        {"size": record_size, "text_crc32": crc32(text_or_empty())}
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def build_training_mixture(docs: DataFrame) -> Mixture:
    """Mix sources with weights 5, 2, 1 and so on, a budget of 150% of the corpus, and at most two epochs each."""
    return mix_sources(docs, weights=(5, 2, 1), budget=1.5, max_epochs=2)


def mixture_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture, and its source's target."""
    return build_training_mixture(read_corpus(spark, data_dir)).usage()


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping boilerplate."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_shared_lines"
    )


def repeated_sentence_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that already occurred earlier in the corpus from each document."""
    return remove_repeated_sentences(read_corpus(spark, data_dir))
