"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

Cutoffs are calibrated on labelled documents following Angelopoulos et al., "Learn then Test", 2021. Only DataFrame
functions are used. Texts are read once and never shuffled; calibration runs on histograms.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lead,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from ontime.llm.binomial import lower_tail_p_value
from ontime.llm.documents import (
    DOC_KEY,
    drop_documents,
    select_with_doc_key,
    tokenize_text,
    text_or_empty,
)
from ontime.operators.dedup import keep_first
from ontime.operators.lookup import lookup_join
from ontime.sources.scratch import write_through

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Struct field names for the word trigrams used to detect repetition.
_TRIGRAM_FIELDS = ("first", "second", "third")
# Cutoffs lie on a grid that is fixed before any label is seen.
_GRID_STEPS = 1000


class QualityRule(NamedTuple):
    """A document quality rule.

    ``score`` is a SQL expression over the signals, from 0 (best) to 1 (worst). ``risk`` is the maximum fraction of
    good documents that the rule may reject.
    """

    name: str
    score: str
    risk: float


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, word_chars)", 0.03),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.01),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.005),
    QualityRule("long_words", "1 - try_divide(n_words, word_chars)", 0.005),
)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
    confidence: float = 0.9,
) -> DataFrame:
    """Return each row's quality signals, its ``failed_rules`` under its stratum's cutoffs, and a ``kept`` flag.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good) columns. Null and empty texts have no words and fail the
    base rules. Null is treated as a separate stratum. A score equal to the cutoff passes. Duplicate rows each produce
    a result, long texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    signals = write_through(compute_quality_signals(docs, stratum))
    return apply_cutoffs(
        signals, calibrate_cutoffs(signals, labels, rules, confidence), rules
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    return drop_documents(
        docs,
        write_through(
            evaluate_quality(docs, labels, **options)
            .filter("NOT kept")
            .select(*DOC_KEY)
        ),
    )


def compute_quality_signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute the counts used by the rules, and set ``base_failed`` for texts that are too short or repetitive."""
    tokenized_df = select_with_doc_key(
        docs,
        col(stratum).alias("stratum"),
        tokenize_text().alias("words"),
        F.filter(split(text_or_empty(), "\n"), lambda line: line.rlike(r"\S")).alias(
            "lines"
        ),
        regexp_count(text_or_empty(), lit("[#*$%&|<>]")).alias("n_symbols"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(col("windows")),
    }
    shifted_words = (
        F.slice("words", 1 + offset, size("words")).alias(name)
        for offset, name in enumerate(_TRIGRAM_FIELDS)
    )
    trigrams = sort_array(
        arrays_zip(*shifted_words, sequence(lit(0), size("words")).alias("at"))
    )
    signals = tokenized_df.withColumn("windows", trigrams).select(
        *DOC_KEY,
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return signals.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def _count_words_in_repeats(trigrams: Column) -> Column:
    """Count the word positions covered by repeated trigrams.

    ``trigrams`` is sorted, so duplicates are adjacent and any text takes O(n log n) time with no shuffle.
    Trigrams that extend past the end of the text contain a null and never match.
    """

    def equals_next(index: Column) -> Column:
        return reduce(
            and_,
            (
                get(trigrams, index)[field] == get(trigrams, index + 1)[field]
                for field in _TRIGRAM_FIELDS[::-1]
            ),
        )

    def get_word_positions(index: Column) -> Column:
        starts = trigrams[index]["at"], trigrams[index + 1]["at"]
        return array(
            *(
                start + offset
                for start in starts
                for offset in range(len(_TRIGRAM_FIELDS))
            )
        )

    duplicate_indices = F.filter(sequence(lit(0), size(trigrams)), equals_next)
    return size(
        array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
    )


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    confidence: float = 0.9,
) -> DataFrame:
    """Return the ``cutoff`` for each ``stratum`` and ``rule``, with its test statistics.

    With probability ``confidence``, across all strata simultaneously, no rule rejects more than its ``risk`` fraction
    of the good documents that pass the base rules, provided the labelled documents are a random sample. Each cutoff
    gets an exact binomial test, with a Bonferroni correction across strata and rules. Within a rule, p-values never
    increase as the cutoff loosens, so this is fixed-sequence testing and needs no further correction.

    The certified cutoff that misclassifies the fewest labelled documents is selected, preferring the looser on a tie,
    and placed midway between the adjacent observed scores. No row is returned for a stratum and rule with too few
    labels to certify any cutoff.
    """
    cumulative_window = Window.partitionBy("stratum", "rule").orderBy("step")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram_df = write_through(_build_score_histograms(signals, labels, rules))
    n_tests = histogram_df.select("stratum", "rule").distinct().count()
    next_step = lead("step", default=_GRID_STEPS).over(cumulative_window)
    candidates_df = histogram_df.select(
        "stratum",
        "rule",
        "risk",
        (floor((col("step") + next_step) / 2) / _GRID_STEPS).alias("cutoff"),
        F.sum("good").over(full_window).alias("n_good"),
        (F.sum("good").over(full_window) - F.sum("good").over(cumulative_window)).alias(
            "good_rejected"
        ),
        F.sum("bad").over(cumulative_window).alias("bad_kept"),
    )
    p_value = lower_tail_p_value(col("good_rejected"), col("n_good"), col("risk"))
    certified_df = candidates_df.withColumn("p_value", p_value).filter(
        col("p_value") * n_tests <= 1 - confidence
    )
    return keep_first(
        certified_df,
        ["stratum", "rule"],
        [expr("good_rejected + bad_kept"), desc("cutoff")],
    )


def _build_score_histograms(
    signals: DataFrame, labels: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count good and bad texts per stratum, rule and grid step.

    Texts are deduplicated because the binomial test requires independent trials. Null labels are ignored, and a
    text with conflicting labels counts as good.
    """
    valid_labels_df = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .select("doc_id", "quality")
        .distinct()
    )
    labelled_df = signals.filter("NOT base_failed").join(valid_labels_df, "doc_id")
    holdout_df = keep_first(labelled_df, ["stratum", "text_hash"], [desc("quality")])
    rule_steps = (
        struct(
            lit(rule.name).alias("rule"),
            lit(rule.risk).alias("risk"),
            ceil(_score(rule) * _GRID_STEPS).alias("step"),
        )
        for rule in rules
    )
    scores_df = holdout_df.select(
        "stratum", (col("quality") == 1).alias("is_good"), inline(array(*rule_steps))
    )
    return scores_df.groupBy("stratum", "rule", "risk", "step").agg(
        count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad")
    )


def apply_cutoffs(
    signals: DataFrame, cutoffs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add the ``failed_rules`` and ``kept`` columns. A rule is skipped in strata where it has no cutoff."""
    cutoffs_by_rule = map_from_entries(collect_list(struct("rule", "cutoff")))
    joined_df = lookup_join(
        signals,
        write_through(cutoffs.groupBy("stratum").agg(cutoffs_by_rule.alias("cutoffs"))),
        ["stratum"],
    )
    failures = (
        when(_score(rule) > try_element_at("cutoffs", lit(rule.name)), rule.name)
        for rule in rules
    )
    evaluated_df = joined_df.withColumn(
        "failed_rules", array_compact(array(*failures))
    ).drop("cutoffs")
    return evaluated_df.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )


def _score(rule: QualityRule) -> Column:
    """Return the rule's score, clamped to [0, 1] so that the grid bounds the histogram size. Null becomes 0."""
    return least(greatest(expr(rule.score).cast("double"), lit(0.0)), lit(1.0))
