"""Quality filters with statistically calibrated cutoffs, using only DataFrame functions.

``measure`` computes word, symbol and repetition counts. ``calibrate`` uses labelled holdout documents to
select cutoffs that bound the false rejection rate in every stratum, following "Learn then Test"
(Angelopoulos et al., 2021). ``apply_cutoffs`` flags each document as kept or rejected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    create_map,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    log,
    log1p,
    max_by,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from skyheft.llm.expressions import (
    let,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
    with_lookup,
)
from skyheft.llm.labels import get_consistent_labels
from skyheft.operators.joins import broadcast_if_small
from skyheft.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEATED_PERCENT = 20

# Each rule's signal is a (numerator, denominator) ratio between 0 and 1. Higher is worse.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("word_chars - n_letters", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "long_words": ("word_chars - n_words", "word_chars"),
}
GRID_STEPS = 1000


@dataclass(frozen=True)
class RiskLimit:
    """Bound the false rejection rate of all strata at ``false_rejection``, with probability ``confidence``."""

    false_rejection: float = 0.05
    confidence: float = 0.95


def measure(docs: DataFrame) -> DataFrame:
    """Add counts over each full text, and a ``base_failed`` flag for texts that are too short or too repetitive.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``, ``n_letters``,
    ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words
    covered by a repeated 5-gram). Null and empty texts get zero for every count and fail the base rule.
    """
    text = sanitized_text()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def count_chars(char_class: str) -> Column:
        return F.length(regexp_replace(text, f"[^{char_class}]+", ""))

    def compute_counts(tokenized: Column) -> Column:
        counts = {
            "n_words": size(tokenized["words"]),
            "word_chars": F.length(array_join(tokenized["words"], "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_letters": count_chars(r"\p{L}"),
            "n_lines": size(tokenized["lines"]),
            "n_dup_lines": size(tokenized["lines"])
            - size(array_distinct(tokenized["lines"])),
            "n_repeat_words": let(tokenized["words"], _count_repeated_words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    tokenized = struct(
        regexp_extract_all(text, lit(WORD), 0).alias("words"), lines.alias("lines")
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return with_struct_fields(docs, let(tokenized, compute_counts)).withColumn(
        "base_failed", F.expr(failure_condition)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A cheap hash check rules out repeats in most texts. Only the rest have their n-grams sorted and compared.
    """
    n_windows = size(words) - WINDOW_WORDS + 1
    starts = sequence(lit(0), n_windows - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        lengths = transform(
            positions,
            lambda start, i: least(get(positions, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(lengths, lit(0), lambda total, length: total + length)

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    ngrams = transform(
        starts,
        lambda i: struct(
            concat_ws(" ", *get_ngram(i)).alias("words"), i.alias("start")
        ),
    )
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_repeated_starts), count_covered_words)
        )
    )


def _quantized_signal(rule: str) -> Column:
    """Return a rule's signal, rounded up to the grid of candidate cutoffs."""
    numerator, denominator = RULES[rule]
    return F.expr(
        f"coalesce(ceil(try_divide({GRID_STEPS} * ({numerator}), {denominator})), 0) / {GRID_STEPS}"
    )


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Select a ``cutoff`` per ``stratum`` and ``rule`` using all labelled rows that pass the base rule.

    ``labels`` has ``doc_id`` and ``label`` (1 is good). The false rejection budget is split equally across
    rules. A cutoff is certified if an exact binomial test shows that it stays within its budget. Cutoffs are
    tested in a fixed sequence from loose to strict, with a Bonferroni correction across strata and rules so
    that all guarantees hold simultaneously. The certified cutoff that maximizes bad minus good documents
    rejected is selected, with ties going to the looser one. No row is returned if there are too few labels to
    certify a cutoff, or if none has a positive gain. Null is treated as its own stratum; duplicate rows count once.
    """
    signals = create_map(*(expr for rule in RULES for expr in (lit(rule), col(rule))))
    holdout = (
        metrics.filter(~col("base_failed"))
        .select(
            "doc_id",
            col(stratum_col).alias("stratum"),
            *(_quantized_signal(rule).alias(rule) for rule in RULES),
        )
        .distinct()
        .join(get_consistent_labels(labels), "doc_id")
        .select("stratum", "label", explode(signals).alias("rule", "signal"))
    )
    bins = holdout.groupBy("stratum", "rule", "signal")
    histogram = materialize(
        bins.agg(F.sum("label").alias("good"), F.sum(1 - col("label")).alias("bad")),
        "signals",
    )

    tests = histogram.groupBy("stratum", "rule").agg(F.sum("good").alias("n_good"))
    alpha = (1 - limit.confidence) / max(tests.count(), 1)
    max_failures = allowed_failures(
        col("n_good"), limit.false_rejection / len(RULES), alpha
    )
    tests = tests.select(
        struct("stratum", "rule").alias("test"), "n_good", max_failures.alias("allowed")
    )

    by_signal_desc = Window.partitionBy("stratum", "rule").orderBy(desc("signal"))
    candidates = histogram.select(
        struct("stratum", "rule").alias("test"),
        ((col("signal") + lead("signal").over(by_signal_desc)) / 2).alias("cutoff"),
        F.sum("good").over(by_signal_desc).alias("good_rejected"),
        F.sum("bad").over(by_signal_desc).alias("bad_rejected"),
    )
    certified = candidates.join(tests, "test").filter(
        "cutoff IS NOT NULL AND good_rejected <= allowed"
    )
    gain = col("bad_rejected") - col("good_rejected")
    best = max_by(
        struct("cutoff", "n_good", "allowed", "good_rejected", "bad_rejected"),
        struct(gain, "cutoff"),
    )
    return (
        certified.filter(gain > 0)
        .groupBy("test")
        .agg(best.alias("best"))
        .select("test.*", "best.*")
    )


def allowed_failures(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1 if there is none.

    With at most k failures, the Clopper-Pearson upper bound on the failure rate does not exceed ``rate``.
    ``alpha`` must be below 1/2.
    """

    def make_state(log_pmf: Column, log_cdf: Column, max_failures: Column) -> Column:
        return struct(
            log_pmf.alias("log_mass"),
            log_cdf.alias("log_total"),
            max_failures.alias("allowed"),
        )

    def update_state(state: Column, failures: Column) -> Column:
        log_pmf = state["log_mass"] + log(
            (trials - failures) / (failures + 1) * rate / (1 - rate)
        )
        log_cdf = greatest(state["log_total"], log_pmf) + log1p(
            exp(-F.abs(state["log_total"] - log_pmf))
        )
        max_failures = when(state["log_total"] <= math.log(alpha), failures).otherwise(
            state["allowed"]
        )
        return make_state(log_pmf, log_cdf, max_failures)

    log_pmf_zero = trials * math.log1p(-rate)
    failures = sequence(lit(0).cast("long"), floor(trials * rate))
    return aggregate(
        failures,
        make_state(log_pmf_zero, log_pmf_zero, lit(-1).cast("long")),
        update_state,
    )["allowed"]


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Add ``failed_rules`` (rules whose signal exceeds the cutoff) and ``kept`` (all rules and the base rule pass).

    Only the base rule applies to a stratum without cutoffs.
    """
    temp_col = unique_column_name(metrics, "_cutoffs")
    # Wrap the stratum in an array to make the join key null-safe.
    by_stratum = cutoffs.groupBy(array("stratum").alias("stratum")).agg(
        struct(
            *(
                F.max(when(col("rule") == rule, col("cutoff"))).alias(rule)
                for rule in RULES
            )
        ).alias(temp_col)
    )
    joined = with_lookup(
        metrics,
        array(stratum_col),
        broadcast_if_small(materialize(by_stratum)),
        "stratum",
        [temp_col],
    )
    failures = array_compact(
        array(
            *(
                when(_quantized_signal(rule) > col(temp_col)[rule], rule)
                for rule in RULES
            )
        )
    )
    flagged = joined.withColumn("failed_rules", failures).drop(temp_col)
    return flagged.withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
