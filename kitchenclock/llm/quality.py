"""Rule-based quality filtering at the document and host level.

When most of a host's documents fail a rule, it tends to also publish low-quality content that the rules miss. Failure
rates of small hosts are noisy, so each rate is first shrunk towards a beta prior fitted across all hosts.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenclock.llm.balanced import skew_aware_lookup_join
from kitchenclock.llm.batches import Parts, map_texts, split_words
from kitchenclock.sources.storage import materialize

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3

# Minimum and maximum prior strength, as an equivalent number of documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


class BetaPrior(NamedTuple):
    """Beta prior on host failure rates, as pseudo-counts of failing (alpha) and passing (beta) documents."""

    alpha: float
    beta: float


def default_quality_rules() -> dict[str, Column]:
    """Return the default failure conditions by rule name, as expressions over the COUNT_FIELDS columns."""
    n_words = F.col("n_words")
    return {
        "too_short": n_words < 50,
        "repetitive": 100 * F.col("n_repeat_words") > 50 * n_words,
        "symbol_heavy": 100 * F.col("n_symbols") > 10 * n_words,
        "repeated_lines": 100 * F.col("n_dup_lines") > 50 * F.col("n_lines"),
        "odd_word_length": ~F.col("word_chars").between(2 * n_words, 12 * n_words),
    }


def evaluate_document_quality(
    docs: DataFrame,
    host: Column | str = "source",
    *,
    rules: Mapping[str, Column] | None = None,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return doc_id, host, the COUNT_FIELDS, failed_rules, host_failure_rate, host_rejected and kept for each row.

    A document is kept if it passes every rule and its host's smoothed failure rate is at most ``max_failure_rate``.
    Null and empty texts have zero counts and therefore fail as too short. Documents with a null host are not treated
    as a group: only the rules apply, and their host_failure_rate is null. Duplicate rows each count towards their
    host's failure rate.
    """
    evaluated = _evaluate_quality(docs, F.col("doc_id"), host, rules, max_failure_rate)
    return evaluated.withColumnRenamed("document", "doc_id")


def filter_by_quality(
    docs: DataFrame,
    host: Column | str = "source",
    *,
    rules: Mapping[str, Column] | None = None,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return the input rows that ``evaluate_document_quality`` keeps, unchanged.

    Text is not shuffled as long as Spark can broadcast the host table.
    """
    return (
        _evaluate_quality(docs, F.struct("*"), host, rules, max_failure_rate)
        .where("kept")
        .select("document.*")
    )


def _evaluate_quality(
    docs: DataFrame,
    document: Column,
    host: Column | str,
    rules: Mapping[str, Column] | None,
    max_failure_rate: float,
) -> DataFrame:
    host = F.col(host) if isinstance(host, str) else host
    rules = default_quality_rules() if rules is None else rules
    failed_rules = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    ).cast("array<string>")
    with_counts = docs.select(
        document.alias("document"),
        host.cast("string").alias("host"),
        text_counts("text").alias("n"),
    )
    rule_results = with_counts.select("document", "host", "n.*").withColumn(
        "failed_rules", F.array_compact(failed_rules)
    )
    rule_results = materialize(
        rule_results.withColumn("row", F.monotonically_increasing_id())
    )

    failed = F.size("failed_rules") > 0
    host_stats = evaluate_host_quality(
        rule_results.select("host", failed.alias("failed")), max_failure_rate
    )
    evaluated = skew_aware_lookup_join(
        rule_results, host_stats, "host", frequency="n_docs", spread_by="row"
    ).drop("row", "n_docs", "n_failed")
    return evaluated.withColumn("kept", ~failed & ~F.col("host_rejected"))


def evaluate_host_quality(
    rule_results: DataFrame, max_failure_rate: float = 0.5
) -> DataFrame:
    """Aggregate per-document (host, failed) rows into host, n_docs, n_failed, host_failure_rate and host_rejected."""
    aggregations = F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")
    host_stats = materialize(rule_results.groupBy("host").agg(*aggregations))
    has_host = F.col("host").isNotNull()
    alpha, beta = fit_prior(host_stats.where(has_host))
    rate = F.when(
        has_host, (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    )
    return host_stats.withColumns(
        {
            "host_failure_rate": rate,
            "host_rejected": has_host & (rate > max_failure_rate),
        }
    )


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit the prior to each host's n_docs and n_failed by the method of moments (Kleinman, 1973).

    The less overdispersed the failure rates are, the stronger the prior.
    """
    n = F.col("n_docs").cast("double")
    failed = F.col("n_failed").cast("double")
    sums = host_stats.agg(
        F.count("*"), F.sum(n), F.sum(failed), F.sum(n * n), F.sum(failed * failed / n)
    )
    n_hosts, n_docs, n_failed, sum_sq_docs, weighted_sum_sq_rates = sums.first()
    if not n_hosts:
        return BetaPrior(1.0, 1.0)
    mean = n_failed / n_docs
    excess_variance = (
        weighted_sum_sq_rates - n_failed * mean - mean * (1 - mean) * (n_hosts - 1)
    )
    max_excess_variance = (
        mean * (1 - mean) * (n_docs - sum_sq_docs / n_docs - (n_hosts - 1))
    )
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    is_overdispersed = 1 < n_hosts < n_docs and excess_variance > 0
    strength = (
        min(
            max(round(max_excess_variance / excess_variance - 1, 3), min_strength),
            max_strength,
        )
        if is_overdispersed
        else max_strength
    )
    return BetaPrior(mean * strength, (1 - mean) * strength)


def text_counts(text: Column | str) -> Column:
    """Return a struct column with the COUNT_FIELDS of a text.

    Words are split on ASCII whitespace, and word_chars is their total length in code points. Blank lines are ignored;
    n_dup_lines counts lines equal to an earlier one. n_repeat_words counts words covered by a repeated word trigram.
    """
    return map_texts(
        _compute_text_counts,
        text,
        f"struct<{', '.join(f'{name}: long' for name in COUNT_FIELDS)}>",
    )


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lines = Parts.of(pc.split_pattern(texts, "\n"))
    has_word = ~pc.ascii_is_space(lines.distinct).to_numpy(zero_copy_only=False)[
        lines.codes
    ]
    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(_factorize_pairs(lines.owners, lines.codes), return_index=True)[1]
    ] = False
    counts = (
        words.per_text(),
        words.per_text(pc.utf8_length(words.distinct).to_numpy()[words.codes]),
        words.per_text(
            pc.count_substring_regex(words.distinct, SYMBOL_PATTERN).to_numpy()[
                words.codes
            ]
        ),
        lines.per_text(has_word),
        lines.per_text(is_duplicate),
        words.per_text(_repeated_ngram_mask(words)),
    )
    return pa.StructArray.from_arrays(counts, COUNT_FIELDS)


def _repeated_ngram_mask(words: Parts) -> np.ndarray:
    starts = np.flatnonzero(
        words.owners[: 1 - WINDOW_WORDS] == words.owners[WINDOW_WORDS - 1 :]
    )
    ngram_ids = words.owners[starts]
    for offset in range(WINDOW_WORDS):
        ngram_ids = _factorize_pairs(ngram_ids, words.codes[starts + offset])
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(words.codes), bool)
    mask[repeated_starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return mask


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode pairs of 31-bit integers as zero-based codes, one code per distinct pair."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )
