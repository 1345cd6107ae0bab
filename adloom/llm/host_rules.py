"""Rule-based quality filtering with host-level blocking, using only DataFrame operations.

Metrics are computed per document, and rule failures are aggregated by host. Each failure rate is
smoothed with a beta prior fitted to all hosts, so that a host is not blocked on the basis of
only a few documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.llm.expressions import WORD_PATTERN, let, null_to_empty, words
from adloom.operators.keyed import join_lookup, broadcast_if_few
from adloom.workspace import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    Attributes:
        min_words, max_repeat_percent: The base rules. A document that fails either is always dropped.
        max_symbols_per_word, max_duplicate_lines, mean_word_length: Heuristics that feed the host's failure rate.
        max_host_failure_rate: All of a host's documents are dropped if its smoothed failure rate exceeds this.
        max_prior_documents: Cap on the prior's strength, in documents, however similar the hosts are.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_lines: int = 10
    mean_word_length: tuple[float, float] = (3, 12)
    max_host_failure_rate: float = 0.5
    max_prior_documents: float = 1000


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior over failure rates, defined by its ``mean`` and ``strength`` (a pseudo-count of documents)."""

    mean: float
    strength: float


def compute_document_metrics(
    docs: DataFrame, host: Column | str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``host``, metrics and flags for failing a base rule or any rule. Does not shuffle."""
    text = F.col("text")

    def compute_metrics(all_words: Column) -> Column:
        nonblank_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        metrics = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.array_join(all_words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                nonblank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_words_in_repeated_windows(all_words),
        }
        return F.struct(
            *[metric.cast("long").alias(name) for name, metric in metrics.items()]
        )

    projected = docs.select("doc_id", host, null_to_empty("text")).toDF(
        "doc_id", "host", "text"
    )
    doc_metrics = projected.select(
        "doc_id", "host", F.inline(F.array(let(words(text), compute_metrics)))
    )

    n_words, (min_mean_length, max_mean_length) = (
        F.col("n_words"),
        rules.mean_word_length,
    )
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    heuristic_failed = (
        (F.col("n_symbols") > rules.max_symbols_per_word * n_words)
        | (F.col("n_dup_lines") > rules.max_duplicate_lines)
        | ~F.col("word_chars").between(
            min_mean_length * n_words, max_mean_length * n_words
        )
    )
    return doc_metrics.withColumns(
        {"base_failed": base_failed, "rule_failed": base_failed | heuristic_failed}
    )


def _count_words_in_repeated_windows(all_words: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting the windows by their 64-bit hash makes duplicates adjacent, which scales to very long texts.
    """
    starts = F.sequence(F.lit(0), F.size(all_words) - REPEAT_WINDOW)
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(*[all_words[start + i] for i in range(REPEAT_WINDOW)]),
    )

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window["hash"] == F.get(windows, i - 1)["hash"]) | (
                window["hash"] == F.get(windows, i + 1)["hash"]
            )

        return F.sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = F.transform(
            dup_starts,
            lambda start, i: F.least(
                F.lit(REPEAT_WINDOW), start - F.get(dup_starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    def count_repeated_words(window_hashes: Column) -> Column:
        windows = F.sort_array(
            F.transform(
                window_hashes,
                lambda hash_, i: F.struct(hash_.alias("hash"), i.alias("start")),
            )
        )
        has_duplicates = F.size(F.array_distinct(window_hashes)) < F.size(window_hashes)
        return F.when(
            has_duplicates,
            let(let(windows, find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    return F.when(
        F.size(all_words) > REPEAT_WINDOW, let(hashes, count_repeated_words)
    ).otherwise(0)


def fit_prior(host_counts: DataFrame, max_strength: float) -> BetaPrior:
    """Fit a beta prior to per-host ``documents`` and ``failures`` counts by the method of moments.

    Variance in the failure rates that binomial noise does not explain is attributed to the prior.
    The minimum strength is two documents, the same as a uniform prior.
    """
    n = F.col("documents").cast("double")
    n_failed = F.col("failures").cast("double")
    moments = host_counts.agg(
        F.count("*"),
        F.sum(n),
        F.sum(n * n),
        F.sum(n_failed),
        F.sum(n_failed * n_failed / n),
    ).first()
    n_hosts, total_docs, sum_sq_docs, total_failures, weighted_sq_rates = moments
    if not n_hosts:
        return BetaPrior(0.0, max_strength)
    mean = total_failures / total_docs
    bernoulli_variance = mean * (1 - mean)
    excess_variance = (
        weighted_sq_rates - total_docs * mean**2 - bernoulli_variance * (n_hosts - 1)
    )
    max_excess_variance = bernoulli_variance * (
        total_docs - sum_sq_docs / total_docs - (n_hosts - 1)
    )
    if excess_variance <= 0 or max_excess_variance <= 0:
        return BetaPrior(mean, max_strength)
    return BetaPrior(
        mean, min(max(max_excess_variance / excess_variance - 1, 2.0), max_strength)
    )


def evaluate_hosts(
    doc_metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``documents``, ``failures``, the smoothed ``host_failure_rate`` and ``host_blocked`` per ``host``."""
    aggregations = F.count("*").alias("documents"), F.count_if("rule_failed").alias(
        "failures"
    )
    host_counts = materialize(
        doc_metrics.filter(F.col("host").isNotNull()).groupBy("host").agg(*aggregations)
    )
    prior = fit_prior(host_counts, rules.max_prior_documents)
    rate = (F.col("failures") + prior.mean * prior.strength) / (
        F.col("documents") + prior.strength
    )
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > rules.max_host_failure_rate}
    )


def apply_host_rules(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each document's metrics and flag it as ``kept`` if it passes the base rules and its host is not blocked.

    Each input row produces one output row and counts towards its host, even if its id is duplicated
    or null. Null text is treated as empty, so it is too short. Texts are not truncated. Rows with a
    null host are subject only to the base rules. A rate equal to the threshold does not block the
    host. Other columns are ignored, and empty input returns no rows.
    """
    doc_metrics = materialize(compute_document_metrics(docs, host, rules))
    host_status = evaluate_hosts(doc_metrics, rules).select(
        "host", "host_failure_rate", "host_blocked"
    )
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return join_lookup(doc_metrics, broadcast_if_few(host_status), ["host"]).select(
        *doc_metrics.drop("host", "rule_failed").columns,
        (~F.col("base_failed") & ~is_blocked).alias("kept"),
        "rule_failed",
        "host",
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
    )
