"""Tests that per-document quality metrics are exact and hosts are blocked only with a large enough sample."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from adloom.llm import jobs
from adloom.llm.host_rules import apply_host_rules, fit_prior
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import multiset, create_df, collect_row_multiset

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    content = (text or "").encode()
    words = [word.decode() for word in content.split()]
    lines = [line for line in content.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(byte in b"#*$%&|<>" for byte in content)
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    half_repeated_text = " ".join(
        [*map(str, range(15)), *map(str, range(100, 130)), *map(str, range(15))]
    )
    rows = [
        *make_edge_case_documents(),
        (900, "a b c a b c"),
        (901, "x x x x"),
        (902, "<a>|\n<a>|\n \n \n"),
        (903, half_repeated_text),
    ]
    result_df = apply_host_rules(create_documents_df(spark, rows, clashing=True))
    assert collect_row_multiset(result_df, *METRIC_COLUMNS) == Counter(
        compute_expected_metrics(*row) for row in rows
    )
    assert result_df.filter("kept = base_failed").isEmpty()
    assert compute_expected_metrics(903, half_repeated_text)[-2:] == (30, False)


def test_job_matches_brute_force_and_keeps_passing_documents(spark, sample_dir):
    result_df = jobs.host_quality_verdicts(spark, sample_dir)
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_row_multiset(result_df, *METRIC_COLUMNS) == Counter(
        compute_expected_metrics(*row) for row in rows
    )
    assert result_df.filter("kept = base_failed").isEmpty()


def test_blocks_failing_host_only_with_enough_documents(spark):
    rng = Random(1)
    host_counts = {f"good{i}": (20 - i % 4, i % 4) for i in range(30)}
    host_counts |= {"farm": (10, 40), "newcomer": (1, 2), None: (1, 30)}
    rows = [
        (generate_text(rng, n_words), host)
        for host, (n_passing, n_failing) in host_counts.items()
        for n_words in [60] * n_passing + [5] * n_failing
    ]
    result_df = apply_host_rules(
        create_documents_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    )
    assert collect_row_multiset(
        result_df.filter("NOT base_failed AND NOT kept"), "host"
    ) == multiset(*[("farm",)] * 10)


def test_fit_prior_recovers_beta_parameters(spark):
    rng = Random(2)
    doc_counts = [rng.randrange(1, 60) for _ in range(4000)]
    host_stats = [
        (n_docs, rng.binomialvariate(n_docs, rng.betavariate(2, 8)))
        for n_docs in doc_counts
    ]
    prior = fit_prior(
        create_df(spark, "documents long, failures long", host_stats), max_strength=1000
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert apply_host_rules(create_documents_df(spark, [])).isEmpty()
