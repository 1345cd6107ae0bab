"""Tests that water-filling computes exact per-source targets and that seeded sampling meets them."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from random import Random

import pytest

from adloom.llm import jobs
from adloom.llm.mixing import round_robin_weights, named_weights, plan_mixture
from adloom.session import session_settings
from tests.llm.corpora import (
    assert_preserves_input_columns,
    create_documents_df,
    make_edge_case_documents,
    write_corpus,
)
from tests.support import LARGE_DATA_SETTINGS, multiset, collect_row_multiset


def compute_expected_targets(source_sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets, remaining_budget = {}, Fraction(sum(source_sizes.values()))
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source, share in shares.items()
                if share > 3 * source_sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


@pytest.fixture(scope="module")
def uneven() -> list[tuple]:
    """Return skewed rows: one source has a third, and capping the smallest sources pushes others over their caps."""
    rng = Random(10)
    doc_counts = {
        "Z": 2,
        "a": 400,
        "b": 150,
        "c": 85,
        "d": 37,
        "é": 300,
        "😀": 0,
        "\uffff": 190,
        None: 10,
    }
    rows = [
        ("word " * rng.randrange(40), source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    return [(doc_id, *row) for doc_id, row in enumerate([*rows, (None, "😀")])]


def test_targets_are_exact_and_met_within_half_a_document(spark, tmp_path, uneven):
    data_dir = write_corpus(tmp_path, uneven)
    mixture_df = jobs.source_mixture(spark, data_dir)
    rows_by_source = defaultdict(list)
    for row in mixture_df.collect():
        rows_by_source[row.source].append(row)
        assert row.size == len((uneven[row.doc_id][1] or "").split())
        assert row.taken == row.repetitions * row.size <= 3 * row.size
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }

    for source, target in compute_expected_targets(source_sizes).items():
        rows = rows_by_source[source]
        assert {(row.source_size, round(row.target, 6)) for row in rows} == {
            (source_sizes[source], round(float(target), 6))
        }
        assert abs(sum(row.taken for row in rows) - target) <= 20
        assert (
            max(row.repetitions for row in rows) - min(row.repetitions for row in rows)
            <= 1
        )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert collect_row_multiset(
            jobs.source_mixture(spark, data_dir)
        ) == collect_row_multiset(mixture_df)
    assert collect_row_multiset(
        jobs.source_mixture(spark, data_dir, seed=1)
    ) != collect_row_multiset(mixture_df)


def test_sample_repeats_edge_case_rows_as_allocated(spark):
    rows = [
        (*row, source)
        for row, source in zip(make_edge_case_documents(), cycle(["a", None, "b"]))
    ]
    docs_df = create_documents_df(spark, rows, clashing=True)
    mixture = plan_mixture(docs_df, round_robin_weights([5, 2, 1]))
    allocations = mixture.allocations().collect()
    sample_df = mixture.sample(docs_df)
    assert len(allocations) == len(rows)
    assert collect_row_multiset(sample_df, "doc_id", "source", "repetition") == Counter(
        (row.doc_id, row.source, i + 1)
        for row in allocations
        for i in range(row.repetitions)
    )
    assert_preserves_input_columns(sample_df)


def test_allocations_respect_epoch_cap_and_are_zero_for_unweighted_sources(spark):
    docs_df = create_documents_df(
        spark, [(1, "a b", "wanted"), (2, "a b c", None), (3, "a b", "unlisted")]
    )
    mixture = plan_mixture(
        docs_df,
        named_weights({"wanted": 1, None: 9, "absent": 5}),
        budget=10,
        max_epochs=2,
    )
    assert collect_row_multiset(
        mixture.allocations(), "doc_id", "target", "repetitions"
    ) == multiset((1, 4, 2), (2, 6, 2), (3, 0, 0))


def test_empty_input_returns_empty_mixture(spark):
    docs_df = create_documents_df(spark, [])
    assert plan_mixture(docs_df, round_robin_weights([1])).sample(docs_df).isEmpty()
