"""Tests for the toxicity tagger: CRF marginals, span offsets, and accuracy on held-out documents."""

from __future__ import annotations

from collections import Counter
from itertools import product
from random import Random
from zlib import crc32

import numpy as np
import pytest

from adloom.llm import jobs
from adloom.llm.blocks import SPANS_TYPE
from adloom.llm.corpus import CORPUS_SCHEMAS
from adloom.llm.crf import LinearChainCRF
from adloom.llm.toxicity import fit_from_document_labels, fit_from_spans
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    write_corpus,
)
from tests.support import create_df, collect_row_multiset

# Nonsense words used as placeholders for real insults.
INSULTS = ["grobnik", "flärp", "snarfle"]


def make_labelled_corpus() -> tuple[list[tuple], list[tuple]]:
    rng, rows = Random(5), []
    for doc_id in range(160):
        words = generate_text(rng, 80).split(" ")
        for _ in range(3 * (doc_id % 5 == 0)):
            words.insert(rng.randrange(60), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(words)))
    return rows, [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id, _ in rows]


@pytest.mark.parametrize("transition", [-3.0, 0.0, 6.0])
def test_marginals_match_exhaustive_enumeration(transition):
    scores = np.random.default_rng(0).normal(-transition / 2, 2, 12)
    is_sequence_start = np.isin(np.arange(12), [0, 7, 8])
    tag_sequences = np.array(list(product([0, 1], repeat=12)))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * ~is_sequence_start
    weights = np.exp(tag_sequences @ scores + transition * pairs.sum(axis=1))

    unary, pairwise = LinearChainCRF(scores, 0.0, transition).marginals(
        np.arange(12)[None], is_sequence_start
    )
    assert unary == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise == pytest.approx(weights @ pairs / weights.sum())


def test_scores_edge_cases_and_returns_toxic_span_offsets(spark):
    rows, labels = make_labelled_corpus()
    edge_cases = [
        (doc_id and doc_id + 1000, text)
        for doc_id, text in make_edge_case_documents()
        if doc_id != 0
    ]
    labels += [(doc_id, None, 0) for doc_id, _ in edge_cases] + [
        (5, 1, 0),
        (6, 1, None),
    ]
    training_df = create_documents_df(spark, rows + edge_cases, clashing=True)
    model = fit_from_document_labels(
        training_df, create_df(spark, CORPUS_SCHEMAS["labels"], labels)
    )

    toxic_text = "İ 😀 müriné “GROBNIK flärp”, kalozu lolori snarfle"
    scored_df = model.score(
        create_documents_df(spark, [*edge_cases, (-1, toxic_text)], clashing=True)
    )
    assert collect_row_multiset(scored_df, "doc_id", "predicted") == Counter(
        [(-1, 1)] + [(doc_id, 0) for doc_id, _ in edge_cases]
    )
    assert [
        toxic_text[start:end]
        for start, end in scored_df.filter("doc_id = -1").first().spans
    ] == ["GROBNIK flärp", "snarfle"]
    assert scored_df.filter("score IS NULL OR score NOT BETWEEN 0 AND 1").isEmpty()
    assert set(
        collect_row_multiset(
            model.score(create_documents_df(spark, [(1, None), (2, "")])), "score"
        )
    ) == {(0.0,)}


def test_learns_context_dependent_toxicity_from_span_labels(spark):
    rng, rows = Random(6), []
    for index in range(120):
        prefix = generate_text(rng, 10)
        phrase = ["utter", "fresh"][index % 2] + " turnip"
        spans = [] if index % 2 else [(len(prefix) + 1, len(prefix) + 1 + len(phrase))]
        rows.append((f"{prefix} {phrase} {generate_text(rng, 10)}", bool(spans), spans))
    labelled_df = create_df(
        spark,
        f"text string, toxic boolean, spans {SPANS_TYPE}",
        [*rows, (None, None, None)],
    )
    scored_df = fit_from_spans(labelled_df, max_windows=200).score(
        create_documents_df(spark, [(1, "a fresh turnip, an utter turnip")])
    )
    assert [tuple(span) for span in scored_df.first().spans] == [(19, 31)]


def test_held_out_labels_have_no_effect_on_scores(spark, tmp_path):
    rows, labels = make_labelled_corpus()
    flipped_labels = [
        (doc_id, 1, toxic ^ (crc32(str(doc_id).encode()) % 4 == 2))
        for doc_id, _, toxic in labels
    ]
    baseline_scores, flipped_scores = (
        collect_row_multiset(
            jobs.toxicity_scores(
                spark, write_corpus(tmp_path / name, rows, labels=label_rows)
            )
        )
        for name, label_rows in [("honest", labels), ("flipped", flipped_labels)]
    )
    assert baseline_scores == flipped_scores
    assert {row[:2] for row in baseline_scores} == {
        (old[0], old != new) for old, new in zip(labels, flipped_labels, strict=True)
    }


def test_job_meets_f1_threshold_on_held_out_documents(spark, sample_dir):
    true_labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "toxic"))
    scored_rows = jobs.toxicity_scores(spark, sample_dir).filter("held_out").collect()
    confusion = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.doc_id in true_labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.8
    )


def test_model_without_labels_predicts_non_toxic_and_handles_empty_input(spark):
    docs_df = create_documents_df(spark, make_edge_case_documents())
    model = fit_from_document_labels(
        docs_df, create_df(spark, CORPUS_SCHEMAS["labels"], [])
    )
    assert model.score(docs_df).filter("predicted = 1").isEmpty()
    assert model.score(create_documents_df(spark, [])).isEmpty()
