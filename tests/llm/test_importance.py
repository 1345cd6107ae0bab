"""Tests that importance resampling selects text similar to the target and samples in proportion to the weights."""

from __future__ import annotations

from collections import Counter
from math import log
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adloom.llm import jobs
from adloom.llm.importance import (
    count_ngrams,
    gumbel_top_k,
    keep_resampled,
    resample_by_importance,
)
from adloom.session import session_settings
from tests.llm.corpora import (
    assert_preserves_input_columns,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    write_corpus,
)
from tests.support import LARGE_DATA_SETTINGS, collect_row_multiset


def test_counts_ngrams_without_crossing_document_boundaries(spark):
    counts = count_ngrams(
        create_documents_df(
            spark, [(1, "Tea, tea"), (2, "time"), (3, None), (4, "TEA")]
        )
    )
    # "tea" occurs three times, its start-of-text bigram twice; ",", "time" and three other bigrams once each.
    assert sorted(counts[counts > 0]) == [1, 1, 1, 1, 1, 2, 3]


def test_small_sample_is_proportional_to_weights(spark):
    log_weight = F.when(F.col("doc_id") % 2 == 0, log(3)).otherwise(0)
    weighted_df = (
        spark.range(100_000).toDF("doc_id").withColumn("log_weight", log_weight)
    )
    sampled_rows = collect_row_multiset(
        gumbel_top_k(weighted_df, 2000).filter("kept"), "doc_id", "rank"
    )
    assert sorted(rank for _, rank in sampled_rows) == list(range(1, 2001))
    assert sum(doc_id % 2 == 0 for doc_id, _ in sampled_rows) / 2000 == pytest.approx(
        0.75, abs=0.03
    )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert (
            collect_row_multiset(
                gumbel_top_k(weighted_df.repartition(5), 2000).filter("kept"),
                "doc_id",
                "rank",
            )
            == sampled_rows
        )
    assert (
        collect_row_multiset(
            gumbel_top_k(weighted_df, 2000, seed=1).filter("kept"), "doc_id", "rank"
        )
        != sampled_rows
    )


def test_job_separates_held_out_documents_by_quality(spark, sample_dir, tmp_path):
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    data_dir = write_corpus(
        tmp_path,
        read_stored_rows(sample_dir, "documents", "doc_id", "text"),
        labels=labels[::2],
    )
    selected_by_id = dict(
        jobs.quality_resampling(spark, data_dir).select("doc_id", "kept").collect()
    )
    confusion_matrix = Counter(
        (quality, selected_by_id[doc_id]) for doc_id, quality, _ in labels[1::2]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_ranks_all_edge_case_rows_with_blank_texts_last(spark):
    rng = Random(9)
    # Synthetic low-quality documents.
    junk_rows = [
        (800, " | ".join(generate_text(rng, 200).split())),
        (801, "BUY!! NOW!! " * 50),
    ]
    rows = [*make_edge_case_documents(), *junk_rows]
    docs_df = create_documents_df(spark, rows, clashing=True)
    target_df = create_documents_df(
        spark, [(doc_id, generate_text(rng, 2000)) for doc_id in range(30)]
    )

    ranked_rows = resample_by_importance(docs_df, target_df).orderBy("rank").collect()
    assert Counter(row.doc_id for row in ranked_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    n_blank = sum(not (text or "").strip() for _, text in rows)
    assert {(row.log_weight, row.kept) for row in ranked_rows[-n_blank:]} == {
        (None, False)
    }

    selected_df = keep_resampled(docs_df, target_df)
    rejected_ids = {row.doc_id for row in ranked_rows if not row.kept}
    assert {800, 801, None} <= rejected_ids
    assert rejected_ids.isdisjoint(doc_id for doc_id, _ in rows[:23])
    assert collect_row_multiset(selected_df, "doc_id", "text") == Counter(
        row for row in rows if row[0] not in rejected_ids
    )
    assert_preserves_input_columns(selected_df)


def test_many_short_junk_documents_do_not_displace_clean_documents(spark):
    rng = Random(4)
    clean_rows = [(doc_id, generate_text(rng, 300)) for doc_id in range(60)]
    # Synthetic low-quality documents.
    junk_rows = [(100 + i, f"Error {i % 50}") for i in range(100)]
    selected_df = keep_resampled(
        create_documents_df(spark, clean_rows + junk_rows),
        create_documents_df(spark, clean_rows[::2]),
    )
    assert collect_row_multiset(selected_df, "doc_id", "text") == Counter(clean_rows)


def test_heavily_duplicated_documents_do_not_change_weights(spark):
    rng = Random(5)
    clean_rows = [(doc_id, generate_text(rng, 300)) for doc_id in range(60)]
    # Synthetic low-quality documents.
    junk_rows = [
        (100, "BUY!! NOW!! " * 200),
        (101, " | ".join(generate_text(rng, 200).split())),
    ]
    clean_duplicates = [
        (doc_id, clean_rows[0][1]) for doc_id in [0, None, *range(200, 240)]
    ]
    junk_duplicates = [(doc_id, junk_rows[0][1]) for doc_id in range(300, 350)]

    baseline_df = resample_by_importance(
        create_documents_df(spark, clean_rows + junk_rows),
        create_documents_df(spark, clean_rows[::2]).select("text"),
    )
    docs_df = create_documents_df(
        spark, clean_rows + junk_rows + clean_duplicates + junk_duplicates
    )
    skewed_df = resample_by_importance(
        docs_df, create_documents_df(spark, clean_rows[::2] + clean_duplicates[:5])
    )
    weights = dict(
        skewed_df.filter("doc_id < 200").select("doc_id", "log_weight").collect()
    )
    assert weights == pytest.approx(
        dict(baseline_df.select("doc_id", "log_weight").collect())
    )
    assert collect_row_multiset(skewed_df.filter("kept"), "doc_id") == Counter(
        (doc_id,) for doc_id, _ in clean_rows + clean_duplicates
    )


def test_labels_set_threshold_when_near_duplicate_junk_inflates_other_scores(
    spark, tmp_path
):
    rng = Random(6)
    clean_rows = [(doc_id, generate_text(rng, 300)) for doc_id in range(60)]
    # Synthetic low-quality documents.
    junk_rows = [
        (doc_id, generate_text(rng, 280) + " click here" * 10)
        for doc_id in range(100, 120)
    ]
    near_duplicates = [
        (doc_id, "BUY!! NOW!! " * 200 + str(doc_id)) for doc_id in range(200, 240)
    ]
    rows = clean_rows + junk_rows + near_duplicates
    labels = [
        (doc_id, int(doc_id < 100), 0) for doc_id, _ in (clean_rows + junk_rows)[::2]
    ]
    selected_df = corpus_pipeline.select_by_quality(
        spark,
        create_documents_df(spark, rows),
        write_corpus(tmp_path, rows, labels=labels),
    )
    assert collect_row_multiset(selected_df, "doc_id", "text") == Counter(clean_rows)


def test_handles_empty_inputs(spark):
    empty_df = create_documents_df(spark, [])
    docs_df = create_documents_df(spark, [(doc_id, "same text") for doc_id in range(5)])
    assert resample_by_importance(empty_df, docs_df).isEmpty()
    assert resample_by_importance(docs_df, empty_df).filter("kept").count() == 5
    assert resample_by_importance(docs_df, empty_df, k=2).filter("kept").count() == 2
