"""Tests that line deduplication is exact despite Bloom filter false positives, and that false positives are rare."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from adloom.llm import corpus, expected_sql, jobs
from adloom.llm.expressions import bloom_join_condition
from adloom.llm.line_dedup import remove_shared_lines, build_duplicate_bloom_filter
from adloom.operators import keyed
from adloom.session import session_settings
from adloom.sources.tables import get_table_path
from tests.llm.corpora import (
    assert_preserves_input_columns,
    create_documents_df,
    doc_id_sort_key,
    make_edge_case_documents,
)
from tests.support import LARGE_DATA_SETTINGS, collect_row_multiset

BOUNDARY_CASES = [
    (900, "123456789\nÉÉÉÉÉÉÉÉÉ\nTen letter\nten letter\nÜber alles gut"),
    (
        901,
        "123456789\nÉÉÉÉÉÉÉÉÉ\n\x0c TEN LETTER\r\nüber alles gut\n\u00a0ten letter\n",
    ),
    (902, "ten letter"),
]


def compute_expected_line_dedup(rows: list[tuple]) -> Counter:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    first_doc_by_line, results = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: doc_id_sort_key(row[0])):
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10
            or first_doc_by_line.setdefault(normalize(line), doc_id) == doc_id
        ]
        results[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


@pytest.mark.parametrize(
    "options", [{}, {"bits_per_line": 0.5}, {"max_broadcast_words": 0}], ids=str
)
def test_matches_brute_force_on_edge_cases(spark, options):
    rows = make_edge_case_documents() + BOUNDARY_CASES
    deduped_df = remove_shared_lines(
        create_documents_df(spark, rows, clashing=True), **options
    )
    assert collect_row_multiset(
        deduped_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == compute_expected_line_dedup(rows)
    assert_preserves_input_columns(deduped_df, replaced=["n_lines"])


@pytest.mark.parametrize(
    "bitmap_words",
    [0, keyed.MAX_BROADCAST_WORDS],
    ids=["all documents", "picked by a bitmap"],
)
def test_falls_back_to_shuffle_join_above_broadcast_limit(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(keyed, "MAX_BROADCAST_WORDS", bitmap_words)
    with session_settings(spark, LARGE_DATA_SETTINGS):
        deduped_df = remove_shared_lines(
            create_documents_df(spark, make_edge_case_documents())
        )
        assert collect_row_multiset(
            deduped_df, "doc_id", "text", "n_lines", "n_dropped"
        ) == compute_expected_line_dedup(make_edge_case_documents())


def test_bloom_filter_matches_all_cross_partition_duplicates_with_few_false_positives(
    spark,
):
    hashes_df = (
        spark.range(100_000)
        .union(spark.range(1000))
        .withColumn("hash", F.xxhash64("id"))
    )
    bloom_filter_df = build_duplicate_bloom_filter(hashes_df, n_words=25_000)
    candidates_df = hashes_df.join(
        bloom_filter_df, bloom_join_condition(F.col("hash"), 25_000), "left_semi"
    )
    true_positives, false_positives = candidates_df.agg(
        F.count_if(F.col("id") < 1000), F.count_if(F.col("id") >= 1000)
    ).first()
    assert true_positives == 2000
    assert false_positives < 1000


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(get_table_path(sample_dir, "documents")).create_view(
            "documents"
        )
        expected = Counter(conn.sql(expected_sql.SHARED_LINE_REMOVAL).fetchall())
    assert collect_row_multiset(jobs.shared_line_removal(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")]], ids=["no rows", "no long lines"]
)
def test_handles_input_with_no_eligible_lines(spark, rows):
    deduped_df = remove_shared_lines(create_documents_df(spark, rows))
    assert collect_row_multiset(
        deduped_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == compute_expected_line_dedup(rows)
