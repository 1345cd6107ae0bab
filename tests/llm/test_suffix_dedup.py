"""Tests for suffix array ordering and byte-level deduplication against brute-force references."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adloom.llm import anchors, jobs, suffix_dedup
from adloom.llm.corpus import with_document_key
from adloom.llm.suffix_dedup import remove_repeated_bytes
from adloom.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from adloom.workspace import materialize, create_scratch_folder
from tests.llm.corpora import (
    create_documents_df,
    deduplicate_and_sort_documents,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import collect_row_multiset

REPEATED_UNITS = st.lists(
    st.tuples(st.sampled_from([b"\0", b"a", b"ab", b"abc\xff"]), st.integers(1, 90)),
    max_size=8,
)


def compute_expected_suffix_dedup(rows: list[tuple], length: int = 100) -> Counter:
    seen_windows, results = set(), {}
    for doc_id, text in deduplicate_and_sort_documents(rows):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if (window := content[start : start + length]) in seen_windows:
                removal_mask[start : start + length] = b"x" * length
            seen_windows.add(window)
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(content, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(content),
            tuple(match.span() for match in re.finditer(b"x+", removal_mask)),
            retained_bytes,
        )
    return Counter(results[row] for row in rows)


def collect_dedup_results(deduped_df) -> Counter:
    rows = deduped_df.collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, database=None)
@given(REPEATED_UNITS, st.integers(1, 200))
def test_concatenated_buckets_equal_suffix_array(runs, bucket_size):
    text = b"".join(unit * count for unit, count in runs)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
        np.arange(len(text)), bucket_size
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_edge_cases_match_brute_force(spark):
    digits = "".join(map(str, range(1000, 1100)))
    rows = [
        *make_edge_case_documents(),
        (900, digits[:200]),
        (901, digits[200:]),
        (902, digits[150:250]),
    ]
    rows += [
        (903, f"<{digits[:99]}>"),
        (904, f"é{digits[:100]}é"),
        (905, f"ü{digits[:100]}ü"),
        (906, digits[:100]),
    ]
    assert collect_dedup_results(
        remove_repeated_bytes(create_documents_df(spark, rows, clashing=True))
    ) == compute_expected_suffix_dedup(rows)


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(8, 20_000), (30, 300), (100, 500)]
)
def test_small_shards_and_skewed_anchors_do_not_affect_results(
    spark, monkeypatch, length, shard_bytes
):
    monkeypatch.setattr(anchors, "SLICE_PIECES", 10)
    rng = Random(length)
    phrases = [
        "".join(rng.choices("ab", k=rng.randrange(1, length))) for _ in range(6)
    ] + ["a" * length]
    rows = [
        (doc_id, "".join(rng.choices(phrases, k=rng.randrange(8))))
        for doc_id in range(60)
    ]
    assert collect_dedup_results(
        remove_repeated_bytes(create_documents_df(spark, rows), length, shard_bytes)
    ) == compute_expected_suffix_dedup(rows, length)


@pytest.mark.parametrize(
    "times", [2, 8], ids=["shorter than a window", "longer than a window"]
)
def test_shared_boilerplate_does_not_cause_row_explosion(spark, monkeypatch, times):
    rng = Random(2)
    phrase = "Follow us for more stories like this one. " * times
    row_counts = []
    rows = [
        (doc_id, f"{rng.randbytes(30).hex()}{phrase}{rng.randbytes(30).hex()}")
        for doc_id in range(600)
    ]

    def materialize_and_count(df, folder=None):
        df = materialize(df, folder)
        row_counts.append(df.count())
        return df

    with monkeypatch.context() as patch:
        patch.setattr(suffix_dedup, "materialize", materialize_and_count)
        spans_df = suffix_dedup._find_repeated_spans(
            with_document_key(create_documents_df(spark, rows)),
            100,
            20_000,
            create_scratch_folder(spark),
        )
    assert max(spans_df.count(), *row_counts) < 10 * len(rows)

    rows += [rows[5], (5, rows[6][1][20:]), (None, rows[7][1][:-20])]
    assert collect_dedup_results(
        remove_repeated_bytes(create_documents_df(spark, rows), shard_bytes=3_000)
    ) == compute_expected_suffix_dedup(rows)


def test_candidate_spans_cover_only_duplicate_text_without_overlaps(spark):
    rng = Random(1)
    duplicate_text = generate_text(rng, 300)
    rows = [(1, duplicate_text), (2, generate_text(rng, 300)), (3, duplicate_text)]
    candidates_df = anchors.find_candidate_spans(
        with_document_key(create_documents_df(spark, rows)),
        100,
        create_scratch_folder(spark),
    )
    spans = {
        row.id: [(span.start, span.end) for span in row.stretches]
        for row in candidates_df.collect()
    }
    assert spans == dict.fromkeys([1, 3], [(0, len(duplicate_text.encode()))])


@pytest.mark.parametrize(
    "ids", [range(3000), [7] * 3000], ids=["copied text", "repeated row"]
)
def test_window_shared_by_all_rows_does_not_skew_partitions(ids):
    chunks = pa.Table.from_pylist(
        [
            {"id": id_, "variant": 0, "start": 0, "bytes": bytes(range(100))}
            for id_ in ids
        ]
    )
    partitions = pa.Table.from_batches(
        anchors._partition_by_anchor(chunks.to_batches(), length=100, slices=30)
    )
    assert (
        max(map(len, partitions["records"].to_pylist()))
        < 200 * anchors._SEGMENT_DTYPE.itemsize
    )


def test_job_matches_brute_force(spark, sample_dir):
    expected = compute_expected_suffix_dedup(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_row_multiset(
        jobs.repeated_byte_removal(spark, sample_dir)
    ) == Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).isEmpty()
