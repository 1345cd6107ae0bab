"""Tests for sentence deduplication against a brute-force reference that stores every sentence run and passage."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate, islice
from random import Random

import pytest

from adloom.llm import jobs
from adloom.llm.sentence_dedup import SentenceRunConfig, remove_repeated_sentences
from tests.llm.corpora import (
    VOCABULARY,
    assert_preserves_input_columns,
    create_documents_df,
    deduplicate_and_sort_documents,
    make_edge_case_documents,
    read_stored_rows,
)
from tests.support import multiset, collect_row_multiset


def split_sentences(content: bytes) -> list[bytes]:
    sentences = [b""]
    for word, space in re.findall(rb"(\S+)(\s*)", content):
        sentences[-1] += word + space
        if b"\n" in space or re.search(rb"""[.!?]["')\]]?$""", word[-2:]):
            sentences.append(b"")
    return list(filter(None, sentences))


def get_sentence_span_offsets(
    word_offsets: list[int], length: SentenceRunConfig
) -> set[tuple[int, int]]:
    """Return the (start, end) word offsets of all sentence runs, given the offsets of the sentence boundaries."""

    def meets_minimums(start: int, end: int) -> bool:
        return (
            end - start >= length.sentences
            and word_offsets[end] - word_offsets[start] >= length.min_words
        )

    def is_complete(start: int, end: int) -> bool:
        return (
            meets_minimums(start, end)
            or word_offsets[end] - word_offsets[start] >= length.enough_words
        )

    runs = []
    for boundary in range(len(word_offsets)):
        for predicate in (meets_minimums, is_complete):
            runs += islice(
                (
                    (boundary, end)
                    for end in range(boundary, len(word_offsets))
                    if predicate(boundary, end)
                ),
                1,
            )
        runs += islice(
            (
                (start, boundary)
                for start in reversed(range(boundary))
                if is_complete(start, boundary)
            ),
            1,
        )
    return {(word_offsets[start], word_offsets[end]) for start, end in runs}


def compute_expected_sentence_dedup(
    rows: list[tuple], length: SentenceRunConfig = SentenceRunConfig()
) -> Counter:
    seen_runs = set()
    seen_passages = set()
    results = {}
    for doc_id, text in deduplicate_and_sort_documents(rows):
        content = (text or "").encode()
        sentences, removed = split_sentences(content), set()
        word_offsets = list(
            accumulate((len(sentence.split()) for sentence in sentences), initial=0)
        )
        words = content.lower().split()
        for start, end in sorted(get_sentence_span_offsets(word_offsets, length)):
            removed |= (
                set(range(start, end))
                if tuple(words[start:end]) in seen_runs
                else set()
            )
            seen_runs.add(tuple(words[start:end]))
        for offset in range(len(words) - length.passage_words + 1):
            passage = tuple(words[offset : offset + length.passage_words])
            removed |= (
                set(range(offset, offset + len(passage)))
                if passage in seen_passages
                else set()
            )
            seen_passages.add(passage)
        retained_words = [
            word
            for index, word in enumerate(re.findall(rb"\S+\s*", content))
            if index not in removed
        ]
        results[doc_id, text] = (
            text
            and b"".join(
                [content.removesuffix(content.lstrip()), *retained_words]
            ).decode()
        )
    return Counter((row[0], results[row]) for row in rows)


@pytest.mark.parametrize(
    "length",
    [
        SentenceRunConfig(),
        SentenceRunConfig(1, 2, 2),
        SentenceRunConfig(passage_words=2),
    ],
    ids=["usual", "short runs", "word pairs"],
)
def test_edge_cases_match_brute_force(spark, length):
    rows = [
        *make_edge_case_documents(),
        (900, ' "So 1.5 it is?!" (Yes...) Go on .\r\nso 1.5 it'),
        (901, "(yes...) go   on . x"),
    ]
    deduped_df = remove_repeated_sentences(
        create_documents_df(spark, rows, clashing=True), length
    )
    assert collect_row_multiset(
        deduped_df, "doc_id", "text"
    ) == compute_expected_sentence_dedup(rows, length)
    assert_preserves_input_columns(deduped_df, replaced=["removed"])


def test_keeps_first_occurrence_of_run_and_isolated_duplicate_sentences(spark):
    rows = [
        (2, "New here. ONE two.\nThree four! Bye now."),
        (1, "One two. Three four!"),
        (3, "One two. Other words."),
    ]
    deduped_df = remove_repeated_sentences(
        create_documents_df(spark, rows), SentenceRunConfig(2, 4, 10)
    )
    assert collect_row_multiset(deduped_df, "doc_id", "text") == multiset(
        (2, "New here. Bye now."), *rows[1:]
    )
    assert [
        tuple(span) for span in deduped_df.filter("doc_id = 2").first().removed
    ] == [(10, 31)]


def test_removes_long_duplicate_passage_regardless_of_sentence_boundaries(spark):
    words = Random(3).sample(VOCABULARY, 120)
    words[60] += "."
    excerpts = {2: words[35:85], 3: words[5:81], 4: words[65:115]}
    unchanged_rows = [(1, " ".join(words)), (5, f"one {' '.join(words[36:85])} short")]
    rows = [
        (doc_id, f"a{doc_id} {'  '.join(excerpt).replace('ka', 'KA')} z{doc_id}")
        for doc_id, excerpt in excerpts.items()
    ]
    deduped_df = remove_repeated_sentences(
        create_documents_df(spark, unchanged_rows + rows)
    )
    assert collect_row_multiset(deduped_df, "doc_id", "text") == multiset(
        *unchanged_rows, (2, "a2 z2"), (3, "a3 z3"), (4, "a4 z4")
    )


def test_removes_entire_duplicate_including_trailing_short_sentences(spark):
    words = iter(VOCABULARY)
    sentence_lengths = [(26, 5, 4), (25, 3), (6, 6, 6, 2, 2, 2), (2, 24, 1, 1, 1, 1)]
    texts = [
        " ".join(" ".join(islice(words, size)) + "." for size in lengths)
        for lengths in sentence_lengths
    ]
    wrapped_texts = [
        f"Before{index}. {text} After{index}." for index, text in enumerate(texts)
    ]
    deduped_df = remove_repeated_sentences(
        create_documents_df(spark, enumerate(texts + texts + wrapped_texts))
    )
    expected_texts = (
        texts
        + [""] * len(texts)
        + [f"Before{index}. After{index}." for index in range(len(texts))]
    )
    assert collect_row_multiset(deduped_df, "doc_id", "text") == multiset(
        *enumerate(expected_texts)
    )


def test_job_matches_brute_force(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    report_df = jobs.repeated_sentence_removal(spark, sample_dir)
    assert collect_row_multiset(
        report_df, "doc_id", "n_bytes", "n_removed", "kept_sha256"
    ) == Counter(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained_text.encode()),
            sha256(retained_text.encode()).hexdigest(),
        )
        for doc_id, retained_text in compute_expected_sentence_dedup(rows)
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_sentences(create_documents_df(spark, [])).isEmpty()
