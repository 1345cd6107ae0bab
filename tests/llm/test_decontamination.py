"""Tests that decontamination finds the same overlaps as a brute-force comparison of all alignments."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
import regex

from adloom.llm import decontamination, jobs
from adloom.llm.corpus import CORPUS_SCHEMAS
from adloom.llm.decontamination import (
    SeedScheme,
    flag_contaminated,
    remove_contaminated,
)
from tests.llm.corpora import (
    assert_preserves_input_columns,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import create_df, collect_row_multiset

RESULT_COLUMNS = ("doc_id", "contaminated", "n_overlap_tokens")


def tokenize(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def compute_expected_contamination(rows: list[tuple], items: list[tuple]) -> Counter:
    inverted_index = defaultdict(list)
    overlap_positions = defaultdict(set)
    for item_index, (_, text) in enumerate(items):
        for item_pos, token in enumerate(tokens := tokenize(text)):
            inverted_index[token] += [(item_index, min(11, len(tokens)), item_pos)] * (
                len(tokens) >= 7
            )
    for doc_id, text in rows:
        alignments = defaultdict(list)
        for doc_pos, token in enumerate(tokenize(text)):
            for item_index, min_matches, item_pos in inverted_index[token]:
                alignments[item_index, min_matches, doc_pos - item_pos].append(doc_pos)
        for (_, min_matches, _), matches in alignments.items():
            for first, last in zip(matches, matches[min_matches - 1 :], strict=False):
                overlap_positions[doc_id] |= (
                    set(range(first, last + 1)) if last - first < 13 else set()
                )
    return Counter(
        (doc_id, bool(overlap_positions[doc_id]), len(overlap_positions[doc_id]))
        for doc_id, _ in rows
    )


@pytest.fixture(scope="module")
def leaky() -> tuple[list[tuple], list[tuple]]:
    """Return documents (edge cases plus benchmark excerpts with word substitutions) and synthetic benchmark items."""
    rng = Random(3)
    items = [
        (item_id, generate_text(rng, n_words))
        for item_id, n_words in enumerate([3, 7, 9, 12, 13, 30, 60, 200])
    ]
    rows = make_edge_case_documents()
    for doc_id in range(1000, 1250):
        words = rng.choice(items)[1].split()
        excerpt = words[rng.choice([0, 0, 2]) :][: rng.choice([11, 13, 13, 15, 300])]
        for position in rng.sample(
            range(len(excerpt)), min(len(excerpt), rng.randrange(4))
        ):
            excerpt[position] = "other"
        prefix, suffix = (
            generate_text(rng, rng.randrange(140)) * rng.randrange(2) for _ in range(2)
        )
        rows.append((doc_id, f"{prefix} {', '.join(excerpt).upper()} {suffix}"))
    return [*rows, (None, items[5][1])], [
        *items,
        items[6],
        (None, generate_text(rng, 20)),
        (90, None),
        (91, ""),
    ]


@pytest.mark.parametrize("filter_words", [decontamination.FILTER_WORDS, 1])
def test_flags_match_brute_force_even_with_saturated_filter(
    spark, monkeypatch, leaky, filter_words
):
    monkeypatch.setattr(decontamination, "FILTER_WORDS", filter_words)
    rows, items = leaky
    flags_df = flag_contaminated(
        create_documents_df(spark, rows, clashing=True),
        create_df(spark, CORPUS_SCHEMAS["benchmark"], items),
    )
    assert collect_row_multiset(
        flags_df, *RESULT_COLUMNS
    ) == compute_expected_contamination(rows, items)
    assert 40 < flags_df.filter("contaminated AND n_items = 1").count() < 200


def test_remove_contaminated_drops_only_flagged_rows(spark, leaky):
    rows, items = leaky
    clean_df = remove_contaminated(
        create_documents_df(spark, rows, clashing=True),
        create_df(spark, CORPUS_SCHEMAS["benchmark"], items),
    )
    clean_ids = {
        doc_id
        for doc_id, contaminated, _ in compute_expected_contamination(rows, items)
        if not contaminated
    }
    assert collect_row_multiset(clean_df, "doc_id", "text") == Counter(
        row for row in rows if row[0] in clean_ids
    )
    assert_preserves_input_columns(clean_df)


def test_job_matches_brute_force(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    items = read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    assert collect_row_multiset(
        jobs.benchmark_contamination(spark, sample_dir), *RESULT_COLUMNS
    ) == compute_expected_contamination(rows, items)


def test_seed_scheme_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="no mask finds"):
        SeedScheme(masks=("111111",))


def test_empty_inputs_flag_no_documents(spark):
    text = generate_text(Random(4), 30)
    schema = CORPUS_SCHEMAS["benchmark"]
    assert flag_contaminated(
        create_documents_df(spark, []), create_df(spark, schema, [(1, text)])
    ).isEmpty()
    assert (
        not flag_contaminated(
            create_documents_df(spark, [(1, text)]), create_df(spark, schema, [])
        )
        .first()
        .contaminated
    )
