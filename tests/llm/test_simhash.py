"""Tests for SimHash clustering against a brute-force pairwise comparison of fingerprints."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from adloom.llm import jobs
from adloom.llm.simhash import (
    covering_masks,
    remove_near_duplicates,
    assign_simhash_groups,
)
from tests.llm.corpora import (
    assert_preserves_input_columns,
    create_documents_df,
    doc_id_sort_key,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.llm.test_components import compute_expected_components
from tests.support import collect_row_multiset


def compute_reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    binary_hashes = [
        f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(bits)]
            for bits in zip(*binary_hashes, strict=True)
        ),
        2,
    )


def compute_expected_clusters(rows: list[tuple], radius: int = 3) -> Counter:
    fingerprints = [
        (doc_id, compute_reference_simhash(text))
        for doc_id, text in sorted(rows, key=lambda row: doc_id_sort_key(row[0]))
    ]
    pairs = combinations({bits for _, bits in fingerprints}, 2)
    roots = compute_expected_components(
        [(a, b) for a, b in pairs if (a ^ b).bit_count() <= radius]
    )
    cluster_ids = {}
    return Counter(
        (doc_id, bits, cluster_ids.setdefault(roots.get(bits, bits), doc_id))
        for doc_id, bits in fingerprints
    )


def make_near_duplicate_chains() -> list[tuple]:
    """Generate chains of near-duplicates so that a cluster's most distant members match only transitively."""
    rng = Random(11)
    versions = [generate_text(rng, 400).split(" ")]
    for _ in range(150):
        words = rng.choice(versions).copy()
        words[rng.randrange(len(words))] = "edited"
        versions.append(words)
    return [
        (1000 + index, " ".join(words))
        for index, words in enumerate(reversed(versions))
    ]


@pytest.mark.parametrize(
    ("bits", "radius"), [(-1, 3), (-1, 0), (0b1011_0001, 3), (0xF0F0F0, 4)]
)
def test_any_bit_difference_within_radius_has_a_disjoint_mask(bits, radius):
    masks = covering_masks(bits, radius)
    assert all(mask and not mask & ~bits for mask in masks)
    for differing_bits in combinations(
        [1 << position for position in range(64) if bits >> position & 1], radius
    ):
        assert not all(mask & sum(differing_bits) for mask in masks)


@pytest.mark.parametrize(("radius", "max_bucket"), [(3, 1024), (3, 8), (1, 2)])
def test_edge_cases_match_brute_force_regardless_of_bucket_size(
    spark, radius, max_bucket
):
    rows = make_edge_case_documents() + make_near_duplicate_chains()
    assignments = assign_simhash_groups(
        create_documents_df(spark, rows, clashing=True),
        radius=radius,
        max_bucket=max_bucket,
    ).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in assignments
    )
    assert actual == compute_expected_clusters(rows, radius)


def test_keeps_one_row_per_cluster(spark):
    rows = [
        *make_edge_case_documents(),
        *make_near_duplicate_chains(),
        (-30, "one"),
        (-30, "Two  words"),
        (-31, "two words"),
    ]
    deduped_df = remove_near_duplicates(create_documents_df(spark, rows, clashing=True))
    fingerprints = {bits for _, bits, _ in compute_expected_clusters(rows)}
    roots = compute_expected_components(
        [(a, b) for a in fingerprints for b in fingerprints if (a ^ b).bit_count() <= 3]
    )
    expected = {
        (cluster_id, roots[bits])
        for _, bits, cluster_id in compute_expected_clusters(rows)
    }
    assert Counter(
        (row.doc_id, roots[compute_reference_simhash(row.text)])
        for row in deduped_df.collect()
    ) == Counter(expected)
    assert_preserves_input_columns(deduped_df)


def test_job_matches_brute_force(spark, sample_dir):
    expected = compute_expected_clusters(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_row_multiset(
        jobs.near_duplicate_groups(spark, sample_dir)
    ) == Counter(
        (doc_id, f"{bits:016x}", cluster_id) for doc_id, bits, cluster_id in expected
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_near_duplicates(create_documents_df(spark, [])).isEmpty()
