"""Benchmark contamination detection with spaced seeds, using only DataFrame operations.

A seed is the hash of the tokens at the positions where a mask is 1. Other positions are ignored, so a
passage with a few substituted words still shares seeds with the original. Matching seeds align a document
with a benchmark item, and each candidate match is then verified by comparing the surrounding tokens.

The corpus has two seeds per token, far too many to shuffle. They are prefiltered with a Bloom filter
of the benchmark's seeds, whose size is fixed regardless of the benchmark's size.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.llm.corpus import exclude_documents
from adloom.llm.expressions import (
    bloom_bit_mask,
    bloom_word_index,
    let,
    merge_spans,
    null_to_empty,
    bloom_join_condition,
    total_span_length,
)
from adloom.operators.keyed import join_lookup, broadcast_if_few
from adloom.workspace import materialize, materialized

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
FILTER_WORDS = 1 << 22

_SEEDS_PER_CHUNK = 64


@dataclass(frozen=True)
class SeedScheme:
    """Overlap criteria and the spaced seed masks used to detect overlaps.

    An overlap is an alignment of ``window`` consecutive tokens with at most ``substitutions``
    mismatches. Raises ``ValueError`` if the masks could miss an overlap.
    """

    masks: tuple[str, ...] = ("1111011", "111010011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"no mask finds a window whose tokens {replaced} are replaced"
                )

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """The maximum number of tokens that can precede a seed within a window."""
        return self.window - self.shortest_mask


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return the matching document token ``spans`` for each overlapping (``doc_id``, ``item_id``) pair.

    Tokens are lowercased runs of letters and digits. An item with fewer tokens than an overlap
    requires must match in full. An item shorter than every mask is too short to be evidence and
    never matches. A passage shared by several items is reported under the smallest ``item_id``.
    """
    seed = F.col("seed")
    min_matches = F.least(
        "n_tokens", F.lit(scheme.window - scheme.substitutions)
    ).alias("needed")
    benchmark_seeds = (
        _generate_seeds(benchmark, "item_id", scheme)
        .groupBy("seed", _seed_context(scheme).alias("item_context"), min_matches)
        .agg(F.min("item_id").alias("item_id"))
    )
    with materialized(benchmark_seeds) as benchmark_seeds:
        bloom_filter = benchmark_seeds.groupBy(
            bloom_word_index(seed, FILTER_WORDS).alias("word")
        ).agg(F.bit_or(bloom_bit_mask(seed)).alias("bits"))
        candidates = (
            _generate_seeds(docs, "doc_id", scheme)
            .join(
                F.broadcast(bloom_filter),
                bloom_join_condition(seed, FILTER_WORDS),
                "left_semi",
            )
            .select("doc_id", "seed", "origin", _seed_context(scheme).alias("context"))
            .join(broadcast_if_few(benchmark_seeds), "seed")
        )
        verified = candidates.select(
            "doc_id", "item_id", F.explode(_matching_windows(scheme)).alias("span")
        )
        spans = merge_spans(F.collect_set("span")).alias("spans")
        return materialize(verified.groupBy("doc_id", "item_id").agg(spans))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and counts of matched items and overlapping tokens.

    Null and empty texts on either side never match, and long texts are not truncated. Each input
    row produces one output row. Rows with the same id, including null, get the same result.
    Duplicate items count once. Other columns are ignored. Empty input returns no rows, and an
    empty benchmark flags nothing.
    """
    n_overlap_tokens = total_span_length(merge_spans(F.collect_set("span"))).alias(
        "n_overlap_tokens"
    )
    overlaps = find_overlaps(docs, benchmark, scheme).select(
        "doc_id", F.posexplode("spans").alias("number", "span")
    )
    totals = materialize(
        overlaps.groupBy("doc_id").agg(
            F.count_if(F.col("number") == 0).alias("n_items"), n_overlap_tokens
        )
    )
    return join_lookup(
        docs.select("doc_id"), broadcast_if_few(totals), ["doc_id"]
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        *[F.zeroifnull(name).alias(name) for name in ("n_items", "n_overlap_tokens")],
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Drop the documents that :func:`flag_contaminated` would flag, preserving all columns."""
    return exclude_documents(docs, find_overlaps(docs, benchmark, scheme))


def _generate_seeds(rows: DataFrame, id_column: str, scheme: SeedScheme) -> DataFrame:
    """Generate one seed row per token and mask.

    A seed's context starts at ``offset`` in ``chunk``, which is token position ``origin`` in the text.
    Texts are first split into short overlapping chunks so that seed rows do not carry the full text.
    """

    def split_into_chunks(padded: Column) -> Column:
        n_tokens = F.size(padded) - scheme.lead

        def build_chunk(chunk_start: Column) -> Column:
            tokens = F.slice(
                padded,
                chunk_start + 1,
                _SEEDS_PER_CHUNK + scheme.lead + scheme.window - 1,
            )
            return F.struct(
                chunk_start.alias("first"),
                tokens.alias("chunk"),
                n_tokens.alias("n_tokens"),
            )

        chunk_starts = F.sequence(
            F.lit(0), n_tokens - scheme.shortest_mask, F.lit(_SEEDS_PER_CHUNK)
        )
        return F.when(
            n_tokens >= scheme.shortest_mask, F.transform(chunk_starts, build_chunk)
        )

    tokens = F.regexp_extract_all(
        F.lower(null_to_empty("text")), F.lit(TOKEN_PATTERN), 0
    )
    padding = F.array_repeat(F.lit(None).cast("long"), scheme.lead)
    padded = F.concat(padding, F.transform(tokens, lambda token: F.xxhash64(token)))

    last_offset = F.least(F.lit(_SEEDS_PER_CHUNK - 1), F.size("chunk") - scheme.window)
    seed_start = F.col("offset") + scheme.lead
    seeds = [
        F.xxhash64(
            F.lit(mask_index),
            *[F.get("chunk", seed_start + offset) for offset in _mask_offsets(mask)],
        )
        for mask_index, mask in enumerate(scheme.masks)
    ]
    return (
        rows.select(id_column, F.inline(let(padded, split_into_chunks)))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), last_offset)))
        .withColumn("seed", F.explode(F.array(*seeds)))
        .withColumn("origin", F.col("first") + F.col("offset") - scheme.lead)
    )


def _seed_context(scheme: SeedScheme) -> Column:
    """Return the slice of tokens covering every window that can contain a seed."""
    return F.slice("chunk", F.col("offset") + 1, scheme.lead + scheme.window)


def _matching_windows(scheme: SeedScheme) -> Column:
    """Return the spans where the document and item contexts match on ``needed`` tokens within one window."""
    match_positions = F.transform(
        "context",
        lambda token, i: F.when(token == F.get("item_context", i), F.col("origin") + i),
    )

    def find_spans(positions: Column) -> Column:
        def build_span(start: Column, i: Column) -> Column:
            return F.struct(
                start.alias("start"),
                (F.get(positions, i + F.col("needed") - 1) + 1).alias("end"),
            )

        return F.filter(
            F.transform(positions, build_span),
            lambda span: span.end - span.start <= scheme.window,
        )

    return let(F.array_compact(match_positions), find_spans)
