"""Column expressions for words and byte spans. All run in O(n log n) time or better for a text of length n."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Otherwise a lambda would recompute it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open (``start``, ``end``) spans into a sorted array.

    Starts and ends are sorted separately, so a gap occurs wherever a start exceeds the previous end.
    Null input returns an empty array.
    """

    def merge(starts: Column, ends: Column) -> Column:
        run_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        run_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            run_starts,
            run_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    merged = let(
        F.sort_array(spans["start"]),
        lambda s: let(F.sort_array(spans["end"]), lambda e: merge(s, e)),
    )
    return F.coalesce(merged, F.array())


def total_span_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def remove_spans(content: Column, spans: Column) -> Column:
    """Remove the given byte spans from ``content``. The spans must already be merged."""
    starts = F.array_prepend(spans["end"], 0)

    def concat_remaining(data: Column) -> Column:
        ends = F.array_append(spans["start"], F.length(data))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(segments, "").cast("binary")

    return let(content, concat_remaining)


def explode_spans(content: Column, spans: Column) -> Column:
    """Explode to one row per span, with its fields and its ``bytes``. The rows do not carry the full content."""

    def attach_bytes(data: Column) -> Column:
        return F.transform(
            spans,
            lambda span: span.withField(
                "bytes", F.substring(data, span.start + 1, span.end - span.start)
            ),
        )

    return F.inline(let(content, attach_bytes))


def overlapping_chunk_spans(content: Column, length: int, stride: int) -> Column:
    """Return overlapping chunk spans that each contain up to ``stride`` sliding windows of ``length`` bytes.

    Every window of ``content`` falls within exactly one chunk.
    """
    starts = F.sequence(F.lit(0), F.length(content) - length, F.lit(stride))
    chunk_size = stride + length - 1
    return F.transform(
        starts,
        lambda start: F.struct(start.alias("start"), (start + chunk_size).alias("end")),
    )


def bloom_bit_mask(hash_: Column) -> Column:
    """Build a blocked Bloom filter mask from the top 16 bits of a hash, setting one bit in each quarter of the word."""
    bits = F.lit(0).cast("long")
    for quarter in range(4):
        offset = (
            F.shiftrightunsigned(hash_, 48 + 4 * quarter).bitwiseAND(15).cast("int")
            + 16 * quarter
        )
        bits = bits.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        )
    return bits


def bloom_word_index(hash_: Column, n_words: int) -> Column:
    """Compute the Bloom filter word index from the low 48 bits of a hash."""
    return hash_.bitwiseAND(2**48 - 1) % n_words


def bloom_join_condition(hash_: Column, n_words: int) -> list[Column]:
    """Build the join condition that tests a hash against a Bloom filter stored as (``word``, ``bits``) rows."""
    missing_bits = bloom_bit_mask(hash_).bitwiseAND(F.bitwise_not("bits"))
    return [bloom_word_index(hash_, n_words) == F.col("word"), missing_bits == 0]
