"""Find candidate spans for duplicate substrings and assign shuffle keys that co-locate identical windows.

A *window* is ``length`` consecutive bytes of a text. Its *anchor* (minimizer) is the minimum hash of
its n-grams, so identical windows have the same anchor. Consecutive windows with the same anchor form a
*segment*, and all segments with that anchor get the same shuffle key, called the *route*:

- An anchor that occurs once needs no route, because its segment cannot contain a duplicate.
- A rare anchor is routed by one of the text regions it occurs in. The anchors of a duplicated passage
  usually select the same region, so its overlapping segments are merged and shuffled as one span.
- A *common* anchor is its own route, and its segments are left unmerged so that they can be deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.files import TempDirectory
from adloom.llm.blocks import (
    PACKED_SCHEMA,
    mark_run_starts,
    flatten_to_bytes,
    hash_pairs,
    pack_records,
    concat_ranges,
    mix64,
    split_batches,
    unpack_records,
    values_at,
)
from adloom.llm.corpus import DOCUMENT_KEY, DOCUMENT_KEY_SCHEMA
from adloom.llm.expressions import explode_spans, overlapping_chunk_spans
from adloom.workspace import materialize, materialized

COMMON_ANCHOR_THRESHOLD = 16
LOCAL_COMMON_ANCHOR_THRESHOLD = 4
SLICE_PIECES = 1 << 16

_REGION_BYTES = 4 << 10
_CHUNK_WINDOWS = 1 << 16
_ANCHOR_BLOCKS_PER_BATCH = 32
_WINDOW_BLOCKS_PER_BATCH = 4
_SEGMENT_DTYPE = np.dtype(
    [
        ("route", "i8"),
        ("id", "i8"),
        ("variant", "i8"),
        ("start", "i4"),
        ("end", "i4"),
        ("common", "?"),
    ]
)
_CANDIDATE_SPAN_FIELDS = {
    "route": "long",
    "common": "boolean",
    "start": "int",
    "end": "int",
}


def find_candidate_spans(
    documents: DataFrame, length: int, temp_dir: TempDirectory
) -> DataFrame:
    """Return the key of each document with candidate spans, and a ``stretches`` array of ``(route, common, start, end)``.

    Every window duplicated in the corpus lies in exactly one span, and identical windows have the same route.
    """
    content = F.col("row.text").cast("binary")
    documents = documents.filter(F.length(content) >= length)
    estimated_segments = (
        3 * (documents.agg(F.sum(F.length(content))).first()[0] or 0) // length
    )
    slices = 1 + estimated_segments // SLICE_PIECES

    chunks_df = documents.select(
        *DOCUMENT_KEY,
        explode_spans(
            content, overlapping_chunk_spans(content, length, _CHUNK_WINDOWS)
        ),
    )
    packed_df = chunks_df.mapInArrow(
        lambda batches: _partition_by_anchor(batches, length, slices), PACKED_SCHEMA
    )
    return _find_shared_spans(packed_df, length, slices, temp_dir)


def refine_candidate_spans(
    stretches: DataFrame, length: int, temp_dir: TempDirectory
) -> DataFrame:
    """Find candidates like :func:`find_candidate_spans`, within materialized spans that have ``bytes`` and share no window.

    The anchor here is the hash of the whole window, which separates windows that only share a phrase.
    """
    slices = 1 + (stretches.agg(count_windows(length)).first()[0] or 0) // SLICE_PIECES
    packed_df = stretches.mapInArrow(
        lambda batches: _partition_by_window(batches, length, slices), PACKED_SCHEMA
    )
    return _find_shared_spans(packed_df, length, slices, temp_dir)


def count_windows(length: int) -> Column:
    """Count the windows in a group of spans."""
    return F.sum(F.col("end") - F.col("start") - (length - 1))


def _find_shared_spans(
    packed_df: DataFrame, length: int, slices: int, temp_dir: TempDirectory
) -> DataFrame:
    """Build each document's candidate spans from the packed segments whose anchor occurs more than once."""
    schema = f"{DOCUMENT_KEY_SCHEMA}, stretches array<struct<{', '.join(map(': '.join, _CANDIDATE_SPAN_FIELDS.items()))}>>"
    # Salting depends on batch boundaries, so materialize the segments to keep task retries from recomputing them.
    with materialized(packed_df) as segments_df:
        shared_df = segments_df.groupBy("slice").applyInArrow(
            lambda rows: _route_shared_segments(rows, slices), PACKED_SCHEMA
        )
        return materialize(
            shared_df.groupBy("slice").applyInArrow(
                lambda rows: _merge_segments(rows, length), schema
            ),
            temp_dir,
        )


def _partition_by_anchor(
    chunks: Iterator[pa.RecordBatch], length: int, slices: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition segments by anchor, salting anchors that are already common within a few megabytes.

    One segment of each salted anchor stays unsalted, to flag the anchor as common in its original partition.
    """
    segment_blocks = (
        _find_segments(block, length)
        for block in split_batches(_deduplicate_chunks(chunks), "bytes")
    )
    for batch in batched(segment_blocks, _ANCHOR_BLOCKS_PER_BATCH, strict=False):
        segments, group_starts, counts = _group_by_anchor(np.concatenate(batch))
        is_salted = np.repeat(counts >= LOCAL_COMMON_ANCHOR_THRESHOLD, counts)
        segments["common"] |= is_salted
        is_salted[group_starts] = False
        keys = np.where(
            is_salted,
            _document_hash(segments, segments["start"]),
            mix64(segments["route"].view(np.uint64)),
        )
        yield pack_records(segments, keys % slices)


def _deduplicate_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate chunks by document key and start offset, so that repeated rows do not skew one partition."""
    first_seen, row_count = {}, 0
    for batch in chunks:
        indexed_keys = enumerate(
            zip(
                *[batch[name].to_numpy().tolist() for name in (*DOCUMENT_KEY, "start")],
                strict=True,
            ),
            row_count,
        )
        yield batch.filter(
            np.array(
                [
                    first_seen.setdefault(key, index) == index
                    for index, key in indexed_keys
                ],
                bool,
            )
        )
        row_count += len(batch)


def _find_segments(chunks: pa.RecordBatch, length: int) -> np.ndarray:
    """Split chunks into segments, with ``route`` initialized to each segment's anchor."""
    content, bounds = flatten_to_bytes(chunks["bytes"])
    n_words = max(1, length // 24)
    ngram_hashes = _hash_ngrams(content, n_words)
    anchors = _sliding_minimum(ngram_hashes, length - 8 * n_words + 1)

    last_windows = bounds[1:] - length
    is_boundary = np.append(mark_run_starts(anchors), True)
    is_boundary[bounds[:-1]] = is_boundary[last_windows + 1] = True
    segment_bounds = np.flatnonzero(is_boundary)
    # If the anchor is a window's first n-gram and also anchors the next window, it must occur again.
    # Such a segment may contain duplicates within itself and may be long.
    anchor_repeats = np.logical_or.reduceat(
        (ngram_hashes[: len(anchors)] == anchors) & ~is_boundary[1:],
        segment_bounds[:-1],
    )

    row_indices = np.searchsorted(bounds, segment_bounds[:-1], "right") - 1
    shift = chunks["start"].to_numpy()[row_indices] - bounds[row_indices]
    keys = [chunks[name].to_numpy()[row_indices] for name in DOCUMENT_KEY]
    fields = [
        anchors[segment_bounds[:-1]],
        *keys,
        segment_bounds[:-1] + shift,
        segment_bounds[1:] + shift + length - 1,
        anchor_repeats,
    ]
    return np.asarray(np.rec.fromarrays(fields, _SEGMENT_DTYPE)).compress(
        segment_bounds[:-1] <= last_windows[row_indices]
    )


def _hash_ngrams(content: np.ndarray, n_words: int) -> np.ndarray:
    """Hash every complete n-gram of ``8 * n_words`` bytes. Collisions only add false-positive candidates."""
    words = values_at(content, "<u8").copy()
    hashes = np.zeros(len(content) - 8 * n_words + 1, np.uint64)
    for offset in range(0, 8 * n_words, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _partition_by_window(
    stretches: Iterator[pa.RecordBatch], length: int, slices: int
) -> Iterator[pa.RecordBatch]:
    segment_blocks = (
        _build_window_segments(block, length)
        for block in split_batches(stretches, "bytes")
    )
    for batch in batched(segment_blocks, _WINDOW_BLOCKS_PER_BATCH, strict=False):
        segments = np.concatenate(batch)
        yield pack_records(segments, segments["route"].view(np.uint64) % slices)


def _build_window_segments(stretches: pa.RecordBatch, length: int) -> np.ndarray:
    """Build one segment per window, routed by the whole window's hash. Collisions only add false-positive candidates."""
    content, bounds = flatten_to_bytes(stretches["bytes"])
    counts = np.diff(bounds) - (length - 1)
    positions = concat_ranges(bounds[:-1], counts)
    starts = concat_ranges(stretches["start"].to_numpy(), counts)
    words = values_at(content, "<u8").copy()
    hashes = np.zeros(len(positions), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = hash_pairs(hashes, words[positions + offset])
    keys = [np.repeat(stretches[name].to_numpy(), counts) for name in DOCUMENT_KEY]
    fields = [
        hashes.view(np.int64),
        *keys,
        starts,
        starts + length,
        np.zeros(len(positions), bool),
    ]
    return np.asarray(np.rec.fromarrays(fields, _SEGMENT_DTYPE))


def _route_shared_segments(rows: pa.Table, slices: int) -> pa.Table:
    """Assign routes within one anchor partition, drop segments with a unique anchor, and repartition by document."""
    segments, group_starts, counts = _group_by_anchor(
        unpack_records(rows, _SEGMENT_DTYPE)
    )
    is_common = np.logical_or.reduceat(segments["common"], group_starts) | (
        counts >= COMMON_ANCHOR_THRESHOLD
    )
    region_hashes = np.minimum.reduceat(
        _document_hash(segments, segments["start"] // _REGION_BYTES), group_starts
    ).view(np.int64)
    segments["route"] = np.repeat(
        np.where(is_common, segments["route"][group_starts], region_hashes), counts
    )
    segments["common"] = np.repeat(is_common, counts)
    shared_segments = segments.compress(np.repeat(is_common | (counts > 1), counts))
    return pa.table(
        pack_records(
            shared_segments,
            _document_hash(shared_segments, shared_segments["variant"]) % slices,
        )
    )


def _merge_segments(rows: pa.Table, length: int) -> pa.Table:
    """Merge the segments in one document partition into a list of candidate spans per document."""
    segments = unpack_records(rows, _SEGMENT_DTYPE)
    segments = segments.take(
        np.lexsort([segments[name] for name in ("start", *DOCUMENT_KEY)])
    )
    segments = segments.compress(
        _is_document_start(segments) | mark_run_starts(segments["start"])
    )
    is_new_span = (
        segments["common"]
        | mark_run_starts(segments["route"])
        | (segments["start"] != np.roll(segments["end"], 1) - length + 1)
    )
    group_starts = np.flatnonzero(is_new_span | _is_document_start(segments))
    spans = segments.take(group_starts)
    spans["end"] = np.maximum.reduceat(segments["end"], group_starts)

    document_starts = np.flatnonzero(_is_document_start(spans))
    span_structs = pa.StructArray.from_arrays(
        [spans[name].copy() for name in _CANDIDATE_SPAN_FIELDS],
        list(_CANDIDATE_SPAN_FIELDS),
    )
    span_lists = pa.ListArray.from_arrays(
        np.append(document_starts, len(spans)), span_structs
    )
    return pa.table(
        {
            **{name: spans[name][document_starts] for name in DOCUMENT_KEY},
            "stretches": span_lists,
        }
    )


def _group_by_anchor(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort unrouted segments by anchor and return them with each group's start index and size."""
    segments = segments.take(np.argsort(segments["route"]))
    group_starts = np.flatnonzero(mark_run_starts(segments["route"]))
    return segments, group_starts, np.diff(group_starts, append=len(segments))


def _document_hash(segments: np.ndarray, salt: np.ndarray) -> np.ndarray:
    return hash_pairs(segments["id"].view(np.uint64), salt.astype(np.uint64))


def _is_document_start(segments: np.ndarray) -> np.ndarray:
    return mark_run_starts(segments["id"]) | mark_run_starts(segments["variant"])
