"""Vectorized helpers for processing Arrow text batches as flat NumPy arrays in Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 256 << 10
SPANS_TYPE = "array<struct<start: int, end: int>>"
PACKED_SCHEMA = "slice long, records binary"

_SPACE, _LETTER, _MARK = 0, 1, 2
_BYTE_CLASSES = np.array(
    [
        (
            _SPACE
            if byte <= 32
            else _LETTER if byte > 127 or chr(byte).isalnum() else _MARK
        )
        for byte in range(256)
    ],
    np.uint8,
)
# UTF-8 lead byte and byte width for U+0080 to U+00BF and U+2000 to U+2FFF (punctuation and symbols).
_MULTIBYTE_PUNCTUATION = ((0xC2, 2), (0xE2, 3))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their n + 1 boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that memory usage scales with the longest text, not the batch size."""
    for batch in batches:
        block_ids = (
            np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy())
            // BLOCK_BYTES
        )
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(block_ids)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def values_at(content: np.ndarray, dtype: str) -> np.ndarray:
    """Return the integer or byte string of type ``dtype`` at each byte offset, zero-padded past the end."""
    padded = np.concatenate([content, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(content), dtype, padded, strides=(1,))


def pack_records(records: np.ndarray, partition_ids: np.ndarray) -> pa.RecordBatch:
    """Pack fixed-width records into one :data:`PACKED_SCHEMA` row per partition ID (``slice``).

    Spark shuffles packed rows much faster than one row per record.
    """
    order = np.argsort(partition_ids)
    group_starts = np.flatnonzero(mark_run_starts(partition_ids[order]))
    offsets = (np.append(group_starts, len(order)) * records.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(order).view(np.uint8)),
    ]
    packed = pa.Array.from_buffers(pa.binary(), len(group_starts), buffers)
    return pa.record_batch(
        {
            "slice": partition_ids[order[group_starts]].astype(np.int64),
            "records": packed,
        }
    )


def unpack_records(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack :data:`PACKED_SCHEMA` rows into a single array of records."""
    return flatten_to_bytes(table["records"].combine_chunks())[0].view(dtype)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_pairs(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    return mix64(first * np.uint64(0x9E3779B97F4A7C15) + second)


@dataclass(frozen=True)
class Tokens:
    """Lowercased tokens for a block of texts: alphanumeric runs and, optionally, runs of punctuation and symbols.

    Attributes:
        content, bounds: The lowercased texts, as returned by :func:`flatten_to_bytes`.
        start, end: Byte offsets of each token within ``content``.
        row: Index of the text that each token belongs to.
    """

    content: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, marks: bool = False) -> Tokens:
        content, bounds = flatten_to_bytes(_to_lowercase(texts))
        byte_classes = _BYTE_CLASSES[content]
        for lead_byte, width in _MULTIBYTE_PUNCTUATION:
            byte_classes[
                np.add.outer(np.flatnonzero(content == lead_byte), range(width))
            ] = _MARK
        is_boundary = np.append(mark_run_starts(byte_classes), True)
        is_boundary[bounds] = True
        run_bounds = np.flatnonzero(is_boundary)
        token_indices = np.flatnonzero(
            byte_classes[run_bounds[:-1]] != _SPACE
            if marks
            else byte_classes[run_bounds[:-1]] == _LETTER
        )
        start = run_bounds[token_indices]
        row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, bounds)))
        return cls(content, bounds, start, run_bounds[token_indices + 1], row)

    def prefixes(self, length: int) -> np.ndarray:
        """Return the first ``length`` bytes (at most eight) of each token as an integer."""
        return (
            values_at(self.content, "<u8")[self.start]
            & _LOW_BYTE_MASKS[np.minimum(self.end - self.start, length)]
        )

    def suffixes(self, length: int) -> np.ndarray:
        """Return the last ``length`` bytes (at most eight) of each token as an integer."""
        suffix_lengths = np.minimum(self.end - self.start, length)
        return (
            values_at(self.content, "<u8")[self.end - suffix_lengths]
            & _LOW_BYTE_MASKS[suffix_lengths]
        )

    def hashes(self) -> np.ndarray:
        """Compute a feature hash for each token from its length and its first and last eight bytes."""
        return hash_pairs(
            hash_pairs(self.prefixes(8), (self.end - self.start).astype(np.uint64)),
            self.suffixes(8),
        )

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return the character offsets of each text's runs of tokens selected by ``mask``, as :data:`SPANS_TYPE`."""
        continues_run = mask & np.roll(mask, 1) & ~mark_run_starts(self.row)
        first_tokens = np.flatnonzero(mask & ~continues_run)
        last_tokens = np.flatnonzero(mask & ~np.roll(continues_run, -1))
        row_indices = self.row[first_tokens]
        text_starts, *span_bounds = self._characters(
            np.stack(
                [
                    self.bounds[row_indices],
                    self.start[first_tokens],
                    self.end[last_tokens],
                ]
            )
        )
        spans = pa.StructArray.from_arrays(
            [(offsets - text_starts).astype(np.int32) for offsets in span_bounds],
            ["start", "end"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_indices, np.arange(len(self.bounds))), spans
        )

    def within(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of the tokens that start inside a span of their text. This is the inverse of :meth:`spans`."""
        row_indices = pc.list_parent_indices(spans).to_numpy()
        span_bounds = spans.flatten().flatten()
        token_starts = self._characters(self.start)
        bounds = self._characters(self.bounds)
        text_starts = bounds[row_indices]
        text_ends = bounds[row_indices + 1]
        span_starts, span_ends = (
            np.sort(
                (text_starts + offsets.fill_null(0).to_numpy()).clip(
                    text_starts, text_ends
                )
            )
            for offsets in span_bounds
        )
        return np.searchsorted(span_starts, token_starts, "right") > np.searchsorted(
            span_ends, token_starts, "right"
        )

    def _characters(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``content`` to character offsets, which are unaffected by lowercasing."""
        return offsets - np.searchsorted(
            np.flatnonzero(self.content & 0xC0 == 0x80), offsets
        )


def _to_lowercase(texts: pa.Array) -> pa.Array:
    """Lowercase the texts. Invalid UTF-8, which Spark allows in strings, is decoded as replacement characters."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array(
            [
                (text or b"").decode(errors="replace")
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        )
    return pc.utf8_lower(texts)
