"""Sliding word windows for detecting duplicate passages regardless of sentence boundaries.

A window's anchor (minimizer) is the minimum hash of its n-grams, where n is half the window length.
Adjacent windows with the same anchor form a *stretch*. Equal windows have equal anchors, so a duplicate
window is either in a fully duplicated stretch or in one that shares its anchor with a different stretch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from adloom.llm.blocks import Tokens, mark_run_starts, flatten_to_bytes, mix64


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words, with ASCII case and whitespace normalized.

    Attributes:
        plain: All words in lowercase, each followed by one space.
        offsets: The n + 1 word boundary offsets in ``plain``.
        row: The index of the text containing each word.
        start, end: Each word's byte span within its text, including trailing whitespace.
        hashes: A feature hash of each word.
    """

    plain: bytes
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        content, bounds = flatten_to_bytes(texts)
        content = np.frombuffer(
            np.insert(content, bounds[1:], 32).tobytes().lower(), np.uint8
        )
        bounds = bounds + np.arange(len(bounds))
        word_mask = (content != 32) & ((content < 9) | (content > 13))
        start, end = np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T
        row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, bounds)))
        normalized = content.copy()
        normalized[end], word_mask[end] = 32, True
        span_end = np.minimum(np.append(start[1:], len(content)), bounds[row + 1] - 1)
        offsets = np.append(0, np.cumsum(end - start + 1))
        hashes = Tokens(content, bounds, start, end, row).hashes()
        return cls(
            normalized[word_mask].tobytes(),
            offsets,
            row,
            start - bounds[row],
            span_end - bounds[row],
            hashes,
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within a single text."""
        end_rows = self.row[length - 1 :]
        return np.flatnonzero(self.row[: len(end_rows)] == end_rows)

    def stretches(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each stretch's first word index, last word index and anchor. Every window is in exactly one stretch."""
        window_starts = self.windows(length)
        ngram_size = (length + 1) // 2
        if not len(window_starts):
            return window_starts, window_starts, window_starts
        prefix_sums = np.append(np.uint64(0), np.cumsum(self.hashes))
        ngram_hashes = mix64(prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]).view(
            np.int64
        )
        anchor_indices = (
            window_starts
            + sliding_window_view(ngram_hashes, length - ngram_size + 1).argmin(axis=1)[
                window_starts
            ]
        )
        is_run_start = mark_run_starts(anchor_indices)
        return (
            window_starts[is_run_start],
            window_starts[np.roll(is_run_start, -1)] + length - 1,
            ngram_hashes[anchor_indices[is_run_start]],
        )

    def digests(self, first: np.ndarray, last: np.ndarray) -> list[bytes]:
        """Return the 128-bit digest of each word range from ``first`` to ``last``, inclusive."""
        byte_ranges = zip(
            self.offsets[first].tolist(), self.offsets[last + 1].tolist(), strict=True
        )
        return [
            xxhash.xxh3_128_digest(self.plain[start:end]) for start, end in byte_ranges
        ]
