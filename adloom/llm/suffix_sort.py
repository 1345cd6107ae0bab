"""Blockwise suffix sorting with a difference cover (Karkkainen, 2007), for one shard of text.

Suffixes starting at the cover's positions are ranked first. Any two suffixes reach such positions
at a common offset within one period, so a tie on the first period is broken by comparing two ranks,
however long the common prefix. The suffix array is built per bucket and never held in memory in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adloom.llm.blocks import mark_run_starts, values_at

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

SUFFIXES_PER_BUCKET = 1 << 13

# For each pair of remainders, the smallest offset that moves both into the cover.
_IS_IN_COVER = np.isin(
    np.add.outer(range(PERIOD), range(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_OFFSETS_TO_COVER = (_IS_IN_COVER[:, None] & _IS_IN_COVER).argmax(axis=2)


def to_arrow_binary(values: np.ndarray) -> pa.Array:
    """Convert fixed-width NumPy strings to an Arrow binary array, which is much faster to compare."""
    return pa.Array.from_buffers(
        pa.binary(values.itemsize),
        len(values),
        [None, pa.py_buffer(values.view(np.uint8))],
    )


class _SuffixSortState:
    """Partially sorted suffixes. ``tied`` holds the indices still tied, and ``heads`` marks each tie group's start."""

    def __init__(self, suffixes: np.ndarray):
        self.suffixes = suffixes
        self.tied = np.arange(len(suffixes))
        self.heads = self.tied == 0

    def undecided(self) -> np.ndarray:
        return self.suffixes[self.tied]

    def refine(self, keys: np.ndarray) -> None:
        """Sort each group by the 32-bit keys of its members, and split it where they differ."""
        composite_keys = np.cumsum(self.heads) << 32 | keys
        order = np.argsort(composite_keys)
        self.suffixes[self.tied] = self.undecided()[order]
        heads = mark_run_starts(composite_keys[order])
        still_tied = np.flatnonzero(~(heads & np.append(heads[1:], True)))
        self.tied, self.heads = self.tied[still_tied], heads[still_tied]

    def group_starts(self) -> np.ndarray:
        """Return the start index of each tied suffix's group."""
        return np.maximum.accumulate(self.tied * self.heads)


class SuffixSorter:
    """Sorts selected suffixes of a byte array in lexicographic order."""

    def __init__(self, text: np.ndarray):
        self._first_words = values_at(text, ">u4")
        self._first_periods = values_at(text, f"V{PERIOD}")
        self._ranks = self._rank_cover_sample(len(text))

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array in consecutive buckets. Suffixes with the same first four bytes share a bucket."""
        packed = np.sort(
            self._first_words[suffixes].astype(np.uint64) << 32
            | suffixes.astype(np.uint64)
        )
        boundaries = np.searchsorted(packed, packed[::bucket_size] >> 32 << 32)
        for bucket in np.split(packed, np.unique(boundaries)[1:]):
            state = self._sort_by_first_period(bucket.astype(np.uint32).astype(np.intp))
            self._settle_long_ties(state)
            yield state.suffixes

    def _sort_by_first_period(self, suffixes: np.ndarray) -> _SuffixSortState:
        periods = to_arrow_binary(self._first_periods[suffixes]).dictionary_encode()
        state = _SuffixSortState(suffixes)
        state.refine(
            pc.rank(periods.dictionary).take(periods.indices).to_numpy().view(np.int64)
        )
        return state

    def _rank_cover_sample(self, size: int) -> np.ndarray:
        """Rank the cover sample by prefix doubling. The sample is closed under shifts by whole periods."""
        sample = np.add.outer(np.arange(0, size, PERIOD), DIFFERENCE_COVER).ravel()
        state = self._sort_by_first_period(sample[sample < size])
        ranks = np.zeros(size + PERIOD, np.int32)
        # Positions past the end rank lowest, so that the shorter of two suffixes comes first.
        ranks[size:] = np.arange(PERIOD)[::-1]
        updated_indices = np.arange(len(state.suffixes))
        stride = PERIOD
        while len(updated_indices):
            ranks[state.suffixes[updated_indices]] = PERIOD + updated_indices
            ranks[state.undecided()] = PERIOD + state.group_starts()
            updated_indices = state.tied
            state.refine(ranks[state.undecided() + stride])
            stride *= 2
        return ranks

    def _settle_long_ties(self, state: _SuffixSortState) -> None:
        """Quicksort all tied groups at once, comparing each suffix with its group's pivot by sample ranks."""
        rng = np.random.default_rng(0)
        while len(suffixes := state.undecided()):
            starts = np.flatnonzero(state.heads)
            sizes = np.diff(starts, append=len(suffixes))
            pivots = np.repeat(
                suffixes[starts + (rng.random() * sizes).astype(np.intp)], sizes
            )
            offsets = _OFFSETS_TO_COVER[suffixes % PERIOD, pivots % PERIOD]
            state.refine(
                np.sign(self._ranks[suffixes + offsets] - self._ranks[pivots + offsets])
                + 1
            )
