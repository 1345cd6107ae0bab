"""Approximate aggregates (sketches) that use bounded memory and can be merged across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers take 16 KB and give a standard error of 0.8 percent.
_REGISTER_BITS = 14
# With this many counters, the error in each value's count is below this fraction of the total count.
_TRACKED_VALUES, FREQUENCY_ERROR = 1536, 0.002
_RANK_ACCURACY = 1000


def distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of the distinct non-null values."""
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )


def frequency_sketch(value: Column) -> Column:
    """Build a Misra-Gries sketch of value frequencies. Null counts as a value."""
    return F.call_function("approx_top_k_accumulate", value, F.lit(_TRACKED_VALUES))


def merge_frequency_sketches(sketch: Column) -> Column:
    """Merge the group's frequency sketches into one."""
    return F.call_function("approx_top_k_combine", sketch, F.lit(_TRACKED_VALUES))


def frequent_items(sketch: Column) -> Column:
    """Return ``(item, count)`` for each value whose count exceeds the sketch's error bound, most frequent first."""
    return F.call_function("approx_top_k_estimate", sketch, F.lit(_TRACKED_VALUES))


def approx_quantiles(value: Column, percentiles: Sequence[int]) -> Column:
    """Return an array of approximate percentiles. Each is an observed value with a rank error of at most 0.1 percent."""
    return F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    )
