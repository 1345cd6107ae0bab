"""Skew-tolerant operators for ranking, filtering and joining by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.workspace import materialize

MAX_INLINED_KEYS = 100
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_WORDS = 5_000_000


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    count: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in ``rank_col``.

    Spark plans this pattern as a group limit on both sides of the shuffle. Each input partition
    emits at most ``count`` rows per key, so no single task receives all rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by the ``version`` columns. Null keys are treated as equal."""
    return top_n_per_key(
        rows, keys, [F.desc(name) for name in version], 1, "_rank"
    ).drop("_rank")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join ``lookup`` to ``rows``, allowing Spark to split hot keys in ``rows``.

    Adaptive execution only splits a skewed join whose shuffles are not shared, so it skips a join
    next to an aggregation on the same key. A null-safe comparison is hashed differently from the
    plain key, which always gives the join its own shuffles.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never holds a whole group in one task."""
    rows = materialize(rows)
    return join_lookup(
        rows,
        rows.groupBy(*keys).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        ),
        keys,
    )


def broadcast_if_few(
    rows: DataFrame, count: int | None = None, limit: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``limit`` rows.

    Pass a known row count or upper bound as ``count`` to avoid a Spark job.
    """
    return (
        F.broadcast(rows)
        if (rows.count() if count is None else count) <= limit
        else rows
    )


@dataclass(frozen=True)
class KeyBitmap:
    """A set of integer keys packed into 64-bit words, small enough to broadcast.

    It can hold hundreds of millions of consecutive ids.
    """

    words: DataFrame
    key: str

    @classmethod
    def of(cls, wanted: DataFrame, key: str) -> KeyBitmap | None:
        """Build a bitmap of the keys in ``wanted``, or return None if both their count and range are too large."""
        word_index = F.shiftright(key, 6)
        max_words = wanted.agg(
            F.least(F.count(key), F.max(word_index) - F.min(word_index) + 1)
        ).first()[0]
        if max_words > MAX_BROADCAST_WORDS:
            return None
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), _bit_offset(key))
        return cls(
            wanted.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bit_mask).alias("_bits")
            ),
            key,
        )

    def filter(self, rows: DataFrame, how: str = "left_semi") -> DataFrame:
        """Return rows whose key is in the bitmap, or all others with ``left_anti``. Neither shuffles ``rows``."""
        join_condition = [
            F.shiftright(self.key, 6) == F.col("_word"),
            F.bit_get("_bits", _bit_offset(self.key)) == 1,
        ]
        return rows.join(F.broadcast(self.words), join_condition, how)


def _bit_offset(key: str) -> Column:
    return F.col(key).bitwiseAND(63).cast("int")


def filter_by_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return rows whose integer ``key`` occurs in ``wanted``, avoiding a shuffle of ``rows`` where possible."""
    return split_by_key(rows, wanted, key)[0]


def split_by_key(
    rows: DataFrame, wanted: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (matched, unmatched) by whether their integer ``key`` occurs in ``wanted``.

    A small key set becomes a filter pushed down to the scan, and a larger one a broadcast bitmap.
    Falls back to shuffle joins only when the bitmap would be too large.
    """
    key_rows = wanted.select(key).take(MAX_INLINED_KEYS + 1)
    if len(key_rows) <= MAX_INLINED_KEYS:
        is_match = F.col(key).isin([row[key] for row in key_rows])
        return rows.filter(is_match), rows.filter(~F.coalesce(is_match, F.lit(False)))
    if bitmap := KeyBitmap.of(wanted, key):
        return bitmap.filter(rows), bitmap.filter(rows, "left_anti")
    matched, unmatched = (
        rows.join(wanted.select(key), key, how) for how in ("left_semi", "left_anti")
    )
    return matched.select(*rows.columns), unmatched.select(*rows.columns)
