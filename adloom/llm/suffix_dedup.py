"""Exact substring deduplication using sharded suffix arrays.

A *window* is the first ``min_length`` bytes of a suffix. Spark partitions the corpus so that equal
windows are in the same shard, and a suffix array is built for each shard:

1. Extract candidate spans that may contain a duplicate, each with a partition key, ``route`` (see ``anchors``).
2. To limit skew, deduplicate identical spans on frequent routes, keeping the first occurrence.
   Routes that are still skewed are salted and sorted in parts. Only first occurrences within each part
   are kept as candidates, and only if their full-window hash recurs; they are rerouted by that hash.
3. Hash-partition the spans into shards by route.
4. Sort each shard's suffixes, bucket by bucket, and mark all but the first occurrence of each window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.files import TempDirectory
from adloom.llm.anchors import (
    refine_candidate_spans,
    find_candidate_spans,
    count_windows,
)
from adloom.llm.blocks import (
    mark_run_starts,
    flatten_to_bytes,
    concat_ranges,
    values_at,
)
from adloom.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    with_document_key,
    join_candidate_documents,
    join_findings,
)
from adloom.llm.expressions import (
    explode_spans,
    merge_spans,
    null_to_empty,
    remove_spans,
)
from adloom.llm.suffix_sort import SuffixSorter, to_arrow_binary
from adloom.operators.keyed import broadcast_if_few
from adloom.workspace import materialize, create_scratch_folder

SHARD_BYTES = 1 << 20

_POSITION_COLUMNS = [*DOCUMENT_KEY, "start"]
_SPAN_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, start int, end int"


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs earlier in the corpus.

    Earlier means in a smaller ``doc_id``, or at a lower offset in the same text. Returns each row's
    ``doc_id``, ``n_bytes``, the ``removed`` spans as byte offsets and the ``kept`` bytes. A removal may
    split a multi-byte character, so ``kept`` is binary. ``shard_bytes`` limits memory per task and
    does not affect the result.

    A null text is treated as empty. Texts are never truncated, and matches never cross document
    boundaries. Rows with the same id and text are treated as one document and get the same result.
    Other rows that share an id are ordered by text hash, and null ids sort last. Other columns are
    ignored. Empty input produces empty output.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    documents = with_document_key(docs.select("doc_id", "text"))
    with create_scratch_folder(docs.sparkSession) as scratch_dir:
        spans = _find_repeated_spans(documents, min_length, shard_bytes, scratch_dir)
        removed_spans = merge_spans(F.collect_list(F.struct("start", "end")))
        findings = materialize(
            spans.groupBy(*DOCUMENT_KEY).agg(removed_spans.alias("removed"))
        )
    removed_spans = F.coalesce("removed", F.array())
    return join_findings(documents, findings).select(
        "row.doc_id",
        F.length(_content()).cast("long").alias("n_bytes"),
        removed_spans.alias("removed"),
        remove_spans(_content(), removed_spans).alias("kept"),
    )


def _content() -> Column:
    return null_to_empty("row.text").cast("binary")


def _total_span_bytes() -> Column:
    return F.sum(F.col("end") - F.col("start"))


def _find_repeated_spans(
    documents: DataFrame, length: int, shard_bytes: int, scratch_dir: TempDirectory
) -> DataFrame:
    """Return possibly overlapping spans that together cover exactly the duplicate windows."""
    rare, deduplicated, duplicates = _extract_and_deduplicate_spans(
        documents, find_candidate_spans(documents, length, scratch_dir), scratch_dir
    )
    route_stats = deduplicated.groupBy("route").agg(
        count_windows(length).alias("windows"), _total_span_bytes().alias("size")
    )
    skewed_routes = materialize(
        route_stats.filter(F.col("windows") > shard_bytes), scratch_dir
    )
    if n_skewed := skewed_routes.count():
        skewed_spans, unskewed_spans = (
            deduplicated.join(broadcast_if_few(skewed_routes, n_skewed), "route", how)
            for how in ("inner", "left_anti")
        )
        rerouted, skewed_duplicates = _reduce_skewed_routes(
            documents, skewed_spans, length, shard_bytes, scratch_dir
        )
        deduplicated, duplicates = unskewed_spans.unionByName(
            rerouted
        ), duplicates.unionByName(skewed_duplicates)

    candidates = rare.unionByName(deduplicated)
    n_shards = 1 + (candidates.agg(_total_span_bytes()).first()[0] or 0) // shard_bytes
    shard_duplicates = (
        candidates.select(
            F.pmod(F.xxhash64("route"), F.lit(n_shards)).alias("shard"),
            *_POSITION_COLUMNS,
            "bytes",
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _SuffixArrayShard(shard, length).repeats(), _SPAN_SCHEMA
        )
    )
    return materialize(shard_duplicates, scratch_dir).unionByName(duplicates)


def _extract_and_deduplicate_spans(
    documents: DataFrame, candidates: DataFrame, scratch_dir: TempDirectory
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the rare and deduplicated common candidate spans, with bytes, and the positions of the dropped duplicates."""
    texts = join_candidate_documents(documents, candidates)
    stretches = materialize(
        texts.select(*DOCUMENT_KEY, explode_spans(_content(), F.col("stretches"))),
        scratch_dir,
    )
    rare, common = (
        stretches.filter(F.col("common") == is_common).drop("common")
        for is_common in (False, True)
    )
    return rare, *_split_duplicate_spans(common, scratch_dir)


def _split_duplicate_spans(
    stretches: DataFrame, scratch_dir: TempDirectory
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct span, using map-side aggregation, and the positions of its duplicates."""
    first_occurrences = stretches.groupBy("route", "bytes").agg(
        F.min(F.struct(*_POSITION_COLUMNS, "end")).alias("place")
    )
    first_occurrences = materialize(
        first_occurrences.select("route", "place.*", "bytes"), scratch_dir
    )
    return first_occurrences, stretches.select(*_POSITION_COLUMNS, "end").join(
        first_occurrences, _POSITION_COLUMNS, "left_anti"
    )


def _reduce_skewed_routes(
    documents: DataFrame,
    skewed_spans: DataFrame,
    length: int,
    shard_bytes: int,
    scratch_dir: TempDirectory,
) -> tuple[DataFrame, DataFrame]:
    """Salt skewed routes of ``size`` bytes. Return the rerouted remaining candidates and the duplicate spans found so far.

    However many documents contain a window, at most one occurrence per salted partition remains a candidate.
    """
    salt = F.pmod(F.xxhash64(*_POSITION_COLUMNS), F.ceil(F.col("size") / shard_bytes))
    salted_groups = skewed_spans.select(
        "route", salt.alias("part"), *_POSITION_COLUMNS, "bytes"
    ).groupBy("route", "part")
    runs = salted_groups.applyInArrow(
        lambda shard: _SuffixArrayShard(shard, length).runs(),
        f"{_SPAN_SCHEMA}, bytes binary",
    )
    runs = materialize(runs, scratch_dir)
    first_occurrences = runs.filter(F.col("bytes").isNotNull())
    local_duplicates = runs.filter(F.col("bytes").isNull()).drop("bytes")
    rare, deduplicated, duplicates = _extract_and_deduplicate_spans(
        documents,
        refine_candidate_spans(first_occurrences, length, scratch_dir),
        scratch_dir,
    )
    return rare.unionByName(deduplicated), local_duplicates.unionByName(duplicates)


class _SuffixArrayShard:
    """Uses a suffix array to classify each window as a first occurrence or a duplicate within its shard."""

    def __init__(self, shard: pa.Table, length: int):
        shard = shard.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
        content, bounds = flatten_to_bytes(shard["bytes"].combine_chunks())
        windows = values_at(content, f"V{length}")
        is_duplicate = np.zeros(len(content), bool)
        # No window belongs to two spans, so sorting the spans puts the shard's windows in corpus order.
        is_distinct = np.any(
            [mark_run_starts(shard[name].to_numpy()) for name in _POSITION_COLUMNS],
            axis=0,
        )
        starts = concat_ranges(
            bounds[:-1], (np.diff(bounds) - (length - 1)) * is_distinct
        )

        for bucket in SuffixSorter(content).sorted_buckets(starts):
            sorted_windows = to_arrow_binary(windows[bucket])
            is_run_start = np.append(
                True,
                pc.not_equal(sorted_windows[1:], sorted_windows[:-1]).to_numpy(
                    zero_copy_only=False
                ),
            )
            is_duplicate[bucket] = True
            is_duplicate[np.minimum.reduceat(bucket, np.flatnonzero(is_run_start))] = (
                False
            )

        self._shard = shard
        self._length = length
        self._content = content
        self._bounds = bounds
        self._starts = starts
        self._repeated = is_duplicate

    def repeats(self) -> pa.Table:
        """Return the spans covered by windows that have an earlier occurrence."""
        return self._spans(*self._covered(self._repeated))

    def runs(self) -> pa.Table:
        """Return the first-occurrence spans with their ``bytes``, and the :meth:`repeats` spans with null ``bytes``."""
        is_first_occurrence = np.zeros_like(self._repeated)
        is_first_occurrence[self._starts] = ~self._repeated[self._starts]
        starts, ends = self._covered(is_first_occurrence)
        texts = [
            self._content[start:end].tobytes()
            for start, end in zip(starts, ends, strict=True)
        ]
        first_occurrences = self._spans(starts, ends).append_column(
            "bytes", pa.array(texts, pa.binary())
        )
        return pa.concat_tables(
            [first_occurrences, self.repeats()], promote_options="default"
        )

    def _covered(self, window_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard-relative start and end byte offsets of each run of windows selected by the mask."""
        starts, ends = (
            np.flatnonzero(np.diff(window_mask, prepend=False)).reshape(-1, 2).T
        )
        return starts, ends + self._length - 1

    def _spans(self, starts: np.ndarray, after: np.ndarray) -> pa.Table:
        """Convert shard-relative byte ranges ``[starts, after)`` to document-relative spans."""
        row_indices = np.searchsorted(self._bounds, starts, "right") - 1
        shift = self._shard["start"].to_numpy()[row_indices] - self._bounds[row_indices]
        return pa.table(
            {
                **{name: self._shard[name].take(row_indices) for name in DOCUMENT_KEY},
                "start": (starts + shift).astype(np.int32),
                "end": (after + shift).astype(np.int32),
            }
        )
