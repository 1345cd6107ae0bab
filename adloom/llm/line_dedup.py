"""Exact cross-document line deduplication, prefiltered with two Bloom filters.

Each task adds its line hashes to a *seen-once* filter and records bits that were already set in a
*seen-twice* filter. Filter pairs merge losslessly, since a bit set in both seen-once filters has been
seen twice. Only lines that match the merged seen-twice filter are shuffled for exact comparison.

The filters grow with the corpus, so they are distributed: each hash sets four bits of one 64-bit
word, and the words are merged by slice and stored in a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.files import TempDirectory
from adloom.llm.blocks import mark_run_starts, split_batches
from adloom.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    with_document_key,
    join_candidate_documents,
    restore_document_columns,
    join_findings,
)
from adloom.llm.expressions import (
    bloom_bit_mask,
    bloom_word_index,
    let,
    null_to_empty,
    bloom_join_condition,
)
from adloom.workspace import materialize, create_scratch_folder

MAX_BROADCAST_WORDS = 2_000_000

_MAX_SLICE_WORDS = 1 << 18
_BATCHES_PER_FILTER = 100
_QUARTERS = [np.uint64(0xFFFF << shift) for shift in range(0, 64, 16)]


def remove_shared_lines(
    docs: DataFrame,
    min_length: int = 10,
    with_counts: bool = True,
    bits_per_line: float = 16,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Drop every line whose key also appears in a document with a smaller ``doc_id``.

    A line's key is the line trimmed of ASCII whitespace and ASCII-lowercased. Lines with keys shorter
    than ``min_length`` characters are always kept, as are duplicates within the first document.
    Returns every row with its original columns and the deduplicated ``text``. ``with_counts`` adds or
    replaces ``n_lines`` (the original line count) and ``n_dropped``. The last two parameters affect
    only performance: 16 bits per line gives a Bloom filter false positive rate of about 1 in 200.

    A null or empty text counts as one empty line and is unchanged. Texts and lines are never
    truncated. Rows that share an id are treated as one document, as are rows with a null id, which
    sort last. Empty input produces empty output.
    """
    documents = with_document_key(docs)
    with create_scratch_folder(docs.sparkSession) as scratch_dir:
        candidates = materialize(
            _find_candidate_lines(
                documents, min_length, bits_per_line, max_broadcast_words, scratch_dir
            ),
            scratch_dir,
        )
        id_ranges = candidates.groupBy("key").agg(
            F.min("id").alias("first"), F.max("id").alias("last")
        )
        shared_keys = materialize(
            id_ranges.filter(F.col("first") < F.col("last")).drop("last"), scratch_dir
        )
        duplicates = candidates.join(shared_keys, "key").filter(
            F.col("id") > F.col("first")
        )
        findings = materialize(
            duplicates.groupBy(*DOCUMENT_KEY).agg(
                F.collect_set("number").alias("dropped")
            )
        )

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped")
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    text = null_to_empty("row.text")
    line_breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    counts = (
        {"n_lines": line_breaks + 1, "n_dropped": F.zeroifnull(F.array_size("dropped"))}
        if with_counts
        else {}
    )
    return restore_document_columns(
        join_findings(documents, findings),
        text=F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(
            let(F.split(text, "\n"), join_remaining_lines)
        ),
        **{name: count.cast("long") for name, count in counts.items()},
    )


def _find_candidate_lines(
    documents: DataFrame,
    min_length: int,
    bits_per_line: float,
    max_broadcast_words: int,
    scratch_dir: TempDirectory,
) -> DataFrame:
    """Return the lines that match the seen-twice filter, with their keys."""
    hashes = materialize(
        _hash_lines(documents, min_length, with_keys=False), scratch_dir
    )
    n_words = 1 + int(hashes.count() * bits_per_line / 64)
    bloom_filter = materialize(
        build_duplicate_bloom_filter(hashes, n_words), scratch_dir
    )
    join_condition = bloom_join_condition(F.col("hash"), n_words)
    if bloom_filter.count() <= max_broadcast_words:
        return _hash_lines(documents, min_length, with_keys=True).join(
            F.broadcast(bloom_filter), join_condition, "left_semi"
        )

    # The filter is too large to broadcast, so join only the hashes and look up the matches by line number.
    line_numbers = (
        hashes.join(bloom_filter, join_condition, "left_semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("number").alias("numbers"))
    )
    return _hash_lines(
        join_candidate_documents(documents, materialize(line_numbers, scratch_dir)),
        min_length,
        with_keys=True,
    )


def _hash_lines(documents: DataFrame, min_length: int, with_keys: bool) -> DataFrame:
    """Return the ``number`` and ``hash`` of each line meeting ``min_length``, or of those in ``numbers`` if that column exists."""
    selection_cols = ["numbers"] if "numbers" in documents.columns else []

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
            keys = pc.ascii_trim_whitespace(lines.flatten())
            row_offsets = lines.offsets.to_numpy()
            if selection_cols:
                counts = pc.list_value_length(batch["numbers"]).to_numpy()
                line_indices = (
                    np.repeat(row_offsets[:-1], counts)
                    + batch["numbers"].flatten().to_numpy()
                )
            else:
                line_indices = np.flatnonzero(
                    pc.utf8_length(keys).to_numpy() >= min_length
                )
            row_indices, keys = np.searchsorted(
                row_offsets, line_indices, "right"
            ) - 1, keys.take(line_indices)
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, keys.cast(pa.binary()).to_pylist()),
                np.uint64,
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row_indices) for name in DOCUMENT_KEY},
                    "number": (line_indices - row_offsets[row_indices]).astype(
                        np.int32
                    ),
                    "hash": hashes.view(np.int64),
                    **({"key": keys} if with_keys else {}),
                }
            )

    schema = f"{DOCUMENT_KEY_SCHEMA}, number int, hash long" + (
        ", key string" if with_keys else ""
    )
    return documents.select(
        *DOCUMENT_KEY, *selection_cols, null_to_empty("row.text").alias("text")
    ).mapInArrow(hash_partition, schema)


def build_duplicate_bloom_filter(hashes: DataFrame, n_words: int) -> DataFrame:
    """Build a Bloom filter, as (``word``, ``bits``) rows, that matches every duplicate ``hash`` with few false positives."""
    hash_col = F.col("hash")
    bit_masks = hashes.select(
        bloom_word_index(hash_col, n_words).alias("word"),
        bloom_bit_mask(hash_col).alias("bits"),
    )
    n_partitions = int(hashes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words_per_slice = min(1 + n_words // (4 * n_partitions), _MAX_SLICE_WORDS)
    schema = "slice long, word array<long>, once array<long>, twice array<long>"
    partial_filters = bit_masks.mapInArrow(
        lambda batches: _build_partial_filters(batches, words_per_slice), schema
    )
    return partial_filters.groupBy("slice").applyInArrow(
        _merge_filter_partition, "word long, bits long"
    )


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch], words_per_slice: int
) -> Iterator[pa.RecordBatch]:
    """Build both filters for each chunk of about a million lines, as one row per slice listing its non-zero words."""
    for chunk in map(
        pa.Table.from_batches, batched(batches, _BATCHES_PER_FILTER, strict=False)
    ):
        bits = chunk["bits"].to_numpy()
        word_indices, seen_once, seen_twice = _merge_filter_words(
            chunk["word"].to_numpy(), bits, np.zeros_like(bits)
        )
        slice_starts = np.flatnonzero(mark_run_starts(word_indices // words_per_slice))
        list_arrays = [
            pa.ListArray.from_arrays(np.append(slice_starts, len(word_indices)), values)
            for values in (word_indices, seen_once, seen_twice)
        ]
        yield pa.record_batch(
            [word_indices[slice_starts] // words_per_slice, *list_arrays],
            ["slice", "word", "once", "twice"],
        )


def _merge_filter_partition(parts: pa.Table) -> pa.Table:
    """Return one slice's merged seen-twice words. Words with an all-zero 16-bit quarter match no hash and are dropped."""
    word_indices, _, seen_twice = _merge_filter_words(
        *[pc.list_flatten(parts[name]).to_numpy() for name in ("word", "once", "twice")]
    )
    can_match = np.all(
        [seen_twice.view(np.uint64) & quarter for quarter in _QUARTERS], axis=0
    )
    return pa.table({"word": word_indices[can_match], "bits": seen_twice[can_match]})


def _merge_filter_words(
    word_indices: np.ndarray, seen_once: np.ndarray, seen_twice: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge filter entries by pairwise reduction until there is one per word index."""
    order = np.argsort(word_indices)
    word_indices, seen_once, seen_twice = (
        word_indices[order],
        seen_once[order],
        seen_twice[order],
    )
    while not (is_run_start := mark_run_starts(word_indices)).all():
        positions = np.arange(len(word_indices))
        right = np.flatnonzero(
            (positions - np.maximum.accumulate(positions * is_run_start)) % 2
        )
        seen_twice[right - 1] |= seen_twice[right] | (
            seen_once[right - 1] & seen_once[right]
        )
        seen_once[right - 1] |= seen_once[right]
        word_indices, seen_once, seen_twice = (
            np.delete(values, right) for values in (word_indices, seen_once, seen_twice)
        )
    return word_indices, seen_once, seen_twice
