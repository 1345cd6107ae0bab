"""Passage deduplication by hashing every run of consecutive sentences.

A long passage that starts or ends mid-sentence may contain no complete run, so sliding word windows are also compared.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.files import TempDirectory
from adloom.llm.blocks import split_batches
from adloom.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    with_document_key,
    restore_document_columns,
    join_findings,
)
from adloom.llm.expressions import (
    explode_spans,
    merge_spans,
    null_to_empty,
    remove_spans,
)
from adloom.llm.passages import Words
from adloom.workspace import materialize, create_scratch_folder

# A sentence ends at a line break or at terminal punctuation followed by whitespace, and includes trailing whitespace.
_SENTENCE_PATTERN = re.compile(rb"""(?=\S)(?:[^.!?\n]++|[.!?](?!["')\]]?\s))*+\S*\s*""")

_DIGEST_COLUMNS = ["high", "low"]
_RUN_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, high long, low long, start int, end int"


@dataclass(frozen=True)
class SentenceRunConfig:
    """Length thresholds for the runs that start or end at each sentence.

    Attributes:
        sentences: The standard number of sentences in a run.
        min_words: Runs are extended to at least this many words, since "Yes. No. Yes." recurs by chance.
        enough_words: The word count at which fewer sentences than the standard also qualify as a run.
        passage_words: The window size, in words, for matching passages regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 16
    enough_words: int = 24
    passage_words: int = 50

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "a run needs a sentence or more, and 1 <= min_words <= enough_words"
            )
        if self.passage_words < 1:
            raise ValueError("a passage needs a word or more")


def hash_sentence_runs(
    text: bytes, length: SentenceRunConfig
) -> Iterator[tuple[bytes, int, int]]:
    """Yield the 128-bit digest and byte span of each run. ASCII case and whitespace are normalized before hashing.

    Each sentence starts a standard-length run, and both starts and ends a minimum-length run.
    This ensures that any sentence sequence long enough to contain a run is covered through its last sentence.
    """
    sentences = _SENTENCE_PATTERN.findall(text.lower())
    offsets = list(
        accumulate(map(len, sentences), initial=len(text) - len(text.lstrip()))
    )
    words = [sentence.split() for sentence in sentences]
    normalized = list(map(b" ".join, words))
    word_offsets = list(accumulate(map(len, words), initial=0))
    runs = set()
    for boundary, word_offset in enumerate(word_offsets):
        standard_end = max(
            boundary + length.sentences,
            bisect_left(word_offsets, word_offset + length.min_words, boundary),
        )
        standard_start = min(
            boundary - length.sentences,
            bisect_right(word_offsets, word_offset - length.min_words, 0, boundary) - 1,
        )
        nearest_end = min(
            standard_end,
            bisect_left(word_offsets, word_offset + length.enough_words, boundary),
        )
        nearest_start = max(
            standard_start,
            bisect_right(word_offsets, word_offset - length.enough_words, 0, boundary)
            - 1,
        )
        runs.update(
            (
                (boundary, standard_end),
                (boundary, nearest_end),
                (nearest_start, boundary),
            )
        )
    for start, end in runs:
        if start >= 0 and end <= len(sentences):
            yield xxhash.xxh3_128_digest(b" ".join(normalized[start:end])), offsets[
                start
            ], offsets[end]


def remove_repeated_sentences(
    docs: DataFrame, length: SentenceRunConfig = SentenceRunConfig()
) -> DataFrame:
    """Remove every sentence run and passage with an earlier occurrence, in a smaller ``doc_id`` or in the same text.

    Returns every row with its original columns and the deduplicated ``text``. Adds or replaces
    ``removed``, which holds the removed spans as byte offsets into the original text.

    Null and empty texts, and those with no run or passage, are unchanged. Texts are never truncated.
    Rows with the same id and text are treated as one document and get the same result. Other rows that
    share an id are ordered by text hash, and null ids sort last. Empty input produces empty output.

    Only digests and offsets are shuffled to find duplicates. A very frequent run is reduced map-side
    to its first occurrence, and adaptive query execution can split skewed partitions in the join back.
    """
    documents = with_document_key(docs)
    content = null_to_empty("row.text").cast("binary")
    texts = documents.select(*DOCUMENT_KEY, content.alias("text"))
    with create_scratch_folder(docs.sparkSession) as scratch_dir:
        duplicates = _find_repeated_runs(texts, length, scratch_dir).union(
            _find_repeated_passages(texts, length.passage_words, scratch_dir)
        )
        findings = materialize(
            _merge_spans_by_document(
                duplicates.select(*DOCUMENT_KEY, F.inline("spans"))
            )
        )

    deduplicated_text = remove_spans(content, F.col("spans")).cast("string")
    return restore_document_columns(
        join_findings(documents, findings),
        text=F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(
            deduplicated_text
        ),
        removed=F.coalesce("spans", F.array()),
    )


def _find_repeated_runs(
    texts: DataFrame, length: SentenceRunConfig, output_dir: TempDirectory
) -> DataFrame:
    """Return the ``spans`` covered by sentence runs that have an earlier occurrence."""

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            runs = [
                list(hash_sentence_runs(text, length))
                for text in batch["text"].to_pylist()
            ]
            if any(runs):
                row_indices = np.repeat(np.arange(len(batch)), list(map(len, runs)))
                yield _build_run_batch(
                    batch, row_indices, *zip(*chain.from_iterable(runs), strict=True)
                )

    with create_scratch_folder(texts.sparkSession) as scratch_dir:
        runs = materialize(texts.mapInArrow(hash_runs, _RUN_SCHEMA), scratch_dir)
        return materialize(
            _find_later_occurrences(
                runs,
                materialize(
                    _find_first_occurrences(runs).filter("count > 1"), scratch_dir
                ),
            ),
            output_dir,
        )


def _find_repeated_passages(
    texts: DataFrame, length: int, output_dir: TempDirectory
) -> DataFrame:
    """Return the ``spans`` covered by ``length``-word windows with an earlier occurrence, in up to two rows per document.

    Later occurrences of a stretch are removed entirely. First occurrences that share an anchor are compared window by window.
    """

    def hash_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"])
            first, last, anchors = words.stretches(length)
            run_batch = _build_run_batch(
                batch,
                words.row[first],
                words.digests(first, last),
                words.start[first],
                words.end[last],
            )
            yield run_batch.append_column("anchor", pa.array(anchors))

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bytes"):
            words = Words.of(batch["bytes"])
            first = words.windows(length)
            row_indices = words.row[first]
            last = first + length - 1
            starts, ends = batch["start"].to_numpy()[row_indices] + [
                words.start[first],
                words.end[last],
            ]
            yield _build_run_batch(
                batch, row_indices, words.digests(first, last), starts, ends
            )

    with create_scratch_folder(texts.sparkSession) as scratch_dir:
        stretches = materialize(
            texts.mapInArrow(hash_stretches, f"{_RUN_SCHEMA}, anchor long"), scratch_dir
        )
        first_occurrences = materialize(
            _find_first_occurrences(stretches, "anchor"), scratch_dir
        )
        duplicate_stretches = materialize(
            _find_later_occurrences(stretches, first_occurrences.filter("count > 1")),
            output_dir,
        )
        shared_anchors = materialize(
            first_occurrences.groupBy("anchor")
            .count()
            .filter("count > 1")
            .select("anchor"),
            scratch_dir,
        )
        candidates = materialize(
            _merge_spans_by_document(
                first_occurrences.join(shared_anchors.hint("merge"), "anchor").select(
                    "first.*"
                )
            ),
            output_dir,
        )

    candidate_spans = join_findings(texts, candidates).select(
        *DOCUMENT_KEY, explode_spans(F.col("text"), F.col("spans"))
    )
    with create_scratch_folder(texts.sparkSession) as scratch_dir:
        windows = materialize(
            candidate_spans.mapInArrow(hash_windows, _RUN_SCHEMA), scratch_dir
        )
        repeated_windows = materialize(
            _find_first_occurrences(windows).filter("count > 1"), scratch_dir
        )
        return duplicate_stretches.union(
            materialize(_find_later_occurrences(windows, repeated_windows), output_dir)
        )


def _build_run_batch(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    digests: Sequence[bytes],
    starts: Sequence[int],
    ends: Sequence[int],
) -> pa.RecordBatch:
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    keys = batch.select(DOCUMENT_KEY).take(row_indices)
    spans = (pa.array(starts, pa.int32()), pa.array(ends, pa.int32()))
    return pa.record_batch(
        [*keys.columns, high, low, *spans],
        [*DOCUMENT_KEY, *_DIGEST_COLUMNS, "start", "end"],
    )


def _find_first_occurrences(runs: DataFrame, *extra_group_cols: str) -> DataFrame:
    first_position = F.min(F.struct(*DOCUMENT_KEY, "start", "end"))
    return runs.groupBy(*_DIGEST_COLUMNS, *extra_group_cols).agg(
        first_position.alias("first"), F.count("*").alias("count")
    )


def _find_later_occurrences(runs: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    joined = runs.join(
        first_occurrences.select(*_DIGEST_COLUMNS, "first").hint("merge"),
        _DIGEST_COLUMNS,
    )
    return _merge_spans_by_document(
        joined.filter(F.struct(*DOCUMENT_KEY, "start", "end") > F.col("first"))
    )


def _merge_spans_by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*DOCUMENT_KEY).agg(
        merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
