"""Derive weak token labels from document labels, to train a tagger without span annotations.

A *cue* is a word or word prefix that occurs in toxic documents and rarely elsewhere.
Its occurrences in toxic documents are labelled toxic, and all other tokens non-toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.llm.blocks import SPANS_TYPE, Tokens, hash_pairs, split_batches
from adloom.llm.corpus import split_documents
from adloom.llm.expressions import let, words
from adloom.operators.keyed import broadcast_if_few, top_n_per_key
from adloom.workspace import materialize

STEM_BYTES = (5, 7)
MIN_CUE_PRECISION = 0.7
MIN_CUE_EVIDENCE = 12.0
MIN_CUE_DOCUMENTS = 2
MAX_VOTES_PER_DOCUMENT = 5


def hash_word_forms(tokens: Tokens) -> list[np.ndarray]:
    """Hash each token and its prefixes, which act as stems shared by its inflections."""
    return [
        tokens.hashes(),
        *[hash_pairs(tokens.prefixes(length), length) for length in STEM_BYTES],
    ]


def build_training_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` labelled documents by id hash, as ``doc_id``, ``text`` and boolean ``toxic``.

    Exact duplicates and most near-duplicates are removed. Otherwise every rare word in a heavily
    duplicated toxic text would look like a cue.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sampled_labels = materialize(
        doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    )
    texts = split_documents(docs.select("doc_id", "text"), sampled_labels)[0]
    sample = texts.join(
        broadcast_if_few(sampled_labels, max_documents), "doc_id"
    ).select("*", _near_duplicate_keys(words("text")))
    for key in ("doc_id", "least_shingle", "greatest_shingle"):
        sample = top_n_per_key(
            sample, [key], [F.desc("toxic"), F.col("doc_id"), F.col("text")], 1
        )
    return materialize(sample.select("doc_id", "text", "toxic"))


def _near_duplicate_keys(text_words: Column) -> Column:
    """Return the min and max hash of a text's three-word shingles. Near-duplicates usually share at least one."""

    def hash_shingles(all_words: Column) -> Column:
        return F.transform(
            all_words, lambda word, i: F.xxhash64(word, F.slice(all_words, i + 2, 2))
        )

    def get_min_max(hashes: Column) -> Column:
        return F.struct(
            F.array_min(hashes).alias("least_shingle"),
            F.array_max(hashes).alias("greatest_shingle"),
        )

    return F.inline(F.array(let(let(text_words, hash_shingles), get_min_max)))


def label_tokens(sample: DataFrame) -> DataFrame:
    """Return ``text``, ``toxic`` and the character ``spans`` of the cues in toxic texts.

    ``sample`` is the output of :func:`build_training_sample`.
    """

    def add_cue_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches):
            tokens = Tokens.of(block["text"])
            cues = block["cues"].flatten().to_numpy().view(np.uint64)
            toxic_mask = block["toxic"].to_numpy(zero_copy_only=False)[tokens.row]
            toxic_mask[toxic_mask] = np.isin(
                np.stack(hash_word_forms(tokens))[:, toxic_mask], cues
            ).any(axis=0)
            yield block.drop_columns("cues").append_column(
                "spans", tokens.spans(toxic_mask)
            )

    cues = materialize(_find_cues(sample))
    cue_matches = _count_word_forms(sample.filter("toxic")).join(
        broadcast_if_few(cues), "form", "left_semi"
    )
    cues_by_document = cue_matches.groupBy("doc_id").agg(
        F.collect_list("form").alias("cues")
    )
    docs_with_cues = sample.join(cues_by_document, "doc_id", "left").select(
        "text", "toxic", "cues"
    )
    return materialize(
        docs_with_cues.mapInArrow(
            add_cue_spans, f"text string, toxic boolean, spans {SPANS_TYPE}"
        )
    )


def _count_word_forms(sample: DataFrame) -> DataFrame:
    """Count the occurrences of each word ``form`` per document."""

    def count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches):
            tokens = Tokens.of(block["text"])
            forms = hash_word_forms(tokens)
            occurrences = pa.table(
                {
                    "form": np.concatenate(forms).view(np.int64),
                    "row": np.tile(tokens.row, len(forms)),
                }
            )
            form, row, counts = (
                occurrences.group_by(["form", "row"], use_threads=False)
                .aggregate([([], "count_all")])
                .columns
            )
            doc_columns = {name: block[name].take(row) for name in ("doc_id", "toxic")}
            yield from pa.table(
                {**doc_columns, "form": form, "uses": counts}
            ).to_batches()

    docs = sample.select(F.col("doc_id").cast("long"), "toxic", "text")
    return docs.mapInArrow(
        count_forms, "doc_id long, toxic boolean, form long, uses long"
    )


def _find_cues(sample: DataFrame) -> DataFrame:
    """Return each word ``form`` that meets the precision, document count and log-likelihood ratio thresholds."""

    def sum_by_label(value: Column) -> list[Column]:
        return [
            F.sum(F.when(F.col("toxic") == label, value).otherwise(0))
            for label in (True, False)
        ]

    toxic_size, non_toxic_size = (
        1 + (size or 0) for size in sample.agg(*sum_by_label(F.length("text"))).first()
    )
    base_rate = toxic_size / (toxic_size + non_toxic_size)
    toxic_count, non_toxic_count = sum_by_label(
        F.least("uses", F.lit(MAX_VOTES_PER_DOCUMENT))
    )
    precision = toxic_count / (toxic_count + non_toxic_count)
    # Log-likelihood ratio of the form's toxic rate against the base rate of all text.
    evidence = F.zeroifnull(toxic_count * F.log(precision / base_rate))
    evidence += F.zeroifnull(non_toxic_count * F.log((1 - precision) / (1 - base_rate)))
    is_candidate = (precision >= MIN_CUE_PRECISION) & (
        F.count_if("toxic") >= MIN_CUE_DOCUMENTS
    )
    scored_forms = (
        _count_word_forms(sample)
        .groupBy("form")
        .agg(F.when(is_candidate, evidence).alias("evidence"))
    )
    return scored_forms.filter(F.col("evidence") >= MIN_CUE_EVIDENCE).select("form")
