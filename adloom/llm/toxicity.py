"""Toxic span detection and document scoring with a linear-chain conditional random field.

The tagger is fitted to a bounded sample of labelled tokens drawn in Spark. It then runs over the
full text of every document without a shuffle. The tokens' marginal probabilities determine the
toxic spans, and the score is computed from their sum and the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.llm.blocks import (
    SPANS_TYPE,
    Tokens,
    mark_run_starts,
    hash_pairs,
    split_batches,
)
from adloom.llm.crf import LinearChainCRF, fit_crf, minimize_rprop
from adloom.llm.token_labels import (
    STEM_BYTES,
    label_tokens,
    build_training_sample,
    hash_word_forms,
)

MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_WINDOWS = 30_000
WINDOW_TOKENS = 16
N_FEATURES = 1 << 20

_N_TEMPLATES = len(STEM_BYTES) + 4
_PENALTY = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A token ``tagger``, and the logistic ``calibration`` that turns its marginals into a document's score."""

    tagger: LinearChainCRF
    calibration: tuple[float, ...]

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` from 0 to 1, ``predicted`` label and toxic ``spans``.

        Spans are character offsets of token runs with a toxic probability above 0.5. The score depends
        only on the text and is capped at ``toxic_tokens``, the expected number of toxic tokens.

        Null or empty text scores 0. Each text is tagged as one sequence, regardless of length. The
        threshold is inclusive. Every input row produces one output row, even with a duplicate or null id.
        Other columns are ignored, and empty input produces empty output.
        """
        log_odds = sum(
            weight * feature
            for weight, feature in zip(
                self.calibration, _document_features(), strict=True
            )
        )
        score = F.least(1 / (1 + F.exp(-log_odds)), F.col("toxic_tokens"))
        predicted = (score >= threshold).cast("int")
        tagged = _tag_tokens(docs.select("doc_id", "text"), self.tagger)
        return tagged.select(
            "doc_id",
            score.alias("score"),
            predicted.alias("predicted"),
            "toxic_tokens",
            "spans",
        )


def fit_from_document_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_windows: int = MAX_TRAINING_WINDOWS,
) -> ToxicityModel:
    """Fit a model to at most ``max_documents`` of the documents that ``labels`` marks as ``toxic`` 1 or 0.

    Label rows containing nulls are ignored, and the toxic label takes precedence in a conflict.
    Without toxic examples, the model predicts nothing as toxic.
    """
    return fit_from_spans(
        label_tokens(build_training_sample(docs, labels, max_documents)),
        max_documents,
        max_windows,
    )


def fit_from_spans(
    labelled_docs: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_windows: int = MAX_TRAINING_WINDOWS,
) -> ToxicityModel:
    """Fit a model to texts with a boolean ``toxic`` and the character ``spans`` of their toxic tokens.

    The tagger trains on at most ``max_windows`` importance-weighted windows of :data:`WINDOW_TOKENS` tokens.
    Up to half of that limit goes to windows with a toxic token. Calibration uses at most ``max_documents``.
    """
    windows = _sample_windows(labelled_docs, max_windows)
    lengths = pc.list_value_length(windows["tags"]).to_numpy()
    features, tags = (
        pc.list_flatten(windows[name]).to_numpy() for name in ("features", "tags")
    )
    is_window_start = mark_run_starts(np.repeat(np.arange(len(windows)), lengths))
    sample_weights = np.repeat(windows["importance"].to_numpy(), lengths)
    tagger = fit_crf(
        features.reshape(-1, _N_TEMPLATES).T,
        is_window_start,
        tags,
        sample_weights,
        N_FEATURES,
        _PENALTY,
    )

    examples = labelled_docs.filter(F.col("toxic").isNotNull()).select(
        "toxic", F.xxhash64("text").alias("draw"), "text"
    )
    calibration_sample = (
        _tag_tokens(examples, tagger)
        .orderBy("draw", "toxic")
        .select("toxic", *_document_features())
        .limit(max_documents)
    )
    labels, *doc_features = (
        column.to_numpy() for column in calibration_sample.toArrow().columns
    )
    return ToxicityModel(tagger, _fit_logistic(np.stack(doc_features), labels))


def _extract_token_features(tokens: Tokens) -> np.ndarray:
    """Return hashed feature indices for each token, its prefixes, its suffix and its two neighbours."""
    word, *stems = hash_word_forms(tokens)
    is_doc_start = mark_run_starts(tokens.row)
    prev_word = np.where(is_doc_start, 0, np.roll(word, 1))
    next_word = np.where(np.roll(is_doc_start, -1), 0, np.roll(word, -1))
    templates = [
        word,
        *stems,
        hash_pairs(tokens.suffixes(4), 0),
        hash_pairs(prev_word, 1),
        hash_pairs(next_word, 2),
    ]
    return (np.stack(templates) % N_FEATURES).astype(np.int32)


def _document_features() -> list[Column]:
    """Return the calibration features. Length is included because one toxic token is weaker evidence in a long text."""
    return [F.lit(1.0), F.log1p("toxic_tokens"), F.log1p(F.col("n_tokens") / 1000)]


def _tag_tokens(docs: DataFrame, tagger: LinearChainCRF) -> DataFrame:
    """Replace the ``text`` column with its ``n_tokens``, expected ``toxic_tokens`` and toxic ``spans``."""

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches):
            tokens = Tokens.of(block["text"])
            marginals, _ = tagger.marginals(
                _extract_token_features(tokens), mark_run_starts(tokens.row)
            )
            yield (
                block.drop_columns("text")
                .append_column(
                    "n_tokens", pa.array(np.bincount(tokens.row, minlength=len(block)))
                )
                .append_column(
                    "toxic_tokens",
                    pa.array(
                        np.bincount(tokens.row, marginals, len(block)), pa.float64()
                    ),
                )
                .append_column("spans", tokens.spans(marginals > 0.5))
            )

    schema = f"{docs.drop('text').schema.toDDL()}, n_tokens long, toxic_tokens double, spans {SPANS_TYPE}"
    return docs.mapInArrow(tag_batches, schema)


def _sample_windows(labelled_docs: DataFrame, max_windows: int) -> pa.Table:
    """Downsample toxic and non-toxic windows by content hash, targeting half of ``max_windows`` per class."""

    def split_into_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches):
            tokens = Tokens.of(block["text"])
            positions = np.arange(len(tokens.row)) - np.searchsorted(
                tokens.row, tokens.row
            )
            offsets = np.append(
                np.flatnonzero(positions % WINDOW_TOKENS == 0), len(positions)
            )
            features = pa.ListArray.from_arrays(
                offsets * _N_TEMPLATES, _extract_token_features(tokens).T.ravel()
            )
            tags = pa.ListArray.from_arrays(offsets, tokens.within(block["spans"]))
            yield pa.record_batch({"features": features, "tags": tags})

    texts = labelled_docs.select("text", F.col("spans").cast(SPANS_TYPE))
    windows = texts.mapInArrow(
        split_into_windows, "features array<int>, tags array<boolean>"
    )
    is_toxic = F.array_contains("tags", True)
    counts = windows.agg(F.count_if(is_toxic), F.count_if(~is_toxic)).first()
    toxic_rate, non_toxic_rate = (
        min(1.0, max_windows / 2 / max(count, 1)) for count in counts
    )
    sampling_rate = F.when(is_toxic, toxic_rate).otherwise(non_toxic_rate)
    draw = (
        F.shiftrightunsigned(F.xxhash64("features", "tags"), 11) / 2**53 / sampling_rate
    )
    sample = windows.withColumns(
        {"draw": draw, "importance": toxic_rate / sampling_rate}
    ).filter(F.col("draw") < 1)
    return sample.orderBy("draw").limit(max_windows).toArrow()


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    def gradient(weights: np.ndarray) -> np.ndarray:
        return (
            features @ ((1 + np.tanh(weights @ features / 2)) / 2 - labels)
            + _PENALTY * weights
        )

    return tuple(minimize_rprop(gradient, np.zeros(len(features)), steps=300).tolist())
