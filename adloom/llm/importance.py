"""Quality-based data selection by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two generative models of hashed unigrams and bigrams are fitted, one on text of the target
quality and one on the full raw corpus. A document's importance weight is its likelihood ratio
under the two models. Adding Gumbel noise to the log weights and taking the top k samples k
documents without replacement, in proportion to those weights.

Both models are fitted on deduplicated texts, so duplicating a text affects no weight, including its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.llm.blocks import Tokens, mark_run_starts, hash_pairs, split_batches
from adloom.llm.corpus import split_documents, exclude_documents
from adloom.operators.ordered import with_row_number
from adloom.workspace import materialize, materialized, create_scratch_folder

BUCKETS = 1 << 16
PASSAGE_NGRAMS = 256
MIN_RATIO_TO_TYPICAL = 0.75

_PRIOR_COUNT = 5.0
_SCORE_DECIMALS = 3


def _ngram_buckets(tokens: Tokens, n_buckets: int) -> np.ndarray:
    """Return two rows of hash bucket indices: one for each token and one for the bigram ending at it.

    All bigrams of two identical tokens share one bucket, since repetition is the same signal for any word.
    """
    unigrams = tokens.hashes()
    prev_unigrams = np.where(mark_run_starts(tokens.row), 0, np.roll(unigrams, 1))
    bigrams = np.where(
        prev_unigrams == unigrams, 0, hash_pairs(prev_unigrams, unigrams)
    )
    return (np.stack([unigrams, bigrams]) % n_buckets).astype(np.intp)


def count_ngrams(texts: DataFrame, n_buckets: int = BUCKETS) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts. Tokens are words and runs of punctuation."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for block in split_batches(batches):
            ngrams = _ngram_buckets(Tokens.of(block["text"], marks=True), n_buckets)
            counts += np.bincount(ngrams.ravel(), minlength=n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), n_buckets
    )


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with a null ``doc_id``.

    If the input has ids, only texts with a duplicate hash are shuffled.
    """
    if "doc_id" in docs.columns:
        with materialized(
            docs.select("doc_id", F.xxhash64("text").alias("hash"))
        ) as hashes:
            duplicate_hashes = materialize(
                hashes.groupBy("hash").count().filter("count > 1")
            )
            duplicate_ids = materialize(
                hashes.join(duplicate_hashes, "hash").select("doc_id")
            )
        duplicate_docs, unique_docs = split_documents(
            docs.select("doc_id", "text"), duplicate_ids
        )
        texts = unique_docs.select("text").union(
            duplicate_docs.select("text").distinct()
        )
    else:
        texts = docs.select("text").distinct()
    return texts.withColumn("doc_id", F.lit(None).cast("long"))


@dataclass(frozen=True)
class NgramModels:
    """Per-bucket n-gram counts for the target texts and the raw corpus."""

    target_counts: np.ndarray
    raw_counts: np.ndarray

    @classmethod
    def fit(
        cls, target: DataFrame, raw: DataFrame, n_buckets: int = BUCKETS
    ) -> NgramModels:
        return cls(
            count_ngrams(target, n_buckets),
            count_ngrams(raw, n_buckets) + 1 / n_buckets,
        )

    def log_ratios(self) -> np.ndarray:
        """Return the log ratio of target probability to raw probability for each bucket.

        The target model is smoothed towards the raw model, so low-count buckets have a ratio near 1.
        """
        raw_probs = self.raw_counts / self.raw_counts.sum()
        ratios = _smoothed_ratio(
            self.target_counts, raw_probs * self.target_counts.sum()
        )
        return np.log(ratios / (raw_probs @ ratios))

    def own_lift(
        self, ngrams: np.ndarray, rows: np.ndarray, in_target: bool, in_raw: bool
    ) -> np.ndarray:
        """Return how much each n-gram's log ratio would drop if its text were counted only in the raw model."""
        _, inverse, pair_counts = np.unique(
            rows * len(self.raw_counts) + ngrams,
            return_inverse=True,
            return_counts=True,
        )
        doc_counts = pair_counts[inverse].reshape(ngrams.shape)
        doc_total = len(ngrams) * np.bincount(rows)[rows]

        def compute_ratios(remove_from_target: bool, add_to_raw: bool) -> np.ndarray:
            raw_probs = (self.raw_counts[ngrams] + add_to_raw * doc_counts) / (
                self.raw_counts.sum() + add_to_raw * doc_total
            )
            target_total = self.target_counts.sum() - remove_from_target * doc_total
            return _smoothed_ratio(
                self.target_counts[ngrams] - remove_from_target * doc_counts,
                raw_probs * target_total,
            )

        return np.log(
            compute_ratios(remove_from_target=False, add_to_raw=False)
            / compute_ratios(remove_from_target=in_target, add_to_raw=not in_raw)
        )


def _smoothed_ratio(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return (observed + _PRIOR_COUNT) / (expected + _PRIOR_COUNT)


def compute_importance_weights(
    docs: DataFrame, models: NgramModels, in_target: bool = False, in_raw: bool = True
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_ngrams``, ``mean_log_ratio`` and ``log_weight``. Does not shuffle.

    Weights are normalized to a length of :data:`PASSAGE_NGRAMS` n-grams. Otherwise length would dominate
    quality, and a few words of junk would rank above a long text that is only slightly unusual.
    ``in_target`` and ``in_raw`` indicate which models were fitted on these texts. Each text is scored
    as if it were counted only in the raw model.
    """
    log_ratios = models.log_ratios()

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches):
            tokens = Tokens.of(block["text"], marks=True)
            ngrams = _ngram_buckets(tokens, len(log_ratios))
            ratios = log_ratios[ngrams]
            if in_target or not in_raw:
                ratios -= models.own_lift(ngrams, tokens.row, in_target, in_raw)
            n_ngrams = len(ratios) * np.bincount(tokens.row, minlength=len(block))
            totals = np.bincount(tokens.row, ratios.sum(axis=0), len(block)).astype(
                np.float64
            )
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "n_ngrams": n_ngrams, "total": totals}
            )

    mean_log_ratio = F.try_divide("total", "n_ngrams")
    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(score_partition, "doc_id long, n_ngrams long, total double")
        .withColumns(
            {
                "mean_log_ratio": mean_log_ratio,
                "log_weight": mean_log_ratio * PASSAGE_NGRAMS,
            }
        )
        .drop("total")
    )


def _compute_weights_as_unlabelled(
    texts: DataFrame, docs: DataFrame, models: NgramModels, in_target: bool
) -> DataFrame:
    """Compute weights for labelled ``texts`` as if each were an unlabelled document in ``docs``."""
    text_hash = F.xxhash64("text")
    unmatched_hashes = materialize(
        texts.select(text_hash.alias("hash")).subtract(
            docs.select(text_hash).distinct()
        )
    )
    if unmatched_hashes.isEmpty():
        return compute_importance_weights(texts, models, in_target)
    matched, unmatched = (
        texts.join(unmatched_hashes, text_hash == F.col("hash"), how)
        for how in ("left_anti", "left_semi")
    )
    return compute_importance_weights(matched, models, in_target).union(
        compute_importance_weights(unmatched, models, in_target, in_raw=False)
    )


def fit_score_threshold(positives: DataFrame, negatives: DataFrame) -> float:
    """Fit the minimum ``mean_log_ratio`` for high-quality text from scored ``positives`` and ``negatives``.

    The threshold is the midpoint between adjacent scores, below the median positive score, that minimizes
    misclassifications. Ties go to the lowest threshold. If no negatives can be separated, it falls back to
    :data:`MIN_RATIO_TO_TYPICAL` times the median positive ratio, in log space. Scores are aggregated into
    narrow bins, so little data is collected to the driver regardless of input size.
    """
    labelled = positives.withColumn("good", F.lit(True)).union(
        negatives.withColumn("good", F.lit(False))
    )
    bins = labelled.groupBy(F.round("mean_log_ratio", _SCORE_DECIMALS).alias("score"))
    histogram = (
        bins.agg(F.count_if("good"), F.count_if(~F.col("good")))
        .toArrow()
        .drop_null()
        .sort_by("score")
    )
    scores, n_positive, n_negative = (column.to_numpy() for column in histogram.columns)
    if not n_positive.any():
        return log(MIN_RATIO_TO_TYPICAL)
    median_index = np.searchsorted(np.cumsum(n_positive), n_positive.sum() / 2)
    gains = np.cumsum(n_negative - n_positive)[:median_index]
    if gains.max(initial=0) > 0:
        return float(scores[gains.argmax() :][:2].mean())
    return float(scores[median_index] + log(MIN_RATIO_TO_TYPICAL))


def gumbel_top_k(weighted: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add a ``rank`` by ``log_weight`` plus Gumbel noise, and flag the top ``k`` rows as ``kept``.

    The noise depends only on the seed and ``doc_id``, so it is deterministic across task retries.
    Ranks are exact and computed with range partitioning, so ``k`` can cover most of the corpus.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2**52
    perturbed = weighted.withColumn(
        "noisy_weight", F.col("log_weight") - F.log(-F.log(uniform))
    )
    ranked = with_row_number(
        perturbed,
        [],
        [F.desc_nulls_last("noisy_weight"), F.asc_nulls_last("doc_id")],
        "rank",
    )
    return ranked.drop("noisy_weight").withColumn("kept", F.col("rank") <= k)


def resample_by_importance(
    docs: DataFrame,
    target: DataFrame,
    k: int | None = None,
    seed: int = 0,
    unwanted: DataFrame | None = None,
) -> DataFrame:
    """Sample ``k`` documents that resemble the ``target`` texts. Return every row's weight, rank and ``kept`` flag.

    By default ``k`` is the number of documents that meet the threshold :func:`fit_score_threshold` fits
    on the ``target`` and ``unwanted`` texts, so the sample is as large as the high-quality part of the
    corpus. To fit the threshold, each of those texts is scored as if it were an unlabelled document.

    A text that is null or has no tokens gets a null weight and ranks last. Long texts are not truncated.
    Ties are broken by ascending id, nulls last. Each input row produces one output row with its own
    rank, even if its id is duplicated or null. Other columns are ignored. Empty input returns no
    rows, and an empty target makes all weights equal.
    """
    with create_scratch_folder(docs.sparkSession) as scratch_dir:
        target = materialize(deduplicate_texts(target), scratch_dir)
        models = NgramModels.fit(target, deduplicate_texts(docs))
        weighted = materialize(compute_importance_weights(docs, models))
        if k is None:
            unwanted = (
                target.limit(0)
                if unwanted is None
                else materialize(deduplicate_texts(unwanted), scratch_dir)
            )
            positives = _compute_weights_as_unlabelled(
                target, docs, models, in_target=True
            )
            negatives = _compute_weights_as_unlabelled(
                unwanted, docs, models, in_target=False
            )
            k = weighted.filter(
                F.col("mean_log_ratio") >= fit_score_threshold(positives, negatives)
            ).count()
    return gumbel_top_k(weighted, k, seed).select(
        "doc_id", "kept", "rank", *weighted.drop("doc_id").columns
    )


def keep_resampled(
    docs: DataFrame,
    target: DataFrame,
    k: int | None = None,
    seed: int = 0,
    unwanted: DataFrame | None = None,
) -> DataFrame:
    """Return the documents sampled by :func:`resample_by_importance`, preserving all columns.

    Rows with the same id, including null, are kept only if all of them are sampled.
    """
    rejected_ids = (
        resample_by_importance(docs, target, k, seed, unwanted)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return exclude_documents(docs, materialize(rejected_ids))
