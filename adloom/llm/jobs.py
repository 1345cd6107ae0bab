"""Corpus jobs. Each takes a SparkSession and the corpus data directory, and returns one row per document or page."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.llm import (
    decontamination,
    host_rules,
    importance,
    line_dedup,
    mixing,
    sentence_dedup,
    simhash,
    suffix_dedup,
    toxicity,
    url_filter,
)
from adloom.llm.corpus import (
    repartition_if_small,
    read_corpus_table,
    read_low_quality_texts,
    read_high_quality_texts,
)
from adloom.llm.expressions import null_to_empty, total_span_length


def host_quality_verdicts(
    spark: SparkSession, data_dir: str, max_host_failure_rate: float = 0.5
) -> DataFrame:
    """Apply the quality rules to every document, and drop all documents of sources that mostly fail them."""
    rules = host_rules.QualityRules(max_host_failure_rate=max_host_failure_rate)
    return host_rules.apply_host_rules(
        _read_documents(spark, data_dir), "source", rules
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item, allowing for a few substituted words."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(
        _read_documents(spark, data_dir), benchmark
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.3,
    max_training_documents: int = toxicity.MAX_TRAINING_DOCUMENTS,
) -> DataFrame:
    """Score every document for toxicity and locate the toxic spans. A quarter of the labels is held out."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_holdout())
    scored = toxicity.fit_from_document_labels(
        docs, labels, max_training_documents
    ).score(docs, threshold)
    offsets = F.array_join(
        F.transform("spans", lambda span: F.concat_ws("-", span.start, span.end)), ","
    )
    return scored.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        "predicted",
        "toxic_tokens",
        offsets.alias("offsets"),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    block: Sequence[str] = ("net/", "example.com/de/"),
    allow: Sequence[str] = ("example.net/en/", "org/fr/"),
    redirects: str | None = None,
) -> DataFrame:
    """Allow or block each page based on its URL and alias URLs, optionally using a Parquet table of redirects."""
    pages = repartition_if_small(read_corpus_table(spark, data_dir, "pages"))
    rules = url_filter.build_rule_table(spark, block, allow)
    return url_filter.apply_url_rules(
        pages, rules, spark.read.parquet(redirects) if redirects else None
    )


def quality_resampling(
    spark: SparkSession, data_dir: str, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Weight each document by its similarity to those labelled high quality, and sample by those weights."""
    target = read_high_quality_texts(spark, data_dir)
    unwanted = read_low_quality_texts(spark, data_dir)
    return importance.resample_by_importance(
        _read_documents(spark, data_dir), target, k, seed, unwanted
    )


def shared_line_removal(
    spark: SparkSession, data_dir: str, min_length: int = 10
) -> DataFrame:
    """Remove lines that also occur in an earlier document. Return counts and a hash of the remaining text."""
    cleaned = line_dedup.remove_shared_lines(
        _read_documents(spark, data_dir).select("doc_id", "text"), min_length
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _digest(null_to_empty("text"))
    )


def repeated_byte_removal(
    spark: SparkSession, data_dir: str, min_length: int = 100
) -> DataFrame:
    """Remove long byte sequences that also occur earlier in the corpus. Return counts and a hash of the remaining bytes."""
    cleaned = suffix_dedup.remove_repeated_bytes(
        _read_documents(spark, data_dir), min_length
    )
    return cleaned.select(
        "doc_id", "n_bytes", *_removal_totals(), _digest(F.col("kept"))
    )


def repeated_sentence_removal(
    spark: SparkSession, data_dir: str, sentences: int = 3
) -> DataFrame:
    """Remove sentence runs that also occur earlier in the corpus. Return counts and a hash of the remaining text."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    cleaned = sentence_dedup.remove_repeated_sentences(
        docs, sentence_dedup.SentenceRunConfig(sentences)
    )
    n_bytes = (
        F.octet_length(null_to_empty("text")) + total_span_length(F.col("removed"))
    ).alias("n_bytes")
    return cleaned.select(
        "doc_id", n_bytes, *_removal_totals(), _digest(null_to_empty("text"))
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] | Sequence[float] = mixing.DEFAULT_WEIGHTS,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Plan each document's repetition count in a data mixture. Weights are keyed by source or assigned round-robin."""
    weighting = (
        mixing.named_weights(weights)
        if isinstance(weights, Mapping)
        else mixing.round_robin_weights(weights)
    )
    mixture = mixing.plan_mixture(
        _read_documents(spark, data_dir), weighting, budget, max_epochs, seed
    )
    sampled_size = (F.col("size") * F.col("repetitions")).alias("taken")
    return mixture.allocations().select(
        "doc_id", "size", "source_size", "target", sampled_size, "repetitions", "source"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = simhash.assign_simhash_groups(
        _read_documents(spark, data_dir), shingle_words, radius
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def _is_holdout() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _digest(content: Column) -> Column:
    return F.sha2(content, 256).alias("kept_sha256")


def _removal_totals() -> list[Column]:
    return [
        total_span_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
    ]
