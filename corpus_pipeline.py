"""Five-stage pipeline that builds a training data mixture from raw documents.

Each stage reads the previous stage's output and is persisted as Parquet before the next one starts.
All stages process texts without truncation, pass through extra columns regardless of name,
preserve nulls in unused columns, and return empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.llm.corpus import (
    repartition_if_small,
    read_corpus_table,
    read_low_quality_texts,
    read_high_quality_texts,
)
from adloom.llm.decontamination import remove_contaminated
from adloom.llm.importance import keep_resampled
from adloom.llm.line_dedup import remove_shared_lines
from adloom.llm.mixing import DEFAULT_WEIGHTS, round_robin_weights, plan_mixture
from adloom.llm.simhash import remove_near_duplicates
from adloom.sinks.table_store import open_store


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents similar to the high-quality examples using importance resampling.

    Null and empty texts are dropped. Ties are broken by the smaller id. Rows that share an id,
    including a null id, are kept only if all of them are sampled.
    """
    high_quality_texts = read_high_quality_texts(spark, sf_dir)
    low_quality_texts = read_low_quality_texts(spark, sf_dir)
    return keep_resampled(
        repartition_if_small(docs), high_quality_texts, unwanted=low_quality_texts
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in an earlier document and recompute ``n_chars``.

    No rows are dropped, and null and empty texts are unchanged. Rows that share an id are treated as
    one document. Rows with a null id also form one document, which is ordered last.
    """
    deduplicated = remove_shared_lines(repartition_if_small(docs), with_counts=False)
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each SimHash group.

    Texts that are null or have no remaining words form one group. Null ids sort last, and exactly
    one row is kept among duplicate or tied rows.
    """
    return remove_near_duplicates(repartition_if_small(docs), shingle_words=3, radius=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item.

    Null and empty texts are kept. Rows that share an id, including a null id, are kept or dropped together.
    """
    return remove_contaminated(
        repartition_if_small(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, numbering each copy in ``repetition``.

    An existing ``repetition`` column is overwritten. Null is treated as its own source, null and empty
    texts count as zero words, and rows with the same source and id get the same number of copies.
    """
    docs = repartition_if_small(docs)
    return plan_mixture(docs, round_robin_weights(DEFAULT_WEIGHTS)).sample(docs)


STAGES = [
    ("quality_classifier", select_by_quality),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mixture.

    Each stage writes a table with the stage's name to ``output_dir``. Rerunning with the same
    directory resumes at the first stage without an output table.
    """
    store = open_store(spark, output_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in store:
            store.replace(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs
