"""Corpus table readers and helpers for joining results back to documents with minimal text shuffling.

Operators never see a document's other columns: :func:`with_document_key` packs the whole row into
one struct, so input column names cannot collide with intermediate columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adloom.files import HadoopDirectory
from adloom.operators.keyed import KeyBitmap, filter_by_keys, split_by_key
from adloom.sources.tables import get_table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

DOCUMENT_KEY = ["id", "variant"]
DOCUMENT_KEY_SCHEMA = "id long, variant long"

MAX_BROADCAST_BYTES = 48 << 20

# Size estimates used to decide whether findings can be broadcast.
_ROW_BYTES, _SPAN_BYTES, _NUMBER_BYTES = 80, 32, 4
_NULL_ID_SENTINEL = 2**63 - 1
_SMALL_TABLE_BYTES_PER_CORE = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema from a Parquet file or directory."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a small file-backed table that has fewer files than cores. Return other tables unchanged."""
    spark = table.sparkSession
    files = table.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        0 < len(files) < cores
        and sum(HadoopDirectory(spark, file).size() for file in files)
        < cores * _SMALL_TABLE_BYTES_PER_CORE
    ):
        return table.repartition(cores)
    return table


def read_high_quality_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` and ``text`` of documents whose ``quality`` label is 1."""
    return _read_texts_by_quality(spark, data_dir, 1)


def read_low_quality_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` and ``text`` of documents whose ``quality`` label is 0."""
    return _read_texts_by_quality(spark, data_dir, 0)


def _read_texts_by_quality(
    spark: SparkSession, data_dir: str, quality: int
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        F.col("doc_id").isNotNull()
    )
    docs = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    return split_documents(
        docs.select("doc_id", "text"), labels.filter(F.col("quality") == quality)
    )[0]


def encode_doc_id() -> Column:
    """Encode ``doc_id`` as a non-null join key. Null ids map to a sentinel that sorts last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))


def decode_doc_id(encoded_id: Column | str) -> Column:
    """Map the sentinel back to null, reversing :func:`encode_doc_id`."""
    return F.nullif(encoded_id, F.lit(_NULL_ID_SENTINEL))


def seeded_document_hash(seed: int) -> Column:
    """Return a deterministic 64-bit hash of the seed and ``doc_id``, falling back to the text if the id is null."""
    return F.xxhash64(
        F.lit(seed), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct and add a :data:`DOCUMENT_KEY` unique to its id and text.

    ``variant`` distinguishes and orders different texts with the same id. If a count shows that the
    ids are unique, it is a constant and adds no shuffle cost.
    """
    n_rows, n_ids = docs.agg(F.count("*"), F.count_distinct(encode_doc_id())).first()
    variant = F.lit(0).cast("long") if n_rows == n_ids else F.xxhash64("text")
    return docs.select(
        encode_doc_id().alias("id"),
        variant.alias("variant"),
        F.struct("*").alias("row"),
    )


def join_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join the output of :func:`with_document_key` to materialized ``findings``.

    ``findings`` holds one array of numbers or spans per :data:`DOCUMENT_KEY`. If its estimated size
    is small enough, it is broadcast and no text is shuffled. Otherwise only documents with findings
    are shuffled, provided a key bitmap can be built to select them.
    """
    (array_field,) = findings.drop(*DOCUMENT_KEY).schema
    entry_bytes = (
        _SPAN_BYTES
        if isinstance(array_field.dataType.elementType, StructType)
        else _NUMBER_BYTES
    )
    total_bytes = findings.agg(
        F.sum(_ROW_BYTES + entry_bytes * F.array_size(array_field.name).cast("long"))
    ).first()[0]
    if (total_bytes or 0) <= MAX_BROADCAST_BYTES:
        return documents.join(F.broadcast(findings), DOCUMENT_KEY, "left")
    if bitmap := KeyBitmap.of(findings, "id"):
        matched = bitmap.filter(documents).join(findings, DOCUMENT_KEY, "left")
        return matched.unionByName(
            bitmap.filter(documents, "left_anti"), allowMissingColumns=True
        )
    return documents.join(findings, DOCUMENT_KEY, "left")


def join_candidate_documents(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Inner join the output of :func:`with_document_key` to materialized ``candidates``.

    The candidate set grows with the corpus. Documents are prefiltered so that only candidate text is shuffled.
    """
    return filter_by_keys(documents, candidates, "id").join(candidates, DOCUMENT_KEY)


def split_documents(docs: DataFrame, doc_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` is in ``doc_ids`` and all other rows. Matching is null-safe."""
    packed = docs.select(encode_doc_id().alias("id"), F.struct("*").alias("row"))
    matched, unmatched = split_by_key(
        packed, doc_ids.select(encode_doc_id().alias("id")), "id"
    )
    return matched.select("row.*"), unmatched.select("row.*")


def exclude_documents(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is in ``unwanted``, preserving all columns."""
    return split_documents(docs, unwanted)[1]


def restore_document_columns(documents: DataFrame, **results: Column) -> DataFrame:
    """Unpack the columns packed by :func:`with_document_key`, replacing or appending those in ``results``."""
    row = F.col("row")
    for name in results:
        row = row.withField(name, F.col(name))
    computed = documents.select(
        "row", *[result.alias(name) for name, result in results.items()]
    )
    return computed.select(row.alias("row")).select("row.*")
