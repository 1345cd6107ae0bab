"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (Pagh, 2016).

A covering family is a set of bit masks such that, for any ``radius`` bits, some mask excludes them all.
Two fingerprints within that Hamming distance therefore agree under some mask and share a bucket.
Unlike bit-sampling LSH, this has no false negatives.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import cycle, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.files import TempDirectory
from adloom.llm.blocks import split_batches
from adloom.llm.components import connected_components
from adloom.llm.corpus import (
    DOCUMENT_KEY,
    encode_doc_id,
    with_document_key,
    decode_doc_id,
)
from adloom.llm.expressions import null_to_empty
from adloom.operators.keyed import broadcast_if_few, filter_by_keys, top_n_per_key
from adloom.workspace import materialize, create_scratch_folder

HASH_SEED = 42
MAX_BUCKET_SIZE = 1024

_ALL_BITS = -1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed 64-bit integer. Each bit is set if it is set in over half the shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *[words[i:] for i in range(min(shingle_words, len(words)))], strict=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def covering_masks(bits: int, radius: int) -> list[int]:
    """Return signed 64-bit submasks of ``bits`` such that, for any ``radius`` bits, some mask excludes them all.

    Each bit is labelled with a non-zero binary vector of length ``radius + 1``. The mask for vector v
    contains the bits whose label is not orthogonal to v, and any ``radius`` labels are orthogonal to some v.
    """
    vectors = range(1, 2 ** (radius + 1))
    bit_values = [
        value
        for position in range(64)
        if bits & (value := 1 << position if position < 63 else -(1 << 63))
    ]
    # Assign the unit vectors first so that no mask is empty as long as there are more bits than the radius.
    labelled_bits = list(zip(bit_values, cycle(sorted(vectors, key=int.bit_count))))
    return [
        sum(value for value, label in labelled_bits if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def assign_simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. Text is
    ASCII-lowercased and split on ASCII whitespace. ``max_bucket`` limits the number of fingerprints
    compared within one bucket and does not affect the result.

    A text shorter than ``shingle_words`` is a single shingle. Null and blank texts have fingerprint 0 and
    are grouped normally. Texts are never truncated, and tied bits are 0. Each input row produces one output
    row, grouped by its own text even if its id is duplicated. Null ids sort last, so ``component_id`` is null
    only if every id in the group is null. Other columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(encode_doc_id().alias("id"), "text")
    return _with_simhash_groups(texts, shingle_words, radius, max_bucket).select(
        decode_doc_id("id").alias("doc_id"),
        "fingerprint",
        decode_doc_id("leader.id").alias("component_id"),
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`assign_simhash_groups`, with all its columns.

    Ties between rows with equal or null ids are broken by text hash, then by the other columns.
    """
    documents = with_document_key(docs)
    grouped = _with_simhash_groups(
        documents.select(*DOCUMENT_KEY, "row.text"),
        shingle_words,
        radius,
        MAX_BUCKET_SIZE,
    )
    is_representative = F.struct(*DOCUMENT_KEY) == F.col("leader")
    ids = grouped.groupBy("id").agg(
        F.bool_or(is_representative).alias("leads"), F.count("*").alias("rows")
    )
    ids = materialize(ids.filter("leads"))
    deduplicated = filter_by_keys(documents, ids.filter(F.col("rows") == 1), "id")
    if not (duplicate_ids := ids.filter(F.col("rows") > 1)).isEmpty():
        tied_rows = filter_by_keys(documents, duplicate_ids, "id").join(
            grouped.filter(is_representative), DOCUMENT_KEY, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            top_n_per_key(
                tied_rows, DOCUMENT_KEY, [F.col("row").cast("string")], 1
            ).drop("rank")
        )
    return deduplicated.select("row.*")


def _with_simhash_groups(
    texts: DataFrame, shingle_words: int, radius: int, max_bucket: int
) -> DataFrame:
    """Replace ``text`` with its ``fingerprint``. The other columns form a key, and ``leader`` is each group's smallest key."""
    if shingle_words < 1 or radius < 0 or max_bucket < 2**radius:
        raise ValueError(
            "shingle_words must be positive, radius not negative, and max_bucket at least 2 ** radius"
        )

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            fingerprints = [
                fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    keys = texts.drop("text")
    key = F.struct(*keys.columns)
    binary_texts = texts.withColumn("text", null_to_empty("text").cast("binary"))
    fingerprints = materialize(
        binary_texts.mapInArrow(
            add_fingerprints, f"{keys.schema.toDDL()}, fingerprint long"
        )
    )
    with create_scratch_folder(texts.sparkSession) as scratch_dir:
        # Deduplicate by fingerprint so that all copies of a text are searched only once.
        aggregates = F.min(key).alias("first"), F.count("*").alias("rows")
        distinct_fingerprints = materialize(
            fingerprints.groupBy("fingerprint").agg(*aggregates), scratch_dir
        )
        components = connected_components(
            _find_near_duplicate_edges(
                distinct_fingerprints.drop("rows"), radius, max_bucket, scratch_dir
            )
        )
        representatives = components.select(
            "node.fingerprint", F.col("component.first").alias("leader")
        )
        groups = materialize(
            distinct_fingerprints.join(
                broadcast_if_few(representatives), "fingerprint", "left"
            )
            .filter(F.col("leader").isNotNull() | (F.col("rows") > 1))
            .select("fingerprint", F.coalesce("leader", "first").alias("leader"))
        )
    return fingerprints.join(
        broadcast_if_few(groups), "fingerprint", "left"
    ).withColumn("leader", F.coalesce("leader", key))


def _find_near_duplicate_edges(
    nodes: DataFrame, radius: int, max_bucket: int, scratch_dir: TempDirectory
) -> DataFrame:
    """Return enough edges to connect all (``first``, ``fingerprint``) nodes within Hamming distance ``radius``.

    A bucket holds the fingerprints that agree outside its ``free`` bits. An oversized bucket is split
    using a covering family over those bits alone. This roughly halves the free bits, and a bucket with
    f free bits holds at most 2 ** f fingerprints, so a few iterations always suffice.
    """
    spark = nodes.sparkSession
    bucket_cols = ["free", "fixed"]
    node = F.struct("first", "fingerprint")
    pending = nodes.withColumn("free", F.lit(_ALL_BITS).cast("long"))
    free_bits = [_ALL_BITS]
    edges = nodes.select(node.alias("source"), node.alias("target")).limit(0)
    while free_bits:
        entries = pending.withColumn(
            "free", F.explode(_remaining_free_bits(free_bits, radius))
        )
        entries = entries.withColumn(
            "fixed", F.col("fingerprint").bitwiseAND(F.bitwise_not("free"))
        )
        bucket_sizes = materialize(
            entries.groupBy(*bucket_cols).count().filter(F.col("count") > 1),
            scratch_dir,
        )
        candidates = materialize(
            entries.join(broadcast_if_few(bucket_sizes), bucket_cols), scratch_dir
        )
        within_limit = F.col("count") <= max_bucket
        buckets = (
            candidates.filter(within_limit)
            .groupBy(*bucket_cols)
            .agg(F.sort_array(F.collect_list(node)).alias("members"))
        )
        edges = edges.union(
            buckets.select("members").mapInArrow(
                lambda batches: _build_spanning_forests(batches, radius), edges.schema
            )
        )
        pending = candidates.filter(~within_limit).select("free", *nodes.columns)
        free_bits = (
            bucket_sizes.filter(~within_limit).agg(F.collect_set("free")).first()[0]
        )
    return edges


def _remaining_free_bits(free_bits: list[int], radius: int) -> Column:
    """Return the bits left free by each covering mask of a row's ``free`` value, which must be in ``free_bits``."""
    families = {
        bits: sorted({bits & ~mask for mask in covering_masks(bits, radius)})
        for bits in free_bits
    }
    return F.from_json(F.lit(json.dumps(families)), "map<string, array<long>>")[
        F.col("free").cast("string")
    ]


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Link each member to the first in its connected component within the bucket, yielding fewer edges than members."""
    for batch in batches:
        members = batch["members"].flatten()
        offsets = batch["members"].offsets.to_numpy()
        fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
        labels = np.arange(len(members))
        for start, end in pairwise(offsets - offsets[0]):
            adjacency = (
                np.bitwise_count(
                    fingerprints[start:end, None] ^ fingerprints[start:end]
                )
                <= radius
            )
            bucket_labels = labels[start:end]
            while (
                (
                    min_labels := np.where(
                        adjacency, bucket_labels, bucket_labels[:, None]
                    ).min(axis=1)
                )
                < bucket_labels
            ).any():
                bucket_labels[:] = min_labels
        non_roots = np.flatnonzero(labels < np.arange(len(members)))
        yield pa.record_batch(
            {
                "source": members.take(non_roots),
                "target": members.take(labels[non_roots]),
            }
        )
