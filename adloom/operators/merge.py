"""Merge operations. Each function returns the merged DataFrame without writing to the target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.operators.keyed import join_lookup, latest_per_key, top_n_per_key


def insert_missing(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert source rows whose key is not in the target. Columns missing from the source are set to null."""
    new_rows = join_lookup(source, target.select(*keys).distinct(), keys, "left_anti")
    return target.unionByName(new_rows, allowMissingColumns=True).select(
        *target.columns
    )


def update_existing(
    target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` in matching target rows with the source values, including nulls.

    A duplicate key in the source makes the update ambiguous and fails the job.
    """
    unique_row = F.when(F.count("*") == 1, F.first(F.struct(*columns))).otherwise(
        F.raise_error(
            F.lit(f"the source of an update repeats a key of ({', '.join(keys)})")
        )
    )
    joined = join_lookup(
        target, source.groupBy(*keys).agg(unique_row.alias("_new")), keys
    )
    source_row = F.col("_new")
    updates = {
        name: F.when(source_row.isNotNull(), source_row[name]).otherwise(F.col(name))
        for name in columns
    }
    return joined.withColumns(updates).drop("_new")


def replace_by_key(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    scope: DataFrame | None = None,
) -> DataFrame:
    """Delete all target rows whose key is in ``scope``, then insert the source rows.

    ``scope`` defaults to the source keys. Pass it explicitly to also delete keys that have no new rows.
    """
    keys_to_delete = (source if scope is None else scope).select(*keys).distinct()
    return join_lookup(target, keys_to_delete, keys, "left_anti").unionByName(source)


def upsert_newest(
    target: DataFrame, source: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Upsert the source into the target, keeping the row with the highest ``version`` per key.

    The target row wins ties, so the result is unaffected by replays or load order.
    """
    combined = target.withColumn("_stored", F.lit(True)).unionByName(
        source.withColumn("_stored", F.lit(False))
    )
    return latest_per_key(combined, keys, [*version, "_stored"]).drop("_stored")


def replace_slices(
    target: DataFrame,
    source: DataFrame,
    slice_keys: Sequence[str],
    row_keys: Sequence[str],
    delivery: Sequence[str],
    tie: str,
) -> DataFrame:
    """Keep only the latest ``delivery`` of each slice, deduplicated on ``row_keys`` by the highest ``tie``.

    Unlike an upsert, this deletes rows that are missing from a newer delivery of the slice.
    """
    latest = (
        target.unionByName(source)
        .groupBy(*slice_keys)
        .agg(F.max(F.struct(*delivery)).alias("_newest"))
    )
    merged = upsert_newest(target, source, [*slice_keys, *row_keys], [*delivery, tie])
    return (
        join_lookup(merged, latest, slice_keys)
        .filter(F.struct(*delivery) == F.col("_newest"))
        .drop("_newest")
    )


def upsert_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Upsert with change detection, keeping the target row when the newer source row has the same ``values``.

    Two tracking columns describe the latest delivery of each key: ``last_seen`` holds its
    ``version`` columns, and ``change`` is ``inserted``, ``updated`` or ``unchanged``.
    Source rows that are not newer than ``last_seen`` are ignored.
    """
    if "last_seen" not in target.columns:
        target = target.withColumns(
            {"change": F.lit("inserted"), "last_seen": F.struct(*version)}
        )
    null_tracking_columns = {
        name: F.lit(None).cast(target.schema[name].dataType)
        for name in ("change", "last_seen")
    }
    combined = target.unionByName(source.withColumns(null_tracking_columns))

    # A single shuffle puts each key's target row first, followed by its latest source row.
    # Build the structs afterwards to avoid shuffling the key and version columns twice.
    order = [F.desc_nulls_last(name) for name in ("last_seen", *version)]
    next_row = F.lead(F.struct(*source.columns)).over(
        Window.partitionBy(*keys).orderBy(*order)
    )
    pairs = (
        top_n_per_key(combined, keys, order, 2, "_rank")
        .withColumn("_new", next_row)
        .filter(F.col("_rank") == 1)
    )

    source_row = F.col("_new")
    current_version = F.coalesce("last_seen", F.struct(*version))
    source_version = F.struct(*[source_row[name].alias(name) for name in version])
    is_newer = source_version > current_version
    # Struct comparison is field by field and null-safe.
    has_changed = F.struct(*values) != F.struct(
        *[source_row[name].alias(name) for name in values]
    )
    change_type = F.when(is_newer & has_changed, "updated").when(is_newer, "unchanged")
    merged = pairs.select(
        F.when(is_newer & has_changed, source_row)
        .otherwise(F.struct(*source.columns))
        .alias("row"),
        F.coalesce(change_type, "change", F.lit("inserted")).alias("change"),
        F.greatest(current_version, source_version).alias("last_seen"),
    )
    return merged.select("row.*", "change", "last_seen")
