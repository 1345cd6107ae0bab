"""Streaming updates to file matches and throughput windows from transfers and control files."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.hashing import row_hash
from adloom.functions.times import week_start
from adloom.plans.feeds.deliveries import (
    declared_filename,
    is_delivered,
    delivered_rows,
)
from adloom.sinks.table_store import (
    TableStore,
    build_daily_layout,
    collect_distinct_days,
)
from adloom.streaming.runner import LANDED_FILE, LANDED_ROW
from adloom.workspace import materialized

FILE_MATCHES = "file_matches"
TRANSFER_WINDOWS = "transfer_windows"

_DELIVERY_COLUMNS = ["load_id", "filename", "load_dttm", "rows_processed"]
_WINDOW_METRIC_COLUMNS = ["transfers", "failures", "rows_delivered", "bytes_delivered"]


def union_deliveries_and_declarations(
    transfers: DataFrame, control_files: DataFrame
) -> DataFrame:
    """Union the two streams. ``total_records`` is set for declarations and null for deliveries."""
    declarations = control_files.select(
        declared_filename(), "load_dttm", "total_records", LANDED_ROW
    )
    deliveries = transfers.filter(is_delivered()).select(*_DELIVERY_COLUMNS, LANDED_ROW)
    return deliveries.unionByName(declarations, allowMissingColumns=True)


def update_file_matches(store: TableStore, batch: DataFrame) -> None:
    """Match deliveries to control totals declared for the same file up to 24 hours before or after.

    Either side may arrive first, so a delivery is listed as unmatched until a declaration arrives.
    Same-day declarations of a total cover one contiguous time interval and are stored as a single
    row. A delivery therefore joins to at most three rows per total, however often it was declared.
    """
    batch = batch.withColumn("day", F.to_date("load_dttm"))
    is_declaration = F.col("total_records").isNotNull()
    layout = build_daily_layout("day")
    tolerance = F.make_dt_interval(F.lit(1))

    declarations = batch.filter(is_declaration).select(
        "day",
        "filename",
        "total_records",
        (F.col("load_dttm") - tolerance).alias("covers_from"),
        (F.col("load_dttm") + tolerance).alias("covers_until"),
    )
    declaration_days = collect_distinct_days(declarations, "day")
    store.merge_days(
        "declarations", declarations, layout, _merge_declarations, declaration_days
    )

    deliveries = batch.filter(~is_declaration).select("day", *_DELIVERY_COLUMNS)
    affected_days = _include_adjacent_days(declaration_days) | set(
        collect_distinct_days(deliveries, "day")
    )
    if FILE_MATCHES in store:
        deliveries = deliveries.unionByName(
            store.read(FILE_MATCHES, affected_days).select(*deliveries.columns)
        )
    candidate_declarations = store.read(
        "declarations", _include_adjacent_days(affected_days)
    ).select(
        F.explode(
            F.sequence(F.to_date("covers_from"), F.to_date("covers_until"))
        ).alias("covered_day"),
        F.col("filename").alias("declared_file"),
        "total_records",
        "covers_from",
        "covers_until",
    )
    # Null-safe equality is only used to give the join its own shuffle, so a skewed filename key can be split.
    join_conditions = [
        F.col("filename").eqNullSafe(F.col("declared_file")),
        F.col("day") == F.col("covered_day"),
        F.col("load_dttm").between(F.col("covers_from"), F.col("covers_until")),
    ]
    file_matches = (
        deliveries.distinct()
        .join(candidate_declarations, join_conditions, "left")
        .select("day", *_DELIVERY_COLUMNS, "total_records")
        .distinct()
        .withColumn(
            "difference", F.col("rows_processed").cast("long") - F.col("total_records")
        )
    )
    store.replace_days(FILE_MATCHES, file_matches, layout, affected_days)


def _merge_declarations(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return (
        stored.unionByName(incoming)
        .groupBy("day", "filename", "total_records")
        .agg(
            F.min("covers_from").alias("covers_from"),
            F.max("covers_until").alias("covers_until"),
        )
    )


def _include_adjacent_days(days: Iterable[date]) -> set[date]:
    return {day + timedelta(days=offset) for day in days for offset in (-1, 0, 1)}


def compute_transfer_metrics(transfers: DataFrame) -> DataFrame:
    """Compute per-transfer metrics for window aggregation, with a hash of all source columns for deduplication."""
    return transfers.select(
        row_hash(transfers.drop(LANDED_FILE, LANDED_ROW).columns).alias("fingerprint"),
        LANDED_ROW,
        F.to_date("load_dttm").alias("day"),
        "context",
        "load_dttm",
        F.lit(1).alias("transfers"),
        F.when(~is_delivered(), 1).otherwise(0).alias("failures"),
        F.zeroifnull(delivered_rows()).alias("rows_delivered"),
        F.zeroifnull(F.when(is_delivered(), F.col("size_bytes"))).alias(
            "bytes_delivered"
        ),
    )


def update_transfer_windows(
    store: TableStore, batch: DataFrame, length: str = "6 hours", slide: str = "2 hours"
) -> None:
    """Deduplicate transfers within and across batches, then add them to their route's sliding windows."""
    new_transfers = batch.distinct()
    if "seen_transfers" in store:
        new_transfers = new_transfers.join(
            store.read("seen_transfers", collect_distinct_days(batch, "day")),
            "fingerprint",
            "left_anti",
        )
    with materialized(new_transfers) as new_transfers:
        store.append(
            "seen_transfers",
            new_transfers.select("day", "fingerprint"),
            build_daily_layout("day"),
        )
        window = F.col("window")
        window_metrics = new_transfers.select(
            "context", F.window("load_dttm", length, slide), *_WINDOW_METRIC_COLUMNS
        ).select(
            week_start(window["start"]).alias("week"),
            "context",
            window["start"].alias("window_start"),
            window["end"].alias("window_end"),
            *_WINDOW_METRIC_COLUMNS,
        )
        store.merge_days(
            TRANSFER_WINDOWS,
            window_metrics,
            build_daily_layout("week"),
            _merge_window_metrics,
        )


def _merge_window_metrics(stored: DataFrame, added: DataFrame) -> DataFrame:
    windows = stored.unionByName(added).groupBy(
        "week", "context", "window_start", "window_end"
    )
    return windows.agg(*[F.sum(name).alias(name) for name in _WINDOW_METRIC_COLUMNS])
