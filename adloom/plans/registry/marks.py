"""Watermark tracking and incremental extraction for registered processes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.times import days_before, timestamp_literal
from adloom.operators.keyed import join_lookup, split_by_key
from adloom.plans.runs.report import is_successful
from adloom.sinks.table_store import TableStore
from adloom.workspace import materialize

WATERMARK_TABLE = "marked_processes"

_WATERMARK_COLUMN = "lastcompletiondttm"
_EXTRACTED_UNTIL_COLUMN = "extracted_until"


def extract_incremental_rows(
    df: DataFrame, processes: DataFrame, time_column: str, as_of: datetime
) -> DataFrame:
    """Return each registered process's rows from its watermark minus its overlap days up to ``as_of`` (exclusive).

    The overlap captures late-arriving rows; ``reread`` flags the rows that fall within it. A process
    with no watermark gets a full load.
    """
    event_time = F.col(time_column)
    watermark = F.col(_WATERMARK_COLUMN)
    extract_windows = processes.select(
        "process_id",
        watermark,
        days_before(watermark, F.col("extractoverlap")).alias("window_start"),
    )
    return (
        _filter_since_watermarks(
            df.filter(event_time < timestamp_literal(as_of)),
            event_time,
            extract_windows,
            "window_start",
        )
        .join(extract_windows, "process_id")
        .filter(F.col("window_start").isNull() | (event_time >= F.col("window_start")))
        .select(
            *df.columns,
            "window_start",
            (event_time < watermark).eqNullSafe(True).alias("reread"),
        )
    )


def _filter_since_watermarks(
    df: DataFrame, event_time: Column, processes: DataFrame, watermark_column: str
) -> DataFrame:
    """Pre-filter to rows that may be at or after their process's watermark.

    Uses two scans that both allow data skipping: processes with no watermark are filtered by ID,
    and all others by the minimum watermark as a literal.
    """
    full_load_rows, incremental_rows = split_by_key(
        df, processes.filter(F.col(watermark_column).isNull()), "process_id"
    )
    min_watermark = processes.agg(F.min(watermark_column)).first()[0]
    return (
        full_load_rows.unionByName(
            incremental_rows.filter(event_time >= timestamp_literal(min_watermark))
        )
        if min_watermark
        else full_load_rows
    )


def _with_stored_watermarks(store: TableStore, registry: DataFrame) -> DataFrame:
    """Return the current registry with each watermark set to the later of its registry and stored values."""
    if WATERMARK_TABLE not in store:
        return registry
    stored_watermarks = store.read(WATERMARK_TABLE).select(
        "process_id", F.col(_WATERMARK_COLUMN).alias("stored_mark")
    )
    merged = registry.join(stored_watermarks, "process_id", "left").withColumn(
        _WATERMARK_COLUMN, F.greatest(_WATERMARK_COLUMN, "stored_mark")
    )
    return merged.select(*registry.columns)


def write_incremental_extract(
    store: TableStore,
    registry: DataFrame,
    df: DataFrame,
    time_column: str,
    as_of: datetime,
) -> DataFrame:
    """Write the extract up to ``as_of`` to its own table, advance the watermarks, and return the extract.

    The extract and watermarks are committed atomically, so the write is idempotent: a retry after a
    failure rereads the same window, and a rerun for a committed ``as_of`` returns the existing table.
    A new extract cannot end before the previous one, and watermarks never move backward.
    """
    table_name = f"increment_{as_of:%Y%m%d_%H%M%S}"
    if table_name not in store:
        if (
            extracted_until := store.mark(_EXTRACTED_UNTIL_COLUMN)
        ) and as_of < datetime.fromisoformat(extracted_until):
            raise ValueError(
                f"rows are already extracted until {extracted_until}: run a backfill in an output folder of its own"
            )
        registry = _with_stored_watermarks(store, registry)
        with store.transaction():
            store.replace(
                table_name, extract_incremental_rows(df, registry, time_column, as_of)
            )
            store.replace(
                WATERMARK_TABLE,
                registry.withColumn(
                    _WATERMARK_COLUMN,
                    F.greatest(_WATERMARK_COLUMN, timestamp_literal(as_of)),
                ),
            )
            store.set_mark(_EXTRACTED_UNTIL_COLUMN, as_of.isoformat())
    return store.read(table_name)


def advance_watermarks(
    store: TableStore, registry: DataFrame, executions: DataFrame, as_of: datetime
) -> DataFrame:
    """Advance each stored watermark to the end of the process's latest valid success, and return old and new values.

    A process is ``stale`` if its watermark is null or older than its overlap, so late-arriving rows may be lost.
    """
    registry = _with_stored_watermarks(store, registry)
    as_of_time = timestamp_literal(as_of)
    end_time = F.col("enddttm")
    old_watermark = F.col(_WATERMARK_COLUMN)
    valid_successes = executions.filter(
        is_successful() & end_time.between(F.col("startdttm"), as_of_time)
    )
    success_counts = (
        _filter_since_watermarks(valid_successes, end_time, registry, _WATERMARK_COLUMN)
        .groupBy("process_id", end_time)
        .count()
    )
    watermark_updates = (
        join_lookup(
            success_counts,
            registry.select("process_id", old_watermark),
            ["process_id"],
            "inner",
        )
        .filter(old_watermark.isNull() | (end_time > old_watermark))
        .groupBy("process_id")
        .agg(F.max(end_time).alias("last_end"), F.sum("count").alias("new_successes"))
    )
    registry_with_updates = materialize(
        registry.join(watermark_updates, "process_id", "left")
    )
    new_watermark = F.greatest(old_watermark, "last_end")
    store.replace(
        WATERMARK_TABLE,
        registry_with_updates.withColumn(_WATERMARK_COLUMN, new_watermark).select(
            *registry.columns
        ),
    )
    return registry_with_updates.select(
        "process_id",
        "processname",
        old_watermark.alias("old_completion"),
        new_watermark.alias("new_completion"),
        F.zeroifnull("new_successes").alias("new_successes"),
        (
            new_watermark.isNull()
            | (new_watermark < days_before(as_of_time, F.col("extractoverlap")))
        ).alias("stale"),
    )
