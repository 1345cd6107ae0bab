"""Feed file load reporting: row counts, reconciliation and rejected values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.numbers import safe_divide, sum_or_zero
from adloom.functions.sketches import FREQUENCY_ERROR, frequency_sketch, frequent_items
from adloom.functions.times import descending_time_key
from adloom.operators.keyed import with_group_aggregates
from adloom.operators.reshape import union_extracts
from adloom.plans.feeds.deliveries import delivered_rows


def build_load_tracker_report(tracker: DataFrame) -> DataFrame:
    """Return all file loads with readable column names, newest first. Null counts default to 0."""
    # Break ties by input partition so that many loads with the same timestamp are not sorted in a single task.
    return tracker.orderBy(F.desc("load_dttm"), F.spark_partition_id()).select(
        "load_id",
        "process_id",
        F.col("load_dttm").alias("utc_time_processed"),
        F.col("source").alias("data_source"),
        "entity",
        F.col("extract_filename").alias("filename_in_error"),
        F.zeroifnull("noofprocessedrecs").alias("records_processed"),
        F.zeroifnull("noofloadedrecs").alias("records_loaded"),
        F.zeroifnull("nooferrorrecs").alias("records_in_error"),
        F.zeroifnull("noofuniquekeys").alias("number_of_uniques"),
        F.col("isbadfile").alias("bad_file"),
        F.coalesce("badfilereason", F.lit("N/A")).alias("bad_file_reason"),
    )


def reconcile_loads(
    executions: DataFrame, transfers: DataFrame, tracker: DataFrame, errors: DataFrame
) -> DataFrame:
    """Reconcile each load's row counts across the four logs and report the first mismatch.

    Each file is counted once per load using its maximum count, so retries and duplicate rows do not inflate totals.
    """
    transfer_counts = transfers.groupBy("load_id", "filename").agg(
        F.max(delivered_rows()).alias("transferred_rows")
    )
    tracker_counts = tracker.groupBy("load_id", "extract_filename").agg(
        F.max("noofloadedrecs").alias("loaded_rows"),
        F.max("nooferrorrecs").alias("error_rows"),
    )
    error_lines = errors.groupBy("load_id", "extract_filename", "linenumber").agg(
        F.lit(1).alias("error_lines")
    )
    count_columns = ("transferred_rows", "loaded_rows", "error_rows", "error_lines")
    load_totals = (
        union_extracts(transfer_counts, tracker_counts, error_lines)
        .groupBy("load_id")
        .agg(*[sum_or_zero(name).alias(name) for name in count_columns])
    )
    logged_counts = executions.select(
        "load_id", F.lit(True).alias("is_logged"), F.col("rowsprocessed").cast("long")
    )
    verdict = (
        F.when(F.col("is_logged").isNull(), "unknown_load")
        .when(
            ~F.col("rowsprocessed").eqNullSafe(F.col("transferred_rows")), "log_differs"
        )
        .when(
            F.col("loaded_rows") + F.col("error_rows") != F.col("transferred_rows"),
            "load_differs",
        )
        .when(F.col("error_lines") != F.col("error_rows"), "errors_differ")
        .otherwise("balanced")
    )
    return load_totals.join(logged_counts, "load_id", "left").select(
        "load_id",
        F.col("rowsprocessed").alias("logged_rows"),
        *count_columns,
        verdict.alias("verdict"),
    )


def summarize_load_errors(errors: DataFrame) -> DataFrame:
    """Count errors by source, entity, column and code, with their share of entity errors and latest example value."""
    group_keys = ["source", "entity", "columnname", "errorcode"]
    raw_value = F.col("rawfieldvalue")
    example_sort_key = F.when(
        raw_value.isNotNull(),
        F.struct(descending_time_key(F.col("load_dttm")), raw_value),
    )
    errors_per_file = (
        errors.distinct()
        .groupBy(*group_keys, "load_id", "extract_filename")
        .agg(
            F.count("*").alias("errors"),
            F.min("load_dttm").alias("first_seen"),
            F.max("load_dttm").alias("last_seen"),
            F.min(example_sort_key).alias("example"),
        )
    )
    summary = errors_per_file.groupBy(*group_keys).agg(
        F.sum("errors").alias("errors"),
        F.count("*").alias("files"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example")["rawfieldvalue"].alias("example_value"),
    )
    return with_group_aggregates(
        summary, ["source", "entity"], entity_errors=F.sum("errors")
    ).select(
        *summary.columns[:-1],
        safe_divide(F.col("errors"), F.col("entity_errors")).alias("entity_share"),
        "example_value",
    )


def find_frequent_rejected_values(
    errors: DataFrame, min_share: float = 0.02
) -> DataFrame:
    """Find raw values that account for at least ``min_share`` of a column's rejections, using one sketch per column.

    There are no false negatives. Values below the threshold by less than twice the sketch's error may be included.
    """
    if min_share <= 2 * FREQUENCY_ERROR:
        raise ValueError(
            f"the sketch can only be sure of shares above {2 * FREQUENCY_ERROR}"
        )
    raw_value = F.col("rawfieldvalue")
    sketches = (
        errors.filter(raw_value.isNotNull())
        .groupBy("columnname")
        .agg(
            F.count("*").alias("column_errors"),
            frequent_items(frequency_sketch(raw_value)).alias("frequent"),
        )
    )
    return (
        sketches.select(
            "columnname",
            "column_errors",
            F.inline("frequent").alias("rawfieldvalue", "estimated_count"),
        )
        .filter(
            safe_divide(F.col("estimated_count"), F.col("column_errors"))
            >= min_share - FREQUENCY_ERROR
        )
        .select("columnname", "rawfieldvalue", "column_errors", "estimated_count")
    )
