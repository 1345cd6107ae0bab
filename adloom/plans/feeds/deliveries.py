"""Reconcile file transfers against the senders' control files."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.numbers import sum_or_zero, safe_int_divide
from adloom.functions.parsing import parse_compact_date
from adloom.functions.times import seconds_between, timestamp_literal, week_start
from adloom.operators.keyed import join_lookup, with_group_aggregates

# Every data file has a control file whose name differs only in this suffix.
CONTROL_ENDING = "control.txt"
DATA_ENDING = "part_01.txt.gz"

# Files are due every even hour and land at `exports/prod/feed/<yyyyMMdd>/<HH>/<name>`.
_DATE_SEGMENT, _HOUR_SEGMENT = 4, 5


@dataclass(frozen=True)
class FeedScope:
    """Filter criteria for the transfers included in the scorecards.

    Attributes:
        source_prefix: Prefix that a transfer's source path must have.
        excluded_mark: Exclude processes whose name contains this substring; by default, life-to-date loads.
        process_prefix: Prefix to remove from a process name to derive its table name.
    """

    source_prefix: str = "exports/prod/feed/20"
    excluded_mark: str = "LTD"
    process_prefix: str = "etl_extract_feed_"

    def covers(self) -> Column:
        """Return a predicate that matches in-scope transfers."""
        return F.col("source").startswith(self.source_prefix) & ~F.col(
            "processname"
        ).contains(self.excluded_mark)


def is_delivered() -> Column:
    """Return whether a transfer succeeded, or null if it has no status yet."""
    return F.col("transfer_status") == "S"


def delivered_rows() -> Column:
    """Return a transfer's row count if it succeeded, otherwise null."""
    return F.when(is_delivered(), F.col("rows_processed"))


def declared_filename() -> Column:
    """Derive the data file name from the control file name."""
    return F.replace(
        "extract_filename", F.lit(CONTROL_ENDING), F.lit(DATA_ENDING)
    ).alias("filename")


def _path_segment(path_column: str, position: int) -> Column:
    return F.split_part(path_column, F.lit("/"), F.lit(position))


def delivery_hour() -> Column:
    """Parse the hour from a transfer's source path, returning null if that segment is not numeric."""
    hour = _path_segment("source", _HOUR_SEGMENT)
    return F.when(hour.rlike(r"^[0-9]{1,9}\z"), hour.try_cast("int"))


def get_control_totals(control_files: DataFrame) -> DataFrame:
    """Return the distinct control totals for each data file. Multiple totals indicate conflicting control records."""
    return control_files.select(declared_filename(), "total_records").distinct()


def build_file_scorecard(
    transfers: DataFrame,
    control_files: DataFrame,
    as_of: datetime,
    lookback_days: int = 30,
    scope: FeedScope = FeedScope(),
) -> DataFrame:
    """Join recent transfers to their control totals and flag off-schedule, incomplete and empty files.

    A transfer appears once per distinct control total, so conflicting totals produce multiple rows.
    """
    is_recent = F.col("load_dttm") >= timestamp_literal(
        as_of - timedelta(days=lookback_days)
    )
    return (
        transfers.filter(is_recent & scope.covers())
        .join(get_control_totals(control_files), "filename", "left")
        .select(
            F.replace("processname", F.lit(scope.process_prefix)).alias("table_name"),
            _path_segment("source", _DATE_SEGMENT).alias("file_date"),
            _path_segment("source", _HOUR_SEGMENT).alias("file_hour"),
            _path_segment("destination", 2).alias("file_name"),
            (delivery_hour() % 2).alias("outside_processing_window"),
            F.when(~is_delivered(), 1)
            .otherwise(0)
            .alias("incomplete_processing_files"),
            (F.col("rows_processed") == 0).cast("int").alias("empty_file"),
            F.col("total_records").alias("total_source_records"),
            F.zeroifnull(delivered_rows()).alias("total_processed_records"),
            "duration_seconds",
            F.col("transfer_dtm").alias("process_start_time"),
            "load_dttm",
            F.lit("").alias("current_failure"),
        )
    )


def build_weekly_feed_scorecard(
    transfers: DataFrame, control_files: DataFrame, scope: FeedScope = FeedScope()
) -> DataFrame:
    """Count files and records per feed and week. Each file is counted once, in the week of its first attempt."""
    files = (
        transfers.filter(scope.covers())
        .groupBy("processname", "filename")
        .agg(
            week_start(F.min("load_dttm")).alias("week_start"),
            F.max(delivered_rows()).alias("records"),
        )
    )
    control_totals = control_files.groupBy(declared_filename()).agg(
        F.max("total_records").alias("declared")
    )
    return (
        join_lookup(files, control_totals, ["filename"])
        .groupBy("processname", "week_start")
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.col("records").isNull()).alias("undelivered_files"),
            F.count_if(F.col("records") == 0).alias("empty_files"),
            F.count_if(F.col("declared").isNull()).alias("undeclared_files"),
            sum_or_zero("declared").alias("source_records"),
            sum_or_zero("records").alias("processed_records"),
        )
    )


def reconcile_control_totals(
    transfers: DataFrame, control_files: DataFrame
) -> DataFrame:
    """Return a reconciliation status for every file that has a control total or a transfer attempt."""
    control_totals = (
        get_control_totals(control_files)
        .groupBy("filename")
        .agg(
            F.count("*").alias("declared_totals"),
            F.max("total_records").alias("declared_records"),
        )
    )
    transfer_totals = transfers.groupBy("filename").agg(
        F.lit(True).alias("attempted"),
        F.max(delivered_rows()).alias("processed_records"),
    )
    expected_count = F.col("declared_records")
    processed_count = F.col("processed_records")
    status = (
        F.when(F.col("attempted").isNull(), "never_transferred")
        .when(processed_count.isNull(), "transfer_failed")
        .when(expected_count.isNull(), "undeclared")
        .when(F.col("declared_totals") > 1, "conflicting")
        .when(processed_count < expected_count, "short")
        .when(processed_count > expected_count, "over")
        .otherwise("matched")
    )
    return control_totals.join(transfer_totals, "filename", "full").select(
        "filename",
        F.zeroifnull("declared_totals").alias("declared_totals"),
        expected_count,
        processed_count,
        status.alias("verdict"),
    )


def find_feed_delivery_gaps(transfers: DataFrame) -> DataFrame:
    """Find gaps between successful deliveries that exceed the feed's most common delivery interval.

    Deliveries are first deduplicated into two-hour slots, so a feed has at most twelve rows per day.
    """
    day = parse_compact_date(_path_segment("source", _DATE_SEGMENT))
    hour = F.when(
        (F.length(_path_segment("source", _HOUR_SEGMENT)) == 2)
        & (delivery_hour() < 24),
        delivery_hour(),
    )
    slot = day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour - hour % 2)
    slots = (
        transfers.filter(is_delivered())
        .select("process_id", slot.alias("last_slot"))
        .distinct()
    )

    feed_window = Window.partitionBy("process_id")
    gap = F.col("gap_hours")
    expected_interval = F.col("usual_hours")
    return (
        slots.withColumn(
            "next_slot", F.lead("last_slot").over(feed_window.orderBy("last_slot"))
        )
        .withColumn(
            "gap_hours",
            safe_int_divide(
                seconds_between(F.col("last_slot"), F.col("next_slot")), 3600
            ),
        )
        .withColumn("usual_hours", F.mode(gap, deterministic=True).over(feed_window))
        .filter(gap > expected_interval)
        .withColumn("missed_slots", safe_int_divide(gap - 1, expected_interval))
    )


def find_duplicate_deliveries(control_files: DataFrame) -> DataFrame:
    """Find files whose table, profile hash and record count match an earlier file with a different name."""
    content_keys = ["extract_tbl", "data_profile_hash", "total_records"]
    deliveries = (
        control_files.filter(F.col("total_records") > 0)
        .groupBy(*content_keys, "extract_filename")
        .agg(F.min("extract_ts").alias("extract_ts"))
    )
    return (
        with_group_aggregates(
            deliveries,
            content_keys,
            original=F.min(F.struct("extract_ts", "extract_filename")),
        )
        .select(
            *deliveries.columns,
            F.col("original.extract_filename").alias("original_filename"),
            F.col("original.extract_ts").alias("original_ts"),
        )
        .filter(F.col("extract_filename") != F.col("original_filename"))
    )
