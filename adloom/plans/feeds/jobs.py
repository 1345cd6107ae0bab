"""Jobs that monitor feed files. The scorecard jobs accept the fields of ``FeedScope`` as options."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adloom.plans.feeds import deliveries, loads
from adloom.plans.feeds.deliveries import FeedScope
from adloom.sources.tables import DEFAULT_AS_OF, read_table


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct control totals that senders have declared for each data file."""
    return deliveries.get_control_totals(read_table(spark, data_dir, "control_files"))


def file_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 30,
    **scope,
) -> DataFrame:
    """Join recent transfers to their control totals and flag off-schedule, incomplete and empty files."""
    return deliveries.build_file_scorecard(
        *_read_transfers_and_control(spark, data_dir), as_of, days, FeedScope(**scope)
    )


def weekly_feed_scorecard(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Aggregate file and record counts by feed and week, counting each file once regardless of retries."""
    return deliveries.build_weekly_feed_scorecard(
        *_read_transfers_and_control(spark, data_dir), FeedScope(**scope)
    )


def control_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join control totals to transfers and assign each file a reconciliation status."""
    return deliveries.reconcile_control_totals(
        *_read_transfers_and_control(spark, data_dir)
    )


def feed_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed deliveries based on each feed's most common delivery interval."""
    return deliveries.find_feed_delivery_gaps(
        read_table(spark, data_dir, "file_transfers")
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose content had already been delivered under another name."""
    return deliveries.find_duplicate_deliveries(
        read_table(spark, data_dir, "control_files")
    )


def load_tracker_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file load with its record counts and any bad-file reason, newest first."""
    return loads.build_load_tracker_report(read_table(spark, data_dir, "load_tracker"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's row counts across the execution log, transfers, tracker and error log."""
    log_tables = ("etl_executions", "file_transfers", "load_tracker", "load_error_log")
    return loads.reconcile_loads(
        *[read_table(spark, data_dir, name) for name in log_tables]
    )


def load_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected fields by entity, column and error code, with the latest example of each."""
    return loads.summarize_load_errors(read_table(spark, data_dir, "load_error_log"))


def frequent_rejected_values(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Find the most frequently rejected raw values in each column."""
    return loads.find_frequent_rejected_values(
        read_table(spark, data_dir, "load_error_log"), **options
    )


def _read_transfers_and_control(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "file_transfers"), read_table(
        spark, data_dir, "control_files"
    )
