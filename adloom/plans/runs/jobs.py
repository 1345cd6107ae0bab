"""Jobs that analyse the execution log. Run report jobs accept ``RunRules`` fields as options."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adloom.plans.runs import health, report, volumes
from adloom.plans.runs.report import RunRules
from adloom.sources.tables import DEFAULT_AS_OF, read_table


def activity_log(
    spark: SparkSession, data_dir: str, *, since: datetime = RunRules.since
) -> DataFrame:
    """List the executions of registered processes with their name, status and duration."""
    return report.build_activity_log(
        *_read_executions_and_processes(spark, data_dir), since
    )


def run_report(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Tag every execution with the end time of the marker execution that closes its nightly run."""
    return report.run_report(
        *_read_executions_and_processes(spark, data_dir), RunRules(**rules)
    )


def latest_runs(
    spark: SparkSession, data_dir: str, *, count: int = 2, **rules
) -> DataFrame:
    """List the executions of the open run and the latest closed runs, without tagging older log records."""
    return report.get_latest_runs(
        *_read_executions_and_processes(spark, data_dir), count, RunRules(**rules)
    )


def run_report_today(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """List the activities of the last closed run and the open run by area and source, in local time."""
    return report.build_current_run_report(
        *_read_executions_and_processes(spark, data_dir), RunRules(**rules)
    )


def run_report_area(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Aggregate the successful activities of the last closed run and the open run by area and source."""
    return report.summarize_runs_by_area(run_report_today(spark, data_dir, **rules))


def run_report_stats(
    spark: SparkSession, data_dir: str, *, count: int = 10, **rules
) -> DataFrame:
    """Report elapsed time, total activity duration, and success and failure counts for the latest runs."""
    return report.compute_run_stats(
        *_read_executions_and_processes(spark, data_dir), count, RunRules(**rules)
    )


def stage_row_flow(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Reconcile row counts across load stages per table and run, and identify the first stage that dropped rows."""
    return report.compute_stage_row_counts(
        *_read_executions_and_processes(spark, data_dir), RunRules(**rules)
    )


def daily_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = volumes.HISTORY_DAYS,
) -> DataFrame:
    """Sum the rows that each activity processed per day."""
    return volumes.compute_daily_volume(
        *_read_executions_and_processes(spark, data_dir), as_of, days
    )


def rolling_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = volumes.HISTORY_DAYS,
) -> DataFrame:
    """Compute each activity's daily volume with its rolling total, averages and standard deviation."""
    return volumes.add_rolling_volume_stats(
        daily_volume(spark, data_dir, as_of=as_of, days=days)
    )


def volume_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = volumes.HISTORY_DAYS,
    low: float = volumes.LOW,
    high: float = volumes.HIGH,
    legacy: bool = False,
) -> DataFrame:
    """Flag the days on which an activity's volume deviates from its short, medium or long rolling average."""
    executions, processes = _read_executions_and_processes(spark, data_dir)
    if legacy:
        executions = report.get_legacy_executions(executions, processes, RunRules())
    return volumes.add_volume_alerts(
        volumes.compute_daily_volume(executions, processes, as_of, days),
        low,
        high,
        legacy,
    )


def batch_restart_plan(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the processes to rerun for each incomplete batch, in stage order."""
    return health.build_batch_restart_plan(
        *_read_executions_and_processes(spark, data_dir), **options
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each process's streaks of consecutive failures and their time to recovery."""
    return health.find_failure_streaks(read_table(spark, data_dir, "etl_executions"))


def daily_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent executions per day, for sizing the warehouse."""
    return health.compute_daily_peak_concurrency(
        read_table(spark, data_dir, "etl_executions")
    )


def approx_duration_quantiles(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate each process's typical and worst-case run times, for setting timeouts."""
    return health.estimate_duration_quantiles(
        *_read_executions_and_processes(spark, data_dir), **options
    )


def _read_executions_and_processes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "etl_executions"), read_table(
        spark, data_dir, "etl_processes"
    )
