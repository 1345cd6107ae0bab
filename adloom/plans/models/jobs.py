"""Jobs that train a model on historical data and score a holdout of the last days before ``as_of``."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from adloom.plans.models import ads, operations
from adloom.sources.tables import DEFAULT_AS_OF, read_table

SCORED_DAYS = 14


def click_rate_model(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = SCORED_DAYS,
) -> DataFrame:
    """Predict the link click rate of recent daily records from their audience, names and weekday."""
    return ads.predict_click_rates(
        read_table(spark, data_dir, "insight_records"),
        as_of.date() - timedelta(days=days),
    )


def ad_engagement_clusters(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cluster ads by their click, view and reaction rates."""
    return ads.cluster_ads_by_engagement(
        read_table(spark, data_dir, "insight_records"), **options
    )


def duration_model(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = SCORED_DAYS,
    **options,
) -> DataFrame:
    """Predict the durations of recent executions and flag those that ran much longer than predicted."""
    executions = read_table(spark, data_dir, "etl_executions")
    processes = read_table(spark, data_dir, "etl_processes")
    return operations.predict_durations(
        executions, processes, as_of - timedelta(days=days), **options
    )


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 7,
    **options,
) -> DataFrame:
    """Forecast daily row counts with weekly seasonality for each regularly run process, alongside the actuals."""
    executions = read_table(spark, data_dir, "etl_executions")
    return operations.forecast_volume(
        executions, as_of.date() - timedelta(days=days), days, **options
    )


def transfer_failure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = SCORED_DAYS,
) -> DataFrame:
    """Predict the failure probability of each recent file transfer from its route, size and delivery hour."""
    transfers = read_table(spark, data_dir, "file_transfers")
    return operations.predict_transfer_failures(transfers, as_of - timedelta(days=days))
