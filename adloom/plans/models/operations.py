"""Models of warehouse operations: execution durations, daily volumes and transfer failures."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.times import seconds_between, timestamp_literal
from adloom.operators.keyed import join_lookup
from adloom.plans.feeds.deliveries import is_delivered, delivery_hour
from adloom.plans.models.regression import fit_regression, build_categorical_features
from adloom.plans.runs.report import is_successful
from adloom.workspace import materialize

# Smoothing prior: at this many executions, a process's own history and the model have equal weight.
_PRIOR_EXECUTIONS = 1
_LEVEL_DAYS = 14


def predict_durations(
    executions: DataFrame,
    processes: DataFrame,
    train_before: datetime,
    slow_factor: float = 3.0,
) -> DataFrame:
    """Train on successful executions before ``train_before``, predict later durations and flag slow executions.

    A linear regression predicts log duration from process attributes and row count, so it also scores
    unseen processes. Predictions for known processes are adjusted by their smoothed mean residual.
    """
    log_row_count = F.log1p("rowsprocessed")
    duration_seconds = seconds_between(F.col("startdttm"), F.col("enddttm"))
    categorical_features = build_categorical_features(
        category=F.lower("processcategory"),
        processor=F.col("etl_processor"),
        context=F.col("context"),
        magnitude=F.floor(log_row_count),
    )
    dataset = materialize(
        executions.filter(
            is_successful()
            & (F.col("enddttm") >= F.col("startdttm"))
            & (F.col("rowsprocessed") >= 0)
        )
        .join(processes, "process_id")
        .select(
            "load_id",
            "process_id",
            duration_seconds.alias("actual_seconds"),
            (F.col("startdttm") < timestamp_literal(train_before)).alias("is_training"),
            log_row_count.alias("size"),
            categorical_features.alias("traits"),
        )
    )
    train_df = dataset.filter("is_training").withColumns(
        {"label": F.log1p("actual_seconds"), "weight": F.lit(1.0)}
    )
    predict = fit_regression(train_df, "gaussian", ["size"])
    process_offsets = (
        predict(train_df)
        .groupBy("process_id")
        .agg(
            (
                F.sum(F.col("label") - F.col("prediction"))
                / (F.count("*") + _PRIOR_EXECUTIONS)
            ).alias("shift")
        )
    )
    predicted_seconds = F.greatest(
        F.expm1(F.col("prediction") + F.zeroifnull("shift")), F.lit(0.0)
    )
    return join_lookup(
        predict(dataset.filter(~F.col("is_training"))), process_offsets, ["process_id"]
    ).select(
        "load_id",
        "process_id",
        "actual_seconds",
        predicted_seconds.alias("predicted_seconds"),
        (F.col("actual_seconds") > slow_factor * predicted_seconds).alias("slow"),
    )


def forecast_volume(
    executions: DataFrame,
    start_date: date,
    days: int = 7,
    history_days: int = 35,
    min_active_days: int = 28,
) -> DataFrame:
    """Forecast daily row counts of each regularly run process for ``days`` from ``start_date``, using prior history.

    On a log scale, the forecast is the process's median for that weekday plus the median residual
    of the last two weeks. Medians are robust to the empty and double-loaded days caused by failures.
    ``baseline_rows`` (the historical mean) and ``actual_rows`` are included for comparison.
    """
    history_start = start_date - timedelta(days=history_days)
    end_date = start_date + timedelta(days=days - 1)
    started_at = F.col("startdttm")
    period_end = end_date + timedelta(days=1)
    started_in_range = (started_at >= timestamp_literal(history_start)) & (
        started_at < timestamp_literal(period_end)
    )
    daily_volumes = (
        executions.filter(
            started_in_range & is_successful() & (F.col("rowsprocessed") >= 0)
        )
        .groupBy("process_id", F.to_date("startdttm").alias("day"))
        .agg(F.sum("rowsprocessed").alias("rows"))
    )

    # Each process now has at most one row per day of a fixed period, which bounds window and collected list sizes.
    day, row_count = F.col("day"), F.col("rows")
    is_history = day < start_date
    historical_count = F.when(is_history, row_count)
    weekday_window = Window.partitionBy("process_id", F.weekday(day))
    weekday_median = F.col("usual")
    is_recent = day >= start_date - timedelta(days=_LEVEL_DAYS)
    process_stats = (
        daily_volumes.repartition("process_id")
        .withColumn(
            "usual", F.percentile(F.log1p(historical_count), 0.5).over(weekday_window)
        )
        .groupBy("process_id")
        .agg(
            F.count(historical_count).alias("active_days"),
            F.avg(historical_count).alias("baseline_rows"),
            F.median(F.log1p(historical_count)).alias("overall"),
            F.array(
                *[
                    F.max(F.when(F.weekday(day) == weekday, weekday_median))
                    for weekday in range(7)
                ]
            ).alias("by_weekday"),
            F.median(
                F.when(is_recent, F.log1p(historical_count) - weekday_median)
            ).alias("drift"),
            F.map_from_entries(
                F.collect_list(F.when(~is_history, F.struct(day, row_count)))
            ).alias("actuals"),
        )
        .filter(F.col("active_days") >= max(min_active_days, 1))
    )
    forecast_date = F.col("forecast_date")
    log_forecast = F.coalesce(
        F.col("by_weekday")[F.weekday(forecast_date)], "overall"
    ) + F.zeroifnull("drift")
    return process_stats.withColumn(
        "forecast_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    ).select(
        "process_id",
        forecast_date,
        "baseline_rows",
        F.try_element_at("actuals", forecast_date).alias("actual_rows"),
        F.greatest(F.expm1(log_forecast), F.lit(0.0)).alias("forecast_rows"),
    )


def predict_transfer_failures(
    transfers: DataFrame, train_before: datetime
) -> DataFrame:
    """Train a failure model on route, size and delivery hour before ``train_before``, and score later transfers."""
    log_size = F.when(F.col("size_bytes") >= 0, F.log1p("size_bytes"))
    hour = F.when(delivery_hour() < 24, delivery_hour())
    dataset = materialize(
        transfers.filter(F.col("transfer_status").isNotNull())
        .distinct()
        .select(
            "load_id",
            "filename",
            "load_dttm",
            (~is_delivered()).alias("failed"),
            F.zeroifnull(log_size).alias("size"),
            build_categorical_features(
                route=F.col("context"),
                hour=hour,
                off_schedule=hour % 2,
                sized=log_size.isNotNull(),
            ).alias("traits"),
        )
    )
    is_training = F.col("load_dttm") < timestamp_literal(train_before)
    train_df = dataset.filter(is_training).withColumns(
        {"label": F.col("failed").cast("double"), "weight": F.lit(1.0)}
    )
    predict = fit_regression(train_df, "binomial", ["size"])
    return predict(dataset.filter(~is_training)).select(
        "load_id",
        "filename",
        "load_dttm",
        "failed",
        F.col("prediction").alias("failure_probability"),
    )
