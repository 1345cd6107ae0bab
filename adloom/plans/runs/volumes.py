"""Daily row volumes per activity, and alerts for days that deviate from the rolling average.

Window frames are row-based: they count an activity's days with executions, not calendar days,
and include the current day.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adloom.functions.numbers import safe_divide, rounded_stddev, safe_int_divide
from adloom.functions.times import timestamp_literal

HISTORY_DAYS = 100
LOW, HIGH = 0.9, 1.1
SHORT_FRAME, MEDIUM_FRAME, LONG_FRAME = 2, 11, 31

_AVERAGE_COLUMN_BY_PERIOD = {
    "one_day": "avg_row_count",
    "ten_day": "avg_row_count2",
    "thirty_day": "avg_row_count3",
}


def compute_daily_volume(
    executions: DataFrame,
    processes: DataFrame,
    as_of: datetime,
    lookback_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Sum the rows processed per activity and UTC start date over the last ``lookback_days``, regardless of status."""
    # Pre-aggregate to one row per process and day so that high-volume processes do not skew the join.
    process_totals = (
        executions.filter(
            F.col("startdttm")
            > timestamp_literal(as_of - timedelta(days=lookback_days))
        )
        .groupBy("process_id", F.to_date("startdttm").alias("start_date"))
        .agg(F.sum("rowsprocessed").alias("rows"))
    )
    return (
        process_totals.join(processes, "process_id")
        .groupBy(F.col("processname").alias("activity_name"), "start_date")
        .agg(F.sum("rows").alias("daily_row_count"))
    )


def _trailing_window(window_size: int) -> WindowSpec:
    return (
        Window.partitionBy("activity_name")
        .orderBy("start_date")
        .rowsBetween(1 - window_size, 0)
    )


def rolling_mean(window_size: int) -> Column:
    """Return the mean daily volume over a trailing window, truncated toward zero."""
    return safe_int_divide(
        F.sum("daily_row_count").over(_trailing_window(window_size)),
        F.count("daily_row_count").over(_trailing_window(window_size)),
    )


def add_rolling_volume_stats(daily_volumes: DataFrame) -> DataFrame:
    """Add short, medium and long rolling averages, and the total and standard deviation over the medium window."""
    volume = F.col("daily_row_count")
    medium_window = _trailing_window(MEDIUM_FRAME)
    total = F.sum(volume).over(medium_window)
    sum_of_squares = F.sum(volume.cast("decimal(18,0)") * volume).over(medium_window)
    return daily_volumes.withColumns(
        {
            "total_row_count": total,
            "avg_row_count": rolling_mean(SHORT_FRAME),
            "avg_row_count2": rolling_mean(MEDIUM_FRAME),
            "avg_row_count3": rolling_mean(LONG_FRAME),
            "stddev": rounded_stddev(
                F.count(volume).over(medium_window), total, sum_of_squares
            ),
        }
    )


def add_volume_alerts(
    daily_volumes: DataFrame,
    min_ratio: float = LOW,
    max_ratio: float = HIGH,
    legacy: bool = False,
) -> DataFrame:
    """Add a volume ratio and an alert flag for each of the three rolling averages.

    A flag is 0 only if the ratio is non-null and within the thresholds. With ``legacy``, the
    short-window ratio is null on zero-volume days, matching the legacy reports.
    """
    volume = F.col("daily_row_count")
    alert_columns = {}
    for period, avg_column in _AVERAGE_COLUMN_BY_PERIOD.items():
        ratio = safe_divide(volume, F.col(avg_column))
        alert_columns[f"{period}_avg_alert"] = F.when(
            ratio.between(min_ratio, max_ratio), 0
        ).otherwise(1)
        alert_columns[f"{period}_percent_of_avg"] = (
            F.when(volume != 0, ratio) if legacy and period == "one_day" else ratio
        )
    return add_rolling_volume_stats(daily_volumes).withColumns(alert_columns)


def get_triggered_alerts(
    daily_volumes: DataFrame, min_ratio: float = LOW, max_ratio: float = HIGH
) -> DataFrame:
    """Return the days that trigger an alert against the medium-window average, each with its ``reason``."""
    volume = F.col("daily_row_count")
    average = F.col("avg_row_count")
    reason = (
        F.when(volume.isNull(), "no_count")
        .when(average == 0, "zero_average")
        .when(safe_divide(volume, average) < min_ratio, "low")
        .when(safe_divide(volume, average) > max_ratio, "high")
    )
    with_average = daily_volumes.withColumn("avg_row_count", rolling_mean(MEDIUM_FRAME))
    return with_average.withColumn("reason", reason).filter(F.col("reason").isNotNull())
