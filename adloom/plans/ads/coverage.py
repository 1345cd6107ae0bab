"""Find the date ranges in each account that are not covered by a completed report."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.numbers import sum_or_zero
from adloom.sources.paged_reports import COMPLETED


def report_coverage_gaps(requests: DataFrame, since: date, until: date) -> DataFrame:
    """Return the date ranges to backfill from ``since`` to ``until``, with counts of overlapping failed requests.

    A completed request only covers dates in its range before the request date, since that day's data
    is still incomplete. Requests are pre-aggregated by date range, clipped to the period, so the
    period length bounds the rows per account regardless of request volume.
    """
    is_completed = F.col("async_status").eqNullSafe(COMPLETED)
    last_full_day = F.when(is_completed, F.date_sub(F.to_date("requested_at"), 1))
    ranges = requests.groupBy(
        "account_id",
        is_completed.alias("finished"),
        F.greatest("since_date", F.lit(since)).alias("first_day"),
        F.least("until_date", F.lit(until), last_full_day).alias("last_day"),
    ).agg(F.count("*").alias("requests"))
    ranges = ranges.filter(F.col("first_day") <= F.col("last_day"))

    # A sentinel range just after the period closes each account's last gap, even for accounts with no coverage.
    sentinel_ranges = requests.select(
        "account_id", F.lit(until + timedelta(days=1)).alias("first_day")
    ).distinct()
    window = (
        Window.partitionBy("account_id")
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = (
        ranges.filter("finished")
        .unionByName(sentinel_ranges, allowMissingColumns=True)
        .select(
            "account_id",
            F.coalesce(
                F.date_add(F.max("last_day").over(window), 1), F.lit(since)
            ).alias("gap_start"),
            F.date_sub("first_day", 1).alias("gap_end"),
        )
        .withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("gap_days") > 0)
    )

    failed_ranges = ranges.filter(~F.col("finished")).withColumnRenamed(
        "account_id", "failed_account"
    )
    overlaps_gap = [
        F.col("account_id") == F.col("failed_account"),
        F.col("first_day") <= F.col("gap_end"),
        F.col("last_day") >= F.col("gap_start"),
    ]
    return (
        gaps.join(failed_ranges, overlaps_gap, "left")
        .groupBy(*gaps.columns)
        .agg(sum_or_zero("requests").alias("failed_requests"))
    )
