"""Estimates for non-additive or expensive metrics: distinct ad counts, CPM quantiles and reach."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.numbers import safe_divide
from adloom.functions.parsing import parse_count
from adloom.functions.sketches import distinct_sketch, approx_quantiles
from adloom.functions.times import week_start
from adloom.operators.records import (
    get_latest_daily_records,
    filter_daily_records,
    sum_columns,
)


def daily_ad_sketches(records: DataFrame) -> DataFrame:
    """Build a daily HyperLogLog sketch (at most 16 KB) of the ads with impressions in any record version."""
    active_records = filter_daily_records(records).filter(
        parse_count(F.col("impressions")) > 0
    )
    return active_records.groupBy("report_date").agg(
        distinct_sketch(F.col("ad_id")).alias("ads")
    )


def merge_ad_sketches(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge existing and incoming sketches by date. An ad present in both is counted once."""
    return (
        existing.unionByName(incoming)
        .groupBy("report_date")
        .agg(F.hll_union_agg("ads").alias("ads"))
    )


def estimate_active_ads(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct active ads over trailing windows of ``window_days``, for each date that has a sketch."""
    day_offset = F.col("age_in_days")
    exploded = sketches.withColumn(
        "age_in_days", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
    )
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(day_offset < days, F.col("ads")))
        ).alias(f"ads_{days}d")
        for days in window_days
    ]
    return (
        exploded.groupBy(F.date_add("report_date", day_offset).alias("report_date"))
        .agg(F.bool_or(day_offset == 0).alias("has_sketch"), *estimates)
        .filter("has_sketch")
        .drop("has_sketch")
    )


def cpm_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Estimate CPM (cost per thousand impressions) quantiles by age and gender from the latest daily records."""
    valid_records = get_latest_daily_records(records).filter(
        (F.col("impressions") > 0) & F.col("spend").isNotNull()
    )
    cpm = approx_quantiles(
        safe_divide(1000 * F.col("spend"), F.col("impressions")), percentiles
    )
    return valid_records.groupBy("age", "gender").agg(
        F.count("*").alias("records"),
        *[
            cpm[i].alias(f"cpm_p{percentile}")
            for i, percentile in enumerate(percentiles)
        ],
    )


def reach_rollup_estimate(records: DataFrame) -> DataFrame:
    """Estimate deduplicated reach and frequency per campaign and week from daily records.

    Age and gender segments are disjoint, so reach is additive across them. Within a segment, each
    row is modeled as a random sample from a shared population. A row's frequency indicates the
    population size: the smaller the population, the more repeat impressions. That size then
    determines the expected overlap between rows.

    The estimate is bounded by ``reach_low`` (each segment's largest row fully overlaps its other
    rows) and ``reach_high`` (no overlap). A row with missing or invalid reach still contributes its
    impressions, and its reach is assumed to be between one and its impression count.
    """
    reach = F.col("reach")
    impressions = F.col("impressions")
    daily_records = (
        get_latest_daily_records(records, reach=parse_count(reach))
        .filter(impressions > 0)
        .withColumn("reach", F.when(reach.between(1, impressions), reach))
    )
    campaign_week = [
        "campaign_id",
        week_start(F.col("report_date")).alias("week_start"),
    ]
    segments = daily_records.groupBy(
        *campaign_week, F.lower("age"), F.lower("gender")
    ).agg(
        F.count("*").alias("records"),
        F.sum(impressions).alias("impressions"),
        F.max(F.coalesce(reach, F.lit(1))).alias("reach_low"),
        F.sum(F.coalesce(reach, impressions)).alias("reach_high"),
        F.sum(
            impressions * _estimate_poisson_rate(safe_divide(impressions, reach))
        ).alias("weighted_draws"),
        F.sum(F.when(reach.isNotNull(), F.pow(impressions, 2))).alias(
            "squared_impressions"
        ),
    )
    # I impressions over a population of N give a Poisson rate of I / N. Fit 1 / N by least squares over the rows.
    poisson_rate = impressions * safe_divide(
        F.col("weighted_draws"), F.col("squared_impressions")
    )
    expected_reach = F.coalesce(
        safe_divide(impressions * -F.expm1(-poisson_rate), poisson_rate), impressions
    )
    clamped_reach = F.least(F.greatest(expected_reach, "reach_low"), "reach_high")
    return segments.groupBy("campaign_id", "week_start").agg(
        *sum_columns("records", "impressions", "reach_low"),
        F.round(F.sum(clamped_reach)).cast("long").alias("estimated_reach"),
        *sum_columns("reach_high"),
        safe_divide(F.sum(impressions), F.round(F.sum(clamped_reach))).alias(
            "estimated_frequency"
        ),
    )


def _estimate_poisson_rate(frequency: Column) -> Column:
    """Estimate the Poisson rate x at which reached users see an average of ``frequency`` impressions.

    This closed form approximates the root of x / (1 - exp(-x)) = frequency to within a third of a percent.
    """
    return frequency * -F.expm1(-2 * (frequency - 1) / F.cbrt(frequency))
