"""Delivery and cost metrics for campaigns and ads.

Sums ignore nulls and return null if all inputs are null. Undefined ratios are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.functions.actions import distinct_action_types, get_action_value
from adloom.functions.numbers import safe_divide, sum_or_zero
from adloom.functions.parsing import parse_count, parse_money
from adloom.operators.keyed import top_n_per_key, with_group_aggregates
from adloom.operators.records import (
    action_count,
    get_latest_daily_records,
    first_entry_count,
    latest_value,
    sum_columns,
)

WATCHED_PERCENTAGES = (25, 50, 75, 95, 100)


def compute_campaign_daily_performance(records: DataFrame) -> DataFrame:
    """Compute each campaign's daily delivery, CTR, CPM and CPC, with rolling 7-day spend."""
    daily_totals = (
        get_latest_daily_records(records, link_clicks=action_count("link_click"))
        .groupBy("campaign_id", "report_date")
        .agg(
            latest_value("campaign_name"),
            F.count_distinct("ad_id").alias("ads"),
            *sum_columns("impressions", "spend", "link_clicks"),
        )
    )
    # Already aggregated to one row per day, so window partition size is bounded by the number of days.
    window_7d = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(-6, 0)
    )
    impressions = F.col("impressions")
    spend = F.col("spend")
    clicks = F.col("link_clicks")
    return daily_totals.withColumns(
        {
            "spend_7d": F.sum(spend).over(window_7d).cast("decimal(28,2)"),
            "ctr": safe_divide(clicks, impressions),
            "cpm": safe_divide(1000 * spend, impressions),
            "cpc": safe_divide(spend, clicks),
        }
    )


def compute_video_funnel(records: DataFrame) -> DataFrame:
    """Compute watch milestone counts, completion rate and cost, and average watch time for each ad with video views."""
    milestones = {
        f"p{percent}": first_entry_count(f"video_p{percent}_watched_actions")
        for percent in WATCHED_PERCENTAGES
    }
    latest_records = get_latest_daily_records(
        records,
        views=action_count("video_view"),
        watch_seconds=first_entry_count("video_avg_time_watched_actions"),
        **milestones,
    )
    weight = F.when(
        (F.col("views") > 0) & F.col("watch_seconds").isNotNull(),
        F.col("views").cast("double"),
    )
    return (
        latest_records.groupBy("ad_id")
        .agg(
            *sum_columns("views", *milestones, "spend"),
            safe_divide(F.sum("p100"), F.sum("views")).alias("completion_rate"),
            safe_divide(F.sum("spend"), F.sum("p100")).alias("cost_per_completion"),
            safe_divide(F.sum(weight * F.col("watch_seconds")), F.sum(weight)).alias(
                "avg_watch_seconds"
            ),
        )
        .filter(F.col("views") > 0)
    )


def compute_action_cost_and_value(records: DataFrame) -> DataFrame:
    """Compute cost per action and return on ad spend by campaign and action type.

    Both metrics use the campaign's total spend, including records without that action type.
    """

    def get_action_types(column_name: str) -> Column:
        return F.coalesce(distinct_action_types(F.col(column_name)), F.array())

    # Append a null action type to hold each record's spend, so one pass yields per-type totals and campaign spend.
    action_types = F.array_append(
        F.array_union(get_action_types("actions"), get_action_types("action_values")),
        None,
    )
    action_type = F.col("action_type")
    action_totals = (
        get_latest_daily_records(records)
        .withColumn("action_type", F.explode(action_types))
        .groupBy("campaign_id", "action_type")
        .agg(
            F.sum(parse_count(get_action_value(F.col("actions"), action_type))).alias(
                "action_count"
            ),
            F.sum(
                parse_money(get_action_value(F.col("action_values"), action_type))
            ).alias("action_value"),
            F.sum(F.when(action_type.isNull(), F.col("spend"))).alias("spend"),
        )
    )
    return (
        with_group_aggregates(
            action_totals, ["campaign_id"], campaign_spend=F.max("spend")
        )
        .filter(action_type.isNotNull())
        .drop("spend")
        .withColumns(
            {
                "cost_per_action": safe_divide(
                    F.col("campaign_spend"), F.col("action_count")
                ),
                "return_on_spend": safe_divide(
                    F.col("action_value"), F.col("campaign_spend")
                ),
            }
        )
    )


def get_top_ads_per_account(
    records: DataFrame, count: int = 5, min_impressions: int = 1000
) -> DataFrame:
    """Return each account's top ``count`` ads by engagement rate, excluding ads below ``min_impressions``."""
    eligible_ads = (
        get_latest_daily_records(records, engagements=action_count("post_engagement"))
        .groupBy("account_id", "ad_id")
        .agg(
            latest_value("ad_name"),
            sum_or_zero("impressions").alias("impressions"),
            sum_or_zero("engagements").alias("engagements"),
        )
        .filter(F.col("impressions") >= min_impressions)
        .withColumn(
            "engagement_rate", safe_divide(F.col("engagements"), F.col("impressions"))
        )
    )
    order_by = [F.desc("engagement_rate"), F.desc("impressions"), F.asc("ad_id")]
    return top_n_per_key(
        eligible_ads, ["account_id"], order_by, count, "ad_rank"
    ).select("account_id", "ad_rank", *eligible_ads.columns[1:])


def compute_account_spend_pacing(
    records: DataFrame, days: int = 11, low_percent: int = 90, high_percent: int = 110
) -> DataFrame:
    """Compute each account's daily and month-to-date spend, with pacing against its last ``days`` active days."""
    daily_spend = (
        get_latest_daily_records(records)
        .groupBy("account_id", "report_date")
        .agg(sum_or_zero("spend").alias("spend"))
    )
    # Already aggregated to one row per day, so window partition size is bounded by the number of days.
    rolling_window = (
        Window.partitionBy("account_id").orderBy("report_date").rowsBetween(1 - days, 0)
    )
    month_window = Window.partitionBy(
        "account_id", F.trunc("report_date", "month")
    ).orderBy("report_date")
    rolling_spend = F.sum("spend").over(rolling_window).cast("decimal(30,2)")
    day_count = F.count("*").over(rolling_window).cast("decimal(4,0)")
    # Cross-multiply to avoid rounding the average: spend exactly at a threshold must count as steady.
    scaled_spend = 100 * F.col("spend") * day_count
    pace = (
        F.when(rolling_spend <= 0, "idle")
        .when(scaled_spend < low_percent * rolling_spend, "low")
        .when(scaled_spend > high_percent * rolling_spend, "high")
        .otherwise("steady")
    )
    month_to_date = F.sum("spend").over(month_window).cast("decimal(28,2)")
    # Apply the per-account window first so the monthly window can reuse its shuffle.
    with_pacing = daily_spend.withColumns(
        {"avg_spend": safe_divide(rolling_spend, day_count), "pace": pace}
    )
    return with_pacing.select(
        *daily_spend.columns,
        month_to_date.alias("month_to_date_spend"),
        "avg_spend",
        "pace",
    )
