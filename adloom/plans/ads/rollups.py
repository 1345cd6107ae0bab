"""Aggregations at a coarser grain than ad, day and audience."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.numbers import safe_divide
from adloom.functions.parsing import parse_as
from adloom.operators.keyed import with_group_aggregates
from adloom.operators.records import (
    action_count,
    get_latest_daily_records,
    extract_value,
    sum_columns,
)
from adloom.schemas import EXTRACT_FIELDS
from adloom.workspace import materialize

LEVELS = ("account", "campaign", "adset", "ad")

# Fact columns that can be summed across rows. Reach, unique counts, frequency and averages are non-additive.
ADDITIVE_MEASURES = (
    "impressions",
    "spend",
    "page_engagement_count",
    "like_count",
    "post_engagement_count",
    "post_share_count",
    "comment_count",
    "post_reaction_count",
    "outbound_clicks",
    "link_clicks",
    "video_p25_watched_count",
    "video_p50_watched_count",
    "video_p75_watched_count",
    "video_p95_watched_count",
    "video_p100_watched_count",
    "video_10_sec_watched_count",
    "video_30_sec_watched_count",
    "social_impressions",
    "call_to_action_clicks",
)


def insights_rollup(
    records: DataFrame,
    level: str,
    breakdowns: Sequence[str],
    since: date,
    until: date,
    increment_days: int = 1,
) -> DataFrame:
    """Sum the additive measures by ``level``, ``breakdowns`` and date buckets starting at ``since``."""
    if level not in LEVELS:
        raise ValueError(f"level must be one of {LEVELS}, not {level!r}")
    if increment_days < 1:
        raise ValueError("increment_days must be at least 1")
    measures = {
        field.fact_name: parse_as(extract_value(field), field.data_type)
        for field in EXTRACT_FIELDS
        if field.fact_name in ADDITIVE_MEASURES
    }
    # Valid ISO dates sort lexicographically, so filter on the raw string to allow predicate pushdown.
    records_in_range = records.filter(
        F.col("date_start").between(since.isoformat(), until.isoformat())
    )
    bucket_start = F.date_sub(
        "report_date", F.datediff("report_date", F.lit(since)) % increment_days
    )
    bucket_end = F.least(F.date_add(bucket_start, increment_days - 1), F.lit(until))
    return (
        get_latest_daily_records(records_in_range, **measures)
        .groupBy(
            f"{level}_id",
            *breakdowns,
            bucket_start.alias("bucket_start"),
            bucket_end.alias("bucket_end"),
        )
        .agg(F.count("*").alias("records"), *sum_columns(*ADDITIVE_MEASURES))
    )


def compute_hierarchy_totals(records: DataFrame) -> DataFrame:
    """Compute monthly ad, ad set, campaign, account and grand totals, with each row's share of parent spend."""
    id_columns = [f"{level}_id" for level in LEVELS]
    ad_totals = (
        get_latest_daily_records(records)
        .groupBy(F.trunc("report_date", "month").alias("report_month"), *id_columns)
        .agg(F.count("*").alias("records"), *sum_columns("impressions", "spend"))
    )
    # Depth is the number of ID columns in the grouping set. It distinguishes a rolled-up ID from a null in the data.
    depth = F.col("depth")
    totals = materialize(
        ad_totals.groupingSets(
            [["report_month", *id_columns[:n]] for n in range(len(id_columns) + 1)],
            "report_month",
            *id_columns,
        ).agg(
            (len(id_columns) - F.bit_count(F.grouping_id())).alias("depth"),
            *sum_columns("records", "impressions", "spend"),
        )
    )

    def build_hierarchy_key(levels_up: int) -> Column:
        path_ids = [
            F.when(depth - levels_up > n, F.col(name)).alias(name)
            for n, name in enumerate(id_columns)
        ]
        return F.struct("report_month", (depth - levels_up).alias("depth"), *path_ids)

    parents = totals.filter(depth < len(id_columns)).select(
        build_hierarchy_key(0).alias("parent"), F.col("spend").alias("parent_spend")
    )
    return (
        totals.withColumn("parent", build_hierarchy_key(1))
        .join(parents, "parent", "left")
        .select(
            "report_month",
            F.lit(["total", *LEVELS])[depth].alias("level"),
            *id_columns,
            "records",
            "impressions",
            F.col("spend").cast("decimal(28,2)"),
            safe_divide(F.col("spend"), F.col("parent_spend")).alias("spend_share"),
        )
    )


def compute_audience_breakdown(records: DataFrame) -> DataFrame:
    """Aggregate each account's spend and engagement by age and gender, by age, and by gender.

    An ``engagement_index`` above 1 means the segment's engagement rate exceeds the account's overall rate.
    """
    measures = ("impressions", "spend", "engagements")
    segment_totals = (
        get_latest_daily_records(records, engagements=action_count("post_engagement"))
        .groupBy("account_id", "age", "gender")
        .agg(*sum_columns(*measures))
    )
    breakdown = (
        F.when(F.grouping("gender") == 1, "age")
        .when(F.grouping("age") == 1, "gender")
        .otherwise("age, gender")
    )
    grouping_sets = [
        ["account_id", "age", "gender"],
        ["account_id", "age"],
        ["account_id", "gender"],
    ]
    breakdown_totals = segment_totals.groupingSets(
        grouping_sets, *grouping_sets[0]
    ).agg(breakdown.alias("breakdown"), *sum_columns(*measures))
    with_account_metrics = with_group_aggregates(
        breakdown_totals,
        ["account_id", "breakdown"],
        account_spend=F.sum("spend"),
        account_rate=safe_divide(F.sum("engagements"), F.sum("impressions")),
    )
    engagement_rate = safe_divide(F.col("engagements"), F.col("impressions"))
    return with_account_metrics.select(
        "account_id",
        "breakdown",
        "age",
        "gender",
        "impressions",
        F.col("spend").cast("decimal(28,2)"),
        "engagements",
        safe_divide(F.col("spend"), F.col("account_spend")).alias("spend_share"),
        engagement_rate.alias("engagement_rate"),
        safe_divide(engagement_rate, F.col("account_rate")).alias("engagement_index"),
    )
