"""Reconcile metrics derived from daily records with the ads API's weekly campaign totals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.numbers import safe_divide
from adloom.functions.parsing import parse_count, parse_money
from adloom.functions.times import week_start
from adloom.operators.keyed import latest_per_key
from adloom.operators.records import get_latest_daily_records, sum_columns

_CAMPAIGN_WEEK_KEY = ["campaign_id", "week_start"]


def get_latest_weekly_reports(weeks: DataFrame) -> DataFrame:
    """Return the latest report for each campaign and week, with metrics parsed to numeric types."""
    return latest_per_key(
        weeks.dropna(subset="campaign_id"),
        _CAMPAIGN_WEEK_KEY,
        ["extracted_at", "summary_id"],
    ).select(
        *_CAMPAIGN_WEEK_KEY,
        parse_count(F.col("impressions")).alias("reported_impressions"),
        parse_money(F.col("spend")).alias("reported_spend"),
        parse_count(F.col("reach")).alias("reported_reach"),
    )


def reconcile_campaign_totals(
    records: DataFrame, weeks: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Compare summed daily records with reported totals for each campaign week present in either input.

    The ``verdict`` is ``close`` for differences of up to ``tolerance`` times the reported value.
    Weeks marked ``differs`` or ``no_records`` should be re-extracted.
    """
    computed_totals = (
        get_latest_daily_records(records)
        .dropna(subset="campaign_id")
        .groupBy("campaign_id", week_start(F.col("report_date")).alias("week_start"))
        .agg(F.count("*").alias("records"), *sum_columns("impressions", "spend"))
    )
    reported_totals = get_latest_weekly_reports(weeks).withColumn(
        "is_reported", F.lit(True)
    )
    diffs = {
        name: F.col(name) - F.col(f"reported_{name}")
        for name in ("impressions", "spend")
    }
    within_tolerance = [
        F.abs(diff) <= F.abs(f"reported_{name}") * F.lit(Decimal(str(tolerance)))
        for name, diff in diffs.items()
    ]
    match_status = (
        F.when(F.col("is_reported").isNull(), "unreported")
        .when(F.col("records").isNull(), "no_records")
        .when(diffs["impressions"].isNull() | diffs["spend"].isNull(), "unknown")
        .when((diffs["impressions"] == 0) & (diffs["spend"] == 0), "equal")
        .when(within_tolerance[0] & within_tolerance[1], "close")
        .otherwise("differs")
    )
    return computed_totals.join(reported_totals, _CAMPAIGN_WEEK_KEY, "full").select(
        *_CAMPAIGN_WEEK_KEY,
        F.zeroifnull("records").alias("records"),
        *diffs,
        *[f"reported_{name}" for name in diffs],
        *[
            diff.cast(computed_totals.schema[name].dataType).alias(f"{name}_gap")
            for name, diff in diffs.items()
        ],
        match_status.alias("verdict"),
    )


def compute_reach_estimate_errors(
    estimates: DataFrame, weeks: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Compute the relative errors of estimated weekly reach and summed daily reach against reported reach.

    Only weeks whose impressions match the report within ``tolerance`` are kept, so both sides cover the same delivery.
    """
    reported_reach = F.col("reported_reach")
    is_comparable = (
        F.abs(safe_divide(F.col("impressions"), F.col("reported_impressions")) - 1)
        <= tolerance
    )
    return (
        estimates.join(get_latest_weekly_reports(weeks), _CAMPAIGN_WEEK_KEY)
        .filter(is_comparable & (reported_reach > 0))
        .select(
            *_CAMPAIGN_WEEK_KEY,
            reported_reach,
            "estimated_reach",
            (safe_divide(F.col("estimated_reach"), reported_reach) - 1).alias(
                "estimate_error"
            ),
            (safe_divide(F.col("reach_high"), reported_reach) - 1).alias(
                "summed_reach_error"
            ),
            reported_reach.between(F.col("reach_low"), F.col("reach_high")).alias(
                "within_bounds"
            ),
        )
    )
