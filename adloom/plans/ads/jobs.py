"""Ad performance reporting jobs. All except the coverage job read the stored insight records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from adloom.plans.ads import coverage, estimates, performance, rollups, tieout
from adloom.sinks.table_store import open_store
from adloom.sources.tables import DEFAULT_AS_OF, read_table

# Earliest date for which reports are retained.
DEFAULT_HISTORY_START = date(2023, 11, 1)


def insights_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    level: str = "adset",
    breakdowns: Sequence[str] = ("gender",),
    since: date = DEFAULT_HISTORY_START,
    until: date | None = None,
    increment_days: int = 7,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Roll up daily metrics by level, breakdowns and date bucket. ``until`` defaults to the day before ``as_of``."""
    until = until or as_of.date() - timedelta(days=1)
    return rollups.insights_rollup(
        _read_insight_records(spark, data_dir),
        level,
        breakdowns,
        since,
        until,
        increment_days,
    )


def hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals from ad to account level, with each entity's share of its parent's spend."""
    return rollups.compute_hierarchy_totals(_read_insight_records(spark, data_dir))


def audience_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each account's spend and engagement by age and gender."""
    return rollups.compute_audience_breakdown(_read_insight_records(spark, data_dir))


def campaign_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's daily delivery, CTR, CPM and CPC, with rolling 7-day spend."""
    return performance.compute_campaign_daily_performance(
        _read_insight_records(spark, data_dir)
    )


def video_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views per watch milestone and cost per completed view for each video ad."""
    return performance.compute_video_funnel(_read_insight_records(spark, data_dir))


def action_cost_and_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost per action and return on ad spend by campaign and action type."""
    return performance.compute_action_cost_and_value(
        _read_insight_records(spark, data_dir)
    )


def top_ads_per_account(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each account's top ads by engagement rate."""
    return performance.get_top_ads_per_account(
        _read_insight_records(spark, data_dir), **options
    )


def account_spend_pacing(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Track each account's month-to-date spend and flag days that deviate from its moving average."""
    return performance.compute_account_spend_pacing(
        _read_insight_records(spark, data_dir), **options
    )


def report_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = DEFAULT_HISTORY_START,
    until: date | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """List each account's date ranges with no completed report, for backfilling. Yesterday's report is not due yet."""
    until = until or as_of.date() - timedelta(days=2)
    return coverage.report_coverage_gaps(
        read_table(spark, data_dir, "report_requests"), since, until
    )


def approx_active_ads(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Sequence[int] = (1, 7, 30),
    output_dir: str | None = None,
) -> DataFrame:
    """Store daily sketches of active ads and estimate distinct ad counts over trailing windows."""
    store = open_store(spark, output_dir, "approx_active_ads")
    sketches = estimates.daily_ad_sketches(_read_insight_records(spark, data_dir))
    if "daily_ad_sketches" in store:
        sketches = estimates.merge_ad_sketches(
            store.read("daily_ad_sketches"), sketches
        )
    store.replace("daily_ad_sketches", sketches)
    return estimates.estimate_active_ads(store.read("daily_ad_sketches"), periods)


def approx_cpm_quantiles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute approximate CPM quantiles by age and gender."""
    return estimates.cpm_quantiles(_read_insight_records(spark, data_dir), **options)


def reach_rollup_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly reach and frequency for each campaign."""
    return estimates.reach_rollup_estimate(_read_insight_records(spark, data_dir))


def reach_estimate_errors(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Evaluate weekly reach estimates against the reach reported by the ads API, where available."""
    weekly_reports = read_table(spark, data_dir, "campaign_weeks")
    return tieout.compute_reach_estimate_errors(
        reach_rollup_estimate(spark, data_dir), weekly_reports, **options
    )


def campaign_totals_tieout(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Reconcile daily records with the ads API's weekly campaign totals to find weeks to re-extract."""
    weekly_reports = read_table(spark, data_dir, "campaign_weeks")
    return tieout.reconcile_campaign_totals(
        _read_insight_records(spark, data_dir), weekly_reports, **options
    )


def _read_insight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "insight_records")
