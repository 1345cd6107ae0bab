"""Tests for reconciling daily sums and reach estimates against the ads API's weekly totals."""

from __future__ import annotations

from datetime import date, datetime

from adloom.plans.ads import jobs, tieout
from tests.builders import make_ad_record
from tests.support import multiset, create_df, collect_row_multiset


def test_reconciliation_assigns_each_verdict_with_inclusive_ten_percent_tolerance(
    spark,
):
    impressions_by_campaign = {
        "equal": "100",
        "close": "110",
        "differs": "111",
        "unknown": "n/a",
        "unreported": "1",
        None: "1",
    }
    records = [
        make_ad_record(
            str(campaign),
            "2024-01-07",
            campaign_id=campaign,
            impressions=impressions,
            spend="1.004",
        )
        for campaign, impressions in impressions_by_campaign.items()
    ]
    base_report = {
        "week_start": date(2024, 1, 1),
        "extracted_at": datetime(2024, 1, 9),
        "impressions": "100",
        "spend": "1",
    }
    weekly_reports = [
        base_report | {"campaign_id": campaign}
        for campaign in ("equal", "close", "differs", "unknown", "no_records", None)
    ]
    weekly_reports.append(
        weekly_reports[0] | {"extracted_at": datetime(2024, 1, 5), "impressions": "40"}
    )

    tables = create_df(spark, "insight_records", records), create_df(
        spark, "campaign_weeks", weekly_reports
    )
    verdicts = tieout.reconcile_campaign_totals(*tables)
    expected_verdicts = (
        "equal",
        "close",
        "differs",
        "unknown",
        "unreported",
        "no_records",
    )
    assert collect_row_multiset(verdicts, "campaign_id", "verdict") == multiset(
        *zip(expected_verdicts, expected_verdicts, strict=True)
    )


def test_reach_estimate_has_lower_median_error_than_summed_daily_reach(
    spark, sample_dir
):
    errors = jobs.reach_estimate_errors(spark, sample_dir).toPandas()
    assert len(errors) >= 20
    assert (
        errors.estimate_error.abs().median() < errors.summed_reach_error.abs().median()
    )
