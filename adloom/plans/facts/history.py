"""Track changes to ad attributes and metrics across reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.numbers import sum_or_zero
from adloom.functions.parsing import parse_count, parse_money
from adloom.operators.keyed import latest_per_key
from adloom.operators.ordered import (
    running_last,
    running_count,
    with_running_aggregates,
)
from adloom.operators.records import DAILY_KEY, RECORD_VERSION, filter_daily_records

AD_ATTRIBUTES = ("ad_name", "adset_id", "adset_name", "campaign_id", "campaign_name")


def build_ad_attribute_history(
    records: DataFrame, attributes: Sequence[str] = AD_ATTRIBUTES
) -> DataFrame:
    """Build the SCD Type 2 ad dimension, with a new version whenever ``attributes`` change.

    Records are deduplicated to one observation per ad and extraction time. A version is valid from its
    first observation until the next version starts. Reverting to earlier values also creates a new version.
    """
    ad_records = records.filter(F.col("ad_id").isNotNull()).select(
        "ad_id", *RECORD_VERSION, F.struct(*attributes).alias("values")
    )
    observations = with_running_aggregates(
        latest_per_key(ad_records, ["ad_id", "extracted_at"], ["record_id"]).drop(
            "record_id"
        ),
        ["ad_id"],
        ["extracted_at"],
        earlier_values=running_last(F.col("values")),
        seen=running_count(),
    )
    changes = observations.filter(
        ~F.col("values").eqNullSafe(F.col("earlier_values"))
    ).drop("earlier_values")
    # Add a sentinel row after each ad's last observation so its current version needs no special handling.
    sentinel_rows = observations.groupBy("ad_id").agg(F.count("*").alias("seen"))
    boundaries = with_running_aggregates(
        changes.unionByName(sentinel_rows, allowMissingColumns=True),
        ["ad_id"],
        ["seen"],
        opening=running_last(F.struct("values", "extracted_at", "seen")),
        version=running_count(),
    )
    return boundaries.filter(F.col("version") > 0).select(
        "ad_id",
        F.col("version").cast("int"),
        "opening.values.*",
        F.col("opening.extracted_at").alias("valid_from"),
        F.col("extracted_at").alias("valid_to"),
        (F.col("seen") - F.col("opening.seen")).alias("observations"),
    )


def build_restatement_report(records: DataFrame) -> DataFrame:
    """Count restatements of daily metrics and sum their deltas, by account and lag in days.

    The lag at which metrics stop changing is the lookback window that the incremental extract needs.
    """
    metrics = F.struct(
        parse_count(F.col("impressions")).alias("impressions"),
        parse_money(F.col("spend")).alias("spend"),
    )
    versions = (
        filter_daily_records(records)
        .select(*DAILY_KEY, *RECORD_VERSION, "account_id", metrics.alias("new"))
        .distinct()
    )
    version_pairs = with_running_aggregates(
        versions, DAILY_KEY, RECORD_VERSION, old=running_last(F.col("new"))
    )
    new, old = F.col("new"), F.col("old")
    return (
        version_pairs.filter(old.isNotNull())
        .groupBy(
            "account_id",
            F.datediff(F.to_date("extracted_at"), "report_date").alias("lag_days"),
        )
        .agg(
            F.count("*").alias("restatements"),
            F.count_if(new != old).alias("changed"),
            sum_or_zero(new["impressions"] - old["impressions"]).alias(
                "impressions_delta"
            ),
            sum_or_zero(new["spend"] - old["spend"])
            .cast("decimal(28,2)")
            .alias("spend_delta"),
        )
    )
