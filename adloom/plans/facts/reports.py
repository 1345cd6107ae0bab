"""Reports on the stored fact table. Each reads only the date partitions it needs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.numbers import safe_divide
from adloom.operators.records import sum_columns
from adloom.plans.ads.rollups import LEVELS
from adloom.plans.extracts.stored_records import filter_by_accounts
from adloom.plans.facts.table import FACT_TABLE
from adloom.sinks.table_store import TableStore

BREAKDOWN_COLUMNS = {"age": "target_age_range", "gender": "target_gender"}

_MEASURES = ("impressions", "spend", "link_clicks")


def build_period_report(
    store: TableStore,
    since: date,
    until: date,
    level: str = "campaign",
    breakdowns: Sequence[str] = (),
    accounts: Sequence[str] | None = None,
    table: str = FACT_TABLE,
) -> DataFrame:
    """Compare delivery and cost metrics from ``since`` to ``until`` with the prior period of the same length.

    Both dates are inclusive. Multi-day facts are excluded to avoid double counting the daily ones.
    """
    if (
        level not in LEVELS
        or not set(breakdowns) <= BREAKDOWN_COLUMNS.keys()
        or until < since
    ):
        raise ValueError(
            f"choose a level of {LEVELS}, breakdowns of {tuple(BREAKDOWN_COLUMNS)}, and since <= until"
        )
    partition_dates = [
        until - timedelta(days=offset)
        for offset in range(2 * ((until - since).days + 1))
    ]
    group_keys = [*dict.fromkeys(["account_id", f"{level}_id"]), *breakdowns]

    # Pre-aggregate to one row per ad and period, so counting distinct ads does not duplicate the fact rows.
    ad_totals = (
        filter_by_accounts(store.read(table, partition_dates), accounts)
        .filter(F.col("report_start_dt") == F.col("report_end_dt"))
        .withColumnsRenamed(
            {column: name for name, column in BREAKDOWN_COLUMNS.items()}
        )
        .groupBy(
            *dict.fromkeys([*group_keys, "ad_id"]),
            (F.col("report_date") >= since).alias("is_current"),
        )
        .agg(*sum_columns(*_MEASURES))
    )

    def build_metrics(in_period: Column, prefix: str) -> list[Column]:
        totals = {
            name: F.sum(F.when(in_period, F.col(name))).cast(
                ad_totals.schema[name].dataType
            )
            for name in _MEASURES
        }
        metrics = {
            "ads": F.count_if(in_period),
            **totals,
            "cpc": safe_divide(totals["spend"], totals["link_clicks"]),
        }
        return [metric.alias(prefix + name) for name, metric in metrics.items()]

    report = ad_totals.groupBy(*group_keys).agg(
        *build_metrics(F.col("is_current"), ""),
        *build_metrics(~F.col("is_current"), "prior_"),
    )
    return report.withColumn(
        "spend_ratio", safe_divide(F.col("spend"), F.col("prior_spend"))
    )
