"""Streaming updates to the fact table, campaign totals and report progress from ad data.

Each job has two steps: a stateless transformation of the stream, and an update of stored tables
from each transformed micro-batch. Results are independent of batch order and size.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.numbers import sum_or_zero
from adloom.functions.parsing import parse_count, parse_money
from adloom.functions.times import week_start
from adloom.operators.keyed import join_lookup
from adloom.operators.merge import upsert_newest
from adloom.operators.records import (
    DAILY_KEY,
    RECORD_VERSION,
    filter_daily_records,
    flatten_insights,
)
from adloom.operators.validation import get_valid_records, validate_fields
from adloom.plans.facts.table import (
    add_audit_columns,
    quarantine_rows,
    quarantine_records,
    upsert_facts,
    add_version_columns,
)
from adloom.schemas import RECORD_KEY
from adloom.sinks.table_store import (
    TableStore,
    build_daily_layout,
    collect_distinct_days,
)
from adloom.sources.pages import decode_pages, unusable_fetches
from adloom.streaming.runner import LANDED_FILE, LANDED_ROW

CAMPAIGN_TOTALS = "campaign_totals"
REPORT_PROGRESS = "report_progress"
CAMPAIGN_FIELDS = (*RECORD_KEY, *RECORD_VERSION, "campaign_id", "impressions", "spend")

_FETCH_COLUMNS = [
    "fetch_id",
    "report_run_id",
    "page_number",
    "after_cursor",
    "http_status",
    "fetched_at",
]


def parse_and_validate_records(fetches: DataFrame) -> DataFrame:
    """Return one typed, validated row per record, plus one row with the raw body per unusable fetch."""
    is_usable = F.col("usable")
    passthrough_columns = [*_FETCH_COLUMNS, LANDED_FILE, LANDED_ROW, "usable", "body"]
    records = (
        decode_pages(fetches)
        .withColumn("body", F.when(~is_usable, F.col("body")))
        .select(
            *passthrough_columns, F.posexplode_outer("data").alias("position", "record")
        )
        .filter(~is_usable | F.col("position").isNotNull())
        .select(*passthrough_columns, "position", "record.*")
    )
    return validate_fields(
        flatten_insights(records, [*passthrough_columns, "position"]),
        [*passthrough_columns, "position"],
    )


def ingest_facts(store: TableStore, batch: DataFrame, as_of: datetime) -> None:
    """Upsert a batch's valid records into the fact table and quarantine invalid records and unusable fetches."""
    records = batch.filter("usable")
    facts = add_version_columns(
        get_valid_records(records), "fetched_at", "fetch_id", "position"
    )
    upsert_facts(
        store,
        add_audit_columns(facts, F.col("report_run_id"), F.col(LANDED_FILE), as_of),
    )
    quarantine_records(store, records)
    quarantine_rows(
        store,
        "unusable_fetches",
        unusable_fetches(batch.select(*_FETCH_COLUMNS, "body", "usable")),
        ["fetch_id"],
    )


def select_campaign_metrics(records: DataFrame) -> DataFrame:
    """Select the columns needed for campaign totals from all versions of the daily records."""
    return filter_daily_records(records).select(
        *DAILY_KEY,
        *RECORD_VERSION,
        LANDED_ROW,
        "campaign_id",
        parse_count(F.col("impressions")).alias("impressions"),
        parse_money(F.col("spend")).alias("spend"),
    )


def update_campaign_totals(store: TableStore, batch: DataFrame) -> None:
    """Upsert the latest version of each record and recompute totals for the batch's report dates.

    A restated record therefore replaces its previous metrics, even if it moved to another campaign.
    """
    affected_days = collect_distinct_days(batch, "report_date")
    layout = build_daily_layout("report_date")
    upsert_fn = partial(upsert_newest, keys=DAILY_KEY, version=RECORD_VERSION)
    store.merge_keys("current_figures", batch, layout, DAILY_KEY, upsert_fn)
    totals = (
        store.read("current_figures", affected_days)
        .groupBy("campaign_id", "report_date")
        .agg(
            F.count("*").alias("records"),
            sum_or_zero("impressions").alias("impressions"),
            sum_or_zero("spend").alias("spend"),
        )
    )
    store.replace_days(CAMPAIGN_TOTALS, totals, layout, affected_days)


def update_report_progress(store: TableStore, headers: DataFrame) -> None:
    """Merge a batch of page metadata into the stored page states and recompute progress for affected reports.

    Each page uses its earliest usable fetch. All state for a report is partitioned by the week the
    report was first seen, so finished weeks are not rewritten. Report ids increase over time, so
    filtering on the batch's id range lets the partition lookup skip older files.
    """
    report_weeks = headers.groupBy("report_run_id").agg(
        week_start(F.min("fetched_at")).alias("week")
    )
    if REPORT_PROGRESS in store:
        in_id_range = F.col("report_run_id").between(
            *headers.agg(F.min("report_run_id"), F.max("report_run_id")).first()
        )
        stored_weeks = (
            store.read(REPORT_PROGRESS)
            .filter(in_id_range)
            .select("report_run_id", F.col("week").alias("filed_under"))
        )
        report_weeks = report_weeks.join(stored_weeks, "report_run_id", "left").select(
            "report_run_id", F.coalesce("filed_under", "week").alias("week")
        )
    fetches = join_lookup(headers, report_weeks, ["report_run_id"]).select(
        "week",
        "report_run_id",
        "page_number",
        F.lit(1).cast("long").alias("fetches"),
        (~F.col("usable")).cast("long").alias("failed_fetches"),
        F.when(
            F.col("usable"), F.struct("fetched_at", "fetch_id", "records", "stops")
        ).alias("first"),
    )
    affected_weeks = collect_distinct_days(report_weeks, "week")
    layout = build_daily_layout("week")
    store.merge_days("page_states", fetches, layout, _merge_page_states, affected_weeks)
    store.replace_days(
        REPORT_PROGRESS,
        _aggregate_report_progress(store.read("page_states", affected_weeks)),
        layout,
        affected_weeks,
    )


def _merge_page_states(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return (
        stored.unionByName(incoming)
        .groupBy("week", "report_run_id", "page_number")
        .agg(
            F.sum("fetches").alias("fetches"),
            F.sum("failed_fetches").alias("failed_fetches"),
            F.min("first").alias("first"),
        )
    )


def _aggregate_report_progress(page_states: DataFrame) -> DataFrame:
    page_number = F.col("page_number")
    first_fetch = F.col("first")
    end_page = F.col("end_page")
    end_pages = (
        page_states.filter(first_fetch["stops"] & (page_number >= 1))
        .groupBy("report_run_id")
        .agg(F.min(page_number).alias("end_page"))
    )
    is_valid_page = first_fetch.isNotNull() & page_number.between(
        1, F.coalesce(end_page, page_number)
    )
    is_complete = F.count_if(is_valid_page).eqNullSafe(F.max(end_page))
    return (
        join_lookup(page_states, end_pages, ["report_run_id"])
        .groupBy("week", "report_run_id")
        .agg(
            F.sum("fetches").alias("fetches"),
            F.sum("failed_fetches").alias("failed_fetches"),
            F.max(end_page).alias("end_page"),
            F.count_if(is_valid_page).alias("pages"),
            sum_or_zero(F.when(is_valid_page, first_fetch["records"])).alias("records"),
            is_complete.alias("complete"),
            F.when(
                is_complete, F.max(F.when(is_valid_page, first_fetch["fetched_at"]))
            ).alias("completed_at"),
        )
    )
