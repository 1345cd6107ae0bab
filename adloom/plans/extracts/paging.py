"""Report completeness checks, pagination audits and schema drift audits for fetched pages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from adloom.functions.numbers import sum_or_zero
from adloom.operators.keyed import join_lookup, with_group_aggregates
from adloom.operators.ordered import running_last, running_sum, with_running_aggregates
from adloom.schemas import RECORD_FIELDS
from adloom.sources.pages import decode_pages, extract_page_metadata

MAX_BROADCAST_REPORTS = 2_000_000


def get_latest_pages(page_metadata: DataFrame) -> DataFrame:
    """Return attempt counts and the latest usable fetch (highest ``fetch_id``) for each report and page number."""
    usable_fetch = F.when(
        F.col("usable"), F.struct("fetch_id", "records", "next_cursor", "stops")
    )
    return (
        page_metadata.groupBy("report_run_id", "page_number")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("usable").alias("usable_attempts"),
            F.max(usable_fetch).alias("latest"),
        )
        .select(
            "report_run_id", "page_number", "attempts", "usable_attempts", "latest.*"
        )
    )


@dataclass(frozen=True)
class ReportCompleteness:
    """Fetched reports, split into complete and incomplete.

    Attributes:
        pages: The ``report_run_id``, ``fetch_id`` and ``records`` of each page of a complete report.
        incomplete: Incomplete reports, with their ``end_page`` if known, ``usable_pages`` and a ``reason``.
    """

    pages: DataFrame
    incomplete: DataFrame


def check_report_completeness(
    requests: DataFrame, fetches: DataFrame
) -> ReportCompleteness:
    """Determine which of the requested reports have been fully fetched.

    A report ends at the first page that stops pagination, and is complete if every page from 1 through
    that page is usable. Later pages are ignored. Only page metadata is shuffled, never response bodies.
    """
    requested_ids = requests.select("report_run_id")
    if requested_ids.count() <= MAX_BROADCAST_REPORTS:
        page_metadata = extract_page_metadata(
            fetches.join(F.broadcast(requested_ids), "report_run_id", "left_semi")
        )
    else:
        page_metadata = join_lookup(
            extract_page_metadata(fetches), requested_ids, ["report_run_id"], "inner"
        )

    page_number = F.col("page_number")
    end_page = F.col("end_page")
    pages = with_group_aggregates(
        get_latest_pages(page_metadata),
        ["report_run_id"],
        end_page=F.min(F.when(F.col("stops") & (page_number >= 1), page_number)),
    )
    is_valid_page = F.col("fetch_id").isNotNull() & page_number.between(
        1, F.coalesce(end_page, page_number)
    )
    reports = pages.groupBy("report_run_id", "end_page").agg(
        F.count_if(is_valid_page).alias("usable_pages")
    )
    is_complete = end_page.eqNullSafe(F.col("usable_pages"))

    complete_report_pages = join_lookup(
        pages.filter(is_valid_page),
        reports.filter(is_complete).select("report_run_id"),
        ["report_run_id"],
        "left_semi",
    )
    reason = F.when(end_page.isNull(), "no page ends the report").otherwise(
        "pages are missing"
    )
    return ReportCompleteness(
        complete_report_pages.select("report_run_id", "fetch_id", "records"),
        reports.filter(~is_complete).withColumn("reason", reason),
    )


def audit_pages(fetches: DataFrame) -> DataFrame:
    """Return one row per fetched page with attempt and record counts, a running total and pagination flags.

    ``past_end`` marks pages after one that stops pagination. ``follows_gap`` marks pages whose
    predecessor has no usable fetch.
    """
    page_number = F.col("page_number")
    page_stats = with_running_aggregates(
        get_latest_pages(extract_page_metadata(fetches)).drop("fetch_id"),
        ["report_run_id"],
        ["page_number"],
        earlier_records=running_sum(F.col("records")),
        earlier_stops=running_sum(F.col("stops").cast("int")),
        last_usable_page=running_last(
            F.when(F.col("usable_attempts") > 0, page_number)
        ),
    )
    return page_stats.withColumns(
        {
            "running_records": F.col("earlier_records") + F.zeroifnull("records"),
            "past_end": F.col("earlier_stops") > 0,
            "follows_gap": (page_number > 1)
            & ~F.col("last_usable_page").eqNullSafe(page_number.cast("long") - 1),
        }
    ).drop("earlier_records", "earlier_stops", "last_usable_page")


def audit_schema_drift(fetches: DataFrame) -> DataFrame:
    """Return occurrence counts and first/last seen times for each field in the API responses or the record schema."""
    pages = decode_pages(
        fetches.filter(F.col("http_status") == 200), MapType(StringType(), StringType())
    )
    observed_fields = (
        pages.select("report_run_id", "fetched_at", F.explode("data").alias("record"))
        .withColumn("field_name", F.explode(F.array_distinct(F.map_keys("record"))))
        .drop("record")
    )
    declared_fields = fetches.sparkSession.range(1).select(
        F.explode(F.lit(list(RECORD_FIELDS))).alias("field_name")
    )
    report_field_stats = observed_fields.groupBy("field_name", "report_run_id").agg(
        F.count("*").alias("records"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    return (
        report_field_stats.unionByName(declared_fields, allowMissingColumns=True)
        .groupBy(
            "field_name", F.col("field_name").isin(*RECORD_FIELDS).alias("declared")
        )
        .agg(
            sum_or_zero("records").alias("records"),
            F.count("report_run_id").alias("reports"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
