"""Daily run with API ingestion: fetch from the ads API, write the CSV extract and load the fact table.

In addition to the daily run's directories, ``pages/`` stores the API responses fetched so far.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.numbers import sum_or_zero
from adloom.functions.parsing import parse_date
from adloom.operators.keyed import join_lookup, broadcast_if_few, filter_by_keys
from adloom.operators.records import sum_columns
from adloom.operators.reshape import union_extracts
from adloom.plans.extracts.daily_run import DailyRun, DailyRunConfig
from adloom.plans.extracts.paging import ReportCompleteness
from adloom.plans.facts.table import FACT_TABLE, REJECTED_RECORDS, add_version_columns
from adloom.sinks.table_store import TableStore, collect_distinct_days
from adloom.sources import paged_reports
from adloom.sources.paged_reports import (
    BREAKDOWNS,
    COMPLETED,
    PageFetcher,
    ReportSpec,
    RetryPolicy,
)
from adloom.workspace import materialize, resolve_output_folder

FETCHED_PAGES = "fetched_pages"


@dataclass(frozen=True)
class PullConfig(DailyRunConfig):
    """Daily run configuration extended with API request settings.

    Attributes:
        fetcher: Callable that fetches one page. Specified as ``"package.module:function"`` in a config file.
        shape: The level, breakdowns, increment, fields and page size sent with every request.
        retry: Retry policy for each page request.
    """

    fetcher: PageFetcher | None = None
    shape: ReportSpec = ReportSpec()
    retry: RetryPolicy = RetryPolicy()

    def __post_init__(self) -> None:
        if unsupported_breakdowns := sorted(
            set(self.shape.breakdowns) - set(BREAKDOWNS)
        ):
            raise ValueError(
                f"the fact table cannot tell apart records that differ only in {', '.join(unsupported_breakdowns)}"
            )


class ApiPull(DailyRun):
    """A daily run that first paginates each report, using the fetcher or else replaying ``recorded_responses``.

    Pages are persisted as they are fetched, so a restarted run requests only the missing ones.
    """

    def __init__(
        self,
        requests: DataFrame,
        config: PullConfig,
        recorded_responses: DataFrame | None = None,
    ):
        config = replace(
            config,
            output_dir=resolve_output_folder(
                requests.sparkSession, config.output_dir, "api_pull"
            ),
        )
        self._asked = paged_reports.filter_requests(
            requests, config.accounts, config.since, config.until
        )
        self._breakdown = ", ".join(config.shape.breakdowns)

        store = TableStore(requests.sparkSession, f"{config.output_dir}/pages")
        fetch_log = (
            store.read(FETCHED_PAGES) if FETCHED_PAGES in store else recorded_responses
        )
        completed_requests = paged_reports.select_completed_requests(self._asked)
        save_pages = partial(store.append, FETCHED_PAGES)
        reports = paged_reports.read_insights(
            completed_requests,
            fetch_log,
            config.fetcher,
            config.retry,
            config.shape,
            save_pages,
        )
        self._outcomes = materialize(reports.outcomes)
        complete_reports = self._outcomes.filter(F.col("outcome") == "complete").select(
            "report_run_id", "requested_at"
        )
        self._pages = materialize(
            join_lookup(reports.taken, complete_reports, ["report_run_id"], "inner")
        )
        super().__init__(completed_requests, reports.fetches, config)

    def accounting(self) -> DataFrame:
        """Return extracted, rejected and fact row counts by account and day, with fact impressions and spend."""
        keys, one = ["account_id", "date_start"], F.lit(1)
        extracted_counts = materialize(
            self.read_extract().groupBy(*keys).agg(F.count("*").alias("extracted_rows"))
        )
        rejected_records = filter_by_keys(
            self.warehouse.read(REJECTED_RECORDS), self._pages, "fetch_id"
        ).select(
            F.json_tuple("raw_record", *keys).alias(*keys), one.alias("rejected_rows")
        )
        report_dates = collect_distinct_days(
            extracted_counts.select(parse_date(F.col("date_start")).alias("day")), "day"
        )
        load_ids = self._pages.select(F.col("report_run_id").alias("load_id"))
        facts = filter_by_keys(
            self.warehouse.read(FACT_TABLE, report_dates), load_ids, "load_id"
        ).select(
            "account_id",
            F.col("report_date").cast("string").alias("date_start"),
            one.alias("fact_rows"),
            "impressions",
            "spend",
        )
        count_exprs = [
            sum_or_zero(name).alias(name)
            for name in ("extracted_rows", "rejected_rows", "fact_rows")
        ]
        return (
            union_extracts(extracted_counts, rejected_records, facts)
            .groupBy(*keys)
            .agg(*count_exprs, *sum_columns("impressions", "spend"))
        )

    def _inputs(self) -> list[DataFrame]:
        return [self._pages.select("fetch_id")]

    def _whole_reports(self) -> ReportCompleteness:
        unfinished_requests = self._asked.filter(
            ~F.col("async_status").eqNullSafe(COMPLETED)
        )
        failed_reports = self._outcomes.filter(F.col("outcome") != "complete")
        incomplete_reports = union_extracts(
            failed_reports,
            unfinished_requests.withColumn("outcome", F.lit("unfinished")),
        )
        return ReportCompleteness(
            self._pages, incomplete_reports.withColumnRenamed("outcome", "reason")
        )

    def _as_facts(self, audited_records: DataFrame) -> DataFrame:
        """Add version columns so deduplication keeps the latest request's record, then the last one in that report."""
        pages = self.tables.read("chosen_pages")
        page_count, max_page_size = pages.agg(
            F.count("*"), F.zeroifnull(F.max("records"))
        ).first()
        with_page_metadata = audited_records.join(
            broadcast_if_few(
                pages.select("fetch_id", "requested_at", "step"), page_count
            ),
            "fetch_id",
        )
        position_in_report = (F.col("step") * max_page_size + F.col("position")).cast(
            "int"
        )
        enriched_records = with_page_metadata.withColumns(
            {"place": position_in_report, "data_breakdown": F.lit(self._breakdown)}
        )
        return add_version_columns(
            enriched_records, "requested_at", "report_run_id", "place"
        )
