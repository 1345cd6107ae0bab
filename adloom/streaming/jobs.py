"""Streaming jobs. Each reads warehouse tables as streams and returns its output table once it has caught up.

All accept the ``StreamRun`` options: ``output_dir``, ``batches``, ``interval``, ``max_files`` and ``keep_versions``.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.plans.facts.table import FACT_TABLE
from adloom.plans.runs.report import RunRules
from adloom.schemas import FACT_COLUMNS
from adloom.sources.pages import extract_page_metadata
from adloom.sources.tables import DEFAULT_AS_OF, read_table
from adloom.streaming import ads, feeds, runs
from adloom.streaming.runner import StreamRun


def stream_fact_ingest(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF, **options
) -> DataFrame:
    """Upsert records from incoming report pages into the fact table, keeping the latest fetch of each record."""
    stream = StreamRun(spark, "stream_fact_ingest", **options)
    records = ads.parse_and_validate_records(
        stream.read(data_dir, "report_pages", parsed=True)
    )
    facts = stream.run(records, partial(ads.ingest_facts, as_of=as_of)).read(FACT_TABLE)
    return facts.select(
        *FACT_COLUMNS,
        F.col("source_id").alias("fetch_id"),
        F.col("extracted_at").alias("fetched_at"),
    )


def stream_campaign_totals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Maintain daily campaign totals. A restated record replaces its previous metrics."""
    stream = StreamRun(spark, "stream_campaign_totals", **options)
    metrics = ads.select_campaign_metrics(
        stream.read(data_dir, "insight_records", ads.CAMPAIGN_FIELDS)
    )
    return stream.run(metrics, ads.update_campaign_totals).read(ads.CAMPAIGN_TOTALS)


def stream_report_progress(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Track incoming page fetches and record when each report is complete."""
    stream = StreamRun(spark, "stream_report_progress", **options)
    page_metadata = extract_page_metadata(
        stream.read(data_dir, "report_pages", parsed=True)
    )
    return (
        stream.run(page_metadata, ads.update_report_progress)
        .read(ads.REPORT_PROGRESS)
        .drop("week")
    )


def stream_volume_alerts(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF, **options
) -> DataFrame:
    """Maintain volume alerts, clearing those resolved by late-arriving executions."""
    stream = StreamRun(spark, "stream_volume_alerts", **options)
    executions = stream.read(data_dir, "etl_executions")
    update_fn = partial(
        runs.update_volume_alerts,
        processes=read_table(spark, data_dir, "etl_processes"),
        as_of=as_of,
    )
    return stream.run(executions, update_fn).read(runs.VOLUME_ALERTS).drop("week")


def stream_run_summary(
    spark: SparkSession, data_dir: str, *, marker: str = RunRules.marker, **options
) -> DataFrame:
    """Maintain per-run summaries from incoming executions, splitting a run when its closing marker arrives."""
    stream = StreamRun(spark, "stream_run_summary", **options)
    executions = stream.read(data_dir, "etl_executions")
    processes = read_table(spark, data_dir, "etl_processes")
    update_fn = partial(
        runs.update_run_summary, processes=processes, rules=RunRules(marker)
    )
    return stream.run(executions, update_fn).read(runs.RUN_SUMMARY)


def stream_file_control_match(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Match incoming deliveries to control files logged within 24 hours, retaining unmatched deliveries."""
    stream = StreamRun(spark, "stream_file_control_match", **options)
    file_events = feeds.union_deliveries_and_declarations(
        stream.read(data_dir, "file_transfers"),
        stream.read(data_dir, "control_files"),
    )
    return (
        stream.run(file_events, feeds.update_file_matches)
        .read(feeds.FILE_MATCHES)
        .drop("day")
    )


def stream_transfer_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    length: str = "6 hours",
    slide: str = "2 hours",
    **options,
) -> DataFrame:
    """Aggregate throughput and failures per transfer route over sliding windows."""
    stream = StreamRun(spark, "stream_transfer_windows", **options)
    metrics = feeds.compute_transfer_metrics(stream.read(data_dir, "file_transfers"))
    update_fn = partial(feeds.update_transfer_windows, length=length, slide=slide)
    return stream.run(metrics, update_fn).read(feeds.TRANSFER_WINDOWS).drop("week")
