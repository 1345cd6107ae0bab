"""Jobs that read report pages and ad records and produce extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.times import date_literal
from adloom.operators import records as nested
from adloom.operators import reshape
from adloom.operators.profiling import leaf_profile
from adloom.plans.extracts import logged_loads, paging, stored_records
from adloom.plans.extracts.api_pull import FETCHED_PAGES, ApiPull, PullConfig
from adloom.plans.extracts.daily_run import DailyRun, DailyRunConfig
from adloom.plans.feeds.loads import reconcile_loads, build_load_tracker_report
from adloom.schemas import (
    EXTRACT_COLUMNS,
    EXTRACT_FIELDS,
    FACT_COLUMNS,
    LIST_FIELDS,
    RECORD_FIELDS,
    TEXT_FIELDS,
    FieldSource,
)
from adloom.sinks import csv_extract as csv_files
from adloom.sinks.layout import REBALANCED_LAYOUT
from adloom.sinks.staging import log_transfers, publish_to_staging
from adloom.sinks.table_store import TableStore, open_store
from adloom.sources import paged_reports, pages
from adloom.sources.extract_lines import parse_fields_by_header
from adloom.sources.paged_reports import PagedReports, PageFetcher, RetryPolicy
from adloom.sources.tables import DEFAULT_AS_OF, read_for_parsing, read_table
from adloom.workspace import materialize, resolve_output_folder, create_scratch_folder

# Flattened columns not needed in an extract: the positional `actions` columns and all action type labels.
DROPPED_PREFIXES = ("actions_",)
DROPPED_PATTERN = "_action_type"


def daily_ad_extract(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF, **config
) -> DataFrame:
    """Flatten all completed, fully fetched ad reports into one timestamped CSV extract and read it back.

    See ``DailyRunConfig`` for options. To use a config file: ``adloom run daily_ad_extract --config daily.toml``.
    """
    return _create_daily_run(
        spark, data_dir, DailyRunConfig(as_of=as_of, **config)
    ).write_extract()


def daily_run_to_fact(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF, **config
) -> DataFrame:
    """Load completed reports into the fact table via CSV and staging, in five restartable steps.

    See ``DailyRunConfig`` for options. To use a config file: ``adloom run daily_run_to_fact --config daily.toml``.
    """
    facts = _create_daily_run(
        spark, data_dir, DailyRunConfig(as_of=as_of, **config)
    ).load_facts()
    return facts.select(*FACT_COLUMNS, F.col("load_id").alias("report_run_id"))


def _create_daily_run(
    spark: SparkSession, data_dir: str, config: DailyRunConfig
) -> DailyRun:
    requests = read_table(spark, data_dir, "report_requests")
    return DailyRun(requests, read_for_parsing(spark, data_dir, "report_pages"), config)


def api_pull_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    request_days: int | None = None,
    **options,
) -> DataFrame:
    """Pull reports from the ads API into the CSV extract and the fact table, and return reconciliation counts.

    See ``PullConfig`` for options. If ``request_days`` is set, the run generates requests covering
    that many days each instead of reading ``report_requests``. Without a fetcher, the responses
    recorded in ``report_pages`` are replayed instead of calling the API.
    """
    config = PullConfig(as_of=as_of, **options)
    if request_days is None:
        requests = read_table(spark, data_dir, "report_requests")
    elif config.accounts and config.since and config.until:
        request_scope = config.accounts, config.since, config.until
        requests = paged_reports.plan_requests(
            spark, *request_scope, request_days, as_of, config.shape
        )
    else:
        raise ValueError(
            "to plan its own requests, a run needs accounts, since and until"
        )
    pull = ApiPull(
        requests,
        config,
        None if config.fetcher else read_for_parsing(spark, data_dir, "report_pages"),
    )
    pull.load_facts()
    return pull.accounting()


def daily_run_monitoring(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = date.min,
    until: date = date.max,
    process_id: int = 0,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Load reports by request date, log the loads using the control table schemas, and reconcile the logs."""
    root = resolve_output_folder(spark, output_dir, "daily_run_monitoring")
    store = TableStore(spark, f"{root}/warehouse")
    requests = paged_reports.select_completed_requests(
        read_table(spark, data_dir, "report_requests")
    )
    requests = requests.filter(
        F.to_date("requested_at").between(date_literal(since), date_literal(until))
    )
    fetches = paged_reports.prune_fetch_log(
        read_for_parsing(spark, data_dir, "report_pages"), requests
    )
    logged_loads.load_and_log(
        store, requests, fetches, f"{root}/staging", process_id, as_of
    )

    executions, transfers, tracker, errors = (
        logged_loads.read_control_log(store, log) for log in logged_loads.CONTROL_LOGS
    )
    key_counts = build_load_tracker_report(tracker).select(
        "load_id", F.col("number_of_uniques").cast("long").alias("unique_keys")
    )
    reconciled = reconcile_loads(executions, transfers, tracker, errors)
    return (
        reconciled.join(key_counts, "load_id")
        .join(errors.groupBy("load_id").count(), "load_id", "left")
        .select(
            logged_loads.parse_run_date(F.col("load_id")).alias("run_date"),
            *reconciled.drop("verdict").columns,
            F.zeroifnull("count").alias("error_fields"),
            "unique_keys",
            "verdict",
        )
    )


def extract_stage_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    name_prefix: str = "ads_extract",
    staging_prefix: str | None = None,
    kms_key: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish one CSV extract per extraction date to the staging store and return the verified manifest."""
    root = resolve_output_folder(spark, output_dir, "extract_stage_publish")
    extracts = nested.flatten_insights(
        read_table(spark, data_dir, "insight_records"), keep=["extracted_at"]
    )
    date_suffix = F.replace(F.to_date("extracted_at").cast("string"), F.lit("-"))
    named_extracts = extracts.withColumn(
        "extract_name", F.concat(F.lit(f"{name_prefix}_"), date_suffix)
    ).drop("extracted_at")
    manifest = publish_to_staging(
        named_extracts,
        staging_prefix or f"{root}/staging",
        F.col("extract_name"),
        kms_key,
        distinct_ads=F.count_distinct("ad_id"),
    )
    log_transfers(TableStore(spark, f"{root}/warehouse"), manifest, as_of)
    return manifest


def csv_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    name_prefix: str = "ads_extract",
    legacy: bool = False,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all stored records to one timestamped CSV extract and read it back."""
    extract = nested.flatten_insights(
        read_table(spark, data_dir, "insight_records"), legacy=legacy
    )
    extract_name = csv_files.extract_name(name_prefix, as_of)
    path = csv_files.write_csv_extract(
        extract, resolve_output_folder(spark, output_dir, "csv_extract"), extract_name
    )
    return csv_files.read_extract(spark, path, extract.columns)


def paged_report_source(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Paginate through each completed report and return its pagination outcome."""
    outcomes = _load_paged_reports(spark, data_dir, **options).outcomes
    return outcomes.select(
        "report_run_id", "account_id", "outcome", "pages", "records", "last_cursor"
    )


def insights_source(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Paginate through each completed report and flatten the retrieved records."""
    records = _load_paged_reports(spark, data_dir, **options).records()
    return nested.flatten_insights(
        records, keep=["report_run_id", "fetch_id", "position"]
    )


def _load_paged_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    accounts: Sequence[str] | None = None,
    since: date | None = None,
    until: date | None = None,
    fetcher: PageFetcher | None = None,
    retry: RetryPolicy = RetryPolicy(),
    output_dir: str | None = None,
) -> PagedReports:
    """Replay recorded responses, then resume with the fetcher, if any, and persist its responses for the next run.

    Without a fetcher, reports with no recorded responses are excluded.
    """
    requests = paged_reports.select_completed_requests(
        read_table(spark, data_dir, "report_requests"), accounts, since, until
    )
    if fetcher is None:
        recorded_report_ids = (
            read_table(spark, data_dir, "report_pages")
            .select("report_run_id")
            .distinct()
        )
        requests = requests.join(recorded_report_ids, "report_run_id", "left_semi")
    store = open_store(spark, output_dir, "paged_reports")
    fetch_log = read_for_parsing(spark, data_dir, "report_pages")
    if accounts or since or until:
        fetch_log = paged_reports.prune_fetch_log(fetch_log, requests)
    if FETCHED_PAGES in store:
        fetch_log = fetch_log.unionByName(store.read(FETCHED_PAGES))
    return paged_reports.read_insights(
        requests, fetch_log, fetcher, retry, keep=partial(store.append, FETCHED_PAGES)
    )


def page_scan(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Land all fetches as JSON files, quarantine the unusable ones, and return the records from the rest."""
    landing_dir = create_scratch_folder(spark) / "landed_pages"
    pages.land_fetches(read_table(spark, data_dir, "report_pages"), landing_dir)
    landed_pages = pages.decode_pages(
        pages.read_landed_fetches(spark, landing_dir), pages.EMPTY_RECORD_SCHEMA
    )
    open_store(spark, output_dir, "page_scan").replace(
        "unusable_fetches", pages.unusable_fetches(landed_pages), REBALANCED_LAYOUT
    )

    list_entry_count = sum(F.zeroifnull(F.array_size(name)) for name in LIST_FIELDS)
    return pages.read_landed_records(spark, landing_dir).select(
        "fetch_id",
        "position",
        "report_run_id",
        "page_number",
        *TEXT_FIELDS,
        list_entry_count.alias("list_entries"),
    )


def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fetched page's attempt and record counts, any preceding gap, and whether it ends pagination."""
    return paging.audit_pages(read_for_parsing(spark, data_dir, "report_pages"))


def schema_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields returned by the ads API with the declared record schema."""
    return paging.audit_schema_drift(read_for_parsing(spark, data_dir, "report_pages"))


def select_report(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Sequence[str] = (
        "account_id",
        "campaign_id",
        "ad_id",
        "impressions",
        "spend",
    ),
    accounts: Sequence[str] | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Query stored records for the given date range, defaulting to the range of each account's latest request."""
    records = read_table(spark, data_dir, "insight_records")
    requests = read_table(spark, data_dir, "report_requests")
    if since or until:
        return stored_records.select_report(
            records, accounts, since or date.min, until or date.max, fields
        )
    return stored_records.select_reports_for_latest_requests(
        stored_records.filter_by_accounts(records, accounts), requests, fields
    )


def flatten_insights(
    spark: SparkSession, data_dir: str, *, legacy: bool = False
) -> DataFrame:
    """Flatten every stored record to the 39 extract fields."""
    return nested.flatten_insights(
        read_table(spark, data_dir, "insight_records"), ["record_id"], legacy
    )


def flatten_nested(
    spark: SparkSession,
    data_dir: str,
    *,
    drop_prefixes: Sequence[str] = DROPPED_PREFIXES,
    drop_pattern: str | None = DROPPED_PATTERN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the records with one column per leaf field, minus the dropped ones, and profile every leaf column."""
    records = _read_records(spark, data_dir, RECORD_FIELDS)
    flattened = reshape.flatten_nested(
        records, drop_prefixes=drop_prefixes, drop_regex=drop_pattern
    )
    open_store(spark, output_dir, "flatten_nested").replace("flat_records", flattened)
    return leaf_profile(records.drop("record_id")).select(
        "column_name",
        F.col("column_name").isin(flattened.columns).alias("kept"),
        "filled_rows",
        "min_value",
        "max_value",
    )


def drop_matching(
    spark: SparkSession,
    data_dir: str,
    *,
    prefixes: Sequence[str] = ("video_avg_", "social_", "unique_"),
    pattern: str | None = "_name$|^reach$|^frequency$",
) -> DataFrame:
    """Drop extract columns by prefix or regex. The defaults keep only the keys and additive measures."""
    return reshape.drop_matching_columns(
        flatten_insights(spark, data_dir), prefixes, pattern
    )


def first_action_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each of a record's 15 action lists to the value of its first entry."""
    return reshape.first_action_value(
        _read_records(spark, data_dir, LIST_FIELDS), LIST_FIELDS
    )


def pivot_actions(
    spark: SparkSession, data_dir: str, *, types: Sequence[str] | None = None
) -> DataFrame:
    """Pivot the given action types into columns, defaulting to the types used by the extract."""
    types = types or [
        field.source for field in EXTRACT_FIELDS if field.origin is FieldSource.ACTION
    ]
    return reshape.pivot_actions(
        _read_records(spark, data_dir, ["actions"]), types=types
    )


def conform_columns(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = EXTRACT_COLUMNS
) -> DataFrame:
    """Flatten the records and conform them to a fixed schema, dropping extra columns and adding missing ones.

    A column that is neither a record field nor a list's first value is looked up as an action type.
    """
    records = _read_records(spark, data_dir, RECORD_FIELDS)
    flattened = reshape.first_action_value(
        records, [name for name in LIST_FIELDS if name != "actions"]
    )
    flattened = reshape.pivot_actions(
        flattened, types=[name for name in columns if name not in flattened.columns]
    )
    return reshape.conform_columns(flattened, ["record_id", *columns])


def pivot_common_actions(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.01,
    output_dir: str | None = None,
) -> DataFrame:
    """Pivot the common action types into a stored table and return each column's non-null count and total."""
    records = materialize(
        nested.deduplicate_records(_read_records(spark, data_dir, ["actions"]))
    )
    common_types = reshape.find_action_types(records, min_share=min_share)
    store = open_store(spark, output_dir, "pivot_common_actions")
    store.replace("common_actions", reshape.pivot_actions(records, types=common_types))
    return stored_records.summarize_pivot(store.read("common_actions"))


def actions_to_map(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the records with each action list converted to a map, and return the exploded map entries."""
    records = nested.deduplicate_records(read_table(spark, data_dir, "insight_records"))
    store = open_store(spark, output_dir, "actions_to_map")
    store.replace("mapped_records", reshape.actions_to_map(records, LIST_FIELDS))
    map_columns = [f"{name}_record" for name in LIST_FIELDS]
    return stored_records.explode_maps(
        store.read("mapped_records"), ["record_id"], map_columns
    )


def flatten_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the list entries kept or dropped by flattening, broken down by drop reason."""
    return stored_records.audit_flatten_loss(
        read_table(spark, data_dir, "insight_records")
    )


def union_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union staged CSV extracts with different schemas, mapping columns to the 39 extract fields by header name."""
    return parse_fields_by_header(read_for_parsing(spark, data_dir, "extract_lines"))


def _read_records(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    return read_table(spark, data_dir, "insight_records").select("record_id", *fields)
