"""Jobs that validate, load and maintain the ad fact table and the ad dimension."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.functions.times import timestamp_literal
from adloom.operators import validation
from adloom.operators.records import flatten_insights
from adloom.plans.facts import history, loads, reports
from adloom.plans.facts.table import FACT_TABLE
from adloom.schemas import AUDIT_COLUMNS, FACT_COLUMNS, FACT_KEY
from adloom.sinks.layout import REBALANCED_LAYOUT
from adloom.sinks.table_store import TableStore, open_store
from adloom.sources.tables import DEFAULT_AS_OF, read_for_parsing, read_table
from adloom.workspace import materialized

# Records extracted before this cutoff form the initial load; the rest form the incremental load.
DEFAULT_INITIAL_LOAD_END = datetime(2024, 2, 1)


def fact_table_load(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    source_system: str = "ads_api",
    is_test: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the staged CSV extracts into the typed fact table, quarantining invalid lines, and return the table."""
    store = open_store(spark, output_dir, "fact_table_load")
    loads.load_staged_lines(
        store,
        read_for_parsing(spark, data_dir, "extract_lines"),
        as_of,
        source_system,
        is_test,
    )
    return store.read(FACT_TABLE).select(*FACT_COLUMNS, *AUDIT_COLUMNS)


def fact_period_report(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date | None = None,
    until: date | None = None,
    facts_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
    **options,
) -> DataFrame:
    """Compare each campaign's metrics for a period, by default the last 30 days, with the prior period.

    ``facts_dir`` is the table store path of an earlier load, such as a daily run's ``warehouse``. If omitted,
    the staged extracts are loaded first. Other options are ``accounts``, ``level``, ``breakdowns`` and ``table``.
    """
    store = (
        TableStore(spark, facts_dir)
        if facts_dir
        else open_store(spark, output_dir, "fact_period_report")
    )
    if not facts_dir:
        loads.load_staged_lines(
            store, read_for_parsing(spark, data_dir, "extract_lines"), as_of
        )
    until = until or as_of.date() - timedelta(days=1)
    return reports.build_period_report(
        store, since or until - timedelta(days=29), until, **options
    )


def extract_load_errors(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Log every field in the staged extracts that fails validation, and return the error log."""
    validated = loads.validate_lines(read_for_parsing(spark, data_dir, "extract_lines"))
    errors = validation.explode_load_errors(
        validated, loads.LINE_PROVENANCE_COLUMNS
    ).select(
        *loads.LINE_KEY,
        "columnname",
        "file_name",
        "raw_line",
        "rawfieldvalue",
        "errorcode",
        "errorreason",
    )
    store = open_store(spark, output_dir, "extract_load_errors")
    store.append_new("load_errors", errors, loads.LINE_KEY, REBALANCED_LAYOUT)
    return store.read("load_errors")


def extract_load_tracker(
    spark: SparkSession,
    data_dir: str,
    *,
    max_error_rate: float = loads.MAX_ERROR_RATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Count valid and rejected records per staged file, quarantine rejects, and flag files above ``max_error_rate``."""
    lines = read_for_parsing(spark, data_dir, "extract_lines")
    store = open_store(spark, output_dir, "extract_load_tracker")
    with materialized(
        loads.validate_lines(lines).select(
            *loads.LINE_PROVENANCE_COLUMNS, *FACT_KEY, "errors"
        )
    ) as validated:
        loads.record_file_loads(store, lines, validated, max_error_rate)
    return store.read(loads.TRACKER_TABLE)


def to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored records to the fact table schema. Values that cannot be cast become null."""
    flattened = flatten_insights(
        read_table(spark, data_dir, "insight_records"), keep=["record_id"]
    )
    return validation.to_fact(flattened, keep=["record_id"])


def add_audit_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    load_id: int = 1,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Convert each stored record to a full 46-column fact row, including load metadata, source and row hash."""
    facts = loads.records_to_facts(
        read_table(spark, data_dir, "insight_records"), load_id, as_of
    )
    return facts.select("record_id", *FACT_COLUMNS, *AUDIT_COLUMNS)


def fact_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    initial_load_end: datetime = DEFAULT_INITIAL_LOAD_END,
    as_of: datetime = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Run an initial load, upsert the incremental records, and label rows as inserted, updated, unchanged or kept."""
    store = open_store(spark, output_dir, "fact_upsert")
    initial, incremental = _split_initial_and_incremental(
        spark, data_dir, initial_load_end
    )
    loads.upsert_records(store, initial, 1, as_of)
    loads.upsert_records(store, incremental, 2, as_of)
    return loads.get_load_changes(store, 2).select(*FACT_COLUMNS, "record_id", "change")


def fact_day_replace(
    spark: SparkSession,
    data_dir: str,
    *,
    initial_load_end: datetime = DEFAULT_INITIAL_LOAD_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Run an initial load, then overwrite by campaign and date to remove rows deleted at the source."""
    store = open_store(spark, output_dir, "fact_day_replace")
    for records in _split_initial_and_incremental(spark, data_dir, initial_load_end):
        loads.replace_campaign_days(store, records)
    return store.read(loads.CAMPAIGN_DAY_TABLE).drop("extracted_at")


def _split_initial_and_incremental(
    spark: SparkSession, data_dir: str, initial_load_end: datetime
) -> tuple[DataFrame, DataFrame]:
    records = read_table(spark, data_dir, "insight_records")
    is_initial = F.col("extracted_at") < timestamp_literal(initial_load_end)
    return records.filter(is_initial), records.filter(~is_initial)


def ad_attribute_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 ad dimension, with a version for each change to an ad's name, ad set or campaign."""
    store = open_store(spark, output_dir, "ad_attribute_history")
    store.replace(
        "ad_dimension",
        history.build_ad_attribute_history(
            read_table(spark, data_dir, "insight_records")
        ),
    )
    return store.read("ad_dimension")


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize restatements of daily metrics by account and lag in days."""
    return history.build_restatement_report(
        read_table(spark, data_dir, "insight_records")
    )
