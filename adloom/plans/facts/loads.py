"""Load strategies for ad facts: staged CSV load, upsert, and overwrite by campaign and date."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.hashing import row_hash
from adloom.functions.parsing import parse_count, parse_money
from adloom.operators.merge import replace_by_key, replace_slices, upsert_changes
from adloom.operators.records import (
    RECORD_VERSION,
    filter_daily_records,
    flatten_insights,
)
from adloom.operators.validation import (
    get_valid_records,
    validate_fields,
    load_tracker,
    get_rejected_records,
    to_fact,
)
from adloom.plans.facts.table import (
    FACT_LAYOUT,
    add_audit_columns,
    upsert_facts,
    add_version_columns,
    with_report_date,
)
from adloom.schemas import FACT_COLUMNS, FACT_KEY
from adloom.sinks.layout import REBALANCED_LAYOUT
from adloom.sinks.table_store import TableStore, build_daily_layout
from adloom.sources.extract_lines import parse_fields_by_position
from adloom.workspace import materialized

LINE_KEY = ("file_id", "line_number")
LINE_PROVENANCE_COLUMNS = (*LINE_KEY, "file_name", "raw_line")
MAX_ERROR_RATE = 0.05

TRACKER_TABLE = "load_tracker"
REJECTED_LINES_TABLE = "rejected_lines"
TRACKED_FACT_TABLE = "tracked_ad_facts"
CAMPAIGN_DAY_TABLE = "campaign_days"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse, cast and validate every record in the staged files. Only rejected lines keep their raw text."""
    validated = validate_fields(
        parse_fields_by_position(lines), keep=[*LINE_PROVENANCE_COLUMNS, "extracted_at"]
    ).drop("raw_record")
    return validated.withColumn(
        "raw_line", F.when(F.col("errors").isNotNull(), F.col("raw_line"))
    )


def record_file_loads(
    store: TableStore,
    lines: DataFrame,
    validated: DataFrame,
    max_error_rate: float = MAX_ERROR_RATE,
) -> None:
    """Upsert each file's record counts into the load tracker and quarantine its rejected lines."""
    tracker = load_tracker(
        validated,
        lines.select("file_id").distinct(),
        "file_id",
        FACT_KEY,
        max_error_rate,
    )
    if TRACKER_TABLE in store:
        tracker = replace_by_key(
            store.read(TRACKER_TABLE), tracker, ["file_id"], scope=lines
        )
    with store.transaction():
        store.replace(TRACKER_TABLE, tracker)
        store.append_new(
            REJECTED_LINES_TABLE,
            get_rejected_records(validated, LINE_PROVENANCE_COLUMNS),
            LINE_KEY,
            REBALANCED_LAYOUT,
        )


def load_staged_lines(
    store: TableStore,
    lines: DataFrame,
    as_of: datetime,
    source_system: str = "ads_api",
    is_test: bool = False,
) -> None:
    """Load staged files into the fact, quarantine and tracker tables in a single transaction.

    The lines are parsed once for all three tables. Reloading a file is idempotent.
    """
    with materialized(validate_lines(lines)) as validated, store.transaction():
        facts = add_version_columns(
            get_valid_records(validated), "extracted_at", "file_id", "line_number"
        )
        facts = add_audit_columns(
            facts,
            F.col("file_id"),
            F.col("file_name"),
            as_of,
            source_system,
            is_test=is_test,
        )
        upsert_facts(store, facts)
        record_file_loads(store, lines, validated)


def records_to_facts(records: DataFrame, load_id: int, as_of: datetime) -> DataFrame:
    """Flatten nested records into fact rows with audit columns. Values that cannot be cast become null."""
    passthrough_columns = [*RECORD_VERSION, "report_run_id"]
    facts = to_fact(flatten_insights(records, passthrough_columns), passthrough_columns)
    return add_audit_columns(
        facts, load_id, F.concat(F.lit("report_"), "report_run_id"), as_of
    ).drop("report_run_id")


def upsert_records(
    store: TableStore, records: DataFrame, load_id: int, as_of: datetime
) -> None:
    """Upsert a batch of records into a fact table with row-level change tracking.

    A restatement with identical values leaves the stored values and audit columns unchanged.
    """
    facts = records_to_facts(records, load_id, as_of).dropna(
        subset=["ad_id", "report_start_dt", "report_end_dt"]
    )
    unhashed = with_report_date(facts).withColumn("rowhash", F.lit(None).cast("string"))
    layout = replace(FACT_LAYOUT, fill=_fill_row_hashes)
    store.merge_keys(
        TRACKED_FACT_TABLE, unhashed, layout, FACT_KEY, merge_tracked_facts
    )


def merge_tracked_facts(stored: DataFrame, unhashed: DataFrame) -> DataFrame:
    """Merge stored and incoming facts by key in one shuffle. Inserted and updated rows still have a null hash."""
    return upsert_changes(
        stored, unhashed, FACT_KEY, [*RECORD_VERSION, "load_id"], FACT_COLUMNS
    )


def _fill_row_hashes(facts: DataFrame) -> DataFrame:
    """Compute missing row hashes. Hashes do not compress, so this runs in the write task, after the shuffle."""
    return facts.withColumn("rowhash", F.coalesce("rowhash", row_hash(FACT_COLUMNS)))


def get_load_changes(store: TableStore, load_id: int) -> DataFrame:
    """Return the tracked fact table, with ``change`` set to ``kept`` for rows last delivered by another load."""
    is_from_load = F.col("last_seen")["load_id"] == load_id
    return store.read(TRACKED_FACT_TABLE).withColumn(
        "change", F.when(is_from_load, F.col("change")).otherwise("kept")
    )


def replace_campaign_days(store: TableStore, records: DataFrame) -> None:
    """Overwrite each campaign and date in ``records`` with its latest report, whether stored or incoming.

    Unlike an upsert, this removes ads and audiences that have since been deleted at the source.
    """
    campaign_day_keys = ["campaign_id", "report_date"]
    version_columns = ["extracted_at", "report_run_id"]
    row_keys = ["ad_id", "age", "gender"]
    daily_facts = (
        filter_daily_records(records)
        .filter(F.col("campaign_id").isNotNull())
        .select(
            *campaign_day_keys,
            *row_keys,
            "record_id",
            *version_columns,
            parse_count(F.col("impressions")).alias("impressions"),
            parse_money(F.col("spend")).alias("spend"),
            parse_count(F.col("reach")).alias("reach"),
        )
    )
    merge_fn = partial(
        replace_slices,
        slice_keys=campaign_day_keys,
        row_keys=row_keys,
        delivery=version_columns,
        tie="record_id",
    )
    store.merge_days(
        CAMPAIGN_DAY_TABLE,
        daily_facts,
        build_daily_layout("report_date", "campaign_id"),
        merge_fn,
    )
