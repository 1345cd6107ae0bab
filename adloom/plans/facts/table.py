"""The ad fact table: 39 business columns and 7 audit columns, partitioned by report date.

Three additional version columns identify the delivery a row came from. These columns, rather than
arrival order, determine the latest version of a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.hashing import row_hash
from adloom.functions.times import timestamp_literal, week_start
from adloom.operators.merge import upsert_newest
from adloom.operators.validation import get_rejected_records
from adloom.schemas import AUDIT_COLUMNS, FACT_COLUMNS, FACT_KEY
from adloom.sinks.table_store import TableStore, build_daily_layout

FACT_TABLE = "ad_facts"
REJECTED_RECORDS = "rejected_records"
FACT_LAYOUT = build_daily_layout("report_date", "report_start_dt", "ad_id")
FACT_VERSION_COLUMNS = ("extracted_at", "source_id", "source_position")


def add_version_columns(
    facts: DataFrame, extracted_at: str, source_id: str, position: str
) -> DataFrame:
    """Populate the version columns from the named extraction time, source ID and row position columns."""
    return facts.withColumns(
        dict(
            zip(
                FACT_VERSION_COLUMNS,
                map(F.col, (extracted_at, source_id, position)),
                strict=True,
            )
        )
    )


def add_audit_columns(
    facts: DataFrame,
    load_id: Column | int,
    filename: Column | str,
    as_of: datetime,
    source_system: str = "ads_api",
    breakdown: str = "age, gender",
    is_test: bool = False,
) -> DataFrame:
    """Add the audit columns. Two rows have the same ``rowhash`` exactly when all 39 business columns match."""
    return facts.withColumns(
        {
            "data_breakdown": F.lit(breakdown),
            "source_system": F.lit(source_system),
            "load_dttm": timestamp_literal(as_of),
            "extract_filename": F.lit(filename),
            "load_id": F.lit(load_id).cast("long"),
            "rowhash": row_hash(FACT_COLUMNS),
            "is_testdata": F.lit(is_test),
        }
    )


def with_report_date(facts: DataFrame) -> DataFrame:
    """Add ``report_date``, the fact table's partition column."""
    return facts.withColumn("report_date", F.to_date("report_start_dt"))


def upsert_facts(store: TableStore, facts: DataFrame) -> None:
    """Upsert audited, versioned rows into the fact table. Only files containing a matching key are rewritten."""
    updates = with_report_date(
        facts.select(*FACT_COLUMNS, *AUDIT_COLUMNS, *FACT_VERSION_COLUMNS)
    )
    merge_fn = partial(upsert_newest, keys=FACT_KEY, version=FACT_VERSION_COLUMNS)
    store.merge_keys(FACT_TABLE, updates, FACT_LAYOUT, FACT_KEY, merge_fn)


def quarantine_rows(
    store: TableStore, table: str, df: DataFrame, keys: Sequence[str]
) -> None:
    """Append fetched rows to a quarantine table, skipping keys that already exist.

    The table is partitioned by week of ``fetched_at``, and only the affected partitions are read.
    """
    store.append_new(
        table,
        df.withColumn("fetch_week", week_start(F.col("fetched_at"))),
        keys,
        build_daily_layout("fetch_week"),
    )


def quarantine_records(store: TableStore, validated: DataFrame) -> None:
    """Quarantine report page records that failed validation, with their raw text and rejection reasons."""
    rejected = get_rejected_records(
        validated, ["report_run_id", "fetch_id", "fetched_at", "position", "raw_record"]
    )
    quarantine_rows(store, REJECTED_RECORDS, rejected, ["fetch_id", "position"])
