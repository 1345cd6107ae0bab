"""Flatten nested ad records to the extract schema and select the latest version of each record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.actions import first_value, get_action_value
from adloom.functions.parsing import parse_count, parse_date, parse_money
from adloom.operators.keyed import latest_per_key, split_by_key
from adloom.schemas import EXTRACT_FIELDS, ExtractField, FieldSource
from adloom.workspace import materialize

DAILY_KEY = ("ad_id", "report_date", "age", "gender")
RECORD_VERSION = ("extracted_at", "record_id")


def extract_value(field: ExtractField) -> Column:
    """Return an extract field's string value from a nested record. Missing values are null, never 0."""
    if field.origin is FieldSource.ACTION:
        return get_action_value(F.col("actions"), field.source)
    return (
        first_value(F.col(field.source))
        if field.origin is FieldSource.FIRST
        else F.col(field.source)
    )


def flatten_insights(
    records: DataFrame, keep: Sequence[str] = (), legacy: bool = False
) -> DataFrame:
    """Flatten each record to the ``keep`` columns and the 39 extract fields as unvalidated strings.

    The ``legacy`` schema supports consumers of older extracts. It replaces unique clicks with
    total clicks, and ten-second views with an always-null column.
    """
    columns = {
        field.name: extract_value(field).alias(field.name) for field in EXTRACT_FIELDS
    }
    if legacy:
        columns["unique_clicks"] = F.col("clicks")
        null_placeholder = (
            F.lit(None).cast("string").alias("video_p10_watched_actions_0_value")
        )
        columns["video_10_sec_watched_actions_0_value"] = null_placeholder
    return records.select(*keep, *columns.values())


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop exact duplicates. They are detected by ID alone, so only duplicated records are shuffled in full."""
    duplicate_ids = materialize(
        records.groupBy("record_id").count().filter(F.col("count") > 1)
    )
    duplicate_records, unique_records = split_by_key(
        records, duplicate_ids, "record_id"
    )
    return unique_records.unionByName(
        latest_per_key(duplicate_records, ["record_id"], ["record_id"])
    )


def filter_daily_records(records: DataFrame) -> DataFrame:
    """Return all versions of ad-level records that cover a single valid date, added as ``report_date``."""
    return (
        records.filter(
            F.col("ad_id").isNotNull() & (F.col("date_start") == F.col("date_stop"))
        )
        .withColumn("report_date", parse_date(F.col("date_start")))
        .filter(F.col("report_date").isNotNull())
    )


def get_latest_daily_records(records: DataFrame, **extra_metrics: Column) -> DataFrame:
    """Return the latest version of each daily record, with ``impressions`` and ``spend`` parsed as numbers.

    ``extra_metrics`` are extracted before deduplication to shuffle numeric values instead of nested data.
    """
    metrics = {
        "impressions": parse_count(F.col("impressions")),
        "spend": parse_money(F.col("spend")),
        **extra_metrics,
    }
    return latest_per_key(
        filter_daily_records(records).withColumns(metrics), DAILY_KEY, RECORD_VERSION
    )


def action_count(action_type: str) -> Column:
    """Return the count for an action type in a nested record, or null if it is missing or invalid."""
    return parse_count(get_action_value(F.col("actions"), action_type))


def first_entry_count(array_column: str) -> Column:
    """Return the count from the first element of an array column, or null if it is missing or invalid."""
    return parse_count(first_value(F.col(array_column)))


def latest_value(column: str) -> Column:
    """Aggregate a column to its value in the group's latest record, even if that value is null."""
    return F.max_by(column, F.struct(*RECORD_VERSION)).alias(column)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in columns]
