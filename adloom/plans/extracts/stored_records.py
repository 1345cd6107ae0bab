"""Serve report requests from stored records and audit the results of flattening them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from adloom.functions.actions import last_index_of
from adloom.functions.columns import column_named
from adloom.functions.parsing import parse_count, parse_date
from adloom.functions.times import date_literal
from adloom.operators.keyed import join_lookup, latest_per_key
from adloom.schemas import EXTRACT_FIELDS, LIST_FIELDS, FieldSource

REQUIRED_REPORT_FIELDS = ("date_start", "date_stop", "age", "gender")


def filter_by_accounts(df: DataFrame, accounts: Sequence[str] | None) -> DataFrame:
    """Filter to the given accounts, or return all rows if ``accounts`` is ``None``."""
    return (
        df if accounts is None else df.filter(F.col("account_id").isin(list(accounts)))
    )


def select_report(
    records: DataFrame,
    accounts: Sequence[str] | None,
    since: date,
    until: date,
    fields: Sequence[str],
) -> DataFrame:
    """Filter records by account and inclusive date range, and select the required report fields plus ``fields``."""
    in_range = _is_within_date_range(date_literal(since), date_literal(until))
    return (
        filter_by_accounts(records, accounts)
        .filter(in_range)
        .select(*_resolve_report_fields(fields))
    )


def select_reports_for_latest_requests(
    records: DataFrame, requests: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Select records like :func:`select_report`, using the date range of each account's latest request.

    All restated versions of a record are returned; exact duplicates are removed.
    """
    latest_requests = latest_per_key(
        requests, ["account_id"], ["requested_at", "report_run_id"]
    ).select(
        "account_id",
        F.col("report_run_id").alias("request_id"),
        "since_date",
        "until_date",
    )
    return (
        join_lookup(records, latest_requests, ["account_id"], "inner")
        .filter(_is_within_date_range(F.col("since_date"), F.col("until_date")))
        .select("record_id", "request_id", *_resolve_report_fields(fields))
        .distinct()
    )


def _is_within_date_range(since: Column, until: Column) -> Column:
    return (parse_date(F.col("date_start")) >= since) & (
        parse_date(F.col("date_stop")) <= until
    )


def _resolve_report_fields(fields: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*REQUIRED_REPORT_FIELDS, *fields]))


def summarize_pivot(pivoted: DataFrame) -> DataFrame:
    """Return the action type, row count, non-null count and sum of valid counts for each pivoted action column."""

    def build_column_stats(field: StructField) -> Column:
        column = column_named(field.name)
        return F.struct(
            F.lit(field.metadata["action_type"]),
            F.count("*"),
            F.count(column),
            F.sum(parse_count(column)),
        )

    column_stats = [
        build_column_stats(field)
        for field in pivoted.schema
        if "action_type" in field.metadata
    ]
    stats_schema = "array<struct<action_type: string, table_rows: bigint, filled_rows: bigint, total: bigint>>"
    return pivoted.agg(
        F.count("*"), F.array(*column_stats).cast(stats_schema).alias("cells")
    ).select(F.inline("cells"))


def explode_maps(
    df: DataFrame, id_columns: Sequence[str], map_columns: Sequence[str]
) -> DataFrame:
    """Explode map columns into one row per entry, with ``field`` (the column name), ``action_type`` and ``value``."""
    return df.unpivot(list(id_columns), list(map_columns), "field", "entries").select(
        *id_columns, "field", F.explode("entries").alias("action_type", "value")
    )


def audit_flatten_loss(records: DataFrame) -> DataFrame:
    """Count list entries by list, action type and flattening outcome.

    The ``fate`` column is either ``kept`` or the reason the entry was dropped: the extract ignores the
    entire list (``list_dropped``), has no column for its type (``type_dropped``), uses a later entry of
    the same type (``shadowed``) or uses only the list's first entry (``not_first``).
    """
    first_value_lists = [
        field.source for field in EXTRACT_FIELDS if field.origin is FieldSource.FIRST
    ]
    extracted_types = [
        field.source for field in EXTRACT_FIELDS if field.origin is FieldSource.ACTION
    ]

    record_action_types = records.select(
        "record_id", *[F.col(name)["action_type"].alias(name) for name in LIST_FIELDS]
    )
    # Pre-aggregate by action type sequence: it alone determines a list's outcomes, and a few sequences cover most lists.
    sequence_counts = (
        record_action_types.distinct()
        .unpivot([], list(LIST_FIELDS), "list_name", "types")
        .filter(F.array_size("types") > 0)
        .groupBy("list_name", "types")
        .agg(F.count("*").alias("lists"))
    )
    list_name = F.col("list_name")
    action_types = F.col("types")

    def classify_entry(action_type: Column, position: Column) -> Column:
        is_last_of_type = last_index_of(action_types, action_type) == position
        outcome = (
            F.when(
                list_name.isin(first_value_lists),
                F.when(position == 0, "kept").otherwise("not_first"),
            )
            .when(list_name != "actions", "list_dropped")
            .when(
                action_type.isin(extracted_types),
                F.when(is_last_of_type, "kept").otherwise("shadowed"),
            )
            .otherwise("type_dropped")
        )
        return F.struct(action_type.alias("action_type"), outcome.alias("fate"))

    entries = sequence_counts.withColumn(
        "fates", F.transform(action_types, classify_entry)
    ).select(
        "list_name", "lists", "fates", F.posexplode("fates").alias("position", "entry")
    )
    is_first_occurrence = (
        F.array_position("fates", F.col("entry")) == F.col("position") + 1
    )
    return entries.groupBy("list_name", "entry.action_type", "entry.fate").agg(
        F.sum("lists").alias("entries"),
        F.sum(F.when(is_first_occurrence, F.col("lists"))).alias("records"),
    )
