"""Load each day's reports as a single load and write the warehouse's four control logs.

The logs use the control table schemas, so the monitoring reports for other loads also cover these.
Each log takes its counts from its own pipeline stage, which makes reconciliation meaningful:
executions from page metadata, transfers from the published files, and the tracker and error log
from validation of the staged records.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adloom.functions.numbers import sum_or_zero
from adloom.functions.times import timestamp_literal, week_start
from adloom.operators.keyed import join_lookup, broadcast_if_few
from adloom.operators.merge import replace_by_key
from adloom.operators.reshape import conform_columns
from adloom.operators.validation import (
    get_valid_records,
    validate_fields,
    explode_load_errors,
    load_tracker,
)
from adloom.plans.extracts.daily_run import (
    PROVENANCE_COLUMN_TYPES,
    STAGED_SUFFIX,
    flat_records,
    read_staged_records,
    build_staging_columns,
)
from adloom.plans.extracts.paging import check_report_completeness
from adloom.plans.facts.loads import MAX_ERROR_RATE
from adloom.plans.facts.table import (
    FACT_TABLE,
    add_audit_columns,
    upsert_facts,
    add_version_columns,
)
from adloom.schemas import FACT_KEY
from adloom.sinks.staging import publish_to_staging
from adloom.sinks.table_store import (
    TableStore,
    build_daily_layout,
    collect_distinct_days,
)
from adloom.sources.tables import TABLE_SCHEMAS
from adloom.workspace import materialize, scratch_scope

CONTROL_LOGS = ("etl_executions", "file_transfers", "load_tracker", "load_error_log")
PROCESS_NAME = "etl_core_ad_facts"
SOURCE_SYSTEM = "ads_api"

_EXTRACT_NAME_COLUMN = "extract_name"


def parse_run_date(load_id: Column) -> Column:
    """Parse the run date from a ``yyyyMMdd`` load ID. IDs are date-based, so reloading a day replaces its log rows."""
    return F.to_date(F.lpad(load_id.cast("string"), 8, "0"), "yyyyMMdd")


def read_control_log(store: TableStore, log_name: str) -> DataFrame:
    """Read one of the :data:`CONTROL_LOGS`, returning exactly its control table's columns."""
    return store.read(f"logged_{log_name}").drop("week")


def load_and_log(
    store: TableStore,
    requests: DataFrame,
    fetches: DataFrame,
    staging_prefix: str,
    process_id: int,
    as_of: datetime,
) -> None:
    """Extract, stage and upsert the fully fetched reports in ``requests``, with one load per request date.

    Each step processes all dates together. The facts and the four logs are committed in one transaction.
    """
    load_id = (
        F.replace(F.to_date("requested_at").cast("string"), F.lit("-"))
        .cast("long")
        .alias("load_id")
    )
    extract_name = F.concat(F.lit("ads_load_"), "load_id", F.lit(STAGED_SUFFIX)).alias(
        _EXTRACT_NAME_COLUMN
    )
    with scratch_scope(), store.transaction():
        pages = check_report_completeness(requests, fetches).pages
        pages = materialize(
            join_lookup(
                pages,
                requests.select("report_run_id", load_id),
                ["report_run_id"],
                "inner",
            )
        )
        loads = materialize(
            pages.groupBy("load_id", extract_name).agg(
                sum_or_zero("records").alias("rowsprocessed")
            )
        )

        records = flat_records(fetches, pages).join(
            broadcast_if_few(pages.select("fetch_id", extract_name)), "fetch_id"
        )
        manifest = publish_to_staging(
            materialize(records.select(*build_staging_columns(), _EXTRACT_NAME_COLUMN)),
            staging_prefix,
            F.col(_EXTRACT_NAME_COLUMN),
        )
        validated_records = materialize(_validate_staged_records(manifest))

        facts = add_version_columns(
            get_valid_records(validated_records), "fetched_at", "fetch_id", "position"
        )
        upsert_facts(
            store,
            add_audit_columns(
                facts, F.col("load_id"), extract_name, as_of, SOURCE_SYSTEM
            ),
        )

        logs = (
            loads,
            loads.join(
                manifest.drop("transfer_status"), _EXTRACT_NAME_COLUMN, "left"
            ).fillna(0, ["rows_processed", "size_bytes"]),
            load_tracker(validated_records, loads, "load_id", FACT_KEY, MAX_ERROR_RATE),
            _get_rejected_fields(validated_records),
        )
        metadata_columns = {
            **dict.fromkeys(["filename", "extract_filename"], extract_name),
            **dict.fromkeys(
                ["startdttm", "enddttm", "transfer_dtm", "load_dttm"],
                timestamp_literal(as_of),
            ),
            **dict.fromkeys(["status", "transfer_status"], F.lit("S")),
            **dict.fromkeys(["source", "context"], F.lit(SOURCE_SYSTEM)),
            "process_id": F.lit(process_id),
            "processname": F.lit(PROCESS_NAME),
            "entity": F.lit(FACT_TABLE),
        }
        affected_weeks = collect_distinct_days(loads.select(_load_week_start()), "week")
        replace_loads = partial(replace_by_key, keys=["load_id"], scope=loads)
        for table_name, log_df in zip(CONTROL_LOGS, logs, strict=True):
            conformed = _conform_to_table_schema(
                table_name, log_df.withColumns(metadata_columns)
            ).select("*", _load_week_start())
            store.merge_days(
                f"logged_{table_name}",
                conformed,
                build_daily_layout("week"),
                replace_loads,
                affected_weeks,
            )


def _load_week_start() -> Column:
    return week_start(parse_run_date(F.col("load_id"))).alias("week")


def _validate_staged_records(manifest: DataFrame) -> DataFrame:
    """Validate the staged records, adding each one's ``load_id``, ``part`` file and ``order`` within that file."""
    staged_records = read_staged_records(
        manifest.sparkSession, [row.destination for row in manifest.collect()]
    )
    part_file = F.input_file_name()
    lineage_columns = {
        "load_id": F.regexp_extract(
            part_file, rf"_(\d+){STAGED_SUFFIX}/[^/]+$", 1
        ).cast("long"),
        "part": part_file,
        "order": F.monotonically_increasing_id(),
    }
    return validate_fields(
        staged_records.withColumns(lineage_columns),
        keep=[*PROVENANCE_COLUMN_TYPES, *lineage_columns],
    )


def _get_rejected_fields(validated_records: DataFrame) -> DataFrame:
    """Return each invalid field with its line number, counted across the ordered part files with the header as line 1."""
    part_stats = validated_records.groupBy("load_id", "part").agg(
        F.min("order").alias("first"), F.count("*").alias("records")
    )
    preceding_record_count = F.sum("records").over(
        Window.partitionBy("load_id").orderBy("part")
    ) - F.col("records")
    offsets = part_stats.select(
        "part", (preceding_record_count - F.col("first") + 2).alias("offset")
    )
    field_errors = explode_load_errors(
        validated_records, ["load_id", "part", "order", "raw_record"]
    ).withColumnRenamed("raw_record", "rawline")
    return join_lookup(field_errors, offsets, ["part"]).withColumn(
        "linenumber", F.col("order") + F.col("offset")
    )


def _conform_to_table_schema(table_name: str, df: DataFrame) -> DataFrame:
    """Select and cast columns to match a warehouse table's schema, filling columns missing from ``df`` with null."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    conformed = conform_columns(df, schema.names)
    return conformed.select(
        *[F.col(field.name).cast(field.dataType) for field in schema]
    )
