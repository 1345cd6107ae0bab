"""Schemas and readers for the warehouse input tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adloom.schemas import RECORD_SCHEMA

# Jobs never read the system clock, which keeps reruns deterministic. They take `as_of`, the UTC
# timestamp of the table snapshot, and default to this value.
DEFAULT_AS_OF = datetime(2024, 3, 11)

_RECORD_COLUMNS = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in RECORD_SCHEMA
)

TABLE_SCHEMAS = {
    "insight_records": f"record_id long, report_run_id long, extracted_at timestamp_ntz, {_RECORD_COLUMNS}",
    "campaign_weeks": """
        summary_id long, extracted_at timestamp_ntz, account_id string, campaign_id string, week_start date,
        impressions string, reach string, spend string""",
    "report_requests": """
        report_run_id long, account_id string, since_date date, until_date date, requested_at timestamp_ntz,
        async_status string, async_percent_completion int""",
    "report_pages": """
        fetch_id long, report_run_id long, page_number int, after_cursor string, http_status int,
        fetched_at timestamp_ntz, body string""",
    "extract_lines": "file_id long, line_number int, file_name string, extracted_at timestamp_ntz, raw_line string",
    "etl_processes": """
        process_id long, processname string, processcategory string, extractoverlap int, source string,
        lastcompletiondttm timestamp_ntz, filecount smallint, recsperfile int, workflow string,
        etl_processor string, table_name string""",
    "etl_params": "param_id long, processname string, param_name string, context string, param_value string",
    "process_releases": """
        release_id long, released_at timestamp_ntz, processname string, processcategory string, extractoverlap int,
        source string, filecount smallint, recsperfile int, workflow string, etl_processor string, table_name string,
        params array<struct<param_name: string, context: string, param_value: string>>""",
    "etl_executions": """
        load_id long, process_id long, status string, startdttm timestamp_ntz, enddttm timestamp_ntz,
        rowsprocessed int, context string, batch_id long""",
    "file_transfers": """
        load_id long, process_id long, processname string, context string, source string, destination string,
        filename string, size_bytes long, rows_processed int, transfer_status string, transfer_dtm timestamp_ntz,
        duration_seconds int, batch_id long, load_dttm timestamp_ntz""",
    "control_files": """
        extract_filename string, extract_tbl string, extract_ts timestamp_ntz, drop_location string,
        source_database string, filename string, total_records int, data_profile string, data_profile_hash string,
        load_id long, process_id long, load_dttm timestamp_ntz""",
    "load_tracker": """
        load_id long, process_id long, extract_filename string, source string, entity string, noofprocessedrecs int,
        noofloadedrecs int, nooferrorrecs int, noofuniquekeys int, isbadfile boolean, badfilereason string,
        iserrfileexported boolean, load_dttm timestamp_ntz""",
    "load_error_log": """
        load_id long, process_id long, extract_filename string, source string, entity string, linenumber int,
        columnname string, rawline string, rawfieldvalue string, errorcode string, errorreason string,
        load_dttm timestamp_ntz""",
}


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema from a Parquet file or directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to parse, repartitioning it if needed."""
    df = read_table(spark, data_dir, name)
    return repartition_for_parsing(df, df)


def repartition_for_parsing(df: DataFrame, table_df: DataFrame) -> DataFrame:
    """Repartition ``df``, a batch or stream of rows from ``table_df``, so that parsing uses all cores.

    Raw text compresses so well that an expensive table can still have fewer input splits than cores.
    The shuffle only happens when ``table_df`` has at most half as many partitions as there are cores.
    """
    parallelism = table_df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * table_df.rdd.getNumPartitions() <= parallelism
        else df
    )
