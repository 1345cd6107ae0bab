"""Reference DuckDB queries for the upkeep jobs. Hashes, ciphertexts and file sizes are excluded."""

from adloom.plans.sql_fragments import (
    TEXT_FIELDS,
    as_count,
    as_date,
    as_decimal,
    bigint_sum,
)

QUALITY_CHECKS = f"""
WITH typed AS (
    SELECT *, {as_date("date_start")} AS first_day, {as_date("date_stop")} AS last_day,
        {as_count("impressions")} AS shown, {as_count("reach")} AS people, {as_decimal("spend")} AS money,
        count(*) OVER (PARTITION BY report_run_id, ad_id, date_start, date_stop, age, gender) AS alike
    FROM insight_records),
counted AS (
    SELECT count(*) FILTER (ad_id IS NULL) AS ad_id_not_null,
        count(*) FILTER (first_day IS NULL) AS date_start_valid,
        count(*) FILTER (first_day <> last_day) AS single_day,
        count(impressions) - count(*) FILTER (shown >= 0) AS impressions_valid,
        count(spend) - count(*) FILTER (money >= 0) AS spend_valid,
        count(*) FILTER (people > shown) AS reach_within_impressions,
        count(*) FILTER (length(ad_name) > 50) AS ad_name_length,
        count(*) - count(*) FILTER (gender IN ('female', 'male', 'unknown')) AS gender_known,
        count(*) FILTER (alike > 1) AS grain_unique
    FROM typed)
SELECT *, if(cnt_rowsaffected = 0, 'P', 'F') AS status
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME constraint_name VALUE cnt_rowsaffected)"""

_UNPIVOTED_VALUES = " UNION ALL ".join(
    f"SELECT report_run_id, '{name}' AS column_name, {name} AS cell FROM insight_records"
    for name in TEXT_FIELDS
)

EXTRACT_COLUMN_PROFILES = f"""
SELECT report_run_id, column_name, count(*) AS total_records, count(*) - count(cell) AS null_count,
    min(cell) AS min_value, max(cell) AS max_value
FROM ({_UNPIVOTED_VALUES}) GROUP BY ALL"""

EXACT_COLUMN_CARDINALITY = f"""
SELECT column_name, {bigint_sum("filled")} AS filled_rows, count(cell) AS distinct_values,
    max(filled) / nullif(sum(filled), 0) AS top_share
FROM (
    SELECT column_name, cell, count(cell) AS filled FROM ({_UNPIVOTED_VALUES}) GROUP BY column_name, cell
    UNION ALL SELECT unnest({TEXT_FIELDS}), NULL, 0)
GROUP BY column_name"""

_TABLES = """
    insight_records report_requests report_pages extract_lines etl_processes etl_params process_releases
    etl_executions file_transfers control_files load_tracker load_error_log""".split()

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS tablename, DATE '2024-03-11' AS statsdate, count(*) AS tablerowcount FROM {name}"
    for name in _TABLES
)


def _relationship_stats_sql(parent: str, child: str, *keys: str) -> str:
    join_condition = " AND ".join(f"c.{key} = p.{key}" for key in keys)
    return f"""
    SELECT '{parent}' AS parent_table, '{child}' AS child_table, count(*) AS cnt_parent,
        (SELECT count(*) FROM {child}) AS cnt_child,
        (SELECT count(*) FROM {child} c ANTI JOIN {parent} p ON {join_condition}) AS cnt_orphaned_child,
        count(*) - count(children) AS cnt_childless_parent, max(children) AS max_children_per_parent,
        CAST(round(avg(10 * children)) / 10 AS DECIMAL(11, 1)) AS avg_children_per_parent
    FROM (SELECT nullif((SELECT count(*) FROM {child} c WHERE {join_condition}), 0) AS children FROM {parent} p)"""


RELATIONSHIP_STATS = " UNION ALL ".join(
    [
        _relationship_stats_sql("etl_processes", "etl_executions", "process_id"),
        _relationship_stats_sql("etl_processes", "etl_params", "processname"),
        _relationship_stats_sql("etl_executions", "file_transfers", "load_id"),
        _relationship_stats_sql("report_requests", "insight_records", "report_run_id"),
        _relationship_stats_sql(
            "load_tracker", "load_error_log", "load_id", "extract_filename"
        ),
    ]
)

STORED_EXECUTION_DAYS = f"""
SELECT CAST(startdttm AS DATE) AS start_date, count(*) AS executions, count(DISTINCT process_id) AS processes,
    min(load_id) AS min_load_id, max(load_id) AS max_load_id, {bigint_sum("rowsprocessed")} AS rows_processed
FROM etl_executions GROUP BY ALL"""

TABLE_REWRITE = "SELECT * FROM file_transfers"

WAREHOUSE_TRANSFER = f"""
SELECT DISTINCT ON (record_id) record_id, report_run_id, extracted_at, ad_id, ad_name,
    {as_date("date_start")} AS report_date, {as_count("impressions")} AS impressions, {as_decimal("spend")} AS spend
FROM insight_records"""

DECRYPTED_NAMES = """
SELECT DISTINCT record_id, CAST(32 + 16 * (strlen(account_name) // 16) AS INTEGER) AS account_name_bytes,
    CAST(32 + 16 * (strlen(ad_name) // 16) AS INTEGER) AS ad_name_bytes, account_name, ad_name
FROM insight_records"""

PLAIN_PARAMS = """
SELECT param_id, processname, param_name, 'plain' AS state, param_value AS clear_value
FROM etl_params WHERE NOT coalesce(starts_with(param_value, 'enc:'), false)"""
