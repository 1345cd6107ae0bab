"""DuckDB SQL for the expected output of the feed jobs."""

from adloom.plans.sql_fragments import DECLARATIONS, bigint_sum

_IN_SCOPE = (
    "starts_with(source, 'exports/prod/feed/20') AND NOT contains(processname, 'LTD')"
)
_DELIVERED_ROWS = "max(rows_processed) FILTER (transfer_status = 'S')"

CONTROL_TOTALS = (
    f"WITH {DECLARATIONS} SELECT DISTINCT filename, total_records FROM declarations"
)

FILE_SCORECARD = f"""
SELECT replace(processname, 'etl_extract_feed_', '') AS table_name,
    coalesce(string_split(source, '/')[4], '') AS file_date, coalesce(string_split(source, '/')[5], '') AS file_hour,
    if(destination IS NULL, NULL, coalesce(string_split(destination, '/')[2], '')) AS file_name,
    if(regexp_full_match(file_hour, '[0-9]{{1,9}}'), TRY_CAST(file_hour AS INTEGER) % 2, NULL)
        AS outside_processing_window,
    if(transfer_status <> 'S', 1, 0) AS incomplete_processing_files, if(rows_processed = 0, 1, 0) AS empty_file,
    total_records AS total_source_records, if(transfer_status = 'S', rows_processed, 0) AS total_processed_records,
    duration_seconds, transfer_dtm AS process_start_time, load_dttm, '' AS current_failure
FROM file_transfers LEFT JOIN ({CONTROL_TOTALS}) USING (filename)
WHERE load_dttm >= TIMESTAMP '2024-02-10 00:00:00' AND {_IN_SCOPE}"""

WEEKLY_FEED_SCORECARD = f"""
WITH {DECLARATIONS},
files AS (
    SELECT processname, filename, CAST(date_trunc('week', min(load_dttm)) AS DATE) AS week_start,
        {_DELIVERED_ROWS} AS records,
        (SELECT max(total_records) FROM declarations d WHERE d.filename = t.filename) AS declared
    FROM file_transfers t WHERE {_IN_SCOPE} GROUP BY processname, filename)
SELECT processname, week_start, count(*) AS files, count(*) - count(records) AS undelivered_files,
    count(*) FILTER (records = 0) AS empty_files, count(*) - count(declared) AS undeclared_files,
    coalesce({bigint_sum("declared")}, 0) AS source_records, coalesce({bigint_sum("records")}, 0) AS processed_records
FROM files GROUP BY processname, week_start"""

CONTROL_RECONCILIATION = f"""
WITH {DECLARATIONS},
mentions AS (
    SELECT filename, total_records FROM declarations
    UNION ALL BY NAME SELECT filename, rows_processed, transfer_status FROM file_transfers)
SELECT filename, count(DISTINCT total_records) AS declared_totals, max(total_records) AS declared_records,
    {_DELIVERED_ROWS} AS processed_records,
    CASE WHEN count(rows_processed) = 0 THEN 'never_transferred' WHEN processed_records IS NULL THEN 'transfer_failed'
        WHEN declared_totals = 0 THEN 'undeclared' WHEN declared_totals > 1 THEN 'conflicting'
        WHEN processed_records < declared_records THEN 'short' WHEN processed_records > declared_records THEN 'over'
        ELSE 'matched' END AS verdict
FROM mentions GROUP BY filename"""

FEED_DELIVERY_GAPS = """
WITH slots AS (
    SELECT DISTINCT process_id,
        try_strptime(path[4], '%Y%m%d') + to_hours(TRY_CAST(path[5] AS INTEGER) // 2 * 2) AS slot
    FROM (SELECT *, string_split(source, '/') AS path FROM file_transfers)
    WHERE transfer_status = 'S' AND regexp_full_match(path[4], '[0-9]{8}') AND path[4] >= '0001'
        AND regexp_full_match(path[5], '[01][0-9]|2[0-3]')),
neighbours AS (
    SELECT process_id, slot AS last_slot, lead(slot) OVER (PARTITION BY process_id ORDER BY slot) AS next_slot,
        date_diff('hour', last_slot, next_slot) AS gap_hours
    FROM slots WHERE slot IS NOT NULL),
rhythms AS (
    SELECT process_id, gap_hours AS usual_hours FROM neighbours WHERE gap_hours IS NOT NULL
    GROUP BY process_id, gap_hours
    QUALIFY row_number() OVER (PARTITION BY process_id ORDER BY count(*) DESC, gap_hours) = 1)
SELECT *, (gap_hours - 1) // usual_hours AS missed_slots
FROM neighbours JOIN rhythms USING (process_id) WHERE gap_hours > usual_hours"""

DUPLICATE_DELIVERIES = """
WITH deliveries AS (
    SELECT extract_tbl, data_profile_hash, total_records, extract_filename, min(extract_ts) AS extract_ts
    FROM control_files WHERE total_records > 0 GROUP BY 1, 2, 3, 4)
SELECT *, first(extract_filename) OVER content AS original_filename, first(extract_ts) OVER content AS original_ts
FROM deliveries
WINDOW content AS (PARTITION BY extract_tbl, data_profile_hash, total_records ORDER BY extract_ts, extract_filename)
QUALIFY row_number() OVER content > 1"""

LOAD_TRACKER_REPORT = """
SELECT load_id, process_id, load_dttm AS utc_time_processed, source AS data_source, entity,
    extract_filename AS filename_in_error, ifnull(noofprocessedrecs, 0) AS records_processed,
    ifnull(noofloadedrecs, 0) AS records_loaded, ifnull(nooferrorrecs, 0) AS records_in_error,
    ifnull(noofuniquekeys, 0) AS number_of_uniques, isbadfile AS bad_file,
    ifnull(badfilereason, 'N/A') AS bad_file_reason
FROM load_tracker"""

LOAD_RECONCILIATION = f"""
WITH loads AS (
    SELECT load_id FROM file_transfers UNION SELECT load_id FROM load_tracker UNION SELECT load_id FROM load_error_log),
transferred AS (SELECT load_id, filename, {_DELIVERED_ROWS} AS n FROM file_transfers GROUP BY ALL),
tracked AS (
    SELECT load_id, extract_filename, max(noofloadedrecs) AS good, max(nooferrorrecs) AS bad
    FROM load_tracker GROUP BY ALL),
counted AS (
    SELECT load_id, CAST(rowsprocessed AS BIGINT) AS logged_rows, status,
        (SELECT coalesce({bigint_sum("n")}, 0) FROM transferred t WHERE t.load_id = loads.load_id) AS transferred_rows,
        (SELECT coalesce({bigint_sum("good")}, 0) FROM tracked t WHERE t.load_id = loads.load_id) AS loaded_rows,
        (SELECT coalesce({bigint_sum("bad")}, 0) FROM tracked t WHERE t.load_id = loads.load_id) AS error_rows,
        (SELECT count(DISTINCT (extract_filename, linenumber)) FROM load_error_log e WHERE e.load_id = loads.load_id)
            AS error_lines
    FROM loads LEFT JOIN etl_executions USING (load_id))
SELECT * EXCLUDE (status),
    CASE WHEN status IS NULL THEN 'unknown_load' WHEN logged_rows IS DISTINCT FROM transferred_rows THEN 'log_differs'
        WHEN loaded_rows + error_rows <> transferred_rows THEN 'load_differs'
        WHEN error_lines <> error_rows THEN 'errors_differ' ELSE 'balanced' END AS verdict
FROM counted"""

LOAD_ERROR_SUMMARY = """
SELECT source, entity, columnname, errorcode, count(*) AS errors, count(DISTINCT (load_id, extract_filename)) AS files,
    min(load_dttm) AS first_seen, max(load_dttm) AS last_seen,
    count(*) / sum(count(*)) OVER (PARTITION BY source, entity) AS entity_share,
    first(rawfieldvalue ORDER BY load_dttm DESC, rawfieldvalue) FILTER (rawfieldvalue IS NOT NULL) AS example_value
FROM (SELECT DISTINCT * FROM load_error_log) GROUP BY source, entity, columnname, errorcode"""

EXACT_REJECTED_VALUE_COUNTS = """
SELECT columnname, rawfieldvalue, CAST(sum(count(*)) OVER (PARTITION BY columnname) AS BIGINT) AS column_errors,
    count(*) AS exact_count
FROM load_error_log WHERE rawfieldvalue IS NOT NULL GROUP BY columnname, rawfieldvalue"""
