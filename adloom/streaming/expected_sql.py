"""DuckDB reference queries for the expected output of each streaming job after all input is processed."""

from adloom.plans.runs.expected_sql import truncated_mean_sql
from adloom.plans.sql_fragments import (
    CURRENT_RECORDS,
    DAILY_VOLUMES,
    DECLARATIONS,
    DECODED_FETCHES,
    FACT_COLUMNS,
    FACT_KEY,
    FETCHED_RECORDS,
    FLATTENED_COLUMNS,
    IS_ACCEPTED,
    OPEN_RUN_TAG,
    TAGGED_EXECUTIONS,
    TYPED_COLUMNS,
    bigint_sum,
)

STREAM_FACT_INGEST = f"""
WITH {FETCHED_RECORDS},
flat AS (SELECT fetched_at, fetch_id, position, {FLATTENED_COLUMNS} FROM fetched_records),
facts AS (SELECT fetched_at, fetch_id, position, {TYPED_COLUMNS} FROM flat WHERE {IS_ACCEPTED})
SELECT {FACT_COLUMNS}, fetch_id, fetched_at FROM facts
QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY fetched_at DESC, fetch_id DESC, position DESC) = 1"""

STREAM_CAMPAIGN_TOTALS = f"""
WITH {CURRENT_RECORDS}
SELECT campaign_id, report_date, count(*) AS records, coalesce({bigint_sum("impressions")}, 0) AS impressions,
    CAST(coalesce(sum(spend), 0) AS DECIMAL(28, 2)) AS spend
FROM current_records GROUP BY campaign_id, report_date"""

STREAM_REPORT_PROGRESS = f"""
WITH {DECODED_FETCHES},
represented AS (
    SELECT * FROM fetches WHERE usable AND page_number >= 1
    QUALIFY row_number() OVER (PARTITION BY report_run_id, page_number ORDER BY fetched_at, fetch_id) = 1),
up_to_end AS (
    SELECT *, min(page_number) FILTER (stops) OVER (PARTITION BY report_run_id) AS end_page
    FROM represented QUALIFY coalesce(page_number <= end_page, true)),
reports AS (
    SELECT report_run_id, count(*) AS fetches, count(*) FILTER (NOT usable) AS failed_fetches
    FROM fetches GROUP BY report_run_id)
SELECT reports.*, end_page, count(fetch_id) AS pages, coalesce({bigint_sum("len(data)")}, 0) AS records,
    coalesce(count(fetch_id) = end_page, false) AS complete, if(complete, max(fetched_at), NULL) AS completed_at
FROM reports LEFT JOIN up_to_end USING (report_run_id)
GROUP BY report_run_id, fetches, failed_fetches, end_page"""

STREAM_VOLUME_ALERTS = f"""
WITH {DAILY_VOLUMES}
SELECT *,
    CASE WHEN daily_row_count IS NULL THEN 'no_count' WHEN avg_row_count = 0 THEN 'zero_average'
        WHEN daily_row_count / avg_row_count < 0.9 THEN 'low' WHEN daily_row_count / avg_row_count > 1.1 THEN 'high'
    END AS reason
FROM (SELECT *, {truncated_mean_sql(11)} AS avg_row_count FROM volumes) WHERE reason IS NOT NULL"""

STREAM_RUN_SUMMARY = f"""
WITH {TAGGED_EXECUTIONS}
SELECT runendtag, runendtag < {OPEN_RUN_TAG} AS closed, min(startdttm) AS first_start, max(end_time) AS last_end,
    count(*) FILTER (status = 'S') AS succeeded, count(*) FILTER (status <> 'S') AS incomplete,
    coalesce({bigint_sum("rowsprocessed")}, 0) AS extracted_rows
FROM tagged GROUP BY runendtag"""

STREAM_FILE_CONTROL_MATCH = f"""
WITH {DECLARATIONS}
SELECT DISTINCT load_id, t.filename, t.load_dttm, rows_processed, total_records,
    CAST(rows_processed AS BIGINT) - total_records AS difference
FROM file_transfers t LEFT JOIN declarations d
    ON d.filename = t.filename AND d.load_dttm BETWEEN t.load_dttm - INTERVAL 24 HOUR AND t.load_dttm + INTERVAL 24 HOUR
WHERE transfer_status = 'S'"""

STREAM_TRANSFER_WINDOWS = f"""
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 2 HOUR, load_dttm) - to_hours(unnest([0, 2, 4])) AS window_start
    FROM (SELECT DISTINCT * FROM file_transfers))
SELECT context, window_start, window_start + INTERVAL 6 HOUR AS window_end, count(*) AS transfers,
    count(*) FILTER (transfer_status <> 'S') AS failures,
    coalesce({bigint_sum("if(transfer_status = 'S', rows_processed, 0)")}, 0) AS rows_delivered,
    coalesce({bigint_sum("if(transfer_status = 'S', size_bytes, 0)")}, 0) AS bytes_delivered
FROM windowed GROUP BY context, window_start"""
