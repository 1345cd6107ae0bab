"""DuckDB reference queries for each model's training and scoring rows, with their actual values."""

from adloom.plans.sql_fragments import (
    CURRENT_RECORDS,
    as_count,
    last_action_value,
    bigint_sum,
    seconds_between_sql,
)

CLICK_EXAMPLES = f"""
WITH {CURRENT_RECORDS}
SELECT record_id, impressions, coalesce({as_count(last_action_value("link_click"))}, 0) AS link_clicks,
    report_date < DATE '2024-02-26' AS is_training
FROM current_records WHERE impressions > 0 AND link_clicks BETWEEN 0 AND impressions"""


def _action_rate_sql(action_type: str) -> str:
    return f"coalesce(sum({as_count(last_action_value(action_type))}), 0) / sum(impressions)"


AD_RESPONSE_RATES = f"""
WITH {CURRENT_RECORDS}
SELECT ad_id, {_action_rate_sql("link_click")} AS click_rate, {_action_rate_sql("video_view")} AS view_rate,
    {_action_rate_sql("post_reaction")} AS reaction_rate
FROM current_records GROUP BY ad_id HAVING sum(impressions) >= 1000"""

DURATION_EXAMPLES = f"""
SELECT load_id, process_id, {seconds_between_sql("startdttm", "enddttm")} AS actual_seconds,
    startdttm < TIMESTAMP '2024-02-26 00:00:00' AS is_training
FROM etl_executions JOIN etl_processes USING (process_id)
WHERE status = 'S' AND enddttm >= startdttm AND rowsprocessed >= 0"""

FORECAST_DAYS = f"""
WITH volumes AS (
    SELECT process_id, CAST(startdttm AS DATE) AS forecast_date, {bigint_sum("rowsprocessed")} AS actual_rows
    FROM etl_executions WHERE status = 'S' AND rowsprocessed >= 0 GROUP BY ALL),
regulars AS (
    SELECT process_id, avg(actual_rows) AS baseline_rows FROM volumes
    WHERE forecast_date BETWEEN DATE '2024-01-29' AND DATE '2024-03-03' GROUP BY process_id HAVING count(*) >= 28),
days AS (SELECT *, DATE '2024-03-04' + CAST(unnest(range(7)) AS INTEGER) AS forecast_date FROM regulars)
SELECT process_id, forecast_date, baseline_rows, actual_rows
FROM days LEFT JOIN volumes USING (process_id, forecast_date)"""

TRANSFER_EXAMPLES = """
SELECT load_id, filename, load_dttm, transfer_status <> 'S' AS failed,
    load_dttm < TIMESTAMP '2024-02-26 00:00:00' AS is_training
FROM (SELECT DISTINCT * FROM file_transfers) WHERE transfer_status IS NOT NULL"""

SCORED_RECORDS = (
    f"SELECT * EXCLUDE (is_training) FROM ({CLICK_EXAMPLES}) WHERE NOT is_training"
)
SCORED_EXECUTIONS = (
    f"SELECT * EXCLUDE (is_training) FROM ({DURATION_EXAMPLES}) WHERE NOT is_training"
)
SCORED_TRANSFERS = (
    f"SELECT * EXCLUDE (is_training) FROM ({TRANSFER_EXAMPLES}) WHERE NOT is_training"
)
