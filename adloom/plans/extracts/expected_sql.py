"""DuckDB SQL queries that compute the expected output of the extract jobs."""

from adloom.plans.sql_fragments import (
    ACTION_FIELDS,
    DECODED_FETCHES,
    EXTRACT_FIELDS,
    FACT_COLUMNS,
    FACT_KEY,
    FETCHED_RECORDS,
    FLATTENED_COLUMNS,
    FLATTENED_CSV_COLUMNS,
    IS_ACCEPTED,
    LIST_FIELDS,
    SPLIT_LINES,
    TEXT_FIELDS,
    TYPED_COLUMNS,
    as_count,
    as_date,
    as_decimal,
    error_code,
    last_action_value,
    bigint_sum,
)

_COMPLETE_REPORT_RECORDS = f"""{FETCHED_RECORDS},
counted AS (
    SELECT report_run_id, page_number, fetch_id, stops
    FROM fetches JOIN report_requests USING (report_run_id)
    WHERE usable AND page_number >= 1 AND async_status = 'Job Completed'
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY report_run_id, page_number)),
up_to_end AS (
    SELECT *, min(page_number) FILTER (stops) OVER (PARTITION BY report_run_id) AS end_page
    FROM counted QUALIFY page_number <= end_page),
whole AS (SELECT fetch_id FROM up_to_end QUALIFY count(*) OVER (PARTITION BY report_run_id) = end_page),
records AS (SELECT * FROM fetched_records SEMI JOIN whole USING (fetch_id))"""

DAILY_AD_EXTRACT = (
    f"WITH {_COMPLETE_REPORT_RECORDS} SELECT {FLATTENED_CSV_COLUMNS} FROM records"
)

DAILY_RUN_TO_FACT = f"""
WITH {_COMPLETE_REPORT_RECORDS},
flat AS (SELECT report_run_id, fetched_at, fetch_id, position, {FLATTENED_COLUMNS} FROM records),
facts AS (SELECT report_run_id, fetched_at, fetch_id, position, {TYPED_COLUMNS} FROM flat WHERE {IS_ACCEPTED})
SELECT {FACT_COLUMNS}, report_run_id FROM facts
QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY fetched_at DESC, fetch_id DESC, position DESC) = 1"""

PUBLISHED_EXTRACT_COUNTS = """
SELECT 'ads_extract_' || strftime(extracted_at, '%Y%m%d') AS extract_name, count(*) AS rows_processed,
    count(DISTINCT nullif(ad_id, '')) AS distinct_ads, 'S' AS transfer_status
FROM insight_records GROUP BY ALL"""

CSV_EXTRACT = f"SELECT {FLATTENED_CSV_COLUMNS} FROM insight_records"

_CURSOR_PAGINATION = f"""{FETCHED_RECORDS},
answers AS (
    SELECT * FROM fetches WHERE usable
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY report_run_id, after_cursor)),
walk(report_run_id, account_id, sent) AS (
    SELECT report_run_id, account_id, [''] FROM report_requests SEMI JOIN report_pages USING (report_run_id)
    WHERE async_status = 'Job Completed'
    UNION ALL
    SELECT w.report_run_id, account_id, list_append(sent, next_cursor)
    FROM walk w JOIN answers a ON a.report_run_id = w.report_run_id AND after_cursor = sent[-1]
    WHERE next_cursor IS NOT NULL AND NOT list_contains(sent, next_cursor)),
steps AS (
    SELECT w.*, fetch_id, stops, len(data) AS records
    FROM walk w LEFT JOIN answers a ON a.report_run_id = w.report_run_id AND after_cursor = sent[-1])"""

PAGED_REPORT_SOURCE = f"""
WITH RECURSIVE {_CURSOR_PAGINATION}
SELECT report_run_id, account_id,
    arg_max(CASE WHEN fetch_id IS NULL THEN 'broken' WHEN stops THEN 'complete' ELSE 'loop' END, len(sent)) AS outcome,
    count(fetch_id) AS pages, {bigint_sum("coalesce(records, 0)")} AS records, arg_max(sent[-1], len(sent)) AS last_cursor
FROM steps GROUP BY report_run_id, account_id"""

INSIGHTS_SOURCE = f"""
WITH RECURSIVE {_CURSOR_PAGINATION}
SELECT report_run_id, fetch_id, position, {FLATTENED_COLUMNS} FROM fetched_records SEMI JOIN steps USING (fetch_id)"""

PULLED_RECORD_COUNTS = f"""
WITH RECURSIVE {_CURSOR_PAGINATION},
complete AS (SELECT fetch_id, len(sent) AS step FROM steps QUALIFY bool_or(stops) OVER (PARTITION BY report_run_id)),
flat AS (
    SELECT report_run_id, step, position, {FLATTENED_CSV_COLUMNS} FROM fetched_records JOIN complete USING (fetch_id)),
judged AS (
    SELECT flat.*, requested_at FROM (SELECT *, {IS_ACCEPTED} AS accepted FROM flat) flat
    JOIN (SELECT report_run_id, requested_at FROM report_requests) USING (report_run_id)),
ranked AS (
    SELECT *, accepted AND 1 = row_number() OVER (
        PARTITION BY accepted, ad_id, date_start, date_stop, age, gender
        ORDER BY requested_at DESC, report_run_id DESC, step DESC, position DESC) AS is_fact
    FROM judged)
SELECT account_id, date_start, count(*) AS extracted_rows, count(*) FILTER (NOT accepted) AS rejected_rows,
    count(*) FILTER (is_fact) AS fact_rows, {bigint_sum(f"if(is_fact, {as_count('impressions')}, NULL)")} AS impressions,
    CAST(sum({as_decimal("spend")}) FILTER (is_fact) AS DECIMAL(28, 2)) AS spend
FROM ranked GROUP BY account_id, date_start"""

DAILY_LOAD_COUNTS = f"""
WITH {_COMPLETE_REPORT_RECORDS},
judged AS (
    SELECT fetch_id, (ad_id, date_start, date_stop, age, gender) AS key,
        list_count([{", ".join(map(error_code, EXTRACT_FIELDS))}]) AS bad_fields
    FROM (SELECT fetch_id, {FLATTENED_CSV_COLUMNS} FROM records))
SELECT CAST(requested_at AS DATE) AS run_date, CAST(strftime(requested_at, '%Y%m%d') AS BIGINT) AS load_id,
    count(bad_fields) AS logged_rows, count(bad_fields) AS transferred_rows,
    count(*) FILTER (bad_fields = 0) AS loaded_rows, count(*) FILTER (bad_fields > 0) AS error_rows,
    count(*) FILTER (bad_fields > 0) AS error_lines, {bigint_sum("coalesce(bad_fields, 0)")} AS error_fields,
    count(DISTINCT key) FILTER (bad_fields = 0) AS unique_keys, 'balanced' AS verdict
FROM whole JOIN counted USING (fetch_id) JOIN report_requests USING (report_run_id) LEFT JOIN judged USING (fetch_id)
GROUP BY run_date, load_id"""

PAGE_SCAN = f"""
WITH {FETCHED_RECORDS}
SELECT fetch_id, position, report_run_id, page_number, {", ".join(TEXT_FIELDS)},
    CAST({" + ".join(f"coalesce(len({name}), 0)" for name in LIST_FIELDS)} AS INTEGER) AS list_entries
FROM fetched_records"""

PAGE_AUDIT = f"""
WITH {DECODED_FETCHES},
attempts AS (
    SELECT report_run_id, page_number, count(*) AS attempts, count(*) FILTER (usable) AS usable_attempts,
        max(fetch_id) FILTER (usable) AS fetch_id
    FROM fetches GROUP BY report_run_id, page_number),
audited AS (
    SELECT a.* EXCLUDE (fetch_id), CAST(len(data) AS INTEGER) AS records, next_cursor, stops
    FROM attempts a LEFT JOIN fetches USING (fetch_id))
SELECT *,
    (SELECT {bigint_sum("coalesce(records, 0)")} FROM audited e
        WHERE e.report_run_id = p.report_run_id AND e.page_number <= p.page_number) AS running_records,
    EXISTS (SELECT 1 FROM audited e
        WHERE e.report_run_id = p.report_run_id AND e.page_number < p.page_number AND e.stops) AS past_end,
    page_number > 1 AND NOT EXISTS (SELECT 1 FROM fetches e
        WHERE e.report_run_id = p.report_run_id AND e.page_number = p.page_number - 1 AND e.usable) AS follows_gap
FROM audited p"""

SCHEMA_DRIFT_AUDIT = f"""
WITH {FETCHED_RECORDS},
sightings AS (SELECT report_run_id, fetched_at, unnest(list_distinct(json_keys(element))) AS field_name FROM elements),
known AS (SELECT unnest({TEXT_FIELDS + LIST_FIELDS}) AS field_name, true AS is_known)
SELECT field_name, coalesce(is_known, false) AS declared, count(report_run_id) AS records,
    count(DISTINCT report_run_id) AS reports, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM sightings FULL JOIN known USING (field_name) GROUP BY ALL"""

SELECT_REPORT = f"""
WITH newest AS (
    SELECT * FROM report_requests
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY requested_at DESC, report_run_id DESC) = 1)
SELECT DISTINCT record_id, newest.report_run_id AS request_id, date_start, date_stop, age, gender,
    account_id, campaign_id, ad_id, impressions, spend
FROM insight_records JOIN newest USING (account_id)
WHERE {as_date("date_start")} >= since_date AND {as_date("date_stop")} <= until_date"""

FLATTEN_INSIGHTS = f"SELECT record_id, {FLATTENED_COLUMNS} FROM insight_records"

DROP_MATCHING = f"""
SELECT * EXCLUDE (
    ad_name, adset_name, account_name, campaign_name, video_avg_time_watched_actions_0_value,
    video_avg_percent_watched_actions_0_value, unique_outbound_clicks_0_value, unique_clicks,
    unique_inline_link_clicks, frequency, reach, social_impressions, social_reach)
FROM ({FLATTEN_INSIGHTS})"""

FIRST_ACTION_VALUE = f"""
SELECT record_id, {", ".join(f"{name}[1].value AS {name}_0_value" for name in LIST_FIELDS)} FROM insight_records"""

PIVOT_ACTIONS = f"""
SELECT record_id, {", ".join(f'{last_action_value(name)} AS "{name}"' for name in ACTION_FIELDS)} FROM insight_records"""

CONFORM_COLUMNS = f"SELECT record_id, {FLATTENED_COLUMNS} FROM insight_records"


def _list_entries_cte(table_name: str) -> str:
    union_sql = " UNION ALL ".join(
        f"SELECT record_id, '{name}' AS list_name, {name} AS list FROM {table_name}"
        for name in LIST_FIELDS
    )
    return f"""
    entries AS (
        SELECT record_id, list_name, generate_subscripts(list, 1) - 1 AS position, unnest(list, recursive := true)
        FROM ({union_sql}))"""


_DEDUPLICATED_RECORDS = (
    "once AS MATERIALIZED (SELECT DISTINCT ON (record_id) * FROM insight_records)"
)

FLATTEN_NESTED = f"""
WITH {_list_entries_cte("insight_records")},
cells(column_name, cell) AS (
    SELECT unnest({TEXT_FIELDS}), NULL UNION ALL
    {" ".join(f"SELECT '{name}', {name} FROM insight_records UNION ALL" for name in TEXT_FIELDS)}
    SELECT concat_ws('_', list_name, position, 'action_type'), action_type FROM entries
    UNION ALL SELECT concat_ws('_', list_name, position, 'value'), value FROM entries)
SELECT column_name, NOT (starts_with(column_name, 'actions_') OR contains(column_name, '_action_type')) AS kept,
    count(cell) AS filled_rows, min(cell) AS min_value, max(cell) AS max_value
FROM cells GROUP BY ALL"""

PIVOT_COMMON_ACTIONS = f"""
WITH {_DEDUPLICATED_RECORDS}, {_list_entries_cte("once")},
cells AS (
    SELECT * FROM entries WHERE list_name = 'actions' AND action_type IS NOT NULL
    QUALIFY position = max(position) OVER (PARTITION BY record_id, action_type))
SELECT action_type, (SELECT count(*) FROM once) AS table_rows, count(value) AS filled_rows,
    {bigint_sum(as_count("value"))} AS total
FROM cells GROUP BY action_type HAVING 100 * count(*) >= (SELECT count(*) FROM once)"""

ACTIONS_TO_MAP = f"""
WITH {_DEDUPLICATED_RECORDS}, {_list_entries_cte("once")}
SELECT record_id, list_name || '_record' AS field, action_type, value
FROM entries WHERE action_type IS NOT NULL
QUALIFY position = max(position) OVER (PARTITION BY record_id, list_name, action_type)"""

FLATTEN_LOSS_AUDIT = f"""
WITH {_DEDUPLICATED_RECORDS}, {_list_entries_cte("once")},
classified AS (
    SELECT *, CASE
        WHEN list_name IN ('action_values', 'unique_actions', 'cost_per_action_type') THEN 'list_dropped'
        WHEN list_name <> 'actions' THEN if(position = 0, 'kept', 'not_first')
        WHEN action_type IS NULL OR action_type NOT IN {tuple(ACTION_FIELDS)} THEN 'type_dropped'
        WHEN position < max(position) OVER (PARTITION BY record_id, list_name, action_type) THEN 'shadowed'
        ELSE 'kept' END AS fate
    FROM entries)
SELECT list_name, action_type, fate, count(*) AS entries, count(DISTINCT record_id) AS records
FROM classified GROUP BY ALL"""

_COLUMNS_BY_HEADER = ", ".join(
    f"""nullif(line.fields[list_position(header.fields, '{name}')], '') AS "{name}" """
    for name in EXTRACT_FIELDS
)
UNION_EXTRACTS = f"""
WITH {SPLIT_LINES}
SELECT file_id, line.line_number, {_COLUMNS_BY_HEADER}
FROM split_lines line JOIN split_lines header USING (file_id)
WHERE header.line_number = 1 AND line.raw_line <> header.raw_line AND len(line.fields) = len(header.fields)"""
