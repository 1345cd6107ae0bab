"""DuckDB SQL fragments shared by the ``expected_sql`` modules.

Those modules are reference implementations of each job with its default options, written for
clarity rather than scale. They deliberately share nothing with the Spark code, not even column
lists, so that a mistake on either side shows up in the tests.
"""

from __future__ import annotations

from functools import partial

# The string and array fields of an ad record, and the action types that have a column in the extract.
TEXT_FIELDS = """
    date_start date_stop account_id account_name campaign_id campaign_name adset_id adset_name ad_id ad_name age gender
    impressions reach social_impressions social_reach clicks unique_clicks inline_link_clicks unique_inline_link_clicks
    inline_post_engagement call_to_action_clicks total_actions total_unique_actions spend frequency""".split()
LIST_FIELDS = """
    actions action_values unique_actions cost_per_action_type outbound_clicks unique_outbound_clicks
    video_avg_percent_watched_actions video_avg_time_watched_actions video_p25_watched_actions
    video_p50_watched_actions video_p75_watched_actions video_p95_watched_actions video_p100_watched_actions
    video_10_sec_watched_actions video_30_sec_watched_actions""".split()
ACTION_FIELDS = (
    "page_engagement like post_engagement post comment post_reaction link_click".split()
)


def as_count(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]{{1,18}}') THEN CAST({text} AS BIGINT) END"


def as_decimal(text: str, size: str = "18, 2") -> str:
    return rf"CASE WHEN regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({text} AS DECIMAL({size})) END"


def as_date(text: str) -> str:
    has_date_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {has_date_format} THEN TRY_CAST({text} AS DATE) END"


def _as_midnight(text: str) -> str:
    return f"CAST({as_date(text)} AS TIMESTAMP)"


def _as_bounded_varchar(text: str) -> str:
    return f"CASE WHEN length({text}) BETWEEN 1 AND 50 THEN {text} END"


def last_action_value(action_type: str) -> str:
    return f"list_filter(actions, lambda a: a.action_type = '{action_type}')[-1].value"


# (extract field, fact column, conversion function), in file order.
_FIELD_MAPPINGS = [
    ("date_start", "report_start_dt", _as_midnight),
    ("date_stop", "report_end_dt", _as_midnight),
    ("ad_id", "ad_id", _as_bounded_varchar),
    ("ad_name", "ad_name", _as_bounded_varchar),
    ("adset_id", "adset_id", _as_bounded_varchar),
    ("adset_name", "adset_name", _as_bounded_varchar),
    ("account_id", "account_id", _as_bounded_varchar),
    ("account_name", "account_name", _as_bounded_varchar),
    ("campaign_id", "campaign_id", _as_bounded_varchar),
    ("campaign_name", "campaign_name", _as_bounded_varchar),
    ("age", "target_age_range", _as_bounded_varchar),
    ("gender", "target_gender", _as_bounded_varchar),
    ("video_avg_time_watched_actions_0_value", "video_avg_time_watched", as_count),
    ("impressions", "impressions", as_count),
    ("spend", "spend", as_decimal),
    ("page_engagement", "page_engagement_count", as_count),
    ("like", "like_count", as_count),
    ("post_engagement", "post_engagement_count", as_count),
    ("post", "post_share_count", as_count),
    ("comment", "comment_count", as_count),
    ("post_reaction", "post_reaction_count", as_count),
    (
        "video_avg_percent_watched_actions_0_value",
        "video_avg_percent_watched",
        partial(as_decimal, size="6, 2"),
    ),
    ("outbound_clicks_0_value", "outbound_clicks", as_count),
    ("unique_outbound_clicks_0_value", "unique_outbound_clicks", as_count),
    ("unique_clicks", "unique_clicks", as_count),
    ("link_click", "link_clicks", as_count),
    ("unique_inline_link_clicks", "unique_link_clicks", as_count),
    ("video_p25_watched_actions_0_value", "video_p25_watched_count", as_count),
    ("video_p50_watched_actions_0_value", "video_p50_watched_count", as_count),
    ("video_p75_watched_actions_0_value", "video_p75_watched_count", as_count),
    ("video_p95_watched_actions_0_value", "video_p95_watched_count", as_count),
    ("video_p100_watched_actions_0_value", "video_p100_watched_count", as_count),
    ("video_10_sec_watched_actions_0_value", "video_10_sec_watched_count", as_count),
    ("video_30_sec_watched_actions_0_value", "video_30_sec_watched_count", as_count),
    ("frequency", "frequency", partial(as_decimal, size="18, 7")),
    ("reach", "reach", as_count),
    ("social_impressions", "social_impressions", as_count),
    ("social_reach", "social_reach", as_count),
    ("call_to_action_clicks", "call_to_action_clicks", as_count),
]
EXTRACT_FIELDS = [field for field, _, _ in _FIELD_MAPPINGS]
FACT_COLUMN_NAMES = [column for _, column, _ in _FIELD_MAPPINGS]


def flattened_field_sql(field: str) -> str:
    """Return the SQL expression that reads an extract field from a nested record."""
    if field in ACTION_FIELDS:
        return last_action_value(field)
    return (
        f"{field.removesuffix('_0_value')}[1].value"
        if field.endswith("_0_value")
        else field
    )


def error_code(field: str) -> str:
    """Return the SQL expression for an extract field's validation error code, which is null if valid."""
    convert = {name: convert for name, _, convert in _FIELD_MAPPINGS}[field]
    empty_code = (
        "'NOT_NULL'" if field in ("date_start", "date_stop", "ad_id") else "NULL"
    )
    invalid_code = "'LENGTH'" if convert is _as_bounded_varchar else "'TYPE'"
    text = f'"{field}"'
    return f"CASE WHEN coalesce({text}, '') = '' THEN {empty_code} WHEN {convert(text)} IS NULL THEN {invalid_code} END"


FLATTENED_COLUMNS = ", ".join(
    f'{flattened_field_sql(field)} AS "{field}"' for field in EXTRACT_FIELDS
)
FLATTENED_CSV_COLUMNS = ", ".join(
    f"""nullif({flattened_field_sql(field)}, '') AS "{field}" """
    for field in EXTRACT_FIELDS
)
TYPED_COLUMNS = ", ".join(
    convert(f'"{field}"') + f" AS {column}"
    for field, column, convert in _FIELD_MAPPINGS
)
IS_ACCEPTED = f"coalesce({', '.join(map(error_code, EXTRACT_FIELDS))}) IS NULL"
FACT_COLUMNS = ", ".join(FACT_COLUMN_NAMES)
FACT_KEY = "ad_id, report_start_dt, report_end_dt, target_age_range, target_gender"

DECODED_FETCHES = """
sound_bodies AS MATERIALIZED (
    SELECT * EXCLUDE (body), CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS page FROM report_pages),
fetches AS MATERIALIZED (
    SELECT * EXCLUDE (page),
        coalesce(json_type(page, '$.data') = 'ARRAY', false) AS usable,
        CASE WHEN usable THEN json_extract(page, '$.data[*]') END AS data,
        CASE WHEN usable THEN json_extract_string(page, '$.paging.cursors.after') END AS next_cursor,
        CASE WHEN usable THEN next_cursor IS NULL OR next_cursor = after_cursor END AS stops
    FROM sound_bodies)"""

_RECORD_JSON_SCHEMA = ", ".join(
    [f'"{name}": "VARCHAR"' for name in TEXT_FIELDS]
    + [
        f'"{name}": [{{"action_type": "VARCHAR", "value": "VARCHAR"}}]'
        for name in LIST_FIELDS
    ]
)
FETCHED_RECORDS = f"""{DECODED_FETCHES},
elements AS (
    SELECT fetch_id, report_run_id, page_number, fetched_at,
        unnest(data) AS element, CAST(generate_subscripts(data, 1) - 1 AS INTEGER) AS position
    FROM fetches),
fetched_records AS MATERIALIZED (
    SELECT * EXCLUDE (element), unnest(json_transform(element, '{{{_RECORD_JSON_SCHEMA}}}')) FROM elements)"""

_CSV_FIELD = r'("(?:[^"]|"")*"|[^,"\r\n]*)'
SPLIT_LINES = f"""
split_lines AS MATERIALIZED (
    SELECT *, CASE WHEN regexp_full_match(raw_line, '{_CSV_FIELD}(,{_CSV_FIELD})*') THEN list_transform(
        regexp_extract_all(raw_line || ',', '{_CSV_FIELD},', 1),
        lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) END AS fields
    FROM extract_lines)"""

DAILY_RECORDS = f"""
daily AS (
    SELECT * REPLACE ({as_count("impressions")} AS impressions, {as_decimal("spend")} AS spend),
        {as_date("date_start")} AS report_date
    FROM insight_records
    WHERE ad_id IS NOT NULL AND date_start = date_stop AND {as_date("date_start")} IS NOT NULL)"""

CURRENT_RECORDS = f"""{DAILY_RECORDS},
current_records AS MATERIALIZED (
    SELECT * FROM daily
    QUALIFY row_number() OVER (
        PARTITION BY ad_id, date_start, age, gender ORDER BY extracted_at DESC, record_id DESC) = 1)"""

OPEN_RUN_TAG = "TIMESTAMP '2099-01-01 00:00:01'"
TAGGED_EXECUTIONS = f"""
tagged AS MATERIALIZED (
    SELECT *, coalesce(enddttm, startdttm) AS end_time,
        date_diff('second', date_trunc('second', startdttm), date_trunc('second', end_time)) AS seconds,
        least({OPEN_RUN_TAG}, min(enddttm) FILTER (processname = 'VacuumFull') OVER (
            ORDER BY startdttm DESC, load_id DESC ROWS UNBOUNDED PRECEDING)) AS runendtag
    FROM etl_executions JOIN etl_processes USING (process_id)
    WHERE startdttm >= TIMESTAMP '2015-02-02 22:06:59')"""

DAILY_VOLUMES = """
volumes AS (
    SELECT processname AS activity_name, CAST(startdttm AS DATE) AS start_date,
        CAST(sum(rowsprocessed) AS BIGINT) AS daily_row_count
    FROM etl_executions JOIN etl_processes USING (process_id)
    WHERE startdttm > TIMESTAMP '2023-12-02 00:00:00'
    GROUP BY ALL)"""

DECLARATIONS = """
declarations AS (
    SELECT replace(extract_filename, 'control.txt', 'part_01.txt.gz') AS filename, total_records, load_dttm
    FROM control_files)"""


def bigint_sum(expr: str) -> str:
    """Return the SQL expression that sums ``expr`` as a 64-bit integer."""
    return f"CAST(sum({expr}) AS BIGINT)"


def safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"CAST({numerator} AS DOUBLE) / nullif(CAST({denominator} AS DOUBLE), 0)"


def seconds_between_sql(start: str, end: str) -> str:
    return f"date_diff('second', date_trunc('second', {start}), date_trunc('second', {end}))"
