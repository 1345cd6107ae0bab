"""DuckDB SQL for the expected output of the fact table jobs. Hashes and free-text reasons are excluded."""

from adloom.plans.sql_fragments import (
    DAILY_RECORDS,
    EXTRACT_FIELDS,
    FACT_COLUMNS,
    FACT_KEY,
    FLATTENED_COLUMNS,
    IS_ACCEPTED,
    SPLIT_LINES,
    TYPED_COLUMNS,
    as_count,
    error_code,
    safe_divide_sql,
    bigint_sum,
)

_STAGED_RECORDS = f"""{SPLIT_LINES},
records AS MATERIALIZED (
    SELECT * EXCLUDE (fields), coalesce(len(fields) = 39, false) AS well_formed,
        {", ".join(f'fields[{position}] AS "{name}"' for position, name in enumerate(EXTRACT_FIELDS, 1))}
    FROM split_lines WHERE line_number <> 1)"""

LOADED_FACTS = f"""
WITH {_STAGED_RECORDS},
facts AS (
    SELECT file_id, line_number, file_name, extracted_at, {TYPED_COLUMNS} FROM records WHERE well_formed AND {IS_ACCEPTED})
SELECT {FACT_COLUMNS}, 'age, gender' AS data_breakdown, 'ads_api' AS source_system,
    TIMESTAMP '2024-03-11 00:00:00' AS load_dttm, file_name AS extract_filename, file_id AS load_id,
    false AS is_testdata
FROM facts
QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY extracted_at DESC, file_id DESC, line_number DESC) = 1"""


def _period_metrics_sql(prefix: str, condition: str) -> str:
    spend, clicks = (
        f"sum({measure}) FILTER ({condition})" for measure in ("spend", "link_clicks")
    )
    return f"""count(DISTINCT ad_id) FILTER ({condition}) AS {prefix}ads,
    CAST(sum(impressions) FILTER ({condition}) AS BIGINT) AS {prefix}impressions,
    CAST({spend} AS DECIMAL(28, 2)) AS {prefix}spend, CAST({clicks} AS BIGINT) AS {prefix}link_clicks,
    {safe_divide_sql(spend, clicks)} AS {prefix}cpc"""


FACT_PERIOD_REPORT = f"""
SELECT *, {safe_divide_sql("spend", "prior_spend")} AS spend_ratio
FROM (
    SELECT account_id, campaign_id, {_period_metrics_sql("", "report_start_dt >= DATE '2024-02-10'")},
        {_period_metrics_sql("prior_", "report_start_dt < DATE '2024-02-10'")}
    FROM ({LOADED_FACTS})
    WHERE report_start_dt = report_end_dt AND report_start_dt BETWEEN DATE '2024-01-11' AND DATE '2024-03-10'
    GROUP BY account_id, campaign_id)"""

_FIELD_VALIDATION_RESULTS = " UNION ALL ".join(
    f"""SELECT file_id, line_number, '{name}', file_name, raw_line, nullif("{name}", ''), {error_code(name)}
    FROM records WHERE well_formed"""
    for name in EXTRACT_FIELDS
)
REJECTED_FIELDS = f"""
WITH {_STAGED_RECORDS},
verdicts(file_id, line_number, columnname, file_name, raw_line, rawfieldvalue, errorcode) AS (
    {_FIELD_VALIDATION_RESULTS} UNION ALL
    SELECT file_id, line_number, '*', file_name, raw_line, NULL, 'MALFORMED' FROM records WHERE NOT well_formed)
SELECT * FROM verdicts WHERE errorcode IS NOT NULL"""

FILE_LOAD_COUNTS = f"""
WITH {_STAGED_RECORDS},
classified AS (
    SELECT file_id, well_formed AND {IS_ACCEPTED} AS good, (ad_id, date_start, date_stop, age, gender) AS key
    FROM records)
SELECT file_id, count(good) AS noofprocessedrecs, count(*) FILTER (good) AS noofloadedrecs,
    count(*) FILTER (NOT good) AS nooferrorrecs, count(DISTINCT key) FILTER (good) AS noofuniquekeys,
    20 * nooferrorrecs > noofprocessedrecs AS isbadfile
FROM (SELECT DISTINCT file_id FROM extract_lines) LEFT JOIN classified USING (file_id)
GROUP BY file_id"""

TO_FACT = f"SELECT record_id, {TYPED_COLUMNS} FROM (SELECT record_id, {FLATTENED_COLUMNS} FROM insight_records)"

AUDITED_FACTS = f"""
SELECT record_id, {TYPED_COLUMNS}, 'age, gender' AS data_breakdown, 'ads_api' AS source_system,
    TIMESTAMP '2024-03-11 00:00:00' AS load_dttm, 'report_' || report_run_id AS extract_filename,
    CAST(1 AS BIGINT) AS load_id, false AS is_testdata
FROM (SELECT record_id, report_run_id, {FLATTENED_COLUMNS} FROM insight_records)"""

FACT_UPSERT = f"""
WITH facts AS (
    SELECT record_id, extracted_at, if(extracted_at < TIMESTAMP '2024-02-01 00:00:00', 1, 2) AS load, {TYPED_COLUMNS}
    FROM (SELECT record_id, extracted_at, {FLATTENED_COLUMNS} FROM insight_records)),
winners AS (
    SELECT * FROM facts WHERE ad_id IS NOT NULL AND report_start_dt IS NOT NULL AND report_end_dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load, {FACT_KEY} ORDER BY extracted_at DESC, record_id DESC) = 1),
classified AS (
    SELECT *, CASE
        WHEN max(load) OVER same_key = 1 THEN 'kept'
        WHEN min(load) OVER same_key = 2 THEN 'inserted'
        WHEN count(*) OVER (PARTITION BY {FACT_COLUMNS}) = 2 THEN 'unchanged'
        ELSE 'updated' END AS change
    FROM winners WINDOW same_key AS (PARTITION BY {FACT_KEY}))
SELECT {FACT_COLUMNS}, record_id, change FROM classified WHERE load = if(change IN ('inserted', 'updated'), 2, 1)"""

FACT_DAY_REPLACE = f"""
WITH {DAILY_RECORDS},
survivors AS (
    SELECT * FROM daily WHERE campaign_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY campaign_id, report_date ORDER BY extracted_at DESC, report_run_id DESC) = 1)
SELECT campaign_id, report_date, ad_id, age, gender, record_id, report_run_id, impressions, spend,
    {as_count("reach")} AS reach
FROM survivors
QUALIFY row_number() OVER (PARTITION BY campaign_id, report_date, ad_id, age, gender ORDER BY record_id DESC) = 1"""

AD_ATTRIBUTE_HISTORY = """
WITH observed AS (
    SELECT *, (ad_name, adset_id, adset_name, campaign_id, campaign_name) AS attributes
    FROM insight_records WHERE ad_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ad_id, extracted_at ORDER BY record_id DESC) = 1),
compared AS (
    SELECT *, attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY ad_id ORDER BY extracted_at) AS is_new
    FROM observed),
numbered AS (
    SELECT *, CAST(count(*) FILTER (is_new) OVER (PARTITION BY ad_id ORDER BY extracted_at) AS INTEGER) AS version
    FROM compared),
versions AS (
    SELECT ad_id, version, ad_name, adset_id, adset_name, campaign_id, campaign_name,
        min(extracted_at) AS valid_from, count(*) AS observations
    FROM numbered GROUP BY ALL)
SELECT * EXCLUDE (observations), lead(valid_from) OVER (PARTITION BY ad_id ORDER BY version) AS valid_to, observations
FROM versions"""

RESTATEMENT_REPORT = f"""
WITH {DAILY_RECORDS},
restating AS (
    SELECT *, lag(impressions) OVER history AS old_impressions, lag(spend) OVER history AS old_spend
    FROM (SELECT DISTINCT ON (record_id) * FROM daily)
    WINDOW history AS (PARTITION BY ad_id, date_start, age, gender ORDER BY extracted_at, record_id)
    QUALIFY row_number() OVER history > 1)
SELECT account_id, CAST(CAST(extracted_at AS DATE) - report_date AS INTEGER) AS lag_days, count(*) AS restatements,
    count(*) FILTER (impressions IS DISTINCT FROM old_impressions OR spend IS DISTINCT FROM old_spend) AS changed,
    coalesce({bigint_sum("impressions - old_impressions")}, 0) AS impressions_delta,
    CAST(coalesce(sum(spend - old_spend), 0) AS DECIMAL(28, 2)) AS spend_delta
FROM restating GROUP BY ALL"""
