"""DuckDB reference queries for the ad reports. Approximate reports are checked against exact values."""

from adloom.plans.sql_fragments import (
    CURRENT_RECORDS,
    DAILY_RECORDS,
    as_count,
    as_decimal,
    last_action_value,
    safe_divide_sql,
    bigint_sum,
)

_TOTAL_SPEND = "CAST(sum(spend) AS DECIMAL(28, 2))"


def _action_total(action_type: str) -> str:
    return bigint_sum(as_count(last_action_value(action_type)))


def _video_watched_total(milestone: str) -> str:
    return bigint_sum(as_count(f"video_{milestone}_watched_actions[1].value"))


def _latest_value(column: str) -> str:
    return f"last({column} ORDER BY extracted_at, record_id)"


_WATCH_MILESTONES = ("p25", "p50", "p75", "p95", "p100")

INSIGHTS_ROLLUP = f"""
WITH {CURRENT_RECORDS}
SELECT adset_id, gender, CAST(time_bucket(INTERVAL 7 DAY, report_date, DATE '2023-11-01') AS DATE) AS bucket_start,
    least(bucket_start + 6, DATE '2024-03-10') AS bucket_end, count(*) AS records,
    {bigint_sum("impressions")} AS impressions, {_TOTAL_SPEND} AS spend,
    {_action_total("page_engagement")} AS page_engagement_count, {_action_total("like")} AS like_count,
    {_action_total("post_engagement")} AS post_engagement_count, {_action_total("post")} AS post_share_count,
    {_action_total("comment")} AS comment_count, {_action_total("post_reaction")} AS post_reaction_count,
    {bigint_sum(as_count("outbound_clicks[1].value"))} AS outbound_clicks, {_action_total("link_click")} AS link_clicks,
    {", ".join(f"{_video_watched_total(milestone)} AS video_{milestone}_watched_count" for milestone in (*_WATCH_MILESTONES, "10_sec", "30_sec"))},
    {bigint_sum(as_count("social_impressions"))} AS social_impressions,
    {bigint_sum(as_count("call_to_action_clicks"))} AS call_to_action_clicks
FROM current_records WHERE report_date BETWEEN DATE '2023-11-01' AND DATE '2024-03-10'
GROUP BY adset_id, gender, bucket_start"""

HIERARCHY_TOTALS = f"""
WITH {CURRENT_RECORDS},
totals AS (
    SELECT CAST(date_trunc('month', report_date) AS DATE) AS report_month, depth,
        [account_id, campaign_id, adset_id, ad_id][1:depth] AS path,
        count(*) AS records, {bigint_sum("impressions")} AS impressions, {_TOTAL_SPEND} AS spend
    FROM (SELECT *, unnest(range(5)) AS depth FROM current_records) GROUP BY 1, 2, 3)
SELECT report_month, ['total', 'account', 'campaign', 'adset', 'ad'][depth + 1] AS level,
    path[1] AS account_id, path[2] AS campaign_id, path[3] AS adset_id, path[4] AS ad_id, records, impressions, spend,
    if(depth > 0, {safe_divide_sql("spend", "sum(spend) OVER siblings")}, NULL) AS spend_share
FROM totals WINDOW siblings AS (PARTITION BY report_month, depth, path[1:depth - 1])"""

AUDIENCE_BREAKDOWN = f"""
WITH {CURRENT_RECORDS},
audiences AS (
    SELECT account_id, breakdown, if(breakdown = 'gender', NULL, age) AS age,
        if(breakdown = 'age', NULL, gender) AS gender,
        {bigint_sum("impressions")} AS impressions, {_TOTAL_SPEND} AS spend, {_action_total("post_engagement")} AS engagements
    FROM (SELECT *, unnest(['age, gender', 'age', 'gender']) AS breakdown FROM current_records) GROUP BY 1, 2, 3, 4),
accounts AS (
    SELECT account_id AS account, sum(spend) AS account_spend,
        {safe_divide_sql(_action_total("post_engagement"), "sum(impressions)")} AS account_rate
    FROM current_records GROUP BY ALL)
SELECT audiences.*, {safe_divide_sql("spend", "account_spend")} AS spend_share,
    {safe_divide_sql("engagements", "impressions")} AS engagement_rate,
    {safe_divide_sql("engagement_rate", "account_rate")} AS engagement_index
FROM audiences JOIN accounts ON account_id IS NOT DISTINCT FROM account"""

CAMPAIGN_DAILY_PERFORMANCE = f"""
WITH {CURRENT_RECORDS},
days AS (
    SELECT campaign_id, report_date, {_latest_value("campaign_name")} AS campaign_name, count(DISTINCT ad_id) AS ads,
        {bigint_sum("impressions")} AS impressions, {_TOTAL_SPEND} AS spend, {_action_total("link_click")} AS link_clicks
    FROM current_records GROUP BY campaign_id, report_date)
SELECT *,
    CAST(sum(spend) OVER (PARTITION BY campaign_id ORDER BY report_date RANGE INTERVAL 6 DAY PRECEDING)
        AS DECIMAL(28, 2)) AS spend_7d,
    {safe_divide_sql("link_clicks", "impressions")} AS ctr, 1000 * {safe_divide_sql("spend", "impressions")} AS cpm,
    {safe_divide_sql("spend", "link_clicks")} AS cpc
FROM days"""

VIDEO_FUNNEL = f"""
WITH {CURRENT_RECORDS},
viewed AS (
    SELECT *, {as_count(last_action_value("video_view"))} AS view_count,
        {as_count("video_avg_time_watched_actions[1].value")} AS watch_time,
        if(view_count > 0 AND watch_time IS NOT NULL, CAST(view_count AS HUGEINT), NULL) AS weight
    FROM current_records)
SELECT ad_id, {bigint_sum("view_count")} AS views, {", ".join(f"{_video_watched_total(milestone)} AS {milestone}" for milestone in _WATCH_MILESTONES)},
    {_TOTAL_SPEND} AS spend, {safe_divide_sql("p100", "views")} AS completion_rate,
    {safe_divide_sql("sum(spend)", "p100")} AS cost_per_completion,
    {safe_divide_sql("sum(weight * watch_time)", "sum(weight)")} AS avg_watch_seconds
FROM viewed GROUP BY ad_id HAVING views > 0"""

ACTION_COST_AND_VALUE = f"""
WITH {CURRENT_RECORDS},
lists AS (
    SELECT record_id, campaign_id, 'count' AS kind, actions AS list FROM current_records
    UNION ALL SELECT record_id, campaign_id, 'money', action_values FROM current_records),
entries AS (
    SELECT * FROM (SELECT *, generate_subscripts(list, 1) AS position, unnest(list, recursive := true) FROM lists)
    WHERE action_type IS NOT NULL
    QUALIFY position = max(position) OVER (PARTITION BY record_id, kind, action_type)),
campaigns AS (SELECT campaign_id AS campaign, {_TOTAL_SPEND} AS campaign_spend FROM current_records GROUP BY ALL)
SELECT campaign_id, action_type, {bigint_sum(f"if(kind = 'count', {as_count('value')}, NULL)")} AS action_count,
    CAST(sum({as_decimal("value")}) FILTER (kind = 'money') AS DECIMAL(28, 2)) AS action_value, campaign_spend,
    {safe_divide_sql("campaign_spend", "action_count")} AS cost_per_action,
    {safe_divide_sql("action_value", "campaign_spend")} AS return_on_spend
FROM entries JOIN campaigns ON campaign_id IS NOT DISTINCT FROM campaign
GROUP BY campaign_id, action_type, campaign_spend"""

TOP_ADS_PER_ACCOUNT = f"""
WITH {CURRENT_RECORDS},
ads AS (
    SELECT account_id, ad_id, {_latest_value("ad_name")} AS ad_name, coalesce({bigint_sum("impressions")}, 0) AS impressions,
        coalesce({_action_total("post_engagement")}, 0) AS engagements
    FROM current_records GROUP BY account_id, ad_id)
SELECT account_id,
    CAST(row_number() OVER (PARTITION BY account_id ORDER BY engagements / impressions DESC, impressions DESC, ad_id)
        AS INTEGER) AS ad_rank,
    ad_id, ad_name, impressions, engagements, engagements / impressions AS engagement_rate
FROM ads WHERE impressions >= 1000 QUALIFY ad_rank <= 5"""

ACCOUNT_SPEND_PACING = f"""
WITH {CURRENT_RECORDS},
days AS (
    SELECT account_id, report_date, CAST(coalesce(sum(spend), 0) AS DECIMAL(28, 2)) AS spend
    FROM current_records GROUP BY account_id, report_date)
SELECT *,
    CAST(sum(spend) OVER (PARTITION BY account_id, date_trunc('month', report_date) ORDER BY report_date)
        AS DECIMAL(28, 2)) AS month_to_date_spend,
    avg(spend) OVER recent AS avg_spend,
    CASE WHEN sum(spend) OVER recent <= 0 THEN 'idle'
        WHEN 10 * spend * count(*) OVER recent < 9 * sum(spend) OVER recent THEN 'low'
        WHEN 10 * spend * count(*) OVER recent > 11 * sum(spend) OVER recent THEN 'high'
        ELSE 'steady' END AS pace
FROM days WINDOW recent AS (PARTITION BY account_id ORDER BY report_date ROWS 10 PRECEDING)"""

REPORT_COVERAGE_GAPS = """
WITH account_days AS (
    SELECT account_id,
        CAST(unnest(generate_series(DATE '2023-11-01', DATE '2024-03-09', INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT DISTINCT account_id FROM report_requests)),
uncovered AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY account_id ORDER BY day) AS INTEGER) AS stretch
    FROM account_days d
    WHERE NOT EXISTS (
        SELECT 1 FROM report_requests r
        WHERE r.account_id = d.account_id AND async_status = 'Job Completed'
            AND day BETWEEN since_date AND until_date AND day < CAST(requested_at AS DATE)))
SELECT u.account_id, min(day) AS gap_start, max(day) AS gap_end, CAST(count(DISTINCT day) AS INTEGER) AS gap_days,
    count(DISTINCT report_run_id) AS failed_requests
FROM uncovered u LEFT JOIN report_requests r
    ON r.account_id = u.account_id AND async_status IS DISTINCT FROM 'Job Completed'
    AND day BETWEEN since_date AND until_date
GROUP BY u.account_id, stretch"""

EXACT_ACTIVE_ADS = f"""
WITH {DAILY_RECORDS},
active AS (SELECT DISTINCT report_date AS day, ad_id FROM daily WHERE impressions > 0)
SELECT report_date, count(DISTINCT ad_id) FILTER (day = report_date) AS ads_1d,
    count(DISTINCT ad_id) FILTER (day > report_date - 7) AS ads_7d, count(DISTINCT ad_id) AS ads_30d
FROM (SELECT DISTINCT day AS report_date FROM active) JOIN active ON day BETWEEN report_date - 29 AND report_date
GROUP BY report_date"""

ALL_CPM_VALUES = f"""
WITH {CURRENT_RECORDS}
SELECT age, gender, list_sort(list({safe_divide_sql("1000 * spend", "impressions")})) AS cpm_values
FROM current_records WHERE impressions > 0 AND spend IS NOT NULL GROUP BY age, gender"""

REACH_BOUNDS = f"""
WITH {CURRENT_RECORDS},
audiences AS (
    SELECT campaign_id, CAST(date_trunc('week', report_date) AS DATE) AS week_start, lower(age), lower(gender),
        count(*) AS records, sum(impressions) AS impressions, max(if(is_sound, people, 1)) AS largest,
        sum(if(is_sound, people, impressions)) AS everyone
    FROM (SELECT *, {as_count("reach")} AS people, people BETWEEN 1 AND impressions AS is_sound FROM current_records)
    WHERE impressions > 0 GROUP BY 1, 2, 3, 4)
SELECT campaign_id, week_start, {bigint_sum("records")} AS records, {bigint_sum("impressions")} AS impressions,
    {bigint_sum("largest")} AS reach_low, {bigint_sum("everyone")} AS reach_high
FROM audiences GROUP BY campaign_id, week_start"""

CAMPAIGN_TOTALS_TIEOUT = f"""
WITH {CURRENT_RECORDS},
summed AS (
    SELECT campaign_id, CAST(date_trunc('week', report_date) AS DATE) AS week_start, count(*) AS n,
        {bigint_sum("impressions")} AS impressions, {_TOTAL_SPEND} AS spend
    FROM current_records GROUP BY 1, 2),
reported AS (
    SELECT campaign_id, week_start, summary_id,
        {as_count("impressions")} AS reported_impressions, {as_decimal("spend")} AS reported_spend
    FROM campaign_weeks
    QUALIFY row_number() OVER (PARTITION BY campaign_id, week_start ORDER BY extracted_at DESC, summary_id DESC) = 1)
SELECT campaign_id, week_start, coalesce(n, 0) AS records, impressions, spend, reported_impressions, reported_spend,
    impressions - reported_impressions AS impressions_gap, CAST(spend - reported_spend AS DECIMAL(28, 2)) AS spend_gap,
    CASE WHEN summary_id IS NULL THEN 'unreported' WHEN n IS NULL THEN 'no_records'
        WHEN impressions_gap IS NULL OR spend_gap IS NULL THEN 'unknown'
        WHEN impressions_gap = 0 AND spend_gap = 0 THEN 'equal'
        WHEN 10 * abs(impressions_gap) <= abs(reported_impressions) AND 10 * abs(spend_gap) <= abs(reported_spend)
        THEN 'close' ELSE 'differs' END AS verdict
FROM summed FULL JOIN reported USING (campaign_id, week_start) WHERE campaign_id IS NOT NULL"""
