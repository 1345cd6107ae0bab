"""DuckDB reference queries that define the expected results of the execution log analyses."""

from adloom.plans.sql_fragments import (
    DAILY_VOLUMES,
    OPEN_RUN_TAG,
    TAGGED_EXECUTIONS,
    safe_divide_sql,
    bigint_sum,
    seconds_between_sql,
)


def _to_pacific_time(timestamp_expr: str) -> str:
    return f"timezone('US/Pacific', timezone('UTC', {timestamp_expr}))"


def _latest_runs_predicate(num_closed_runs: int) -> str:
    closed_runs_sql = f"SELECT DISTINCT runendtag FROM tagged WHERE runendtag < {OPEN_RUN_TAG} ORDER BY 1 DESC LIMIT {num_closed_runs}"
    return f"(runendtag = {OPEN_RUN_TAG} OR runendtag IN ({closed_runs_sql}))"


_RUN_LABEL = f"""if(runendtag = {OPEN_RUN_TAG}, 'Partial Run',
    'Ended ' || strftime({_to_pacific_time("runendtag")}, '%Y-%m-%d %H:%M:%S') || ' (PST)')"""
_OUTCOME = "if(status = 'S', 'Succeeded', 'Incomplete')"

RUN_REPORT = f"""
WITH {TAGGED_EXECUTIONS}
SELECT load_id, runendtag, processcategory AS activity_category, processname AS activity_name,
    {_OUTCOME} AS task_status, startdttm AS start_time, end_time, seconds AS activity_duration,
    rowsprocessed AS extracted_rows
FROM tagged"""

ACTIVITY_LOG = f"SELECT * EXCLUDE (runendtag) FROM ({RUN_REPORT})"

LATEST_RUNS = f"{RUN_REPORT} WHERE {_latest_runs_predicate(1)}"

RUN_REPORT_TODAY = f"""
WITH {TAGGED_EXECUTIONS}
SELECT load_id, {_RUN_LABEL} AS run_tag,
    coalesce(MAP {{'extract': '1) Extract', 'stage': '2) Stage', 'ods': '3) ODS', 'core': '4) Core',
        'maintenance': '5) Maint'}}[processcategory], '99) Other') AS area,
    CASE WHEN contains(processname[2:-2], 'fxas') THEN 'FXAS' WHEN contains(processname[2:-2], 'fx') THEN 'FN'
        WHEN contains(processname[2:-2], 'fv') THEN 'FV' ELSE '--' END AS source,
    processname AS activity, {_OUTCOME} AS status, {_to_pacific_time("startdttm")} AS start_pst,
    {_to_pacific_time("end_time")} AS end_pst, CAST(seconds / 60 AS DECIMAL(18, 2)) AS minutes, rowsprocessed AS src_rows
FROM tagged WHERE {_latest_runs_predicate(1)}"""

RUN_REPORT_AREA = f"""
SELECT area, source, min(start_pst) AS start_pst, max(end_pst) AS end_pst,
    CAST(sum(minutes) AS DECIMAL(28, 2)) AS total_run_time
FROM ({RUN_REPORT_TODAY}) WHERE status = 'Succeeded' GROUP BY area, source"""

RUN_REPORT_STATS = f"""
WITH {TAGGED_EXECUTIONS},
runs AS (
    SELECT runendtag, {seconds_between_sql("min(startdttm)", "max(end_time)")} AS span, {bigint_sum("seconds")} AS busy,
        count(*) FILTER (status = 'S') AS successes, count(*) FILTER (status <> 'S') AS others
    FROM tagged WHERE {_latest_runs_predicate(9)} GROUP BY runendtag)
SELECT runendtag, {_RUN_LABEL} AS run_tag, if(runendtag = {OPEN_RUN_TAG}, 'No', 'Yes') AS completed,
    span // 60 AS run_minutes_duration, printf('%dh %dm %ds', span // 3600, span // 60 % 60, span % 60) AS run_duration,
    busy AS activity_duration, successes AS activity_instances_succeeded, others AS activity_instances_failed
FROM runs WHERE runendtag < {OPEN_RUN_TAG} OR successes > 0"""

STAGE_ROW_FLOW = f"""
WITH {TAGGED_EXECUTIONS}
SELECT runendtag, table_name,
    {bigint_sum("if(processcategory = 'extract', rowsprocessed, NULL)")} AS extract_rows,
    {bigint_sum("if(processcategory = 'stage', rowsprocessed, NULL)")} AS stage_rows,
    {bigint_sum("if(processcategory = 'ods', rowsprocessed, NULL)")} AS ods_rows,
    {bigint_sum("if(processcategory = 'core', rowsprocessed, NULL)")} AS core_rows,
    CASE WHEN stage_rows < extract_rows THEN 'stage' WHEN ods_rows < coalesce(stage_rows, extract_rows) THEN 'ods'
        WHEN core_rows < coalesce(ods_rows, stage_rows, extract_rows) THEN 'core' END AS first_loss,
    min(startdttm) AS first_start, max(end_time) AS last_end
FROM tagged
WHERE status = 'S' AND table_name IS NOT NULL AND processcategory IN ('extract', 'stage', 'ods', 'core')
GROUP BY runendtag, table_name"""

DAILY_VOLUME = f"WITH {DAILY_VOLUMES} SELECT * FROM volumes"


def _rolling_aggregate_sql(agg_func: str, window_size: int) -> str:
    window_spec = f"PARTITION BY activity_name ORDER BY start_date ROWS {window_size - 1} PRECEDING"
    return f"{agg_func}(daily_row_count) OVER ({window_spec})"


def truncated_mean_sql(window_size: int) -> str:
    return f"CAST({_rolling_aggregate_sql('sum', window_size)} // nullif({_rolling_aggregate_sql('count', window_size)}, 0) AS BIGINT)"


ROLLING_VOLUME = f"""
WITH {DAILY_VOLUMES}
SELECT *, CAST({_rolling_aggregate_sql("sum", 11)} AS BIGINT) AS total_row_count, {truncated_mean_sql(2)} AS avg_row_count,
    {truncated_mean_sql(11)} AS avg_row_count2, {truncated_mean_sql(31)} AS avg_row_count3,
    round(round({_rolling_aggregate_sql("stddev_pop", 11)}, 9)) AS stddev
FROM volumes"""


def _alert_columns_sql(period: str, avg_column: str) -> str:
    ratio = safe_divide_sql("daily_row_count", avg_column)
    return f"if({ratio} BETWEEN 0.9 AND 1.1, 0, 1) AS {period}_avg_alert, {ratio} AS {period}_percent_of_avg"


VOLUME_ALERTS = f"""
SELECT *, {_alert_columns_sql("one_day", "avg_row_count")}, {_alert_columns_sql("ten_day", "avg_row_count2")},
    {_alert_columns_sql("thirty_day", "avg_row_count3")}
FROM ({ROLLING_VOLUME})"""

BATCH_RESTART_PLAN = """
WITH members AS (
    SELECT batch_id, process_id, processname, count(*) AS attempts,
        last(load_id ORDER BY startdttm, load_id) AS last_load_id,
        last(status ORDER BY startdttm, load_id) AS last_status,
        list_position(['extract', 'stage', 'ods', 'core', 'maintenance'], processcategory) AS stage,
        count(*) OVER (PARTITION BY batch_id) AS batch_processes
    FROM etl_executions JOIN etl_processes USING (process_id)
    WHERE batch_id IS NOT NULL GROUP BY batch_id, process_id, processname, processcategory)
SELECT * EXCLUDE (stage, batch_processes),
    CAST(row_number() OVER (PARTITION BY batch_id ORDER BY stage NULLS LAST, process_id) AS INTEGER) AS restart_order,
    batch_processes
FROM members WHERE last_status <> 'S'"""

FAILURE_STREAKS = f"""
WITH ordered AS (
    SELECT *, count(*) FILTER (status = 'S') OVER history AS successes_before,
        lead(load_id) OVER history AS next_load_id, lead(coalesce(enddttm, startdttm)) OVER history AS next_end
    FROM etl_executions WINDOW history AS (PARTITION BY process_id ORDER BY startdttm, load_id))
SELECT process_id, first(load_id ORDER BY startdttm, load_id) AS first_load_id, min(startdttm) AS first_start,
    max(startdttm) AS last_start, count(*) AS failures,
    last(next_load_id ORDER BY startdttm, load_id) AS recovery_load_id,
    {seconds_between_sql("min(startdttm)", "last(next_end ORDER BY startdttm, load_id)")} AS seconds_to_recovery
FROM ordered WHERE status <> 'S' GROUP BY process_id, successes_before"""

DAILY_PEAK_CONCURRENCY = """
WITH spans AS (SELECT startdttm, enddttm FROM etl_executions WHERE enddttm > startdttm),
instants AS (SELECT startdttm AS instant, count(*) AS starting FROM spans GROUP BY ALL),
counted AS (
    SELECT instant, starting, count(*) AS running
    FROM instants JOIN spans ON startdttm <= instant AND instant < enddttm GROUP BY ALL)
SELECT CAST(instant AS DATE) AS start_date, CAST(sum(starting) AS BIGINT) AS started, max(running) AS peak_running,
    first(instant ORDER BY running DESC, instant) AS peak_at
FROM counted GROUP BY ALL"""

ALL_DURATIONS = f"""
SELECT process_id, processname, list_sort(list({seconds_between_sql("startdttm", "enddttm")})) AS durations
FROM etl_executions JOIN etl_processes USING (process_id)
WHERE status = 'S' AND enddttm >= startdttm GROUP BY ALL"""
