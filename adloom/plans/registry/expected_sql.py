"""DuckDB reference queries for the expected output of the registry jobs."""

_NOW = "TIMESTAMP '2024-03-11 00:00:00'"
_SETTING_COLUMNS = "processcategory extractoverlap source filecount recsperfile workflow etl_processor table_name".split()
_RELEASED = """
released AS (
    SELECT * FROM process_releases
    QUALIFY row_number() OVER (PARTITION BY processname ORDER BY released_at DESC, release_id DESC) = 1)"""
_NEW_PROCESSES = f"SELECT processname, {', '.join(_SETTING_COLUMNS)} FROM released ANTI JOIN etl_processes USING (processname)"
_RELEASED_SETTINGS = ", ".join(
    f"if(release_id IS NULL, p.{name}, r.{name}) AS {name}" for name in _SETTING_COLUMNS
)
_DEFINITION_COLUMNS = """process_id, processname, processcategory, extractoverlap, source, filecount, recsperfile, workflow,
    etl_processor"""

METADATA_EXPORT = f"""
WITH loaders AS (SELECT * FROM etl_processes WHERE table_name IS NOT NULL),
params AS (
    SELECT *, 7000 + row_number() OVER (
        PARTITION BY table_name
        ORDER BY processname, context NULLS LAST, param_name NULLS LAST, param_id, process_id) AS seq
    FROM loaders JOIN etl_params USING (processname))
SELECT table_name, 'param' AS kind, seq,
    row_number() OVER (PARTITION BY table_name, processcategory ORDER BY seq) AS cat_seq,
    {_DEFINITION_COLUMNS}, param_name, context, param_value
FROM params
UNION ALL BY NAME
SELECT table_name, 'process' AS kind,
    1000 + row_number() OVER (PARTITION BY table_name ORDER BY processcategory, processname, process_id) AS seq,
    {_DEFINITION_COLUMNS}
FROM loaders"""

INSERT_MISSING = (
    f"WITH {_RELEASED} SELECT * FROM etl_processes UNION ALL BY NAME {_NEW_PROCESSES}"
)

UPDATE_EXISTING = f"""
WITH {_RELEASED}
SELECT p.* REPLACE ({_RELEASED_SETTINGS}) FROM etl_processes p LEFT JOIN released r USING (processname)"""

METADATA_DEPLOY = f"""
WITH {_RELEASED}
SELECT processname, process_id AS prior_process_id, process_id, if(release_id IS NULL, 'kept', 'updated') AS change,
    p.* EXCLUDE (process_id, processname) REPLACE ({_RELEASED_SETTINGS})
FROM etl_processes p LEFT JOIN released r USING (processname)
UNION ALL BY NAME
SELECT *, 'inserted' AS change,
    (SELECT coalesce(max(process_id), 0) FROM etl_processes) + row_number() OVER (ORDER BY processname) AS process_id
FROM ({_NEW_PROCESSES})"""

METADATA_PROMOTE = """
SELECT processname, CAST(NULL AS BIGINT) AS prior_process_id, row_number() OVER (ORDER BY processname) AS process_id,
    'inserted' AS change, * EXCLUDE (process_id, processname) REPLACE (CAST(NULL AS TIMESTAMP) AS lastcompletiondttm)
FROM (
    SELECT * FROM etl_processes WHERE table_name IS NOT NULL
    QUALIFY process_id = max(process_id) OVER (PARTITION BY processname))
UNION ALL BY NAME
SELECT * EXCLUDE (process_id, lastcompletiondttm), 'conflict' AS change FROM etl_processes WHERE table_name IS NOT NULL
QUALIFY process_id < max(process_id) OVER (PARTITION BY processname)"""

PARAM_REPLACE = f"""
WITH {_RELEASED}
SELECT processname, param_name, context, param_value, 'kept' AS origin, param_id AS prior_param_id
FROM etl_params ANTI JOIN released USING (processname)
UNION ALL
SELECT processname, entry.param_name, entry.context, entry.param_value, 'released', NULL
FROM (SELECT processname, unnest(params) AS entry FROM released) WHERE entry IS NOT NULL"""

INCREMENTAL_EXTRACT = f"""
SELECT process_id, load_id, filename, transfer_status, rows_processed, load_dttm,
    lastcompletiondttm - to_days(extractoverlap) AS window_start,
    coalesce(load_dttm < lastcompletiondttm, false) AS reread
FROM file_transfers JOIN etl_processes USING (process_id)
WHERE load_dttm < {_NOW} AND coalesce(load_dttm >= window_start, true)"""

COMPLETION_MARK_ADVANCE = f"""
WITH successes AS (SELECT * FROM etl_executions WHERE status = 'S' AND enddttm BETWEEN startdttm AND {_NOW})
SELECT process_id, processname, lastcompletiondttm AS old_completion,
    greatest(lastcompletiondttm, max(enddttm)) AS new_completion,
    count(enddttm) FILTER (lastcompletiondttm IS NULL OR enddttm > lastcompletiondttm) AS new_successes,
    coalesce(new_completion < {_NOW} - to_days(extractoverlap), true) AS stale
FROM etl_processes LEFT JOIN successes USING (process_id)
GROUP BY process_id, processname, lastcompletiondttm, extractoverlap"""

_LINEAGE_DISTANCES = """
links AS (SELECT DISTINCT source, table_name FROM etl_processes WHERE source <> table_name),
distances(upstream, table_name, hops) USING KEY (upstream, table_name) AS (
    SELECT source, table_name, 1 FROM links
    UNION ALL
    SELECT DISTINCT d.upstream, l.table_name, d.hops + 1
    FROM distances d JOIN links l ON l.source = d.table_name
    WHERE l.table_name <> d.upstream AND NOT EXISTS (
        SELECT 1 FROM recurring.distances k WHERE k.upstream = d.upstream AND k.table_name = l.table_name))"""

TABLE_LINEAGE = f"""
WITH RECURSIVE {_LINEAGE_DISTANCES}
SELECT *, upstream NOT IN (SELECT table_name FROM links) AS is_origin,
    EXISTS (SELECT 1 FROM distances b WHERE b.upstream = d.table_name AND b.table_name = d.upstream) AS in_cycle
FROM distances d"""

FAILURE_IMPACT = f"""
WITH RECURSIVE {_LINEAGE_DISTANCES},
failing AS (
    SELECT process_id FROM etl_executions GROUP BY process_id HAVING last(status ORDER BY startdttm, load_id) <> 'S'),
broken AS (
    SELECT DISTINCT table_name AS upstream FROM etl_processes JOIN failing USING (process_id)
    WHERE table_name IS NOT NULL),
reached AS (SELECT * FROM distances JOIN broken USING (upstream) UNION ALL SELECT upstream, upstream, 0 FROM broken)
SELECT table_name, min(hops) AS hops, first(upstream ORDER BY hops, upstream) AS nearest_cause, count(*) AS causes
FROM reached GROUP BY table_name"""
