"""DuckDB statements that state what some queries return, used to test them.

Each constant is written against the landed tables registered as views under their own
names. They share no code with the Spark plans: JSON is read with DuckDB's own functions.
"""

# Usable landed pages: 2xx status and a body that is a JSON object.
_USABLE = "status_code BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT'"

# One row per object element of a usable run-list body, with its load's workspace.
RUN_RECORDS_SQL = f"""
WITH p AS (
  SELECT load_id, fetched_at, request_no, json_extract(body, '$.runs') AS arr
  FROM run_pages WHERE {_USABLE}
), e AS (
  SELECT load_id, fetched_at, request_no, i AS pos, json_extract(arr, '$[' || i || ']') AS record
  FROM p, range(CAST(CASE WHEN json_type(arr) = 'ARRAY' THEN json_array_length(arr) ELSE 0 END AS BIGINT)) t(i)
)
SELECT e.load_id, e.fetched_at, CAST(e.request_no AS INTEGER) AS request_no, CAST(e.pos AS INTEGER) AS pos,
       CAST(e.record AS VARCHAR) AS record,
       coalesce(l.workspace_name, 'undefined') AS workspace_name,
       regexp_replace(l.host, '/+$', '') AS workspace_url
FROM e LEFT JOIN export_loads l USING (load_id)
WHERE json_type(e.record) = 'OBJECT'
"""

_INT_FIELDS = ["job_id", "run_id", "start_time", "setup_duration", "cleanup_duration", "end_time", "run_duration"]
_TEXT_FIELDS = ["creator_user_name", "trigger", "run_name", "run_page_url", "attempt_number"]


def _int(f: str) -> str:
    return f"CASE WHEN json_type(record, '$.{f}') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(record, '$.{f}') AS BIGINT) END AS {f}"


def _bad(f: str) -> str:
    return f"(json_type(record, '$.{f}') IS NOT NULL AND json_type(record, '$.{f}') NOT IN ('BIGINT', 'UBIGINT', 'NULL'))"


# Accepted run records projected onto the job-runs columns, with their origin.
TYPED_RUNS_SQL = f"""
WITH r AS ({RUN_RECORDS_SQL})
SELECT {_int('job_id')}, {_int('run_id')},
       json_extract_string(record, '$.creator_user_name') AS creator_user_name,
       {_int('start_time')}, {_int('setup_duration')}, {_int('cleanup_duration')}, {_int('end_time')},
       {_int('run_duration')},
       json_extract_string(record, '$.trigger') AS trigger,
       json_extract_string(record, '$.run_name') AS run_name,
       json_extract_string(record, '$.run_page_url') AS run_page_url,
       json_extract_string(record, '$.attempt_number') AS attempt_number,
       record AS _raw_data, workspace_name AS _workspace_name, workspace_url AS _workspace_url,
       load_id, fetched_at, request_no, pos
FROM r
WHERE NOT ({' OR '.join(_bad(f) for f in _INT_FIELDS)})
"""

# Records rejected for a non-integer value in an integer field, naming the first such field.
REJECTED_RUN_RECORDS_SQL = f"""
WITH r AS ({RUN_RECORDS_SQL})
SELECT load_id, request_no, pos,
       CASE {' '.join(f"WHEN {_bad(f)} THEN '{f}'" for f in _INT_FIELDS)} END AS field,
       record
FROM r
WHERE {' OR '.join(_bad(f) for f in _INT_FIELDS)}
"""

_RUN_COLUMNS = ("job_id, run_id, creator_user_name, start_time, setup_duration, cleanup_duration, end_time, "
                "run_duration, trigger, run_name, run_page_url, attempt_number, _raw_data, _workspace_name, "
                "_workspace_url")

_FIRST_RUNS_LOAD = "(SELECT load_id FROM export_loads WHERE kind = 'job_runs' ORDER BY started_at, load_id LIMIT 1)"


def _runs_after(records_where: str = "TRUE", widen: tuple[str, ...] = ()) -> str:
    """The job-runs table after applying the typed records that satisfy ``records_where``."""
    prior_extra = "".join(f", CAST(NULL AS VARCHAR) AS {c}" for c in widen)
    latest_extra = "".join(f", json_extract_string(_raw_data, '$.{c}') AS {c}" for c in widen)
    return f"""
WITH t AS (SELECT * FROM ({TYPED_RUNS_SQL}) WHERE {records_where}),
latest AS (
  SELECT * FROM t
  QUALIFY row_number() OVER (PARTITION BY job_id, run_id, _workspace_url
                             ORDER BY fetched_at DESC, request_no DESC, pos DESC) = 1
)
SELECT {_RUN_COLUMNS}{prior_extra} FROM prior_runs p
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.job_id IS NOT DISTINCT FROM p.job_id
                  AND l.run_id IS NOT DISTINCT FROM p.run_id AND l._workspace_url IS NOT DISTINCT FROM p._workspace_url)
UNION ALL
SELECT {_RUN_COLUMNS}{latest_extra} FROM latest
"""


# The job-runs table after every landed load: last arrival per key replaces the prior rows.
EXPORT_ALL_JOB_RUNS_SQL = _runs_after()

# The job-runs table after the earliest job-runs load only.
EXPORT_JOB_RUNS_SQL = _runs_after(f"load_id = {_FIRST_RUNS_LOAD}")

# The job-runs table after the loads that started before 2026-04-15T00:00:00Z.
RUNS_TABLE_AS_OF_SQL = _runs_after(
    "load_id IN (SELECT load_id FROM export_loads WHERE kind = 'job_runs' "
    "AND started_at < TIMESTAMPTZ '2026-04-15 00:00:00+00')")

# export_all_job_runs widened by two undeclared run fields, NULL in rows kept from before.
WIDEN_RUNS_SCHEMA_SQL = _runs_after(widen=("run_type", "format"))

# The stored table read back after compaction: the prior rows unchanged.
COMPACT_RUNS_TABLE_SQL = f"SELECT {_RUN_COLUMNS} FROM prior_runs"

# Last-arriving typed record of every run key, with its load (the greater among equal copies) and fetch time.
LATEST_RUN_VERSIONS_SQL = f"""
SELECT {_RUN_COLUMNS}, load_id, fetched_at FROM ({TYPED_RUNS_SQL})
QUALIFY row_number() OVER (PARTITION BY job_id, run_id, _workspace_url
                           ORDER BY fetched_at DESC, request_no DESC, pos DESC, load_id DESC) = 1
"""

# Per cluster-events load and requested id: lookup status, source, existence and eligibility.
ELIGIBLE_CLUSTERS_SQL = """
WITH req AS (
  SELECT DISTINCT load_id, coalesce(jobs_only, true) AS jobs_only, unnest(cluster_ids) AS cluster_id
  FROM export_loads WHERE kind = 'cluster_events'
), lk AS (
  SELECT load_id, cluster_id, status_code,
         CASE WHEN status_code = 200 THEN json_extract_string(body, '$.cluster_source') END AS cluster_source
  FROM cluster_lookups
  QUALIFY row_number() OVER (PARTITION BY load_id, cluster_id ORDER BY request_no DESC) = 1
)
SELECT r.load_id, r.cluster_id, lk.status_code, lk.cluster_source,
       (lk.status_code IS NOT NULL AND NOT lk.status_code BETWEEN 400 AND 420) AS "exists",
       (lk.status_code IS NOT NULL AND NOT lk.status_code BETWEEN 400 AND 420)
         AND (NOT r.jobs_only OR coalesce(lk.cluster_source IN ('JOB', 'SQL', 'MODELS', 'PIPELINE',
                                                                 'PIPELINE_MAINTAINANCE'), false)) AS eligible
FROM req r LEFT JOIN lk USING (load_id, cluster_id)
WHERE r.cluster_id IS NOT NULL
"""

# One row per object element of a usable cluster-events body, with its request and workspace.
EVENT_RECORDS_SQL = f"""
WITH p AS (
  SELECT load_id, cluster_id AS requested_id, fetched_at, request_no, json_extract(body, '$.events') AS arr
  FROM event_pages WHERE {_USABLE}
), e AS (
  SELECT load_id, requested_id, fetched_at, request_no, i AS pos, json_extract(arr, '$[' || i || ']') AS record
  FROM p, range(CAST(CASE WHEN json_type(arr) = 'ARRAY' THEN json_array_length(arr) ELSE 0 END AS BIGINT)) t(i)
)
SELECT e.load_id, e.fetched_at, CAST(e.request_no AS INTEGER) AS request_no, CAST(e.pos AS INTEGER) AS pos,
       e.requested_id, CAST(e.record AS VARCHAR) AS record,
       coalesce(l.workspace_name, 'undefined') AS workspace_name,
       regexp_replace(l.host, '/+$', '') AS workspace_url
FROM e LEFT JOIN export_loads l USING (load_id)
WHERE json_type(e.record) = 'OBJECT'
"""

# Event records projected onto the events columns; a non-integer timestamp drops the record.
TYPED_EVENTS_SQL = f"""
SELECT CASE WHEN json_type(record, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(record, '$.timestamp') AS BIGINT) END AS "timestamp",
       json_extract_string(record, '$.type') AS type, json_extract_string(record, '$.cluster_id') AS cluster_id,
       record AS _raw_data, workspace_name AS _workspace_name, workspace_url AS _workspace_url,
       load_id, fetched_at, request_no, pos, requested_id
FROM ({EVENT_RECORDS_SQL})
WHERE json_type(record, '$.timestamp') IS NULL OR json_type(record, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'NULL')
"""

# Typed events whose requested id is eligible for the load that fetched them.
ADMITTED_EVENTS_SQL = f"""
SELECT t.* FROM ({TYPED_EVENTS_SQL}) t
WHERE EXISTS (SELECT 1 FROM ({ELIGIBLE_CLUSTERS_SQL}) k
              WHERE k.eligible AND k.load_id = t.load_id AND k.cluster_id = t.requested_id)
"""


def _events_after(records_where: str = "TRUE") -> str:
    """The events table, starting empty, after the admitted events that satisfy ``records_where``."""
    return f"""
SELECT "timestamp", type, cluster_id, _raw_data, _workspace_name, _workspace_url
FROM ({ADMITTED_EVENTS_SQL}) WHERE {records_where}
QUALIFY row_number() OVER (PARTITION BY "timestamp", type, cluster_id, _workspace_url
                           ORDER BY fetched_at DESC, request_no DESC, pos DESC) = 1
"""


# The events table after every cluster-events load, gated per load by eligibility.
EXPORT_ALL_CLUSTER_EVENTS_SQL = _events_after()

# The events table after the earliest cluster-events load only.
EXPORT_CLUSTER_EVENTS_SQL = _events_after(
    "load_id = (SELECT load_id FROM export_loads WHERE kind = 'cluster_events' ORDER BY started_at, load_id LIMIT 1)")

# Distinct task- and run-level cluster ids of prior runs started in the 7 days before 2026-03-01.
RECENT_JOB_CLUSTERS_SQL = """
WITH kept AS (SELECT _raw_data FROM prior_runs WHERE start_time > 1772323200000 - 7 * 86400000),
ids AS (
  SELECT unnest(json_extract_string(_raw_data, '$.tasks[*].cluster_instance.cluster_id')) AS id FROM kept
  UNION ALL
  SELECT json_extract_string(_raw_data, '$.cluster_instance.cluster_id') FROM kept
)
SELECT DISTINCT id AS distinct_cluster_id FROM ids WHERE id IS NOT NULL
"""

# Lookups per load and status.
LOOKUP_STATUS_SUMMARY_SQL = """
SELECT load_id, status_code, count(*) AS n_requests, count(DISTINCT cluster_id) AS n_ids
FROM cluster_lookups GROUP BY ALL
"""

# Landing lateness per page table and fetch day.
LANDING_LAG_SQL = """
WITH u AS (
  SELECT 'run_pages' AS source, fetched_at, landed_at FROM run_pages
  UNION ALL SELECT 'event_pages', fetched_at, landed_at FROM event_pages
), l AS (
  SELECT source, CAST(to_timestamp(floor(epoch_ms(fetched_at) / 86400000) * 86400) AS DATE) AS day,
         epoch_ms(landed_at) - epoch_ms(fetched_at) AS lag_ms FROM u
)
SELECT source, day, count(*) AS n_pages, count(*) FILTER (WHERE lag_ms > 3600000) AS n_late, max(lag_ms) AS max_lag_ms
FROM l GROUP BY ALL
"""

# Keys of the prior job-runs table stored more than once.
REPEATED_KEY_ROWS_SQL = """
SELECT job_id, run_id, _workspace_url, count(*) AS n_rows FROM prior_runs GROUP BY ALL HAVING count(*) > 1
"""

# Stored runs with _raw_data usable as a JSON object (NULL otherwise), for nested fields.
_RUNS = f"""
SELECT *, CASE WHEN json_valid(_raw_data) AND json_type(_raw_data) = 'OBJECT' THEN CAST(_raw_data AS JSON) END AS j
FROM ({EXPORT_ALL_JOB_RUNS_SQL})
"""

# Stored events with _raw_data usable as a JSON object.
_EVENTS = f"""
SELECT *, CASE WHEN json_valid(_raw_data) AND json_type(_raw_data) = 'OBJECT' THEN CAST(_raw_data AS JSON) END AS j
FROM ({EXPORT_ALL_CLUSTER_EVENTS_SQL})
"""

# Row count of the job-runs table after every load.
RUNS_TABLE_COUNT_SQL = f"SELECT count(*) AS row_count FROM ({EXPORT_ALL_JOB_RUNS_SQL})"

# Runs started, finished, failed and finished run time per workspace and UTC start day.
DAILY_RUNS_BY_WORKSPACE_SQL = f"""
WITH x AS (
  SELECT _workspace_url, CAST(epoch_ms(start_time) AS DATE) AS day, end_time > 0 AS fin,
         end_time - start_time AS d, json_extract_string(j, '$.state.result_state') AS rs
  FROM ({_RUNS}) WHERE start_time IS NOT NULL
)
SELECT _workspace_url, day, count(*) AS started, count(*) FILTER (WHERE fin) AS finished,
       count(*) FILTER (WHERE fin AND rs = 'FAILED') AS failed,
       coalesce(sum(d) FILTER (WHERE fin), 0) AS total_duration_ms
FROM x GROUP BY ALL
"""

# Per job: rows, finished rows and min, max, mean finished duration.
JOB_DURATION_STATS_SQL = f"""
WITH x AS (
  SELECT _workspace_url, job_id, CASE WHEN end_time > 0 AND start_time IS NOT NULL THEN end_time - start_time END AS d
  FROM ({EXPORT_ALL_JOB_RUNS_SQL}) WHERE job_id IS NOT NULL
)
SELECT _workspace_url, job_id, count(*) AS n_runs, count(d) AS n_finished, min(d) AS min_ms, max(d) AS max_ms,
       avg(d) AS mean_ms
FROM x GROUP BY ALL
"""

# Per job and result state (NULL its own group): number of rows.
JOB_RESULT_COUNTS_SQL = f"""
SELECT _workspace_url, job_id, json_extract_string(j, '$.state.result_state') AS result_state, count(*) AS n_runs
FROM ({_RUNS}) WHERE job_id IS NOT NULL GROUP BY ALL
"""

# Runs per workspace, ISO week (Monday, UTC) and trigger.
TRIGGER_MIX_WEEKLY_SQL = f"""
SELECT _workspace_url, CAST(date_trunc('week', CAST(epoch_ms(start_time) AS DATE)) AS DATE) AS week, trigger,
       count(*) AS n_runs
FROM ({EXPORT_ALL_JOB_RUNS_SQL}) WHERE start_time IS NOT NULL GROUP BY ALL
"""

# Per creator: distinct runs, jobs and workspaces, and the span of their start times.
CREATOR_ACTIVITY_SQL = f"""
SELECT creator_user_name, count(DISTINCT (job_id, run_id, _workspace_url)) AS n_runs,
       count(DISTINCT CASE WHEN job_id IS NOT NULL THEN (_workspace_url, job_id) END) AS n_jobs,
       count(DISTINCT _workspace_url) AS n_workspaces, min(start_time) AS first_start, max(start_time) AS last_start
FROM ({EXPORT_ALL_JOB_RUNS_SQL}) WHERE creator_user_name IS NOT NULL GROUP BY ALL
"""

# Per job over distinct finished runs: run time, run- plus task-level setup time, their ratio.
SETUP_OVERHEAD_BY_JOB_SQL = f"""
WITH x AS (
  SELECT DISTINCT job_id, run_id, _workspace_url, end_time - start_time AS d,
         coalesce(setup_duration, 0) + coalesce(list_sum(list_transform(
           json_extract_string(j, '$.tasks[*].setup_duration'), lambda v: coalesce(TRY_CAST(v AS BIGINT), 0))), 0) AS s
  FROM ({_RUNS}) WHERE job_id IS NOT NULL AND end_time > 0 AND start_time IS NOT NULL
)
SELECT _workspace_url, job_id, count(*) AS n_finished, CAST(sum(d) AS BIGINT) AS total_run_ms,
       CAST(sum(s) AS BIGINT) AS total_setup_ms, CASE WHEN sum(d) <> 0 THEN sum(s) / sum(d) END AS share
FROM x GROUP BY ALL
"""

# Distinct unfinished runs started at least 7 days before 2026-06-01, with their age in days.
STALE_UNFINISHED_RUNS_SQL = f"""
SELECT DISTINCT job_id, run_id, _workspace_url, start_time, run_name,
       CAST(floor((1780272000000 - start_time) / 86400000) AS BIGINT) AS age_days
FROM ({EXPORT_ALL_JOB_RUNS_SQL})
WHERE coalesce(end_time, 0) = 0 AND start_time <= 1780272000000 - 7 * 86400000
"""

# Distinct task- and run-level cluster ids of stored runs started in the 7 days before 2026-06-01.
RECENT_JOB_CLUSTERS_CURRENT_SQL = f"""
WITH kept AS (SELECT j FROM ({_RUNS}) WHERE start_time > 1780272000000 - 7 * 86400000),
ids AS (
  SELECT unnest(json_extract_string(j, '$.tasks[*].cluster_instance.cluster_id')) AS id FROM kept
  UNION ALL
  SELECT json_extract_string(j, '$.cluster_instance.cluster_id') FROM kept
)
SELECT DISTINCT id AS distinct_cluster_id FROM ids WHERE id IS NOT NULL
"""

# One row per distinct run key and cluster, with the run's tasks on that cluster.
RUN_CLUSTER_PAIRS_SQL = f"""
WITH b AS (SELECT DISTINCT job_id, run_id, _workspace_url, j FROM ({_RUNS})),
t AS (
  SELECT job_id, run_id, _workspace_url, unnest(json_extract_string(j, '$.tasks[*].cluster_instance.cluster_id'))
         AS cluster_id
  FROM b
), u AS (
  SELECT job_id, run_id, _workspace_url, cluster_id, count(*) AS n FROM t WHERE cluster_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT job_id, run_id, _workspace_url, json_extract_string(j, '$.cluster_instance.cluster_id'), 0 FROM b
)
SELECT job_id, run_id, _workspace_url, cluster_id, CAST(max(n) AS INTEGER) AS n_tasks
FROM u WHERE cluster_id IS NOT NULL GROUP BY ALL
"""

# Clusters used by at least two jobs: distinct jobs, distinct runs and the sorted job ids.
JOB_CLUSTER_REUSE_SQL = f"""
SELECT _workspace_url, cluster_id, count(DISTINCT job_id) AS n_jobs, count(DISTINCT (job_id, run_id)) AS n_runs,
       list_sort(list(DISTINCT job_id)) AS job_ids
FROM ({RUN_CLUSTER_PAIRS_SQL}) WHERE job_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT job_id) >= 2
"""

# Events per cluster, UTC day and type.
EVENT_TYPE_COUNTS_DAILY_SQL = f"""
SELECT _workspace_url, cluster_id, CAST(epoch_ms("timestamp") AS DATE) AS day, type, count(*) AS n_events
FROM ({EXPORT_ALL_CLUSTER_EVENTS_SQL}) WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

# Terminations per workspace, UTC day, reason code and reason type, with distinct clusters.
TERMINATION_REASONS_SQL = f"""
SELECT _workspace_url, CAST(epoch_ms("timestamp") AS DATE) AS day,
       json_extract_string(j, '$.details.reason.code') AS reason,
       json_extract_string(j, '$.details.reason.type') AS reason_type,
       count(*) AS n_terminations, count(DISTINCT cluster_id) AS n_clusters
FROM ({_EVENTS}) WHERE type = 'TERMINATED' AND "timestamp" IS NOT NULL GROUP BY ALL
"""

# Per workspace and day: failed runs (by end day), node losses and unresponsive drivers.
WORKSPACE_HEALTH_DAILY_SQL = f"""
WITH r AS (
  SELECT _workspace_url, CAST(epoch_ms(end_time) AS DATE) AS day, count(*) AS failed_runs
  FROM ({_RUNS})
  WHERE end_time > 0 AND start_time IS NOT NULL AND json_extract_string(j, '$.state.result_state') = 'FAILED'
  GROUP BY ALL
), e AS (
  SELECT _workspace_url, CAST(epoch_ms("timestamp") AS DATE) AS day,
         count(*) FILTER (WHERE type = 'NODES_LOST') AS node_losses,
         count(*) FILTER (WHERE type = 'DRIVER_NOT_RESPONDING') AS driver_unresponsive,
         count(DISTINCT cluster_id) AS clusters_affected
  FROM ({_EVENTS})
  WHERE "timestamp" IS NOT NULL AND type IN ('NODES_LOST', 'DRIVER_NOT_RESPONDING')
  GROUP BY ALL
)
SELECT coalesce(r._workspace_url, e._workspace_url) AS _workspace_url, coalesce(r.day, e.day) AS day,
       coalesce(failed_runs, 0) AS failed_runs, coalesce(node_losses, 0) AS node_losses,
       coalesce(driver_unresponsive, 0) AS driver_unresponsive, coalesce(clusters_affected, 0) AS clusters_affected,
       coalesce(failed_runs, 0) + coalesce(node_losses, 0) + coalesce(driver_unresponsive, 0) AS incidents
FROM r FULL OUTER JOIN e ON r._workspace_url = e._workspace_url AND r.day = e.day
"""

# The ten clusters with most stored events, ties by cluster id then workspace url.
TOP_CLUSTERS_BY_EVENTS_SQL = f"""
WITH c AS (SELECT _workspace_url, cluster_id, count(*) AS n_events FROM ({EXPORT_ALL_CLUSTER_EVENTS_SQL}) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, cluster_id ASC NULLS FIRST, _workspace_url ASC NULLS FIRST)
            AS INTEGER) AS rank, _workspace_url, cluster_id, n_events
FROM c ORDER BY rank LIMIT 10
"""


def _body_text(f: str) -> str:
    return (f"CASE WHEN status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' "
            f"THEN json_extract_string(body, '$.{f}') END AS {f}")


# Latest non-throttled lookup of every cluster per workspace url.
CLUSTER_DIMENSION_SQL = f"""
WITH x AS (
  SELECT regexp_replace(l.host, '/+$', '') AS workspace_url, k.cluster_id, k.status_code, k.body, k.fetched_at,
         k.request_no
  FROM cluster_lookups k LEFT JOIN export_loads l USING (load_id) WHERE k.status_code <> 429
  QUALIFY row_number() OVER (PARTITION BY workspace_url, k.cluster_id ORDER BY k.fetched_at DESC, k.request_no DESC) = 1
)
SELECT workspace_url, cluster_id, status_code, {_body_text('cluster_source')}, {_body_text('state')},
       {_body_text('spark_version')}, {_body_text('node_type_id')}, fetched_at
FROM x
"""

# Known clusters per workspace, source and runtime version, and how many are running.
CLUSTER_INVENTORY_SQL = f"""
SELECT workspace_url, cluster_source, spark_version, count(*) AS n_clusters,
       count(*) FILTER (WHERE state = 'RUNNING') AS n_running
FROM ({CLUSTER_DIMENSION_SQL}) WHERE status_code = 200 GROUP BY ALL
"""

# Per load: requests, error responses, usable pages, records of distinct usable pages, fetch span.
PAGE_FETCH_STATS_SQL = f"""
WITH p AS (
  SELECT r.load_id, r.request_no, r.status_code, r.fetched_at, r.body, 'runs' AS arr_name
  FROM run_pages r JOIN export_loads l ON l.load_id = r.load_id AND l.kind = 'job_runs'
  UNION ALL
  SELECT e.load_id, e.request_no, e.status_code, e.fetched_at, e.body, 'events'
  FROM event_pages e JOIN export_loads l ON l.load_id = e.load_id AND l.kind = 'cluster_events'
), u AS (
  SELECT DISTINCT ON (load_id, request_no) load_id, request_no, json_extract(body, '$.' || arr_name) AS arr
  FROM p WHERE {_USABLE}
), n AS (
  SELECT load_id, sum(CASE WHEN json_type(arr) = 'ARRAY'
                           THEN len(list_filter(json_extract(arr, '$[*]'), lambda x: json_type(x) = 'OBJECT')) ELSE 0 END)
           AS records
  FROM u GROUP BY load_id
), s AS (
  SELECT load_id, count(DISTINCT request_no) AS requests,
         count(DISTINCT request_no) FILTER (WHERE NOT status_code BETWEEN 200 AND 299) AS errors,
         count(DISTINCT request_no) FILTER (WHERE {_USABLE}) AS usable,
         min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
  FROM p GROUP BY load_id
)
SELECT l.load_id, l.kind, coalesce(s.requests, 0) AS requests, coalesce(s.errors, 0) AS errors,
       coalesce(s.usable, 0) AS usable, CAST(coalesce(n.records, 0) AS BIGINT) AS records, s.first_fetch, s.last_fetch
FROM export_loads l LEFT JOIN s USING (load_id) LEFT JOIN n USING (load_id)
"""

# Configured host spellings per workspace url, with the number of loads naming it.
WORKSPACE_URL_VARIANTS_SQL = """
WITH h AS (SELECT host FROM workspaces UNION SELECT host FROM export_loads),
g AS (
  SELECT regexp_replace(host, '/+$', '') AS workspace_url, list_sort(list(DISTINCT host)) AS hosts
  FROM h WHERE host IS NOT NULL GROUP BY 1
), n AS (SELECT regexp_replace(host, '/+$', '') AS workspace_url, count(*) AS n_loads FROM export_loads GROUP BY 1)
SELECT g.workspace_url, g.hosts, coalesce(n.n_loads, 0) AS n_loads FROM g LEFT JOIN n USING (workspace_url)
"""

# Unusable landed pages of both page tables, once per request, with why.
REJECTED_PAGES_SQL = f"""
SELECT DISTINCT 'run_pages' AS source, load_id, CAST(request_no AS INTEGER) AS request_no, status_code,
       CASE WHEN NOT status_code BETWEEN 200 AND 299 THEN 'status' ELSE 'invalid_json' END AS reason
FROM run_pages WHERE NOT ({_USABLE})
UNION ALL
SELECT DISTINCT 'event_pages', load_id, CAST(request_no AS INTEGER), status_code,
       CASE WHEN NOT status_code BETWEEN 200 AND 299 THEN 'status' ELSE 'invalid_json' END
FROM event_pages WHERE NOT ({_USABLE})
"""

# Markers for requested ids that do not exist, once per id and workspace, named by the latest load.
MISSING_CLUSTER_MARKERS_SQL = f"""
SELECT CAST(-1 AS BIGINT) AS "timestamp", 'MISSING_DATA' AS type, e.cluster_id,
       coalesce(l.workspace_name, 'undefined') AS _workspace_name, regexp_replace(l.host, '/+$', '') AS _workspace_url
FROM ({ELIGIBLE_CLUSTERS_SQL}) e JOIN export_loads l USING (load_id)
WHERE NOT e."exists"
QUALIFY row_number() OVER (PARTITION BY e.cluster_id, _workspace_url ORDER BY l.started_at DESC, l.load_id DESC) = 1
"""

# Latest run of every job by start time, then run id, with its states.
JOB_LAST_RUN_STATUS_SQL = f"""
SELECT _workspace_url, job_id, run_id, start_time, json_extract_string(j, '$.state.life_cycle_state') AS life_cycle_state,
       json_extract_string(j, '$.state.result_state') AS result_state
FROM ({_RUNS}) WHERE job_id IS NOT NULL AND start_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY _workspace_url, job_id ORDER BY start_time DESC, run_id DESC NULLS LAST) = 1
"""

# The ten longest distinct finished runs per workspace.
LONGEST_RUNS_PER_WORKSPACE_SQL = f"""
WITH r AS (
  SELECT DISTINCT _workspace_url, job_id, run_id, run_name, end_time - start_time AS duration_ms
  FROM ({EXPORT_ALL_JOB_RUNS_SQL}) WHERE end_time > 0 AND start_time IS NOT NULL
)
SELECT _workspace_url, CAST(rank AS INTEGER) AS rank, job_id, run_id, run_name, duration_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY _workspace_url
                               ORDER BY duration_ms DESC, run_id ASC NULLS FIRST, job_id ASC NULLS FIRST) AS rank
  FROM r) WHERE rank <= 10
"""

# Retried runs grouped by their original attempt, with how the chain ended.
RETRY_CHAINS_SQL = f"""
WITH r AS (
  SELECT DISTINCT job_id, run_id, _workspace_url, start_time, end_time,
         coalesce(TRY_CAST(json_extract_string(j, '$.original_attempt_run_id') AS BIGINT), run_id) AS origin,
         json_extract_string(j, '$.state.result_state') AS result_state
  FROM ({_RUNS})
), o AS (
  SELECT *, row_number() OVER (PARTITION BY _workspace_url, origin
                               ORDER BY start_time DESC NULLS LAST, run_id DESC NULLS LAST) AS k
  FROM r
)
SELECT _workspace_url, origin, CAST(count(*) AS INTEGER) AS n_attempts, min(start_time) AS first_start,
       max(end_time) FILTER (WHERE end_time > 0) AS last_end, max(result_state) FILTER (WHERE k = 1) AS final_result_state
FROM o GROUP BY ALL HAVING count(*) >= 2
"""

# One row per task of every distinct run, fields read from the task object.
TASK_RUNS_SQL = f"""
WITH b AS (SELECT DISTINCT job_id, run_id, _workspace_url, json_extract(j, '$.tasks') AS tasks FROM ({_RUNS})),
t AS (
  SELECT job_id, run_id, _workspace_url, i AS task_index, json_extract(tasks, '$[' || i || ']') AS t
  FROM b, range(CAST(CASE WHEN json_type(tasks) = 'ARRAY' THEN json_array_length(tasks) ELSE 0 END AS BIGINT)) r(i)
)
SELECT job_id, run_id, _workspace_url, CAST(task_index AS INTEGER) AS task_index,
       TRY_CAST(json_extract_string(t, '$.run_id') AS BIGINT) AS task_run_id,
       json_extract_string(t, '$.task_key') AS task_key,
       json_extract_string(t, '$.cluster_instance.cluster_id') AS cluster_id,
       TRY_CAST(json_extract_string(t, '$.start_time') AS BIGINT) AS start_time,
       TRY_CAST(json_extract_string(t, '$.end_time') AS BIGINT) AS end_time,
       TRY_CAST(json_extract_string(t, '$.setup_duration') AS BIGINT) AS setup_duration,
       TRY_CAST(json_extract_string(t, '$.execution_duration') AS BIGINT) AS execution_duration,
       json_extract_string(t, '$.state.life_cycle_state') AS life_cycle_state,
       json_extract_string(t, '$.state.result_state') AS result_state
FROM t
"""

# Distinct finished runs slower than their job's mean plus three population standard deviations.
RUN_DURATION_ANOMALIES_SQL = f"""
WITH r AS (
  SELECT DISTINCT job_id, run_id, _workspace_url, end_time - start_time AS duration_ms
  FROM ({EXPORT_ALL_JOB_RUNS_SQL}) WHERE job_id IS NOT NULL AND end_time > 0 AND start_time IS NOT NULL
), s AS (
  SELECT _workspace_url, job_id, count(*) AS n, avg(duration_ms) AS job_mean_ms, stddev_pop(duration_ms) AS job_std_ms
  FROM r GROUP BY ALL
)
SELECT r.job_id, r.run_id, r._workspace_url, r.duration_ms, s.job_mean_ms, s.job_std_ms,
       (r.duration_ms - s.job_mean_ms) / s.job_std_ms AS z
FROM r JOIN s USING (_workspace_url, job_id)
WHERE s.n >= 10 AND s.job_std_ms > 0 AND r.duration_ms > s.job_mean_ms + 3 * s.job_std_ms
"""


def _details_int(f: str) -> str:
    return (f"CASE WHEN json_type(j, '$.details.{f}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(j, '$.details.{f}') AS INTEGER) END")


# Autoscaling events with current and target worker counts.
AUTOSCALE_CHANGES_SQL = f"""
SELECT "timestamp", type, _workspace_url, cluster_id, {_details_int('current_num_workers')} AS current_workers,
       {_details_int('target_num_workers')} AS target_workers,
       {_details_int('target_num_workers')} - {_details_int('current_num_workers')} AS delta
FROM ({_EVENTS}) WHERE type IN ('RESIZING', 'UPSIZE_COMPLETED')
"""

# Eligible requested clusters of a load that landed no event record, with their usable pages.
CLUSTERS_WITHOUT_EVENTS_SQL = f"""
WITH el AS (SELECT load_id, cluster_id FROM ({ELIGIBLE_CLUSTERS_SQL}) WHERE eligible),
got AS (SELECT DISTINCT load_id, requested_id AS cluster_id FROM ({EVENT_RECORDS_SQL})),
pg AS (SELECT load_id, cluster_id, count(DISTINCT request_no) AS usable_pages FROM event_pages WHERE {_USABLE} GROUP BY ALL)
SELECT el.load_id, el.cluster_id, coalesce(pg.usable_pages, 0) AS usable_pages
FROM el LEFT JOIN pg USING (load_id, cluster_id)
WHERE NOT EXISTS (SELECT 1 FROM got WHERE got.load_id = el.load_id AND got.cluster_id = el.cluster_id)
"""

# Events of eligible clusters that runs of the 7 days before 2026-06-01 used, matched by workspace.
RECENT_CLUSTER_EVENTS_SQL = f"""
WITH kept AS (SELECT j, _workspace_url FROM ({_RUNS}) WHERE start_time > 1780272000000 - 7 * 86400000),
pairs AS (
  SELECT DISTINCT id AS cluster_id, _workspace_url FROM (
    SELECT unnest(json_extract_string(j, '$.tasks[*].cluster_instance.cluster_id')) AS id, _workspace_url FROM kept
    UNION ALL
    SELECT json_extract_string(j, '$.cluster_instance.cluster_id'), _workspace_url FROM kept
  ) WHERE id IS NOT NULL
), lk AS (
  SELECT regexp_replace(l.host, '/+$', '') AS _workspace_url, k.cluster_id, k.status_code,
         {_body_text('cluster_source').replace(' AS cluster_source', '')} AS cluster_source
  FROM cluster_lookups k JOIN export_loads l USING (load_id) WHERE k.status_code <> 429
  QUALIFY row_number() OVER (PARTITION BY _workspace_url, k.cluster_id
                             ORDER BY k.fetched_at DESC, k.request_no DESC, k.load_id DESC) = 1
), ok AS (
  SELECT p.cluster_id, p._workspace_url FROM pairs p JOIN lk USING (cluster_id, _workspace_url)
  WHERE NOT lk.status_code BETWEEN 400 AND 420
    AND lk.cluster_source IN ('JOB', 'SQL', 'MODELS', 'PIPELINE', 'PIPELINE_MAINTAINANCE')
)
SELECT e.* FROM ({EXPORT_ALL_CLUSTER_EVENTS_SQL}) e
WHERE EXISTS (SELECT 1 FROM ok WHERE ok.cluster_id = e.cluster_id AND ok._workspace_url = e._workspace_url)
"""

# Per run key, the first record seen finished: its lag after the run ended and whether it was seen running.
FINISH_DETECTION_LAG_SQL = f"""
WITH o AS (
  SELECT job_id, run_id, _workspace_url, end_time, fetched_at,
         sum(CASE WHEN end_time > 0 THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS n_fin,
         sum(CASE WHEN coalesce(end_time > 0, false) THEN 0 ELSE 1 END)
           OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_unf_before
  FROM ({TYPED_RUNS_SQL})
  WINDOW w AS (PARTITION BY job_id, run_id, _workspace_url ORDER BY fetched_at, request_no, pos)
)
SELECT job_id, run_id, _workspace_url, end_time, fetched_at AS first_seen, epoch_ms(fetched_at) - end_time AS lag_ms,
       coalesce(n_unf_before, 0) > 0 AS seen_unfinished
FROM o WHERE end_time > 0 AND n_fin = 1
"""

# Typed run records outside the look-back window their load asked for.
OUT_OF_WINDOW_RECORDS_SQL = f"""
WITH t AS (
  SELECT t.load_id, t.request_no, t.pos, t.job_id, t.run_id, t.start_time, epoch_ms(l.started_at) AS started_ms,
         l.last_n_days
  FROM ({TYPED_RUNS_SQL}) t JOIN export_loads l USING (load_id) WHERE l.last_n_days > 0
)
SELECT load_id, request_no, pos, job_id, run_id, start_time,
       CASE WHEN start_time IS NULL THEN 'no_start'
            WHEN start_time < started_ms - CAST(last_n_days AS BIGINT) * 86400000 THEN 'before_window'
            WHEN start_time > started_ms THEN 'after_load' END AS reason
FROM t
WHERE start_time IS NULL OR start_time < started_ms - CAST(last_n_days AS BIGINT) * 86400000 OR start_time > started_ms
"""

# Top-level run fields that the table does not promote, with the records per load carrying each.
UNDECLARED_RUN_FIELDS_SQL = f"""
WITH k AS (SELECT load_id, unnest(json_keys(record)) AS field FROM ({RUN_RECORDS_SQL}))
SELECT load_id, field, count(*) AS records FROM k
WHERE field NOT IN ({', '.join(repr(f) for f in _INT_FIELDS + _TEXT_FIELDS)})
GROUP BY ALL
"""

_TIMED_EVENTS = f"""
SELECT _workspace_url, cluster_id, "timestamp" AS ts, type FROM ({EXPORT_ALL_CLUSTER_EVENTS_SQL})
WHERE "timestamp" IS NOT NULL
"""

# Silences longer than a day between consecutive events of a cluster (ordered by time, then type).
CLUSTER_EVENT_GAPS_SQL = f"""
WITH p AS (
  SELECT *, lag(ts) OVER w AS prev_ts, lag(type) OVER w AS prev_type FROM ({_TIMED_EVENTS})
  WINDOW w AS (PARTITION BY _workspace_url, cluster_id ORDER BY ts, type NULLS FIRST)
)
SELECT _workspace_url, cluster_id, prev_ts, ts AS next_ts, prev_type, ts - prev_ts AS gap_ms
FROM p WHERE ts - prev_ts > 86400000
"""

# Up-time sessions: a RUNNING event not preceded by RUNNING opens one, the next TERMINATED closes it.
CLUSTER_SESSIONS_SQL = f"""
WITH p AS (
  SELECT *, lag(type) OVER (PARTITION BY _workspace_url, cluster_id ORDER BY ts, type) AS prev
  FROM ({_TIMED_EVENTS}) WHERE type IN ('RUNNING', 'TERMINATED')
), o AS (
  SELECT _workspace_url, cluster_id, ts AS started,
         row_number() OVER (PARTITION BY _workspace_url, cluster_id ORDER BY ts) AS session_no
  FROM p WHERE type = 'RUNNING' AND (prev IS NULL OR prev = 'TERMINATED')
), c AS (
  SELECT _workspace_url, cluster_id, ts AS ended,
         row_number() OVER (PARTITION BY _workspace_url, cluster_id ORDER BY ts) AS session_no
  FROM p WHERE type = 'TERMINATED' AND prev = 'RUNNING'
)
SELECT o._workspace_url, o.cluster_id, CAST(o.session_no AS INTEGER) AS session_no, o.started, c.ended,
       c.ended - o.started AS duration_ms
FROM o LEFT JOIN c ON c._workspace_url IS NOT DISTINCT FROM o._workspace_url
  AND c.cluster_id IS NOT DISTINCT FROM o.cluster_id AND c.session_no = o.session_no
"""

# Session time per cluster and UTC day; open sessions run until 2026-06-01.
CLUSTER_UPTIME_DAILY_SQL = f"""
WITH s AS (
  SELECT _workspace_url, cluster_id, started, coalesce(ended, 1780272000000) AS fin FROM ({CLUSTER_SESSIONS_SQL})
  WHERE coalesce(ended, 1780272000000) > started
), d AS (
  SELECT *, unnest(range(CAST(floor(started / 86400000) AS BIGINT), CAST(floor((fin - 1) / 86400000) AS BIGINT) + 1))
         AS dn
  FROM s
)
SELECT _workspace_url, cluster_id, CAST(epoch_ms(dn * 86400000) AS DATE) AS day,
       CAST(sum(least(fin, (dn + 1) * 86400000) - greatest(started, dn * 86400000)) AS BIGINT) AS uptime_ms,
       CAST(count(*) AS INTEGER) AS sessions
FROM d GROUP BY ALL
"""

# Per job: gaps between consecutive distinct starts, with min, max and lower median.
JOB_START_INTERVALS_SQL = f"""
WITH r AS (
  SELECT DISTINCT job_id, run_id, _workspace_url, start_time FROM ({EXPORT_ALL_JOB_RUNS_SQL})
  WHERE job_id IS NOT NULL AND start_time IS NOT NULL
), g AS (
  SELECT _workspace_url, job_id,
         start_time - lag(start_time) OVER (PARTITION BY _workspace_url, job_id ORDER BY start_time, run_id NULLS FIRST)
           AS gap
  FROM r
)
SELECT _workspace_url, job_id, count(gap) AS n_gaps, min(gap) AS min_gap_ms, max(gap) AS max_gap_ms,
       list_sort(list(gap) FILTER (WHERE gap IS NOT NULL))[CAST(floor((count(gap) - 1) / 2) AS BIGINT) + 1]
         AS median_gap_ms
FROM g GROUP BY ALL HAVING count(gap) >= 1
"""

# Largest number of distinct runs active at one instant per workspace and UTC day, checked at
# every start and every midnight a run spans.
CONCURRENT_RUNS_PEAK_SQL = f"""
WITH r AS (
  SELECT DISTINCT job_id, run_id, _workspace_url, start_time, end_time FROM ({EXPORT_ALL_JOB_RUNS_SQL})
  WHERE start_time IS NOT NULL
), i AS (
  SELECT _workspace_url AS w, start_time AS s,
         CASE WHEN coalesce(end_time, 0) = 0 THEN 1780272000000 WHEN end_time > start_time THEN end_time END AS e
  FROM r
), iv AS (SELECT * FROM i WHERE e > s),
pts AS (
  SELECT w, s AS p FROM iv
  UNION
  SELECT w, unnest(range(CAST(floor(s / 86400000) AS BIGINT) + 1, CAST(floor((e - 1) / 86400000) AS BIGINT) + 1))
         * 86400000 FROM iv
), c AS (
  SELECT pts.w, pts.p, count(*) AS n FROM pts JOIN iv ON iv.w = pts.w AND iv.s <= pts.p AND pts.p < iv.e GROUP BY ALL
)
SELECT w AS _workspace_url, CAST(epoch_ms(p) AS DATE) AS day, CAST(max(n) AS INTEGER) AS peak FROM c GROUP BY ALL
"""

_PAIR_RUNS = f"""
SELECT p.job_id, p.run_id, p._workspace_url, p.cluster_id, r.start_time, r.end_time
FROM ({RUN_CLUSTER_PAIRS_SQL}) p
JOIN (SELECT DISTINCT job_id, run_id, _workspace_url, start_time, end_time FROM ({EXPORT_ALL_JOB_RUNS_SQL})) r
  ON r.job_id IS NOT DISTINCT FROM p.job_id AND r.run_id IS NOT DISTINCT FROM p.run_id
  AND r._workspace_url IS NOT DISTINCT FROM p._workspace_url
"""

# For every run and cluster: the cluster's last event at or before the run's start.
CLUSTER_STATE_AT_RUN_START_SQL = f"""
WITH q AS (SELECT * FROM ({_PAIR_RUNS}) WHERE start_time IS NOT NULL),
b AS (
  SELECT q.job_id, q.run_id, q._workspace_url, q.cluster_id, q.start_time, e.type AS last_type, e.ts AS last_ts,
         row_number() OVER (PARTITION BY q.job_id, q.run_id, q._workspace_url, q.cluster_id, q.start_time
                            ORDER BY e.ts DESC NULLS LAST, e.type DESC NULLS LAST) AS k
  FROM q LEFT JOIN ({_TIMED_EVENTS}) e
    ON e._workspace_url = q._workspace_url AND e.cluster_id = q.cluster_id AND e.ts <= q.start_time
)
SELECT job_id, run_id, _workspace_url, cluster_id, start_time, last_type, last_ts FROM b WHERE k = 1
"""

# For every finished run and cluster: the cluster's events between the run's start and end.
EVENTS_DURING_RUNS_SQL = f"""
WITH q AS (SELECT * FROM ({_PAIR_RUNS}) WHERE end_time > 0 AND start_time IS NOT NULL)
SELECT q.job_id, q.run_id, q._workspace_url, q.cluster_id, count(e.ts) AS n_events,
       count(e.ts) FILTER (WHERE e.type IN ('NODES_LOST', 'DRIVER_NOT_RESPONDING')) AS n_failures
FROM q LEFT JOIN ({_TIMED_EVENTS}) e
  ON e._workspace_url = q._workspace_url AND e.cluster_id = q.cluster_id AND e.ts BETWEEN q.start_time AND q.end_time
GROUP BY q.job_id, q.run_id, q._workspace_url, q.cluster_id
"""

# Versions of every run: the stored row (least values among differing copies), then each
# record in arrival order whose start, end or run duration differ from the version before.
RUN_VERSIONS_HISTORY_SQL = f"""
WITH p AS (
  SELECT job_id, run_id, _workspace_url, start_time, end_time, run_duration, CAST(NULL AS TIMESTAMPTZ) AS fetched_at,
         -1 AS request_no, -1 AS pos, 0 AS src
  FROM prior_runs
  QUALIFY row_number() OVER (PARTITION BY job_id, run_id, _workspace_url
                             ORDER BY start_time NULLS FIRST, end_time NULLS FIRST, run_duration NULLS FIRST) = 1
), u AS (
  SELECT * FROM p
  UNION ALL
  SELECT job_id, run_id, _workspace_url, start_time, end_time, run_duration, fetched_at, request_no, pos, 1
  FROM ({TYPED_RUNS_SQL})
), l AS (
  SELECT *, row_number() OVER w AS i, lag((start_time, end_time, run_duration)) OVER w AS prev
  FROM u WINDOW w AS (PARTITION BY job_id, run_id, _workspace_url ORDER BY src, fetched_at, request_no, pos)
), v AS (
  SELECT * FROM l WHERE i = 1 OR prev IS DISTINCT FROM (start_time, end_time, run_duration)
)
SELECT job_id, run_id, _workspace_url,
       CAST(row_number() OVER w AS INTEGER) AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
       start_time, end_time, run_duration
FROM v WINDOW w AS (PARTITION BY job_id, run_id, _workspace_url ORDER BY src, fetched_at, request_no, pos)
"""

# Per job over distinct finished runs in start order: longest and current run of FAILED results.
CONSECUTIVE_FAILURE_STREAKS_SQL = f"""
WITH r AS (
  SELECT DISTINCT job_id, run_id, _workspace_url, start_time, json_extract_string(j, '$.state.result_state') AS rs
  FROM ({_RUNS}) WHERE job_id IS NOT NULL AND end_time > 0 AND start_time IS NOT NULL
), o AS (
  SELECT *, row_number() OVER w AS i,
         sum(CASE WHEN rs = 'FAILED' THEN 0 ELSE 1 END) OVER (w ROWS UNBOUNDED PRECEDING) AS grp
  FROM r WINDOW w AS (PARTITION BY _workspace_url, job_id ORDER BY start_time, run_id NULLS FIRST)
), isl AS (
  SELECT _workspace_url, job_id, grp, count(*) AS len, max(i) AS last_i FROM o WHERE rs = 'FAILED' GROUP BY ALL
), n AS (SELECT _workspace_url, job_id, count(*) AS n_finished FROM r GROUP BY ALL)
SELECT n._workspace_url, n.job_id, n.n_finished, CAST(coalesce(max(isl.len), 0) AS INTEGER) AS longest_streak,
       CAST(coalesce(max(isl.len) FILTER (WHERE isl.last_i = n.n_finished), 0) AS INTEGER) AS current_streak
FROM n LEFT JOIN isl USING (_workspace_url, job_id) GROUP BY n._workspace_url, n.job_id, n.n_finished
"""

# One row per job-runs load applied in start order: records received and rejected, distinct
# keys, keys new to the table, keys already stored, and the row count after the load.
LOAD_AUDIT_SQL = f"""
WITH lo AS (
  SELECT load_id, row_number() OVER (ORDER BY started_at, load_id) AS ord FROM export_loads WHERE kind = 'job_runs'
), rec AS (SELECT load_id, count(*) AS received FROM ({RUN_RECORDS_SQL}) GROUP BY 1),
rej AS (SELECT load_id, count(*) AS rejected FROM ({REJECTED_RUN_RECORDS_SQL}) GROUP BY 1),
k AS (SELECT DISTINCT t.load_id, lo.ord, t.job_id, t.run_id, t._workspace_url FROM ({TYPED_RUNS_SQL}) t JOIN lo USING (load_id)),
f AS (SELECT *, min(ord) OVER (PARTITION BY job_id, run_id, _workspace_url) AS first_ord FROM k),
pk AS (SELECT job_id, run_id, _workspace_url, count(*) AS m FROM prior_runs GROUP BY ALL),
x AS (
  SELECT f.*, pk.m FROM f LEFT JOIN pk ON pk.job_id IS NOT DISTINCT FROM f.job_id
    AND pk.run_id IS NOT DISTINCT FROM f.run_id AND pk._workspace_url IS NOT DISTINCT FROM f._workspace_url
), per AS (
  SELECT load_id, count(*) AS distinct_keys, count(*) FILTER (WHERE ord = first_ord AND m IS NULL) AS inserted,
         coalesce(sum(m - 1) FILTER (WHERE ord = first_ord AND m IS NOT NULL), 0) AS collapsed
  FROM x GROUP BY 1
), a AS (
  SELECT lo.load_id, lo.ord, coalesce(received, 0) AS received, coalesce(rejected, 0) AS rejected,
         coalesce(distinct_keys, 0) AS distinct_keys, coalesce(inserted, 0) AS inserted,
         coalesce(collapsed, 0) AS collapsed
  FROM lo LEFT JOIN rec USING (load_id) LEFT JOIN rej USING (load_id) LEFT JOIN per USING (load_id)
)
SELECT load_id, 'UPSERT' AS operation, received, rejected, distinct_keys, inserted, distinct_keys - inserted AS updated,
       CAST((SELECT count(*) FROM prior_runs) + sum(inserted - collapsed) OVER (ORDER BY ord ROWS UNBOUNDED PRECEDING)
            AS BIGINT) AS rows_after
FROM a
"""

_CHANGE_COLUMNS = ["creator_user_name", "start_time", "setup_duration", "cleanup_duration", "end_time", "run_duration",
                   "trigger", "run_name", "run_page_url", "attempt_number", "_workspace_name"]

# Per load in start order and key among its records: insert, update or same against the row
# before the load (the key's previous load, else its least stored row), with changed columns.
RUN_CHANGE_FEED_SQL = f"""
WITH lo AS (
  SELECT load_id, row_number() OVER (ORDER BY started_at, load_id) AS ord FROM export_loads WHERE kind = 'job_runs'
), pl AS (
  SELECT t.*, lo.ord FROM ({TYPED_RUNS_SQL}) t JOIN lo USING (load_id)
  QUALIFY row_number() OVER (PARTITION BY t.load_id, job_id, run_id, _workspace_url
                             ORDER BY fetched_at DESC, request_no DESC, pos DESC) = 1
), pv AS (
  SELECT *, lag(ord) OVER w AS p_ord, {', '.join(f'lag({c}) OVER w AS p_{c}' for c in _CHANGE_COLUMNS)}
  FROM pl WINDOW w AS (PARTITION BY job_id, run_id, _workspace_url ORDER BY ord)
), pr AS (
  SELECT job_id, run_id, _workspace_url, true AS in_prior, {', '.join(f'{c} AS q_{c}' for c in _CHANGE_COLUMNS)}
  FROM prior_runs
  QUALIFY row_number() OVER (PARTITION BY job_id, run_id, _workspace_url
                             ORDER BY {', '.join(f'{c} NULLS FIRST' for c in _CHANGE_COLUMNS)}) = 1
), x AS (
  SELECT pv.*, pr.in_prior, {', '.join(f'pr.q_{c}' for c in _CHANGE_COLUMNS)}
  FROM pv LEFT JOIN pr ON pr.job_id IS NOT DISTINCT FROM pv.job_id AND pr.run_id IS NOT DISTINCT FROM pv.run_id
    AND pr._workspace_url IS NOT DISTINCT FROM pv._workspace_url
), d AS (
  SELECT load_id, job_id, run_id, _workspace_url, p_ord IS NOT NULL OR in_prior IS NOT NULL AS present,
         list_sort(list_filter([{', '.join(
             f"CASE WHEN {c} IS DISTINCT FROM (CASE WHEN p_ord IS NOT NULL THEN p_{c} ELSE q_{c} END) THEN '{c}' END"
             for c in _CHANGE_COLUMNS)}], lambda c: c IS NOT NULL)) AS changed
  FROM x
)
SELECT load_id, job_id, run_id, _workspace_url,
       CASE WHEN NOT present THEN 'insert' WHEN len(changed) = 0 THEN 'same' ELSE 'update' END AS change,
       CASE WHEN present AND len(changed) > 0 THEN changed ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM d
"""

# Longest dependency chain among each distinct run's keyed tasks, by walking dependency edges
# at most once per task; a walk longer than the number of tasks means a cycle (NULL).
TASK_DEPENDENCY_DEPTH_SQL = f"""
WITH RECURSIVE b AS (
  SELECT DISTINCT job_id, run_id, _workspace_url, CAST(json_extract(j, '$.tasks') AS VARCHAR) AS tasks FROM ({_RUNS})
), r AS (SELECT row_number() OVER () AS rid, * FROM b WHERE json_type(tasks) = 'ARRAY'),
tk AS (
  SELECT rid, json_extract_string(e, '$.task_key') AS k, e FROM r, unnest(json_extract(tasks, '$[*]')) AS u(e)
), keyed AS (SELECT * FROM tk WHERE k IS NOT NULL),
n AS (SELECT rid, count(*) AS n_tasks, count(DISTINCT k) AS n_nodes FROM keyed GROUP BY rid),
dep AS (
  SELECT DISTINCT a.rid, a.k, v.d FROM keyed a, unnest(json_extract_string(a.e, '$.depends_on[*].task_key')) AS v(d)
  WHERE EXISTS (SELECT 1 FROM keyed c WHERE c.rid = a.rid AND c.k = v.d)
), walk(rid, k, len) AS (
  SELECT DISTINCT rid, k, 1 FROM keyed
  UNION
  SELECT w.rid, dep.k, w.len + 1 FROM walk w JOIN dep ON dep.rid = w.rid AND dep.d = w.k JOIN n ON n.rid = w.rid
  WHERE w.len <= n.n_nodes
)
SELECT r.job_id, r.run_id, r._workspace_url, CAST(n.n_tasks AS INTEGER) AS n_tasks,
       CAST(CASE WHEN max(w.len) > n.n_nodes THEN NULL ELSE max(w.len) END AS INTEGER) AS depth
FROM r JOIN n USING (rid) JOIN walk w USING (rid)
GROUP BY r.rid, r.job_id, r.run_id, r._workspace_url, n.n_tasks, n.n_nodes
"""

# Price an hour of each cluster, by its latest successful lookup.
_SIZED_CLUSTERS = """
WITH b AS (
  SELECT regexp_replace(l.host, '/+$', '') AS w, k.cluster_id AS c, CAST(k.body AS JSON) AS b
  FROM cluster_lookups k JOIN export_loads l USING (load_id) WHERE k.status_code = 200
  QUALIFY row_number() OVER (PARTITION BY w, c ORDER BY k.fetched_at DESC, k.request_no DESC, k.load_id DESC) = 1
)
SELECT w, c, b->>'$.node_type_id' AS node_type_id, b->>'$.driver_node_type_id' AS driver,
       CAST(CASE WHEN json_type(b, '$.autoscale') = 'OBJECT' THEN b->>'$.autoscale.min_workers' ELSE b->>'$.num_workers' END AS INTEGER) AS lo,
       CAST(CASE WHEN json_type(b, '$.autoscale') = 'OBJECT' THEN b->>'$.autoscale.max_workers' ELSE b->>'$.num_workers' END AS INTEGER) AS hi
FROM b
"""

_PRICED_CLUSTERS = f"""
SELECT w, c, s.node_type_id, lo, hi, d.price_per_hour + lo * n.price_per_hour AS hourly_min,
       d.price_per_hour + hi * n.price_per_hour AS hourly_max
FROM ({_SIZED_CLUSTERS}) s LEFT JOIN node_types n ON n.node_type_id = s.node_type_id LEFT JOIN node_types d ON d.node_type_id = s.driver
"""

# Up-time per cluster and day times the cluster's least and greatest price.
CLUSTER_COST_DAILY_SQL = f"""
SELECT u._workspace_url, u.cluster_id, u.day, u.uptime_ms, p.node_type_id, p.lo AS min_workers, p.hi AS max_workers,
       u.uptime_ms / 3600000 * p.hourly_min AS cost_min, u.uptime_ms / 3600000 * p.hourly_max AS cost_max
FROM ({CLUSTER_UPTIME_DAILY_SQL}) u LEFT JOIN ({_PRICED_CLUSTERS}) p ON p.w = u._workspace_url AND p.c = u.cluster_id
"""

# Up-time cut at every start, end and midnight; each piece is split over the runs that cover it.
JOB_COST_DAILY_SQL = f"""
WITH up AS MATERIALIZED (
  SELECT _workspace_url AS w, cluster_id AS c, started AS s, coalesce(ended, 1780272000000) AS e FROM ({CLUSTER_SESSIONS_SQL})
  WHERE coalesce(ended, 1780272000000) > started
), use AS MATERIALIZED (
  SELECT _workspace_url AS w, cluster_id AS c, job_id, run_id, start_time AS s, end_time AS e
  FROM ({_PAIR_RUNS}) WHERE end_time > start_time
), cuts AS (
  SELECT w, c, s AS since FROM up UNION SELECT w, c, e FROM up UNION SELECT w, c, s FROM use UNION SELECT w, c, e FROM use
  UNION SELECT w, c, unnest(range(s // 86400000 + 1, e // 86400000 + 1)) * 86400000 FROM up
), pieces AS (
  SELECT w, c, since, lead(since) OVER (PARTITION BY w, c ORDER BY since) AS til FROM cuts
), live AS MATERIALIZED (
  SELECT p.* FROM pieces p JOIN up ON up.w = p.w AND up.c = p.c AND up.s <= p.since AND p.til <= up.e
), held AS (
  SELECT DISTINCT l.w, l.c, l.since, l.til, u.job_id, u.run_id, u.w IS NULL AS idle
  FROM live l LEFT JOIN use u ON u.w = l.w AND u.c = l.c AND u.s <= l.since AND l.til <= u.e
), priced AS MATERIALIZED ({_PRICED_CLUSTERS}),
parts AS (
  SELECT *, (til - since) / count(*) OVER (PARTITION BY w, c, since) AS ms FROM held
)
SELECT parts.w AS _workspace_url, CAST(epoch_ms(since // 86400000 * 86400000) AS DATE) AS day, job_id, idle, sum(ms) AS uptime_ms,
       sum(ms / 3600000 * hourly_min) AS cost_min, sum(ms / 3600000 * hourly_max) AS cost_max
FROM parts LEFT JOIN priced p ON p.w = parts.w AND p.c = parts.c GROUP BY ALL
"""

# Time at each number of nodes per region and type: every stretch between two changes, with all nodes that cover it.
NODE_DEMAND_LEVELS_SQL = f"""
WITH up AS MATERIALIZED (
  SELECT row_number() OVER () AS id, _workspace_url AS w, cluster_id AS c, started AS s, coalesce(ended, 1780272000000) AS e
  FROM ({CLUSTER_SESSIONS_SQL}) WHERE coalesce(ended, 1780272000000) > started
), ev AS MATERIALIZED (
  SELECT _workspace_url AS w, cluster_id AS c, "timestamp" AS t, type, {_details_int('current_num_workers')} AS n FROM ({_EVENTS})
), size AS MATERIALIZED ({_SIZED_CLUSTERS}),
told AS (
  SELECT id, t, n, type FROM up JOIN ev ON ev.w = up.w AND ev.c = up.c AND t >= s AND t < e AND n >= 0
  UNION ALL SELECT id, s, greatest(coalesce(lo, 0), 0), NULL FROM up JOIN size ON size.w = up.w AND size.c = up.c
), last AS (
  SELECT id, t, n FROM told QUALIFY row_number() OVER (PARTITION BY id, t ORDER BY type DESC NULLS LAST) = 1
), held AS (
  SELECT id, t AS since, lead(t) OVER (PARTITION BY id ORDER BY t) AS til, n, false AS drives FROM last
  UNION ALL SELECT id, s, e, 1, true FROM up
), place AS (
  SELECT regexp_replace(host, '/+$', '') AS w, arg_min(struct_pack(cloud := cloud, region := region), workspace_id) AS p FROM workspaces GROUP BY 1
), nodes AS MATERIALIZED (
  SELECT p.cloud AS cloud, p.region AS region, CASE WHEN drives THEN driver ELSE node_type_id END AS kind, since, coalesce(til, e) AS til, n
  FROM held JOIN up USING (id) JOIN size ON size.w = up.w AND size.c = up.c LEFT JOIN place ON place.w = up.w
), g AS MATERIALIZED (
  SELECT *, concat_ws('|', coalesce(cloud, '?'), coalesce(region, '?'), kind) AS g FROM nodes WHERE kind IS NOT NULL AND n > 0
), cuts AS (SELECT g, since AS a FROM g UNION SELECT g, til FROM g),
stretches AS (SELECT g, a, lead(a) OVER (PARTITION BY g ORDER BY a) AS b FROM cuts),
counted AS (
  SELECT g.cloud, g.region, g.kind, a, b, sum(n) AS n_nodes
  FROM stretches x JOIN g ON g.g = x.g AND g.since <= x.a AND g.til >= x.b GROUP BY ALL
), levels AS (SELECT cloud, region, kind, n_nodes, sum(b - a) AS exact_ms FROM counted GROUP BY ALL)
SELECT cloud, region, kind AS node_type_id, CAST(n_nodes AS BIGINT) AS n_nodes, CAST(exact_ms AS BIGINT) AS exact_ms,
       CAST(sum(exact_ms) OVER (PARTITION BY cloud, region, kind ORDER BY n_nodes DESC) AS BIGINT) AS at_least_ms
FROM levels
"""

# One stored row of each run key: the least in column order, NULL smallest.
_ONE_ROW_PER_RUN = f"""
SELECT * FROM ({_RUNS}) QUALIFY row_number() OVER (
  PARTITION BY job_id, run_id, _workspace_url
  ORDER BY {", ".join(c.strip() + " NULLS FIRST" for c in _RUN_COLUMNS.split(","))}) = 1
"""

# Failed runs with their first failed task and the events of its cluster while it ran.
FAILED_RUN_TRIAGE_SQL = f"""
WITH r AS MATERIALIZED (SELECT * FROM ({_ONE_ROW_PER_RUN}) WHERE j->>'$.state.result_state' = 'FAILED'),
t AS (
  SELECT job_id, run_id, _workspace_url, i, json_extract(j, '$.tasks[' || i || ']') AS t
  FROM r, range(CAST(coalesce(json_array_length(j, '$.tasks'), 0) AS BIGINT)) x(i)
), f AS (
  SELECT *, t->>'$.task_key' AS task_key, CAST(t->>'$.end_time' AS BIGINT) AS fin,
         count(*) OVER (PARTITION BY job_id, run_id, _workspace_url) AS n
  FROM t WHERE t->>'$.state.result_state' = 'FAILED'
  QUALIFY row_number() OVER (PARTITION BY job_id, run_id, _workspace_url ORDER BY fin NULLS LAST, task_key NULLS FIRST, i) = 1
), q AS MATERIALIZED (
  SELECT r.job_id, r.run_id, r._workspace_url, CAST(coalesce(f.n, 0) AS INTEGER) AS n_failed_tasks, f.task_key,
         CASE WHEN f.n IS NULL THEN r.j->>'$.cluster_instance.cluster_id' ELSE f.t->>'$.cluster_instance.cluster_id' END AS cluster_id,
         CASE WHEN f.n IS NULL THEN r.start_time ELSE CAST(f.t->>'$.start_time' AS BIGINT) END AS started,
         CASE WHEN f.n IS NULL THEN r.end_time ELSE f.fin END AS failed_at
  FROM r LEFT JOIN f ON f.job_id IS NOT DISTINCT FROM r.job_id AND f.run_id IS NOT DISTINCT FROM r.run_id
    AND f._workspace_url IS NOT DISTINCT FROM r._workspace_url
), e AS MATERIALIZED (
  SELECT _workspace_url AS w, cluster_id AS c, "timestamp" AS ts, type, j->>'$.details.reason.code' AS code FROM ({_EVENTS})
  WHERE type IN ('NODES_LOST', 'DRIVER_NOT_RESPONDING', 'TERMINATING', 'TERMINATED')
)
SELECT q.*, count(e.ts) FILTER (WHERE type IN ('NODES_LOST', 'DRIVER_NOT_RESPONDING')) AS n_node_failures,
       min({{'ts': ts, 'type': type, 'code': code}}) FILTER (WHERE type IN ('TERMINATING', 'TERMINATED')).code AS stop_reason
FROM q LEFT JOIN e ON e.w = q._workspace_url AND e.c = q.cluster_id AND e.ts BETWEEN q.started AND q.failed_at
GROUP BY ALL
"""

# Runs in a load's look-back window whose id none of the load's records carries.
RUNS_MISSED_BY_LOADS_SQL = f"""
WITH got AS (
  SELECT DISTINCT load_id, CAST(json_extract(record, '$.run_id') AS BIGINT) AS run_id FROM ({RUN_RECORDS_SQL})
  WHERE json_type(record, '$.run_id') IN ('BIGINT', 'UBIGINT')
)
SELECT l.load_id, l.status, r.job_id, r.run_id, r._workspace_url, min(r.start_time) AS start_time
FROM export_loads l JOIN ({EXPORT_ALL_JOB_RUNS_SQL}) r
  ON r._workspace_url = regexp_replace(l.host, '/+$', '') AND r.start_time <= epoch_ms(l.started_at)
  AND (coalesce(l.last_n_days, 0) <= 0 OR r.start_time >= epoch_ms(l.started_at) - l.last_n_days * 86400000)
WHERE l.kind = 'job_runs' AND r.run_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM got WHERE got.load_id = l.load_id AND got.run_id = r.run_id)
GROUP BY ALL
"""

_LAST_RUNS_LOAD = "(SELECT load_id FROM export_loads WHERE kind = 'job_runs' ORDER BY started_at DESC, load_id DESC LIMIT 1)"

# The last load replaces its keys in the table that the other loads widened, without added columns.
EXPORT_INTO_WIDENED_TABLE_SQL = f"""
WITH wide AS ({_runs_after(f"load_id <> {_LAST_RUNS_LOAD}", ("run_type", "format"))}),
batch AS (
  SELECT {_RUN_COLUMNS} FROM ({TYPED_RUNS_SQL}) WHERE load_id = {_LAST_RUNS_LOAD}
  QUALIFY row_number() OVER (PARTITION BY job_id, run_id, _workspace_url
                             ORDER BY fetched_at DESC, request_no DESC, pos DESC) = 1
)
SELECT * FROM wide w
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.job_id IS NOT DISTINCT FROM w.job_id
                  AND b.run_id IS NOT DISTINCT FROM w.run_id AND b._workspace_url IS NOT DISTINCT FROM w._workspace_url)
UNION ALL
SELECT *, NULL, NULL FROM batch
"""

# All exported events, and a marker for every requested cluster that does not exist.
EXPORT_EVENTS_MARKING_MISSING_SQL = f"""
SELECT "timestamp", type, cluster_id, _raw_data, _workspace_name, _workspace_url FROM ({EXPORT_ALL_CLUSTER_EVENTS_SQL})
UNION ALL
SELECT "timestamp", type, cluster_id,
       CAST(json_object('timestamp', "timestamp", 'type', type, 'cluster_id', cluster_id) AS VARCHAR), _workspace_name, _workspace_url
FROM ({MISSING_CLUSTER_MARKERS_SQL})
"""

ORACLES: dict[str, str] = {
    "failed_run_triage": FAILED_RUN_TRIAGE_SQL,
    "runs_missed_by_loads": RUNS_MISSED_BY_LOADS_SQL,
    "export_into_widened_table": EXPORT_INTO_WIDENED_TABLE_SQL,
    "export_events_marking_missing": EXPORT_EVENTS_MARKING_MISSING_SQL,
    "run_records": RUN_RECORDS_SQL,
    "typed_runs": TYPED_RUNS_SQL,
    "rejected_run_records": REJECTED_RUN_RECORDS_SQL,
    "export_all_job_runs": EXPORT_ALL_JOB_RUNS_SQL,
    "eligible_clusters": ELIGIBLE_CLUSTERS_SQL,
    "export_all_cluster_events": EXPORT_ALL_CLUSTER_EVENTS_SQL,
    "recent_job_clusters": RECENT_JOB_CLUSTERS_SQL,
    "lookup_status_summary": LOOKUP_STATUS_SUMMARY_SQL,
    "landing_lag": LANDING_LAG_SQL,
    "repeated_key_rows": REPEATED_KEY_ROWS_SQL,
    "runs_table_count": RUNS_TABLE_COUNT_SQL,
    "daily_runs_by_workspace": DAILY_RUNS_BY_WORKSPACE_SQL,
    "job_duration_stats": JOB_DURATION_STATS_SQL,
    "job_result_counts": JOB_RESULT_COUNTS_SQL,
    "trigger_mix_weekly": TRIGGER_MIX_WEEKLY_SQL,
    "creator_activity": CREATOR_ACTIVITY_SQL,
    "setup_overhead_by_job": SETUP_OVERHEAD_BY_JOB_SQL,
    "stale_unfinished_runs": STALE_UNFINISHED_RUNS_SQL,
    "recent_job_clusters_current": RECENT_JOB_CLUSTERS_CURRENT_SQL,
    "run_cluster_pairs": RUN_CLUSTER_PAIRS_SQL,
    "job_cluster_reuse": JOB_CLUSTER_REUSE_SQL,
    "event_type_counts_daily": EVENT_TYPE_COUNTS_DAILY_SQL,
    "termination_reasons": TERMINATION_REASONS_SQL,
    "workspace_health_daily": WORKSPACE_HEALTH_DAILY_SQL,
    "top_clusters_by_events": TOP_CLUSTERS_BY_EVENTS_SQL,
    "cluster_dimension": CLUSTER_DIMENSION_SQL,
    "cluster_inventory": CLUSTER_INVENTORY_SQL,
    "page_fetch_stats": PAGE_FETCH_STATS_SQL,
    "workspace_url_variants": WORKSPACE_URL_VARIANTS_SQL,
    "export_job_runs": EXPORT_JOB_RUNS_SQL,
    "runs_table_as_of": RUNS_TABLE_AS_OF_SQL,
    "widen_runs_schema": WIDEN_RUNS_SCHEMA_SQL,
    "latest_run_versions": LATEST_RUN_VERSIONS_SQL,
    "event_records": EVENT_RECORDS_SQL,
    "typed_events": TYPED_EVENTS_SQL,
    "export_cluster_events": EXPORT_CLUSTER_EVENTS_SQL,
    "rejected_pages": REJECTED_PAGES_SQL,
    "missing_cluster_markers": MISSING_CLUSTER_MARKERS_SQL,
    "job_last_run_status": JOB_LAST_RUN_STATUS_SQL,
    "longest_runs_per_workspace": LONGEST_RUNS_PER_WORKSPACE_SQL,
    "retry_chains": RETRY_CHAINS_SQL,
    "task_runs": TASK_RUNS_SQL,
    "run_duration_anomalies": RUN_DURATION_ANOMALIES_SQL,
    "autoscale_changes": AUTOSCALE_CHANGES_SQL,
    "clusters_without_events": CLUSTERS_WITHOUT_EVENTS_SQL,
    "recent_cluster_events": RECENT_CLUSTER_EVENTS_SQL,
    "finish_detection_lag": FINISH_DETECTION_LAG_SQL,
    "out_of_window_records": OUT_OF_WINDOW_RECORDS_SQL,
    "undeclared_run_fields": UNDECLARED_RUN_FIELDS_SQL,
    "cluster_event_gaps": CLUSTER_EVENT_GAPS_SQL,
    "cluster_sessions": CLUSTER_SESSIONS_SQL,
    "cluster_uptime_daily": CLUSTER_UPTIME_DAILY_SQL,
    "job_start_intervals": JOB_START_INTERVALS_SQL,
    "concurrent_runs_peak": CONCURRENT_RUNS_PEAK_SQL,
    "cluster_state_at_run_start": CLUSTER_STATE_AT_RUN_START_SQL,
    "events_during_runs": EVENTS_DURING_RUNS_SQL,
    "run_versions_history": RUN_VERSIONS_HISTORY_SQL,
    "consecutive_failure_streaks": CONSECUTIVE_FAILURE_STREAKS_SQL,
    "load_audit": LOAD_AUDIT_SQL,
    "run_change_feed": RUN_CHANGE_FEED_SQL,
    "task_dependency_depth": TASK_DEPENDENCY_DEPTH_SQL,
}


# Distinct stored event keys per UTC hour and type.
HOURLY_EVENT_COUNTS_SQL = f"""
SELECT epoch_ms(CAST(floor("timestamp" / 3600000) AS BIGINT) * 3600000) AS window_start, type, count(*) AS n_events
FROM ({EXPORT_ALL_CLUSTER_EVENTS_SQL}) WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

# One alert for each run that any record reports as failed, by the first such record to land.
FAILURE_ALERTS_SQL = f"""
SELECT t.job_id, t.run_id, t._workspace_url, t.run_name, t.end_time, p.landed_at AS alerted_at
FROM ({TYPED_RUNS_SQL}) t JOIN run_pages p
  ON p.load_id = t.load_id AND p.request_no = t.request_no AND p.fetched_at = t.fetched_at AND p.status_code BETWEEN 200 AND 299
WHERE t._raw_data->>'$.state.result_state' = 'FAILED'
QUALIFY row_number() OVER (PARTITION BY t.job_id, t.run_id, t._workspace_url
                           ORDER BY p.landed_at, t.fetched_at, t.request_no, t.pos, t.load_id) = 1
"""

# Compaction keeps every row; the streams end in the same tables as the batch replays of all loads.
STORED_ORACLES: dict[str, str] = {
    "compact_runs_table": COMPACT_RUNS_TABLE_SQL,
    "stream_job_runs": EXPORT_ALL_JOB_RUNS_SQL,
    "stream_cluster_events": EXPORT_ALL_CLUSTER_EVENTS_SQL,
    "hourly_event_counts_stream": HOURLY_EVENT_COUNTS_SQL,
    "stream_failure_alerts": FAILURE_ALERTS_SQL,
}


def oracle_sql() -> dict[str, str]:
    return {**ORACLES, **STORED_ORACLES}
