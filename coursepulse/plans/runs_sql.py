"""DuckDB SQL stating what the run-bookkeeping jobs of ``plans.runs`` and the
page-level jobs of ``plans.paging`` return, over the input tables registered
as views under their names. Tests compare each job with its statement."""

from coursepulse.plans.inventory_sql import ACCEPTED_CTE

JOB_RUN_DURATIONS = """
SELECT id, job_name, s AS seconds,
       lpad(CAST((s % 86400) // 3600 AS VARCHAR), 2, '0') || ':' ||
       lpad(CAST((s % 3600) // 60 AS VARCHAR), 2, '0') || ':' ||
       lpad(CAST(s % 60 AS VARCHAR), 2, '0') AS duration
FROM (SELECT id, job_name, CAST(floor((epoch_us(finished_at) - epoch_us(started_at)) / 1000000) AS BIGINT) AS s FROM job_history)
"""

LAST_JOB_RUNS = """
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY id DESC) AS rn FROM job_history)
    WHERE rn = 1
)
SELECT l.job_name, l.id AS job_run_id, l.started_at, l.finished_at, s.data_source_name, s.data_updated_at
FROM latest l LEFT JOIN source_status s ON s.job_run_id = l.id
"""

STATUS_RUN_ORPHANS = """
SELECT id, job_run_id FROM source_status WHERE job_run_id NOT IN (SELECT id FROM job_history)
"""

WAREHOUSE_FRESHNESS = """
SELECT min(CAST(value AS TIMESTAMPTZ)) AS data_updated_at FROM warehouse_meta WHERE key = 'canvasdatadate'
"""

NEXT_PAGE_LINKS = ACCEPTED_CTE + """
SELECT resource, request_key, page_no,
       nullif(regexp_extract(link_header, '<([^>]*)>\\s*;\\s*rel="?next"?', 1), '') AS next_url
FROM acc WHERE resource IN ('courses', 'audit', 'tool_courses')
"""

URL_COURSE_IDS = ACCEPTED_CTE + """
SELECT resource, request_key, page_no,
       TRY_CAST(nullif(regexp_extract(regexp_extract(url, '^[a-z]+://[^/]*([^?#]*)', 1), 'courses/([0-9]+)', 1), '') AS BIGINT)
           AS course_id
FROM acc WHERE resource IN ('activity', 'audit')
"""

RETRY_BACKLOG = """
WITH m AS (
    SELECT resource, request_key, page_no, attempt, status,
           status = 200 AND body IS NOT NULL AND (resource = 'launch_page' OR json_valid(body)) AS good,
           status = 200 AND resource <> 'launch_page' AND NOT coalesce(json_valid(body), false) AS bad_body
    FROM api_pages
),
g AS (
    SELECT resource, request_key, page_no, count(DISTINCT attempt) AS attempts,
           coalesce(bool_or(good), false) AS ok,
           max(attempt) AS last_attempt
    FROM m GROUP BY ALL
),
l AS (
    SELECT DISTINCT m.resource, m.request_key, m.page_no, m.status AS last_status, m.bad_body AS last_bad
    FROM m JOIN g USING (resource, request_key, page_no) WHERE m.attempt = g.last_attempt
)
SELECT g.resource, g.request_key, g.page_no, g.attempts, g.ok, l.last_status,
       CASE WHEN g.ok THEN 'done'
            WHEN g.attempts >= CASE WHEN g.resource IN ('activity', 'audit') THEN 4 ELSE 3 END THEN 'given_up'
            WHEN g.resource = 'activity'
                 AND NOT (coalesce(l.last_status = 500, false) OR coalesce(l.last_bad, false)) THEN 'given_up'
            ELSE 'retry' END AS state
FROM g JOIN l USING (resource, request_key, page_no)
"""

# The sample audited run: a catalog run with two sources, ids continuing the tables.
RUN_AUDIT = """
WITH j AS (SELECT coalesce(max(id), 0) + 1 AS job_run_id FROM job_history),
     s AS (SELECT coalesce(max(id), 0) AS m FROM source_status)
SELECT j.job_run_id, 'course_catalog' AS job_name,
       TIMESTAMPTZ '2025-12-19 06:00:00+00' AS started_at, TIMESTAMPTZ '2025-12-19 06:42:10+00' AS finished_at,
       s.m + 1 AS status_id, 'LMS_API' AS data_source_name, TIMESTAMPTZ '2025-12-19 06:42:10+00' AS data_updated_at
FROM j, s
UNION ALL
SELECT j.job_run_id, 'course_catalog', TIMESTAMPTZ '2025-12-19 06:00:00+00', TIMESTAMPTZ '2025-12-19 06:42:10+00',
       s.m + 2, 'LMS_WAREHOUSE', TIMESTAMPTZ '2025-12-18 06:12:45.123456+00'
FROM j, s
"""

# The sample reset: three known tables emptied, one unknown name reported.
RESET_LOADED_TABLES = """
SELECT 'hourly_loaded' AS table_name, true AS emptied, count(*) AS rows_before FROM hourly_loaded
UNION ALL SELECT 'media_loaded', true, count(*) FROM media_loaded
UNION ALL SELECT 'media_course_loaded', true, count(*) FROM media_course_loaded
UNION ALL SELECT 'lti_zoom', false, CAST(NULL AS BIGINT)
"""
