"""DuckDB SQL stating what the reports of ``plans.reports`` return, over the
input tables registered as views under their names. Tests compare each report
with its statement."""

from coursepulse.plans.events_sql import MEDIA_STARTS_CTE
from coursepulse.plans.inventory_sql import ACCEPTED_CTE, COURSES_CTE, NODES_CTE, PUBLISH_CTE, USAGE_CTE
from coursepulse.plans.placements_sql import TOOLS_CTE

_STARTS = MEDIA_STARTS_CTE.replace("WITH cand AS", ", cand AS")
_COURSE_COUNTS_CTE = COURSES_CTE + """
, last_students AS (
    SELECT canvas_id, total_students AS students FROM (
        SELECT *, row_number() OVER (PARTITION BY canvas_id ORDER BY key_seq DESC, page_no DESC, pos DESC) AS rn
        FROM cflat WHERE total_students <> 0 AND canvas_id IS NOT NULL)
    WHERE rn = 1
)
"""
_TOOLS = TOOLS_CTE[len(ACCEPTED_CTE):]

DAILY_ACTIVE_COURSES = USAGE_CTE + """
, u AS (SELECT DISTINCT * FROM urows)
SELECT date, count(DISTINCT course_id) FILTER (WHERE views > 0) AS active_courses, sum(views) AS views
FROM u GROUP BY date
"""

WEEKLY_COURSE_VIEWS_TREND = USAGE_CTE + """
, u AS (SELECT DISTINCT * FROM urows),
w AS (SELECT course_id, CAST(date_trunc('week', date) AS DATE) AS week_start, sum(views) AS views FROM u GROUP BY 1, 2)
SELECT a.course_id, a.week_start, a.views, a.views - b.views AS change
FROM w a LEFT JOIN w b ON b.course_id = a.course_id AND b.week_start = a.week_start - INTERVAL 7 DAY
"""

COURSES_WITHOUT_USAGE = USAGE_CTE + """
SELECT canvas_id AS course_id, name, account_id FROM cur
WHERE workflow_state = 'available' AND canvas_id NOT IN (SELECT course_id FROM urows)
"""

ENROLLMENT_ROLE_COUNTS = NODES_CTE + """
, e AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY canvas_id ORDER BY key_seq DESC, page_no DESC, pos DESC) AS rn
                   FROM nodes WHERE canvas_id IS NOT NULL) WHERE rn = 1
)
SELECT course_id, role_type, workflow_state, count(*) AS enrollments, count(DISTINCT user_id) AS users
FROM e GROUP BY 1, 2, 3
"""

SECTIONS_MISSING_SIS = NODES_CTE + """
, e AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY canvas_id ORDER BY key_seq DESC, page_no DESC, pos DESC) AS rn
                   FROM nodes WHERE canvas_id IS NOT NULL) WHERE rn = 1
),
missing AS (
    SELECT s.canvas_id FROM sect s LEFT JOIN section_dim d ON d.canvas_id = s.canvas_id WHERE d.sis_source_id IS NULL
)
SELECT DISTINCT course_id, course_section_id AS section_id FROM e
WHERE course_section_id IN (SELECT canvas_id FROM missing)
"""

PUBLISH_LAG_DAYS = PUBLISH_CTE + """
, dates AS (
    SELECT c.canvas_id, c.term_id, c.created_at,
           coalesce(k.carried_at, CASE WHEN n.canvas_id IS NOT NULL THEN p.published_at END) AS published_at
    FROM cur c
    LEFT JOIN carried k ON k.canvas_id = c.canvas_id
    LEFT JOIN needing n ON n.canvas_id = c.canvas_id
    LEFT JOIN pub p ON p.canvas_id = c.canvas_id
)
SELECT canvas_id AS course_id, term_id,
       CAST(trunc((epoch(published_at) - epoch(created_at)) / 86400) AS INTEGER) AS lag_days
FROM dates WHERE created_at IS NOT NULL AND published_at IS NOT NULL
"""

MEDIA_STARTS_BY_ACCOUNT_TERM = USAGE_CTE + _STARTS + """
SELECT c.account_id, c.term_id, count(DISTINCT s.course_id) AS courses, count(*) AS starts
FROM starts s JOIN cur c ON c.canvas_id = s.course_id
WHERE s.course_id IS NOT NULL
GROUP BY 1, 2
"""

ACCOUNT_UNIQUE_VIOLATIONS = USAGE_CTE + """
, a AS (
    SELECT json_extract_string(body, '$.name') AS name, json_extract_string(body, '$.sis_account_id') AS sis_id
    FROM acc WHERE resource = 'account'
      AND request_key IN (SELECT CAST(account_id AS VARCHAR) FROM cur WHERE account_id IS NOT NULL)
)
SELECT 'name' AS key_name, name AS key_value, count(*) AS accounts FROM a WHERE name IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'sis_id', sis_id, count(*) FROM a WHERE sis_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
"""

ACCOUNT_UNIQUE_VIOLATIONS_CI = USAGE_CTE + """
, a AS (
    SELECT lower(json_extract_string(body, '$.name')) AS name, lower(json_extract_string(body, '$.sis_account_id')) AS sis_id
    FROM acc WHERE resource = 'account'
      AND request_key IN (SELECT CAST(account_id AS VARCHAR) FROM cur WHERE account_id IS NOT NULL)
)
SELECT 'name' AS key_name, name AS key_value, count(*) AS accounts FROM a WHERE name IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'sis_id', sis_id, count(*) FROM a WHERE sis_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
"""

COURSE_FOREIGN_KEY_ORPHANS = USAGE_CTE + """
, terms AS (
    SELECT TRY_CAST(json_extract(body, '$.id') AS BIGINT) AS canvas_id FROM acc
    WHERE resource = 'term' AND request_key IN ('5201', '5202', '5203', '5204')
),
accts AS (
    SELECT TRY_CAST(json_extract(body, '$.id') AS BIGINT) AS canvas_id FROM acc
    WHERE resource = 'account'
      AND request_key IN (SELECT CAST(account_id AS VARCHAR) FROM cur WHERE account_id IS NOT NULL)
)
SELECT canvas_id, 'term' AS parent FROM cur
WHERE term_id IS NOT NULL AND term_id NOT IN (SELECT canvas_id FROM terms WHERE canvas_id IS NOT NULL)
UNION
SELECT canvas_id, 'account' FROM cur
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT canvas_id FROM accts WHERE canvas_id IS NOT NULL)
"""

ENROLLMENT_FOREIGN_KEY_ORPHANS = NODES_CTE + """
, e AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY canvas_id ORDER BY key_seq DESC, page_no DESC, pos DESC) AS rn
                   FROM nodes WHERE canvas_id IS NOT NULL) WHERE rn = 1
)
SELECT canvas_id, 'course' AS parent FROM e
WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT canvas_id FROM cur)
UNION
SELECT canvas_id, 'section' FROM e
WHERE course_section_id IS NOT NULL AND course_section_id NOT IN (SELECT canvas_id FROM sect)
"""

CONFORM_COURSE_SNAPSHOT = """
SELECT CAST(canvas_id AS BIGINT) AS canvas_id, CAST(sis_id AS VARCHAR) AS sis_id, CAST(name AS VARCHAR) AS name,
       CAST(account_id AS BIGINT) AS account_id, CAST(term_id AS BIGINT) AS term_id,
       created_at, published_at, CAST(workflow_state AS VARCHAR) AS workflow_state
FROM course_snapshot
"""

PENDING_ENROLLMENT_REQUESTS = NODES_CTE + """
, pi AS (
    SELECT request_key, page_no,
           json_extract_string(body, '$.data.course.enrollmentsConnection.pageInfo.endCursor') AS cursor,
           json_extract_string(body, '$.data.course.enrollmentsConnection.pageInfo.hasNextPage') = 'true' AS has_next,
           row_number() OVER (PARTITION BY request_key ORDER BY page_no DESC) AS rn
    FROM acc WHERE resource = 'enrollments'
)
SELECT canvas_id AS course_id, 'unstarted' AS reason, CAST(NULL AS VARCHAR) AS resume_cursor FROM cur
WHERE CAST(canvas_id AS VARCHAR) NOT IN (SELECT request_key FROM pi)
UNION ALL
SELECT CAST(request_key AS BIGINT), 'unfinished', cursor FROM pi
WHERE rn = 1 AND has_next AND request_key IN (SELECT CAST(canvas_id AS VARCHAR) FROM cur)
"""

COURSE_ENGAGEMENT_SUMMARY = USAGE_CTE + _STARTS + _TOOLS + """
, nrec AS (
    SELECT key_seq, page_no, unnest(range(1, len(l) + 1)) AS pos, unnest(l) AS n
    FROM (SELECT key_seq, page_no, json_extract(body, '$.data.course.enrollmentsConnection.nodes[*]') AS l
          FROM acc WHERE resource = 'enrollments' AND request_key IN (SELECT CAST(canvas_id AS VARCHAR) FROM cur))
),
e AS (
    SELECT * FROM (
        SELECT TRY_CAST(json_extract_string(n, '$._id') AS BIGINT) AS canvas_id,
               TRY_CAST(json_extract_string(n, '$.course._id') AS BIGINT) AS course_id,
               json_extract_string(n, '$.state') AS workflow_state, json_extract_string(n, '$.type') AS role_type,
               row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(n, '$._id') AS BIGINT)
                                  ORDER BY key_seq DESC, page_no DESC, pos DESC) AS rn
        FROM nrec) WHERE rn = 1 AND canvas_id IS NOT NULL
),
u AS (SELECT DISTINCT * FROM urows)
SELECT c.canvas_id AS course_id,
       (SELECT count(*) FROM e WHERE e.course_id = c.canvas_id AND role_type = 'StudentEnrollment'
                                 AND workflow_state = 'active') AS students,
       coalesce((SELECT sum(views) FROM u WHERE u.course_id = c.canvas_id), 0) AS views,
       coalesce((SELECT sum(participations) FROM u WHERE u.course_id = c.canvas_id), 0) AS participations,
       (SELECT count(*) FROM starts s WHERE s.course_id = c.canvas_id) AS media_starts,
       (SELECT count(*) FROM placed p WHERE p.course_id = c.canvas_id) AS placements
FROM cur c
"""

AUDIT_PAGE_CHAIN = ACCEPTED_CTE.replace("WITH acc AS", "WITH RECURSIVE acc AS") + """
, ap AS (
    SELECT request_key, page_no, url,
           nullif(regexp_extract(link_header, '<([^>]*)>\\s*;\\s*rel="?next"?', 1), '') AS next_url
    FROM acc WHERE resource = 'audit'
),
chain(request_key, page_no, next_url, depth, visited) AS (
    SELECT request_key, page_no, next_url, 1, [page_no] FROM ap WHERE page_no = 1
    UNION ALL
    SELECT a.request_key, a.page_no, a.next_url, c.depth + 1, list_append(c.visited, a.page_no)
    FROM chain c JOIN ap a ON a.request_key = c.request_key AND a.url = c.next_url
    WHERE NOT list_contains(c.visited, a.page_no)
      AND a.page_no = (SELECT min(b.page_no) FROM ap b WHERE b.request_key = c.request_key AND b.url = c.next_url)
)
SELECT request_key, page_no, CAST(depth AS INTEGER) AS depth FROM chain
"""

TERM_COURSE_COUNTS = _COURSE_COUNTS_CTE + """
SELECT c.term_id, c.workflow_state, count(*) AS courses, sum(l.students) AS students
FROM cur c LEFT JOIN last_students l ON l.canvas_id = c.canvas_id
GROUP BY 1, 2
"""

HOURLY_LOADED_SPLIT_HOURS = """
SELECT event_hour_utc, course_id, count(*) AS rows, sum(event_count) AS event_count,
       max(event_time_utc_latest) AS event_time_utc_latest
FROM hourly_loaded GROUP BY 1, 2 HAVING count(*) > 1
"""

DAILY_COURSE_ACTIVITY = USAGE_CTE + _STARTS + """
, u AS (SELECT DISTINCT * FROM urows),
lms AS (SELECT course_id, date, sum(views) AS views, sum(participations) AS participations FROM u GROUP BY 1, 2),
media AS (
    SELECT course_id, CAST(timezone('UTC', event_time) AS DATE) AS date, count(*) AS media_starts
    FROM starts WHERE course_id IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(l.course_id, m.course_id) AS course_id, coalesce(l.date, m.date) AS date,
       coalesce(l.views, 0) AS views, coalesce(l.participations, 0) AS participations,
       coalesce(m.media_starts, 0) AS media_starts
FROM lms l FULL OUTER JOIN media m ON l.course_id = m.course_id AND l.date = m.date
"""
