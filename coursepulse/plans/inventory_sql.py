"""DuckDB SQL stating what the inventory jobs of ``plans.inventory`` return,
over the input tables registered as views under their names. Tests compare
each job with its statement."""

# Per page, the lowest good attempt (status 200 and JSON, any body for HTML).
ACCEPTED_CTE = """
WITH acc AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT resource, request_key, key_seq, page_no, attempt, url, link_header, body, fetched_at,
               row_number() OVER (PARTITION BY resource, request_key, page_no
                                  ORDER BY attempt, fetched_at, url) AS rn
        FROM api_pages
        WHERE status = 200 AND body IS NOT NULL AND (resource = 'launch_page' OR json_valid(body))
    ) WHERE rn = 1
)
"""

ACCEPTED_PAGES = ACCEPTED_CTE + "SELECT * FROM acc"

# Course records of the configured terms with their arrival order.
COURSES_CTE = ACCEPTED_CTE + """
, crec AS (
    SELECT key_seq, page_no, unnest(range(1, len(l) + 1)) AS pos, unnest(l) AS rec
    FROM (SELECT key_seq, page_no, json_extract(body, '$[*]') AS l FROM acc
          WHERE resource = 'courses' AND request_key IN ('5201', '5202', '5203', '5204'))
),
cflat AS (
    SELECT key_seq, page_no, pos,
           TRY_CAST(json_extract(rec, '$.id') AS BIGINT) AS canvas_id,
           json_extract_string(rec, '$.sis_course_id') AS sis_id,
           json_extract_string(rec, '$.name') AS name,
           TRY_CAST(json_extract(rec, '$.account_id') AS BIGINT) AS account_id,
           TRY_CAST(json_extract(rec, '$.enrollment_term_id') AS BIGINT) AS term_id,
           json_extract_string(rec, '$.created_at') AS created_at_text,
           json_extract_string(rec, '$.workflow_state') AS workflow_state,
           coalesce(TRY_CAST(json_extract(rec, '$.total_students') AS BIGINT), 0) AS total_students
    FROM crec
),
cur AS (
    SELECT canvas_id, sis_id, name, account_id, term_id,
           timezone('UTC', try_strptime(created_at_text, '%Y-%m-%dT%H:%M:%SZ')) AS created_at,
           workflow_state
    FROM (SELECT *, row_number() OVER (PARTITION BY canvas_id ORDER BY key_seq DESC, page_no DESC, pos DESC) AS rn
          FROM cflat WHERE total_students <> 0 AND canvas_id IS NOT NULL)
    WHERE rn = 1
)
"""

CURRENT_COURSES = COURSES_CTE + "SELECT * FROM cur"

TERM_TABLE = ACCEPTED_CTE + """
SELECT TRY_CAST(json_extract(body, '$.id') AS BIGINT) AS canvas_id,
       json_extract_string(body, '$.name') AS name,
       CAST(json_extract_string(body, '$.sis_term_id') AS INTEGER) AS sis_id,
       timezone('UTC', strptime(json_extract_string(body, '$.start_at'), '%Y-%m-%dT%H:%M:%SZ')) AS start_at,
       timezone('UTC', strptime(json_extract_string(body, '$.end_at'), '%Y-%m-%dT%H:%M:%SZ')) AS end_at
FROM acc WHERE resource = 'term' AND request_key IN ('5201', '5202', '5203', '5204')
"""

ACCOUNT_TABLE = COURSES_CTE + """
SELECT TRY_CAST(json_extract(body, '$.id') AS BIGINT) AS canvas_id,
       json_extract_string(body, '$.name') AS name,
       json_extract_string(body, '$.sis_account_id') AS sis_id
FROM acc
WHERE resource = 'account'
  AND request_key IN (SELECT CAST(account_id AS VARCHAR) FROM cur WHERE account_id IS NOT NULL)
"""

# Enrollment nodes of retained courses in arrival order.
NODES_CTE = COURSES_CTE + """
, nrec AS (
    SELECT request_key, key_seq, page_no, unnest(range(1, len(l) + 1)) AS pos, unnest(l) AS n
    FROM (SELECT request_key, key_seq, page_no,
                 json_extract(body, '$.data.course.enrollmentsConnection.nodes[*]') AS l
          FROM acc WHERE resource = 'enrollments'
            AND request_key IN (SELECT CAST(canvas_id AS VARCHAR) FROM cur))
),
nodes AS (
    SELECT key_seq, page_no, pos,
           TRY_CAST(json_extract_string(n, '$._id') AS BIGINT) AS canvas_id,
           TRY_CAST(json_extract_string(n, '$.course._id') AS BIGINT) AS course_id,
           TRY_CAST(json_extract_string(n, '$.section._id') AS BIGINT) AS course_section_id,
           json_extract_string(n, '$.section.name') AS section_name,
           TRY_CAST(json_extract_string(n, '$.user._id') AS BIGINT) AS user_id,
           json_extract_string(n, '$.state') AS workflow_state,
           json_extract_string(n, '$.type') AS role_type
    FROM nrec
),
sect AS (
    SELECT course_section_id AS canvas_id, section_name AS name
    FROM (SELECT *, row_number() OVER (PARTITION BY course_section_id
                                       ORDER BY key_seq DESC, page_no DESC, pos DESC) AS rn
          FROM nodes WHERE course_section_id IS NOT NULL)
    WHERE rn = 1
)
"""

ENROLLMENT_TABLE = NODES_CTE + """
SELECT canvas_id, course_id, course_section_id, user_id, workflow_state, role_type
FROM (SELECT *, row_number() OVER (PARTITION BY canvas_id ORDER BY key_seq DESC, page_no DESC, pos DESC) AS rn
      FROM nodes WHERE canvas_id IS NOT NULL)
WHERE rn = 1
"""

SECTION_TABLE = NODES_CTE + """
SELECT s.canvas_id, s.name, d.sis_source_id AS sis_id
FROM sect s LEFT JOIN section_dim d ON d.canvas_id = s.canvas_id
"""

WAREHOUSE_SECTION_LOOKUP = NODES_CTE + """
SELECT canvas_id, sis_source_id AS sis_id FROM section_dim
WHERE canvas_id IN (SELECT course_section_id FROM nodes WHERE course_section_id IS NOT NULL)
"""

# Activity records of available retained courses, one row per record.
USAGE_CTE = COURSES_CTE + """
, urec AS (
    SELECT request_key, unnest(json_extract(body, '$[*]')) AS r
    FROM acc WHERE resource = 'activity'
      AND request_key IN (SELECT CAST(canvas_id AS VARCHAR) FROM cur WHERE workflow_state = 'available')
),
urows AS (
    SELECT CAST(request_key AS BIGINT) AS course_id,
           CAST(try_strptime(json_extract_string(r, '$.date'), '%Y-%m-%d') AS DATE) AS date,
           TRY_CAST(json_extract(r, '$.views') AS INTEGER) AS views,
           TRY_CAST(json_extract(r, '$.participations') AS INTEGER) AS participations
    FROM urec
)
"""

COURSE_USAGE_TABLE = USAGE_CTE + "SELECT DISTINCT * FROM urows"

USAGE_DUPLICATE_REPORT = USAGE_CTE + """
SELECT course_id, date, views, participations, count(*) - 1 AS surplus
FROM urows GROUP BY ALL HAVING count(*) > 1
"""

# First 'published' event per course in newest-first audit order.
PUBLISH_CTE = COURSES_CTE + """
, arec AS (
    SELECT key_seq, page_no, unnest(range(1, len(l) + 1)) AS pos, unnest(l) AS e
    FROM (SELECT key_seq, page_no, json_extract(body, '$.events[*]') AS l FROM acc WHERE resource = 'audit')
),
pub AS (
    SELECT canvas_id, timezone('UTC', try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ')) AS published_at
    FROM (SELECT TRY_CAST(json_extract(e, '$.links.course') AS BIGINT) AS canvas_id,
                 json_extract_string(e, '$.created_at') AS created_at,
                 row_number() OVER (PARTITION BY TRY_CAST(json_extract(e, '$.links.course') AS BIGINT)
                                    ORDER BY page_no, pos, key_seq) AS rn
          FROM arec WHERE json_extract_string(e, '$.event_type') = 'published')
    WHERE rn = 1 AND canvas_id IS NOT NULL
),
carried AS (
    SELECT canvas_id, published_at AS carried_at FROM course_snapshot
    WHERE workflow_state = 'available' AND published_at IS NOT NULL
),
needing AS (
    SELECT canvas_id FROM cur WHERE workflow_state = 'available'
      AND canvas_id NOT IN (SELECT canvas_id FROM carried)
)
"""

LATEST_PUBLISH_EVENT = PUBLISH_CTE + "SELECT canvas_id, published_at FROM pub"

COURSES_NEEDING_PUBLISH_DATE = PUBLISH_CTE + "SELECT canvas_id FROM needing"

COURSE_PUBLISH_DATES = PUBLISH_CTE + """
SELECT c.canvas_id,
       coalesce(k.carried_at, CASE WHEN n.canvas_id IS NOT NULL THEN p.published_at END) AS published_at
FROM cur c
LEFT JOIN carried k ON k.canvas_id = c.canvas_id
LEFT JOIN needing n ON n.canvas_id = c.canvas_id
LEFT JOIN pub p ON p.canvas_id = c.canvas_id
"""

UNSTARTED_ENROLLMENT_REQUESTS = COURSES_CTE + """
SELECT canvas_id AS course_id FROM cur
WHERE CAST(canvas_id AS VARCHAR) NOT IN (SELECT request_key FROM acc WHERE resource = 'enrollments')
"""

ENROLLMENT_PAGING_PROGRESS = ACCEPTED_CTE + """
, e AS (
    SELECT request_key, page_no,
           json_extract_string(body, '$.data.course.enrollmentsConnection.pageInfo.endCursor') AS cursor,
           TRY_CAST(json_extract(body, '$.data.course.enrollmentsConnection.pageInfo.hasNextPage') AS BOOLEAN) AS has_next
    FROM acc WHERE resource = 'enrollments'
)
SELECT TRY_CAST(request_key AS BIGINT) AS course_id, count(*) AS pages_read, max(page_no) AS last_page_no,
       arg_max(cursor, page_no) AS last_cursor,
       coalesce(NOT arg_max(has_next, page_no), false) AS complete
FROM e GROUP BY request_key
"""

COURSE_STATE_CHANGES = COURSES_CTE + """
SELECT coalesce(c.canvas_id, s.canvas_id) AS canvas_id,
       CASE WHEN s.canvas_id IS NULL THEN 'new' WHEN c.canvas_id IS NULL THEN 'gone' ELSE 'changed' END AS change,
       s.workflow_state AS old_state, c.workflow_state AS new_state
FROM cur c FULL OUTER JOIN course_snapshot s ON c.canvas_id = s.canvas_id
WHERE s.canvas_id IS NULL OR c.canvas_id IS NULL
   OR c.workflow_state IS DISTINCT FROM s.workflow_state OR c.name IS DISTINCT FROM s.name
   OR c.account_id IS DISTINCT FROM s.account_id OR c.term_id IS DISTINCT FROM s.term_id
"""

COURSE_COLUMN_VIOLATIONS = """
SELECT canvas_id, rule FROM (
    SELECT canvas_id, 'canvas_id:not_null' AS rule FROM course_snapshot WHERE canvas_id IS NULL
    UNION ALL SELECT canvas_id, 'name:not_null' FROM course_snapshot WHERE name IS NULL
    UNION ALL SELECT canvas_id, 'account_id:not_null' FROM course_snapshot WHERE account_id IS NULL
    UNION ALL SELECT canvas_id, 'term_id:not_null' FROM course_snapshot WHERE term_id IS NULL
    UNION ALL SELECT canvas_id, 'workflow_state:not_null' FROM course_snapshot WHERE workflow_state IS NULL
    UNION ALL SELECT canvas_id, 'sis_id:length' FROM course_snapshot WHERE length(sis_id) > 256
    UNION ALL SELECT canvas_id, 'name:length' FROM course_snapshot WHERE length(name) > 256
    UNION ALL SELECT canvas_id, 'workflow_state:length' FROM course_snapshot WHERE length(workflow_state) > 25
    UNION ALL SELECT canvas_id, 'workflow_state:allowed' FROM course_snapshot
        WHERE workflow_state NOT IN ('available', 'unpublished', 'completed', 'deleted')
)
"""

SECTION_KEY_DUPLICATES = """
SELECT canvas_id, count(*) AS copies, count(DISTINCT sis_source_id) AS "values"
FROM section_dim GROUP BY canvas_id HAVING count(*) >= 2
"""

COURSE_CATALOG_LOAD = PUBLISH_CTE + """
SELECT c.canvas_id, c.sis_id, c.name, c.account_id, c.term_id, c.created_at,
       coalesce(k.carried_at, CASE WHEN n.canvas_id IS NOT NULL THEN p.published_at END) AS published_at,
       c.workflow_state
FROM cur c
LEFT JOIN carried k ON k.canvas_id = c.canvas_id
LEFT JOIN needing n ON n.canvas_id = c.canvas_id
LEFT JOIN pub p ON p.canvas_id = c.canvas_id
"""

STAGE_COUNTS = PUBLISH_CTE + """
, nrec AS (
    SELECT unnest(json_extract(body, '$.data.course.enrollmentsConnection.nodes[*]')) AS n
    FROM acc WHERE resource = 'enrollments' AND request_key IN (SELECT CAST(canvas_id AS VARCHAR) FROM cur)
),
urec AS (
    SELECT request_key, unnest(json_extract(body, '$[*]')) AS r
    FROM acc WHERE resource = 'activity'
      AND request_key IN (SELECT CAST(canvas_id AS VARCHAR) FROM cur WHERE workflow_state = 'available')
),
urows AS (
    SELECT CAST(request_key AS BIGINT) AS course_id,
           CAST(try_strptime(json_extract_string(r, '$.date'), '%Y-%m-%d') AS DATE) AS date,
           TRY_CAST(json_extract(r, '$.views') AS INTEGER) AS views,
           TRY_CAST(json_extract(r, '$.participations') AS INTEGER) AS participations
    FROM urec
),
dates AS (
    SELECT c.canvas_id,
           coalesce(k.carried_at, CASE WHEN n.canvas_id IS NOT NULL THEN p.published_at END) AS published_at
    FROM cur c
    LEFT JOIN carried k ON k.canvas_id = c.canvas_id
    LEFT JOIN needing n ON n.canvas_id = c.canvas_id
    LEFT JOIN pub p ON p.canvas_id = c.canvas_id
)
SELECT 'course_records' AS stage, count(*) AS rows FROM cflat
UNION ALL SELECT 'course_records_with_students', count(*) FROM cflat WHERE total_students <> 0
UNION ALL SELECT 'courses_retained', count(*) FROM cur
UNION ALL SELECT 'enrollment_nodes', count(*) FROM nrec
UNION ALL SELECT 'enrollments', count(DISTINCT TRY_CAST(json_extract_string(n, '$._id') AS BIGINT)) FROM nrec
UNION ALL SELECT 'sections', count(DISTINCT TRY_CAST(json_extract_string(n, '$.section._id') AS BIGINT)) FROM nrec
UNION ALL SELECT 'usage_records', count(*) FROM urows
UNION ALL SELECT 'usage_rows', count(*) FROM (SELECT DISTINCT * FROM urows)
UNION ALL SELECT 'courses_with_published_at', count(*) FROM dates WHERE published_at IS NOT NULL
"""

# Rule breaks of the six tables an inventory run would publish: column rules
# (not null, text length, allowed states, 32-bit ids), unique keys and foreign keys.
BUILT_TABLE_VIOLATIONS = NODES_CTE + """
, uraw AS (
    SELECT request_key, unnest(json_extract(body, '$[*]')) AS r
    FROM acc WHERE resource = 'activity'
      AND request_key IN (SELECT CAST(canvas_id AS VARCHAR) FROM cur WHERE workflow_state = 'available')
),
t_term AS (
    SELECT TRY_CAST(json_extract(body, '$.id') AS BIGINT) AS canvas_id, json_extract_string(body, '$.name') AS name
    FROM acc WHERE resource = 'term' AND request_key IN ('5201', '5202', '5203', '5204')
),
t_account AS (
    SELECT TRY_CAST(json_extract(body, '$.id') AS BIGINT) AS canvas_id, json_extract_string(body, '$.name') AS name,
           json_extract_string(body, '$.sis_account_id') AS sis_id
    FROM acc WHERE resource = 'account'
      AND request_key IN (SELECT CAST(account_id AS VARCHAR) FROM cur WHERE account_id IS NOT NULL)
),
t_section AS (
    SELECT s.canvas_id, s.name, d.sis_source_id AS sis_id FROM sect s LEFT JOIN section_dim d ON d.canvas_id = s.canvas_id
),
t_enrollment AS (
    SELECT canvas_id, course_id, course_section_id, workflow_state, role_type FROM (
        SELECT *, row_number() OVER (PARTITION BY canvas_id ORDER BY key_seq DESC, page_no DESC, pos DESC) AS rn
        FROM nodes WHERE canvas_id IS NOT NULL) WHERE rn = 1
),
t_usage AS (
    SELECT DISTINCT CAST(request_key AS BIGINT) AS course_id,
           CAST(try_strptime(json_extract_string(r, '$.date'), '%Y-%m-%d') AS DATE) AS date,
           TRY_CAST(json_extract(r, '$.views') AS INTEGER) AS views,
           TRY_CAST(json_extract(r, '$.participations') AS INTEGER) AS participations
    FROM uraw
),
lo_hi AS (SELECT -2147483648 AS lo, 2147483647 AS hi)
SELECT 'term' AS table_name, CAST(canvas_id AS VARCHAR) AS key_value, rule FROM (
    SELECT canvas_id, 'canvas_id:not_null' AS rule FROM t_term WHERE canvas_id IS NULL
    UNION ALL SELECT canvas_id, 'name:not_null' FROM t_term WHERE name IS NULL
    UNION ALL SELECT canvas_id, 'name:length' FROM t_term WHERE length(name) > 100
    UNION ALL SELECT canvas_id, 'canvas_id:range' FROM t_term, lo_hi WHERE canvas_id < lo OR canvas_id > hi)
UNION ALL
SELECT 'account', CAST(canvas_id AS VARCHAR), rule FROM (
    SELECT canvas_id, 'canvas_id:not_null' AS rule FROM t_account WHERE canvas_id IS NULL
    UNION ALL SELECT canvas_id, 'name:not_null' FROM t_account WHERE name IS NULL
    UNION ALL SELECT canvas_id, 'name:length' FROM t_account WHERE length(name) > 100
    UNION ALL SELECT canvas_id, 'sis_id:length' FROM t_account WHERE length(sis_id) > 256
    UNION ALL SELECT canvas_id, 'canvas_id:range' FROM t_account, lo_hi WHERE canvas_id < lo OR canvas_id > hi)
UNION ALL
SELECT 'course_section', CAST(canvas_id AS VARCHAR), rule FROM (
    SELECT canvas_id, 'canvas_id:not_null' AS rule FROM t_section WHERE canvas_id IS NULL
    UNION ALL SELECT canvas_id, 'sis_id:length' FROM t_section WHERE length(sis_id) > 256
    UNION ALL SELECT canvas_id, 'name:length' FROM t_section WHERE length(name) > 200
    UNION ALL SELECT canvas_id, 'canvas_id:range' FROM t_section, lo_hi WHERE canvas_id < lo OR canvas_id > hi)
UNION ALL
SELECT 'course', CAST(canvas_id AS VARCHAR), rule FROM (
    SELECT canvas_id, 'canvas_id:not_null' AS rule FROM cur WHERE canvas_id IS NULL
    UNION ALL SELECT canvas_id, 'name:not_null' FROM cur WHERE name IS NULL
    UNION ALL SELECT canvas_id, 'account_id:not_null' FROM cur WHERE account_id IS NULL
    UNION ALL SELECT canvas_id, 'term_id:not_null' FROM cur WHERE term_id IS NULL
    UNION ALL SELECT canvas_id, 'workflow_state:not_null' FROM cur WHERE workflow_state IS NULL
    UNION ALL SELECT canvas_id, 'sis_id:length' FROM cur WHERE length(sis_id) > 256
    UNION ALL SELECT canvas_id, 'name:length' FROM cur WHERE length(name) > 256
    UNION ALL SELECT canvas_id, 'workflow_state:length' FROM cur WHERE length(workflow_state) > 25
    UNION ALL SELECT canvas_id, 'workflow_state:allowed' FROM cur
        WHERE workflow_state NOT IN ('available', 'unpublished', 'completed', 'deleted')
    UNION ALL SELECT canvas_id, 'canvas_id:range' FROM cur, lo_hi WHERE canvas_id < lo OR canvas_id > hi
    UNION ALL SELECT canvas_id, 'account_id:range' FROM cur, lo_hi WHERE account_id < lo OR account_id > hi
    UNION ALL SELECT canvas_id, 'term_id:range' FROM cur, lo_hi WHERE term_id < lo OR term_id > hi)
UNION ALL
SELECT 'enrollment', CAST(canvas_id AS VARCHAR), rule FROM (
    SELECT canvas_id, 'canvas_id:not_null' AS rule FROM t_enrollment WHERE canvas_id IS NULL
    UNION ALL SELECT canvas_id, 'workflow_state:length' FROM t_enrollment WHERE length(workflow_state) > 25
    UNION ALL SELECT canvas_id, 'role_type:length' FROM t_enrollment WHERE length(role_type) > 25
    UNION ALL SELECT canvas_id, 'canvas_id:range' FROM t_enrollment, lo_hi WHERE canvas_id < lo OR canvas_id > hi
    UNION ALL SELECT canvas_id, 'course_id:range' FROM t_enrollment, lo_hi WHERE course_id < lo OR course_id > hi
    UNION ALL SELECT canvas_id, 'course_section_id:range' FROM t_enrollment, lo_hi
        WHERE course_section_id < lo OR course_section_id > hi)
UNION ALL
SELECT 'canvas_course_usage', CAST(course_id AS VARCHAR), rule FROM (
    SELECT course_id, 'course_id:not_null' AS rule FROM t_usage WHERE course_id IS NULL
    UNION ALL SELECT course_id, 'course_id:range' FROM t_usage, lo_hi WHERE course_id < lo OR course_id > hi)
UNION ALL SELECT 'term', CAST(canvas_id AS VARCHAR), 'canvas_id:unique' FROM t_term WHERE canvas_id IS NOT NULL GROUP BY canvas_id HAVING count(*) >= 2
UNION ALL SELECT 'term', name, 'name:unique' FROM t_term WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
UNION ALL SELECT 'account', CAST(canvas_id AS VARCHAR), 'canvas_id:unique' FROM t_account WHERE canvas_id IS NOT NULL GROUP BY canvas_id HAVING count(*) >= 2
UNION ALL SELECT 'account', name, 'name:unique' FROM t_account WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
UNION ALL SELECT 'account', sis_id, 'sis_id:unique' FROM t_account WHERE sis_id IS NOT NULL GROUP BY sis_id HAVING count(*) >= 2
UNION ALL SELECT 'course', CAST(canvas_id AS VARCHAR), 'canvas_id:unique' FROM cur WHERE canvas_id IS NOT NULL GROUP BY canvas_id HAVING count(*) >= 2
UNION ALL SELECT 'course_section', CAST(canvas_id AS VARCHAR), 'canvas_id:unique' FROM t_section WHERE canvas_id IS NOT NULL GROUP BY canvas_id HAVING count(*) >= 2
UNION ALL SELECT 'enrollment', CAST(canvas_id AS VARCHAR), 'canvas_id:unique' FROM t_enrollment WHERE canvas_id IS NOT NULL GROUP BY canvas_id HAVING count(*) >= 2
UNION ALL SELECT 'course', CAST(canvas_id AS VARCHAR), 'term_id:foreign_key' FROM cur
    WHERE term_id IS NOT NULL AND term_id NOT IN (SELECT canvas_id FROM t_term WHERE canvas_id IS NOT NULL)
UNION ALL SELECT 'course', CAST(canvas_id AS VARCHAR), 'account_id:foreign_key' FROM cur
    WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT canvas_id FROM t_account WHERE canvas_id IS NOT NULL)
UNION ALL SELECT 'enrollment', CAST(canvas_id AS VARCHAR), 'course_id:foreign_key' FROM t_enrollment
    WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT canvas_id FROM cur WHERE canvas_id IS NOT NULL)
UNION ALL SELECT 'enrollment', CAST(canvas_id AS VARCHAR), 'course_section_id:foreign_key' FROM t_enrollment
    WHERE course_section_id IS NOT NULL AND course_section_id NOT IN (SELECT canvas_id FROM t_section WHERE canvas_id IS NOT NULL)
UNION ALL SELECT 'canvas_course_usage', CAST(course_id AS VARCHAR), 'course_id:foreign_key' FROM t_usage
    WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT canvas_id FROM cur WHERE canvas_id IS NOT NULL)
"""
