"""DuckDB SQL stating what the jobs of ``plans.rosters`` return, over the input
tables registered as views under their names. Tests compare each job with its
statement."""

from coursepulse.plans.inventory_sql import NODES_CTE

# Accepted pages read again later, and their enrollment nodes.
_ROSTER = """
racc AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY resource, request_key, page_no ORDER BY attempt, fetched_at, url) AS rn
        FROM roster_pages WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND resource = 'enrollments')
    WHERE rn = 1
),
rrec AS (
    SELECT request_key, page_no, unnest(range(1, len(l) + 1)) AS pos, unnest(l) AS n
    FROM (SELECT request_key, page_no, json_extract(body, '$.data.course.enrollmentsConnection.nodes[*]') AS l FROM racc)
),
rnodes AS (
    SELECT request_key, page_no, pos,
           TRY_CAST(json_extract_string(n, '$._id') AS BIGINT) AS canvas_id,
           TRY_CAST(json_extract_string(n, '$.course._id') AS BIGINT) AS course_id,
           TRY_CAST(json_extract_string(n, '$.section._id') AS BIGINT) AS course_section_id,
           TRY_CAST(json_extract_string(n, '$.user._id') AS BIGINT) AS user_id,
           json_extract_string(n, '$.state') AS workflow_state,
           json_extract_string(n, '$.type') AS role_type
    FROM rrec
)
"""

ENROLLMENT_SECTION_MOVES = "WITH" + _ROSTER + """
, seen AS (
    SELECT request_key, canvas_id, page_no, course_section_id FROM (
        SELECT *, row_number() OVER (PARTITION BY request_key, canvas_id, page_no ORDER BY pos DESC) AS rn
        FROM rnodes WHERE canvas_id IS NOT NULL)
    WHERE rn = 1
),
steps AS (
    SELECT TRY_CAST(request_key AS BIGINT) AS course_id, canvas_id,
           lag(page_no) OVER w AS from_page, page_no AS to_page,
           lag(course_section_id) OVER w AS from_section_id, course_section_id AS to_section_id
    FROM seen WINDOW w AS (PARTITION BY request_key, canvas_id ORDER BY page_no)
)
SELECT * FROM steps WHERE from_page IS NOT NULL AND from_section_id IS DISTINCT FROM to_section_id
"""

ENROLLMENT_REFRESH_LOAD = NODES_CTE + "," + _ROSTER + """
, listed AS (
    SELECT request_key, CAST(request_key AS BIGINT) AS course_id
    FROM (SELECT request_key, page_no,
                 json_extract_string(body, '$.data.course.enrollmentsConnection.pageInfo.hasNextPage') AS more FROM racc)
    WHERE request_key IN (SELECT CAST(canvas_id AS VARCHAR) FROM cur)
    GROUP BY request_key HAVING count(*) = max(page_no) AND min(page_no) = 1 AND arg_max(more, page_no) = 'false'
),
own AS (
    SELECT * FROM (
        SELECT r.*, l.course_id AS listing, row_number() OVER (PARTITION BY r.request_key, canvas_id ORDER BY page_no DESC, pos DESC) AS rn
        FROM rnodes r JOIN listed l ON l.request_key = r.request_key WHERE canvas_id IS NOT NULL)
    WHERE rn = 1
),
fresh AS (
    SELECT canvas_id, course_id, course_section_id, user_id, workflow_state, role_type FROM (
        SELECT * EXCLUDE (rn), row_number() OVER (PARTITION BY canvas_id ORDER BY course_id DESC, listing DESC) AS rn FROM own)
    WHERE rn = 1
),
stored AS (
    SELECT canvas_id, course_id, course_section_id, user_id, workflow_state, role_type FROM (
        SELECT *, row_number() OVER (PARTITION BY canvas_id ORDER BY key_seq DESC, page_no DESC, pos DESC) AS rn
        FROM nodes WHERE canvas_id IS NOT NULL)
    WHERE rn = 1
)
SELECT * FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.course_id = s.course_id)
  AND NOT EXISTS (SELECT 1 FROM fresh f WHERE f.canvas_id = s.canvas_id)
UNION ALL SELECT * FROM fresh
"""
