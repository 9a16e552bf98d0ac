"""DuckDB SQL stating what the request list of ``plans.gathering`` returns, over the
input tables registered as views under their names. Tests compare the job with it."""

from coursepulse.plans.inventory_sql import ACCEPTED_CTE, PUBLISH_CTE
from coursepulse.plans.placements_sql import MISSING_MEETING_PAGES, TOOLS_CTE
from coursepulse.plans.runs_sql import NEXT_PAGE_LINKS, RETRY_BACKLOG

NEXT_GATHERING_REQUESTS = PUBLISH_CTE + TOOLS_CTE.replace(ACCEPTED_CTE, "") + f"""
, links AS ({NEXT_PAGE_LINKS}),
backlog AS ({RETRY_BACKLOG}),
absent AS ({MISSING_MEETING_PAGES}),
zoom AS (SELECT CAST(course_id AS VARCHAR) || ':' || tab_id AS k FROM placed WHERE upper(label) = 'ZOOM'),
wanted(resource, request_key) AS (
    SELECT r, k FROM (VALUES ('term'), ('courses')) a(r), (VALUES ('5201'), ('5202'), ('5203'), ('5204')) b(k)
    UNION SELECT 'account', CAST(account_id AS VARCHAR) FROM cur WHERE account_id IS NOT NULL
    UNION SELECT 'enrollments', CAST(canvas_id AS VARCHAR) FROM cur
    UNION SELECT 'activity', CAST(canvas_id AS VARCHAR) FROM cur WHERE workflow_state = 'available'
    UNION SELECT 'audit', CAST(canvas_id AS VARCHAR) FROM needing
    UNION SELECT 'tabs', CAST(course_id AS VARCHAR) FROM tools
    UNION SELECT r, k FROM zoom, (VALUES ('launch_page'), ('meetings')) a(r) WHERE k IS NOT NULL
    UNION SELECT resource, request_key FROM api_pages WHERE resource IN ('tool_courses', 'media')
),
cursors AS (
    SELECT request_key, page_no,
           json_extract_string(body, '$.data.course.enrollmentsConnection.pageInfo.endCursor') AS at_cursor,
           json_extract_string(body, '$.data.course.enrollmentsConnection.pageInfo.hasNextPage') = 'true' AS more
    FROM acc WHERE resource = 'enrollments'
),
after_page AS (
    SELECT resource, request_key, page_no + 1 AS page_no, next_url AS continue_at,
           next_url IS NOT NULL AND NOT (resource = 'audit' AND request_key IN (
               SELECT request_key FROM acc WHERE resource = 'audit'
               AND list_contains(json_extract_string(body, '$.events[*].event_type'), 'published'))) AS more
    FROM links
    UNION ALL SELECT 'enrollments', request_key, page_no + 1, at_cursor, more FROM cursors
),
requests AS (
    SELECT resource, request_key, 1 AS page_no, 'first' AS reason FROM wanted
    WHERE (resource, request_key) NOT IN (SELECT (resource, request_key) FROM api_pages)
    UNION SELECT resource, request_key, page_no, 'retry' FROM backlog
    WHERE state = 'retry' AND (resource, request_key) IN (SELECT (resource, request_key) FROM wanted)
    UNION SELECT resource, request_key, page_no, 'next'
    FROM (SELECT resource, request_key, page_no FROM after_page WHERE more
          UNION SELECT 'meetings', request_key, page_no FROM absent)
    WHERE (resource, request_key) IN (SELECT (resource, request_key) FROM wanted)
      AND (resource, request_key, page_no) NOT IN (SELECT (resource, request_key, page_no) FROM api_pages)
)
SELECT r.resource, r.request_key, r.page_no, r.reason, a.continue_at
FROM requests r LEFT JOIN after_page a USING (resource, request_key, page_no)
"""
