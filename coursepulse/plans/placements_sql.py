"""DuckDB SQL stating what the placement jobs of ``plans.placements`` return,
over the input tables registered as views under their names. Tests compare
each job with its statement."""

from coursepulse.plans.inventory_sql import ACCEPTED_CTE

# Surveyed courses, their tabs, and the kept (visible, supported) tool tabs.
TOOLS_CTE = ACCEPTED_CTE + """
, trec AS (
    SELECT request_key, key_seq, page_no, unnest(range(1, len(l) + 1)) AS pos, unnest(l) AS r
    FROM (SELECT request_key, key_seq, page_no, json_extract(body, '$[*]') AS l FROM acc WHERE resource = 'tool_courses')
),
tc AS (
    SELECT request_key, key_seq, page_no, pos,
           TRY_CAST(json_extract(r, '$.id') AS BIGINT) AS course_id,
           TRY_CAST(json_extract(r, '$.account_id') AS BIGINT) AS account_id,
           json_extract_string(r, '$.name') AS name,
           TRY_CAST(json_extract(r, '$.term_id') AS BIGINT) AS term_id,
           json_type(r, '$.published') = 'BOOLEAN' AND json_extract_string(r, '$.published') = 'true' AS published
    FROM trec
),
listed AS (
    SELECT *, 0 AS grp FROM tc
    WHERE request_key IN ('term:5202', 'term:5203') AND coalesce(published, false)
      AND term_id IN (5202, 5203) AND course_id IS NOT NULL
),
extras AS (
    SELECT *, 1 AS grp FROM tc
    WHERE starts_with(request_key, 'course:') AND course_id IS NOT NULL
      AND course_id NOT IN (SELECT course_id FROM listed)
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY grp, key_seq, page_no, pos) AS rn
        FROM (SELECT * FROM listed UNION ALL SELECT * FROM extras))
    WHERE rn = 1
),
tools AS (
    SELECT course_id, account_id, name,
           CAST(row_number() OVER (ORDER BY grp, key_seq, page_no, pos) AS INTEGER) AS course_order
    FROM firsts
),
tabrec AS (
    SELECT CAST(request_key AS BIGINT) AS course_id, page_no, unnest(range(1, len(l) + 1)) AS pos, unnest(l) AS t
    FROM (SELECT request_key, page_no, json_extract(body, '$[*]') AS l FROM acc
          WHERE resource = 'tabs' AND request_key IN (SELECT CAST(course_id AS VARCHAR) FROM tools))
),
tabs AS (
    SELECT course_id, page_no, pos,
           json_extract_string(t, '$.id') AS tab_id,
           json_extract_string(t, '$.label') AS label,
           CASE WHEN regexp_full_match(string_split(json_extract_string(t, '$.id'), '_')[-1], '[0-9]+')
                THEN TRY_CAST(string_split(json_extract_string(t, '$.id'), '_')[-1] AS BIGINT) END AS tool_id,
           list_contains(json_keys(t), 'hidden') AS has_hidden,
           coalesce(json_extract_string(t, '$.hidden'), 'null') AS hidden_value
    FROM tabrec
),
placed AS (
    SELECT row_number() OVER (ORDER BY c.course_order, t.page_no, t.pos) AS id,
           t.course_id, c.account_id, c.name AS course_name, t.tool_id AS placement_type_id,
           t.tab_id, t.label
    FROM tabs t JOIN tools c ON c.course_id = t.course_id
    WHERE NOT t.has_hidden AND t.tool_id IN (SELECT canvas_id FROM tool_type)
),
mrec AS (
    SELECT p.id AS lti_placement_id, a.page_no, unnest(range(1, len(l) + 1)) AS pos, unnest(l) AS m
    FROM (SELECT request_key, page_no, json_extract(body, '$.result.list[*]') AS l FROM acc WHERE resource = 'meetings') a
    JOIN placed p ON a.request_key = CAST(p.course_id AS VARCHAR) || ':' || p.tab_id
    WHERE upper(p.label) = 'ZOOM'
),
meetings AS (
    SELECT row_number() OVER (ORDER BY lti_placement_id, page_no, pos) - 1 AS id, lti_placement_id,
           json_extract_string(m, '$.meetingId') AS meeting_id,
           json_extract_string(m, '$.hostId') AS host_id,
           timezone('America/New_York', try_strptime(json_extract_string(m, '$.startTime'), '%Y-%m-%d %H:%M:%S')) AS start_time,
           TRY_CAST(json_extract(m, '$.status') AS INTEGER) AS status
    FROM mrec
)
"""

COURSE_TOOL_SET = TOOLS_CTE + "SELECT * FROM tools"

LTI_PLACEMENTS = TOOLS_CTE + "SELECT id, course_id, account_id, course_name, placement_type_id FROM placed"

ZOOM_MEETINGS = TOOLS_CTE + "SELECT * FROM meetings"

HIDDEN_TOOL_TABS = TOOLS_CTE + """
SELECT tool_id AS placement_type_id, hidden_value, count(*) AS tabs
FROM tabs WHERE has_hidden AND tool_id IN (SELECT canvas_id FROM tool_type)
GROUP BY 1, 2
"""

UNSUPPORTED_TOOL_TABS = TOOLS_CTE + """
SELECT tool_id, count(*) AS tabs, count(DISTINCT course_id) AS courses
FROM tabs WHERE tool_id IS NOT NULL AND tool_id NOT IN (SELECT canvas_id FROM tool_type)
GROUP BY 1
"""

PLACEMENTS_BY_ACCOUNT_TOOL = TOOLS_CTE + """
SELECT p.account_id, p.placement_type_id, t.des, t.rpt_group_nm,
       count(DISTINCT p.course_id) AS courses, count(*) AS placements
FROM placed p LEFT JOIN tool_type t ON t.canvas_id = p.placement_type_id
GROUP BY 1, 2, 3, 4
"""

MEETINGS_PER_PLACEMENT_MONTH = TOOLS_CTE + """
SELECT lti_placement_id, strftime(timezone('America/New_York', start_time), '%Y-%m') AS month,
       count(*) AS meetings, count(DISTINCT host_id) AS hosts
FROM meetings GROUP BY 1, 2
"""

MISSING_MEETING_PAGES = ACCEPTED_CTE + """
, firstres AS (
    SELECT request_key, total, size FROM (
        SELECT request_key,
               TRY_CAST(json_extract(body, '$.result.total') AS BIGINT) AS total,
               TRY_CAST(json_extract(body, '$.result.pageSize') AS BIGINT) AS size,
               row_number() OVER (PARTITION BY request_key ORDER BY page_no) AS rn
        FROM acc WHERE resource = 'meetings' AND json_type(body, '$.result') = 'OBJECT')
    WHERE rn = 1
),
expected AS (
    SELECT request_key, CAST(unnest(range(1, CAST(ceil(total / size) AS BIGINT) + 1)) AS INTEGER) AS page_no
    FROM firstres WHERE total > 0 AND size > 0
)
SELECT request_key, page_no FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM acc a WHERE a.resource = 'meetings' AND a.request_key = e.request_key
                  AND a.page_no = e.page_no)
"""

LAUNCH_SCRIPT_VALUES = ACCEPTED_CTE + """
SELECT request_key,
       CASE WHEN regexp_matches(body, 'scid[^\\n\\r]*"[^\\n\\r]*"')
            THEN regexp_extract(body, 'scid[^\\n\\r]*"([^\\n\\r]*)"', 1) END AS value
FROM acc WHERE resource = 'launch_page'
"""
