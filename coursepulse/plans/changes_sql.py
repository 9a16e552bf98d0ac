"""DuckDB SQL stating what the key changes of the jobs on ``plans.changes`` do, over
the input tables registered as views under their names. Tests compare each job with
its statement."""

from coursepulse.plans.inventory_sql import NODES_CTE, USAGE_CTE, COURSES_CTE
from coursepulse.plans.placements_sql import TOOLS_CTE

COURSE_DELETE_CASCADE = NODES_CTE + USAGE_CTE[len(COURSES_CTE):] + """
, c AS (
    SELECT *, coalesce(term_id = 5201, false) OR coalesce(account_id = 10002, false) OR canvas_id IN (300008, 300009) AS deleted FROM cur
),
e AS (
    SELECT course_id, course_section_id FROM (
        SELECT *, row_number() OVER (PARTITION BY canvas_id ORDER BY key_seq DESC, page_no DESC, pos DESC) AS rn
        FROM nodes WHERE canvas_id IS NOT NULL)
    WHERE rn = 1
),
u AS (SELECT DISTINCT * FROM urows)
SELECT canvas_id, deleted,
       CASE WHEN deleted THEN NULL WHEN canvas_id = 287654 THEN 987654 ELSE canvas_id END AS new_canvas_id,
       CASE WHEN deleted THEN NULL WHEN term_id = 5202 THEN 6202 ELSE term_id END AS new_term_id,
       CASE WHEN deleted THEN NULL WHEN account_id = 10001 THEN 91001 ELSE account_id END AS new_account_id,
       (SELECT count(*) FROM e WHERE e.course_id = c.canvas_id AND (c.deleted OR e.course_section_id = 900000000)) AS enrollments_deleted,
       (SELECT count(*) FROM u WHERE u.course_id = c.canvas_id AND c.deleted) AS usage_deleted
FROM c
"""

# Requests one after the other: none of them touches the tool type of another.
TOOL_TYPE_CHANGES = TOOLS_CTE + """
, asked AS (
    SELECT * FROM (VALUES (1, 120544, 'delete'), (2, 77002, 'delete'), (3, 4411, 'with placements'), (4, 31877, 'renumber'),
                          (5, 999999, 'delete')) v(request, tool_id, kind)
),
found AS (
    SELECT a.*, tool_id IN (SELECT canvas_id FROM tool_type) AS known,
           EXISTS (SELECT 1 FROM tool_type WHERE canvas_id = 52017) AS taken,
           (SELECT count(*) FROM placed p WHERE p.placement_type_id = a.tool_id) AS n,
           (SELECT count(*) FROM meetings m JOIN placed p ON p.id = m.lti_placement_id WHERE p.placement_type_id = a.tool_id) AS m
    FROM asked a
),
judged AS (
    SELECT *, CASE WHEN NOT known THEN 'unknown'
                   WHEN kind = 'renumber' THEN CASE WHEN taken THEN 'refused' ELSE 'updated' END
                   WHEN kind = 'delete' AND n > 0 THEN 'refused' ELSE 'deleted' END AS outcome
    FROM found
)
SELECT request, tool_id, outcome, CASE WHEN outcome IN ('deleted', 'updated') THEN n ELSE 0 END AS placements,
       CASE WHEN outcome = 'deleted' THEN m ELSE 0 END AS meetings
FROM judged
"""
