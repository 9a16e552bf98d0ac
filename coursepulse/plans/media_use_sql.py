"""DuckDB SQL stating what the jobs of ``plans.media_use`` and the later media loads
return, over the input tables registered as views under their names. Tests compare
each job with its statement."""

from coursepulse.plans.events_sql import MEDIA_STARTS_CTE
from coursepulse.plans.inventory_sql import NODES_CTE
from coursepulse.plans.media_sql import OBJECTS_CTE

_STARTS = MEDIA_STARTS_CTE.replace("WITH cand AS", ", cand AS")
_APPS = """ed_app IN ('https://media.campus.example.edu/caliper/info/app/VideoEdApp',
                     'https://4417-2.video.partner.example.com/caliper/info/app/VideoEdApp') AND type = 'MediaEvent'"""

MEDIA_PLAY_SUMMARY = OBJECTS_CTE + f"""
, plays AS (
    SELECT regexp_replace(CASE WHEN json_valid(event) THEN json_extract_string(event, '$.object.id') END, '^.*/', '', 's') AS id,
           CASE WHEN json_valid(event) THEN json_extract_string(event, '$.actor.id') END AS actor, event_time
    FROM caliper_events WHERE {_APPS} AND action = 'Started'
)
SELECT e.id, e.name, e.created_at, count(p.id) AS starts, count(DISTINCT p.actor) AS viewers, max(p.event_time) AS last_start
FROM entries e LEFT JOIN plays p ON p.id = e.id
GROUP BY e.id, e.name, e.created_at
"""

MEDIA_VIEWING_SESSIONS = f"""
WITH used AS (
    SELECT * FROM (
        SELECT event_time, action,
               CASE WHEN json_valid(event) THEN json_extract_string(event, '$.actor.id') END AS actor,
               CASE WHEN json_valid(event) THEN json_extract_string(event, '$.object.id') END AS medium
        FROM (SELECT DISTINCT * FROM caliper_events WHERE {_APPS}))
    WHERE actor IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN event_time <= lag(event_time) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM used WINDOW w AS (PARTITION BY actor ORDER BY event_time)
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY actor ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT actor, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(DISTINCT medium) AS media, count(*) FILTER (WHERE action = 'Started') AS starts
FROM numbered GROUP BY actor, session
"""

STUDENT_MEDIA_REACH = NODES_CTE + _STARTS + """
, students AS (
    SELECT DISTINCT course_id, user_id FROM (
        SELECT *, row_number() OVER (PARTITION BY canvas_id ORDER BY key_seq DESC, page_no DESC, pos DESC) AS rn
        FROM nodes WHERE canvas_id IS NOT NULL)
    WHERE rn = 1 AND role_type = 'StudentEnrollment' AND workflow_state = 'active' AND course_id IS NOT NULL AND user_id IS NOT NULL
)
SELECT s.course_id, count(DISTINCT s.user_id) AS students, count(DISTINCT s.user_id) FILTER (WHERE m.actor IS NOT NULL) AS reached,
       count(m.actor) AS starts, count(DISTINCT s.user_id) FILTER (WHERE m.actor IS NOT NULL) / count(DISTINCT s.user_id) AS share
FROM students s LEFT JOIN starts m ON m.course_id = s.course_id AND m.actor = 'urn:lms:user:' || s.user_id
GROUP BY s.course_id
"""

HOURLY_MEDIA_BACKFILL = MEDIA_STARTS_CTE + """
, hours AS (
    SELECT strftime(h, '%Y-%m-%d %H') AS label
    FROM range(TIMESTAMP '2025-09-15 00:00:00', TIMESTAMP '2025-09-29 00:00:00', INTERVAL 1 HOUR) t(h)
)
SELECT event_hour_utc, course_id, event_time_utc_latest, event_count, false AS recounted FROM hourly_loaded
WHERE event_hour_utc IS NULL OR event_hour_utc NOT IN (SELECT label FROM hours)
UNION ALL
SELECT strftime(timezone('UTC', event_time), '%Y-%m-%d %H'), course_id, max(event_time), count(*), true
FROM starts
WHERE course_id IS NOT NULL
  AND event_time >= TIMESTAMPTZ '2025-09-15 00:00:00+00' AND event_time < TIMESTAMPTZ '2025-09-29 00:00:00+00'
GROUP BY 1, 2
"""

# The first run's mark is the latest start it stored, or the one stored before it.
MEDIA_USAGE_LOAD_SECOND_RUN = MEDIA_STARTS_CTE + """
, loaded AS (SELECT coalesce(max(event_time_utc_latest), TIMESTAMPTZ '2020-03-01 00:00:00+00') AS m FROM hourly_loaded),
mark AS (
    SELECT greatest(m, coalesce((SELECT max(event_time) FROM starts
                                 WHERE course_id IS NOT NULL AND event_time < TIMESTAMPTZ '2025-12-19 00:00:00+00'), m)) AS m
    FROM loaded
)
SELECT strftime(timezone('UTC', event_time), '%Y-%m-%d %H') AS event_hour_utc, course_id,
       max(event_time) AS event_time_utc_latest, count(*) AS event_count
FROM starts, mark
WHERE course_id IS NOT NULL AND event_time > mark.m AND event_time < TIMESTAMPTZ '2025-12-20 00:00:00+00'
GROUP BY 1, 2
"""
