"""DuckDB SQL stating what the media-start jobs of ``plans.events`` return,
over the input tables registered as views under their names. Tests compare
each job with its statement."""

# Qualifying media starts: accepted apps, exact type and action, and a course
# id that is ASCII digits after trimming white space (JSON string or number).
MEDIA_STARTS_CTE = r"""
WITH cand AS (
    SELECT event_time, event,
           CASE WHEN json_valid(event)
                THEN json_extract_string(event, '$.object.extensions."kaf:course_id"') END AS raw,
           CASE WHEN json_valid(event) THEN json_extract_string(event, '$.actor.id') END AS actor,
           CASE WHEN json_valid(event) THEN json_extract_string(event, '$.id') END AS event_id
    FROM caliper_events
    WHERE ed_app IN ('https://media.campus.example.edu/caliper/info/app/VideoEdApp',
                     'https://4417-2.video.partner.example.com/caliper/info/app/VideoEdApp')
      AND type = 'MediaEvent' AND action = 'Started'
),
starts AS (
    SELECT event_time, event_id, actor,
           TRY_CAST(regexp_extract(raw, '[0-9]+') AS BIGINT) AS course_id
    FROM cand
    WHERE regexp_full_match(raw, '\s*[0-9]+\s*')
)
"""

MEDIA_START_EVENTS = MEDIA_STARTS_CTE + """
SELECT event_time, course_id, actor FROM starts WHERE course_id IS NOT NULL
"""

HOURLY_MEDIA_STARTS = MEDIA_STARTS_CTE + """
SELECT strftime(timezone('UTC', event_time), '%Y-%m-%d %H') AS event_hour_utc, course_id,
       max(event_time) AS event_time_utc_latest, count(*) AS event_count
FROM starts
WHERE course_id IS NOT NULL
  AND event_time > TIMESTAMPTZ '2020-03-01 00:00:00+00'
  AND event_time < TIMESTAMPTZ '2025-12-19 00:00:00+00'
GROUP BY 1, 2
"""

HOURLY_MEDIA_STARTS_DISTINCT_EVENTS = MEDIA_STARTS_CTE + """
SELECT strftime(timezone('UTC', event_time), '%Y-%m-%d %H') AS event_hour_utc, course_id,
       max(event_time) AS event_time_utc_latest,
       count(DISTINCT event_id) + count(*) FILTER (WHERE event_id IS NULL) AS event_count
FROM starts
WHERE course_id IS NOT NULL
  AND event_time > TIMESTAMPTZ '2020-03-01 00:00:00+00'
  AND event_time < TIMESTAMPTZ '2025-12-19 00:00:00+00'
GROUP BY 1, 2
"""

HOURLY_MEDIA_STARTS_INCREMENTAL = MEDIA_STARTS_CTE + """
, mark AS (
    SELECT coalesce(max(event_time_utc_latest), TIMESTAMPTZ '2020-03-01 00:00:00+00') AS m FROM hourly_loaded
)
SELECT strftime(timezone('UTC', event_time), '%Y-%m-%d %H') AS event_hour_utc, course_id,
       max(event_time) AS event_time_utc_latest, count(*) AS event_count
FROM starts, mark
WHERE course_id IS NOT NULL
  AND event_time > mark.m
  AND event_time < TIMESTAMPTZ '2025-12-19 00:00:00+00'
GROUP BY 1, 2
"""

EVENTS_BEHIND_MARK = MEDIA_STARTS_CTE + """
, mark AS (
    SELECT coalesce(max(event_time_utc_latest), TIMESTAMPTZ '2020-03-01 00:00:00+00') AS m FROM hourly_loaded
),
g AS (
    SELECT strftime(timezone('UTC', event_time), '%Y-%m-%d %H') AS event_hour_utc, course_id,
           count(*) AS events, max(event_time) AS latest
    FROM starts, mark
    WHERE course_id IS NOT NULL AND event_time <= mark.m
    GROUP BY 1, 2
)
SELECT * FROM g
WHERE NOT EXISTS (SELECT 1 FROM hourly_loaded h
                  WHERE h.event_hour_utc = g.event_hour_utc AND h.course_id = g.course_id)
"""

DAILY_MEDIA_STARTS = MEDIA_STARTS_CTE + """
SELECT course_id, CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS starts,
       min(event_time) AS first_start, max(event_time) AS last_start
FROM starts WHERE course_id IS NOT NULL
GROUP BY 1, 2
"""

DAILY_DISTINCT_VIEWERS = MEDIA_STARTS_CTE + """
SELECT course_id, CAST(timezone('UTC', event_time) AS DATE) AS day,
       count(DISTINCT actor) AS viewers, count(*) AS starts
FROM starts WHERE course_id IS NOT NULL AND actor IS NOT NULL
GROUP BY 1, 2
"""

WEEKLY_TOP_COURSES_BY_STARTS = MEDIA_STARTS_CTE + """
, c AS (
    SELECT CAST(date_trunc('week', CAST(timezone('UTC', event_time) AS DATE)) AS DATE) AS week_start,
           course_id, count(*) AS starts
    FROM starts WHERE course_id IS NOT NULL
    GROUP BY 1, 2
),
r AS (
    SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY starts DESC, course_id) AS INTEGER) AS rank,
           course_id, starts
    FROM c
)
SELECT * FROM r WHERE rank <= 10
"""

MEDIA_START_REJECTS = r"""
WITH cand AS (
    SELECT event_time, event, json_valid(event) AS ok,
           CASE WHEN json_valid(event)
                THEN json_extract_string(event, '$.object.extensions."kaf:course_id"') END AS raw
    FROM caliper_events
    WHERE ed_app IN ('https://media.campus.example.edu/caliper/info/app/VideoEdApp',
                     'https://4417-2.video.partner.example.com/caliper/info/app/VideoEdApp')
      AND type = 'MediaEvent' AND action = 'Started'
)
SELECT event_time,
       CASE WHEN event IS NULL OR NOT ok THEN 'bad_json'
            WHEN raw IS NULL THEN 'missing'
            ELSE 'malformed' END AS reason,
       CASE WHEN event IS NOT NULL AND ok AND raw IS NOT NULL THEN raw END AS raw
FROM cand
WHERE NOT coalesce(regexp_full_match(raw, '\s*[0-9]+\s*')
                   AND TRY_CAST(regexp_extract(raw, '[0-9]+') AS BIGINT) IS NOT NULL, false)
"""

LOAD_MARKS = """
SELECT 'hourly_loaded' AS target,
       coalesce(max(event_time_utc_latest), TIMESTAMPTZ '2020-03-01 00:00:00+00') AS mark
FROM hourly_loaded
UNION ALL
SELECT 'media_loaded', coalesce(max(created_at), TIMESTAMPTZ '2020-03-01 00:00:00+00') FROM media_loaded
"""

HOURLY_MEDIA_STARTS_STREAM = MEDIA_STARTS_CTE + """
SELECT date_trunc('hour', event_time) AS window_start, course_id,
       max(event_time) AS event_time_utc_latest, count(*) AS event_count
FROM starts WHERE course_id IS NOT NULL
GROUP BY 1, 2
"""

# One row per event id; bad JSON, null events and rows without an id are left out.
CALIPER_EVENT_DEDUP_STREAM = """
SELECT event_id, event_time, ed_app, type, action, event FROM (
    SELECT json_extract_string(event, '$.id') AS event_id, *,
           row_number() OVER (PARTITION BY json_extract_string(event, '$.id') ORDER BY event_time, event, ed_app NULLS LAST, type NULLS LAST, action NULLS LAST) AS rn
    FROM caliper_events
    WHERE event IS NOT NULL AND json_valid(event) AND json_extract_string(event, '$.id') IS NOT NULL)
WHERE rn = 1
"""
