"""DuckDB SQL stating what the media catalog jobs of ``plans.media`` return,
over the input tables registered as views under their names. Tests compare
each job with its statement."""

from coursepulse.plans.inventory_sql import ACCEPTED_CTE

# Every listed media object (all copies) with arrival order.
OBJECTS_CTE = ACCEPTED_CTE + """
, orec AS (
    SELECT request_key, key_seq, page_no, unnest(range(1, len(l) + 1)) AS pos, unnest(l) AS o
    FROM (SELECT request_key, key_seq, page_no, json_extract(body, '$.objects[*]') AS l
          FROM acc WHERE resource = 'media')
),
objs AS (
    SELECT request_key, key_seq, page_no, pos,
           json_extract_string(o, '$.id') AS id,
           to_timestamp(TRY_CAST(json_extract(o, '$.createdAt') AS BIGINT)) AS created_at,
           json_extract_string(o, '$.name') AS name,
           TRY_CAST(json_extract(o, '$.duration') AS BIGINT) AS duration,
           json_extract_string(o, '$.categories') AS categories
    FROM orec
),
items AS (
    SELECT id AS media_id, item,
           ends_with(item, '>InContext') AS in_context,
           coalesce(split_part(item, '>', 4), '') AS course_text,
           created_at
    FROM (SELECT id, created_at, unnest(string_split(categories, ',')) AS item FROM objs
          WHERE id IS NOT NULL AND categories IS NOT NULL)
    WHERE starts_with(item, 'LMS_Campus>site>channels>')
),
links AS (
    SELECT DISTINCT media_id, CAST(course_text AS BIGINT) AS course_id, in_context
    FROM items WHERE regexp_full_match(course_text, '[0-9]+')
),
entries AS (
    SELECT id, created_at, name, duration FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY key_seq, page_no, pos) AS rn
        FROM objs WHERE id IS NOT NULL)
    WHERE rn = 1
)
"""

MEDIA_ENTRIES = OBJECTS_CTE + "SELECT * FROM entries"

MEDIA_COURSE_BRIDGE = OBJECTS_CTE + "SELECT * FROM links"

REJECTED_CATEGORY_IDS = OBJECTS_CTE + """
SELECT DISTINCT media_id, item FROM items WHERE NOT regexp_full_match(course_text, '[0-9]+')
"""

MEDIA_WINDOW_RESUME_POINTS = OBJECTS_CTE + """
SELECT request_key, id AS last_id, created_at AS last_created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY page_no DESC, pos DESC) AS rn FROM objs)
WHERE rn = 1
"""

MEDIA_WINDOW_OVERLAP = OBJECTS_CTE + """
SELECT id, count(DISTINCT request_key) AS windows, count(*) AS copies, count(DISTINCT name) AS names
FROM objs WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT request_key) >= 2
"""

MEDIA_LINKS_PER_COURSE = OBJECTS_CTE + """
SELECT course_id,
       count(DISTINCT media_id) FILTER (WHERE in_context) AS in_context_media,
       count(DISTINCT media_id) FILTER (WHERE NOT in_context) AS other_media,
       count(DISTINCT media_id) AS media
FROM links GROUP BY course_id
"""

UNLINKED_MEDIA = OBJECTS_CTE + """
SELECT id, created_at, name FROM entries WHERE id NOT IN (SELECT media_id FROM links)
"""

MEDIA_CATALOG_INCREMENTAL = ACCEPTED_CTE.replace("WITH acc AS", "WITH mark AS (SELECT coalesce(max(created_at), TIMESTAMPTZ '2020-03-01 00:00:00+00') AS m FROM media_loaded), acc AS") + """
, orec AS (
    SELECT key_seq, page_no, unnest(range(1, len(l) + 1)) AS pos, unnest(l) AS o
    FROM (SELECT key_seq, page_no, json_extract(body, '$.objects[*]') AS l FROM acc WHERE resource = 'media')
),
objs AS (
    SELECT key_seq, page_no, pos, json_extract_string(o, '$.id') AS id,
           to_timestamp(TRY_CAST(json_extract(o, '$.createdAt') AS BIGINT)) AS created_at,
           json_extract_string(o, '$.name') AS name,
           TRY_CAST(json_extract(o, '$.duration') AS BIGINT) AS duration
    FROM orec
),
fresh AS (
    SELECT objs.* FROM objs, mark
    WHERE objs.created_at >= mark.m AND id IS NOT NULL AND id NOT IN (SELECT id FROM media_loaded)
)
SELECT id, created_at, name, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY key_seq, page_no, pos) AS rn FROM fresh)
WHERE rn = 1
"""

MEDIA_COURSE_LINKS_INCREMENTAL = OBJECTS_CTE.replace("WITH acc AS", "WITH mark AS (SELECT coalesce(max(created_at), TIMESTAMPTZ '2020-03-01 00:00:00+00') AS m FROM media_loaded), acc AS") + """
SELECT DISTINCT i.media_id, CAST(i.course_text AS BIGINT) AS course_id, i.in_context
FROM items i, mark
WHERE i.created_at >= mark.m AND regexp_full_match(i.course_text, '[0-9]+')
  AND NOT EXISTS (SELECT 1 FROM media_course_loaded l
                  WHERE l.media_id = i.media_id AND l.course_id = CAST(i.course_text AS BIGINT)
                    AND l.in_context = i.in_context)
"""

MEDIA_LINK_ORPHANS = """
SELECT media_id, course_id, in_context FROM media_course_loaded
WHERE media_id NOT IN (SELECT id FROM media_loaded)
"""
