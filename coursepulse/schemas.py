"""Schemas of the input tables, the API payloads and the published tables.

Payload schemas are deliberately narrow: ``from_json`` only materialises the
fields a job reads. Identifiers that the API sends as text are read as strings
and cast afterwards, because ``from_json`` turns a quoted number into a null long.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---------------------------------------------------------------- input tables

API_PAGES = struct(
    ("resource", StringType()),
    ("request_key", StringType()),
    ("key_seq", LongType()),
    ("page_no", IntegerType()),
    ("attempt", IntegerType()),
    ("url", StringType()),
    ("status", IntegerType()),
    ("link_header", StringType()),
    ("body", StringType()),
    ("fetched_at", TimestampType()),
)

CALIPER_EVENTS = struct(
    ("event_time", TimestampType()),
    ("ed_app", StringType()),
    ("type", StringType()),
    ("action", StringType()),
    ("event", StringType()),
)

SECTION_DIM = struct(("canvas_id", LongType()), ("sis_source_id", StringType()))

COURSE = struct(
    ("canvas_id", LongType()),
    ("sis_id", StringType()),
    ("name", StringType()),
    ("account_id", LongType()),
    ("term_id", LongType()),
    ("created_at", TimestampType()),
    ("published_at", TimestampType()),
    ("workflow_state", StringType()),
)

HOURLY_LOADED = struct(
    ("id", LongType()),
    ("event_hour_utc", StringType()),
    ("course_id", LongType()),
    ("event_time_utc_latest", TimestampType()),
    ("event_count", LongType()),
)

MEDIA_LOADED = struct(
    ("id", StringType()),
    ("created_at", TimestampType()),
    ("name", StringType()),
    ("duration", LongType()),
)

MEDIA_COURSE_LOADED = struct(
    ("media_id", StringType()),
    ("course_id", LongType()),
    ("in_context", BooleanType()),
)

TOOL_TYPE = struct(("canvas_id", LongType()), ("des", StringType()), ("rpt_group_nm", StringType()))

WAREHOUSE_META = struct(("key", StringType()), ("value", StringType()))

JOB_HISTORY = struct(
    ("id", LongType()),
    ("job_name", StringType()),
    ("started_at", TimestampType()),
    ("finished_at", TimestampType()),
)

SOURCE_STATUS = struct(
    ("id", LongType()),
    ("data_source_name", StringType()),
    ("data_updated_at", TimestampType()),
    ("job_run_id", LongType()),
)

INPUT_TABLES: dict[str, StructType] = {
    "api_pages": API_PAGES,
    "roster_pages": API_PAGES,
    "caliper_events": CALIPER_EVENTS,
    "section_dim": SECTION_DIM,
    "course_snapshot": COURSE,
    "hourly_loaded": HOURLY_LOADED,
    "media_loaded": MEDIA_LOADED,
    "media_course_loaded": MEDIA_COURSE_LOADED,
    "tool_type": TOOL_TYPE,
    "warehouse_meta": WAREHOUSE_META,
    "job_history": JOB_HISTORY,
    "source_status": SOURCE_STATUS,
}

# -------------------------------------------------------------- API payloads

TERM_PAYLOAD = struct(
    ("id", LongType()),
    ("name", StringType()),
    ("sis_term_id", StringType()),
    ("start_at", StringType()),
    ("end_at", StringType()),
)

COURSE_RECORD = struct(
    ("id", LongType()),
    ("name", StringType()),
    ("account_id", LongType()),
    ("enrollment_term_id", LongType()),
    ("workflow_state", StringType()),
    ("sis_course_id", StringType()),
    ("created_at", StringType()),
    ("total_students", LongType()),
)

ACCOUNT_PAYLOAD = struct(
    ("id", LongType()),
    ("name", StringType()),
    ("sis_account_id", StringType()),
)

_ID = struct(("_id", StringType()))
ENROLLMENT_NODE = struct(
    ("_id", StringType()),
    ("state", StringType()),
    ("type", StringType()),
    ("user", _ID),
    ("course", _ID),
    ("section", struct(("_id", StringType()), ("name", StringType()))),
)
PAGE_INFO = struct(("endCursor", StringType()), ("hasNextPage", BooleanType()))
ENROLLMENT_PAYLOAD = struct(
    (
        "data",
        struct(
            (
                "course",
                struct(
                    ("_id", StringType()),
                    (
                        "enrollmentsConnection",
                        struct(("nodes", ArrayType(ENROLLMENT_NODE)), ("pageInfo", PAGE_INFO)),
                    ),
                ),
            )
        ),
    )
)

ACTIVITY_RECORD = struct(
    ("id", StringType()),
    ("date", StringType()),
    ("views", IntegerType()),
    ("participations", IntegerType()),
)

AUDIT_EVENT = struct(
    ("id", StringType()),
    ("event_type", StringType()),
    ("created_at", StringType()),
    ("links", struct(("course", LongType()))),
)
AUDIT_PAYLOAD = struct(("events", ArrayType(AUDIT_EVENT)))

MEDIA_OBJECT = struct(
    ("id", StringType()),
    ("createdAt", LongType()),
    ("name", StringType()),
    ("duration", LongType()),
    ("categories", StringType()),
)
MEDIA_PAYLOAD = struct(("objects", ArrayType(MEDIA_OBJECT)))

TOOL_COURSE_RECORD = struct(
    ("id", LongType()),
    ("account_id", LongType()),
    ("name", StringType()),
    ("term_id", LongType()),
    ("published", BooleanType()),
)

TAB_RECORD = struct(
    ("id", StringType()),
    ("label", StringType()),
    ("type", StringType()),
    ("position", LongType()),
)

MEETING_ITEM = struct(
    ("meetingId", StringType()),
    ("hostId", StringType()),
    ("startTime", StringType()),
    ("status", IntegerType()),
)
MEETING_PAYLOAD = struct(
    (
        "result",
        struct(("total", LongType()), ("pageSize", LongType()), ("list", ArrayType(MEETING_ITEM))),
    )
)

# ------------------------------------------------------------ published tables

TERM = struct(
    ("canvas_id", LongType()),
    ("name", StringType()),
    ("sis_id", IntegerType()),
    ("start_at", TimestampType()),
    ("end_at", TimestampType()),
)
ACCOUNT = struct(("canvas_id", LongType()), ("name", StringType()), ("sis_id", StringType()))
COURSE_SECTION = struct(("canvas_id", LongType()), ("name", StringType()), ("sis_id", StringType()))
ENROLLMENT = struct(
    ("canvas_id", LongType()),
    ("course_id", LongType()),
    ("course_section_id", LongType()),
    ("user_id", LongType()),
    ("workflow_state", StringType()),
    ("role_type", StringType()),
)
COURSE_USAGE = struct(
    ("course_id", LongType()),
    ("date", DateType()),
    ("views", IntegerType()),
    ("participations", IntegerType()),
)
LTI_PLACEMENT = struct(
    ("id", LongType()),
    ("course_id", LongType()),
    ("account_id", LongType()),
    ("course_name", StringType()),
    ("placement_type_id", LongType()),
)
LTI_ZOOM_MEETING = struct(
    ("id", LongType()),
    ("lti_placement_id", LongType()),
    ("meeting_id", StringType()),
    ("host_id", StringType()),
    ("start_time", TimestampType()),
    ("status", IntegerType()),
)
