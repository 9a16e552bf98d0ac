"""Course inventory: term, account, course, section, enrollment and daily usage
tables rebuilt from landed LMS responses, warehouse sections and the course
table of the previous run.

Every function takes the accepted pages (see ``sources.landed``) and returns a
DataFrame; nothing is collected. Joins against course lists are semi/anti
joins whose build side is planned from runtime sizes (adaptive execution
broadcasts it only when it is measured small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from coursepulse import schemas
from coursepulse.functions.columns import parse_lms_time, parse_lms_time_strict
from coursepulse.operators.ordering import first_by, last_by
from coursepulse.settings import DEFAULTS, Settings
from coursepulse.sources.landed import arrival_order, explode_records, resource_pages

ARRIVAL = arrival_order()


def _keys(values) -> list[str]:
    return [str(v) for v in values]


# ------------------------------------------------------------------- terms


def term_table(accepted: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per configured term with an accepted term response.

    Times must be in the exact API form; any other form fails the job.
    """
    pages = resource_pages(accepted, "term").where(F.col("request_key").isin(*_keys(settings.inventory_terms)))
    t = pages.select("page_no", "key_seq", F.from_json("body", schemas.TERM_PAYLOAD).alias("t"))
    rows = t.select(
        F.col("t.id").alias("canvas_id"),
        F.col("t.name").alias("name"),
        F.col("t.sis_term_id").cast("int").alias("sis_id"),
        parse_lms_time_strict("t.start_at", "term start_at").alias("start_at"),
        parse_lms_time_strict("t.end_at", "term end_at").alias("end_at"),
        "key_seq",
        "page_no",
    ).where(F.col("canvas_id").isNotNull())
    return first_by(rows, ["canvas_id"], ["key_seq", "page_no"], ["name", "sis_id", "start_at", "end_at"])


# ----------------------------------------------------------------- courses


def course_records(accepted: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """All course records of the configured terms' listings, with arrival order."""
    pages = resource_pages(accepted, "courses").where(F.col("request_key").isin(*_keys(settings.inventory_terms)))
    recs = explode_records(pages, ArrayType(schemas.COURSE_RECORD))
    return recs.select(
        "key_seq",
        "page_no",
        "pos",
        F.col("rec.id").alias("canvas_id"),
        F.col("rec.sis_course_id").alias("sis_id"),
        F.col("rec.name").alias("name"),
        F.col("rec.account_id").alias("account_id"),
        F.col("rec.enrollment_term_id").alias("term_id"),
        F.col("rec.created_at").alias("created_at_text"),
        F.col("rec.workflow_state").alias("workflow_state"),
        F.coalesce(F.col("rec.total_students"), F.lit(0)).alias("total_students"),
    )


COURSE_COLUMNS = ["canvas_id", "sis_id", "name", "account_id", "term_id", "created_at", "workflow_state"]


def current_courses(accepted: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Courses with students, last listing wins.

    The student filter runs before the dedup, so an earlier copy with students
    beats a later copy without.
    """
    recs = course_records(accepted, settings).where(F.col("total_students") != 0)
    recs = recs.where(F.col("canvas_id").isNotNull())
    last = last_by(recs, ["canvas_id"], ARRIVAL, ["sis_id", "name", "account_id", "term_id", "created_at_text", "workflow_state"])
    return last.select(
        "canvas_id",
        "sis_id",
        "name",
        "account_id",
        "term_id",
        parse_lms_time("created_at_text").alias("created_at"),
        "workflow_state",
    )


def available(courses: DataFrame) -> DataFrame:
    return courses.where(F.col("workflow_state") == "available")


# ---------------------------------------------------------------- accounts


def account_table(accepted: DataFrame, courses: DataFrame) -> DataFrame:
    """Accounts referred to by retained courses, from accepted account pages."""
    ids = courses.select(F.col("account_id").cast("string").alias("request_key")).where(
        F.col("request_key").isNotNull()
    )
    pages = resource_pages(accepted, "account").join(ids, "request_key", "left_semi")
    a = pages.select("key_seq", "page_no", F.from_json("body", schemas.ACCOUNT_PAYLOAD).alias("a"))
    rows = a.select(
        F.col("a.id").alias("canvas_id"),
        F.col("a.name").alias("name"),
        F.col("a.sis_account_id").alias("sis_id"),
        "key_seq",
        "page_no",
    ).where(F.col("canvas_id").isNotNull())
    return first_by(rows, ["canvas_id"], ["key_seq", "page_no"], ["name", "sis_id"])


# ------------------------------------------------------------- enrollments


def enrollment_nodes(accepted: DataFrame, courses: DataFrame) -> DataFrame:
    """GraphQL enrollment nodes of retained courses, in arrival order."""
    ids = courses.select(F.col("canvas_id").cast("string").alias("request_key"))
    return page_nodes(resource_pages(accepted, "enrollments").join(ids, "request_key", "left_semi"))


def page_nodes(pages: DataFrame) -> DataFrame:
    """The enrollment nodes of enrollment pages, with their place in the listing."""
    nodes = explode_records(pages, schemas.ENROLLMENT_PAYLOAD, "data.course.enrollmentsConnection.nodes")
    return nodes.select(
        "request_key",
        "key_seq",
        "page_no",
        "pos",
        F.col("rec._id").try_cast("long").alias("canvas_id"),
        F.col("rec.course._id").try_cast("long").alias("course_id"),
        F.col("rec.section._id").try_cast("long").alias("course_section_id"),
        F.col("rec.section.name").alias("section_name"),
        F.col("rec.user._id").try_cast("long").alias("user_id"),
        F.col("rec.state").alias("workflow_state"),
        F.col("rec.type").alias("role_type"),
    )


ENROLLMENT_COLUMNS = ["canvas_id", "course_id", "course_section_id", "user_id", "workflow_state", "role_type"]


def enrollment_table(nodes: DataFrame) -> DataFrame:
    """One row per enrollment id, from its last occurrence."""
    keyed = nodes.where(F.col("canvas_id").isNotNull())
    return last_by(keyed, ["canvas_id"], ARRIVAL, ENROLLMENT_COLUMNS[1:]).select(*ENROLLMENT_COLUMNS)


def section_names(nodes: DataFrame) -> DataFrame:
    """Per section id, the name of its last occurrence.

    A section of the hot course occurs in very many nodes; ``max_by`` reduces
    them on the map side before the shuffle.
    """
    keyed = nodes.where(F.col("course_section_id").isNotNull()).select(
        F.col("course_section_id").alias("canvas_id"), F.col("section_name").alias("name"), *ARRIVAL
    )
    return last_by(keyed, ["canvas_id"], ARRIVAL, ["name"])


def section_table(nodes: DataFrame, section_dim: DataFrame) -> DataFrame:
    """Sections with their latest name and the warehouse SIS id.

    Left join: an unmatched section keeps a null SIS id; a section matching k
    warehouse rows yields k rows (the warehouse is not deduplicated).
    """
    names = section_names(nodes)
    wh = section_dim.select("canvas_id", F.col("sis_source_id").alias("sis_id"))
    return names.join(wh, "canvas_id", "left").select("canvas_id", "name", "sis_id")


def warehouse_section_lookup(nodes: DataFrame, section_dim: DataFrame) -> DataFrame:
    """Warehouse rows of the sections seen in enrollments (repeats kept)."""
    ids = nodes.select(F.col("course_section_id").alias("canvas_id")).where(F.col("canvas_id").isNotNull())
    return section_dim.join(ids, "canvas_id", "left_semi").select(
        "canvas_id", F.col("sis_source_id").alias("sis_id")
    )


# ------------------------------------------------------------------- usage


def activity_rows(accepted: DataFrame, courses: DataFrame) -> DataFrame:
    """Daily activity records of available retained courses, one per record.

    The course id comes from the request key; the payload's id is ignored.
    """
    ids = available(courses).select(F.col("canvas_id").cast("string").alias("request_key"))
    pages = resource_pages(accepted, "activity").join(ids, "request_key", "left_semi")
    recs = explode_records(pages, ArrayType(schemas.ACTIVITY_RECORD))
    return recs.select(
        F.col("request_key").cast("long").alias("course_id"),
        F.try_to_date(F.col("rec.date"), "yyyy-MM-dd").alias("date"),
        F.col("rec.views").alias("views"),
        F.col("rec.participations").alias("participations"),
    )


def course_usage_table(rows: DataFrame) -> DataFrame:
    """Whole-row distinct daily usage; differing counts for one day both stay."""
    return rows.distinct()


def usage_duplicate_report(rows: DataFrame) -> DataFrame:
    """Surplus copies of repeated usage rows."""
    cols = ["course_id", "date", "views", "participations"]
    counted = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return counted.where(F.col("_n") > 1).select(*cols, (F.col("_n") - 1).alias("surplus"))


# ----------------------------------------------------------- publish dates


def latest_publish_event(accepted: DataFrame) -> DataFrame:
    """Per course, the first ``published`` event of its newest-first audit log."""
    pages = resource_pages(accepted, "audit")
    ev = explode_records(pages, schemas.AUDIT_PAYLOAD, "events")
    pub = ev.where(F.col("rec.event_type") == "published").select(
        F.col("rec.links.course").alias("canvas_id"),
        F.col("rec.created_at").alias("created_at"),
        "page_no",
        "pos",
        "key_seq",
    ).where(F.col("canvas_id").isNotNull())
    first = first_by(pub, ["canvas_id"], ["page_no", "pos", "key_seq"], ["created_at"])
    return first.select("canvas_id", parse_lms_time("created_at").alias("published_at"))


def carried_publish_dates(prior: DataFrame) -> DataFrame:
    """Publish dates carried over: prior rows stored as available with a date."""
    return prior.where((F.col("workflow_state") == "available") & F.col("published_at").isNotNull()).select(
        "canvas_id", F.col("published_at").alias("carried_at")
    )


def courses_needing_publish_date(courses: DataFrame, prior: DataFrame) -> DataFrame:
    """Available courses without a carried-over date: the only audit lookups."""
    return available(courses).select("canvas_id").join(carried_publish_dates(prior), "canvas_id", "left_anti")


def course_publish_dates(courses: DataFrame, prior: DataFrame, publish_events: DataFrame) -> DataFrame:
    """Carried date if any, else (for available courses) the latest publish
    event, else null. Stored dates are never refreshed."""
    joined = courses.select("canvas_id", "workflow_state").join(carried_publish_dates(prior), "canvas_id", "left")
    joined = joined.join(publish_events.withColumnRenamed("published_at", "event_at"), "canvas_id", "left")
    resolved = F.coalesce(F.col("carried_at"), F.when(F.col("workflow_state") == "available", F.col("event_at")))
    return joined.select("canvas_id", resolved.alias("published_at"))


def course_table(courses: DataFrame, publish_dates: DataFrame) -> DataFrame:
    """The stored course table: current courses with their resolved publish date."""
    return courses.join(publish_dates, "canvas_id", "left").select(
        "canvas_id", "sis_id", "name", "account_id", "term_id", "created_at", "published_at", "workflow_state"
    )


# --------------------------------------------------------- paging progress


def enrollment_page_info(accepted: DataFrame) -> DataFrame:
    pages = resource_pages(accepted, "enrollments")
    info = F.from_json("body", schemas.ENROLLMENT_PAYLOAD)["data"]["course"]["enrollmentsConnection"]["pageInfo"]
    return pages.select(
        "request_key",
        "page_no",
        info["endCursor"].alias("end_cursor"),
        info["hasNextPage"].alias("has_next"),
    )


def enrollment_paging_progress(accepted: DataFrame) -> DataFrame:
    """Per course: pages read, last page, its cursor, and whether it closes."""
    info = enrollment_page_info(accepted)
    agg = info.groupBy("request_key").agg(
        F.count(F.lit(1)).alias("pages_read"),
        F.max("page_no").alias("last_page_no"),
        F.max_by(F.struct("end_cursor", "has_next"), "page_no").alias("_last"),
    )
    return agg.select(
        F.col("request_key").try_cast("long").alias("course_id"),
        "pages_read",
        "last_page_no",
        F.col("_last.end_cursor").alias("last_cursor"),
        F.coalesce(~F.col("_last.has_next"), F.lit(False)).alias("complete"),
    )


def unstarted_enrollment_requests(accepted: DataFrame, courses: DataFrame) -> DataFrame:
    started = resource_pages(accepted, "enrollments").select(
        F.col("request_key").try_cast("long").alias("course_id")
    )
    return courses.select(F.col("canvas_id").alias("course_id")).join(started, "course_id", "left_anti")


def pending_enrollment_requests(accepted: DataFrame, courses: DataFrame) -> DataFrame:
    """Restart list: unstarted courses, and started ones whose last page
    announces a next page (resume from its cursor)."""
    unstarted = unstarted_enrollment_requests(accepted, courses).select(
        "course_id", F.lit("unstarted").alias("reason"), F.lit(None).cast("string").alias("resume_cursor")
    )
    last = last_by(enrollment_page_info(accepted), ["request_key"], ["page_no"], ["end_cursor", "has_next"])
    unfinished = (
        last.where(F.col("has_next"))
        .select(F.col("request_key").try_cast("long").alias("course_id"), F.col("end_cursor").alias("resume_cursor"))
        .join(courses.select(F.col("canvas_id").alias("course_id")), "course_id", "left_semi")
        .select("course_id", F.lit("unfinished").alias("reason"), "resume_cursor")
    )
    return unstarted.unionByName(unfinished)
