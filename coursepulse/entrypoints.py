"""One function per job, each taking ``(spark, folder)`` and optionally
``settings`` (defaults in ``coursepulse.settings``): the folder holds the
input tables as ``<name>.parquet``. Jobs that write (loads, streams, resets,
exports) write under a new folder inside the session's shared checkpoint
folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.html_forms import launch_form_fields as _form_fields
from coursepulse.operators.scalars import max_time
from coursepulse.operators.sinks import Store
from coursepulse.plans import changes, gathering, history, media_use, rosters
from coursepulse.plans import events as ev
from coursepulse.plans import inventory as inv
from coursepulse.plans import loads
from coursepulse.plans import media as md
from coursepulse.plans import paging
from coursepulse.plans import placements as pl
from coursepulse.plans import reports as rp
from coursepulse.plans import runs
from coursepulse.session import prepare, scratch_path
from coursepulse.settings import DEFAULTS, UTC, Settings
from coursepulse.sources.landed import accepted_pages as _accepted, resource_pages
from coursepulse.sources.tables import Tables, table_path
from coursepulse.streaming import ingest


class Context:
    """Inputs of one folder and the shared derived frames of a job."""

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        self.spark = prepare(spark)
        self.folder = folder
        self.settings = settings
        self.t = Tables(spark, folder)

    # landed pages
    def accepted(self, resources: tuple[str, ...] | None = None) -> DataFrame:
        """Accepted pages, of the given resources only when named (the filter
        reaches the scan, so other resources' pages are not read)."""
        pages = self.t.api_pages
        if resources is not None:
            pages = pages.where(F.col("resource").isin(*resources))
        return _accepted(pages)

    # inventory
    def courses(self, accepted=None) -> DataFrame:
        return inv.current_courses(accepted if accepted is not None else self.accepted(("courses",)), self.settings)

    def nodes(self, accepted, courses) -> DataFrame:
        return inv.enrollment_nodes(accepted, courses)

    # media events
    def starts(self) -> DataFrame:
        return ev.media_start_events(self.t.caliper_events, self.settings)

    # placements
    def placement_inputs(self):
        """Accepted pages, the surveyed courses and their tabs. Every later step joins
        the courses, so they are worked out once."""
        acc = self.accepted(loads.PLACEMENT_RESOURCES)
        courses = pl.tool_courses(acc, self.settings).checkpoint(eager=True)
        tabs = pl.course_tabs(acc, courses)
        return acc, courses, tabs


def _ctx(spark, folder, settings: Settings = DEFAULTS) -> Context:
    return Context(spark, folder, settings)


# ------------------------------------------------------------ media starts


def media_start_events(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return _ctx(spark, folder, settings).starts().select("event_time", "course_id", "actor")


def hourly_media_starts(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Exported in load order: latest start time, then course."""
    c = _ctx(spark, folder, settings)
    cutoff = c.settings.as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    events = ev.bounded(c.t.caliper_events, c.settings.first_mark, cutoff)
    rolled = ev.hourly_rollup(ev.media_start_events(events, c.settings))
    return rolled.orderBy("event_time_utc_latest", "course_id")


def hourly_media_starts_distinct_events(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    cutoff = c.settings.as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    events = ev.bounded(c.t.caliper_events, c.settings.first_mark, cutoff)
    return ev.hourly_rollup_distinct_events(ev.media_start_events(events, c.settings))


def hourly_media_starts_incremental(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Appends the hourly rows after the stored mark to a store seeded with the
    folder's loaded hourly table; returns the appended rows."""
    c = _ctx(spark, folder, settings)
    store = _store(c, "hourly", ("hourly_loaded",))
    return loads.load_hourly(store, c.t.caliper_events, c.settings)


def media_start_rejects(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    return ev.media_start_rejects(c.t.caliper_events, c.settings)


def events_behind_mark(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    hourly = c.t.hourly_loaded
    mark = max_time(hourly, "event_time_utc_latest", c.settings.first_mark)
    behind = c.starts().where(F.col("event_time") <= F.lit(mark))
    rolled = ev.hourly_rollup(behind)
    loaded = hourly.select("event_hour_utc", "course_id")
    return rolled.join(loaded, ["event_hour_utc", "course_id"], "left_anti").select(
        "event_hour_utc",
        "course_id",
        F.col("event_count").alias("events"),
        F.col("event_time_utc_latest").alias("latest"),
    )


def daily_media_starts(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return ev.daily_media_starts(_ctx(spark, folder, settings).starts())


def daily_distinct_viewers(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return ev.daily_distinct_viewers(_ctx(spark, folder, settings).starts())


def approx_daily_distinct_viewers(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return ev.approx_daily_distinct_viewers(_ctx(spark, folder, settings).starts())


def weekly_top_courses_by_starts(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return ev.weekly_top_courses(_ctx(spark, folder, settings).starts())


def media_starts_by_account_term(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    return rp.media_starts_by_account_term(ev.starts_per_course(c.starts()), c.courses())


def load_marks(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    return loads.load_marks(c.t.hourly_loaded, c.t.media_loaded, c.settings.first_mark)


# ----------------------------------------------------------- landed pages


def accepted_pages(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return _ctx(spark, folder, settings).accepted()


def retry_backlog(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return paging.retry_backlog(_ctx(spark, folder, settings).t.api_pages)


def next_page_links(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return paging.next_page_links(_ctx(spark, folder, settings).accepted())


def url_course_ids(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return paging.url_course_ids(_ctx(spark, folder, settings).accepted())


def audit_page_chain(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return paging.audit_page_chain(_ctx(spark, folder, settings).accepted(("audit",)))


def next_gathering_requests(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """All pages the next gathering run has to ask for. Page states and courses are
    narrow and used several times, so they are worked out once."""
    c = _ctx(spark, folder, settings)
    states = paging.retry_backlog(c.t.api_pages).checkpoint(eager=True)
    courses = c.courses().checkpoint(eager=True)
    undated = inv.courses_needing_publish_date(courses, c.t.course_snapshot)
    _, surveyed, tabs = c.placement_inputs()
    meeting_tabs = pl.meeting_tabs(pl.kept_tabs(tabs, surveyed, c.t.tool_type), c.settings)
    wanted = gathering.wanted_keys(states, courses, undated, surveyed, meeting_tabs, c.settings)
    accepted = c.accepted(gathering.CONTINUED_RESOURCES)
    return gathering.next_requests(states, wanted.checkpoint(eager=True), accepted)


# --------------------------------------------------------------- inventory


def term_table(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    return inv.term_table(c.accepted(("term",)), c.settings)


def current_courses(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return _ctx(spark, folder, settings).courses()


def account_table(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    acc = c.accepted(("courses", "account"))
    return inv.account_table(acc, c.courses(acc))


def enrollment_table(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    acc = c.accepted(("courses", "enrollments"))
    return inv.enrollment_table(c.nodes(acc, c.courses(acc)))


def section_table(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    acc = c.accepted(("courses", "enrollments"))
    return inv.section_table(c.nodes(acc, c.courses(acc)), c.t.section_dim)


def warehouse_section_lookup(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    acc = c.accepted(("courses", "enrollments"))
    return inv.warehouse_section_lookup(c.nodes(acc, c.courses(acc)), c.t.section_dim)


def course_usage_table(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    acc = c.accepted(("courses", "activity"))
    return inv.course_usage_table(inv.activity_rows(acc, c.courses(acc)))


def usage_duplicate_report(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    acc = c.accepted(("courses", "activity"))
    return inv.usage_duplicate_report(inv.activity_rows(acc, c.courses(acc)))


def latest_publish_event(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return inv.latest_publish_event(_ctx(spark, folder, settings).accepted(("audit",)))


def courses_needing_publish_date(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    return inv.courses_needing_publish_date(c.courses(), c.t.course_snapshot)


def _publish_dates(c: Context, acc: DataFrame, courses: DataFrame) -> DataFrame:
    return inv.course_publish_dates(courses, c.t.course_snapshot, inv.latest_publish_event(acc))


def course_publish_dates(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    acc = c.accepted(("courses", "audit"))
    return _publish_dates(c, acc, c.courses(acc))


def enrollment_paging_progress(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return inv.enrollment_paging_progress(_ctx(spark, folder, settings).accepted(("enrollments",)))


def unstarted_enrollment_requests(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    acc = c.accepted(("courses", "enrollments"))
    return inv.unstarted_enrollment_requests(acc, c.courses(acc))


def pending_enrollment_requests(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    acc = c.accepted(("courses", "enrollments"))
    return inv.pending_enrollment_requests(acc, c.courses(acc))


def stage_counts(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Nine counts over one checkpoint of the accepted pages, so the raw
    responses are scanned once rather than once per stage."""
    c = _ctx(spark, folder, settings)
    acc = c.accepted(("courses", "enrollments", "activity", "audit")).checkpoint(eager=True)
    records = inv.course_records(acc, c.settings)
    courses = c.courses(acc)
    nodes = c.nodes(acc, courses)
    usage_rows = inv.activity_rows(acc, courses)
    dates = _publish_dates(c, acc, courses)
    return rp.stage_counts(
        {
            "course_records": records,
            "course_records_with_students": records.where(F.col("total_students") != 0),
            "courses_retained": courses,
            "enrollment_nodes": nodes,
            "enrollments": inv.enrollment_table(nodes),
            "sections": nodes.where(F.col("course_section_id").isNotNull()).select("course_section_id").distinct(),
            "usage_records": usage_rows,
            "usage_rows": inv.course_usage_table(usage_rows),
            "courses_with_published_at": dates.where(F.col("published_at").isNotNull()),
        }
    )


def course_state_changes(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    return rp.course_state_changes(c.courses(), c.t.course_snapshot)


def publish_lag_days(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    acc = c.accepted(("courses", "audit"))
    courses = c.courses(acc)
    return rp.publish_lag_days(courses, _publish_dates(c, acc, courses))


def daily_active_courses(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return rp.daily_active_courses(course_usage_table(spark, folder, settings))


def weekly_course_views_trend(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return rp.weekly_course_views_trend(course_usage_table(spark, folder, settings))


def courses_without_usage(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    acc = c.accepted(("courses", "activity"))
    courses = c.courses(acc)
    return rp.courses_without_usage(courses, inv.course_usage_table(inv.activity_rows(acc, courses)))


def enrollment_role_counts(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return rp.enrollment_role_counts(enrollment_table(spark, folder, settings))


def sections_missing_sis(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    acc = c.accepted(("courses", "enrollments"))
    nodes = c.nodes(acc, c.courses(acc))
    return rp.sections_missing_sis(inv.section_table(nodes, c.t.section_dim), inv.enrollment_table(nodes))


def course_engagement_summary(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Five facts per course from four resources: the accepted pages and the
    course list are checkpointed once and shared by every branch."""
    c = _ctx(spark, folder, settings)
    acc = c.accepted(("courses", "enrollments", "activity", "tool_courses", "tabs")).checkpoint(eager=True)
    courses = c.courses(acc).checkpoint(eager=True)
    nodes = c.nodes(acc, courses)
    tool_courses = pl.tool_courses(acc, c.settings)
    kept = pl.kept_tabs(pl.course_tabs(acc, tool_courses), tool_courses, c.t.tool_type)
    return rp.course_engagement_summary(
        courses,
        inv.enrollment_table(nodes),
        inv.course_usage_table(inv.activity_rows(acc, courses)),
        ev.starts_per_course(c.starts()),
        kept.select("course_id"),
    )


def term_course_counts(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    acc = c.accepted(("courses",))
    return rp.term_course_counts(c.courses(acc), inv.course_records(acc, c.settings))


def daily_course_activity(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    acc = c.accepted(("courses", "activity"))
    usage = inv.course_usage_table(inv.activity_rows(acc, c.courses(acc)))
    return rp.daily_course_activity(usage, c.starts())


def hourly_loaded_split_hours(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return rp.hourly_loaded_split_hours(_ctx(spark, folder, settings).t.hourly_loaded)


# ------------------------------------------------------------------ checks


def course_column_violations(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return rp.course_column_violations(_ctx(spark, folder, settings).t.course_snapshot)


def built_table_violations(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Checks of the six tables an inventory run would publish. The tables are
    built once (accepted pages staged, tables checkpointed) and every rule
    reads them, instead of each rule rebuilding its table."""
    c = _ctx(spark, folder, settings)
    staging = scratch_path(c.spark, "inventory-staging")
    tables = loads.build_inventory(c.t.api_pages, c.t.section_dim, c.t.course_snapshot, c.settings, staging=staging)
    return rp.built_table_violations({name: df.checkpoint(eager=True) for name, df in tables.items()})


def account_unique_violations(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return rp.account_unique_violations(account_table(spark, folder, settings))


def account_unique_violations_ci(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return rp.account_unique_violations(account_table(spark, folder, settings), case_insensitive=True)


def section_key_duplicates(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return rp.section_key_duplicates(_ctx(spark, folder, settings).t.section_dim)


def media_link_orphans(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    return rp.media_link_orphans(c.t.media_course_loaded, c.t.media_loaded)


def status_run_orphans(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    return runs.status_run_orphans(c.t.job_history, c.t.source_status)


def course_foreign_key_orphans(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    acc = c.accepted(("term", "courses", "account"))
    courses = c.courses(acc)
    return rp.fk_orphans(
        courses,
        "canvas_id",
        [("term", inv.term_table(acc, c.settings), "term_id"), ("account", inv.account_table(acc, courses), "account_id")],
    )


def enrollment_foreign_key_orphans(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    acc = c.accepted(("courses", "enrollments"))
    courses = c.courses(acc)
    nodes = c.nodes(acc, courses)
    return rp.fk_orphans(
        inv.enrollment_table(nodes),
        "canvas_id",
        [("course", courses, "course_id"), ("section", inv.section_table(nodes, c.t.section_dim), "course_section_id")],
    )


def conform_course_snapshot(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return rp.conform_course_snapshot(_ctx(spark, folder, settings).t.course_snapshot)


# Keys deleted and renumbered in the sample run.
KEY_CHANGES = {
    "term": changes.KeyChanges({5202: 6202}, [5201]),
    "account": changes.KeyChanges({10001: 91001}, [10002]),
    "course": changes.KeyChanges({287654: 987654}, [300008, 300009]),
    "course_section": changes.KeyChanges(deleted=[900000000]),
}


def course_delete_cascade(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Applies ``KEY_CHANGES`` to the tables of an inventory run and publishes the
    result; returns what that does to each course."""
    c = _ctx(spark, folder, settings)
    root = scratch_path(c.spark, "key-changes")
    prior = c.t.course_snapshot
    tables = loads.build_inventory(c.t.api_pages, c.t.section_dim, prior, c.settings, staging=f"{root}/_staging")
    marked = changes.marked_deletions(tables, KEY_CHANGES)
    Store(c.spark, root).publish(loads.INVENTORY_GROUP, changes.changed_tables(marked))
    return changes.course_cascade_report(marked)


# Tool types retired or renumbered in the sample run.
TOOL_REQUESTS = (
    changes.ToolRequest(120544),
    changes.ToolRequest(77002),
    changes.ToolRequest(4411, with_placements=True),
    changes.ToolRequest(31877, new_id=52017),
    changes.ToolRequest(999999),
)


def tool_type_changes(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Applies ``TOOL_REQUESTS`` to tool types, placements and meetings and publishes
    the changed tables; returns what became of each request."""
    c = _ctx(spark, folder, settings)
    built = loads.build_placements(c.t.api_pages, c.t.tool_type, c.settings)
    placements, meetings = (built[name].checkpoint(eager=True) for name in ("lti_placement", "lti_zoom_meeting"))
    report, tables = changes.tool_type_changes(c.t.tool_type, placements, meetings, TOOL_REQUESTS)
    Store(c.spark, scratch_path(c.spark, "tool-changes")).publish(loads.PLACEMENT_GROUP, tables)
    return report


# ----------------------------------------------------------------- history

# When the stored course table was written, and when the listed courses arrived.
HISTORY_TIMES = (dt.datetime(2025, 12, 18, 6, tzinfo=UTC), dt.datetime(2025, 12, 19, 6, tzinfo=UTC))


def course_history_load(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Extends the stored course history, begun from the previous course table, by the
    courses now listed; returns all versions."""
    c = _ctx(spark, folder, settings)
    store = Store(c.spark, c.settings.store or scratch_path(c.spark, "course-history"))
    if not store.exists("course_history"):
        store.write("course_history", history.first_versions(c.t.course_snapshot, HISTORY_TIMES[0]))
    store.write("course_history", history.course_history(store.read("course_history"), c.courses(), HISTORY_TIMES[1]))
    return store.read("course_history")


def media_catalog_refresh(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Brings stored media and their course links up to the listing, in one commit;
    returns what became of each medium."""
    c = _ctx(spark, folder, settings)
    store = _store(c, "media-refresh", ("media_loaded", "media_course_loaded"))
    stored = store.read("media_loaded"), store.read("media_course_loaded")
    media, links, report = history.refreshed_media(_objects(c).checkpoint(eager=True), *stored, c.settings)
    store.commit(store.stage("media_loaded", media, replaces=True), store.stage("media_course_loaded", links, replaces=True))
    return report


def tool_adoption_report(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Courses that use the LMS, hosted media and meetings, per account and term."""
    c = _ctx(spark, folder, settings)
    acc = c.accepted(("courses", "activity"))
    courses = c.courses(acc).checkpoint(eager=True)
    tool_pages, surveyed, tabs = c.placement_inputs()
    placed = pl.placement_tabs(tabs, surveyed, c.t.tool_type)
    meetings = pl.zoom_meetings(tool_pages, placed, c.settings).select(F.col("lti_placement_id").alias("id"))
    met = placed.join(meetings, "id", "left_semi")
    usage = inv.course_usage_table(inv.activity_rows(acc, courses))
    return rp.tool_adoption(courses, usage, c.starts(), met, surveyed)


# ----------------------------------------------------------------- rosters


def enrollment_section_moves(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Enrollments whose section changed between two pages of a listing."""
    return rosters.section_moves(_accepted(_ctx(spark, folder, settings).t.roster_pages))


def enrollment_refresh_load(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Publishes the enrollment table with the courses of later, complete listings
    replaced; returns the whole table."""
    c = _ctx(spark, folder, settings)
    acc = c.accepted(("courses", "enrollments"))
    courses = c.courses(acc).checkpoint(eager=True)
    later = _accepted(c.t.roster_pages)
    table = rosters.refreshed_enrollments(inv.enrollment_table(c.nodes(acc, courses)), courses, later)
    store = Store(c.spark, c.settings.store or scratch_path(c.spark, "enrollment-refresh"))
    store.publish("enrollment", {"enrollment": table})
    return store.read_published("enrollment", "enrollment", table.schema)


# --------------------------------------------------------------- media use


def media_play_summary(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Plays, viewers and last play of every listed medium."""
    c = _ctx(spark, folder, settings)
    return media_use.media_play_summary(md.media_entries(_objects(c)), c.t.caliper_events, c.settings)


def media_viewing_sessions(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Runs of one person's media events without a break of over 30 minutes."""
    c = _ctx(spark, folder, settings)
    return media_use.viewing_sessions(c.t.caliper_events, c.settings)


def media_watch_time(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Seconds each listed medium was watched, and by how many people."""
    c = _ctx(spark, folder, settings)
    return media_use.media_watch_time(md.media_entries(_objects(c)), c.t.caliper_events, c.settings)


def student_media_reach(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per course, the share of its active students who started any of its media."""
    c = _ctx(spark, folder, settings)
    acc = c.accepted(("courses", "enrollments"))
    return media_use.student_media_reach(inv.enrollment_table(c.nodes(acc, c.courses(acc))), c.starts())


# ------------------------------------------------------------------- media


def _objects(c: Context) -> DataFrame:
    return md.media_objects(c.accepted(("media",)))


def media_entries(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return md.media_entries(_objects(_ctx(spark, folder, settings)))


def media_course_bridge(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    return md.course_links(_objects(c), c.settings)


def rejected_category_ids(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    return md.rejected_category_ids(_objects(c), c.settings)


def media_window_resume_points(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return md.media_window_resume_points(_objects(_ctx(spark, folder, settings)))


def media_window_overlap(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return md.media_window_overlap(_objects(_ctx(spark, folder, settings)))


def media_links_per_course(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return md.media_links_per_course(media_course_bridge(spark, folder, settings))


def unlinked_media(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    objects = _objects(c)
    return md.unlinked_media(md.media_entries(objects), md.course_links(objects, c.settings))


def approx_media_duration_quantiles(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    objects = _objects(c)
    return md.duration_quantiles(md.media_entries(objects), md.course_links(objects, c.settings))


def media_catalog_incremental(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Inserts newly listed media into a store seeded with the folder's loaded
    media; returns the inserted rows."""
    c = _ctx(spark, folder, settings)
    store = _store(c, "media-catalog", ("media_loaded",))
    return loads.load_media_catalog(store, _objects(c), loads.media_mark(store, c.settings))


def media_course_links_incremental(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Inserts new media, then their new course links, into a store seeded with
    the folder's loaded tables; returns the inserted links."""
    c = _ctx(spark, folder, settings)
    store = _store(c, "media-links", ("media_loaded", "media_course_loaded"))
    objects = _objects(c)
    mark = loads.media_mark(store, c.settings)
    loads.load_media_catalog(store, objects, mark)
    return loads.load_media_links(store, objects, mark, c.settings)


# -------------------------------------------------------------- placements


def course_tool_set(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    return pl.course_tool_set(c.accepted(("tool_courses",)), c.settings)


def _placed(c: Context):
    acc, courses, tabs = c.placement_inputs()
    return acc, pl.placement_tabs(tabs, courses, c.t.tool_type)


def lti_placements(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    _, placed = _placed(_ctx(spark, folder, settings))
    return pl.lti_placements(placed)


def zoom_meetings(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    acc, placed = _placed(c)
    return pl.zoom_meetings(acc, placed, c.settings)


def meetings_per_placement_month(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    return pl.meetings_per_placement_month(zoom_meetings(spark, folder, settings), c.settings)


def placements_by_account_tool(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    return pl.placements_by_account_tool(lti_placements(spark, folder, settings), c.t.tool_type)


def hidden_tool_tabs(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    _, _, tabs = c.placement_inputs()
    return pl.hidden_tool_tabs(tabs, c.t.tool_type)


def unsupported_tool_tabs(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    _, _, tabs = c.placement_inputs()
    return pl.unsupported_tool_tabs(tabs, c.t.tool_type)


def missing_meeting_pages(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return pl.missing_meeting_pages(_ctx(spark, folder, settings).accepted(("meetings",)))


def launch_script_values(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    return pl.launch_script_values(c.accepted(("launch_page",)), c.settings)


def launch_form_fields(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return _form_fields(resource_pages(_ctx(spark, folder, settings).accepted(("launch_page",)), "launch_page"))


# -------------------------------------------------------------------- runs


def warehouse_freshness(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return runs.warehouse_freshness(_ctx(spark, folder, settings).t.warehouse_meta)


def job_run_durations(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    return runs.job_run_durations(_ctx(spark, folder, settings).t.job_history)


def last_job_runs(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    return runs.last_job_runs(c.t.job_history, c.t.source_status)


# ------------------------------------------------------- jobs with output


def _store(c: Context, purpose: str, tables=loads.RUN_TABLES, prior_course: bool = False):
    """The lasting store of the settings, or a new one; tables it lacks are copied from the inputs."""
    return loads.new_store(c.spark, c.settings.store or scratch_path(c.spark, purpose), c.t, tables, prior_course)


def course_catalog_load(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    return loads.run_course_catalog(_store(c, "catalog", prior_course=True), c.t, c.settings)


def media_usage_load(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    return loads.run_media_usage(_store(c, "media", loads.MEDIA_TABLES), c.t, c.settings)


def media_usage_load_second_run(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Runs the media load twice on one store, a day apart; returns the hourly rows of the second run."""
    c = _ctx(spark, folder, settings)
    store = _store(c, "media", loads.MEDIA_TABLES)
    loads.run_media_usage(store, c.t, c.settings)
    next_day = dataclasses.replace(c.settings, as_of=c.settings.as_of + dt.timedelta(days=1))
    return loads.run_media_usage(store, c.t, next_day)


# The past period that the sample backfill recounts.
BACKFILL = (dt.datetime(2025, 9, 15, tzinfo=UTC), dt.datetime(2025, 9, 29, tzinfo=UTC))


def hourly_media_backfill(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Recounts the loaded hours of ``BACKFILL``; returns the hourly table as it then stands."""
    c = _ctx(spark, folder, settings)
    return loads.backfill_hourly(_store(c, "backfill", ("hourly_loaded",)), c.t.caliper_events, *BACKFILL, c.settings)


def inventory_csv_export(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Runs the course catalog load and copies its tables to CSV; returns what was written."""
    c = _ctx(spark, folder, settings)
    store = _store(c, "catalog", prior_course=True)
    loads.run_course_catalog(store, c.t, c.settings)
    return loads.export_inventory(store, scratch_path(c.spark, "csv"))


def tool_placement_load(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    return loads.run_tool_placements(_store(c, "placements"), c.t, c.settings)


def placement_csv_export(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    out = scratch_path(c.spark, "csv")
    return loads.run_tool_placements(_store(c, "placements"), c.t, c.settings, csv_dir=out)


# Tables a reset empties in the sample run, with one name the store does not have.
RESET_REQUEST = ("hourly_loaded", "media_loaded", "media_course_loaded", "lti_zoom")


def reset_loaded_tables(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    return loads.reset_tables(_store(c, "reset", loads.MEDIA_TABLES), RESET_REQUEST)


# Parameters of the sample audited run: a catalog run and its two sources.
AUDIT_RUN = {
    "job_name": "course_catalog",
    "started_at": dt.datetime(2025, 12, 19, 6, 0, 0, tzinfo=UTC),
    "finished_at": dt.datetime(2025, 12, 19, 6, 42, 10, tzinfo=UTC),
    "sources": [("LMS_API", None), ("LMS_WAREHOUSE", dt.datetime(2025, 12, 18, 6, 12, 45, 123456, tzinfo=UTC))],
}


def run_audit(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    run = AUDIT_RUN
    return loads.record_run(_store(c, "audit"), run["job_name"], run["started_at"], run["sources"], run["finished_at"])


# --------------------------------------------------------------- streaming


def _stream(c: Context, name: str, purpose: str, job, *more) -> str:
    """Run a stream job over one whole table; the folder it wrote to."""
    root, table = scratch_path(c.spark, purpose), getattr(c.t, name)
    source = ingest.table_source(table, table_path(c.folder, name))
    ingest.require_input(job(c.spark, source, f"{root}/out", f"{root}/checkpoint", None, *more), table)
    return f"{root}/out"


def accepted_pages_stream(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    return ingest.bronze_pages(c.spark, _stream(c, "api_pages", "pages-stream", ingest.ingest_pages))


def caliper_event_dedup_stream(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    return ingest.deduplicated_events(c.spark, _stream(c, "caliper_events", "event-dedup", ingest.dedup_events))


def hourly_media_starts_stream(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    c = _ctx(spark, folder, settings)
    out = _stream(c, "caliper_events", "hourly-stream", ingest.stream_hourly_starts, c.settings)
    return ingest.hourly_starts_result(c.spark, c.t.caliper_events, out, c.settings, ended=True)


def event_table_load(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Writes the event log as a typed table by day; returns it."""
    c = _ctx(spark, folder, settings)
    return ingest.event_table(c.spark, _stream(c, "caliper_events", "event-table", ingest.load_event_table, c.settings))
