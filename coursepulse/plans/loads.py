"""The three jobs as runs with side effects: course catalog (full snapshot
replace), media usage (incremental appends) and tool placements (snapshot
replace), each recording its run on success.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coursepulse import schemas
from coursepulse.operators.checks import conform, orphans
from coursepulse.operators.ordering import sequence_ids
from coursepulse.operators.scalars import time_of
from coursepulse.operators.sinks import Part, Store, run_concurrently, write_csv
from coursepulse.plans import events as ev
from coursepulse.plans import inventory as inv
from coursepulse.plans import media as md
from coursepulse.plans import placements as pl
from coursepulse.plans import reports as rp
from coursepulse.plans import runs
from coursepulse.settings import DEFAULTS, Settings
from coursepulse.sources.landed import accepted_pages

# Landed resources each job reads; pages of other resources are never scanned.
INVENTORY_RESOURCES = ("term", "courses", "account", "enrollments", "activity", "audit")
PLACEMENT_RESOURCES = ("tool_courses", "tabs", "meetings")

INVENTORY_GROUP = "inventory"
PLACEMENT_GROUP = "placements"
APPENDED_TABLES = {
    "hourly_loaded": schemas.HOURLY_LOADED,
    "media_loaded": schemas.MEDIA_LOADED,
    "media_course_loaded": schemas.MEDIA_COURSE_LOADED,
    "job_history": schemas.JOB_HISTORY,
    "source_status": schemas.SOURCE_STATUS,
}


# Times and ids whose largest value the store keeps, as marks for the next run.
TRACKED = {
    "hourly_loaded": ("event_time_utc_latest", "id"),
    "media_loaded": ("created_at", None),
    "job_history": (None, "id"),
    "source_status": (None, "id"),
}


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


# Tables each job needs in its store.
RUN_TABLES = ("job_history", "source_status")
MEDIA_TABLES = ("hourly_loaded", "media_loaded", "media_course_loaded", *RUN_TABLES)


def bootstrap(store: Store, inputs, tables=tuple(APPENDED_TABLES), prior_course: bool = True) -> None:
    """First use of a store: copy the named loaded tables of an input folder
    into it and, for the inventory, publish the previous course table as the
    current snapshot. Tables already in the store are left alone."""
    missing = [name for name in tables if not store.exists(name)]
    store.commit(*run_concurrently([lambda n=name: store.stage(n, getattr(inputs, n)) for name in missing]))
    if prior_course and store.published_id(INVENTORY_GROUP) is None:
        store.publish(INVENTORY_GROUP, {"course": conform(inputs.course_snapshot, schemas.COURSE)})


def record_run(store: Store, job_name: str, started: dt.datetime, sources, finished: dt.datetime | None = None, parts: Sequence[Part] = ()) -> DataFrame:
    """Append one job_history row and one source_status row per source, in one commit
    with the other ``parts`` that the run staged."""
    ids = store.next_id("job_history"), store.next_id("source_status")
    job, st = runs.audit_rows(store.spark, *ids, job_name, started, finished or _now(), sources)
    store.commit(*parts, store.stage("job_history", job), store.stage("source_status", st))
    return runs.audit_report(job, st)


# --------------------------------------------------------------- inventory


def build_inventory(
    pages: DataFrame,
    section_dim: DataFrame,
    prior: DataFrame,
    settings: Settings = DEFAULTS,
    staging: str | None = None,
) -> dict[str, DataFrame]:
    """The six inventory tables from one set of accepted pages.

    With ``staging`` (a folder on shared storage), the accepted pages are
    written once, partitioned by resource, and every table reads only its
    resource's files; the retained-course list (five tables depend on it) and
    the enrollment nodes (two tables) are checkpointed. Without it the plan
    recomputes them per table.
    """
    accepted = accepted_pages(pages.where(F.col("resource").isin(*INVENTORY_RESOURCES)))
    if staging is not None:
        schema = accepted.schema
        accepted.write.mode("errorifexists").partitionBy("resource").parquet(f"{staging}/accepted")
        # Read back with the known schema: an empty partitioned write has no
        # files to infer it from.
        staged = accepted.sparkSession.read.schema(schema).parquet(f"{staging}/accepted")
        accepted = staged.select(*schema.fieldNames())
    courses = inv.current_courses(accepted, settings)
    if staging is not None:
        courses = courses.checkpoint(eager=True)
    nodes = inv.enrollment_nodes(accepted, courses)
    if staging is not None:
        # Enrollment and section tables both read the nodes: parse the largest
        # bodies once and keep only their compact columns.
        nodes = nodes.checkpoint(eager=True)
    dates = inv.course_publish_dates(courses, prior, inv.latest_publish_event(accepted))
    return {
        "term": inv.term_table(accepted, settings),
        "account": inv.account_table(accepted, courses),
        "course": inv.course_table(courses, dates),
        "course_section": inv.section_table(nodes, section_dim),
        "enrollment": inv.enrollment_table(nodes),
        "canvas_course_usage": inv.course_usage_table(inv.activity_rows(accepted, courses)),
    }


def run_course_catalog(store: Store, inputs, settings: Settings = DEFAULTS) -> DataFrame:
    """Rebuild and publish the inventory snapshot; returns the new course table.

    The previous course table is read from the published snapshot before the
    new one is written. The snapshot is checked (keys, lengths, foreign keys)
    and published only if clean; the run is recorded after publishing.
    """
    started = _now()
    prior = store.read_published(INVENTORY_GROUP, "course", schemas.COURSE)
    if prior is None:
        prior = store.spark.createDataFrame([], schemas.COURSE)
    # A warehouse without its update time counts as current (the run's time).
    freshness = time_of(runs.warehouse_update_time(inputs.warehouse_meta), F.col("data_updated_at"))
    staging = f"{store.root}/_staging/{started:%Y%m%dT%H%M%S%f}"
    tables = build_inventory(inputs.api_pages, inputs.section_dim, prior, settings, staging=staging)
    store.publish(INVENTORY_GROUP, tables, check=_inventory_check, blocking=_inventory_blocking)
    record_run(
        store,
        "course_catalog",
        started,
        [("LMS_API", None), ("LMS_WAREHOUSE", freshness)],
    )
    return store.read_published(INVENTORY_GROUP, "course", schemas.COURSE)


def _inventory_check(tables: dict[str, DataFrame]) -> DataFrame:
    return rp.built_table_violations(tables)


def _inventory_blocking():
    """Breaks that reject a snapshot: a null or repeated primary key. Sections
    may repeat by design (the warehouse is not deduplicated), and length,
    name-uniqueness and foreign-key breaks are stored with the snapshot for
    review rather than dropping courses from it."""
    key_rule = F.col("rule").isin("canvas_id:not_null", "canvas_id:unique", "course_id:not_null")
    return key_rule & ~((F.col("table_name") == "course_section") & (F.col("rule") == "canvas_id:unique"))


# Columns of the CSV copies, in their order.
CSV_COLUMNS = {
    "term": ["canvas_id", "name", "sis_id", "start_at", "end_at"],
    "account": ["canvas_id", "name", "sis_id"],
    "course": ["canvas_id", "sis_id", "name", "account_id", "term_id", "created_at", "workflow_state", "published_at"],
    "course_section": ["canvas_id", "name", "sis_id"],
    "enrollment": ["canvas_id", "user_id", "course_id", "course_section_id", "role_type", "workflow_state"],
    "canvas_course_usage": ["date", "views", "participations", "course_id"],
}


def export_inventory(store: Store, csv_dir: str) -> DataFrame:
    """Write the published inventory as one CSV folder per table; returns what was
    written: table, header, records and empty fields, counted on the way out."""
    observed = {name: Observation(f"{name}_csv") for name in CSV_COLUMNS}

    def export(name: str, columns: list[str]) -> None:
        empty = sum((F.col(c).isNull().cast("long") for c in columns), F.lit(0))
        rows = store.read_published(INVENTORY_GROUP, name).select(*columns)
        counted = rows.observe(observed[name], F.count(F.lit(1)).alias("records"), F.coalesce(F.sum(empty), F.lit(0)).alias("empty"))
        write_csv(counted, f"{csv_dir}/{name}")

    run_concurrently([lambda n=name, c=columns: export(n, c) for name, columns in CSV_COLUMNS.items()])
    found = [(name, ",".join(c), observed[name].get["records"], observed[name].get["empty"]) for name, c in CSV_COLUMNS.items()]
    return store.spark.createDataFrame(found, "table_name string, header string, records bigint, empty_fields bigint")


# ------------------------------------------------------------------- media


def load_marks(hourly: DataFrame, media: DataFrame, first_mark: dt.datetime) -> DataFrame:
    h = hourly.agg(md.high_water_mark("event_time_utc_latest", first_mark).alias("mark"))
    m = media.agg(md.high_water_mark("created_at", first_mark).alias("mark"))
    return h.select(F.lit("hourly_loaded").alias("target"), "mark").unionByName(
        m.select(F.lit("media_loaded").alias("target"), "mark")
    )


def hourly_increment(events: DataFrame, mark: dt.datetime, settings: Settings = DEFAULTS) -> DataFrame:
    """Hourly rows strictly after the mark and before the as_of day."""
    cutoff = settings.as_of.astimezone(dt.timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0)
    starts = ev.media_start_events(ev.bounded(events, mark, cutoff), settings)
    return ev.hourly_rollup(starts)


def stage_hourly(store: Store, events: DataFrame, settings: Settings = DEFAULTS) -> Part:
    """Hourly rows after the stored (exclusive) mark, with fresh ids continuing the table."""
    rows = hourly_increment(events, store.latest("hourly_loaded", settings.first_mark), settings)
    order = ["event_time_utc_latest", "course_id", "event_hour_utc"]
    with_ids = sequence_ids(rows, order, "id", store.next_id("hourly_loaded"))
    return store.stage("hourly_loaded", conform(with_ids, schemas.HOURLY_LOADED))


def load_hourly(store: Store, events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Append what ``stage_hourly`` finds; returns the appended rows without their ids."""
    part = stage_hourly(store, events, settings)
    store.commit(part)
    return store.read_part(part, schemas.HOURLY_LOADED).drop("id")


def backfill_hourly(store: Store, events: DataFrame, start: dt.datetime, end: dt.datetime, settings: Settings = DEFAULTS) -> DataFrame:
    """Replace the loaded hours from ``start`` up to ``end`` (whole hours) by a recount
    of their events, as one new version of the table. Other rows keep their ids, new
    ones get unused ids. Returns the whole table without ids; ``recounted`` marks new rows."""
    hourly = store.read("hourly_loaded", schemas.HOURLY_LOADED)
    hour = F.try_to_timestamp("event_hour_utc", F.lit("yyyy-MM-dd HH"))
    exact = F.date_format(hour, "yyyy-MM-dd HH") == F.col("event_hour_utc")
    inside = F.coalesce(exact & (hour >= F.lit(start)) & (hour < F.lit(end)), F.lit(False))
    kept = hourly.where(~inside)
    starts = ev.media_start_events(ev.bounded(events, start - dt.timedelta(microseconds=1), end), settings)
    next_id = store.next_id("hourly_loaded")
    fresh = sequence_ids(ev.hourly_rollup(starts), ["event_time_utc_latest", "course_id", "event_hour_utc"], "id", next_id)
    fresh = conform(fresh, schemas.HOURLY_LOADED).checkpoint(eager=True)
    store.write("hourly_loaded", kept.unionByName(fresh))
    whole = kept.withColumn("recounted", F.lit(False)).unionByName(fresh.withColumn("recounted", F.lit(True)))
    return whole.drop("id")


def media_mark(store: Store, settings: Settings = DEFAULTS) -> dt.datetime:
    """The inclusive media mark, read before this run inserts anything."""
    return store.latest("media_loaded", settings.first_mark)


def stage_media_catalog(store: Store, objects: DataFrame, mark: dt.datetime) -> Part:
    """Media listed at or after the mark whose id is not loaded yet; existing rows are
    never changed."""
    new = md.listed_since(objects, mark)
    return store.stage_absent("media_loaded", new, ["id"], schemas.MEDIA_LOADED)


def stage_media_links(store: Store, objects: DataFrame, mark: dt.datetime, settings: Settings = DEFAULTS) -> Part:
    """Course links of media listed at or after the mark that are not loaded yet."""
    new = md.links_since(objects, mark, settings)
    return store.stage_absent("media_course_loaded", new, md.LINK_KEY, schemas.MEDIA_COURSE_LOADED)


def load_media_catalog(store: Store, objects: DataFrame, mark: dt.datetime) -> DataFrame:
    """Insert what ``stage_media_catalog`` finds; returns the inserted rows."""
    part = stage_media_catalog(store, objects, mark)
    store.commit(part)
    return store.read_part(part, schemas.MEDIA_LOADED)


def load_media_links(store: Store, objects: DataFrame, mark: dt.datetime, settings: Settings = DEFAULTS) -> DataFrame:
    """Insert what ``stage_media_links`` finds; returns the inserted rows. Run after
    :func:`load_media_catalog`, so every linked medium is in the media table."""
    part = stage_media_links(store, objects, mark, settings)
    store.commit(part)
    return store.read_part(part, schemas.MEDIA_COURSE_LOADED)


def run_media_usage(store: Store, inputs, settings: Settings = DEFAULTS) -> DataFrame:
    """Append new hourly rows with fresh ids, newly listed media, their course links and
    the record of the run, all in one commit. Returns the hourly rows.

    A run that breaks off leaves nothing behind that readers or the next run see, and
    a rerun with the same ``as_of`` adds nothing but its record.
    """
    started = _now()
    hourly = stage_hourly(store, inputs.caliper_events, settings)
    objects = md.media_objects(accepted_pages(inputs.api_pages)).checkpoint(eager=True)
    mark = media_mark(store, settings)
    parts = [hourly, stage_media_catalog(store, objects, mark), stage_media_links(store, objects, mark, settings)]
    record_run(store, "media_usage", started, [("EVENT_STORE", None), ("MEDIA_API", None)], parts=parts)
    return store.read_part(hourly, schemas.HOURLY_LOADED).drop("id")


# -------------------------------------------------------------- placements


def build_placements(pages: DataFrame, tool_type: DataFrame, settings: Settings = DEFAULTS) -> dict[str, DataFrame]:
    accepted = accepted_pages(pages.where(F.col("resource").isin(*PLACEMENT_RESOURCES)))
    courses = pl.tool_courses(accepted, settings)
    tabs = pl.course_tabs(accepted, courses)
    placed = pl.placement_tabs(tabs, courses, tool_type).checkpoint(eager=True)
    return {
        "lti_placement": pl.lti_placements(placed),
        "lti_zoom_meeting": pl.zoom_meetings(accepted, placed, settings),
    }


def _placement_check(tool_type: DataFrame):
    def check(tables: dict[str, DataFrame]) -> DataFrame:
        meet = orphans(tables["lti_zoom_meeting"], "lti_placement_id", tables["lti_placement"], pk="id")
        tools = orphans(tables["lti_placement"], "placement_type_id", tool_type)
        return meet.select(F.col("id").cast("string").alias("key")).unionByName(
            tools.select(F.col("id").cast("string").alias("key"))
        )

    return check


def run_tool_placements(store: Store, inputs, settings: Settings = DEFAULTS, csv_dir: str | None = None) -> DataFrame:
    """Replace placements and meetings together; optionally export CSVs."""
    started = _now()
    tables = build_placements(inputs.api_pages, inputs.tool_type, settings)
    store.publish(PLACEMENT_GROUP, tables, check=_placement_check(inputs.tool_type))
    placements = store.read_published(PLACEMENT_GROUP, "lti_placement", schemas.LTI_PLACEMENT)
    if csv_dir is not None:
        write_csv(placements, f"{csv_dir}/lti_placement")
        write_csv(store.read_published(PLACEMENT_GROUP, "lti_zoom_meeting", schemas.LTI_ZOOM_MEETING), f"{csv_dir}/lti_zoom_meeting")
    record_run(store, "tool_placements", started, [("LMS_API", None), ("MEETING_API", None)])
    return placements


# ------------------------------------------------------------------ resets


def reset_tables(store: Store, names) -> DataFrame:
    """Empty the named appended tables (schemas kept); unknown names are
    reported and skipped. Counts are taken before emptying."""
    rows = []
    for name in names:
        schema = APPENDED_TABLES.get(name) if name in ("hourly_loaded", "media_loaded", "media_course_loaded") else None
        if schema is None:
            rows.append((name, False, None))
            continue
        before = store.read_or_empty(name, schema).count()
        store.truncate(name, schema)
        rows.append((name, True, before))
    return store.spark.createDataFrame(rows, "table_name string, emptied boolean, rows_before bigint")


def new_store(spark: SparkSession, root: str, inputs, tables=tuple(APPENDED_TABLES), prior_course: bool = True) -> Store:
    store = Store(spark, root, TRACKED)
    bootstrap(store, inputs, tables, prior_course)
    return store
