"""What to ask the APIs for next, worked out from the responses that have landed.

A gathering run asks for some keys of each resource (courses of the configured terms,
enrollments of the courses found there, and so on). Its next requests are the first
pages of keys never asked for, failed pages that may be tried again, and pages that a
landed one announces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse import schemas
from coursepulse.functions.columns import next_link
from coursepulse.plans.inventory import available, enrollment_page_info
from coursepulse.plans.paging import PAGED_RESOURCES
from coursepulse.plans.placements import missing_meeting_pages
from coursepulse.settings import DEFAULTS, Settings
from coursepulse.sources.landed import PAGE_KEY, resource_pages

REQUEST = ["resource", "request_key"]
# Resources whose pages lead to further pages.
CONTINUED_RESOURCES = (*PAGED_RESOURCES, "enrollments", "meetings")
# Resources whose keys are chosen by whoever starts a run, so the landed ones count.
CHOSEN_RESOURCES = ("tool_courses", "media")


def wanted_keys(
    states: DataFrame,
    courses: DataFrame,
    undated: DataFrame,
    surveyed: DataFrame,
    meeting_tabs: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """The keys a run needs, one row per ``resource`` and ``request_key``.

    ``states`` has the landed pages (``paging.retry_backlog``), ``courses`` the current
    courses, ``undated`` those whose publish date must be looked up, ``surveyed`` those
    whose tools are surveyed, and ``meeting_tabs`` the meeting tool's tabs in them.
    """

    def keys(df: DataFrame, key: Column | str, *resources: str) -> DataFrame:
        names = F.explode(F.array(*map(F.lit, resources)))
        return df.select(names.alias("resource"), F.col(key).cast("string").alias("request_key"))

    terms = states.sparkSession.createDataFrame([(t,) for t in settings.inventory_terms], "term_id long")
    parts = [
        keys(terms, "term_id", "term", "courses"),
        keys(courses, "account_id", "account"),
        keys(courses, "canvas_id", "enrollments"),
        keys(available(courses), "canvas_id", "activity"),
        keys(undated, "canvas_id", "audit"),
        keys(surveyed, "course_id", "tabs"),
        keys(meeting_tabs, "request_key", "launch_page", "meetings"),
        states.where(F.col("resource").isin(*CHOSEN_RESOURCES)).select(*REQUEST),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("request_key").isNotNull()).distinct()


def following_pages(accepted: DataFrame) -> DataFrame:
    """For each accepted page, the page after it: ``continue_at`` is its URL or cursor,
    and ``announced`` tells whether there is more to read.

    Audit logs run from new to old and are read for the latest publish event only, so
    nothing more is read of a course once a page holds one.
    """
    after = (F.col("page_no") + 1).alias("page_no")
    linked = accepted.where(F.col("resource").isin(*PAGED_RESOURCES)).select(
        *REQUEST, after, next_link("link_header").alias("continue_at")
    )
    events = F.from_json("body", schemas.AUDIT_PAYLOAD)["events"]
    found = (
        resource_pages(accepted, "audit")
        .where(F.exists(events, lambda e: e["event_type"] == "published"))
        .select(*REQUEST, F.lit(True).alias("found"))
        .distinct()
    )
    linked = linked.join(found, REQUEST, "left").select(
        *PAGE_KEY, "continue_at", (F.col("continue_at").isNotNull() & F.col("found").isNull()).alias("announced")
    )
    listed = enrollment_page_info(accepted).select(
        F.lit("enrollments").alias("resource"),
        "request_key",
        after,
        F.col("end_cursor").alias("continue_at"),
        F.coalesce("has_next", F.lit(False)).alias("announced"),
    )
    return linked.unionByName(listed)


def next_requests(states: DataFrame, wanted: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per page to ask for, with the ``reason``: ``first``, ``retry`` or ``next``.

    ``continue_at`` is the URL or cursor that the page before gave, if any. An announced
    page with any landed attempt is left to the retry rules, so a page given up stays so.
    """
    following = following_pages(accepted)
    first = wanted.join(states.select(*REQUEST), REQUEST, "left_anti").select(
        *REQUEST, F.lit(1).alias("page_no"), F.lit("first").alias("reason")
    )
    meetings = missing_meeting_pages(accepted).select(F.lit("meetings").alias("resource"), "request_key", "page_no")
    announced = following.where("announced").select(*PAGE_KEY).unionByName(meetings)
    further = announced.join(states, PAGE_KEY, "left_anti").withColumn("reason", F.lit("next"))
    again = states.where(F.col("state") == "retry").select(*PAGE_KEY, F.lit("retry").alias("reason"))
    continued = further.unionByName(again).join(wanted, REQUEST, "left_semi")
    return (
        first.unionByName(continued)
        .join(following.drop("announced"), PAGE_KEY, "left")
        .select(*PAGE_KEY, "reason", "continue_at")
    )
