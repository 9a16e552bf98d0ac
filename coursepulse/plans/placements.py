"""External-tool placements: which supported tools sit visibly in the
navigation of surveyed courses, and the meeting history of video-meeting
placements.

Ids are dense and follow course order then tab position, numbered with
distributed range offsets (``operators.ordering.sequence_ids``), so a rerun on
the same inputs gives identical ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from coursepulse import schemas
from coursepulse.functions.columns import DIGITS, json_has_key, script_value, trailing_token
from coursepulse.operators.ordering import first_by, sequence_ids
from coursepulse.settings import DEFAULTS, MEETING_TIME_FORMAT, Settings
from coursepulse.sources.landed import explode_records, resource_pages


# Listing order of a surveyed course: listed before extra, then where it was listed.
COURSE_ORDER = ["_group", "_key_seq", "_page_no", "_pos"]


def tool_courses(accepted: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Published courses of the configured terms, then extra requested courses
    not already listed (extras skip the published test); one row per course at
    its first position, with the order columns ``COURSE_ORDER``."""
    pages = resource_pages(accepted, "tool_courses")
    recs = explode_records(pages, ArrayType(schemas.TOOL_COURSE_RECORD)).select(
        "request_key",
        F.col("key_seq").alias("_key_seq"),
        F.col("page_no").alias("_page_no"),
        F.col("pos").alias("_pos"),
        F.col("rec.id").alias("course_id"),
        F.col("rec.account_id").alias("account_id"),
        F.col("rec.name").alias("name"),
        F.col("rec.term_id").alias("term_id"),
        F.col("rec.published").alias("published"),
    ).where(F.col("course_id").isNotNull())
    term_keys = [f"term:{t}" for t in settings.placement_terms]
    listed = recs.where(
        F.col("request_key").isin(*term_keys)
        & F.coalesce(F.col("published"), F.lit(False))
        & F.col("term_id").isin(*settings.placement_terms)
    ).withColumn("_group", F.lit(0))
    extras = (
        recs.where(F.col("request_key").startswith("course:"))
        .join(listed.select("course_id"), "course_id", "left_anti")
        .withColumn("_group", F.lit(1))
    )
    both = listed.unionByName(extras)
    return first_by(both, ["course_id"], COURSE_ORDER, ["account_id", "name", *COURSE_ORDER])


def course_tool_set(accepted: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Surveyed courses numbered from 1 (``course_order``) in listing order."""
    numbered = sequence_ids(tool_courses(accepted, settings), COURSE_ORDER, id_col="course_order", start=1)
    return numbered.select("course_id", "account_id", "name", F.col("course_order").cast("int").alias("course_order"))


def course_tabs(accepted: DataFrame, courses: DataFrame) -> DataFrame:
    """Navigation tabs of surveyed courses, with the raw tab JSON kept so the
    presence of a ``hidden`` key can be told apart from a null value."""
    ids = courses.select(F.col("course_id").cast("string").alias("request_key"))
    pages = resource_pages(accepted, "tabs").join(ids, "request_key", "left_semi")
    raw = explode_records(pages, ArrayType(StringType())).withColumnRenamed("rec", "tab_json")
    tab = F.from_json("tab_json", schemas.TAB_RECORD)
    token = trailing_token(tab["id"])
    return raw.select(
        F.col("request_key").cast("long").alias("course_id"),
        "page_no",
        "pos",
        tab["id"].alias("tab_id"),
        tab["label"].alias("label"),
        F.when(token.rlike(DIGITS), token.try_cast("long")).alias("tool_id"),
        json_has_key("tab_json", "hidden").alias("has_hidden"),
        F.coalesce(F.get_json_object("tab_json", "$.hidden"), F.lit("null")).alias("hidden_value"),
    )


def _supported(tabs: DataFrame, tool_type: DataFrame) -> DataFrame:
    tools = tool_type.select(F.col("canvas_id").alias("tool_id"))
    return tabs.where(F.col("tool_id").isNotNull()).join(tools, "tool_id", "left_semi")


def kept_tabs(tabs: DataFrame, courses: DataFrame, tool_type: DataFrame) -> DataFrame:
    """Visible supported tool tabs with their course's details."""
    kept = _supported(tabs, tool_type).where(~F.col("has_hidden"))
    return kept.join(courses, "course_id")


def placement_tabs(tabs: DataFrame, courses: DataFrame, tool_type: DataFrame) -> DataFrame:
    """Kept tabs numbered from 1 by course order, then page and tab position.

    ``courses`` come from :func:`tool_courses`; ordering by their listing key
    gives the same ids as ordering by the dense course number, without
    numbering the courses first.
    """
    order = [*COURSE_ORDER, "page_no", "pos"]
    return sequence_ids(kept_tabs(tabs, courses, tool_type), order, id_col="id", start=1)


def lti_placements(placed: DataFrame) -> DataFrame:
    return placed.select(
        "id",
        "course_id",
        "account_id",
        F.col("name").alias("course_name"),
        F.col("tool_id").alias("placement_type_id"),
    )


def hidden_tool_tabs(tabs: DataFrame, tool_type: DataFrame) -> DataFrame:
    """Supported tool tabs left out because they carry a hidden key, by value."""
    hidden = _supported(tabs, tool_type).where(F.col("has_hidden"))
    return hidden.groupBy(F.col("tool_id").alias("placement_type_id"), "hidden_value").agg(
        F.count(F.lit(1)).alias("tabs")
    )


def unsupported_tool_tabs(tabs: DataFrame, tool_type: DataFrame) -> DataFrame:
    tools = tool_type.select(F.col("canvas_id").alias("tool_id"))
    other = tabs.where(F.col("tool_id").isNotNull()).join(tools, "tool_id", "left_anti")
    return other.groupBy("tool_id").agg(
        F.count(F.lit(1)).alias("tabs"), F.count_distinct("course_id").alias("courses")
    )


def meeting_tabs(kept: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Kept tabs whose label, upper-cased, is the meeting tool's label, with the
    ``request_key`` of their launch page and meetings."""
    key = F.concat(F.col("course_id").cast("string"), F.lit(":"), F.col("tab_id"))
    return kept.where(F.upper("label") == settings.meeting_label).withColumn("request_key", key)


def zoom_meetings(accepted: DataFrame, placed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Meeting history of the meeting tool's placements; ids from 0 by placement,
    page and position."""
    zoom = meeting_tabs(placed, settings).select(F.col("id").alias("lti_placement_id"), "request_key")
    pages = resource_pages(accepted, "meetings").join(zoom, "request_key")
    items = explode_records(
        pages, schemas.MEETING_PAYLOAD, "result.list", keep=("lti_placement_id", "page_no")
    )
    local = F.try_to_timestamp(F.col("rec.startTime"), F.lit(MEETING_TIME_FORMAT))
    rows = items.select(
        "lti_placement_id",
        "page_no",
        "pos",
        F.col("rec.meetingId").alias("meeting_id"),
        F.col("rec.hostId").alias("host_id"),
        F.to_utc_timestamp(local, settings.meeting_time_zone).alias("start_time"),
        F.col("rec.status").alias("status"),
    )
    numbered = sequence_ids(rows, ["lti_placement_id", "page_no", "pos"], id_col="id", start=0)
    return numbered.select("id", "lti_placement_id", "meeting_id", "host_id", "start_time", "status")


def meetings_per_placement_month(meetings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    local = F.from_utc_timestamp("start_time", settings.meeting_time_zone)
    return meetings.groupBy("lti_placement_id", F.date_format(local, "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("meetings"), F.count_distinct("host_id").alias("hosts")
    )


def placements_by_account_tool(placements: DataFrame, tool_type: DataFrame) -> DataFrame:
    """Tool adoption per account and tool type, with the tool's report group."""
    counts = placements.groupBy("account_id", "placement_type_id").agg(
        F.count_distinct("course_id").alias("courses"), F.count(F.lit(1)).alias("placements")
    )
    tools = tool_type.select(F.col("canvas_id").alias("placement_type_id"), "des", "rpt_group_nm")
    return counts.join(tools, "placement_type_id", "left").select(
        "account_id", "placement_type_id", "des", "rpt_group_nm", "courses", "placements"
    )


def missing_meeting_pages(accepted: DataFrame) -> DataFrame:
    """Meeting-history pages announced by the first response but not landed."""
    pages = resource_pages(accepted, "meetings")
    result = F.from_json("body", schemas.MEETING_PAYLOAD)["result"]
    with_result = pages.select("request_key", "page_no", result.alias("r")).where(F.col("r").isNotNull())
    first = first_by(with_result, ["request_key"], ["page_no"], ["r"])
    total, size = F.col("r.total"), F.col("r.pageSize")
    n = F.when((total > 0) & (size > 0), F.ceil(total / size).cast("int")).otherwise(F.lit(0))
    expected = first.where(n > 0).select("request_key", F.explode(F.sequence(F.lit(1), n)).alias("page_no"))
    landed = pages.select("request_key", "page_no")
    return expected.join(landed, ["request_key", "page_no"], "left_anti")


def launch_script_values(accepted: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    pages = resource_pages(accepted, "launch_page")
    return pages.select("request_key", script_value("body", settings.script_key).alias("value"))
