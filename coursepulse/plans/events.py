"""Media-start events from the caliper event log, and their rollups.

The event log is the largest input. Every job here starts with the same scan:
the app, type and action tests are plain equality / IN predicates on top-level
columns, so they are pushed into the Parquet scan; the JSON of the survivors is
read once with ``get_json_object`` (streaming parse, no Python). Rollups group
after a map-side partial aggregate, so the hot course never reaches one reducer
unreduced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.columns import hour_label, json_value, padded_ascii_int, valid_json, week_start
from coursepulse.settings import DEFAULTS, EVENT_ACTOR_PATH, EVENT_ID_PATH, EVENT_OBJECT_PATH, Settings


def start_filter(settings: Settings = DEFAULTS) -> Column:
    """App, type and action tests of a media start (exact, case-sensitive)."""
    return (
        F.col("ed_app").isin(*settings.media_apps)
        & (F.col("type") == settings.media_event_type)
        & (F.col("action") == settings.media_start_action)
    )


def course_id_text(settings: Settings = DEFAULTS) -> Column:
    """The course id value as text (numbers as written, strings unquoted)."""
    return json_value("event", settings.course_id_path)


def with_course_text(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the course id text as column ``_raw``, parsed once per row.

    The one-element ``inline`` is a plan barrier: filters on ``_raw`` stay above
    it, so the JSON is not parsed again for the filter and for the projection.
    """
    return events.select("*", F.inline(F.array(F.struct(course_id_text(settings).alias("_raw")))))


def media_start_events(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Qualifying media starts with their course id; repeats kept.

    A course id counts when the JSON value (string or number) is ASCII digits
    after trimming white space; bad JSON, absent, null or malformed values drop
    the event. Typed events (``typed_events``) are taken as they are, without JSON.
    """
    if "course_id" in events.columns:
        starts = events.where(start_filter(settings) & F.col("course_id").isNotNull())
        return starts.select("event_time", "course_id", "actor", "event_id")
    raw = with_course_text(events.where(start_filter(settings)), settings)
    starts = raw.select("event_time", padded_ascii_int("_raw").alias("course_id"), "event")
    starts = starts.where(F.col("course_id").isNotNull())
    return starts.select(
        "event_time",
        "course_id",
        F.get_json_object(F.col("event"), EVENT_ACTOR_PATH).alias("actor"),
        "event",
    )


# Columns of the typed event table.
TYPED_EVENTS = (
    "event_time timestamp, day date, ed_app string, type string, action string, event_id string, actor string, "
    "medium string, course_id bigint"
)


def unusable(event: Column) -> Column:
    """Why an event's text can't be read: 'missing' or 'invalid'; else null."""
    return F.when(event.isNull(), F.lit("missing")).when(~valid_json(event), F.lit("invalid"))


def typed_events(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Events whose JSON is valid, with what jobs read from it as columns.

    Ids are taken where they are texts, unchanged, or whole numbers, as digits.
    """

    def text_or_number(path: str) -> Column:
        value = F.try_variant_get("_json", path, "variant")
        kind = F.schema_of_variant(value)
        return F.when(kind.rlike(r"^(STRING|BIGINT|DECIMAL\(\d+,0\))$"), F.try_variant_get("_json", path, "string"))

    parsed = events.select("*", F.inline(F.array(F.struct(F.try_parse_json("event").alias("_json")))))
    return parsed.select(
        "event_time",
        F.to_date("event_time").alias("day"),
        "ed_app",
        "type",
        "action",
        text_or_number(EVENT_ID_PATH).alias("event_id"),
        text_or_number(EVENT_ACTOR_PATH).alias("actor"),
        text_or_number(EVENT_OBJECT_PATH).alias("medium"),
        padded_ascii_int(F.get_json_object("event", settings.course_id_path)).alias("course_id"),
    )


def media_start_rejects(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Media starts dropped only for their course id, with the reason."""
    raw = with_course_text(events.where(start_filter(settings)), settings)
    rejected = raw.where(padded_ascii_int("_raw").isNull())
    bad_json = ~valid_json("event")
    reason = (
        F.when(bad_json, F.lit("bad_json"))
        .when(F.col("_raw").isNull(), F.lit("missing"))
        .otherwise(F.lit("malformed"))
    )
    return rejected.select("event_time", reason.alias("reason"), F.when(reason == "malformed", F.col("_raw")).alias("raw"))


def bounded(starts: DataFrame, after: dt.datetime | Column | None, before: dt.datetime | Column | None) -> DataFrame:
    """Rows strictly after ``after`` and strictly before ``before``.

    The time predicates reach the Parquet scan. When the table carries a date column,
    ``event_date`` or ``day`` (an event log laid out by day), matching
    date predicates are added so whole partitions are pruned -- an incremental
    run then reads only the days after its mark.
    """
    cond = F.lit(True)
    date = next((c for c in ("event_date", "day") if c in starts.columns), None)
    if after is not None:
        lo = after if isinstance(after, Column) else F.lit(after)
        cond = cond & (F.col("event_time") > lo)
        if date:
            cond = cond & (F.col(date) >= F.to_date(lo))
    if before is not None:
        hi = before if isinstance(before, Column) else F.lit(before)
        cond = cond & (F.col("event_time") < hi)
        if date:
            cond = cond & (F.col(date) <= F.to_date(hi))
    return starts.where(cond)


def hourly_rollup(starts: DataFrame) -> DataFrame:
    """Per UTC hour and course: latest start and number of starts.

    Groups on the truncated timestamp (a fixed-width key) and formats the label
    after the aggregate.
    """
    agg = starts.groupBy(F.date_trunc("hour", "event_time").alias("_hour"), "course_id").agg(
        F.max("event_time").alias("event_time_utc_latest"),
        F.count(F.lit(1)).alias("event_count"),
    )
    return agg.select(
        hour_label("_hour").alias("event_hour_utc"),
        "course_id",
        "event_time_utc_latest",
        "event_count",
    )


def hourly_rollup_distinct_events(starts: DataFrame) -> DataFrame:
    """As :func:`hourly_rollup`, but rows sharing an event id count once;
    rows without an id count each."""
    typed = "event_id" in starts.columns
    with_id = starts.withColumn("_eid", F.col("event_id") if typed else F.get_json_object(F.col("event"), EVENT_ID_PATH))
    # Collapse redeliveries first: (hour, course, id) is fine-grained, so this
    # shuffle is balanced even for the hot course.
    per_id = with_id.groupBy(
        F.date_trunc("hour", "event_time").alias("_hour"),
        "course_id",
        "_eid",
    ).agg(F.max("event_time").alias("_latest"), F.count(F.lit(1)).alias("_rows"))
    agg = per_id.groupBy("_hour", "course_id").agg(
        F.max("_latest").alias("event_time_utc_latest"),
        F.sum(F.when(F.col("_eid").isNull(), F.col("_rows")).otherwise(F.lit(1))).cast("long").alias("event_count"),
    )
    return agg.select(hour_label("_hour").alias("event_hour_utc"), "course_id", "event_time_utc_latest", "event_count")


def daily_media_starts(starts: DataFrame) -> DataFrame:
    return starts.groupBy("course_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("starts"),
        F.min("event_time").alias("first_start"),
        F.max("event_time").alias("last_start"),
    )


def daily_distinct_viewers(starts: DataFrame) -> DataFrame:
    """Exact distinct actors per course and day.

    Two-level aggregate: (course, day, actor) first -- fine-grained and
    partially aggregated -- then per (course, day).
    """
    per_actor = (
        starts.where(F.col("actor").isNotNull())
        .groupBy("course_id", F.to_date("event_time").alias("day"), "actor")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_actor.groupBy("course_id", "day").agg(
        F.count(F.lit(1)).alias("viewers"), F.sum("_n").cast("long").alias("starts")
    )


def approx_daily_distinct_viewers(starts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct actors per course and day from mergeable HLL sketches.

    Each group keeps one sketch (exact lists for small groups, 2^k registers at
    most), so the hot course costs the same as any other; relative error is
    about 1.04 / sqrt(2^k) (0.8% for k = 14).
    """
    agg = (
        starts.where(F.col("actor").isNotNull())
        .groupBy("course_id", F.to_date("event_time").alias("day"))
        .agg(F.hll_sketch_agg("actor", lg_config_k).alias("_sketch"), F.count(F.lit(1)).alias("starts"))
    )
    return agg.select("course_id", "day", F.hll_sketch_estimate("_sketch").alias("viewers"), "starts")


def weekly_top_courses(starts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` courses with most starts in each (Monday-based, UTC) week.

    Counts are reduced per (week, course) first; the rank filter is planned as a
    window group limit, which keeps only the top rows per week on each map side
    before the shuffle by week.
    """
    counts = starts.groupBy(week_start("event_time").alias("week_start"), "course_id").agg(
        F.count(F.lit(1)).alias("starts")
    )
    w = Window.partitionBy("week_start").orderBy(F.desc("starts"), F.asc("course_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("week_start", F.col("rank").cast("int").alias("rank"), "course_id", "starts")


def starts_per_course(starts: DataFrame) -> DataFrame:
    return starts.groupBy("course_id").agg(F.count(F.lit(1)).alias("media_starts"))
