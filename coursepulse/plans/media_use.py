"""How media are used: plays per medium, viewing sessions, and students reached."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.columns import valid_json
from coursepulse.plans.events import start_filter
from coursepulse.settings import DEFAULTS, EVENT_ACTOR_PATH, EVENT_OBJECT_PATH, Settings


def media_play_summary(entries: DataFrame, events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per listed medium its plays, distinct viewers and last play; unused ones have 0.

    Plays are reduced per medium and viewer first, so a popular medium is spread
    over its viewers.
    """
    plays = events.where(start_filter(settings)).where(valid_json("event")).select(
        F.substring_index(F.get_json_object("event", EVENT_OBJECT_PATH), "/", -1).alias("id"),
        F.get_json_object("event", EVENT_ACTOR_PATH).alias("actor"),
        "event_time",
    )
    per_viewer = plays.where("id is not null").groupBy("id", "actor").agg(F.count("*").alias("n"), F.max("event_time").alias("last"))
    per_medium = per_viewer.groupBy("id").agg(
        F.sum("n").alias("starts"), F.count("actor").alias("viewers"), F.max("last").alias("last_start")
    )
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return entries.join(per_medium, "id", "left").select("id", "name", "created_at", zero("starts"), zero("viewers"), "last_start")


def viewing_sessions(events: DataFrame, settings: Settings = DEFAULTS, pause: str = "30 minutes") -> DataFrame:
    """Per person, runs of media events that follow each other within ``pause``.

    Runs are found within each person's days, then joined over midnight: an actor
    with very many events, such as a shared account, is sorted day by day, and only
    its runs, a few dozen a day, meet in one place.
    """
    used = F.col("ed_app").isin(*settings.media_apps) & (F.col("type") == settings.media_event_type)
    rows = events.where(used).dropDuplicates().where(valid_json("event")).select(
        F.get_json_object("event", EVENT_ACTOR_PATH).alias("actor"),
        "event_time",
        F.get_json_object("event", EVENT_OBJECT_PATH).alias("medium"),
        F.coalesce((F.col("action") == settings.media_start_action).cast("long"), F.lit(0)).alias("start"),
    )
    rows = rows.where("actor is not null and event_time is not null").withColumn("day", F.to_date("event_time"))

    def begins(time: str, before: str, window) -> Column:
        """The time at which the run of a row begins."""
        last = F.lag(before).over(window)
        opens = last.isNull() | (F.col(time) > last + F.expr(f"interval {pause}"))
        return F.when(opens, F.col(time))

    daily = Window.partitionBy("actor", "day").orderBy("event_time")
    rows = rows.withColumn("opened", begins("event_time", "event_time", daily))
    rows = rows.withColumn("run", F.last("opened", ignorenulls=True).over(daily))
    parts = rows.groupBy("actor", "run", "medium").agg(
        F.max("event_time").alias("end"), F.count("*").alias("events"), F.sum("start").alias("starts")
    )
    runs = parts.groupBy("actor", "run").agg(F.max("end").alias("run_end"))
    whole = Window.partitionBy("actor").orderBy("run")
    runs = runs.withColumn("opened", begins("run", "run_end", whole))
    runs = runs.select("actor", "run", F.last("opened", ignorenulls=True).over(whole).alias("session_start"))
    media = parts.join(runs, ["actor", "run"]).groupBy("actor", "session_start", "medium").agg(
        F.max("end").alias("end"), F.sum("events").alias("events"), F.sum("starts").alias("starts")
    )
    return media.groupBy("actor", "session_start").agg(
        F.max("end").alias("session_end"), F.sum("events").alias("events"), F.count("medium").alias("media"), F.sum("starts").alias("starts")
    )


def media_watch_time(entries: DataFrame, events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per listed medium, the seconds it was watched and by how many actors.

    A medium plays for an actor from a start or resume until the next pause or end. The
    time between two of the actor's events on it counts while it plays, unless it is
    longer than the medium: then nobody knows when the play ended. Both numbers are null
    for a medium of unknown duration.
    """
    used = F.col("ed_app").isin(*settings.media_apps) & (F.col("type") == settings.media_event_type)
    rows = events.where(used).dropDuplicates().where(valid_json("event")).select(
        F.substring_index(F.get_json_object("event", EVENT_OBJECT_PATH), "/", -1).alias("id"),
        F.get_json_object("event", EVENT_ACTOR_PATH).alias("actor"),
        "event_time",
        F.when(F.col("action").isin("Started", "Resumed"), True).when(F.col("action").isin("Paused", "Ended"), False).alias("plays"),
    )
    rows = rows.where("id is not null and actor is not null")
    # At equal times, only whether any of them starts the medium matters, then whether one stops it.
    moments = rows.groupBy("id", "actor", "event_time").agg(F.max("plays").alias("plays"))
    order = Window.partitionBy("id", "actor").orderBy("event_time")
    gap = (F.unix_micros(F.lead("event_time").over(order)) - F.unix_micros("event_time")) / 1_000_000
    played = moments.select("id", "actor", F.last("plays", ignorenulls=True).over(order).alias("plays"), gap.alias("gap"))
    lengths = entries.select("id", "duration")
    counted = played.where("plays and gap > 0").join(lengths, "id").where("gap <= duration")
    per_actor = counted.groupBy("id", "actor").agg(F.sum("gap").alias("seconds"))
    per_medium = per_actor.groupBy("id").agg(F.sum("seconds").alias("seconds"), F.count("*").alias("actors"))
    known = lambda c, none: F.when(F.col("duration").isNotNull(), F.coalesce(c, F.lit(none)))
    return lengths.join(per_medium, "id", "left").select(
        "id", known("seconds", 0.0).alias("watched_seconds"), known("actors", 0).cast("long").alias("watchers")
    )


def student_media_reach(enrollments: DataFrame, starts: DataFrame) -> DataFrame:
    """Per course, its active students, how many of them started any of its media, and how often."""
    active = (F.col("role_type") == "StudentEnrollment") & (F.col("workflow_state") == "active")
    students = enrollments.where(active).select("course_id", "user_id").dropna().distinct()
    students = students.withColumn("actor", F.concat(F.lit("urn:lms:user:"), F.col("user_id").cast("string")))
    played = starts.where("actor is not null").groupBy("course_id", "actor").agg(F.count("*").alias("n"))
    reach = students.join(played, ["course_id", "actor"], "left").groupBy("course_id").agg(
        F.count("*").alias("students"), F.count("n").alias("reached"), F.coalesce(F.sum("n"), F.lit(0)).alias("starts")
    )
    return reach.withColumn("share", F.col("reached") / F.col("students"))
