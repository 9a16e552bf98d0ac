"""Slowly changing tables: the history of courses, and stored media brought up to date."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.operators.ordering import last_by
from coursepulse.plans import media as md
from coursepulse.settings import DEFAULTS, Settings

COURSE_STATE = ["name", "account_id", "term_id", "workflow_state"]
COURSE_HISTORY = (
    "canvas_id bigint, name string, account_id bigint, term_id bigint, workflow_state string, "
    "valid_from timestamp, valid_to timestamp"
)


def first_versions(courses: DataFrame, since: dt.datetime) -> DataFrame:
    """An open version of each course, valid from ``since``."""
    none = F.lit(None).cast("timestamp").alias("valid_to")
    return courses.select("canvas_id", *COURSE_STATE, F.lit(since).alias("valid_from"), none)


def course_history(history: DataFrame, courses: DataFrame, arrived: dt.datetime) -> DataFrame:
    """``history`` after ``courses`` (one row per canvas_id) arrived: a course whose state
    differs ends its open version and begins another; one that is gone ends its own.
    Ended versions stay as they are, and the same courses change nothing."""
    now = courses.select("canvas_id", F.struct(*COURSE_STATE).alias("now"))
    before = history.where("valid_to is null").select("canvas_id", F.struct(*COURSE_STATE, "valid_from").alias("before"))
    both = before.join(now, "canvas_id", "full")
    same = F.col("before").isNotNull() & F.col("now").isNotNull()
    same = same & reduce(and_, [F.col(f"before.{c}").eqNullSafe(F.col(f"now.{c}")) for c in COURSE_STATE])
    version = lambda source, start, end: F.struct(*[F.col(f"{source}.{c}").alias(c) for c in COURSE_STATE], start.alias("valid_from"), end.alias("valid_to"))
    none, arrival = F.lit(None).cast("timestamp"), F.lit(arrived)
    versions = F.array(
        F.when(F.col("before").isNotNull(), version("before", F.col("before.valid_from"), F.when(~same, arrival))),
        F.when(F.col("now").isNotNull() & ~same, version("now", arrival, none)),
    )
    open_ones = both.select("canvas_id", F.explode(F.array_compact(versions)).alias("v")).select("canvas_id", "v.*")
    return history.where("valid_to is not null").unionByName(open_ones)


def refreshed_media(
    objects: DataFrame, media: DataFrame, links: DataFrame, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stored ``media`` and their course ``links`` brought up to the listed ``objects``,
    and what that changed: one row per medium with ``change``, its links and how many it
    lost. The last listing of a medium counts; media not listed stay as they are."""
    columns = ["created_at", "name", "duration"]
    listed = last_by(objects.where("id is not null"), ["id"], md.ARRIVAL, [*columns, "categories"])
    pair = media.select("id", F.struct(*columns).alias("old")).join(listed.select("id", F.struct(*columns).alias("new")), "id", "full")
    equal = reduce(and_, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in columns])
    change = (
        F.when(F.col("new").isNull(), "unlisted").when(F.col("old").isNull(), "added").when(equal, "same").otherwise("changed")
    )
    merged = pair.select("id", F.coalesce("new", "old").alias("m"), change.alias("change")).select("id", "m.*", "change")
    own = md.course_links(listed, settings)
    ids = listed.select(F.col("id").alias("media_id"))
    kept = links.select(*md.LINK_KEY).distinct()
    after = kept.join(ids, "media_id", "left_anti").unionByName(own)
    lost = kept.join(ids, "media_id", "left_semi").join(own, md.LINK_KEY, "left_anti")
    count = lambda rows, name: rows.groupBy(F.col("media_id").alias("id")).agg(F.count("*").alias(name))
    report = merged.join(count(after, "links"), "id", "left").join(count(lost, "links_removed"), "id", "left")
    return merged.drop("change"), after, report.fillna(0, ["links", "links_removed"])
