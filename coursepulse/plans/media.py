"""Media catalog: listed media merged from overlapping result windows, their
links to courses from category paths, and the incremental loads of both.

Media listings arrive as result windows (request keys) of pages; a window's
last second repeats at the start of the next one, and a medium may reappear
later with another name. The first listing of an id wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse import schemas
from coursepulse.functions.columns import DIGITS
from coursepulse.operators.ordering import first_by, last_by
from coursepulse.settings import DEFAULTS, Settings
from coursepulse.sources.landed import arrival_order, explode_records, resource_pages

ARRIVAL = arrival_order()
MEDIA_COLUMNS = ["id", "created_at", "name", "duration"]
LINK_KEY = ["media_id", "course_id", "in_context"]


def media_objects(accepted: DataFrame) -> DataFrame:
    """Every listed object of accepted media pages (all copies), with arrival order."""
    recs = explode_records(resource_pages(accepted, "media"), schemas.MEDIA_PAYLOAD, "objects")
    return recs.select(
        "request_key",
        "key_seq",
        "page_no",
        "pos",
        F.col("rec.id").alias("id"),
        F.timestamp_seconds(F.col("rec.createdAt")).alias("created_at"),
        F.col("rec.name").alias("name"),
        F.col("rec.duration").alias("duration"),
        F.col("rec.categories").alias("categories"),
    )


def since(objects: DataFrame, mark: dt.datetime | Column) -> DataFrame:
    """Objects created at or after the (inclusive) media mark."""
    m = mark if isinstance(mark, Column) else F.lit(mark)
    return objects.where(F.col("created_at") >= m)


def media_entries(objects: DataFrame) -> DataFrame:
    """One row per id: its first listing in arrival order."""
    keyed = objects.where(F.col("id").isNotNull())
    return first_by(keyed, ["id"], ARRIVAL, MEDIA_COLUMNS[1:]).select(*MEDIA_COLUMNS)


def category_items(objects: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Category items under the course prefix, one row per item and copy.

    Items are split on commas without trimming; the course field is the fourth
    '>'-separated field (empty when missing).
    """
    items = objects.where(F.col("id").isNotNull()).select(
        F.col("id").alias("media_id"), F.explode(F.split(F.col("categories"), ",")).alias("item")
    )
    under = items.where(F.col("item").startswith(settings.category_prefix))
    return under.select(
        "media_id",
        "item",
        F.col("item").endswith(settings.in_context_suffix).alias("in_context"),
        F.split_part(F.col("item"), F.lit(">"), F.lit(4)).alias("course_text"),
    )


def course_links(objects: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Distinct (media_id, course_id, in_context) of course-channel items whose
    course field is ASCII digits; leading zeros vanish in the integer."""
    items = category_items(objects, settings).where(F.col("course_text").rlike(DIGITS))
    links = items.select(
        "media_id", F.col("course_text").try_cast("long").alias("course_id"), "in_context"
    ).where(F.col("course_id").isNotNull())
    return links.distinct()


def rejected_category_ids(objects: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Course-channel items whose course field is not a plain decimal id."""
    items = category_items(objects, settings)
    bad = items.where(~F.col("course_text").rlike(DIGITS) | F.col("course_text").try_cast("long").isNull())
    return bad.select("media_id", "item").distinct()


def media_window_resume_points(objects: DataFrame) -> DataFrame:
    """Per result window, the last object: the next window resumes from its
    creation time, excluding its id."""
    last = last_by(objects, ["request_key"], ["page_no", "pos"], ["id", "created_at"])
    return last.select("request_key", F.col("id").alias("last_id"), F.col("created_at").alias("last_created_at"))


def media_window_overlap(objects: DataFrame) -> DataFrame:
    """Ids listed in two or more windows, and how many names they carry."""
    agg = objects.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count_distinct("request_key").alias("windows"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("name").alias("names"),
    )
    return agg.where(F.col("windows") >= 2)


def media_links_per_course(links: DataFrame) -> DataFrame:
    """Per course: media linked in context, outside it, and overall.

    Links are distinct per flag, so the flagged counts are plain sums.
    """
    return links.groupBy("course_id").agg(
        F.sum(F.col("in_context").cast("long")).alias("in_context_media"),
        F.sum((~F.col("in_context")).cast("long")).alias("other_media"),
        F.count_distinct("media_id").alias("media"),
    )


def unlinked_media(entries: DataFrame, links: DataFrame) -> DataFrame:
    return entries.join(
        links.select(F.col("media_id").alias("id")), "id", "left_anti"
    ).select("id", "created_at", "name")


def duration_quantiles(entries: DataFrame, links: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per linked course: media count (exact) and approximate p50 / p90 of
    duration. ``percentile_approx`` keeps a bounded sketch per course, so the
    hot course costs no more memory than any other; rank error is about
    1 / accuracy of the group size."""
    pairs = links.select("course_id", "media_id").distinct()
    dur = entries.where(F.col("duration").isNotNull()).select(F.col("id").alias("media_id"), "duration")
    joined = pairs.join(dur, "media_id")
    agg = joined.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("media"),
        F.percentile_approx("duration", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("course_id", "media", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# --------------------------------------------------------------- incremental


def high_water_mark(column: str, default: dt.datetime) -> Column:
    """Aggregate: maximum of a time column, or ``default`` for an empty table."""
    return F.coalesce(F.max(column), F.lit(default))


def listed_since(objects: DataFrame, mark: dt.datetime | Column) -> DataFrame:
    """Media created at or after the mark; the first listing of an id wins."""
    return media_entries(since(objects, mark))


def links_since(objects: DataFrame, mark: dt.datetime | Column, settings: Settings = DEFAULTS) -> DataFrame:
    """Course links of media created at or after the mark."""
    return course_links(since(objects, mark), settings)
