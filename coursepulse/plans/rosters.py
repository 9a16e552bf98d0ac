"""Enrollment listings of single courses, read again after the inventory run.

A listing is the accepted enrollment pages of one course. Only a listing without
gaps that reaches its last page may replace what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse import schemas
from coursepulse.operators.ordering import last_by
from coursepulse.plans.inventory import ENROLLMENT_COLUMNS, page_nodes
from coursepulse.sources.landed import resource_pages


def complete_listings(accepted: DataFrame) -> DataFrame:
    """Request keys of the listings whose pages run from 1 to one that has no next page."""
    info = F.from_json("body", schemas.ENROLLMENT_PAYLOAD)["data"]["course"]["enrollmentsConnection"]["pageInfo"]
    pages = resource_pages(accepted, "enrollments").select("request_key", "page_no", info["hasNextPage"].alias("more"))
    ends = pages.where("page_no >= 1").groupBy("request_key").agg(
        F.count("*").alias("pages"), F.max("page_no").alias("last"), F.max_by("more", "page_no").alias("more")
    )
    return ends.where((F.col("pages") == F.col("last")) & (F.col("more") == F.lit(False))).select("request_key")


def refreshed_enrollments(enrollments: DataFrame, courses: DataFrame, accepted: DataFrame) -> DataFrame:
    """``enrollments`` with the rows of each listed course replaced by its listing.

    Courses without a complete listing keep their rows. An id that another course
    also holds stays with the refreshed course, the one with the largest id if
    there are several.
    """
    ids = courses.select(F.col("canvas_id").cast("string").alias("request_key"))
    listed = complete_listings(accepted).join(ids, "request_key", "left_semi")
    nodes = page_nodes(resource_pages(accepted, "enrollments").join(listed, "request_key", "left_semi"))
    nodes = nodes.where(F.col("canvas_id").isNotNull())
    own = last_by(nodes, ["request_key", "canvas_id"], ["page_no", "pos"], ENROLLMENT_COLUMNS[1:])
    own = own.withColumn("listing", F.col("request_key").cast("long"))
    fresh = last_by(own, ["canvas_id"], ["course_id", "listing"], ENROLLMENT_COLUMNS[1:]).select(*ENROLLMENT_COLUMNS)
    replaced = listed.select(F.col("request_key").cast("long").alias("course_id"))
    kept = enrollments.join(replaced, "course_id", "left_anti").join(fresh.select("canvas_id"), "canvas_id", "left_anti")
    return kept.select(*ENROLLMENT_COLUMNS).unionByName(fresh)


def section_moves(accepted: DataFrame) -> DataFrame:
    """Steps from one page to the next that holds the same enrollment, at which its section differs."""
    nodes = page_nodes(resource_pages(accepted, "enrollments")).where(F.col("canvas_id").isNotNull())
    seen = last_by(nodes, ["request_key", "canvas_id", "page_no"], ["pos"], ["course_section_id"])
    before = Window.partitionBy("request_key", "canvas_id").orderBy("page_no")
    steps = seen.select(
        F.col("request_key").try_cast("long").alias("course_id"),
        "canvas_id",
        F.lag("page_no").over(before).alias("from_page"),
        F.col("page_no").alias("to_page"),
        F.lag("course_section_id").over(before).alias("from_section_id"),
        F.col("course_section_id").alias("to_section_id"),
    )
    return steps.where(F.col("from_page").isNotNull() & ~F.col("from_section_id").eqNullSafe(F.col("to_section_id")))
