"""Page-level views of the landed responses: which requests to retry, next
links, course ids in request URLs, and the chains of audit pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.columns import next_link, url_course_id, valid_json
from coursepulse.sources.landed import HTML_RESOURCES, PAGE_KEY, good_attempt, resource_pages

# Attempts allowed per page: activity and audit retry three more times after
# the first call; other resources make three attempts in all.
ATTEMPT_LIMITS = {"activity": 4, "audit": 4}
DEFAULT_ATTEMPT_LIMIT = 3
PAGED_RESOURCES = ("courses", "audit", "tool_courses")


def retry_backlog(pages: DataFrame) -> DataFrame:
    """Per requested page: done, retry, or given up under the retry rules.

    Activity calls retry only a server error (500) or a 200 with an unparseable
    body; any other failure of the last attempt gives up at once.
    """
    marked = pages.select(
        *PAGE_KEY,
        "attempt",
        "status",
        F.coalesce(good_attempt(), F.lit(False)).alias("good"),
        (
            (F.col("status") == 200)
            & ~F.col("resource").isin(*HTML_RESOURCES)
            & ~F.coalesce(valid_json("body"), F.lit(False))
        ).alias("bad_body"),
    )
    agg = marked.groupBy(*PAGE_KEY).agg(
        F.count_distinct("attempt").alias("attempts"),
        F.bool_or("good").alias("ok"),
        F.max_by(F.struct("status", "bad_body"), "attempt").alias("_last"),
    )
    limit_expr = F.lit(DEFAULT_ATTEMPT_LIMIT)
    for res, n in ATTEMPT_LIMITS.items():
        limit_expr = F.when(F.col("resource") == res, F.lit(n)).otherwise(limit_expr)
    last_status = F.col("_last.status")
    retryable_activity = (last_status == 500) | F.coalesce(F.col("_last.bad_body"), F.lit(False))
    state = (
        F.when(F.col("ok"), F.lit("done"))
        .when(F.col("attempts") >= limit_expr, F.lit("given_up"))
        .when((F.col("resource") == "activity") & ~F.coalesce(retryable_activity, F.lit(False)), F.lit("given_up"))
        .otherwise(F.lit("retry"))
    )
    return agg.select(*PAGE_KEY, "attempts", "ok", last_status.alias("last_status"), state.alias("state"))


def next_page_links(accepted: DataFrame) -> DataFrame:
    pages = accepted.where(F.col("resource").isin(*PAGED_RESOURCES))
    return pages.select("resource", "request_key", "page_no", next_link("link_header").alias("next_url"))


def url_course_ids(accepted: DataFrame) -> DataFrame:
    pages = accepted.where(F.col("resource").isin("activity", "audit"))
    return pages.select("resource", "request_key", "page_no", url_course_id("url").alias("course_id"))


def audit_page_chain(accepted: DataFrame) -> DataFrame:
    """Audit pages reachable from page 1 of each course by next links, with
    their depth (page 1 is depth 1); a chain stops at a missing link or page,
    or when a page repeats.

    Pointer jumping, so the rounds grow with the logarithm of the longest
    chain rather than its length (a large course may have a very long log):

    * ``jump`` maps each page to the page ``2^k`` links ahead (null past the end);
    * round k moves every reached page ``2^k`` links ahead and keeps, per page,
      its smallest depth -- after round k all pages at depth up to ``2^(k+1)``
      are known, each at its first occurrence;
    * it stops when a round reaches no new page; ``jump`` then doubles itself.

    Each round joins on (course, page) and is checkpointed to keep plans short.
    A next link matching several pages of a course follows the lowest page.
    """
    pages = resource_pages(accepted, "audit").select(
        "request_key", "page_no", "url", next_link("link_header").alias("next_url")
    )
    targets = pages.select("request_key", F.col("url").alias("next_url"), F.col("page_no").alias("_to"))
    succ = (
        pages.where(F.col("next_url").isNotNull())
        .join(targets, ["request_key", "next_url"])
        .groupBy("request_key", "page_no")
        .agg(F.min("_to").alias("to"))
    )
    jump = pages.select("request_key", "page_no").join(succ, ["request_key", "page_no"], "left").checkpoint(eager=True)
    reach = pages.where(F.col("page_no") == 1).select("request_key", "page_no", F.lit(1).alias("depth"))
    reach = reach.groupBy("request_key", "page_no").agg(F.min("depth").alias("depth")).checkpoint(eager=True)
    known = reach.count()
    step = 1
    while True:
        moved = reach.join(jump, ["request_key", "page_no"]).where(F.col("to").isNotNull()).select(
            "request_key", F.col("to").alias("page_no"), (F.col("depth") + F.lit(step)).alias("depth")
        )
        merged = (
            reach.unionByName(moved)
            .groupBy("request_key", "page_no")
            .agg(F.min("depth").alias("depth"))
            .checkpoint(eager=True)
        )
        now = merged.count()
        reach = merged
        if now == known:
            break
        known = now
        ahead = jump.select("request_key", F.col("page_no").alias("to"), F.col("to").alias("_next"))
        jump = jump.join(ahead, ["request_key", "to"], "left").select(
            "request_key", "page_no", F.col("_next").alias("to")
        ).checkpoint(eager=True)
        step *= 2
    return reach.select("request_key", "page_no", F.col("depth").cast("int").alias("depth"))
