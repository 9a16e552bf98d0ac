"""Landed API responses: which ones count, and their records in arrival order.

Every API call the jobs depend on is landed as one row per attempt
(``resource, request_key, key_seq, page_no, attempt, url, status,
link_header, body, fetched_at``). A page counts once: its first good attempt.
Records inside a page keep the order of the page's array, so the arrival order
of a record is ``(key_seq, page_no, pos)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from coursepulse.functions.columns import valid_json
from coursepulse.operators.key_filter import impossible, key_bits, possible, slot
from coursepulse.operators.ordering import first_by

PAGE_KEY = ["resource", "request_key", "page_no"]
ACCEPTED_COLUMNS = [
    "resource",
    "request_key",
    "key_seq",
    "page_no",
    "attempt",
    "url",
    "link_header",
    "body",
    "fetched_at",
]
# Resources whose body is HTML rather than JSON.
HTML_RESOURCES = ("launch_page",)


def good_attempt(pages: DataFrame | None = None) -> Column:
    """A landed attempt is good when it returned 200 with a usable body:
    a parseable JSON object or array, or any body for HTML resources."""
    html = F.col("resource").isin(*HTML_RESOURCES)
    return (F.col("status") == 200) & F.col("body").isNotNull() & (html | valid_json("body"))


def accepted_pages(pages: DataFrame) -> DataFrame:
    """Per page, the good attempt with the lowest attempt number.

    Bodies make up nearly all of this table, and most pages have one answer only. So
    the pages with several are found from the narrow columns first, and only their
    rows are grouped; all others are taken as they are read.
    """
    answered = pages.where(F.col("status") == 200).select(slot(*PAGE_KEY).alias("slot"))
    several = answered.groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    contested = key_bits(several)
    good = pages.where(good_attempt()).select(*ACCEPTED_COLUMNS)
    order = ["attempt", "fetched_at", "url"]
    resolved = first_by(possible(good, PAGE_KEY, contested), PAGE_KEY, order, ACCEPTED_COLUMNS)
    return impossible(good, PAGE_KEY, contested).unionByName(resolved)


def resource_pages(accepted: DataFrame, resource: str) -> DataFrame:
    return accepted.where(F.col("resource") == resource)


def explode_records(
    pages: DataFrame,
    schema: DataType,
    path: str | None = None,
    keep: tuple[str, ...] = ("resource", "request_key", "key_seq", "page_no"),
) -> DataFrame:
    """One row per element of a page's JSON array, with ``pos`` its index.

    ``schema`` is the payload schema; ``path`` names the array inside it
    (dotted), or ``None`` when the body itself is the array. The record is in
    column ``rec``.
    """
    parsed = F.from_json(F.col("body"), schema)
    arr = parsed if path is None else _dig(parsed, path)
    return pages.select(*keep, F.posexplode(arr).alias("pos", "rec"))


def _dig(c: Column, path: str) -> Column:
    for part in path.split("."):
        c = c.getField(part)
    return c


def arrival_order(*prefix: str) -> list[str]:
    return [*prefix, "key_seq", "page_no", "pos"]
