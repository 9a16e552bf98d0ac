"""Form fields of tool launch pages.

HTML is not well-formed enough for ``xpath`` (unclosed tags), so pages are
parsed with the standard-library HTML parser inside ``mapInPandas``: one Arrow
batch of pages per call, one output row per named input. Pages are
independent, so the work is spread over whatever partitions the pages have.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORM_FIELDS_SCHEMA = "request_key string, action string, name string, value string"


class _FirstForm(HTMLParser):
    """Collects the action and named inputs of the first ``<form>``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.state = "before"  # before -> inside -> after
        self.action: str | None = None
        self.fields: dict[str, str | None] = {}

    def handle_starttag(self, tag, attrs):
        if self.state == "before" and tag == "form":
            self.state = "inside"
            self.action = dict(attrs).get("action")
        elif self.state == "inside" and tag == "input":
            found = dict(attrs)
            name = found.get("name")
            if name is not None:
                # A repeated name keeps its last value.
                self.fields.pop(name, None)
                self.fields[name] = found.get("value")

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        if self.state == "inside" and tag == "form":
            self.state = "after"


def first_form(html: str | None) -> tuple[bool, str | None, dict[str, str | None]]:
    """(has_form, action, {name: value}) of the first form of a page."""
    if html is None:
        return False, None, {}
    parser = _FirstForm()
    parser.feed(html)
    parser.close()
    return parser.state != "before", parser.action, parser.fields


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = {"request_key": [], "action": [], "name": [], "value": []}
        for key, body in zip(batch["request_key"], batch["body"]):
            has_form, action, fields = first_form(body)
            if not has_form:
                continue
            for name, value in fields.items():
                out["request_key"].append(key)
                out["action"].append(action)
                out["name"].append(name)
                out["value"].append(value)
        yield pd.DataFrame(out, columns=["request_key", "action", "name", "value"])


def launch_form_fields(pages: DataFrame) -> DataFrame:
    """One row per (request_key, input name) of each page's first form.

    Pages without a form tag give no rows, so they are dropped by a JVM-side
    test before any page reaches Python.
    """
    with_form = pages.where(F.lower(F.col("body")).contains("<form"))
    return with_form.select("request_key", "body").mapInPandas(_rows, FORM_FIELDS_SCHEMA)
