"""Course history, refreshed media and tool adoption on hand-made rows."""

import json

from coursepulse import schemas
from coursepulse.plans import history
from coursepulse.plans import media as md
from coursepulse.plans.reports import tool_adoption
from coursepulse.settings import CATEGORY_COURSE_PREFIX as PREFIX
from coursepulse.sources.landed import accepted_pages

from conftest import page, t, u


def test_course_history(spark):
    make = lambda rows: spark.createDataFrame(rows, "canvas_id long, name string, account_id long, term_id long, workflow_state string")
    first = make([(1, "a", 1, None, "x"), (2, "b", 1, 1, "x"), (3, "c", 1, 1, "x")])
    second = make([(1, "a", 1, None, "x"), (2, "b ", 1, 1, "x"), (4, "d", 1, 1, "x")])
    table = history.first_versions(first, t(2025, 1, 1))
    expected = {
        (1, "a", u(2025, 1, 1), None), (2, "b", u(2025, 1, 1), u(2025, 1, 2)), (2, "b ", u(2025, 1, 2), None),
        (3, "c", u(2025, 1, 1), u(2025, 1, 2)), (4, "d", u(2025, 1, 2), None),
    }
    for _ in range(2):  # the same courses again change nothing
        table = history.course_history(table, second, t(2025, 1, 2))
        rows = [(r.canvas_id, r.name, r.valid_from, r.valid_to) for r in table.collect()]
        assert len(rows) == 5 and set(rows) == expected
    last = history.course_history(table, first, t(2025, 1, 3))
    assert last.count() == 7 and last.where("valid_to is null").count() == 3


def test_refreshed_media(spark, pages_df):
    listed = lambda i, name, links, duration=5: {"id": i, "createdAt": 100, "name": name, "duration": duration, "categories": links}
    body = {"objects": [listed("a", "old", f"{PREFIX}1"), listed("b", "b", f"{PREFIX}2,{PREFIX}3>InContext"), listed("c", "c", None),
                        listed("a", "new", f"{PREFIX}4"), listed("e", "e", None, None)]}
    objects = md.media_objects(accepted_pages(pages_df([page("media", "w", json.dumps(body))])))
    when = t(1970, 1, 1, 0, 1, 40)
    media = [("a", when, "old", 5), ("b", when, "b", 5), ("d", when, "d", 5), ("e", when, "e", None)]
    links = [("a", 1, False), ("b", 2, False), ("d", 9, True), ("zz", 9, True)]
    stored = spark.createDataFrame(media, schemas.MEDIA_LOADED), spark.createDataFrame(links, schemas.MEDIA_COURSE_LOADED)
    for again in (False, True):
        *stored, report = history.refreshed_media(objects, *stored)
        found = {r.id: (r.name, r.change, r.links, r.links_removed) for r in report.collect()}
        assert found == {
            "a": ("new", "same", 1, 0) if again else ("new", "changed", 1, 1),
            "b": ("b", "same", 2, 0),
            "c": ("c", "same" if again else "added", 0, 0),
            "d": ("d", "unlisted", 1, 0),
            "e": ("e", "same", 0, 0),
        }
    assert sorted(map(tuple, stored[1].collect())) == [("a", 4, False), ("b", 2, False), ("b", 3, True), ("d", 9, True), ("zz", 9, True)]


def test_tool_adoption(spark):
    courses = [(1, 10, 5, "available"), (2, 10, 5, "available"), (3, 10, 5, "completed"), (4, None, 5, "available")]
    courses = spark.createDataFrame(courses, "canvas_id long, account_id long, term_id long, workflow_state string")
    ids = lambda *found: spark.createDataFrame([(i, v) for i, v in found], "course_id long, views long")
    found = tool_adoption(courses, ids((1, 3), (1, 2), (2, 0), (3, 4)), ids((2, 1), (9, 1)), ids((1, 1)), ids((1, 1), (3, 1)))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(10, 5, "lms", 2, 1, 0.5), (10, 5, "media", 2, 1, 0.5), (10, 5, "meetings", 1, 1, 1.0), (None, 5, "lms", 1, 0, 0.0), (None, 5, "media", 1, 0, 0.0)],
        key=str,
    )
