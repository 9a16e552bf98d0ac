"""Requests of the next gathering run, on small rows."""

import json

from coursepulse.plans import gathering, paging
from coursepulse.sources.landed import accepted_pages

from conftest import page


def linked(resource, key, page_no, *events, more=True):
    """A page of events made up for the test, with a link to the page after it."""
    url = f"https://lms.example.test/{resource}/{key}?page={page_no + 1}"
    body = json.dumps({"events": [{"event_type": e} for e in events]})
    return page(resource, key, body, page_no=page_no, link=f'<{url}>; rel="next"' if more else None)


def roster(key, page_no, cursor, more):
    info = {"pageInfo": {"endCursor": cursor, "hasNextPage": more}, "nodes": []}
    return page("enrollments", key, json.dumps({"data": {"course": {"enrollmentsConnection": info}}}), page_no=page_no)


def requests(spark, pages, wanted):
    states = paging.retry_backlog(pages)
    keys = spark.createDataFrame(wanted, "resource string, request_key string")
    rows = gathering.next_requests(states, keys, accepted_pages(pages)).collect()
    assert len({r[:3] for r in rows}) == len(rows)
    return {(r.resource, r.request_key, r.page_no): (r.reason, r.continue_at) for r in rows}


def test_audit_logs_are_read_up_to_a_publish_event(spark, pages_df):
    rows = [
        linked("audit", "1", 1, "updated"),
        linked("audit", "2", 1, "updated", "published"),
        linked("audit", "3", 1, "published"),
        linked("audit", "3", 2, "updated"),
        linked("audit", "4", 1, "updated", more=False),
        linked("audit", "9", 1, "updated"),
    ]
    got = requests(spark, pages_df(rows), [("audit", str(k)) for k in range(1, 6)])
    assert got == {
        ("audit", "1", 2): ("next", "https://lms.example.test/audit/1?page=2"),
        ("audit", "5", 1): ("first", None),
    }


def test_failed_pages_are_tried_again_until_given_up(spark, pages_df):
    rows = [
        roster("1", 1, "c1", True),
        roster("1", 1, "c1", True),
        page("enrollments", "1", None, page_no=2, status=502),
        roster("2", 1, "c2", True),
        *[page("enrollments", "2", None, page_no=2, attempt=a, status=502) for a in (1, 2, 3)],
        roster("3", 1, "c3", True),
        roster("4", 1, "c4", False),
        page("enrollments", "5", None, status=None),
        page("enrollments", "9", None, status=None),
    ]
    got = requests(spark, pages_df(rows), [("enrollments", str(k)) for k in range(1, 6)])
    assert got == {
        ("enrollments", "1", 2): ("retry", "c1"),
        ("enrollments", "3", 2): ("next", "c3"),
        ("enrollments", "5", 1): ("retry", None),
    }


def test_wanted_keys_name_each_resource(spark, pages_df):
    states = paging.retry_backlog(pages_df([page("media", "w1", "{}"), page("media", "w1", "{}", page_no=2), page("tabs", "8", "[]")]))
    courses = spark.createDataFrame([(1, 10, "available"), (2, 10, "completed"), (3, None, "available")],
                                    "canvas_id long, account_id long, workflow_state string")
    undated = courses.where("canvas_id = 3")
    surveyed = spark.createDataFrame([(2,)], "course_id long")
    tabs = spark.createDataFrame([("2:tool_7",), (None,)], "request_key string")
    got = [tuple(r) for r in gathering.wanted_keys(states, courses, undated, surveyed, tabs).collect()]
    terms = [(r, str(t)) for r in ("term", "courses") for t in (5201, 5202, 5203, 5204)]
    assert sorted(got) == sorted([
        *terms, ("account", "10"), ("enrollments", "1"), ("enrollments", "2"), ("enrollments", "3"),
        ("activity", "1"), ("activity", "3"), ("audit", "3"), ("tabs", "2"),
        ("launch_page", "2:tool_7"), ("meetings", "2:tool_7"), ("media", "w1"),
    ])
