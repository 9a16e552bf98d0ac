"""Acceptance of landed responses and the inventory rules, on small rows."""

import json

import pytest
from pyspark.errors import PySparkException

from coursepulse import schemas
from coursepulse.plans import inventory as inv
from coursepulse.sources.landed import accepted_pages

from conftest import page, t, u


def courses_body(*recs):
    return json.dumps(list(recs))


def course(id_, name, students=5, state="available", created="2025-01-02T03:04:05Z", **extra):
    rec = {"id": id_, "name": name, "account_id": 10, "enrollment_term_id": 5202, "workflow_state": state,
           "created_at": created}
    if students is not None:
        rec["total_students"] = students
    rec.update(extra)
    return rec


def test_first_good_attempt_wins(spark, pages_df):
    rows = [
        page("courses", "5202", None, attempt=1, status=500),
        # a truncated body, made up for the test
        page("courses", "5202", '[{"id": 1, "na', attempt=2),
        page("courses", "5202", courses_body(course(1, "A")), attempt=3),
        page("courses", "5202", courses_body(course(1, "late")), attempt=4),
        page("courses", "5202", courses_body(course(1, "A")), attempt=3),
        page("launch_page", "1:tool_1", "<html><form action='x'></form>", attempt=1),
        page("tabs", "1", None, attempt=1, status=None),
    ]
    got = accepted_pages(pages_df(rows)).collect()
    assert sorted((r.resource, r.attempt) for r in got) == [("courses", 3), ("launch_page", 1)]


def test_student_filter_runs_before_last_listing_wins(spark, pages_df):
    body1 = courses_body(course(1, "A", 5), course(2, "A", 3), course(3, "no key", None))
    body2 = courses_body(course(1, "B", 0), course(2, "B", 4))
    rows = [page("courses", "5202", body1, page_no=1), page("courses", "5202", body2, page_no=2)]
    got = {r.canvas_id: r.name for r in inv.current_courses(accepted_pages(pages_df(rows))).collect()}
    assert got == {1: "A", 2: "B"}


def test_course_times_are_lenient_and_exact(spark, pages_df):
    body = courses_body(
        course(1, "a", created="2025-01-02T03:04:05Z"),
        course(2, "b", created="2025-01-02T03:04:05.517Z"),
        course(3, "c", created="junk"),
        course(4, "d", created=None),
    )
    got = {r.canvas_id: r.created_at for r in inv.current_courses(accepted_pages(pages_df([page("courses", "5201", body)]))).collect()}
    assert got[1] is not None and got[2] is None and got[3] is None and got[4] is None


def test_term_times_are_strict(spark, pages_df):
    good = json.dumps({"id": 5201, "name": "T", "start_at": "2025-05-05T04:00:00Z", "end_at": "2025-08-22T04:00:00Z"})
    bad = json.dumps({"id": 5202, "name": "U", "start_at": "junk", "end_at": "2025-08-22T04:00:00Z"})
    ok = inv.term_table(accepted_pages(pages_df([page("term", "5201", good)]))).collect()
    assert ok[0].sis_id is None and ok[0].start_at is not None
    with pytest.raises(PySparkException):
        inv.term_table(accepted_pages(pages_df([page("term", "5202", bad)]))).collect()


def enrollment_body(course_id, nodes, has_next=False, cursor="c1"):
    return json.dumps({"data": {"course": {"_id": str(course_id), "enrollmentsConnection": {
        "nodes": nodes, "pageInfo": {"endCursor": cursor, "hasNextPage": has_next}}}}})


def node(eid, section, name, state="active", user=7):
    return {"_id": str(eid), "state": state, "type": "StudentEnrollment", "user": {"_id": str(user)},
            "course": {"_id": "1"}, "section": {"_id": str(section), "name": name}}


def test_sections_take_the_latest_name_and_join_the_warehouse(spark, pages_df):
    rows = [
        page("courses", "5202", courses_body(course(1, "A"))),
        page("enrollments", "1", enrollment_body(1, [node(11, 900, "old")], has_next=True), page_no=1),
        page("enrollments", "1", enrollment_body(1, [node(12, 900, "new"), node(11, 900, "new", "completed")]), page_no=2),
    ]
    acc = accepted_pages(pages_df(rows))
    nodes = inv.enrollment_nodes(acc, inv.current_courses(acc))
    enr = {r.canvas_id: r.workflow_state for r in inv.enrollment_table(nodes).collect()}
    assert enr == {11: "completed", 12: "active"}
    dim = spark.createDataFrame([(900, "S-1 "), (900, "S-1 "), (901, "x")], schemas.SECTION_DIM)
    sections = sorted(tuple(r) for r in inv.section_table(nodes, dim).collect())
    assert sections == [(900, "new", "S-1 "), (900, "new", "S-1 ")]
    no_dim = spark.createDataFrame([], schemas.SECTION_DIM)
    assert [tuple(r) for r in inv.section_table(nodes, no_dim).collect()] == [(900, "new", None)]


def test_usage_rows_dedup_whole_rows_only(spark, pages_df):
    body = json.dumps([
        {"id": "1", "date": "2025-10-08", "views": 3, "participations": 1},
        {"id": "x", "date": "2025-10-08", "views": 3, "participations": 1},
        {"id": "1", "date": "2025-10-08", "views": 4, "participations": 1},
    ])
    rows = [page("courses", "5202", courses_body(course(1, "A"))), page("activity", "1", body),
            page("activity", "2", body)]
    acc = accepted_pages(pages_df(rows))
    usage_rows = inv.activity_rows(acc, inv.current_courses(acc))
    assert usage_rows.count() == 3
    assert inv.course_usage_table(usage_rows).count() == 2
    report = inv.usage_duplicate_report(usage_rows).collect()
    assert [(r.views, r.surplus) for r in report] == [(3, 1)]


def audit_body(*events):
    return json.dumps({"events": [
        {"id": str(i), "event_type": kind, "created_at": when, "links": {"course": 1}} for i, (kind, when) in enumerate(events)]})


def test_latest_publish_event_and_carried_dates(spark, pages_df):
    rows = [
        page("courses", "5202", courses_body(course(1, "A"), course(2, "B"), course(3, "C", state="completed"))),
        page("audit", "1", audit_body(("updated", "2025-03-09T00:00:00Z"), ("published", "2025-03-05T00:00:00Z"),
                                      ("published", "2025-03-01T00:00:00Z"))),
    ]
    acc = accepted_pages(pages_df(rows))
    events = inv.latest_publish_event(acc).collect()
    assert [(r.canvas_id, r.published_at) for r in events] == [(1, u(2025, 3, 5))]
    prior = spark.createDataFrame(
        [(1, None, "A", 10, 5202, None, t(2025, 3, 1), "available"),
         (3, None, "C", 10, 5202, None, t(2025, 3, 1), "completed")],
        schemas.COURSE,
    )
    courses = inv.current_courses(acc)
    dates = {r.canvas_id: r.published_at for r in inv.course_publish_dates(courses, prior, inv.latest_publish_event(acc)).collect()}
    assert dates == {1: u(2025, 3, 1), 2: None, 3: None}
    needing = [r.canvas_id for r in inv.courses_needing_publish_date(courses, prior).collect()]
    assert needing == [2]


def test_empty_inputs_give_empty_tables_with_schemas(spark, pages_df):
    acc = accepted_pages(pages_df([]))
    courses = inv.current_courses(acc)
    assert courses.count() == 0
    assert courses.columns == inv.COURSE_COLUMNS
    nodes = inv.enrollment_nodes(acc, courses)
    assert inv.enrollment_table(nodes).columns == inv.ENROLLMENT_COLUMNS
    assert inv.section_table(nodes, spark.createDataFrame([], schemas.SECTION_DIM)).count() == 0


def test_paging_progress_and_pending_requests(spark, pages_df):
    rows = [
        page("courses", "5202", courses_body(course(1, "A"), course(2, "B"), course(3, "C"))),
        page("enrollments", "1", enrollment_body(1, [node(11, 900, "s")], has_next=True, cursor="p1"), page_no=1),
        page("enrollments", "2", enrollment_body(2, [node(21, 901, "s")], has_next=True, cursor="p1"), page_no=1),
        page("enrollments", "2", enrollment_body(2, [node(22, 901, "s")], has_next=False, cursor="p2"), page_no=2),
    ]
    acc = accepted_pages(pages_df(rows))
    prog = {r.course_id: (r.pages_read, r.last_cursor, r.complete) for r in inv.enrollment_paging_progress(acc).collect()}
    assert prog == {1: (1, "p1", False), 2: (2, "p2", True)}
    pending = sorted(tuple(r) for r in inv.pending_enrollment_requests(acc, inv.current_courses(acc)).collect())
    assert pending == [(1, "unfinished", "p1"), (3, "unstarted", None)]


def test_audit_chain_matches_a_walk(spark, pages_df):
    from coursepulse.plans.paging import audit_page_chain

    def url(key, n):
        return f"https://lms.example.test/audit/{key}?page={n}"

    def link(key, n):
        return None if n is None else f'<{url(key, n)}>; rel="next", <{url(key, 1)}>; rel="first"'

    # Course "long": 1 -> 2 -> ... -> 37 (end); course "loop": 1 -> 2 -> 3 -> 2, and
    # page 9 -> 3 off the chain; course "late": no page 1.
    nexts = {("long", n): (n + 1 if n < 37 else None) for n in range(1, 38)}
    nexts.update({("loop", 1): 2, ("loop", 2): 3, ("loop", 3): 2, ("loop", 9): 3})
    nexts.update({("late", 2): 3, ("late", 3): None})
    body = '{"events": []}'
    rows = [page("audit", k, body, page_no=n, url=url(k, n), link=link(k, nx)) for (k, n), nx in nexts.items()]
    got = {(r.request_key, r.page_no): r.depth for r in audit_page_chain(accepted_pages(pages_df(rows))).collect()}
    expected = {}
    for key in ("long", "loop", "late"):
        if (key, 1) not in nexts:
            continue
        seen, cur, depth = set(), 1, 1
        while cur is not None and cur not in seen and (key, cur) in nexts:
            seen.add(cur)
            expected[(key, cur)] = depth
            cur, depth = nexts[(key, cur)], depth + 1
    assert got == expected
