"""Media-start, media catalog and placement rules on small rows."""

import json

from coursepulse import schemas
from coursepulse.functions.html_forms import first_form, launch_form_fields
from coursepulse.operators.sinks import Store
from coursepulse.plans import loads
from coursepulse.plans import events as ev
from coursepulse.plans import media as md
from coursepulse.plans import placements as pl
from coursepulse.settings import ACCEPTED_MEDIA_APPS
from coursepulse.sources.landed import accepted_pages

from conftest import page, t, u

APP = ACCEPTED_MEDIA_APPS[0]


def event(course, eid="e1", actor="u1"):
    ext = {} if course == "absent" else {"kaf:course_id": course}
    return json.dumps({"id": eid, "actor": {"id": actor}, "object": {"extensions": ext}})


def events_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CALIPER_EVENTS)


def test_course_id_forms(spark):
    rows = [
        (t(2025, 9, 1, 5), APP, "MediaEvent", "Started", event("12")),
        (t(2025, 9, 1, 5), APP, "MediaEvent", "Started", event(12)),
        (t(2025, 9, 1, 5), APP, "MediaEvent", "Started", event(" 007 ")),
        (t(2025, 9, 1, 5), APP, "MediaEvent", "Started", event("abc")),
        (t(2025, 9, 1, 5), APP, "MediaEvent", "Started", event("0x1F")),
        (t(2025, 9, 1, 5), APP, "MediaEvent", "Started", event("12.5")),
        (t(2025, 9, 1, 5), APP, "MediaEvent", "Started", event("absent")),
        (t(2025, 9, 1, 5), APP, "MediaEvent", "Started", event(None)),
        (t(2025, 9, 1, 5), APP, "MediaEvent", "Started", event({"id": 3})),
        # a truncated event, made up for the test
        (t(2025, 9, 1, 5), APP, "MediaEvent", "Started", '{"object": {"extensions": {"kaf:course_id": "12"'),
        (t(2025, 9, 1, 5), APP, "MediaEvent", "Started ", event("12")),
        (t(2025, 9, 1, 5), APP, "mediaevent", "Started", event("12")),
        (t(2025, 9, 1, 5), "https://other.example.test/app", "MediaEvent", "Started", event("12")),
    ]
    df = events_df(spark, rows)
    ids = sorted(r.course_id for r in ev.media_start_events(df).collect())
    assert ids == [7, 12, 12]
    reasons = sorted((r.reason, r.raw) for r in ev.media_start_rejects(df).collect())
    assert reasons == [("bad_json", None), ("malformed", "0x1F"), ("malformed", "12.5"), ("malformed", "abc"),
                       ("malformed", '{"id":3}'), ("missing", None), ("missing", None)]


def test_hour_boundaries_and_strict_bounds(spark):
    rows = [
        (t(2025, 9, 1, 5, 0, 0), APP, "MediaEvent", "Started", event("1")),
        (t(2025, 9, 1, 5, 59, 59), APP, "MediaEvent", "Started", event("1")),
        (t(2025, 9, 1, 6, 0, 0), APP, "MediaEvent", "Started", event("1")),
        (t(2025, 9, 1, 4, 0, 0), APP, "MediaEvent", "Started", event("1")),
        (t(2025, 9, 2, 0, 0, 0), APP, "MediaEvent", "Started", event("1")),
    ]
    starts = ev.bounded(ev.media_start_events(events_df(spark, rows)), t(2025, 9, 1, 4), t(2025, 9, 2))
    got = sorted((r.event_hour_utc, r.event_count, r.event_time_utc_latest) for r in ev.hourly_rollup(starts).collect())
    assert got == [("2025-09-01 05", 2, u(2025, 9, 1, 5, 59, 59)), ("2025-09-01 06", 1, u(2025, 9, 1, 6))]


def test_redelivered_events_count_once(spark):
    rows = [(t(2025, 9, 1, 5), APP, "MediaEvent", "Started", event("1", eid="a"))] * 3 + [
        (t(2025, 9, 1, 5, 1), APP, "MediaEvent", "Started", json.dumps({"object": {"extensions": {"kaf:course_id": 1}}}))
    ] * 2
    starts = ev.media_start_events(events_df(spark, rows))
    assert ev.hourly_rollup(starts).collect()[0].event_count == 5
    assert ev.hourly_rollup_distinct_events(starts).collect()[0].event_count == 3


def media_page(objs, key="since=0", page_no=1, key_seq=0):
    return page("media", key, json.dumps({"objects": objs}), page_no=page_no, key_seq=key_seq)


def obj(id_, cats, name="n", created=1740844160, duration=60):
    return {"id": id_, "createdAt": created, "name": name, "duration": duration, "categories": cats}


def test_category_paths(spark, pages_df):
    p = "LMS_Campus>site>channels>"
    objs = [
        obj("m1", f"{p}12,{p}12>InContext,{p}12"),
        obj("m2", f"{p}Shared Repository,{p},x, {p}13"),
        obj("m3", f"{p}007,{p}３００,{p}0x1F"),
        obj("m4", None),
        obj("m5", ""),
    ]
    objects = md.media_objects(accepted_pages(pages_df([media_page(objs)])))
    links = sorted(tuple(r) for r in md.course_links(objects).collect())
    assert links == [("m1", 12, False), ("m1", 12, True), ("m3", 7, False)]
    rejected = sorted(tuple(r) for r in md.rejected_category_ids(objects).collect())
    assert rejected == [("m2", p), ("m2", f"{p}Shared Repository"), ("m3", f"{p}0x1F"), ("m3", f"{p}３００")]


def test_first_listing_wins_and_increment_skips_loaded(spark, pages_df, scratch):
    rows = [
        media_page([obj("a", "", name="first", created=100), obj("b", "", created=200)], key="w1", key_seq=0),
        media_page([obj("b", "", name="renamed", created=200), obj("c", "", created=300)], key="w2", key_seq=1),
    ]
    objects = md.media_objects(accepted_pages(pages_df(rows)))
    entries = {r.id: r.name for r in md.media_entries(objects).collect()}
    assert entries == {"a": "first", "b": "n", "c": "n"}
    loaded = spark.createDataFrame([("b", t(1970, 1, 1, 0, 3, 20), "n", 60)], schemas.MEDIA_LOADED)
    store = Store(spark, scratch, loads.TRACKED)
    store.write("media_loaded", loaded)
    assert loads.media_mark(store) == t(1970, 1, 1, 0, 3, 20)
    assert [r.id for r in loads.load_media_catalog(store, objects, loads.media_mark(store)).collect()] == ["c"]
    overlap = [tuple(r) for r in md.media_window_overlap(objects).collect()]
    assert overlap == [("b", 2, 2, 2)]
    resume = sorted(tuple(r) for r in md.media_window_resume_points(objects).collect())
    assert resume == [("w1", "b", u(1970, 1, 1, 0, 3, 20)), ("w2", "c", u(1970, 1, 1, 0, 5))]


def tool_page(key, recs, key_seq=0, page_no=1):
    return page("tool_courses", key, json.dumps(recs), key_seq=key_seq, page_no=page_no)


def rec(id_, published=True, term=5202, name=None):
    return {"id": id_, "account_id": 10, "name": name or f"c{id_}", "term_id": term, "published": published}


def test_course_tool_set_orders_listed_then_extras(spark, pages_df):
    rows = [
        tool_page("term:5202", [rec(1), rec(2), rec(1, name="again"), rec(9, published=False)], key_seq=0),
        tool_page("course:2", [rec(2, published=False)], key_seq=1),
        tool_page("course:3", [rec(3, published=False, term=1)], key_seq=2),
    ]
    got = [tuple(r) for r in pl.course_tool_set(accepted_pages(pages_df(rows))).orderBy("course_order").collect()]
    assert got == [(1, 10, "c1", 1), (2, 10, "c2", 2), (3, 10, "c3", 3)]


def test_tabs_meetings_and_dense_ids(spark, pages_df):
    tabs = [
        {"id": "context_external_tool_25194", "label": "zoom", "position": 1},
        {"id": "home", "label": "Home", "position": 2},
        {"id": "context_external_tool_9", "label": "Other", "position": 3},
        {"id": "context_external_tool_25194", "label": "Zoom Meetings", "position": 4},
        {"id": "context_external_tool_25194", "label": "Zoom", "hidden": False},
        {"id": "context_external_tool_25194", "label": "Zoom", "hidden": True},
        {"id": "context_external_tool_25194", "label": "Zoom", "hidden": None},
    ]
    meetings = {"result": {"total": 21, "pageSize": 10, "list": [
        {"meetingId": "m1", "hostId": "h", "startTime": "2025-09-06 14:00:00", "status": 1},
        {"meetingId": "m2", "hostId": "h", "startTime": "2025-12-06 14:00:00", "status": None}]}}
    rows = [
        tool_page("term:5202", [rec(1), rec(2)]),
        page("tabs", "1", json.dumps(tabs)),
        page("tabs", "2", json.dumps(tabs[:1])),
        page("meetings", "1:context_external_tool_25194", json.dumps(meetings)),
        page("meetings", "1:context_external_tool_25194", json.dumps({"error": "x"}), page_no=2),
        page("meetings", "2:context_external_tool_25194", json.dumps({"result": {"total": 0, "pageSize": 10, "list": []}})),
    ]
    tool_type = spark.createDataFrame([(25194, "Zoom", "Conferencing")], schemas.TOOL_TYPE)
    acc = accepted_pages(pages_df(rows))
    courses = pl.tool_courses(acc)
    tab_rows = pl.course_tabs(acc, courses)
    placed = pl.placement_tabs(tab_rows, courses, tool_type)
    got = sorted((r.id, r.course_id, r.placement_type_id) for r in pl.lti_placements(placed).collect())
    assert got == [(1, 1, 25194), (2, 1, 25194), (3, 2, 25194)]
    meet = sorted((r.id, r.lti_placement_id, r.meeting_id, r.start_time) for r in pl.zoom_meetings(acc, placed).collect())
    # Only placement 1 is labelled as the meeting tool and has meetings; the
    # second course's only page lists none.
    assert meet == [(0, 1, "m1", u(2025, 9, 6, 18)), (1, 1, "m2", u(2025, 12, 6, 19))]
    hidden = sorted(tuple(r) for r in pl.hidden_tool_tabs(tab_rows, tool_type).collect())
    assert hidden == [(25194, "false", 1), (25194, "null", 1), (25194, "true", 1)]
    assert [tuple(r) for r in pl.unsupported_tool_tabs(tab_rows, tool_type).collect()] == [(9, 1, 1)]
    missing = sorted(tuple(r) for r in pl.missing_meeting_pages(acc).collect())
    assert missing == [("1:context_external_tool_25194", 3)]


def test_launch_page_script_and_form(spark, pages_df):
    script = '<script>\nvar a = 1;\nwindow.X = {scid:"a", x:"b"};\nscid:"later"\n</script>'
    form = ('<form action="https://tool.example.test/launch"><input name="k" value="1">'
            '<INPUT NAME="k" VALUE="2&amp;3"><input name="empty"><input value="no name"></form>'
            '<form action="second"><input name="z" value="9"></form>')
    rows = [page("launch_page", "a", script), page("launch_page", "b", form), page("launch_page", "c", "<p>none</p>")]
    acc = accepted_pages(pages_df(rows))
    values = {r.request_key: r.value for r in pl.launch_script_values(acc).collect()}
    assert values == {"a": "b", "b": None, "c": None}
    fields = sorted(tuple(r) for r in launch_form_fields(acc).collect())
    assert fields == [("b", "https://tool.example.test/launch", "empty", None),
                      ("b", "https://tool.example.test/launch", "k", "2&3")]
    assert first_form("<p>no form</p>") == (False, None, {})


def regex_form_fields(key, body):
    """Independent statement of the first-form rule with regular expressions."""
    import html as html_lib
    import re

    m = re.search(r"<form\b([^>]*)>(.*?)(?:</form\s*>|$)", body or "", re.S | re.I)
    if not m:
        return set()
    am = re.search(r'\baction\s*=\s*"([^"]*)"', m.group(1), re.I)
    action = html_lib.unescape(am.group(1)) if am else None
    fields = {}
    for inp in re.finditer(r"<input\b([^>]*)>", m.group(2), re.I):
        attrs = {k.lower(): html_lib.unescape(v) for k, v in re.findall(r'(\w[\w-]*)\s*=\s*"([^"]*)"', inp.group(1))}
        if "name" in attrs:
            fields.pop(attrs["name"], None)
            fields[attrs["name"]] = attrs.get("value")
    return {(key, action, n, v) for n, v in fields.items()}


def test_form_fields_match_a_regex_extraction(spark, data_root):
    import os

    from coursepulse import entrypoints as ep

    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder)
        pages = ep.accepted_pages(spark, path).where("resource = 'launch_page'").select("request_key", "body").collect()
        expected = set().union(*[regex_form_fields(k, b) for k, b in pages])
        assert set(map(tuple, ep.launch_form_fields(spark, path).collect())) == expected, folder
