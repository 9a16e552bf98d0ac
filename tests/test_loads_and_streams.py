"""Jobs with output: incremental loads, snapshot publishing, resets, audit
rows, CSV export, and the streaming jobs' restart behaviour."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from coursepulse import schemas
from coursepulse.operators.sinks import SnapshotRejected
from coursepulse.plans import loads
from coursepulse.sources.tables import Tables
from coursepulse import entrypoints as ep


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_media_usage_rerun_adds_nothing(spark, small, scratch):
    inputs = Tables(spark, small)
    store = loads.new_store(spark, f"{scratch}/store", inputs)
    before = store.read("hourly_loaded").count()
    first = loads.run_media_usage(store, inputs)
    appended = first.count()
    after = store.read("hourly_loaded")
    assert after.count() == before + appended
    assert after.select("id").distinct().count() == after.count()
    media_ids = store.read("media_loaded").select("id")
    links = store.read("media_course_loaded")
    assert links.join(media_ids.withColumnRenamed("id", "media_id"), "media_id", "left_anti").count() == \
        inputs.media_course_loaded.join(inputs.media_loaded.withColumnRenamed("id", "media_id"), "media_id", "left_anti").count()
    counts = {n: store.read(n).count() for n in ("hourly_loaded", "media_loaded", "media_course_loaded")}
    second = loads.run_media_usage(store, inputs)
    assert second.count() == 0
    assert {n: store.read(n).count() for n in counts} == counts
    assert store.read("job_history").count() == inputs.job_history.count() + 2


def test_failed_snapshot_keeps_the_previous_one(spark, small, scratch):
    inputs = Tables(spark, small)
    store = loads.new_store(spark, f"{scratch}/store", inputs)
    before = store.published_id(loads.INVENTORY_GROUP)
    tables = {"course": inputs.course_snapshot.limit(3)}
    with pytest.raises(SnapshotRejected):
        store.publish(loads.INVENTORY_GROUP, tables, check=lambda t: t["course"].select(F.lit("x").alias("rule")))
    assert store.published_id(loads.INVENTORY_GROUP) == before
    course = loads.run_course_catalog(store, inputs)
    expected = ep.course_catalog_load  # same rows as the job run from scratch
    assert course.count() == expected(spark, small).count()
    assert store.published_id(loads.INVENTORY_GROUP) != before
    stored = store.published_violations(loads.INVENTORY_GROUP)
    assert stored is not None and set(stored.columns) == {"table_name", "key_value", "rule"}
    counts = {r.table_name: r.rows for r in store.published_row_counts(loads.INVENTORY_GROUP).collect()}
    assert counts["course"] == course.count() and len(counts) == 6
    again = loads.run_course_catalog(store, inputs)
    cols = course.columns
    assert sorted(map(tuple, again.select(*cols).collect()), key=str) == sorted(map(tuple, course.collect()), key=str)


def test_reset_tables_keeps_schemas(spark, small, scratch):
    inputs = Tables(spark, small)
    store = loads.new_store(spark, f"{scratch}/store", inputs)
    got = {r.table_name: (r.emptied, r.rows_before) for r in loads.reset_tables(store, ["hourly_loaded", "nope"]).collect()}
    assert got == {"hourly_loaded": (True, inputs.hourly_loaded.count()), "nope": (False, None)}
    emptied = store.read("hourly_loaded")
    assert emptied.count() == 0 and emptied.schema == schemas.HOURLY_LOADED


def test_tool_placements_replace_together_and_export_csv(spark, small, scratch):
    inputs = Tables(spark, small)
    store = loads.new_store(spark, f"{scratch}/store", inputs)
    placements = loads.run_tool_placements(store, inputs, csv_dir=f"{scratch}/csv")
    again = loads.run_tool_placements(store, inputs)
    assert sorted(map(tuple, placements.collect())) == sorted(map(tuple, again.collect()))
    csv = spark.read.option("header", True).csv(f"{scratch}/csv/lti_placement")
    assert csv.columns == ["id", "course_id", "account_id", "course_name", "placement_type_id"]
    assert csv.count() == placements.count()
    meetings = store.read_published(loads.PLACEMENT_GROUP, "lti_zoom_meeting")
    assert meetings.join(placements.select(F.col("id").alias("lti_placement_id")), "lti_placement_id", "left_anti").count() == 0


def test_run_audit_ids_continue(spark, small):
    got = ep.run_audit(spark, small).orderBy("status_id").collect()
    inputs = Tables(spark, small)
    next_job = inputs.job_history.agg(F.max("id")).first()[0] + 1
    next_status = inputs.source_status.agg(F.max("id")).first()[0] + 1
    assert [(r.job_run_id, r.status_id, r.data_source_name) for r in got] == [
        (next_job, next_status, "LMS_API"), (next_job, next_status + 1, "LMS_WAREHOUSE")]
    assert got[0].data_updated_at == got[0].finished_at


def test_incremental_steps_insert_and_rerun_adds_nothing(spark, small, scratch):
    from coursepulse.plans import media as md
    from coursepulse.sources.landed import accepted_pages

    inputs = Tables(spark, small)
    store = loads.new_store(spark, f"{scratch}/store", inputs, loads.MEDIA_TABLES, False)
    objects = md.media_objects(accepted_pages(inputs.api_pages))
    mark = loads.media_mark(store)
    media = loads.load_media_catalog(store, objects, mark)
    links = loads.load_media_links(store, objects, mark)
    loaded_ids = store.read("media_loaded").select(F.col("id").alias("media_id"))
    assert links.join(loaded_ids, "media_id", "left_anti").count() == 0
    assert store.read("media_loaded").count() == inputs.media_loaded.count() + media.count()
    assert loads.load_media_catalog(store, objects, loads.media_mark(store)).count() == 0
    assert loads.load_media_links(store, objects, mark).count() == 0
    hourly = loads.load_hourly(store, inputs.caliper_events)
    assert hourly.count() > 0
    assert loads.load_hourly(store, inputs.caliper_events).count() == 0


def test_catalog_run_on_empty_inputs(spark, scratch):
    import types

    empty = types.SimpleNamespace(**{name: spark.createDataFrame([], schema) for name, schema in schemas.INPUT_TABLES.items()})
    store = loads.new_store(spark, f"{scratch}/store", empty, loads.RUN_TABLES, True)
    course = loads.run_course_catalog(store, empty)
    assert course.count() == 0 and course.schema == schemas.COURSE
    for table, schema in [("term", schemas.TERM), ("account", schemas.ACCOUNT), ("enrollment", schemas.ENROLLMENT),
                          ("course_section", schemas.COURSE_SECTION), ("canvas_course_usage", schemas.COURSE_USAGE)]:
        got = store.read_published(loads.INVENTORY_GROUP, table)
        assert got.count() == 0 and [f.name for f in got.schema] == [f.name for f in schema], table
    status = store.read("source_status").orderBy("id").collect()
    assert [r.data_source_name for r in status] == ["LMS_API", "LMS_WAREHOUSE"]


def test_media_and_placement_runs_on_empty_inputs(spark, scratch):
    import types

    empty = types.SimpleNamespace(**{name: spark.createDataFrame([], schema) for name, schema in schemas.INPUT_TABLES.items()})
    store = loads.new_store(spark, f"{scratch}/store", empty, loads.MEDIA_TABLES, False)
    assert loads.run_media_usage(store, empty).count() == 0
    assert [store.read(n).count() for n in ("hourly_loaded", "media_loaded", "media_course_loaded")] == [0, 0, 0]
    placements = loads.run_tool_placements(store, empty, csv_dir=f"{scratch}/csv")
    assert placements.count() == 0 and placements.schema == schemas.LTI_PLACEMENT
    assert spark.read.option("header", True).csv(f"{scratch}/csv/lti_placement").count() == 0
    assert store.read("job_history").count() == 2


@pytest.mark.parametrize("layout", ["parts", "days"])
def test_streams_read_folder_tables(spark, small, scratch, layout):
    inputs = Tables(spark, small)
    for name, day in (("api_pages", "fetched_at"), ("caliper_events", "event_time")):
        table = getattr(inputs, name)
        if layout == "parts":
            table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
        else:
            dated = table.withColumn("event_date", F.date_trunc("month", day).cast("date"))
            dated.write.partitionBy("event_date").parquet(f"{scratch}/{name}.parquet")
    for job in (ep.accepted_pages_stream, ep.caliper_event_dedup_stream, ep.hourly_media_starts_stream):
        rows = job(spark, scratch).collect()
        assert rows and sorted(map(str, rows)) == sorted(map(str, job(spark, small).collect()))


def test_typed_ids_are_texts_or_whole_numbers(spark):
    from coursepulse.plans import events as ev

    texts = ['{"id": " Ä1", "actor": {"id": 12}, "object": {"id": "12.5"}}', '{"id": 1.5, "actor": {"id": true}, "object": {"id": {}}}',
             '{"id": null, "actor": 5}', "[1]", '{"id": "", "actor": {"id": 123456789012345678901}}']
    rows = spark.createDataFrame([(dt.datetime(2025, 9, 1), None, None, str(i), t) for i, t in enumerate(texts)], schemas.CALIPER_EVENTS)
    found = {int(r.action): (r.event_id, r.actor, r.medium) for r in ev.typed_events(rows).collect()}
    assert found == {0: (" Ä1", "12", "12.5"), 1: (None,) * 3, 2: (None,) * 3, 3: (None,) * 3, 4: ("", "123456789012345678901", None)}
