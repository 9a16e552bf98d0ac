"""The store's commit log: what broken-off runs leave is never seen, marks and ids come
from the log, and inserts move only the rows of the target that matter."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from coursepulse import schemas
from coursepulse.operators.key_filter import impossible, key_bits, possible, slot
from coursepulse.operators.sinks import Store
from coursepulse.plans import loads
from coursepulse.settings import Settings
from coursepulse.sources.tables import Tables

from conftest import t, u

RUNS = [(1, "a", t(2025, 1, 1), t(2025, 1, 1, 1))]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_parts_show_with_their_commit(spark, scratch):
    store = Store(spark, scratch, loads.TRACKED)
    store.write("job_history", spark.createDataFrame(RUNS, schemas.JOB_HISTORY))
    store.write("source_status", spark.createDataFrame([], schemas.SOURCE_STATUS))
    job = store.stage("job_history", spark.createDataFrame([(2, *RUNS[0][1:])], schemas.JOB_HISTORY))
    status = store.stage("source_status", spark.createDataFrame([(7, "LMS_API", RUNS[0][2], 2)], schemas.SOURCE_STATUS))
    # a run that stopped here leaves two written parts and no trace
    later = Store(spark, scratch, loads.TRACKED)
    assert (later.read("job_history").count(), later.read("source_status").count()) == (1, 0)
    assert (later.next_id("job_history"), later.next_id("source_status")) == (2, 1)
    store.commit(job, status)
    later = Store(spark, scratch, loads.TRACKED)
    assert (later.read("job_history").count(), later.read("source_status").count()) == (2, 1)
    assert (later.next_id("job_history"), later.next_id("source_status")) == (3, 8)


def test_replaced_and_emptied_tables_forget_their_marks(spark, scratch):
    store = Store(spark, scratch, loads.TRACKED)
    row = lambda i, day: spark.createDataFrame([(i, "2025-09-01 10", 1, t(2025, 9, day), 1)], schemas.HOURLY_LOADED)
    assert not store.exists("hourly_loaded")
    assert store.append("hourly_loaded", row(1, 5)) and store.append("hourly_loaded", row(9, 3))
    assert store.latest("hourly_loaded") == t(2025, 9, 5) and store.next_id("hourly_loaded") == 10
    assert not store.append("hourly_loaded", row(1, 5).limit(0))
    store.write("hourly_loaded", row(4, 2))
    assert store.latest("hourly_loaded") == t(2025, 9, 2) and store.read("hourly_loaded").count() == 1
    store.truncate("hourly_loaded", schemas.HOURLY_LOADED)
    again = Store(spark, scratch, loads.TRACKED)
    assert again.read("hourly_loaded").count() == 0 and again.latest("hourly_loaded", t(2020, 1, 1)) == t(2020, 1, 1)


def test_media_run_after_one_that_broke_off(spark, data_root, scratch):
    inputs = Tables(spark, os.path.join(data_root, "sf0.001"))
    broken = loads.new_store(spark, f"{scratch}/broken", inputs, loads.MEDIA_TABLES, False)
    early = Settings(as_of=dt.datetime(2025, 11, 3, 12, tzinfo=dt.timezone.utc))
    half = loads.hourly_increment(inputs.caliper_events, broken.latest("hourly_loaded"), early).where("course_id % 2 = 0")
    assert broken.stage("hourly_loaded", half.withColumn("id", F.lit(1).cast("long"))).rows > 0
    whole = loads.new_store(spark, f"{scratch}/whole", inputs, loads.MEDIA_TABLES, False)
    found = [loads.run_media_usage(Store(spark, s.root, loads.TRACKED), inputs) for s in (broken, whole)]
    assert rows(found[0]) == rows(found[1]) and found[0].count() > 0
    for name in ("hourly_loaded", "media_loaded", "media_course_loaded"):
        assert rows(Store(spark, broken.root).read(name)) == rows(Store(spark, whole.root).read(name))
    assert Store(spark, broken.root).read("job_history").count() == inputs.job_history.count() + 1


def test_a_failing_run_changes_nothing(spark, data_root, scratch, monkeypatch):
    inputs = Tables(spark, os.path.join(data_root, "sf0.001"))
    store = loads.new_store(spark, scratch, inputs, loads.MEDIA_TABLES, False)

    def stop(*_):
        raise RuntimeError("lost")

    monkeypatch.setattr(loads, "stage_media_links", stop)
    with pytest.raises(RuntimeError, match="lost"):
        loads.run_media_usage(store, inputs)
    for name in loads.MEDIA_TABLES:
        assert store.read(name).count() == getattr(inputs, name).count()


def test_key_filter_parts_a_table(spark):
    rows = spark.range(20_000).select("id", F.concat(F.lit("k"), "id").alias("name"))
    bits = key_bits(rows.where("id % 100 = 0").select(slot("id", "name").alias("slot")))
    inside, outside = possible(rows, ["id", "name"], bits), impossible(rows, ["id", "name"], bits)
    assert inside.where("id % 100 = 0").count() == 200 and inside.count() < 230
    assert inside.columns == rows.columns and rows.count() == inside.count() + outside.count()
    nothing = key_bits(rows.limit(0).select(slot("id", "name").alias("slot")))
    assert possible(rows, ["id", "name"], nothing).count() == 0 and impossible(rows, ["id", "name"], nothing).count() == 20_000


def test_insert_if_absent_with_null_and_repeated_keys(spark, scratch):
    store = Store(spark, scratch, loads.TRACKED)
    row = lambda i, name: (i, u(2025, 9, 1), name, 1)
    store.write("media_loaded", spark.createDataFrame([row("a", "old"), row("b", "old")], schemas.MEDIA_LOADED))
    new = spark.createDataFrame([row("b", "new"), row("c", "new")], schemas.MEDIA_LOADED)
    assert [r.id for r in store.insert_if_absent("media_loaded", new, ["id"], schemas.MEDIA_LOADED).collect()] == ["c"]
    assert {r.id: r.name for r in store.read("media_loaded").collect()} == {"a": "old", "b": "old", "c": "new"}
    assert store.insert_if_absent("media_loaded", new, ["id"], schemas.MEDIA_LOADED).count() == 0
