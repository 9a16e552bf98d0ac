"""Properties: results do not depend on how the input is partitioned, and two
incremental media runs split at a midnight equal one run over the whole span."""

import dataclasses
import datetime as dt
import os

from pyspark.sql import functions as F

from coursepulse.operators.scalars import max_time
from coursepulse.plans import events as ev
from coursepulse.plans import inventory as inv
from coursepulse.plans import loads
from coursepulse.plans import media as md
from coursepulse.settings import DEFAULTS
from coursepulse.sources.landed import accepted_pages
from coursepulse.sources.tables import Tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    outputs = []
    for parts in (1, 13):
        pages = t.api_pages.repartition(parts)
        events = t.caliper_events.repartition(parts)
        acc = accepted_pages(pages)
        courses = inv.current_courses(acc)
        nodes = inv.enrollment_nodes(acc, courses)
        outputs.append([
            rows(courses),
            rows(inv.enrollment_table(nodes)),
            rows(inv.section_table(nodes, t.section_dim)),
            rows(md.media_entries(md.media_objects(acc))),
            rows(ev.hourly_rollup(ev.media_start_events(events))),
        ])
    assert outputs[0] == outputs[1]


def test_runs_split_at_midnight_equal_one_run(spark, data_root, scratch):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    utc = dt.timezone.utc
    early = dataclasses.replace(DEFAULTS, as_of=dt.datetime(2025, 11, 1, 9, 30, tzinfo=utc))
    late = dataclasses.replace(DEFAULTS, as_of=dt.datetime(2025, 12, 19, 12, 0, tzinfo=utc))
    split = loads.new_store(spark, f"{scratch}/split", t, loads.MEDIA_TABLES, False)
    loads.run_media_usage(split, t, early)
    loads.run_media_usage(split, t, late)
    whole = loads.new_store(spark, f"{scratch}/whole", t, loads.MEDIA_TABLES, False)
    loads.run_media_usage(whole, t, late)
    cols = ["event_hour_utc", "course_id", "event_time_utc_latest", "event_count"]
    for name in ("hourly_loaded", "media_loaded", "media_course_loaded"):
        a = split.read(name)
        b = whole.read(name)
        keep = cols if name == "hourly_loaded" else a.columns
        assert rows(a.select(*keep)) == rows(b.select(*keep)), name
    ids = split.read("hourly_loaded").select("id")
    assert ids.count() == ids.distinct().count()
    assert split.read("hourly_loaded").agg(F.count("*")).first()[0] > t.hourly_loaded.count()


def test_date_partitioned_events_are_pruned(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    events = spark.read.parquet(f"{src}/caliper_events.parquet")
    events.withColumn("event_date", F.to_date("event_time")).write.partitionBy("event_date").parquet(
        f"{scratch}/caliper_events.parquet"
    )
    laid_out = Tables(spark, scratch)
    plain = Tables(spark, src)
    mark = max_time(plain.hourly_loaded, "event_time_utc_latest")
    pruned = loads.hourly_increment(laid_out.caliper_events, mark)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "event_date" in plan.split("PartitionFilters")[1][:200]
    assert rows(pruned) == rows(loads.hourly_increment(plain.caliper_events, mark))
