"""Cascades of deleted and renumbered keys, tool type requests, lasting stores and
CSV copies, on small made-up rows."""

import os

from pyspark.sql import functions as F

from coursepulse import entrypoints as ep
from coursepulse.__main__ import main
from coursepulse.operators.sinks import Store, write_csv
from coursepulse.plans import changes


def inventory(spark):
    make = spark.createDataFrame
    course = [(1, None, "a", 10, 5201), (2, None, "b", 11, 5202), (3, None, "c", 12, 5202), (4, None, "d", None, None)]
    return {
        "term": make([(5202,)], "canvas_id long"),
        "account": make([(10,), (11,), (12,)], "canvas_id long"),
        "course": make(course, "canvas_id long, sis_id string, name string, account_id long, term_id long"),
        "course_section": make([(70,), (71,)], "canvas_id long"),
        "enrollment": make([(100, 1, 70), (101, 2, 70), (102, 3, 70), (103, 3, 71), (104, None, None), (105, 9, 71)],
                           "canvas_id long, course_id long, course_section_id long"),
        "canvas_course_usage": make([(1, 5), (3, 6), (3, 7), (9, 8)], "course_id long, views int"),
    }


def test_deletes_and_new_keys_reach_child_tables(spark):
    wanted = {
        "term": changes.KeyChanges({5202: 6202}, [5201]),  # term 5201 itself was never landed
        "account": changes.KeyChanges(deleted=[11]),
        "course": changes.KeyChanges({3: 33}, [9]),
        "course_section": changes.KeyChanges(deleted=[70]),
    }
    marked = changes.marked_deletions(inventory(spark), wanted)
    report = sorted(tuple(r) for r in changes.course_cascade_report(marked).collect())
    assert report == [
        (1, True, None, None, None, 1, 1),
        (2, True, None, None, None, 1, 0),
        (3, False, 33, 6202, 12, 1, 0),
        (4, False, 4, None, None, 0, 0),
    ]
    after = {name: df.collect() for name, df in changes.changed_tables(marked).items()}
    assert [r.canvas_id for r in after["term"]] == [6202]
    assert sorted(r.canvas_id for r in after["account"]) == [10, 12]
    assert [r.canvas_id for r in after["course_section"]] == [71]
    assert sorted((r.canvas_id, r.course_id) for r in after["enrollment"]) == [(103, 33), (104, None)]
    assert sorted((r.course_id, r.views) for r in after["canvas_course_usage"]) == [(33, 6), (33, 7)]


def test_no_changes_leave_tables_alone(spark):
    tables = inventory(spark)
    after = changes.changed_tables(changes.marked_deletions(tables, {}))
    assert all(sorted(map(str, after[n].collect())) == sorted(map(str, tables[n].collect())) for n in tables)


def test_very_many_changed_keys(spark):
    tables = inventory(spark)
    many = spark.range(1, 100_001).select(F.col("id").alias("old"), F.when(F.col("id") != 2, F.col("id") + 1_000_000).alias("new"))
    after = changes.changed_tables(changes.marked_deletions(tables, {"course": many}))
    assert sorted(r.canvas_id for r in after["course"].collect()) == [1_000_001, 1_000_003, 1_000_004]
    assert sorted(str(r.course_id) for r in after["enrollment"].collect()) == ["1000001", "1000003", "1000003", "1000009", "None"]


def test_tool_types_in_use_stay(spark):
    tools = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "canvas_id long, des string")
    placed = spark.createDataFrame([(0, 1), (1, 1), (2, 2)], "id long, placement_type_id long")
    meetings = spark.createDataFrame([(0, 0), (1, 1), (2, 1), (3, 2)], "id long, lti_placement_id long")
    request = changes.ToolRequest
    asked = [request(1), request(2, new_id=3), request(2, new_id=8), request(8), request(1, with_placements=True), request(1), request(3)]
    report, after = changes.tool_type_changes(tools, placed, meetings, asked)
    assert [tuple(r)[1:] for r in report.orderBy("request").collect()] == [
        (1, "refused", 0, 0),
        (2, "refused", 0, 0),
        (2, "updated", 1, 0),
        (8, "refused", 0, 0),
        (1, "deleted", 2, 3),
        (1, "unknown", 0, 0),
        (3, "deleted", 0, 0),
    ]
    assert [r.canvas_id for r in after["tool_type"].collect()] == [8]
    assert [(r.id, r.placement_type_id) for r in after["lti_placement"].collect()] == [(2, 8)]
    assert [r.id for r in after["lti_zoom_meeting"].collect()] == [3]


def test_csv_texts_read_back_unchanged(spark, scratch):
    texts = ["plain", 'a "quoted", text', "two\nlines", " outer ", "Ünï", "", None, 'back\\slash"', "tab\t"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    write_csv(rows, f"{scratch}/csv")
    read = spark.read.schema(rows.schema).csv(f"{scratch}/csv", header=True, multiLine=True, escape='"', nullValue="NULL")
    assert [r.text for r in read.orderBy("id").collect()] == texts


def test_inventory_export_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = {r.table_name: r for r in ep.inventory_csv_export(spark, folder).collect()}
    assert len(found) == 6
    assert found["account"].header == "canvas_id,name,sis_id"
    usage = ep.course_usage_table(spark, folder)
    assert found["canvas_course_usage"].records == usage.count()
    sections = ep.section_table(spark, folder)
    assert found["course_section"].empty_fields == sections.where("sis_id is null").count() + sections.where("name is null").count()


def test_runs_on_one_store_continue_each_other(spark, data_root, scratch):
    folder, store = os.path.join(data_root, "sf0.001"), f"{scratch}/store"
    before = spark.read.parquet(f"{folder}/hourly_loaded.parquet").count()
    runs = []
    for day in ("2025-12-19", "2025-12-20", "2025-12-20"):
        out = f"{scratch}/out-{len(runs)}"
        assert main(["media_usage_load", folder, out, "--as-of", f"{day}T12:00:00", "--store", store], spark=spark) == 0
        runs.append(spark.read.parquet(out))
    held = Store(spark, store).read("hourly_loaded")
    second = ep.media_usage_load_second_run(spark, folder)
    assert sorted(map(tuple, runs[1].collect())) == sorted(map(tuple, second.collect()))
    assert runs[2].count() == 0
    assert held.count() == before + runs[0].count() + runs[1].count()
    assert held.select("id").distinct().count() == held.count()
