"""Ordering operators and table checks."""

import random

from coursepulse import schemas
from coursepulse.operators import checks
from coursepulse.operators.ordering import first_by, last_by, sequence_ids
from coursepulse import entrypoints as ep
from coursepulse.plans import reports as rp


def test_sequence_ids_are_dense_and_follow_the_order(spark):
    rng = random.Random(7)
    rows = [(rng.randrange(50), i, f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, i long, v string")
    for parts in (1, 7, 31):
        got = sequence_ids(df.repartition(parts), ["g", "i"], "id", 1).collect()
        ids = sorted(r.id for r in got)
        assert ids == list(range(1, 3001))
        by_id = [(r.g, r.i) for r in sorted(got, key=lambda r: r.id)]
        assert by_id == sorted((g, i) for g, i, _ in rows)


def test_sequence_ids_start_and_empty_input(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "k long")
    assert [(r.id, r.k) for r in sequence_ids(df, ["k"], "id", 0).orderBy("id").collect()] == [(0, 1), (1, 2), (2, 3)]
    assert sequence_ids(df.limit(0), ["k"], "id", 5).count() == 0


def test_first_and_last_by_handle_a_hot_key(spark):
    hot = [(1, i, f"x{i}") for i in range(5000)]
    other = [(2, 0, "only")]
    df = spark.createDataFrame(hot + other, "k long, o long, v string").repartition(8)
    assert {r.k: r.v for r in first_by(df, ["k"], ["o"]).collect()} == {1: "x0", 2: "only"}
    assert {r.k: r.v for r in last_by(df, ["k"], ["o"]).collect()} == {1: "x4999", 2: "only"}


def test_column_rules_and_unique_keys(spark):
    course = spark.createDataFrame(
        [(1, "s" * 257, "n", 1, 1, None, None, "available"),
         (2, None, None, 1, 1, None, None, "Available"),
         (3, None, "é" * 256, 1, 1, None, None, "completed")],
        schemas.COURSE,
    )
    got = sorted(tuple(r) for r in rp.course_column_violations(course).collect())
    assert got == [(1, "sis_id:length"), (2, "name:not_null"), (2, "workflow_state:allowed")]
    accounts = spark.createDataFrame(
        [(1, "Dept", None), (2, "dept", None), (3, "Dept", "A")], schemas.ACCOUNT
    )
    exact = sorted(tuple(r) for r in rp.account_unique_violations(accounts).collect())
    assert exact == [("name", "Dept", 2)]
    folded = sorted(tuple(r) for r in rp.account_unique_violations(accounts, case_insensitive=True).collect())
    assert folded == [("name", "dept", 3)]


def test_conform_and_cascades(spark):
    old = spark.createDataFrame([("7", "n", 5, "extra")], "canvas_id string, name string, term_id int, junk string")
    conformed = checks.conform(old, schemas.COURSE)
    assert conformed.schema == schemas.COURSE
    assert tuple(conformed.first()) == (7, None, "n", None, 5, None, None, None)
    courses = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "canvas_id long, term_id long")
    terms = spark.createDataFrame([(10,)], "canvas_id long")
    assert sorted(r.canvas_id for r in checks.orphans(courses, "term_id", terms).collect()) == [2]
    deleted = spark.createDataFrame([(20,)], "canvas_id long")
    assert sorted(r.canvas_id for r in checks.cascade_delete(courses, "term_id", deleted).collect()) == [1, 3]
    remap = spark.createDataFrame([(10, 11)], "old_key long, new_key long")
    moved = {r.canvas_id: r.term_id for r in checks.cascade_update(courses, "term_id", remap).collect()}
    assert moved == {1: 11, 2: 20, 3: None}


def test_built_table_violations_on_small_tables(spark):
    term = spark.createDataFrame([(5201, "T", 1, None, None), (5201, "T", 1, None, None)], schemas.TERM)
    account = spark.createDataFrame([(10, "Dept", None), (11, "Dept", None)], schemas.ACCOUNT)
    course = spark.createDataFrame(
        [(1, None, "x" * 300, 10, 5201, None, None, "available"), (2, None, "ok", 99, 5299, None, None, "odd")],
        schemas.COURSE,
    )
    section = spark.createDataFrame([(900, "s", None)], schemas.COURSE_SECTION)
    enrollment = spark.createDataFrame([(5, 3, 901, 7, "active", "StudentEnrollment")], schemas.ENROLLMENT)
    usage = spark.createDataFrame([(1, None, 1, 1), (8, None, 1, 1)], schemas.COURSE_USAGE)
    tables = {"term": term, "account": account, "course": course, "course_section": section,
              "enrollment": enrollment, "canvas_course_usage": usage}
    got = sorted(tuple(r) for r in rp.built_table_violations(tables).collect())
    assert got == sorted([
        ("term", "5201", "canvas_id:unique"),
        ("term", "T", "name:unique"),
        ("account", "Dept", "name:unique"),
        ("course", "1", "name:length"),
        ("course", "2", "workflow_state:allowed"),
        ("course", "2", "term_id:foreign_key"),
        ("course", "2", "account_id:foreign_key"),
        ("enrollment", "5", "course_id:foreign_key"),
        ("enrollment", "5", "course_section_id:foreign_key"),
        ("canvas_course_usage", "8", "course_id:foreign_key"),
    ])


def test_command_line_runs_a_job(spark, data_root, scratch):
    import os

    from coursepulse.__main__ import job_names, main

    assert "hourly_media_starts" in job_names() and "Context" not in job_names()
    folder = os.path.join(data_root, "sf0.001")
    out = f"{scratch}/hourly"
    assert main(["hourly_media_starts", folder, out, "--as-of", "2025-12-19T12:00:00"], spark=spark) == 0
    assert spark.read.parquet(out).count() == ep.hourly_media_starts(spark, folder).count()
    early = f"{scratch}/early"
    assert main(["hourly_media_starts", folder, early, "--as-of", "2025-10-01T00:00:00+00:00"], spark=spark) == 0
    assert spark.read.parquet(early).count() < spark.read.parquet(out).count()
