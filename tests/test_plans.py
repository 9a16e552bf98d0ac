"""Plan checks on the final (adaptive) plans of every job: filters reach the
Parquet scan, and no window runs over an unpartitioned input other than the
one-row-per-partition offset table of dense ids."""

import os
import re

import pytest

from coursepulse import entrypoints as ep

EVENT_JOBS = [
    "media_start_events", "hourly_media_starts", "hourly_media_starts_distinct_events", "daily_media_starts",
    "daily_distinct_viewers", "approx_daily_distinct_viewers", "weekly_top_courses_by_starts", "media_start_rejects",
]
ALL_JOBS = [
    name for name, fn in vars(ep).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == ep.__name__ and name != "Context"
]


@pytest.fixture(autouse=True)
def full_scan_metadata(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", EVENT_JOBS)
def test_event_filters_reach_the_scan(spark, data_root, name):
    plan = final_plan(getattr(ep, name)(spark, os.path.join(data_root, "sf0.001")))
    pushed = re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", plan)
    assert pushed and all("EqualTo(type,MediaEvent)" in p and "EqualTo(action,Started)" in p for p in pushed)
    assert "ReadSchema: struct<event_time:timestamp,ed_app:string,type:string,action:string,event:string>" in plan


@pytest.mark.parametrize("name", sorted(ALL_JOBS))
def test_no_unpartitioned_window_over_data(spark, data_root, name):
    plan = final_plan(getattr(ep, name)(spark, os.path.join(data_root, "sf0.001")))
    for line in plan.splitlines():
        m = re.search(r"\bWindow \[.*\], \[(.*?)\], \[(.*?)\]", line)
        if m and m.group(1).strip() == "":
            assert "_part" in m.group(2), line


@pytest.mark.parametrize("name,resource", [("current_courses", "courses"), ("media_entries", "media"),
                                           ("latest_publish_event", "audit"), ("launch_script_values", "launch_page")])
def test_page_jobs_push_resource_and_status(spark, data_root, name, resource):
    plan = final_plan(getattr(ep, name)(spark, os.path.join(data_root, "sf0.001")))
    pushed = re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", plan)
    assert pushed and all(f"EqualTo(resource,{resource})" in p and "EqualTo(status,200)" in p for p in pushed)
