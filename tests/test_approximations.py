"""Approximate jobs stay within their stated error of brute-force answers."""

import math
import os

from pyspark.sql import functions as F

from coursepulse import entrypoints as ep


def test_approx_viewers_close_to_exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {(r.course_id, r.day): (r.viewers, r.starts) for r in ep.daily_distinct_viewers(spark, folder).collect()}
    approx = {(r.course_id, r.day): (r.viewers, r.starts) for r in ep.approx_daily_distinct_viewers(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for key, (viewers, starts) in exact.items():
        est, est_starts = approx[key]
        assert est_starts == starts
        assert abs(est - viewers) <= max(0.05 * viewers, 2)


def test_duration_quantiles_by_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    entries = ep.media_entries(spark, folder).where(F.col("duration").isNotNull())
    links = ep.media_course_bridge(spark, folder).select("course_id", "media_id").distinct()
    pairs = links.join(entries.select(F.col("id").alias("media_id"), "duration"), "media_id").collect()
    groups = {}
    for r in pairs:
        groups.setdefault(r.course_id, []).append(r.duration)
    got = {r.course_id: r for r in ep.approx_media_duration_quantiles(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for course, values in groups.items():
        values.sort()
        n = len(values)
        row = got[course]
        assert row.media == n
        tol = max(1, math.ceil(0.01 * n))
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol
