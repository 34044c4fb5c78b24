"""Plan shape: pruned scans, no Python in the hot path, no all-pairs joins."""

from __future__ import annotations

import datetime as dt

from starsift.plans import archive_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_scan_pushes_day_filter(spark, sf001):
    df = archive_jobs.scan_archive_range(spark, sf001, dt.date(2025, 11, 1), dt.date(2025, 11, 30))
    plan = plan_text(df)
    assert "PushedFilters" in plan and "day" in plan.split("PushedFilters")[1][:300]


def test_score_plan_has_no_python_and_no_nested_loop(spark, sf001):
    df = archive_jobs.detector(spark, sf001, checkpoint=False).star_stats()
    df.collect()
    plan = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_timezone_does_not_change_results(spark, sf001):
    base = archive_jobs.archive_star_stats(spark, sf001).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        shifted = archive_jobs.archive_star_stats(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert base == shifted
