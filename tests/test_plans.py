"""Plan checks: report queries stay in the JVM, filters and columns reach the
Parquet scan, and small rule tables are compiled rather than joined."""

from __future__ import annotations

import pytest

from hirescope.plans import raw_jobs as J
from hirescope.plans import reports as R

REPORTS = [getattr(R, n) for n in dir(R) if n.endswith("_report")]
RAW_STEPS = [getattr(J, n) for n in dir(J) if n.endswith("_job")
             and n not in ("append_new_postings_job", "ingest_raw_postings_job")]


def plan_of(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("job", REPORTS + RAW_STEPS, ids=lambda j: j.__name__)
def test_no_python_on_executors(spark, tables_dir, job):
    plan = plan_of(job(spark, tables_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_filters_and_columns_reach_the_scan(spark, tables_dir):
    plan = plan_of(R.search_postings_report(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(is_active)" in plan
    assert "GreaterThanOrEqual(salary_min,100000)" in plan
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "description_raw" not in read and "content_hash" not in read


def test_window_bound_pushed_to_scan(spark, tables_dir):
    plan = plan_of(R.skill_trends_snapshot_report(spark, tables_dir))
    assert "GreaterThanOrEqual(posted_at" in plan


def test_title_rules_are_compiled_not_joined(spark, tables_dir):
    plan = plan_of(R.classify_title_family_report(spark, tables_dir))
    assert "Join" not in plan and "title_rules" not in plan


@pytest.mark.parametrize("job", [R.skill_mom_change_report, R.skill_yoy_change_report])
def test_history_scan_is_limited_to_the_band(spark, tables_dir, job):
    scans = [line for line in plan_of(job(spark, tables_dir)).splitlines()
             if "FileScan" in line and "posting_share" in line and "date_sub" in line]
    assert scans and all("period" in line for line in scans)
