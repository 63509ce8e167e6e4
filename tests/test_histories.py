"""Versions, vacancies and estimated salaries beyond what the SQL comparisons cover.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hirescope.operators import histories as H
from hirescope.plans import ingest as G
from hirescope.plans import upkeep as UP

DAY = dt.timedelta(days=1)
START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_reposts_within_the_gap_are_one_vacancy(spark):
    rows = [("c", " Data Engineer", None, START + d * DAY, "adzuna", d == 0) for d in (0, 50, 100)]
    rows += [("c", "data engineer ", " ", START + 170 * DAY, "jooble", None)]
    rows += [("c", " ", None, START, "adzuna", True), (None, "x", None, START, "adzuna", True),
             ("c", "x", None, START, "seed", True), ("c", "x", None, None, "adzuna", True)]
    postings = spark.createDataFrame(
        rows, "company_id string, title_normalized string, location_city string, "
              "posted_at timestamp, source_platform string, is_active boolean")
    found = H.vacancies_behind_reposts(postings).orderBy("first_posted_at").collect()
    assert [(r.title, r.city, r.postings, r.boards, r.is_open) for r in found] == [
        ("data engineer", "", 3, 1, True), ("data engineer", "", 1, 1, False)]


def test_versions_are_added_once_and_ignore_input_order(spark, tables_dir):
    store = G.new_store(spark, tables_dir, "test-versions")
    raw = store.read("raw_postings")
    latest = raw.limit(1).withColumn("fetched_at", F.col("fetched_at") + F.expr("interval 9 day"))
    older = latest.withColumn("fetched_at", F.col("fetched_at") - F.expr("interval 1 day")
                              ).withColumn("title_raw", F.lit("Retitled"))
    raw = store.stage(raw.union(latest).union(older).union(older))
    versions = UP.posting_change_history(store, raw)
    again = UP.posting_change_history(store, raw.repartition(5))
    assert versions.exceptAll(again).isEmpty() and again.exceptAll(versions).isEmpty()
    assert store.read("posting_versions").count() == versions.count()
    assert versions.agg(F.sum("sightings")).first()[0] == raw.distinct().count()
    key = latest.select("source_platform", "source_id")
    changes = versions.join(key, ["source_platform", "source_id"]).orderBy("version").collect()
    assert [r.changed for r in changes[-2:]] == [["title_raw"], ["title_raw"]]
    assert changes[-2].valid_to == changes[-1].valid_from and changes[-1].valid_to is None


def test_estimates_are_written_once(spark, tables_dir):
    store = G.new_store(spark, tables_dir, "test-salaries")
    before = store.read("job_postings")
    found = UP.infer_missing_salaries(store)
    added = found.where("level is not null").count()
    after = store.read("job_postings")
    assert added > 0 and after.count() == before.count()
    inferred = "salary_source = 'inferred' and salary_min is not null"
    assert after.where(inferred).count() == before.where(inferred).count() + added
    kept = "salary_min is not null or salary_max is not null"
    assert before.where(kept).select("job_id", "salary_min", "salary_max", "salary_source").exceptAll(
        after.select("job_id", "salary_min", "salary_max", "salary_source")).isEmpty()
    later = G.new_store(spark, store.root, "test-salaries-again")
    assert UP.infer_missing_salaries(later).where("level is not null").isEmpty()
