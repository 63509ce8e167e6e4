"""Feed parsers on landed responses built here. Every body below is made up
for the tests (including the truncated and duplicated items)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import Observation

from hirescope.plans import feed_jobs as FJ
from hirescope.plans.ingest import new_store
from hirescope.sources import feeds as FD
from hirescope.sources.tables import Tables

FETCHED = dt.datetime(2026, 5, 1, 12, 0, 0)
SCHEMA = ("request_seq bigint, feed string, body string, fetched_at timestamp, "
          "request_query string, request_location string, request_country string")


def payloads(spark, *rows):
    return spark.createDataFrame(
        [(seq, feed, body, FETCHED, q, loc, country) for seq, feed, body, q, loc, country in rows],
        SCHEMA)


@pytest.fixture(scope="module")
def hints(spark, tables_dir):
    return Tables(spark, tables_dir).location_hints


def parse(spark, hints, feed, *rows):
    out = FD.parse_feed(payloads(spark, *rows), hints, feed)
    return sorted(out.collect(), key=lambda r: (r.request_seq, r.item_pos))


def test_remoteok(spark, hints):
    body = json.dumps([
        {"legal": "notice"},
        {"id": 7, "position": "Data Engineer", "company": "", "description": "<p>Build&#8217;s</p>",
         "location": "Milwaukee", "date": "2026-04-01T10:00:00+02:00", "salary_min": "120000",
         "salary_max": 90000, "tags": ["python", "ai"]},
        {"id": "7", "position": "Duplicate", "description": "again"},
        {"id": 8, "position": "Blank", "description": "<br/>"},
        {"id": 9, "position": "Low pay", "description": "ok", "salary_min": 9000,
         "apply_url": "https://a.example/9", "date": "yesterday"}])
    rows = parse(spark, hints, "remoteok", (1, "remoteok", body, None, None, None),
                 (2, "remoteok", body[:40], None, None, None))
    assert [(r.source_id, r.item_pos) for r in rows] == [("7", 1), ("9", 4)]
    first, low = rows
    assert first.company_name == "Unknown" and first.description_raw == "Build s"
    assert (first.salary_min, first.salary_max, first.salary_source) == (90000, 120000, "posted")
    assert first.location_country == "GB" and first.location_city == "Milwaukee"
    assert first.posted_at == dt.datetime(2026, 4, 1, 8, 0, 0)
    assert (low.salary_min, low.salary_source, low.source_url) == (None, None, "https://a.example/9")
    assert low.posted_at == FETCHED and low.location_raw == "Remote"


def test_remotive_and_jooble_salaries(spark, hints):
    remotive = json.dumps({"jobs": [
        {"id": 1, "title": "PM", "company_name": "  Acme  ", "description": "It&#39;s",
         "salary": "$80k-$120k", "job_type": "freelance", "candidate_required_location": "UK",
         "publication_date": "2026-04-01T00:00:00"},
        {"id": 2, "title": "PM", "company_name": "Acme", "description": "x", "salary": "$80-120k"}]})
    rows = parse(spark, hints, "remotive", (1, "remotive", remotive, None, None, None))
    assert [(r.salary_min, r.salary_max) for r in rows] == [(80000, 120000), (120000, None)]
    assert rows[0].company_name == "Acme" and rows[0].employment_type == "contract"
    assert rows[0].description_raw == "It's" and rows[0].location_country == "GB"
    assert rows[0].location_city == "Remote"
    jooble = json.dumps({"jobs": [
        {"id": -5, "title": " Data Analyst ", "company": " Beta ", "snippet": "hybrid role",
         "location": "Pune, India", "salary": "90,000 - 70,000"},
        {"id": 6, "title": "  ", "company": "Beta", "snippet": "x"}]})
    rows = parse(spark, hints, "jooble", (3, "jooble", jooble, "analyst", "India", "in"))
    assert len(rows) == 1
    r = rows[0]
    assert (r.source_id, r.title_raw, r.company_name) == ("-5", "Data Analyst", "Beta")
    assert (r.salary_min, r.salary_max, r.salary_currency) == (70000, 90000, "INR")
    assert (r.location_city, r.location_country, r.work_modality) == ("Pune", "IN", "hybrid")
    assert r.posted_at == FETCHED


def test_arbeitnow(spark, hints):
    body = json.dumps({"data": [
        {"slug": "a", "title": "Dev", "company_name": "X", "description": "d", "remote": True,
         "location": None, "created_at": 1767225600, "job_types": ["Part-time", "Internship"]},
        {"slug": "b", "title": "Dev", "company_name": "X", "description": "d", "remote": False,
         "location": "München, Bayern", "created_at": "1767225600"}]})
    rows = parse(spark, hints, "arbeitnow", (1, "arbeitnow", body, None, None, None))
    a, b = rows
    assert (a.location_raw, a.location_city, a.work_modality) == ("Remote", "Remote", "remote")
    assert a.employment_type == "internship" and a.posted_at == dt.datetime(2026, 1, 1)
    assert (b.location_city, b.location_country, b.work_modality) == ("München", "DE", "onsite")
    assert b.posted_at == dt.datetime(2026, 1, 1)


def test_himalayas_jobicy_themuse(spark, hints):
    him = json.dumps({"jobs": [
        {"title": "A very long title for the id fallback", "description": "d&#8217;x",
         "company": {"name": "Co", "headquarters": "Germany"}},
        {"id": "", "slug": "s-1", "title": "T", "description": "d", "company": {}}]})
    rows = parse(spark, hints, "himalayas", (1, "himalayas", him, None, None, None))
    assert rows[0].source_id == "himalayas_him_A very long title fo"
    assert rows[0].description_raw == "dx" and rows[0].location_country == "DE"
    assert rows[1].source_id == "himalayas_s-1" and rows[1].company_name == "Unknown"
    assert rows[1].source_url.endswith("/s-1") and rows[1].location_city == "Remote"
    jobicy = json.dumps({"jobs": [
        {"id": 4, "jobTitle": "T", "companyName": "C", "companyUrl": "c.example",
         "description": "fallback", "jobGeo": " USA ", "jobUri": "u", "pubDate": "2026-04-01 10:00:00"}]})
    r = parse(spark, hints, "jobicy", (2, "jobicy", jobicy, None, None, None))[0]
    assert (r.source_id, r.company_domain, r.description_raw) == ("jobicy_4", "c.example", "fallback")
    assert (r.location_country, r.source_url) == ("US", "u")
    muse = json.dumps({"results": [
        {"id": 3, "name": "T", "contents": "c", "company": {"name": "M"},
         "locations": [{"name": "Sydney, Australia"}, {"name": "Flexible / Remote"}],
         "refs": {"landing_page": "l"}, "publication_date": "2026-04-01T00:00:00Z"}]})
    r = parse(spark, hints, "themuse", (3, "themuse", muse, None, None, None))[0]
    assert r.location_raw == "Sydney, Australia, Flexible / Remote"
    assert (r.location_city, r.location_country, r.work_modality) == ("Sydney, Australia", "US", "remote")


def test_weworkremotely(spark, hints):
    body = ('<?xml version="1.0"?><rss xmlns:wwr="https://ns.example"><channel>'
            '<item><title>Acme: Senior Dev</title><link> l1 </link><guid> g1 </guid>'
            '<description><![CDATA[<p>Hi &amp; bye</p>]]></description>'
            '<pubDate>Mon, 14 Apr 2025 19:43:29 +0000</pubDate><wwr:company></wwr:company>'
            '<wwr:region>Europe Only</wwr:region></item>'
            '<item><title>Plain title</title><guid>g2</guid><description></description></item>'
            '</channel></rss>')
    rows = parse(spark, hints, "weworkremotely", (1, "weworkremotely", body, None, None, None))
    a, b = rows
    import hashlib
    assert a.source_id == "wwr_" + hashlib.md5(b"g1").hexdigest()[:12]
    assert (a.title_raw, a.company_name, a.description_raw) == ("Senior Dev", "Acme", "Hi & bye")
    assert (a.location_raw, a.location_city, a.location_country) == ("Europe Only", "Europe Only", "GB")
    assert a.posted_at == dt.datetime(2025, 4, 14, 19, 43, 29)
    assert (b.company_name, b.description_raw, b.location_raw, b.location_city) == (
        "Unknown", "Plain title", "Worldwide", "Worldwide")


def test_adzuna_and_serpapi(spark, hints):
    adz = json.dumps({"results": [
        {"id": "1", "title": " Remote Data Engineer ", "description": "d",
         "company": {"display_name": " Z "}, "location": {"area": ["UK", "London"]},
         "salary_min": 5000.7, "salary_max": 70000.9, "created": "2026-04-01T00:00:00Z"},
        {"id": "1", "title": "dup", "description": "d"}]})
    rows = parse(spark, hints, "adzuna", (1, "adzuna", adz, "data", None, "gb"))
    assert len(rows) == 1
    r = rows[0]
    assert (r.title_raw, r.company_name, r.location_raw, r.location_city) == (
        "Remote Data Engineer", "Z", "London", "London")
    assert (r.salary_min, r.salary_max, r.salary_source) == (None, 70000, "posted")
    assert (r.location_country, r.salary_currency, r.work_modality) == ("GB", "GBP", "remote")
    serp = json.dumps({"jobs_results": [
        {"company_name": "Q", "location": "Hybrid - Bengaluru", "snippet": "<b>s</b> &amp;",
         "apply_options": [{"link": "a1"}, {"link": "a2"}],
         "detected_extensions": {"posted_at": "3 days ago"}}]})
    r = parse(spark, hints, "serpapi", (2, "serpapi", serp, "analyst", "Bengaluru, India", "in"))[0]
    import hashlib
    assert r.source_id == "serp_" + hashlib.md5(b"QBengaluru, India").hexdigest()[:12]
    assert (r.title_raw, r.description_raw, r.source_url) == ("analyst", "s &amp;", "a1")
    assert (r.location_city, r.location_country, r.salary_currency) == ("Bengaluru", "IN", "INR")
    assert r.work_modality == "hybrid" and r.posted_at == FETCHED


def test_union_and_unparseable(spark, tables_dir):
    t = Tables(spark, tables_dir)
    union = FD.union_feeds(t.feed_payloads, t.location_hints)
    parts = sum(FD.parse_feed(t.feed_payloads, t.location_hints, f).count() for f in FD.FEED_RANK)
    assert union.count() == parts
    bad = payloads(spark, (1, "jobicy", '{"jobs": [', None, None, None),
                   (2, "jobicy", '{"jobs": []}', None, None, None),
                   (3, "jobicy", '{"count": 0}', None, None, None),
                   (4, "weworkremotely", "<rss><channel></channel></rss>", None, None, None),
                   (5, "weworkremotely", "<rss><channel><item>", None, None, None),
                   (6, "remoteok", "", None, None, None), (7, "remoteok", "[]", None, None, None))
    kept = {r.request_seq: r.body for r in FD.unparseable_bodies(FD.parse_bodies(bad)).collect()}
    assert kept == {1: '{"jobs": [', 5: "<rss><channel><item>", 6: ""}
    count = Observation()
    FD.parse_feed(bad, t.location_hints, "jobicy", count).collect()
    assert count.get == {"unparseable": 1}


def test_remote_item_without_location_is_in_the_default_country(spark, hints):
    body = json.dumps({"data": [{"slug": "a", "title": "t", "description": "d", "remote": True}]})
    row = parse(spark, hints, "arbeitnow", (1, "arbeitnow", body, None, None, None))[0]
    assert (row.location_raw, row.location_country) == ("Remote", "US")


def test_union_reads_the_responses_once(spark, tables_dir):
    plan = FJ.union_feeds_job(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "feed_payloads" not in plan and plan.count("PartitionFilters: [isnotnull(feed") == 10


def test_feed_quality_accounts_for_every_item(spark, tables_dir):
    t = Tables(spark, tables_dir)
    report = {r.feed: r for r in FD.feed_quality(
        FD.parse_bodies(t.feed_payloads), t.location_hints).collect()}
    assert set(report) == {r.feed for r in t.feed_payloads.select("feed").distinct().collect()}
    for feed, r in report.items():
        assert r.items == r.repeated_in_request + r.dropped + r.parsed
        assert r.parsed == FD.parse_feed(t.feed_payloads, t.location_hints, feed).count()
        assert 0 <= r.rejected <= r.parsed and r.unparseable <= r.requests


PARSER_SQL = ["remoteok", "remotive", "arbeitnow", "himalayas", "jobicy", "themuse", "adzuna",
              "jooble", "serpapi"]


@pytest.fixture(scope="module")
def larger(spark):
    """The sf0.1 tables, where every feed has landed responses."""
    import os

    import duckdb

    from hirescope.sources.tables import TABLE_NAMES
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("feed", PARSER_SQL)
def test_parsers_match_sql_on_every_feed(spark, larger, feed):
    from sql_compare import assert_same
    from hirescope.plans import feed_jobs
    folder, con = larger
    job = getattr(feed_jobs, f"parse_{feed}_feed")
    assert_same(job(spark, folder), con, getattr(feed_jobs, f"PARSE_{feed.upper()}_FEED_SQL"))


def test_responses_of_one_file_are_parsed_by_several_tasks(spark, tables_dir, tmp_path):
    # Made-up responses, all in one row group of one file.
    body = json.dumps({"jobs": [{"id": 1, "jobTitle": "t", "jobDescription": "d"}]})
    rows = payloads(spark, *[(i, "jobicy", body, None, None, None) for i in range(1200)])
    rows.coalesce(1).write.parquet(f"{tmp_path}/landed")
    store = new_store(spark, tables_dir, "spread-bodies")
    bodies = FJ.parsed_once(store, spark.read.parquet(f"{tmp_path}/landed"))
    assert len(bodies.inputFiles()) == 3
    assert sorted(r.request_seq for r in bodies.collect()) == list(range(1200))
