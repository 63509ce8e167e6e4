"""Writing jobs: ingestion, streams, snapshot merges and approximate queries."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

from pyspark.sql import functions as F

from hirescope.operators import market as M
from hirescope.operators import salaries as S
from hirescope.operators import skills as K
from hirescope.plans import ingest as G
from hirescope.plans import raw_jobs as J
from hirescope.plans import refresh as RF
from hirescope.sources import feeds as FD
from hirescope.sources.tables import Tables
from hirescope.streaming import ingest_stream as ST
from hirescope.streaming import weekly as W


def test_ingest_twice_inserts_nothing(spark, tables_dir):
    store = G.new_store(spark, tables_dir, "test-ingest")
    raw = Tables(spark, tables_dir).raw_postings
    first = {r.source_platform: r for r in G.ingest_batch(raw, store).collect()}
    assert first["ALL"].inserted > 0 and first["ALL"].processed == raw.count()
    assert first["ALL"].skipped == (first["ALL"].processed - first["ALL"].rejected
                                    - first["ALL"].inserted)
    second = {r.source_platform: r for r in G.ingest_batch(raw, store).collect()}
    assert all(r.inserted == 0 and r.skills == 0 for r in second.values())
    postings = store.read("job_postings")
    assert postings.count() == postings.select("source_platform", "source_id").distinct().count()
    assert store.read("quarantine").count() == first["ALL"].rejected > 0


def test_a_replayed_batch_changes_nothing(spark, tables_dir):
    landing = tempfile.mkdtemp(prefix="hirescope-landing-")
    Tables(spark, tables_dir).raw_postings.write.mode("append").parquet(landing)
    store = G.new_store(spark, tables_dir, "test-replay")

    def state():
        statistics = spark.read.parquet(f"{store.root}/stream_statistics").collect()
        return sorted(map(str, statistics)), store.read("quarantine").count()

    ST.ingest_raw_stream(spark, landing, store, f"{store.root}/_ckpt_first")
    before = state()
    # Without the first checkpoint the stream takes its first batch again.
    ST.ingest_raw_stream(spark, landing, store, f"{store.root}/_ckpt_lost")
    assert state() == before and "inserted=0" not in before[0][0]


def test_steps_write_their_side_outputs(spark, tables_dir):
    store = G.new_store(spark, tables_dir, "test-steps")
    raw = store.read("raw_postings")
    verdicts, valid = J.validate_postings(store, raw)
    kept = store.read("quarantine")
    assert kept.count() == verdicts.where("not is_valid").count() > 0
    assert kept.where("size(reasons) = 0").isEmpty()
    assert valid.count() == verdicts.where("is_valid").count()
    assert valid.where("salary_currency is null or location_country is null").isEmpty()

    resolved = J.resolve_companies(store, raw)
    new = {r.company_id for r in resolved.where("resolved_by = 'new'").collect()}
    written = store.read("new_companies").collect()
    assert {r.company_id for r in written} == new and len(written) == len(new) > 0
    assert all(r.company_name == r.company_name.strip() != "" for r in written)

    # Without its curated employers, the stored table gets them all again.
    curated = store.read("curated_companies")
    store.write_version("companies", store.read("companies").join(
        curated.select("domain"), "domain", "left_anti").select(store.read("companies").columns))
    added = J.bootstrap_companies(store)
    assert added.count() == curated.count()
    assert store.read("companies").join(added, "company_id", "left_semi").count() == added.count()
    assert J.bootstrap_companies(store).isEmpty()


def test_summary_of_no_postings_has_a_total(spark, tables_dir):
    t = Tables(spark, tables_dir)
    rows = M.job_summary(t.job_postings.limit(0), t.companies).collect()
    assert [tuple(r) for r in rows] == [("total", 1, "all", 0)]


def test_jobs_write_only_what_they_change(spark, tables_dir):
    store = G.new_store(spark, tables_dir, "test-in-place")
    stored = store.read("job_postings").count()
    G.ingest_batch(Tables(spark, tables_dir).raw_postings, store).collect()
    own = spark.read.parquet(store.path("job_postings")).count()
    assert 0 < own == store.read("job_postings").count() - stored


def _land(spark, df, folder, order, parts):
    """Write ``df`` as ``parts`` files in ``order`` (one file per slice)."""
    rows = df.orderBy(*order).withColumn("_slice", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(*order)))
    for i in range(1, parts + 1):
        rows.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)


def test_raw_stream_equals_batch_with_restart(spark, tables_dir):
    t = Tables(spark, tables_dir)
    landing = tempfile.mkdtemp(prefix="hirescope-landing-")
    _land(spark, t.raw_postings, landing, ["feed_rank", "request_seq", "item_pos"], 4)
    store = G.new_store(spark, tables_dir, "test-raw-stream")
    ckpt = f"{store.root}/_ckpt"
    ST.ingest_raw_stream(spark, landing, store, ckpt, max_files_per_batch=2)
    # a restart from the checkpoint finds nothing new and changes nothing
    ST.ingest_raw_stream(spark, landing, store, ckpt, max_files_per_batch=1)
    streamed = {tuple(r) for r in ST.inserted_postings(store, t.job_postings).collect()}
    batch_store = G.new_store(spark, tables_dir, "test-raw-batch")
    G.ingest_batch(t.raw_postings, batch_store).collect()
    batch = {tuple(r) for r in ST.inserted_postings(batch_store, t.job_postings).collect()}
    assert streamed == batch and streamed


def test_feed_stream_matches_archive_in_fetch_order(spark, tables_dir):
    t = Tables(spark, tables_dir)
    landing = tempfile.mkdtemp(prefix="hirescope-feeds-")
    _land(spark, t.feed_payloads, landing, ["fetched_at", "request_seq"], 3)
    store = G.new_store(spark, tables_dir, "test-feed-stream")
    ST.ingest_feed_stream(spark, landing, store, f"{store.root}/_ckpt", max_files_per_batch=1)
    streamed = {tuple(r) for r in ST.inserted_postings(store, t.job_postings).collect()}
    archive = G.new_store(spark, tables_dir, "test-feed-archive")
    raw = archive.stage(FD.union_feeds(t.feed_payloads, t.location_hints))
    G.ingest_batch(raw, archive, arrival=ST.STREAM_FEED_ARRIVAL).collect()
    assert streamed == {tuple(r) for r in ST.inserted_postings(archive, t.job_postings).collect()}


def test_weekly_stream_restart(spark, tables_dir):
    t = Tables(spark, tables_dir)
    landing = tempfile.mkdtemp(prefix="hirescope-weekly-")
    _land(spark, t.job_postings, landing, ["job_id"], 3)
    work = tempfile.mkdtemp(prefix="hirescope-weekly-out-")
    W.weekly_volume_stream(spark, landing, f"{work}/out", f"{work}/ckpt", max_files_per_batch=1)
    W.weekly_volume_stream(spark, landing, f"{work}/out", f"{work}/ckpt", max_files_per_batch=1)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").collect())
    want = sorted(tuple(r) for r in M.weekly_counts(
        t.job_postings.where("source_platform != 'seed'")).collect())
    assert got == want


def test_refresh_is_repeatable_and_keeps_other_rows(spark, tables_dir):
    store = G.new_store(spark, tables_dir, "test-refresh", RF.SNAPSHOT_TABLES)
    before = store.read("skill_trends").where(F.col("period") != dt.date(2026, 7, 1)).count()
    first = sorted(tuple(r) for r in RF.refresh_snapshots(store).collect())
    snapshot = sorted(tuple(r) for r in store.read("skill_trends").collect())
    second = sorted(tuple(r) for r in RF.refresh_snapshots(store).collect())
    assert first == second
    assert snapshot == sorted(tuple(r) for r in store.read("skill_trends").collect())
    assert store.read("skill_trends").where(F.col("period") != dt.date(2026, 7, 1)).count() == before


def test_refresh_of_touched_groups_equals_a_full_refresh(spark, tables_dir):
    store = G.new_store(spark, tables_dir, "test-touched", RF.SNAPSHOT_TABLES)
    period, day = dt.date(2026, 7, 1), dt.datetime(2026, 7, 1)

    def tables():
        return [sorted(map(str, store.partition(name, period).drop("computed_at").collect()))
                for name in RF.SNAPSHOT_TABLES]

    RF.refresh_snapshots(store, period, day)
    before = tables()
    new = G.ingest(store.read("raw_postings").limit(60), store).postings
    RF.refresh_touched(store, new, period, day + dt.timedelta(hours=1))
    touched = tables()
    signals = store.partition("company_signals", period)
    assert 0 < signals.where(F.col("computed_at") > F.lit(day)).count() < signals.count() / 2
    RF.refresh_snapshots(store, period, day + dt.timedelta(hours=2))
    full = tables()
    assert touched == full and touched[0] != before[0] and touched[1] != before[1]


def test_upsert_keeps_vanished_groups(spark, tables_dir):
    store = G.new_store(spark, tables_dir, "test-upsert", ("skill_trends",))
    period = dt.date(2026, 6, 1)
    stored = store.partition("skill_trends", period)
    n_before = stored.count()
    one = stored.orderBy("trend_id").limit(1).collect()[0]
    new = spark.createDataFrame(
        [(None, one.skill_name, one.title_family, one.location_country, period, one.window_days,
          999, 0.5, None, None, dt.datetime(2026, 7, 1)),
         (None, "Brand New Skill", None, None, period, 30, 1, 0.1, None, None,
          dt.datetime(2026, 7, 1))],
        store.read("skill_trends").select(*RF.TREND_COLUMNS).schema)
    RF.upsert_skill_trends(store, new)
    after = store.partition("skill_trends", period)
    assert after.count() == n_before + 1
    kept = after.where(F.col("trend_id") == one.trend_id).first()
    assert (kept.posting_count, kept.posting_share, kept.mom_change) == (999, 0.5, one.mom_change)


def test_approximate_queries_within_bounds(spark, tables_dir):
    t = Tables(spark, tables_dir)
    approx = {(r.title_family, r.location_country): r
              for r in S.approx_salary_percentiles(t.job_postings).collect()}
    groups = {}
    for r in t.job_postings.where("salary_min is not null").select(
            "title_family", "location_country", "salary_min").collect():
        groups.setdefault((r.title_family, r.location_country), []).append(r.salary_min)
    assert set(approx) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert approx[key].n == n
        for q, got in ((0.1, approx[key].p10), (0.5, approx[key].p50), (0.9, approx[key].p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1
    reach = K.approx_skill_reach(t.job_postings, t.job_skills).collect()
    exact = (t.job_postings.where("is_active and source_platform != 'seed'")
             .join(t.job_skills, "job_id").groupBy("skill_name", "location_country")
             .agg(F.countDistinct("job_id").alias("n")).collect())
    exact = {(r.skill_name, r.location_country): r.n for r in exact}
    assert {(r.skill_name, r.location_country) for r in reach} == set(exact)
    assert all(abs(r.approx_postings - exact[(r.skill_name, r.location_country)])
               <= 0.05 * exact[(r.skill_name, r.location_country)] for r in reach)


def test_backfill_relabels_only_candidates(spark, tables_dir):
    from hirescope.plans import backfill as B
    store = G.new_store(spark, tables_dir, "test-backfill", ("job_postings",))
    before = {r.job_id: r for r in store.read("job_postings").collect()}

    def classifier(titles):
        # a made-up model: engineers are Software Engineering, one label is invalid
        return ["Software Engineering" if "engineer" in (t or "").lower() else "Astronaut"
                for t in titles]
    tally = {r.title_family: r.postings for r in B.backfill_title_families(store, classifier).collect()}
    after = {r.job_id: r for r in store.read("job_postings").collect()}
    assert set(after) == set(before)
    candidates = [j for j, r in before.items() if r.source_platform != "seed"
                  and (r.title_family is None or r.title_family == "Other")]
    assert sum(tally.values()) == len(candidates)
    assert set(tally) <= {"Software Engineering", "Other"}
    for j, r in after.items():
        if j not in candidates:
            assert r.title_family == before[j].title_family
        else:
            title = before[j].title_normalized or before[j].title_raw
            want = "Software Engineering" if "engineer" in (title or "").lower() else "Other"
            assert r.title_family == want

    def broken(titles):
        raise RuntimeError("model unavailable")
    dry = {r.title_family: r.postings for r in
           B.backfill_title_families(store, broken, dry_run=True).collect()}
    assert set(dry) <= {"Other"}
