"""Jobs that bring stored tables up to date write what they report."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from hirescope.operators import upkeep as U
from hirescope.operators.identity import fingerprint_postings
from hirescope.plans import ingest as G
from hirescope.plans import upkeep as UP
from hirescope.sources.tables import Tables


def test_posting_activity_is_written_and_settles(spark, tables_dir):
    store = G.new_store(spark, tables_dir, "test-activity")
    before = Tables(spark, tables_dir).job_postings
    raw = store.read("raw_postings")
    report = UP.refresh_posting_activity(store, raw)
    changes = {r.change for r in report.select("change").distinct().collect()}
    assert {"closed", "none"} <= changes
    after = store.read("job_postings")
    same = [c for c in before.columns if c not in ("last_seen_at", "is_active")]
    assert after.select(same).exceptAll(before.select(same)).isEmpty()
    written = after.select("job_id", "last_seen_at", "is_active")
    assert written.exceptAll(report.drop("change")).isEmpty()
    again = U.posting_activity(after, raw)
    assert again.where("change <> 'none'").isEmpty()


def test_companies_are_merged_once_and_their_rows_follow(spark, tables_dir):
    store = G.new_store(spark, tables_dir, "test-employers")
    before = Tables(spark, tables_dir)
    report = UP.consolidate_companies(store)
    merged = {r.company_id: r.survivor_id for r in report.where("status = 'merged'").collect()}
    assert merged
    companies = {r.company_id: r for r in store.read("companies").collect()}
    for row in before.companies.collect():
        if row.company_id in merged:
            assert row.company_name in companies[merged[row.company_id]].company_aliases
    assert len(companies) == before.companies.count() - len(merged)
    gone = list(merged)
    assert store.read("company_signals").where(F.col("company_id").isin(gone)).isEmpty()
    postings = {r.job_id: r for r in store.read("job_postings").collect()}
    stored = before.job_postings.collect()
    assert len(postings) == len(stored)
    hashes = {r.job_id: r.content_hash for r in fingerprint_postings(
        store.read("job_postings")).select("job_id", "content_hash").collect()}
    for row in stored:
        now = postings[row.job_id]
        assert now.company_id == merged.get(row.company_id, row.company_id)
        assert now.content_hash == (hashes[row.job_id] if row.company_id in merged
                                    else row.content_hash)
    again = U.employer_groups(store.read("companies"), store.stage)
    assert again.where("status = 'merged'").isEmpty()


def test_employers_linked_through_others(spark):
    # Made-up companies: 1-2-3 share names in a chain, 4 and 5 have two domains.
    rows = [("c1", "Acme", [], None, 3), ("c2", " ACME ", ["Acme Labs"], None, 2),
            ("c3", "acme labs", None, "acme.example", 9), ("c4", "Bolt", [], "a.example", 1),
            ("c5", "bolt", [], "b.example", 1), ("c6", "Unknown", [], None, 1),
            ("c7", "unknown", ["", None], " ", 1)]
    companies = spark.createDataFrame(
        rows, "company_id string, company_name string, company_aliases array<string>, "
              "domain string, created_at int")
    store = G.new_store(spark, "unused", "test-chain")
    got = {r.company_id: (r.survivor_id, r.status)
           for r in U.employer_groups(companies, store.stage).collect()}
    assert got == {"c1": ("c3", "merged"), "c2": ("c3", "merged"), "c3": ("c3", "kept"),
                   "c4": ("c4", "conflict"), "c5": ("c5", "conflict"), "c6": ("c6", "kept"),
                   "c7": ("c7", "kept")}


def test_rebuilt_skills_keep_rows_of_other_methods(spark, tables_dir):
    store = G.new_store(spark, tables_dir, "test-skills")
    stored = Tables(spark, tables_dir).job_skills
    UP.rebuild_job_skills(store).collect()
    rebuilt = store.read("job_skills")
    other = "extraction_method <> 'rule_based'"
    assert rebuilt.where(other).exceptAll(stored.where(other)).isEmpty()
    assert rebuilt.where(other).count() == stored.where(other).count()
    assert rebuilt.groupBy("job_id", "skill_name").count().where("count > 1").isEmpty()


def test_integrity_check_lists_the_broken_rows(spark):
    store = G.new_store(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "test-integrity")
    counts = {(r.table_name, r.rule): r for r in UP.check_table_integrity(store).collect()}
    listed = store.read("integrity_violations").groupBy("table_name", "rule").count().collect()
    assert len(counts) == 8
    assert {(r.table_name, r.rule): r["count"] for r in listed} == {
        key: r.violations for key, r in counts.items() if r.violations}
