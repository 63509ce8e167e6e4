"""Deduplication, fingerprints and company resolution. Rows are made up for
the tests unless they come from the sf0.01 tables."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from hirescope.operators import identity as I
from hirescope.plans import ingest as G
from hirescope.sources.tables import Tables

CANDIDATE_SCHEMA = ("feed_rank int, request_seq bigint, item_pos int, source_platform string, "
                    "source_id string, content_hash string")


def kept(spark, rows, stored=()):
    cand = spark.createDataFrame(rows, CANDIDATE_SCHEMA)
    postings = spark.createDataFrame(list(stored), "source_platform string, source_id string, "
                                     "content_hash string")
    return sorted(r.item_pos for r in I.dedup_postings(cand, postings).collect())


def test_greedy_examples(spark):
    assert kept(spark, [(1, 1, 0, "p", "k1", "h1"), (1, 1, 1, "p", "k2", "h1"),
                        (1, 1, 2, "p", "k2", "h2")]) == [0, 2]
    assert kept(spark, [(1, 1, 0, "p", "k1", "h1"), (1, 1, 1, "p", "k1", "h2"),
                        (1, 1, 2, "p", "k2", "h2")]) == [0, 2]
    # exact repeated rows never both survive
    assert kept(spark, [(1, 1, 0, "p", "k1", "h1"), (1, 1, 0, "p", "k1", "h1")]) == [0]
    # stored keys and hashes block, dropped rows block nothing
    assert kept(spark, [(1, 1, 0, "p", "k1", "h9"), (1, 1, 1, "p", "k3", "h3"),
                        (1, 1, 2, "p", "k4", "h1")],
                stored=[("p", "k1", "h1")]) == [1]


@pytest.mark.parametrize("in_task", [50_000, 30])
def test_long_chains_take_few_rounds(spark, monkeypatch, in_task):
    """Each row shares its hash with the one before and its key with the next."""
    monkeypatch.setattr(I, "CHAIN_ROWS", in_task)
    steps = []

    def counted(df):
        steps.append(1)
        return df.checkpoint()

    length = 1000 if in_task > 1000 else 40
    rows = [(1, 1, i, "p", f"k{(i + 1) // 2}", f"h{i // 2}") for i in range(length)]
    rows += [(1, 2, i, "p", f"c{(i + 1) // 2}", f"d{i // 2}") for i in range(9)]
    # rows without an id or a hash are blocked by the other one alone
    rows += [(1, 3, 0, "p", None, "x"), (1, 3, 1, "p", None, "x"), (1, 3, 2, "p", None, "y"),
             (1, 3, 3, "p", "k", None), (1, 3, 4, "p", "k", None), (1, 3, 5, "p", "l", None),
             (1, 3, 6, "p", None, None), (1, 3, 7, "p", None, None)]
    found = I.dedup_postings(spark.createDataFrame(rows, CANDIDATE_SCHEMA), spark.createDataFrame(
        [], "source_platform string, source_id string, content_hash string"), materialize=counted)
    got = sorted((r.request_seq, r.item_pos) for r in found.collect())
    want = [(1, i) for i in range(0, length, 2)] + [(2, i) for i in range(0, 9, 2)]
    assert got == want + [(3, i) for i in (0, 2, 3, 5, 6, 7)]
    assert len(steps) < 60


def sequential(rows, stored_keys, stored_hashes):
    keys, hashes, out, seen = set(stored_keys), set(stored_hashes), set(), set()
    for r in sorted(rows, key=lambda r: (r.feed_rank, r.request_seq, r.item_pos)):
        arrival = (r.feed_rank, r.request_seq, r.item_pos)
        if arrival in seen:
            continue
        seen.add(arrival)
        if (r.source_platform, r.source_id) in keys or r.content_hash in hashes:
            continue
        keys.add((r.source_platform, r.source_id))
        hashes.add(r.content_hash)
        out.add(arrival)
    return out


def test_dedup_equals_sequential_model(spark, tables_dir):
    t = Tables(spark, tables_dir)
    cand, _rej, _new = G.prepare(t.raw_postings, t.job_postings, t.companies,
                                 t.curated_companies, t.title_rules)
    rows = cand.select("feed_rank", "request_seq", "item_pos", "source_platform", "source_id",
                       "content_hash").collect()
    stored = t.job_postings.select("source_platform", "source_id", "content_hash").collect()
    want = sequential(rows, {(r.source_platform, r.source_id) for r in stored},
                      {r.content_hash for r in stored if r.content_hash})
    got = {(r.feed_rank, r.request_seq, r.item_pos)
           for r in I.dedup_postings(cand, t.job_postings).collect()}
    assert got == want
    # the same result whatever the partitioning
    again = {(r.feed_rank, r.request_seq, r.item_pos)
             for r in I.dedup_postings(cand.repartition(3), t.job_postings).collect()}
    assert again == want


def test_fingerprint_text(spark):
    df = spark.createDataFrame(
        [("c1", "Data Engineer", "Berlin", "2026-03-04 23:30:00"),
         (None, "Ünïcode Title", None, None)],
        "company_id string, title_normalized string, location_city string, posted_at string")
    df = df.withColumn("posted_at", F.to_timestamp("posted_at"))
    got = [r.content_hash for r in I.fingerprint_postings(df).collect()]
    assert got == [hashlib.sha256("c1|data engineer|berlin|2026-03-04".encode()).hexdigest(),
                   hashlib.sha256("unknown|ünïcode title||2026-01-01".encode()).hexdigest()]


def test_resolve_companies(spark, tables_dir):
    t = Tables(spark, tables_dir)
    curated = t.curated_companies.first()
    stored = t.companies.where(F.col("domain").isNull()).first()
    rows = [(1, 1, 0, curated.domain, "Whatever Inc"), (1, 1, 1, None, "  " + stored.company_name.upper()),
            (1, 1, 2, None, " Brand New Co "), (1, 2, 0, None, "brand new co"),
            (1, 2, 1, None, "Unknown"), (1, 2, 2, None, "   ")]
    raw = spark.createDataFrame(rows, "feed_rank int, request_seq bigint, item_pos int, "
                                "company_domain string, company_name string")
    out, new = I.resolve_companies(raw, t.companies, t.curated_companies)
    got = [(r.resolved_by, r.company_id) for r in out.orderBy("request_seq", "item_pos").collect()]
    assert [g[0] for g in got] == ["domain", "name", "new", "new", "none", "none"]
    assert got[2][1] == got[3][1] and got[4][1] is None
    assert [r.company_name for r in new.collect()] == ["Brand New Co"]


def test_bootstrap_is_idempotent(spark, tables_dir):
    t = Tables(spark, tables_dir)
    first = I.bootstrap_companies(t.curated_companies, t.companies.limit(0))
    assert first.count() == t.curated_companies.select("domain").distinct().count()
    both = t.companies.limit(0).unionByName(
        first.select("company_id", "company_name", "domain"), allowMissingColumns=True)
    assert I.bootstrap_companies(t.curated_companies, both).count() == 0


def test_resolve_companies_model(spark, tables_dir):
    """The folder's raw postings against a straightforward Python reading of
    the resolution rules."""
    t = Tables(spark, tables_dir)
    curated = {r.domain for r in t.curated_companies.collect() if r.domain}
    stored = t.companies.collect()
    by_domain = {}
    for c in stored:
        if c.domain in curated:
            by_domain[c.domain] = min(by_domain.get(c.domain, c.company_id), c.company_id)
    by_name = {}
    for c in sorted(stored, key=lambda c: (c.company_name, c.company_id)):
        by_name.setdefault(c.company_name.strip().lower(), c.company_id)
    out, _new = I.resolve_companies(t.raw_postings, t.companies, t.curated_companies)
    for r in out.collect():
        folded = (r.company_name or "").strip().lower()
        if folded in ("", "unknown"):
            want = ("none", None)
        elif r.company_domain in curated:
            want = ("domain", by_domain.get(r.company_domain))
        elif folded in by_name:
            want = ("name", by_name[folded])
        else:
            want = ("new", hashlib.md5(f"name|{folded}".encode()).hexdigest())
        if want[0] == "domain" and want[1] is None:
            want = ("domain", hashlib.md5(f"domain|{r.company_domain}".encode()).hexdigest())
        assert (r.resolved_by, r.company_id) == want
