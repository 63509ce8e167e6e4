"""Skill extraction and requirement labels: literal cases and a brute-force
model over whole descriptions. Descriptions below are made up for the tests."""

from __future__ import annotations

import re

from hirescope.operators import enrichment as E
from hirescope.sources.tables import Tables

REQUIRED = re.compile(
    r"required|must\s+have|must-have|you\s+(will|should|must)\s+(have|know|be)|"
    r"strong\s+(background|experience|knowledge|understanding|proficiency)\s+in|"
    r"expertise\s+in|proven\s+experience\s+with")
PREFERRED = re.compile(
    r"nice\s+to\s+have|nice-to-have|preferred|bonus|plus|familiarity|exposure\s+to|ideally|"
    r"experience\s+with\s+.{0,30}\s+is\s+a\s+(plus|bonus)")


def brute_force(postings, aliases):
    """Every alias of every skill tried in rank order against the whole text."""
    by_skill = {}
    for a in sorted(aliases, key=lambda a: (a.skill_name, a.alias_rank)):
        by_skill.setdefault(a.skill_name, []).append(a)
    out = {}
    for job_id, text in postings:
        if not text:
            continue
        low = text.lower()
        for skill, group in by_skill.items():
            for a in group:
                m = re.search(r"(?<![a-z])" + re.escape(a.alias) + r"(?![a-z])", low)
                if m:
                    ctx = low[max(0, m.start() - 200):m.start()]
                    p, r = PREFERRED.search(ctx), REQUIRED.search(ctx)
                    pe, re_ = (p.end() if p else -1), (r.end() if r else -1)
                    label = (False, 0.85) if pe > re_ else (True, 0.95) if re_ > pe else (True, 0.8)
                    out[(job_id, skill)] = (a.skill_category, a.alias, m.start(), *label)
                    break
    return out


def run(spark, rows, aliases):
    df = spark.createDataFrame(rows, "job_id string, description_raw string")
    got = E.skill_matches(df, aliases).collect()
    return {(r.job_id, r.skill_name): (r.skill_category, r.skill_raw, r.match_pos,
                                       r.is_required, r.confidence_score) for r in got}


def test_literal_cases(spark, tables_dir):
    aliases = Tables(spark, tables_dir).skill_aliases
    rows = [("1", "javascript and mysql"), ("2", "we use go daily"), ("3", "Languages: Go / Rust"),
            ("4", "Required: Python. Nice to have: docker"), ("5", ""), ("6", None),
            ("7", "The surplus of ideas; SQL"), ("8", "pyspark3 and c++, k8s"),
            ("9", "experience with spark and kafka is a plus; ansi sql")]
    got = run(spark, rows, aliases)
    skills = {}
    for (job, skill), v in got.items():
        skills.setdefault(job, {})[skill] = v
    assert set(skills["1"]) == {"JavaScript", "MySQL"}
    assert "2" not in skills and "5" not in skills and "6" not in skills
    assert skills["3"]["Go"][1:3] == (" go ", 10)
    assert skills["4"]["Python"][3:] == (True, 0.95)
    assert skills["4"]["Docker"][3:] == (False, 0.85)
    assert skills["7"]["SQL"][3:] == (False, 0.85)
    assert {"Apache Spark", "C++", "Kubernetes"} <= set(skills["8"])
    assert skills["9"]["SQL"][1] == "sql" and skills["9"]["SQL"][3:] == (False, 0.85)


def test_matches_brute_force_on_whole_descriptions(spark, tables_dir):
    t = Tables(spark, tables_dir)
    postings = t.job_postings.select("job_id", "description_raw")
    aliases = t.skill_aliases.collect()
    want = brute_force(postings.collect(), aliases)
    got = run(spark, postings.collect(), t.skill_aliases)
    assert got == want


def test_taxonomy(spark, tables_dir):
    tax = {r.skill_name: r for r in E.skill_taxonomy(Tables(spark, tables_dir).skill_aliases).collect()}
    assert tax["Apache Spark"].aliases == ["apache spark", "pyspark", "spark"]
    assert tax["Go"].aliases[0] == " go " and tax["Go"].alias_count == 2
    assert tax["FP&A"].skill_category == "domain"


def test_family_skill_demand_report_model(spark, tables_dir):
    import datetime as dt
    from hirescope.plans import reports
    t = Tables(spark, tables_dir)
    rules = sorted(t.title_rules.where("rule_kind = 'family'").collect(),
                   key=lambda r: (r.label_rank, r.keyword_rank))
    noise = re.compile(r"\b(remote|hybrid|onsite|contract|part.time|full.time|usa|us|ny|sf|nyc)\b",
                       re.I)

    def family(title):
        if title is None:
            return "Other"
        low = noise.sub("", title).strip(" ,/-").lower()
        return next((r.label for r in rules if r.keyword in low), "Other")

    start = dt.datetime(2026, 6, 1)
    live = [p for p in t.job_postings.collect()
            if p.is_active and p.source_platform != "seed" and p.posted_at is not None
            and p.posted_at >= start]
    total = len(live)
    fam = [p for p in live if p.location_country is not None
           and family(p.title_raw) == "Data Engineering"]
    found = brute_force([(p.job_id, p.description_raw) for p in fam], t.skill_aliases.collect())
    country = {p.job_id: p.location_country for p in fam}
    counts = {}
    for job, skill in found:
        counts.setdefault((country[job], skill), set()).add(job)
    want = []
    for c in sorted({k[0] for k in counts}):
        rows = sorted(((s, len(j)) for (cc, s), j in counts.items() if cc == c),
                      key=lambda x: (-x[1], x[0]))[:25]
        for rank, (skill, n) in enumerate(rows, 1):
            want.append((c, rank, skill, n, ((2 * n * 10**6 + total) // (2 * total)) / 10**6))
    got = sorted(tuple(r) for r in reports.family_skill_demand_report(spark, tables_dir).collect())
    assert got == sorted(want)
