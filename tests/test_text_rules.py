"""Literal cases for the text, salary, modality, employment, country and
validation rules. Inputs are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirescope.functions.text import clean_html, clean_title, collapse_ws, is_blank
from hirescope.operators import cleaning as CL
from hirescope.operators import enrichment as E
from hirescope.sources.tables import Tables


def values(spark, column_fn, inputs, schema="s string"):
    df = spark.createDataFrame([(v,) for v in inputs], schema)
    return [r[0] for r in df.select(column_fn(F.col("s"))).collect()]


def test_clean_title_examples(spark):
    got = values(spark, clean_title, [
        "Senior Data Engineer - Remote USA", "Data Engineer (Remote)", "Part-time Designer",
        "full time Analyst, NYC", "Business Analyst", "Customer Success Manager — SF", None,
        "Trustee", "US Sales Lead / Remote"])
    assert got == ["Senior Data Engineer", "Data Engineer ()", "Designer", "Analyst",
                   "Business Analyst", "Customer Success Manager —", None, "Trustee",
                   "Sales Lead"]


def test_family_and_seniority_rules(spark, tables_dir):
    rules = Tables(spark, tables_dir).title_rules
    titles = ["Senior Data Engineer", "Machine Learning Engineer", "Recruiting Coordinator",
              "Senior PM", "Product Manager", "Baker", None, "Associate Director of Sales",
              "Senior Staff Engineer", "Data Engineer II", "Software Engineer Intern"]
    df = spark.createDataFrame([(t, None) for t in titles], "title_raw string, seniority_level string")
    out = (df.withColumn("family", E.title_family_column(rules))
           .withColumn("level", E.seniority_column(rules)).collect())
    assert [r.family for r in out] == [
        "Data Engineering", "ML Engineering", "Operations", "Other", "Product Management", "Other",
        "Other", "Sales", "Software Engineering", "Data Engineering", "Software Engineering"]
    assert [r.level for r in out] == [
        "senior", "mid", "mid", "senior", "mid", "mid", "mid", "junior", "staff", "mid", "intern"]
    given = spark.createDataFrame([("Senior Engineer", "principal")],
                                  "title_raw string, seniority_level string")
    assert given.select(E.seniority_column(rules)).first()[0] == "principal"


@pytest.mark.parametrize("dialect,text,expected", [
    ("entities", "<p>Hello&nbsp;&amp;lt;b&amp;gt; world</p>", "Hello <b> world"),
    ("entities", "It&#39;s &quot;fine&quot;", "It's \"fine\""),
    ("base", "It&#39;s", "It&#39;s"),
    ("remoteok", "a&#8217;b", "a b"),
    ("himalayas", "a&#8217;b", "ab"),
    ("rss", "<![CDATA[<b>Bold</b> text]]>", "Bold text"),
    ("none", "<i>x</i> &amp; y", "x &amp; y"),
    ("entities", "<script>var a = 1;</script>  tail\n\n", "var a = 1; tail"),
    ("entities", "<br/>   ", ""),
])
def test_clean_html_dialects(spark, dialect, text, expected):
    assert values(spark, lambda c: clean_html(c, dialect), [text]) == [expected]


def test_whitespace_runs_become_one_space(spark):
    texts = [" a  b\tc \n d e\u00a0", "\u2003 \u2003", " ", "", "a b", None]
    assert values(spark, collapse_ws, texts) == ["a b c d e", "", "", "", "a b", None]
    assert values(spark, is_blank, texts) == [False, True, True, True, False, None]


def test_salary_text_examples(spark):
    remotive = values(spark, lambda c: CL.salary_range(c, "remotive"),
                      ["$80k-$120k", "$80-120k", "$40/hour", "$100,000", None, "120k - 90k"])
    assert [None if r is None else (r[0], r[1]) for r in remotive] == [
        (80000, 120000), (120000, None), (None, None), (100000, None), None, (90000, 120000)]
    jooble = values(spark, lambda c: CL.salary_range(c, "jooble"),
                    ["90,000 - 70,000", "$80k", "1000 - 1001", ""])
    assert [(r[0], r[1]) for r in jooble] == [
        (70000, 90000), (None, None), (1001, None), (None, None)]


def test_sanitize_salaries(spark):
    df = spark.createDataFrame([(9999, 10000), (2000000, 2000001), (150000, 90000), (None, 45)],
                               "salary_min int, salary_max int")
    generic = [tuple(r) for r in CL.sanitize_salaries(df).collect()]
    assert generic == [(None, 10000), (2000000, None), (150000, 90000), (None, None)]
    remoteok = [tuple(r) for r in CL.sanitize_salaries(df, "remoteok").collect()]
    assert remoteok == [(None, None), (2000000, None), (90000, 150000), (None, None)]


def test_modality_and_employment(spark):
    df = spark.createDataFrame(
        [("Data Engineer", "Remote-first team"), ("Analyst", "hybrid schedule"),
         ("Engineer", None), ("Work remotely", "hybrid")],
        "title_raw string, description_raw string")
    assert [r[0] for r in CL.classify_work_modality(df).select("work_modality").collect()] == [
        "remote", "hybrid", "onsite", "remote"]
    arr = spark.createDataFrame([(["Part-time", "Internship"],), (["Full time"],), (None,),
                                 (["Freelance"],), ([],)], "t array<string>")
    assert [r[0] for r in arr.select(CL.employment_from_types(F.col("t"))).collect()] == [
        "internship", "full_time", "full_time", "contract", "full_time"]
    assert values(spark, CL.employment_from_type,
                  ["freelance", "part_time", "Full_Time", None]) == [
        "contract", "part_time", "full_time", "full_time"]


def test_resolve_country(spark, tables_dir):
    hints = Tables(spark, tables_dir).location_hints
    rows = [("remoteok", "1", "Milwaukee, WI", None, None),
            ("other", "muse_1", "Sydney, Australia", None, None),
            ("other", "muse_2", "Berlin, London", None, None),
            ("other", "jobicy_1", "  USA ", None, None),
            ("other", "himalayas_1", "Remote", "Germany", None),
            ("adzuna", "9", "Paris", None, "FR"),
            ("remotive", "2", None, None, None)]
    df = spark.createDataFrame(rows, "source_platform string, source_id string, location_raw "
                               "string, location_city string, location_country string")
    got = [r[0] for r in CL.resolve_country(df, hints).select("location_country").collect()]
    assert got == ["GB", "US", "GB", "US", "DE", "FR", "US"]


def test_validation_reasons(spark):
    rows = [("1", "remoteok", "Engineer", "Acme", "text", "remote", "full_time", None, None, "US"),
            ("2", "monster", " ", "Acme", "text", "Remote", "FULL_TIME", "Senior", "posted", "usa"),
            (None, "other", "t" * 501, "", None, None, None, None, "guess", None)]
    df = spark.createDataFrame(rows, "source_id string, source_platform string, title_raw string, "
                               "company_name string, description_raw string, work_modality "
                               "string, employment_type string, seniority_level string, "
                               "salary_source string, location_country string")
    for c in ("location_raw", "location_city", "salary_currency"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    out = CL.validate_postings(df).select("is_valid", "reasons", "work_modality").collect()
    assert out[0].is_valid and out[0].reasons == []
    assert out[1].reasons == ["bad_employment_type", "bad_seniority_level", "bad_source_platform",
                              "bad_work_modality", "missing_title_raw", "too_long_location_country"]
    assert out[2].reasons == ["bad_salary_source", "missing_company_name",
                              "missing_description_raw", "missing_source_id", "too_long_title_raw"]
    assert out[2].work_modality == "unspecified"


def test_resolve_country_model(spark, tables_dir):
    """Every raw posting against a Python reading of the hint rules."""
    t = Tables(spark, tables_dir)
    hints = {}
    for h in sorted(t.location_hints.collect(), key=lambda h: (h.feed, h.hint_rank)):
        hints.setdefault(h.feed, (h.match_mode, []))[1].append((h.hint, h.country_code))
    prefixes = {"himalayas_": "himalayas", "jobicy_": "jobicy", "muse_": "themuse",
                "wwr_": "weworkremotely", "serp_": "serpapi"}

    def feed_of(r):
        if r.source_platform == "other" and r.source_id:
            return next((f for p, f in prefixes.items() if r.source_id.startswith(p)), "other")
        return r.source_platform

    def country(r):
        feed = feed_of(r)
        if feed not in hints:
            return r.location_country
        mode, pairs = hints[feed]
        text = r.location_city if feed == "himalayas" else r.location_raw
        if text is None:
            return "US"
        low = text.lower()
        if mode == "substring":
            return next((c for h, c in pairs if h in low), "US")
        if mode == "exact":
            return next((c for h, c in pairs if low.strip() == h), "US")
        for piece in low.split(", "):
            hit = next((c for h, c in pairs if h in piece), None)
            if hit:
                return hit
        return "US"

    rows = t.raw_postings.collect()
    got = [r[0] for r in CL.resolve_country(t.raw_postings, t.location_hints)
           .select("location_country").collect()]
    assert got == [country(r) for r in rows]


def test_salary_benchmark_arguments(spark, tables_dir):
    from hirescope.operators import salaries as S
    t = Tables(spark, tables_dir)
    with pytest.raises(ValueError):
        S.salary_benchmark(t.job_postings, t.companies, family="Design")
    usd = S.salary_benchmark(t.job_postings, t.companies, family="Software Engineering",
                             currency="usd").collect()
    every = S.salary_benchmark(t.job_postings, t.companies, family="Software Engineering").collect()
    assert all(r.currency == "USD" for r in usd + every)
    if usd and every:
        assert usd[0].sample_size <= every[0].sample_size
