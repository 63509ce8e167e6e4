"""Market summaries: KPI records, weekly volume and the recent-postings summary.

KPIs for several scopes are computed in one pass: each posting is exploded
into the scopes it belongs to (its country and ``ALL``), and every measure is
a grouped aggregate over ``scope`` with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.numeric import ratio_half_up
from hirescope.operators.common import (DEFAULT_AS_OF, instant_minus, is_live, not_seed,
                                        ranked)

ALL_SCOPE = "ALL"
SUMMARY_TOP = {"seniority": 6, "family": 8, "company": 10}


def _scoped(postings: DataFrame, scopes: str, country: str | None) -> DataFrame:
    """Non-seed postings with a ``scope`` column.

    ``scopes='one'`` gives one scope: the upper-cased country when given, else
    ALL. ``scopes='countries'`` gives each posting's country and ALL.
    """
    base = postings.where(not_seed())
    if scopes == "one":
        if country:
            return (base.where(F.col("location_country") == country.upper())
                    .withColumn("scope", F.lit(country.upper())))
        return base.withColumn("scope", F.lit(ALL_SCOPE))
    scope = F.explode(F.filter(F.array(F.col("location_country"), F.lit(ALL_SCOPE)),
                               lambda s: s.isNotNull()))
    return base.withColumn("scope", scope)


def _kpis(base: DataFrame, skills: DataFrame) -> DataFrame:
    """All measures per scope, from one scan of the postings and one of their ids.

    A posting becomes one small row per dimension; those rows are counted per
    label before the shuffle, so an employer or platform with very many postings
    stays one row per task. The number of labels then gives distinct counts.
    """
    active = F.coalesce("is_active", F.lit(False))
    labels = {"total": F.lit("all"), "company": F.when(active, F.col("company_id")),
              "family": F.nullif("title_family", F.lit("Other")),
              "source": F.coalesce("source_platform", F.lit("")),
              "modality": F.when(active, F.nullif("work_modality", F.lit("unspecified")))}
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), label.alias("label"))
                      for d, label in labels.items()])
    counts = (base.select("scope", "is_active", "salary_min", "posted_at",
                          F.inline(F.filter(pairs, lambda p: p["label"].isNotNull())))
              .groupBy("scope", "dimension", "label")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_active").alias("active"),
                   F.count("salary_min").alias("with_salary"),
                   F.max("posted_at").alias("last_posted_at")))

    def of(dimension: str, value: Column) -> Column:
        return F.when(F.col("dimension") == dimension, value)

    def text(dimension: str) -> Column:
        """'label=count' entries sorted by label, joined by ';'."""
        entry = F.struct("label", F.concat_ws("=", "label", "n").alias("entry"))
        entries = F.array_sort(F.collect_list(of(dimension, entry)))
        return F.array_join(F.transform(entries, lambda e: e["entry"]), ";")

    main = counts.groupBy("scope").agg(
        *[F.max(of("total", F.col(c))).alias(name) for c, name in (
            ("n", "total"), ("active", "active"), ("with_salary", "with_salary"),
            ("last_posted_at", "last_posted_at"))],
        F.count_if(F.col("dimension") == "company").alias("companies"),
        F.count_if(F.col("dimension") == "family").alias("families"),
        F.min_by("label", of("family", F.struct(-F.col("n"), F.col("label")))).alias("top_family"),
        text("source").alias("sources"), text("modality").alias("modalities"))
    unique = (base.select("job_id", "scope").join(skills.select("job_id", "skill_name"), "job_id")
              .groupBy("scope").agg(F.countDistinct("skill_name").alias("unique_skills")))
    return (main.join(unique, "scope", "left")
            .withColumn("unique_skills", F.coalesce("unique_skills", F.lit(0)).cast("long"))
            .withColumn("salary_coverage_pct",
                        F.coalesce(ratio_half_up("100 * with_salary", "total", 1), F.lit(0.0))))


def market_stats(postings: DataFrame, skills: DataFrame, country: str | None = None) -> DataFrame:
    """One KPI record for all non-seed postings or one country.

    total, active, distinct skills, companies with an active posting, family
    count and most frequent family (both without 'Other'), latest posting
    time, 'platform=count' text, salary coverage % and active counts by
    stated modality. An unknown country gives a zero record.
    """
    base = _scoped(postings, "one", country)
    scope = country.upper() if country else ALL_SCOPE
    k = _kpis(base, skills)
    anchor = postings.sparkSession.range(1).select(F.lit(scope).alias("scope"))
    out = anchor.join(k, "scope", "left")
    return out.select(
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        F.coalesce("unique_skills", F.lit(0)).cast("long").alias("unique_skills"),
        F.coalesce("companies", F.lit(0)).cast("long").alias("companies"),
        F.coalesce("families", F.lit(0)).cast("long").alias("families"),
        "top_family", "last_posted_at",
        F.coalesce("sources", F.lit("")).alias("sources"),
        F.coalesce("salary_coverage_pct", F.lit(0.0)).alias("salary_coverage_pct"),
        F.coalesce("modalities", F.lit("")).alias("modalities"))


def market_overview(postings: DataFrame, skills: DataFrame, country: str | None = "US") -> DataFrame:
    """Compact KPI record with a scope label: the upper-cased country or 'global'."""
    stats = market_stats(postings, skills, country)
    scope = country.upper() if country else "global"
    return stats.select(F.lit(scope).alias("scope"), "total", "active", "unique_skills",
                        "companies", "top_family", "sources", "salary_coverage_pct")


def market_stats_by_country(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """KPIs for every non-NULL country and for ALL, in one pass."""
    base = _scoped(postings, "countries", None)
    return (_kpis(base, skills)
            .select(F.col("scope").alias("country"),
                    F.col("total").cast("long").alias("total"),
                    F.col("active").cast("long").alias("active"),
                    "unique_skills",
                    F.col("companies").cast("long").alias("companies"),
                    F.col("families").cast("long").alias("families"),
                    "top_family", "salary_coverage_pct"))


def weekly_volume(postings: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90,
                  country: str | None = None) -> DataFrame:
    """Postings per Monday-based UTC week since ``as_of - days`` (7..365),
    seed rows out, inactive in; weeks without postings are absent."""
    if not 7 <= days <= 365:
        raise ValueError("days must be between 7 and 365")
    pop = postings.where(not_seed() & (F.col("posted_at") >= instant_minus(as_of, days)))
    if country:
        pop = pop.where(F.col("location_country") == country.upper())
    return weekly_counts(pop)


def remote_share_by_family(postings: DataFrame) -> DataFrame:
    """Share of remote, hybrid and onsite live postings per family and month.

    Postings without a date or with any other modality are left out of counts
    and shares; a null family is a group of its own.
    """
    modalities = ("remote", "hybrid", "onsite")
    known = postings.where(is_live() & F.col("posted_at").isNotNull()
                           & F.col("work_modality").isin(*modalities))
    shares = [F.avg((F.col("work_modality") == m).cast("double")).alias(f"{m}_share")
              for m in modalities]
    return (known.groupBy("title_family", F.to_date(F.date_trunc("month", "posted_at"))
                          .alias("month"))
            .agg(F.count(F.lit(1)).alias("postings"), *shares))


def weekly_counts(postings: DataFrame) -> DataFrame:
    """Count of rows per Monday-based UTC week of ``posted_at``."""
    return (postings.where(F.col("posted_at").isNotNull())
            .groupBy(F.to_date(F.date_trunc("week", "posted_at")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("postings")))


def job_summary(postings: DataFrame, companies: DataFrame, as_of=DEFAULT_AS_OF,
                family: str | None = None, country: str | None = None,
                window: int = 30) -> DataFrame:
    """Live postings since ``as_of - window`` broken down by modality, top 6
    seniorities, top 8 families (no 'Other') and top 10 employers by name.

    Long form: (dimension, rank, label, postings). One grouped count covers all
    dimensions; employers are counted by id and only then get their names, so
    one with very many postings joins as a single row. The total is there, as
    0, when there are no such postings.
    """
    pop = postings.where(is_live() & (F.col("posted_at") >= instant_minus(as_of, window)))
    if family:
        pop = pop.where(F.col("title_family") == family)
    if country:
        pop = pop.where(F.col("location_country") == country.upper())
    labels = {"total": F.lit("all"), "modality": F.col("work_modality"),
              "seniority": F.coalesce("seniority_level", F.lit("unspecified")),
              "family": F.nullif("title_family", F.lit("Other")), "company": F.col("company_id")}
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), label.alias("label"))
                      for d, label in labels.items()])
    counts = (pop.select(F.inline(pairs)).groupBy("dimension", "label")
              .agg(F.count(F.lit(1)).alias("postings")))
    names = companies.select(F.lit("company").alias("dimension"), F.col("company_id").alias("label"),
                             F.col("company_name").alias("name"))
    named = (counts.join(names, ["dimension", "label"], "left")
             .select("dimension", F.when(F.col("dimension") == "company", F.col("name"))
                     .otherwise(F.col("label")).alias("label"), "postings")
             .where(F.col("label").isNotNull() | (F.col("dimension") == "modality")))
    nothing = postings.sparkSession.range(1).select(
        F.lit("total").alias("dimension"), F.lit("all").alias("label"),
        F.lit(0).cast("long").alias("postings"))
    merged = (named.unionByName(nothing).groupBy("dimension", "label")
              .agg(F.sum("postings").alias("postings")))
    # Each modality is a group of its own here, so none is cut; the constant
    # limit lets every task drop all but its own largest labels before the shuffle.
    order = [F.col("postings").desc(), F.col("label")]
    own = F.when(F.col("dimension") == "modality", F.coalesce("label", F.lit("")))
    largest = (ranked(merged.withColumn("_own", own), ["dimension", "_own"], order, "_first")
               .where(F.col("_first") <= max(SUMMARY_TOP.values())))
    limit = F.lit(None).cast("int")
    for dimension, k in SUMMARY_TOP.items():
        limit = F.when(F.col("dimension") == dimension, k).otherwise(limit)
    return (ranked(largest, ["dimension"], order)
            .where(limit.isNull() | (F.col("rank") <= limit))
            .select("dimension", "rank", "label", "postings"))


# ---- reference SQL (DuckDB, tables as views under their names) ---------------

WEEKLY_VOLUME_SQL = """
SELECT CAST(date_trunc('week', CAST(posted_at AS TIMESTAMP)) AS DATE) AS week_start,
       CAST(COUNT(*) AS BIGINT) AS postings
FROM job_postings
WHERE source_platform <> 'seed' AND posted_at >= TIMESTAMP '2026-04-02 00:00:00'
GROUP BY 1
"""

STREAM_WEEKLY_VOLUME_SQL = """
SELECT CAST(date_trunc('week', CAST(posted_at AS TIMESTAMP)) AS DATE) AS week_start,
       CAST(COUNT(*) AS BIGINT) AS postings
FROM job_postings
WHERE source_platform <> 'seed' AND posted_at IS NOT NULL
GROUP BY 1
"""

_SCOPED_KPIS_SQL = """
WITH base AS (SELECT * FROM job_postings WHERE source_platform <> 'seed' {where}),
scoped AS ({scopes}),
main AS (
  SELECT scope, COUNT(*) AS total, COUNT(*) FILTER (WHERE is_active) AS active,
         COUNT(DISTINCT CASE WHEN is_active THEN company_id END) AS companies,
         COUNT(DISTINCT CASE WHEN title_family <> 'Other' THEN title_family END) AS families,
         MAX(posted_at) AS last_posted_at, COUNT(salary_min) AS with_salary
  FROM scoped GROUP BY scope),
sk AS (
  SELECT s.scope, COUNT(DISTINCT k.skill_name) AS unique_skills
  FROM scoped s JOIN job_skills k ON k.job_id = s.job_id GROUP BY s.scope),
famc AS (
  SELECT scope, title_family, COUNT(*) AS n FROM scoped
  WHERE title_family IS NOT NULL AND title_family <> 'Other' GROUP BY ALL),
fam AS (
  SELECT scope, title_family AS top_family FROM (
    SELECT *, row_number() OVER (PARTITION BY scope ORDER BY n DESC, title_family) AS r
    FROM famc) WHERE r = 1),
src AS (
  SELECT scope, string_agg(source_platform || '=' || n, ';' ORDER BY source_platform) AS sources
  FROM (SELECT scope, source_platform, COUNT(*) AS n FROM scoped GROUP BY ALL) GROUP BY scope),
mods AS (
  SELECT scope, string_agg(work_modality || '=' || n, ';' ORDER BY work_modality) AS modalities
  FROM (SELECT scope, work_modality, COUNT(*) AS n FROM scoped
        WHERE is_active AND work_modality IS NOT NULL AND work_modality <> 'unspecified'
        GROUP BY ALL) GROUP BY scope)
SELECT main.scope, CAST(total AS BIGINT) AS total, CAST(active AS BIGINT) AS active,
       CAST(COALESCE(unique_skills, 0) AS BIGINT) AS unique_skills,
       CAST(companies AS BIGINT) AS companies, CAST(families AS BIGINT) AS families,
       top_family, last_posted_at, COALESCE(sources, '') AS sources,
       CASE WHEN total = 0 THEN 0.0
            ELSE CAST((2000 * with_salary + total) // (2 * total) AS DOUBLE) / 10 END
         AS salary_coverage_pct,
       COALESCE(modalities, '') AS modalities
FROM main LEFT JOIN sk USING (scope) LEFT JOIN fam USING (scope)
     LEFT JOIN src USING (scope) LEFT JOIN mods USING (scope)
"""

MARKET_STATS_BY_COUNTRY_SQL = """
SELECT scope AS country, total, active, unique_skills, companies, families, top_family,
       salary_coverage_pct
FROM (""" + _SCOPED_KPIS_SQL.format(
    where="",
    scopes="SELECT location_country AS scope, * FROM base WHERE location_country IS NOT NULL "
           "UNION ALL SELECT 'ALL' AS scope, * FROM base") + ")"

MARKET_STATS_SQL = """
SELECT COALESCE(k.total, 0) AS total, COALESCE(k.active, 0) AS active,
       COALESCE(k.unique_skills, 0) AS unique_skills, COALESCE(k.companies, 0) AS companies,
       COALESCE(k.families, 0) AS families, k.top_family, k.last_posted_at,
       COALESCE(k.sources, '') AS sources, COALESCE(k.salary_coverage_pct, 0.0) AS salary_coverage_pct,
       COALESCE(k.modalities, '') AS modalities
FROM (SELECT 'ALL' AS scope) a LEFT JOIN (""" + _SCOPED_KPIS_SQL.format(
    where="", scopes="SELECT 'ALL' AS scope, * FROM base") + ") k USING (scope)"

MARKET_OVERVIEW_SQL = """
SELECT 'US' AS scope, COALESCE(k.total, 0) AS total, COALESCE(k.active, 0) AS active,
       COALESCE(k.unique_skills, 0) AS unique_skills, COALESCE(k.companies, 0) AS companies,
       k.top_family, COALESCE(k.sources, '') AS sources,
       COALESCE(k.salary_coverage_pct, 0.0) AS salary_coverage_pct
FROM (SELECT 'US' AS scope) a LEFT JOIN (""" + _SCOPED_KPIS_SQL.format(
    where="AND location_country = 'US'", scopes="SELECT 'US' AS scope, * FROM base") + \
    ") k USING (scope)"

JOB_SUMMARY_SQL = """
WITH pop AS (
  SELECT p.*, c.company_name FROM job_postings p
  LEFT JOIN companies c ON c.company_id = p.company_id
  WHERE p.is_active AND p.source_platform <> 'seed'
    AND p.posted_at >= TIMESTAMP '2026-06-01 00:00:00'),
dims AS (
  SELECT 'total' AS dimension, 'all' AS label, COUNT(*) AS postings FROM pop
  UNION ALL SELECT 'modality', work_modality, COUNT(*) FROM pop GROUP BY 2
  UNION ALL SELECT 'seniority', COALESCE(seniority_level, 'unspecified'), COUNT(*) FROM pop GROUP BY 2
  UNION ALL SELECT 'family', title_family, COUNT(*) FROM pop
            WHERE title_family IS NOT NULL AND title_family <> 'Other' GROUP BY 2
  UNION ALL SELECT 'company', company_name, COUNT(*) FROM pop
            WHERE company_name IS NOT NULL GROUP BY 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY postings DESC, label)
                 AS INTEGER) AS rank FROM dims)
SELECT dimension, rank, label, CAST(postings AS BIGINT) AS postings FROM ranked
WHERE dimension IN ('total', 'modality') OR (dimension = 'seniority' AND rank <= 6)
   OR (dimension = 'family' AND rank <= 8) OR (dimension = 'company' AND rank <= 10)
"""

REMOTE_SHARE_BY_FAMILY_SQL = """
SELECT title_family, CAST(date_trunc('month', posted_at) AS DATE) AS month,
       COUNT(*) AS postings, avg((work_modality = 'remote')::INT) AS remote_share,
       avg((work_modality = 'hybrid')::INT) AS hybrid_share,
       avg((work_modality = 'onsite')::INT) AS onsite_share
FROM job_postings
WHERE is_active AND source_platform <> 'seed' AND posted_at IS NOT NULL
  AND work_modality IN ('remote', 'hybrid', 'onsite')
GROUP BY ALL
"""
