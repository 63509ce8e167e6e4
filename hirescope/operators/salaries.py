"""Salary percentiles.

Exact percentiles use Spark's ``percentile`` aggregate, whose buffer is a map
from value to count: it merges map-side and its size is bounded by the number
of distinct salary values, not by the rows of a group, so a hot family or
country does not hold its rows in one task. The approximate variant uses
``percentile_approx`` (a Greenwald-Khanna sketch) for rank-bounded answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.numeric import percentile_to_int
from hirescope.operators.common import (BENCHMARK_FAMILIES, DEFAULT_AS_OF, currency_for,
                                        instant_minus, midnight_minus, ranked)

MIN_BENCHMARK_SAMPLE = 10
MIN_SENIORITY_SAMPLE = 3
LOW_QS = (0.1, 0.25, 0.5)      # taken from the salary minimum
HIGH_QS = (0.75, 0.9)          # taken from the salary maximum


def _check_family(family: str) -> None:
    if family not in BENCHMARK_FAMILIES:
        raise ValueError(f"family must be one of {BENCHMARK_FAMILIES}")


def _benchmark_aggs() -> list:
    low = F.percentile(F.col("salary_min"), F.array(*[F.lit(q) for q in LOW_QS]))
    high = F.percentile(F.col("salary_max"), F.array(*[F.lit(q) for q in HIGH_QS]))
    return [F.count(F.lit(1)).alias("sample_size"), low.alias("low"), high.alias("high")]


def _benchmark_columns() -> list:
    return [F.col("sample_size").cast("long").alias("sample_size"),
            percentile_to_int(F.col("low")[0]).alias("p10"),
            percentile_to_int(F.col("low")[1]).alias("p25"),
            percentile_to_int(F.col("low")[2]).alias("p50"),
            percentile_to_int(F.col("high")[0]).alias("p75"),
            percentile_to_int(F.col("high")[1]).alias("p90")]


def salary_benchmark(postings: DataFrame, companies: DataFrame, as_of=DEFAULT_AS_OF,
                     family: str = "Software Engineering", seniority: str | None = None,
                     country: str | None = "GLOBAL", stage: str | None = None,
                     window: int = 90, currency: str | None = None) -> DataFrame:
    """p10, p25, p50 of salary_min and p75, p90 of salary_max for a family.

    Population: postings of the family with a salary minimum, posted since
    ``date(as_of) - window`` (seed and inactive included), optionally of one
    seniority, country (``GLOBAL`` or none means all) and company stage. No
    row below 10 postings. Salaries are not converted between currencies: the
    result is labelled USD, or ``currency`` when given, which then also keeps
    only postings paid in it.
    """
    _check_family(family)
    pop = postings.where((F.col("title_family") == family)
                         & F.col("salary_min").isNotNull()
                         & (F.col("posted_at") >= midnight_minus(as_of, window)))
    if seniority:
        pop = pop.where(F.col("seniority_level") == seniority)
    if country and country.upper() != "GLOBAL":
        pop = pop.where(F.col("location_country") == country.upper())
    if stage:
        staged = companies.where(F.col("company_stage") == stage).select("company_id")
        pop = pop.join(staged, "company_id", "left_semi")
    if currency:
        pop = pop.where(F.col("salary_currency") == currency.upper())
    return (pop.groupBy("title_family").agg(*_benchmark_aggs())
            .where(F.col("sample_size") >= MIN_BENCHMARK_SAMPLE)
            .select("title_family", *_benchmark_columns(),
                    F.lit((currency or "USD").upper()).alias("currency")))


def salary_benchmark_grid(postings: DataFrame, as_of=DEFAULT_AS_OF, window: int = 90) -> DataFrame:
    """The benchmark for every family x (seniority or ALL) x (country or GLOBAL).

    One grouping-sets aggregation computes all four levels in a single pass;
    NULL seniority and NULL country only count in the ALL and GLOBAL levels.
    """
    pop = postings.where(F.col("title_family").isin(*BENCHMARK_FAMILIES)
                         & F.col("salary_min").isNotNull()
                         & (F.col("posted_at") >= midnight_minus(as_of, window)))
    fam, sen, cty = F.col("title_family"), F.col("seniority_level"), F.col("location_country")
    grouped = pop.groupingSets([[fam, sen, cty], [fam, sen], [fam, cty], [fam]], fam, sen, cty)
    out = grouped.agg(*_benchmark_aggs(), F.grouping("seniority_level").alias("g_sen"),
                      F.grouping("location_country").alias("g_cty"))
    out = out.where(((F.col("g_sen") == 1) | F.col("seniority_level").isNotNull())
                    & ((F.col("g_cty") == 1) | F.col("location_country").isNotNull())
                    & (F.col("sample_size") >= MIN_BENCHMARK_SAMPLE))
    return out.select(
        "title_family",
        F.when(F.col("g_sen") == 1, F.lit("ALL")).otherwise(F.col("seniority_level")).alias("seniority"),
        F.when(F.col("g_cty") == 1, F.lit("GLOBAL")).otherwise(F.col("location_country")).alias("country"),
        *_benchmark_columns())


def salary_by_seniority(postings: DataFrame, as_of=DEFAULT_AS_OF,
                        family: str = "Data Engineering", country: str = "US",
                        window: int = 90) -> DataFrame:
    """p25 and median of salary_min and p75 of salary_max per seniority for a
    family in one country since ``as_of - window``; at least 3 postings per
    level; ranked by the lowest minimum, then label."""
    if not family:
        raise ValueError("family is required")
    pop = postings.where((F.col("title_family") == family)
                         & (F.col("location_country") == country.upper())
                         & F.col("salary_min").isNotNull()
                         & (F.col("posted_at") >= instant_minus(as_of, window)))
    grouped = (pop.groupBy(F.coalesce("seniority_level", F.lit("unspecified")).alias("seniority"))
               .agg(F.count(F.lit(1)).alias("sample_size"),
                    F.min("salary_min").alias("lowest"),
                    F.percentile(F.col("salary_min"), F.array(F.lit(0.25), F.lit(0.5))).alias("low"),
                    F.percentile(F.col("salary_max"), F.lit(0.75)).alias("p75"))
               .where(F.col("sample_size") >= MIN_SENIORITY_SAMPLE))
    return (ranked(grouped, [], [F.col("lowest"), F.col("seniority")])
            .select("rank", "seniority", F.col("sample_size").cast("long").alias("sample_size"),
                    percentile_to_int(F.col("low")[0]).alias("p25"),
                    percentile_to_int(F.col("low")[1]).alias("median"),
                    percentile_to_int(F.col("p75")).alias("p75"),
                    currency_for(F.lit(country.upper())).alias("currency")))


def approx_salary_percentiles(postings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p10, p50, p90 of salary_min per (family, country), all
    postings with a minimum; ``n`` is exact. Rank error about n / accuracy."""
    qs = F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))
    return (postings.where(F.col("salary_min").isNotNull())
            .groupBy("title_family", "location_country")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("salary_min", qs, accuracy).alias("q"))
            .select("title_family", "location_country", F.col("n").cast("long").alias("n"),
                    F.col("q")[0].cast("int").alias("p10"), F.col("q")[1].cast("int").alias("p50"),
                    F.col("q")[2].cast("int").alias("p90")))


def salary_by_currency(postings: DataFrame, as_of=DEFAULT_AS_OF, window: int = 90) -> DataFrame:
    """The benchmark percentiles per role family and posting currency.

    Amounts stay in the currency they were posted in, whose case and outer
    spaces do not matter; an unknown currency is null, a group of its own.
    Groups of fewer than 10 postings are left out.
    """
    currency = F.nullif(F.upper(F.trim("salary_currency")), F.lit(""))
    pop = postings.where(F.col("title_family").isin(*BENCHMARK_FAMILIES)
                         & F.col("salary_min").isNotNull()
                         & (F.col("posted_at") >= instant_minus(as_of, window)))
    return (pop.groupBy("title_family", currency.alias("currency")).agg(*_benchmark_aggs())
            .where(F.col("sample_size") >= MIN_BENCHMARK_SAMPLE)
            .select("title_family", "currency", *_benchmark_columns()))


def skill_salary_premium(postings: DataFrame, skills: DataFrame, as_of=DEFAULT_AS_OF,
                         window: int = 365) -> DataFrame:
    """Median salary of postings asking for a skill against their peers without it.

    Peers share role family and currency. Both medians come from counts per
    distinct salary: those of the skill, and those of the peer group less the
    skill's. So no group's postings are gathered in one task, and the second
    median needs no pass over the postings that lack the skill. Skills that
    fewer than 10 of a group's postings ask for are left out.
    """
    peers = ["title_family", "currency"]
    pop = (postings.where(F.col("salary_min").isNotNull() & F.col("title_family").isNotNull()
                          & (F.col("posted_at") >= instant_minus(as_of, window)))
           .select("job_id", "title_family", "salary_min",
                   F.upper(F.trim("salary_currency")).alias("currency"))
           .where(F.col("currency") != ""))
    salaries = pop.groupBy(*peers, "salary_min").agg(F.count(F.lit(1)).alias("n"))
    having = (pop.join(skills.select("job_id", "skill_name").distinct(), "job_id")
              .groupBy(*peers, "skill_name", "salary_min").agg(F.count(F.lit(1)).alias("n_with")))
    common = (having.groupBy(*peers, "skill_name").agg(F.sum("n_with").alias("postings"))
              .where(F.col("postings") >= MIN_BENCHMARK_SAMPLE))
    n_with = F.coalesce("n_with", F.lit(0))
    medians = (common.join(salaries, peers)
               .join(having, [*peers, "skill_name", "salary_min"], "left")
               .groupBy(*peers, "skill_name", "postings")
               .agg(F.percentile("salary_min", F.lit(0.5), n_with).alias("median_with"),
                    F.percentile("salary_min", F.lit(0.5), F.col("n") - n_with)
                    .alias("median_without")))
    premium = F.col("median_with") / F.nullif("median_without", F.lit(0.0)) - 1
    return medians.select(*peers, "skill_name", "postings", "median_with", "median_without",
                          premium.alias("premium"))


# Columns that peers share with a posting, closest peers first.
PEER_LEVELS = (("title_family", "_currency", "seniority_level", "location_country"),
               ("title_family", "_currency", "seniority_level"),
               ("title_family", "_currency"))


def infer_missing_salaries(postings: DataFrame, least_peers: int = 10) -> DataFrame:
    """Postings of a known family without any salary, with an estimate from their peers.

    Peers state both bounds themselves and share role family, currency (USD if
    unknown), seniority and country; with fewer than ``least_peers`` of them, the
    country and then the seniority may differ. Adds ``level`` (1 for the closest
    peers), ``peers`` and ``estimated_min, estimated_max`` (medians, to the nearest
    even where halfway); without enough peers these are null and ``peers`` is 0.
    All postings come back; those with a salary or without a family get nulls only.
    Medians come from counts per amount, so a large group never meets in one task
    row by row, and only one row per group joins the postings.
    """
    currency = F.coalesce(F.nullif(F.upper(F.trim("salary_currency")), F.lit("")), F.lit("USD"))
    rows = postings.withColumn("_currency", currency)
    stated = rows.where(F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()
                        & ~F.col("salary_source").eqNullSafe("inferred"))
    target = (F.col("salary_min").isNull() & F.col("salary_max").isNull()
              & (F.col("title_family") != "Other"))
    rows = rows.withColumn("_target", F.coalesce(target, F.lit(False)))
    for level, shared in enumerate(PEER_LEVELS, 1):
        groups = (stated.groupBy(*[F.col(c).alias(f"_peer_{c}") for c in shared])
                  .agg(F.struct(F.lit(level).alias("level"), F.count(F.lit(1)).alias("peers"),
                                *[F.bround(F.percentile(f"salary_{b}", F.lit(0.5))).cast("int")
                                  .alias(f"estimated_{b}") for b in ("min", "max")])
                       .alias(f"_level_{level}")).where(F.col(f"_level_{level}.peers") >= least_peers))
        same = F.col("_target")
        for c in shared:
            same = same & F.col(c).eqNullSafe(F.col(f"_peer_{c}"))
        rows = rows.join(groups, same, "left").drop(*[f"_peer_{c}" for c in shared])
    levels = [f"_level_{level}" for level in range(1, len(PEER_LEVELS) + 1)]
    return (rows.withColumn("_found", F.coalesce(*levels))
            .select(*postings.columns, F.col("_target").alias("is_target"), "_found.level",
                    F.when(F.col("_target"), F.coalesce("_found.peers", F.lit(0).cast("long")))
                    .alias("peers"), "_found.estimated_min", "_found.estimated_max"))


# ---- reference SQL (DuckDB, tables as views under their names) ---------------

def _pct(expr: str) -> str:
    return f"CAST(round(round({expr}, 4), 0) AS INTEGER)"


SALARY_BENCHMARK_SQL = f"""
SELECT title_family, CAST(COUNT(*) AS BIGINT) AS sample_size,
       {_pct("quantile_cont(salary_min, 0.1)")} AS p10,
       {_pct("quantile_cont(salary_min, 0.25)")} AS p25,
       {_pct("quantile_cont(salary_min, 0.5)")} AS p50,
       {_pct("quantile_cont(salary_max, 0.75)")} AS p75,
       {_pct("quantile_cont(salary_max, 0.9)")} AS p90, 'USD' AS currency
FROM job_postings
WHERE title_family = 'Software Engineering' AND salary_min IS NOT NULL
  AND posted_at >= TIMESTAMP '2026-04-02 00:00:00'
GROUP BY 1 HAVING COUNT(*) >= 10
"""

SALARY_BY_SENIORITY_SQL = f"""
WITH g AS (
  SELECT COALESCE(seniority_level, 'unspecified') AS seniority, COUNT(*) AS n,
         MIN(salary_min) AS lowest,
         quantile_cont(salary_min, 0.25) AS q25, quantile_cont(salary_min, 0.5) AS q50,
         quantile_cont(salary_max, 0.75) AS q75
  FROM job_postings
  WHERE title_family = 'Data Engineering' AND location_country = 'US'
    AND salary_min IS NOT NULL AND posted_at >= TIMESTAMP '2026-04-02 00:00:00'
  GROUP BY 1 HAVING COUNT(*) >= 3)
SELECT CAST(row_number() OVER (ORDER BY lowest, seniority) AS INTEGER) AS rank, seniority,
       CAST(n AS BIGINT) AS sample_size, {_pct("q25")} AS p25, {_pct("q50")} AS median,
       {_pct("q75")} AS p75, 'USD' AS currency
FROM g
"""

SALARY_BENCHMARK_GRID_SQL = f"""
WITH pop AS (
  SELECT * FROM job_postings
  WHERE title_family IN ('Data Engineering', 'Data Science', 'ML Engineering',
                         'Software Engineering', 'Product Management')
    AND salary_min IS NOT NULL AND posted_at >= TIMESTAMP '2026-04-02 00:00:00'),
levels AS (
  SELECT title_family, seniority_level AS seniority, location_country AS country, salary_min,
         salary_max FROM pop WHERE seniority_level IS NOT NULL AND location_country IS NOT NULL
  UNION ALL SELECT title_family, seniority_level, 'GLOBAL', salary_min, salary_max FROM pop
            WHERE seniority_level IS NOT NULL
  UNION ALL SELECT title_family, 'ALL', location_country, salary_min, salary_max FROM pop
            WHERE location_country IS NOT NULL
  UNION ALL SELECT title_family, 'ALL', 'GLOBAL', salary_min, salary_max FROM pop)
SELECT title_family, seniority, country, CAST(COUNT(*) AS BIGINT) AS sample_size,
       {_pct("quantile_cont(salary_min, 0.1)")} AS p10,
       {_pct("quantile_cont(salary_min, 0.25)")} AS p25,
       {_pct("quantile_cont(salary_min, 0.5)")} AS p50,
       {_pct("quantile_cont(salary_max, 0.75)")} AS p75,
       {_pct("quantile_cont(salary_max, 0.9)")} AS p90
FROM levels GROUP BY ALL HAVING COUNT(*) >= 10
"""

SALARY_BY_CURRENCY_SQL = f"""
WITH g AS (
  SELECT title_family, NULLIF(upper(trim(salary_currency)), '') AS currency, COUNT(*) AS n,
         quantile_cont(salary_min, 0.1) AS q10, quantile_cont(salary_min, 0.25) AS q25,
         quantile_cont(salary_min, 0.5) AS q50, quantile_cont(salary_max, 0.75) AS q75,
         quantile_cont(salary_max, 0.9) AS q90
  FROM job_postings
  WHERE title_family IN ('Data Engineering', 'Data Science', 'ML Engineering',
                         'Software Engineering', 'Product Management')
    AND salary_min IS NOT NULL AND posted_at >= TIMESTAMP '2026-04-02 00:00:00'
  GROUP BY ALL HAVING COUNT(*) >= 10)
SELECT title_family, currency, CAST(n AS BIGINT) AS sample_size, {_pct("q10")} AS p10,
       {_pct("q25")} AS p25, {_pct("q50")} AS p50, {_pct("q75")} AS p75, {_pct("q90")} AS p90
FROM g
"""

SKILL_SALARY_PREMIUM_SQL = """
WITH p AS (
  SELECT job_id, title_family, upper(trim(salary_currency)) AS currency, salary_min
  FROM job_postings
  WHERE salary_min IS NOT NULL AND title_family IS NOT NULL AND trim(salary_currency) <> ''
    AND posted_at >= TIMESTAMP '2025-07-01 00:00:00'),
s AS (SELECT DISTINCT job_id, skill_name FROM job_skills),
g AS (SELECT title_family, currency, skill_name, count(*) AS postings,
             quantile_cont(salary_min, 0.5) AS median_with
      FROM p JOIN s USING (job_id) GROUP BY ALL HAVING count(*) >= 10),
o AS (SELECT g.title_family, g.currency, g.skill_name,
             quantile_cont(p.salary_min, 0.5) AS median_without
      FROM g JOIN p USING (title_family, currency)
      WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.job_id = p.job_id AND s.skill_name = g.skill_name)
      GROUP BY ALL)
SELECT title_family, currency, skill_name, postings, median_with, median_without,
       median_with / nullif(median_without, 0) - 1 AS premium
FROM g LEFT JOIN o USING (title_family, currency, skill_name)
"""

INFER_MISSING_SALARIES_SQL = """
WITH p AS (SELECT *, COALESCE(NULLIF(upper(trim(salary_currency)), ''), 'USD') AS cur
           FROM job_postings),
peer AS (SELECT * FROM p WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL
         AND salary_source IS DISTINCT FROM 'inferred'),
l1 AS (SELECT title_family f, cur c, seniority_level s, location_country n, count(*) AS peers,
              quantile_cont(salary_min, 0.5) AS lo, quantile_cont(salary_max, 0.5) AS hi
       FROM peer GROUP BY ALL HAVING count(*) >= 10),
l2 AS (SELECT title_family f, cur c, seniority_level s, count(*) AS peers,
              quantile_cont(salary_min, 0.5) AS lo, quantile_cont(salary_max, 0.5) AS hi
       FROM peer GROUP BY ALL HAVING count(*) >= 10),
l3 AS (SELECT title_family f, cur c, count(*) AS peers,
              quantile_cont(salary_min, 0.5) AS lo, quantile_cont(salary_max, 0.5) AS hi
       FROM peer GROUP BY ALL HAVING count(*) >= 10)
SELECT job_id,
       CASE WHEN l1.peers > 0 THEN 1 WHEN l2.peers > 0 THEN 2 WHEN l3.peers > 0 THEN 3 END AS level,
       COALESCE(l1.peers, l2.peers, l3.peers, 0) AS peers,
       CAST(round_even(COALESCE(l1.lo, l2.lo, l3.lo), 0) AS INT) AS salary_min,
       CAST(round_even(COALESCE(l1.hi, l2.hi, l3.hi), 0) AS INT) AS salary_max
FROM p
LEFT JOIN l1 ON l1.f = title_family AND l1.c = cur AND l1.s IS NOT DISTINCT FROM seniority_level
            AND l1.n IS NOT DISTINCT FROM location_country
LEFT JOIN l2 ON l2.f = title_family AND l2.c = cur AND l2.s IS NOT DISTINCT FROM seniority_level
LEFT JOIN l3 ON l3.f = title_family AND l3.c = cur
WHERE salary_min IS NULL AND salary_max IS NULL AND title_family <> 'Other'
"""
