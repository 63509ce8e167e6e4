"""Company directory, profiles, lookups and monthly trends.

The latest snapshot of each company is taken with ``max_by`` over a grouped
aggregate (one row per company), never a per-company loop; it is then joined
to the other per-company aggregates on ``company_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.operators.common import (DEFAULT_AS_OF, instant_minus, is_live,
                                        midnight_minus, ranked, ts_lit)

SIGNAL_MEASURES = ("total_postings", "active_postings", "hiring_velocity_score",
                   "top_skills", "top_roles", "median_salary_min", "median_salary_max")


def _empty_list():
    return F.array().cast("array<string>")


def latest_signals(signals: DataFrame, window: int = 90) -> DataFrame:
    """The latest-period signal row of each company for one window."""
    latest = F.max_by(F.struct("period", *SIGNAL_MEASURES), F.col("period"))
    return (signals.where(F.col("window_days") == window)
            .groupBy("company_id").agg(latest.alias("s"))
            .select("company_id", F.col("s.period").alias("signal_period"),
                    *[F.col(f"s.{c}").alias(c) for c in SIGNAL_MEASURES]))


def company_directory(companies: DataFrame, postings: DataFrame, signals: DataFrame,
                      q: str | None = None, industry: str | None = None,
                      stage: str | None = None, country: str | None = None,
                      page_size: int = 50) -> DataFrame:
    """Companies ranked by live postings with their latest 90-day signals.

    ``q`` and ``industry`` are case-insensitive substrings of name and
    industry, ``stage`` an equality, ``country`` a filter on the postings.
    Ranks 1..page_size; ``total_companies`` counts every qualifying company.
    """
    live = postings.where(is_live())
    if country:
        live = live.where(F.upper(F.col("location_country")) == country.upper())
    counts = (live.where(F.col("company_id").isNotNull())
              .groupBy("company_id").agg(F.count(F.lit(1)).alias("live_postings")))
    comp = companies.select("company_id", "company_name", "industry", "company_stage")
    if q:
        comp = comp.where(F.lower("company_name").contains(q.lower()))
    if industry:
        comp = comp.where(F.lower("industry").contains(industry.lower()))
    if stage:
        comp = comp.where(F.col("company_stage") == stage)
    qualifying = counts.join(comp, "company_id")
    total = qualifying.agg(F.count(F.lit(1))).scalar()
    order = [F.col("live_postings").desc(), F.col("company_name"), F.col("company_id")]
    page = qualifying.orderBy(*order).limit(page_size)
    sig = latest_signals(signals, 90).select("company_id", "hiring_velocity_score",
                                             "top_skills", "signal_period")
    return (ranked(page, [], order)
            .join(sig, "company_id", "left")
            .select("rank", "company_id", "company_name",
                    F.col("live_postings").cast("long").alias("live_postings"),
                    "hiring_velocity_score", "top_skills", "signal_period",
                    total.cast("long").alias("total_companies")))


def company_profile(companies: DataFrame, signals: DataFrame, postings: DataFrame,
                    as_of=DEFAULT_AS_OF, window: int = 90) -> DataFrame:
    """One row per company: its latest snapshot for the window, else a raw count
    of its postings since ``date(as_of) - window`` (seed and inactive
    included). Medians are labelled USD whatever the posting currencies."""
    raw = (postings.where(F.col("company_id").isNotNull()
                          & (F.col("posted_at") >= midnight_minus(as_of, window)))
           .groupBy("company_id").agg(F.count(F.lit(1)).alias("raw_total")))
    sig = latest_signals(signals, window)
    has = F.col("signal_period").isNotNull()
    return (companies.select("company_id", "company_name")
            .join(sig, "company_id", "left")
            .join(raw, "company_id", "left")
            .select("company_id", "company_name",
                    F.when(has, F.lit("snapshot")).otherwise(F.lit("raw")).alias("source"),
                    F.when(has, F.col("total_postings"))
                    .otherwise(F.coalesce("raw_total", F.lit(0))).cast("long").alias("total_postings"),
                    F.when(has, F.col("active_postings")).otherwise(F.lit(0)).cast("long")
                    .alias("active_postings"),
                    F.when(has, F.col("hiring_velocity_score")).otherwise(F.lit(0.0))
                    .alias("hiring_velocity_score"),
                    F.when(has, F.col("top_skills")).otherwise(_empty_list()).alias("top_skills"),
                    F.when(has, F.col("top_roles")).otherwise(_empty_list()).alias("top_roles"),
                    F.when(has, F.col("median_salary_min")).alias("median_salary_min"),
                    F.when(has, F.col("median_salary_max")).alias("median_salary_max"),
                    F.lit("USD").alias("currency")))


def company_monthly_trend(postings: DataFrame, as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Postings per company and UTC calendar month since ``as_of`` minus six
    calendar months; seed and inactive rows count; no gap filling."""
    start = ts_lit(as_of) - F.make_interval(months=F.lit(months))
    return (postings.where(F.col("company_id").isNotNull() & (F.col("posted_at") >= start))
            .groupBy("company_id", F.trunc(F.to_date("posted_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("postings")))


def company_lookup(companies: DataFrame, signals: DataFrame, postings: DataFrame,
                   name: str = "BRIGHTLANE", as_of=DEFAULT_AS_OF, window: int = 90,
                   skills_shown: int = 8, roles_shown: int = 5) -> DataFrame:
    """The first company (by name, then id) whose name contains ``name``
    case-insensitively, with its latest signals (top 8 skills, top 5 roles),
    else a raw posting count since ``as_of - window``."""
    chosen = (companies.where(F.lower("company_name").contains(name.lower()))
              .select("company_id", "company_name", "industry")
              .orderBy("company_name", "company_id").limit(1))
    sig = latest_signals(signals, window)
    raw = (postings.join(chosen.select("company_id"), "company_id", "left_semi")
           .where(F.col("posted_at") >= instant_minus(as_of, window))
           .groupBy("company_id").agg(F.count(F.lit(1)).alias("raw_total")))
    has = F.col("signal_period").isNotNull()
    return (chosen.join(sig, "company_id", "left").join(raw, "company_id", "left")
            .select("company_id", "company_name", "industry",
                    F.when(has, F.lit("snapshot")).otherwise(F.lit("raw")).alias("source"),
                    F.when(has, F.col("total_postings"))
                    .otherwise(F.coalesce("raw_total", F.lit(0))).cast("long").alias("total_postings"),
                    F.when(has, F.col("active_postings")).cast("long").alias("active_postings"),
                    F.when(has, F.col("hiring_velocity_score")).alias("hiring_velocity_score"),
                    F.when(has, F.slice("top_skills", 1, skills_shown)).otherwise(_empty_list())
                    .alias("top_skills"),
                    F.when(has, F.slice("top_roles", 1, roles_shown)).otherwise(_empty_list())
                    .alias("top_roles")))


def hiring_velocity_trend(signals: DataFrame) -> DataFrame:
    """Each stored company snapshot with the previous snapshot of the same
    company and window: its period, its velocity score and the change.

    The window over (company, window size) holds one row per stored period,
    so its size follows the snapshot cadence, not the posting volume.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("company_id", "window_days").orderBy("period")
    return (signals.select("company_id", "window_days", "period", "hiring_velocity_score")
            .withColumn("previous_period", F.lag("period").over(w))
            .withColumn("previous_score", F.lag("hiring_velocity_score").over(w))
            .withColumn("score_change",
                        F.round(F.col("hiring_velocity_score") - F.col("previous_score"), 1)))


# ---- reference SQL (DuckDB, tables as views under their names) ---------------

COMPANY_HIRING_VELOCITY_TREND_SQL = """
SELECT company_id, window_days, period, hiring_velocity_score,
       lag(period) OVER w AS previous_period,
       lag(hiring_velocity_score) OVER w AS previous_score,
       round(CAST(hiring_velocity_score - lag(hiring_velocity_score) OVER w AS DECIMAL(38, 18)), 1)
         ::DOUBLE AS score_change
FROM company_signals
WINDOW w AS (PARTITION BY company_id, window_days ORDER BY period)
"""


_LATEST_SIGNALS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY period DESC) AS r
  FROM company_signals WHERE window_days = 90) WHERE r = 1
"""

COMPANY_MONTHLY_TREND_SQL = """
SELECT company_id, CAST(date_trunc('month', CAST(posted_at AS TIMESTAMP)) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS postings
FROM job_postings
WHERE company_id IS NOT NULL AND posted_at >= TIMESTAMP '2026-01-01 00:00:00'
GROUP BY ALL
"""

COMPANY_DIRECTORY_SQL = """
WITH counts AS (
  SELECT company_id, COUNT(*) AS live_postings FROM job_postings
  WHERE is_active AND source_platform <> 'seed' AND company_id IS NOT NULL GROUP BY 1),
q AS (SELECT c.company_id, c.company_name, n.live_postings
      FROM counts n JOIN companies c USING (company_id)),
ranked AS (SELECT *, row_number() OVER (ORDER BY live_postings DESC, company_name, company_id) AS rank,
                  COUNT(*) OVER () AS total_companies FROM q),
sig AS (""" + _LATEST_SIGNALS_SQL + """)
SELECT CAST(rank AS INTEGER) AS rank, r.company_id, r.company_name,
       CAST(live_postings AS BIGINT) AS live_postings, s.hiring_velocity_score, s.top_skills,
       s.period AS signal_period, CAST(total_companies AS BIGINT) AS total_companies
FROM ranked r LEFT JOIN sig s USING (company_id) WHERE rank <= 50
"""

COMPANY_PROFILE_SQL = """
WITH sig AS (""" + _LATEST_SIGNALS_SQL + """),
raw AS (SELECT company_id, COUNT(*) AS n FROM job_postings
        WHERE company_id IS NOT NULL AND posted_at >= TIMESTAMP '2026-04-02 00:00:00' GROUP BY 1)
SELECT c.company_id, c.company_name,
       CASE WHEN s.company_id IS NOT NULL THEN 'snapshot' ELSE 'raw' END AS source,
       CAST(CASE WHEN s.company_id IS NOT NULL THEN s.total_postings ELSE COALESCE(raw.n, 0) END
            AS BIGINT) AS total_postings,
       CAST(CASE WHEN s.company_id IS NOT NULL THEN s.active_postings ELSE 0 END AS BIGINT)
         AS active_postings,
       CASE WHEN s.company_id IS NOT NULL THEN s.hiring_velocity_score ELSE 0.0 END
         AS hiring_velocity_score,
       CASE WHEN s.company_id IS NOT NULL THEN s.top_skills ELSE []::VARCHAR[] END AS top_skills,
       CASE WHEN s.company_id IS NOT NULL THEN s.top_roles ELSE []::VARCHAR[] END AS top_roles,
       s.median_salary_min, s.median_salary_max, 'USD' AS currency
FROM companies c LEFT JOIN sig s USING (company_id) LEFT JOIN raw USING (company_id)
"""

COMPANY_LOOKUP_SQL = """
WITH chosen AS (
  SELECT company_id, company_name, industry FROM companies
  WHERE lower(company_name) LIKE '%brightlane%' ORDER BY company_name, company_id LIMIT 1),
sig AS (""" + _LATEST_SIGNALS_SQL + """),
raw AS (SELECT company_id, COUNT(*) AS n FROM job_postings
        WHERE posted_at >= TIMESTAMP '2026-04-02 00:00:00' GROUP BY 1)
SELECT c.company_id, c.company_name, c.industry,
       CASE WHEN s.company_id IS NOT NULL THEN 'snapshot' ELSE 'raw' END AS source,
       CAST(CASE WHEN s.company_id IS NOT NULL THEN s.total_postings ELSE COALESCE(raw.n, 0) END
            AS BIGINT) AS total_postings,
       CAST(s.active_postings AS BIGINT) AS active_postings, s.hiring_velocity_score,
       CASE WHEN s.company_id IS NOT NULL THEN s.top_skills[1:8] ELSE []::VARCHAR[] END AS top_skills,
       CASE WHEN s.company_id IS NOT NULL THEN s.top_roles[1:5] ELSE []::VARCHAR[] END AS top_roles
FROM chosen c LEFT JOIN sig s USING (company_id) LEFT JOIN raw USING (company_id)
"""
