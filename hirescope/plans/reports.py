"""Read-only report jobs over a warehouse folder.

Every function here takes ``(spark, tables_dir)``, reads the stored tables of
that folder and returns the report as a lazy DataFrame, with the standard
parameters of the report. The operators they call take DataFrames and
parameters, so other parameter choices are one call away.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.numeric import ratio_half_up
from hirescope.operators import companies as C
from hirescope.operators import enrichment as E
from hirescope.operators import market as M
from hirescope.operators import salaries as S
from hirescope.operators import search as Q
from hirescope.operators import skills as K
from hirescope.operators import snapshots as N
from hirescope.operators.common import DEFAULT_PERIOD, earliest_window_start, is_live, ranked
from hirescope.operators.histories import vacancies_behind_reposts
from hirescope.operators.lifetimes import posting_lifetimes
from hirescope.sources.tables import Tables


# ---- flagship report --------------------------------------------------------

def family_skill_demand(postings: DataFrame, title_rules: DataFrame, skill_aliases: DataFrame,
                        family: str = "Data Engineering", period=DEFAULT_PERIOD,
                        window: int = 30, limit: int = 25) -> DataFrame:
    """Most demanded skills of one role family per country, recomputed from
    raw titles and descriptions (stored families and skills are ignored).

    Population: live postings since ``period - window`` days. Share is over
    all live postings of the window, half-up to 6 places; the first ``limit``
    skills of each country by share, then name.
    """
    live = (postings.where(is_live() & earliest_window_start(period, [window]))
            .select("job_id", "title_raw", "description_raw", "location_country"))
    total = live.agg(F.count(F.lit(1))).scalar()
    fam = (live.where(F.col("location_country").isNotNull())
           .withColumn("family", E.title_family_column(title_rules))
           .where(F.col("family") == family))
    found = E.skill_matches(fam, skill_aliases, with_labels=False, keep=("location_country",))
    counts = (found.groupBy("location_country", "skill_name")
              .agg(F.countDistinct("job_id").alias("posting_count"))
              .withColumn("denominator", total)
              .withColumn("posting_share", ratio_half_up("posting_count", "denominator", 6)))
    out = ranked(counts, ["location_country"],
                 [F.col("posting_share").desc(), F.col("skill_name")])
    return (out.where(F.col("rank") <= limit)
            .select("location_country", "rank", "skill_name",
                    F.col("posting_count").cast("long").alias("posting_count"),
                    "posting_share"))


def family_skill_demand_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which skills were most in demand for Data Engineering in the last 30
    days, per country."""
    t = Tables(spark, tables_dir)
    return family_skill_demand(t.job_postings, t.title_rules, t.skill_aliases)


# ---- enrichment views ---------------------------------------------------------

def clean_titles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.clean_titles(t.job_postings.select("job_id", "title_raw")).select(
        "job_id", "title_normalized")


def classify_title_family_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return (t.job_postings.select("job_id", "title_raw")
            .select("job_id", E.title_family_column(t.title_rules).alias("title_family")))


def infer_seniority_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return (t.job_postings.select("job_id", "title_raw", "seniority_level")
            .select("job_id", E.seniority_column(t.title_rules).alias("seniority_level")))


def extract_skills_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.extract_skills(t.job_postings, t.skill_aliases)


def label_skill_requirements_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.label_skill_requirements(t.job_postings, t.skill_aliases)


def skill_taxonomy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.skill_taxonomy(Tables(spark, tables_dir).skill_aliases)


# ---- snapshots ----------------------------------------------------------------

def skill_trends_snapshot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return N.skill_trends_snapshot(t.job_postings, t.job_skills)


def skill_mom_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.skill_mom_change(Tables(spark, tables_dir).skill_trends)


def skill_yoy_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.skill_yoy_change(Tables(spark, tables_dir).skill_trends)


def company_signals_snapshot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.company_signals_snapshot(Tables(spark, tables_dir).job_postings)


def company_top_skills_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return N.company_top_skills(t.job_postings, t.job_skills)


def company_top_roles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.company_top_roles(Tables(spark, tables_dir).job_postings)


# ---- skills -------------------------------------------------------------------

def top_skills_in_family_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return K.top_skills_in_family(t.skill_trends, t.skill_aliases)


def top_skills_overall_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return K.top_skills_overall(t.skill_trends, t.job_postings, t.skill_aliases)


def skill_demand_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return K.skill_demand(t.skill_trends, t.job_postings, t.skill_aliases)


def skill_pairs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which skills employers ask for together."""
    t = Tables(spark, tables_dir)
    return K.skill_pairs(t.job_postings, t.job_skills)


def next_skill_to_learn_report(spark: SparkSession, tables_dir: str,
                               known: tuple[str, ...] = ("SQL", "Python", "AWS", "Docker",
                                                         "Communication")) -> DataFrame:
    """Skills that open most postings to someone who has the ``known`` ones."""
    t = Tables(spark, tables_dir)
    return K.next_skill_to_learn(t.job_postings, t.job_skills, known)


def vacancies_behind_reposts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacancies of all stored postings, however often each was posted."""
    return vacancies_behind_reposts(Tables(spark, tables_dir).job_postings)


def posting_lifetimes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long postings of each family stay open."""
    return posting_lifetimes(Tables(spark, tables_dir).job_postings)


def skill_momentum_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.skill_momentum(Tables(spark, tables_dir).skill_trends)


def skill_movers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.skill_movers(K.skill_momentum(Tables(spark, tables_dir).skill_trends))


def approx_skill_reach_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return K.approx_skill_reach(t.job_postings, t.job_skills)


# ---- companies ----------------------------------------------------------------

def company_directory_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.company_directory(t.companies, t.job_postings, t.company_signals)


def company_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.company_profile(t.companies, t.company_signals, t.job_postings)


def company_monthly_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.company_monthly_trend(Tables(spark, tables_dir).job_postings)


def company_hiring_velocity_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each company's hiring velocity moved between stored snapshots."""
    return C.hiring_velocity_trend(Tables(spark, tables_dir).company_signals)


def company_lookup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.company_lookup(t.companies, t.company_signals, t.job_postings)


# ---- salaries -----------------------------------------------------------------

def salary_benchmark_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return S.salary_benchmark(t.job_postings, t.companies)


def salary_by_seniority_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.salary_by_seniority(Tables(spark, tables_dir).job_postings)


def salary_by_currency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.salary_by_currency(Tables(spark, tables_dir).job_postings)


def skill_salary_premium_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which skills pay, within each role family and currency."""
    t = Tables(spark, tables_dir)
    return S.skill_salary_premium(t.job_postings, t.job_skills)


def remote_share_by_family_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.remote_share_by_family(Tables(spark, tables_dir).job_postings)


def salary_benchmark_grid_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.salary_benchmark_grid(Tables(spark, tables_dir).job_postings)


def approx_salary_percentiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_salary_percentiles(Tables(spark, tables_dir).job_postings)


# ---- market -------------------------------------------------------------------

def market_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.market_stats(t.job_postings, t.job_skills)


def market_overview_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.market_overview(t.job_postings, t.job_skills, "US")


def market_stats_by_country_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.market_stats_by_country(t.job_postings, t.job_skills)


def weekly_volume_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.weekly_volume(Tables(spark, tables_dir).job_postings)


def job_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.job_summary(t.job_postings, t.companies)


# ---- search -------------------------------------------------------------------

def search_postings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return (Q.search_postings(t.job_postings, q="engineer", country="us", modality="remote",
                              salary_min=100000, posted_after=dt.datetime(2026, 1, 1))
            .select(*Q.SEARCH_COLUMNS))


def postings_with_all_skills_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.postings_with_all_skills(t.job_postings, t.job_skills,
                                      ["SQL", " Python ", "Apache Spark"])


def page_postings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    live = Q.search_postings(Tables(spark, tables_dir).job_postings)
    return (Q.page_postings(live, "salary_desc", 20, 20)
            .select("page_rank", "job_id", "salary_min", "posted_at", "total_count"))


def keyset_page_postings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.keyset_page_postings(Tables(spark, tables_dir).job_postings,
                                  dt.datetime(2026, 6, 1), "8", 20)


def posting_details_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.posting_details(t.job_postings, t.companies, t.job_skills)


def job_search_page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.job_search_page(t.job_postings, t.companies, t.job_skills)


# ---- reference SQL (DuckDB, tables as views under their names) ---------------

FAMILY_SKILL_DEMAND_REPORT_SQL = f"""
WITH live AS (SELECT * FROM job_postings
              WHERE is_active AND source_platform <> 'seed'
                AND posted_at >= TIMESTAMP '2026-06-01 00:00:00'),
tot AS (SELECT COUNT(*) AS n FROM live),
t AS (SELECT job_id, location_country, lower(description_raw) AS text,
             lower({E._CLEAN_TITLE_SQL}) AS title
      FROM live WHERE location_country IS NOT NULL),
fam AS (SELECT t.job_id, arg_min(r.label, (r.label_rank, r.keyword_rank, r.label, r.keyword))
                 AS family
        FROM t JOIN title_rules r ON r.rule_kind = 'family' AND contains(t.title, r.keyword)
        GROUP BY 1),
de AS (SELECT t.* FROM t JOIN fam USING (job_id)
       WHERE fam.family = 'Data Engineering' AND t.text IS NOT NULL AND t.text <> ''),
a AS (SELECT DISTINCT skill_name, alias FROM skill_aliases),
hit AS (SELECT de.job_id, de.location_country, a.skill_name,
               regexp_extract(de.text, '^((?s).*?[^a-z])?' || {E._re2_quote("a.alias")}
                                       || '([^a-z]|$)', 0) AS whole
        FROM de JOIN a ON contains(de.text, a.alias)),
c AS (SELECT location_country, skill_name, COUNT(DISTINCT job_id) AS c FROM hit
      WHERE whole <> '' GROUP BY ALL),
rk AS (SELECT c.*, CAST((c * 2000000 + tot.n) // (2 * tot.n) AS DOUBLE) / 1000000 AS share,
              row_number() OVER (PARTITION BY location_country
                                 ORDER BY (c * 2000000 + tot.n) // (2 * tot.n) DESC, skill_name)
                AS rank
       FROM c CROSS JOIN tot)
SELECT location_country, CAST(rank AS INTEGER) AS rank, skill_name,
       CAST(c AS BIGINT) AS posting_count, share AS posting_share
FROM rk WHERE rank <= 25
"""
