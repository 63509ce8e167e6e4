"""Snapshot aggregations: skill trends and company hiring signals.

Each snapshot is one plan over all windows: every posting is exploded into
the windows that contain it (at most four rows per posting, no join), then a
single grouped aggregation produces all groups. Partial aggregation runs
before the shuffle, so a hot company or skill never ships its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.numeric import ratio_half_up
from hirescope.operators.common import (DEFAULT_PERIOD, date_lit, earliest_window_start,
                                        is_live, not_seed, windows_column)

TREND_WINDOWS = (7, 30, 90, 365)
SIGNAL_WINDOWS = (30, 90, 365)
TREND_KEY = ["skill_name", "title_family", "location_country", "window_days"]

# Look-back bands (days) for share changes: (earliest, latest, preferred).
MOM_BAND = (20, 40, 30)
YOY_BAND = (335, 395, 365)


def window_totals(postings: DataFrame, period, windows=TREND_WINDOWS) -> DataFrame:
    """``window_days, window_total``: live postings per window, from two columns' scan."""
    windowed = F.explode(windows_column(F.col("posted_at"), period, windows))
    return (postings.where(is_live() & earliest_window_start(period, windows))
            .select(windowed.alias("window_days"))
            .groupBy("window_days").agg(F.count(F.lit(1)).alias("window_total")))


def skill_trends_snapshot(postings: DataFrame, skills: DataFrame, period=DEFAULT_PERIOD,
                          windows=TREND_WINDOWS, bounded: bool = False) -> DataFrame:
    """Distinct live postings per (skill, family, country, window) with their
    share of all live postings in the window (half-up, 6 places).

    A posting is in window N when ``posted_at >= period - N days``; with
    ``bounded`` it must also be before the day after ``period`` (for history
    rebuilds). NULL family or country form their own groups.
    """
    live = (postings.where(is_live() & earliest_window_start(period, windows))
            .select("job_id", "title_family", "location_country",
                    F.explode(windows_column(F.col("posted_at"), period, windows, bounded))
                    .alias("window_days")))
    totals = live.groupBy("window_days").agg(F.count(F.lit(1)).alias("window_total"))
    counts = (live.join(skills.select("job_id", "skill_name"), "job_id")
              .groupBy(*TREND_KEY)
              .agg(F.countDistinct("job_id").alias("posting_count")))
    return (counts.join(F.broadcast(totals), "window_days")
            .select("skill_name", "title_family", "location_country",
                    date_lit(period).alias("period"),
                    F.col("window_days").cast("int").alias("window_days"),
                    F.col("posting_count").cast("long").alias("posting_count"),
                    ratio_half_up("posting_count", "window_total", 6).alias("posting_share")))


def _share_change(trends: DataFrame, current: DataFrame, band: tuple[int, int, int],
                  out_col: str) -> DataFrame:
    lo, hi, target = band
    # The band of all current periods, so that a scan of the history skips the others.
    periods = current.agg(F.max("period").alias("latest"), F.min("period").alias("first"))
    trends = trends.where(F.col("period").between(
        F.date_sub(periods.select("first").scalar(), hi),
        F.date_sub(periods.select("latest").scalar(), lo)))
    hist = trends.select(
        F.col("skill_name").alias("h_skill"), F.col("title_family").alias("h_family"),
        F.col("location_country").alias("h_country"), F.col("window_days").alias("h_window"),
        F.col("period").alias("h_period"), F.col("posting_share").alias("h_share"),
        (F.col("trend_id") if "trend_id" in trends.columns else F.lit(None).cast("string"))
        .alias("h_id"))
    days_back = F.datediff(F.col("period"), F.col("h_period"))
    cond = ((F.col("skill_name") == F.col("h_skill"))
            & (F.col("window_days") == F.col("h_window"))
            & F.col("title_family").eqNullSafe(F.col("h_family"))
            & F.col("location_country").eqNullSafe(F.col("h_country"))
            & days_back.between(lo, hi))
    # One output row per current row: a stored row id keeps repeated keys apart.
    row_id = [c for c in ("trend_id",) if c in current.columns]
    cur = current.select(*row_id, *TREND_KEY, "period", "posting_share")
    joined = cur.join(hist, cond, "left").withColumn("days_back", days_back)
    pick = F.min_by(F.col("h_share"),
                    F.struct(F.abs(F.col("days_back") - target), F.col("days_back"),
                             F.col("h_id")))
    return (joined.groupBy(*row_id, *TREND_KEY, "period")
            .agg(F.first("posting_share").alias("posting_share"), pick.alias("prev_share"))
            .select("skill_name", "title_family", "location_country", "window_days", "period",
                    (F.col("posting_share") - F.col("prev_share")).alias(out_col)))


def _period_rows(trends: DataFrame, period) -> DataFrame:
    if period is None:
        latest = trends.agg(F.max("period").alias("period"))
        return trends.join(latest, "period", "left_semi")
    return trends.where(F.col("period") == date_lit(period))


def skill_mom_change(trends: DataFrame, period=None) -> DataFrame:
    """Share minus the share of the same key about 30 days earlier.

    Candidates lie 20 to 40 days back (inclusive), keys compared with NULLs
    equal; the one nearest to 30 days back wins, the later on a tie. NULL when
    there is none. ``period`` defaults to the latest stored period.
    """
    return _share_change(trends, _period_rows(trends, period), MOM_BAND, "mom_change")


def skill_yoy_change(trends: DataFrame, period=None) -> DataFrame:
    """As :func:`skill_mom_change`, 335 to 395 days back, nearest to 365."""
    return _share_change(trends, _period_rows(trends, period), YOY_BAND, "yoy_change")


def _signal_population(postings: DataFrame, period, windows) -> DataFrame:
    return (postings.where(F.col("company_id").isNotNull() & not_seed()
                           & earliest_window_start(period, windows))
            .select("job_id", "company_id", "is_active", "salary_min", "salary_max",
                    "title_family",
                    F.explode(windows_column(F.col("posted_at"), period, windows))
                    .alias("window_days")))


def velocity_score(total: str, window: str) -> Column:
    """``min(100, round(total / window * 150, 1))`` with exact half-up rounding."""
    return F.least(F.lit(100.0), ratio_half_up(f"({total}) * 150", window, 1))


def company_signals_snapshot(postings: DataFrame, period=DEFAULT_PERIOD,
                             windows=SIGNAL_WINDOWS) -> DataFrame:
    """Per company and window: total and active postings, truncated medians of
    each salary bound and a velocity score capped at 100. Seed rows are out,
    inactive rows in; no row for a company without postings in the window."""
    pop = _signal_population(postings, period, windows)
    return (pop.groupBy("company_id", "window_days")
            .agg(F.count(F.lit(1)).alias("total_postings"),
                 F.count_if(F.col("is_active")).alias("active_postings"),
                 F.percentile(F.col("salary_min"), F.lit(0.5)).alias("med_min"),
                 F.percentile(F.col("salary_max"), F.lit(0.5)).alias("med_max"))
            .select("company_id", date_lit(period).alias("period"),
                    F.col("window_days").cast("int").alias("window_days"),
                    F.col("total_postings").cast("long").alias("total_postings"),
                    F.col("active_postings").cast("long").alias("active_postings"),
                    velocity_score("total_postings", "window_days").alias("hiring_velocity_score"),
                    F.col("med_min").cast("int").alias("median_salary_min"),
                    F.col("med_max").cast("int").alias("median_salary_max")))


def _top_k_lists(counts: DataFrame, keys: list[str], item: str, k: int, out: str) -> DataFrame:
    """Ordered top-k ``item`` names per key by count desc, then name."""
    w = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col(item))
    top = counts.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)
    return (top.groupBy(*keys)
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("r", item))),
                             lambda s: s[item]).alias(out)))


def company_top_skills(postings: DataFrame, skills: DataFrame, period=DEFAULT_PERIOD,
                       windows=SIGNAL_WINDOWS, k: int = 10) -> DataFrame:
    """Most frequent skills of each company's postings per window (count desc,
    then name); an empty list when its postings carry no skills."""
    pop = _signal_population(postings, period, windows)
    groups = pop.select("company_id", "window_days").distinct()
    counts = (pop.select("job_id", "company_id", "window_days")
              .join(skills.select("job_id", "skill_name"), "job_id")
              .groupBy("company_id", "window_days", "skill_name")
              .agg(F.count(F.lit(1)).alias("n")))
    lists = _top_k_lists(counts, ["company_id", "window_days"], "skill_name", k, "top_skills")
    return (groups.join(lists, ["company_id", "window_days"], "left")
            .select("company_id", F.col("window_days").cast("int").alias("window_days"),
                    F.coalesce("top_skills", F.array().cast("array<string>")).alias("top_skills")))


def company_top_roles(postings: DataFrame, period=DEFAULT_PERIOD, windows=SIGNAL_WINDOWS,
                      k: int = 5) -> DataFrame:
    """Most frequent non-NULL role families ('Other' included) per company and
    window; an empty list when every family is NULL."""
    pop = _signal_population(postings, period, windows)
    counts = (pop.groupBy("company_id", "window_days", "title_family")
              .agg(F.count(F.lit(1)).alias("n")))
    groups = counts.select("company_id", "window_days").distinct()
    lists = _top_k_lists(counts.where(F.col("title_family").isNotNull()),
                         ["company_id", "window_days"], "title_family", k, "top_roles")
    return (groups.join(lists, ["company_id", "window_days"], "left")
            .select("company_id", F.col("window_days").cast("int").alias("window_days"),
                    F.coalesce("top_roles", F.array().cast("array<string>")).alias("top_roles")))


# ---- reference SQL (DuckDB, tables as views under their names) ---------------

SKILL_TRENDS_SNAPSHOT_SQL = """
WITH w AS (SELECT unnest([7, 30, 90, 365]) AS window_days),
live AS (SELECT p.job_id, p.title_family, p.location_country, w.window_days
         FROM job_postings p CROSS JOIN w
         WHERE p.is_active AND p.source_platform <> 'seed'
           AND p.posted_at >= CAST(DATE '2026-07-01' - w.window_days AS TIMESTAMP)),
tot AS (SELECT window_days, COUNT(*) AS n FROM live GROUP BY 1),
c AS (SELECT s.skill_name, l.title_family, l.location_country, l.window_days,
             COUNT(DISTINCT l.job_id) AS c
      FROM live l JOIN job_skills s ON s.job_id = l.job_id GROUP BY ALL)
SELECT skill_name, title_family, location_country, DATE '2026-07-01' AS period,
       CAST(window_days AS INTEGER) AS window_days, CAST(c AS BIGINT) AS posting_count,
       CAST((c * 2000000 + n) // (2 * n) AS DOUBLE) / 1000000 AS posting_share
FROM c JOIN tot USING (window_days)
"""


def _change_sql(lo: int, hi: int, target: int, name: str) -> str:
    return f"""
WITH cur AS (SELECT * FROM skill_trends WHERE period = (SELECT max(period) FROM skill_trends)),
cand AS (
  SELECT c.trend_id, c.posting_share - h.posting_share AS d,
         row_number() OVER (PARTITION BY c.trend_id
                            ORDER BY abs((c.period - h.period) - {target}), c.period - h.period,
                                     h.trend_id) AS r
  FROM cur c JOIN skill_trends h
    ON h.skill_name = c.skill_name AND h.window_days = c.window_days
   AND h.title_family IS NOT DISTINCT FROM c.title_family
   AND h.location_country IS NOT DISTINCT FROM c.location_country
   AND (c.period - h.period) BETWEEN {lo} AND {hi})
SELECT c.skill_name, c.title_family, c.location_country, c.window_days, c.period, x.d AS {name}
FROM cur c LEFT JOIN (SELECT * FROM cand WHERE r = 1) x USING (trend_id)
"""


SKILL_MOM_CHANGE_SQL = _change_sql(20, 40, 30, "mom_change")
SKILL_YOY_CHANGE_SQL = _change_sql(335, 395, 365, "yoy_change")

_SIGNAL_POP_SQL = """
w AS (SELECT unnest([30, 90, 365]) AS window_days),
pop AS (SELECT p.*, w.window_days FROM job_postings p CROSS JOIN w
        WHERE p.company_id IS NOT NULL AND p.source_platform <> 'seed'
          AND p.posted_at >= CAST(DATE '2026-07-01' - w.window_days AS TIMESTAMP))
"""

COMPANY_SIGNALS_SNAPSHOT_SQL = f"""
WITH {_SIGNAL_POP_SQL}
SELECT company_id, DATE '2026-07-01' AS period, CAST(window_days AS INTEGER) AS window_days,
       CAST(COUNT(*) AS BIGINT) AS total_postings,
       CAST(COUNT(*) FILTER (WHERE is_active) AS BIGINT) AS active_postings,
       least(100.0, CAST((COUNT(*) * 3000 + window_days) // (2 * window_days) AS DOUBLE) / 10)
         AS hiring_velocity_score,
       CAST(trunc(quantile_cont(salary_min, 0.5)) AS INTEGER) AS median_salary_min,
       CAST(trunc(quantile_cont(salary_max, 0.5)) AS INTEGER) AS median_salary_max
FROM pop GROUP BY company_id, window_days
"""

COMPANY_TOP_SKILLS_SQL = f"""
WITH {_SIGNAL_POP_SQL},
cnt AS (SELECT p.company_id, p.window_days, s.skill_name, COUNT(*) AS n
        FROM pop p JOIN job_skills s ON s.job_id = p.job_id GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY company_id, window_days
                                    ORDER BY n DESC, skill_name) AS r FROM cnt),
lists AS (SELECT company_id, window_days, list(skill_name ORDER BY r) AS top_skills
          FROM rk WHERE r <= 10 GROUP BY ALL)
SELECT g.company_id, CAST(g.window_days AS INTEGER) AS window_days,
       COALESCE(l.top_skills, []::VARCHAR[]) AS top_skills
FROM (SELECT DISTINCT company_id, window_days FROM pop) g
LEFT JOIN lists l USING (company_id, window_days)
"""

COMPANY_TOP_ROLES_SQL = f"""
WITH {_SIGNAL_POP_SQL},
cnt AS (SELECT company_id, window_days, title_family, COUNT(*) AS n FROM pop
        WHERE title_family IS NOT NULL GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY company_id, window_days
                                    ORDER BY n DESC, title_family) AS r FROM cnt),
lists AS (SELECT company_id, window_days, list(title_family ORDER BY r) AS top_roles
          FROM rk WHERE r <= 5 GROUP BY ALL)
SELECT g.company_id, CAST(g.window_days AS INTEGER) AS window_days,
       COALESCE(l.top_roles, []::VARCHAR[]) AS top_roles
FROM (SELECT DISTINCT company_id, window_days FROM pop) g
LEFT JOIN lists l USING (company_id, window_days)
"""
