"""Skill rankings over stored trend snapshots.

The inputs here are snapshot rows (one per skill, family, country, period and
window) and the skill taxonomy, both far smaller than the posting table; the
posting table is only read for denominators, as one scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.numeric import half_up, ratio_half_up
from hirescope.operators.common import is_live, ranked
from hirescope.operators.enrichment import skill_taxonomy

RANK_COLUMNS = ("posting_count", "posting_share", "mom_change")
MAX_DEMAND_LIMIT = 25


def _categories(skill_aliases: DataFrame) -> DataFrame:
    return skill_taxonomy(skill_aliases).select("skill_name", "skill_category")


def _latest(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows at the latest period of each ``by`` group (all rows if empty)."""
    latest = rows.groupBy(*by).agg(F.max("period").alias("period"))
    return rows.join(latest, [*by, "period"], "left_semi")


def top_skills_in_family(trends: DataFrame, skill_aliases: DataFrame,
                         family: str = "Data Engineering", country: str | None = None,
                         window: int = 30, limit: int = 25,
                         order_by: str = "posting_share") -> DataFrame:
    """Top skills of a family from the latest stored period of each country.

    Ranked by ``order_by`` descending (NULLs last), then skill name. With no
    country every non-NULL country is ranked on its own latest period.
    """
    if order_by not in RANK_COLUMNS:
        raise ValueError(f"order_by must be one of {RANK_COLUMNS}")
    rows = trends.where((F.col("title_family") == family) & (F.col("window_days") == window))
    if country:
        rows = rows.where(F.col("location_country") == country.upper())
    rows = _latest(rows.where(F.col("location_country").isNotNull()), ["location_country"])
    out = ranked(rows, ["location_country"],
                 [F.col(order_by).desc_nulls_last(), F.col("skill_name")])
    return (out.where(F.col("rank") <= limit)
            .join(_categories(skill_aliases), "skill_name", "left")
            .select("location_country", "rank", "skill_name", "skill_category",
                    "posting_count",
                    half_up(F.col("posting_share"), 4).alias("posting_share"),
                    half_up(F.col("mom_change"), 4).alias("mom_change"),
                    F.date_sub("period", window).alias("period_start"),
                    F.col("period").alias("period_end")))


def _summed_latest(trends: DataFrame, country: str, window: int) -> DataFrame:
    rows = trends.where((F.col("location_country") == country.upper())
                        & (F.col("window_days") == window))
    rows = _latest(rows, [])
    return rows.groupBy("skill_name").agg(F.sum("posting_count").cast("long").alias("posting_count"),
                                          F.max("period").alias("period"))


def top_skills_overall(trends: DataFrame, postings: DataFrame, skill_aliases: DataFrame,
                       country: str = "US", window: int = 30, limit: int = 25) -> DataFrame:
    """Skills of one country summed over families at its latest period.

    Share is the sum over all active postings (seed rows included, country
    ignored), half-up to 4 places; changes are not defined here and are NULL.
    """
    active = postings.where(F.col("is_active")).agg(F.count(F.lit(1))).scalar()
    sums = _summed_latest(trends, country, window)
    out = ranked(sums, [], [F.col("posting_count").desc(), F.col("skill_name")])
    return (out.where(F.col("rank") <= limit)
            .withColumn("denominator", active)
            .join(_categories(skill_aliases), "skill_name", "left")
            .select("rank", "skill_name", "skill_category", "posting_count",
                    ratio_half_up("posting_count", "denominator", 4).alias("posting_share"),
                    F.lit(None).cast("double").alias("mom_change"),
                    F.lit(None).cast("double").alias("yoy_change"), "period"))


def skill_demand(trends: DataFrame, postings: DataFrame, skill_aliases: DataFrame,
                 family: str | None = None, country: str = "US", window: int = 30,
                 limit: int = 15) -> DataFrame:
    """Skill demand in percent for a country, optionally within one family.

    With a family: the family ranking by share, share and month-over-month
    change in percent. Without: counts summed over families, over the live
    postings of the country. Unknown categories read "other".
    """
    limit = min(limit, MAX_DEMAND_LIMIT)
    cats = _categories(skill_aliases)
    if family:
        fam = top_skills_in_family(trends, skill_aliases, family, country, window, limit,
                                   "posting_share")
        src = (trends.select("skill_name", "location_country", "period", "title_family",
                             "window_days", "posting_share", "mom_change"))
        exact = fam.select("rank", "skill_name", "skill_category", "posting_count",
                           F.col("location_country"), F.col("period_end").alias("period"))
        exact = exact.join(src.where((F.col("title_family") == family)
                                     & (F.col("window_days") == window))
                           .drop("title_family", "window_days"),
                           ["skill_name", "location_country", "period"])
        return exact.select(
            "rank", "skill_name",
            F.coalesce("skill_category", F.lit("other")).alias("category"),
            "posting_count",
            half_up(F.col("posting_share") * 100, 2).alias("share_pct"),
            half_up(F.col("mom_change") * 100, 1).alias("mom_pct"))
    live_in_country = (postings.where(is_live() & (F.col("location_country") == country.upper()))
                       .agg(F.count(F.lit(1))).scalar())
    sums = _summed_latest(trends, country, window)
    out = ranked(sums, [], [F.col("posting_count").desc(), F.col("skill_name")])
    return (out.where(F.col("rank") <= limit)
            .withColumn("denominator", live_in_country)
            .join(cats, "skill_name", "left")
            .select("rank", "skill_name",
                    F.coalesce("skill_category", F.lit("other")).alias("category"),
                    "posting_count",
                    ratio_half_up("100 * posting_count", "denominator", 2).alias("share_pct"),
                    F.lit(None).cast("double").alias("mom_pct")))


def skill_momentum(trends: DataFrame, country: str = "US") -> DataFrame:
    """7-day daily rate over 30-day daily rate per skill, each from its own
    latest period; needs both and a 30-day count of at least 3. Rounded half
    away from zero to 2 places with exact arithmetic."""
    def counts(window: int, name: str) -> DataFrame:
        rows = trends.where((F.col("location_country") == country.upper())
                            & (F.col("window_days") == window))
        return (_latest(rows, []).groupBy("skill_name")
                .agg(F.sum("posting_count").cast("long").alias(name)))
    both = counts(7, "count_7").join(counts(30, "count_30"), "skill_name")
    return (both.where(F.col("count_30") >= 3)
            .select("skill_name", "count_7", "count_30",
                    ratio_half_up("30 * count_7", "7 * count_30", 2).alias("momentum")))


RISING_ABOVE = 1.1
DECLINING_BELOW = 0.9
MIN_SIDE = 3


def skill_movers(momentum: DataFrame, limit: int = 8) -> DataFrame:
    """Rising (momentum above 1.1) and declining (below 0.9) skills.

    A side with fewer than 3 rows after the limit is replaced by the plain
    top (rising) or bottom (declining) ``limit`` of all skills.
    """
    m = momentum.select("skill_name", "momentum")
    sides = (m.withColumn("direction", F.lit("rising"))
             .withColumn("strict", F.col("momentum") > RISING_ABOVE)
             .withColumn("key", -F.col("momentum"))
             .unionByName(m.withColumn("direction", F.lit("declining"))
                          .withColumn("strict", F.col("momentum") < DECLINING_BELOW)
                          .withColumn("key", F.col("momentum"))))
    order = [F.col("key"), F.col("skill_name")]
    by_dir = Window.partitionBy("direction")
    sides = (sides
             .withColumn("all_rank", F.row_number().over(by_dir.orderBy(*order)))
             .withColumn("strict_rank", F.when(F.col("strict"), F.row_number().over(
                 Window.partitionBy("direction", "strict").orderBy(*order))))
             .withColumn("strict_n", F.count_if(F.col("strict")).over(by_dir)))
    use_strict = F.least(F.col("strict_n"), F.lit(limit)) >= MIN_SIDE
    chosen = F.when(use_strict, F.col("strict_rank")).otherwise(F.col("all_rank"))
    return (sides.withColumn("rank", chosen.cast("int"))
            .where(F.col("rank").isNotNull() & (F.col("rank") <= limit))
            .select("direction", "rank", "skill_name", "momentum"))


def skill_pairs(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Every two skills that a live posting asks for together, with their lift.

    ``lift`` is how many times more postings have both than chance would give.
    The skills of one posting are paired within its own row, so the work grows
    with postings and with the few skills each has, never with the postings
    that share a skill.
    """
    live = postings.where(is_live())
    total = live.agg(F.count(F.lit(1))).scalar()
    asked = (live.select("job_id").join(skills.select("job_id", "skill_name"), "job_id")
             .where(F.col("skill_name").isNotNull())
             .groupBy("job_id").agg(F.array_sort(F.collect_set("skill_name")).alias("names")))
    # A skill paired with itself counts its own postings.
    pairs = (asked.select("names", F.posexplode("names").alias("at", "skill_a"))
             .select("skill_a", F.explode(F.slice("names", F.col("at") + 1, F.size("names")))
                     .alias("skill_b"))
             .groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("postings_both")))
    single = pairs.where("skill_a = skill_b")
    of_a = single.select("skill_a", F.col("postings_both").alias("postings_a"))
    of_b = single.select("skill_b", F.col("postings_both").alias("postings_b"))
    lift = (F.col("postings_both").cast("double") * total
            / (F.col("postings_a").cast("double") * F.col("postings_b")))
    return (pairs.where("skill_a < skill_b").join(of_a, "skill_a").join(of_b, "skill_b")
            .select("skill_a", "skill_b", "postings_a", "postings_b", "postings_both",
                    lift.alias("lift")))


def approx_skill_reach(postings: DataFrame, skills: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct live postings per (skill, country), all time.

    HyperLogLog++ sketches merge map-side, so a hot skill costs one sketch per
    task rather than its rows; ``rsd`` is the target relative error.
    """
    live = postings.where(is_live()).select("job_id", "location_country")
    return (live.join(skills.select("job_id", "skill_name"), "job_id")
            .groupBy("skill_name", "location_country")
            .agg(F.approx_count_distinct("job_id", rsd).cast("double").alias("approx_postings")))


def next_skill_to_learn(postings: DataFrame, skills: DataFrame, known: tuple[str, ...]
                        ) -> DataFrame:
    """Which one further skill opens most live postings to someone with ``known`` skills.

    Counts the postings that require exactly one other skill. Known skills are
    filtered out at the scan; of the others a posting's smallest and largest name
    tell whether there is only one, so no task holds a posting's skills. The
    ranking runs over skills, not postings.
    """
    other = skills.where(F.col("is_required") & ~F.col("skill_name").isin(
        *{name.strip() for name in known}))
    missing = (other.groupBy("job_id")
               .agg(F.min("skill_name").alias("skill_name"), F.max("skill_name").alias("_last"))
               .where(F.col("skill_name") == F.col("_last")).drop("_last"))
    opened = (postings.where(is_live()).select("job_id", "company_id").join(missing, "job_id")
              .groupBy("skill_name").agg(F.count(F.lit(1)).alias("postings"),
                                         F.countDistinct("company_id").alias("companies")))
    return (ranked(opened, [], [F.desc("postings"), F.col("skill_name")])
            .select("rank", "skill_name", "postings", "companies"))


# ---- reference SQL (DuckDB, tables as views under their names) ---------------

_CATEGORY_SQL = "SELECT skill_name, min(skill_category) AS skill_category FROM skill_aliases GROUP BY 1"


def _round_sql(expr: str, places: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 18)), {places}) AS DOUBLE)"


TOP_SKILLS_IN_FAMILY_SQL = f"""
WITH r AS (SELECT * FROM skill_trends WHERE title_family = 'Data Engineering'
           AND window_days = 30 AND location_country IS NOT NULL),
latest AS (SELECT location_country, max(period) AS p FROM r GROUP BY 1),
cur AS (SELECT r.* FROM r JOIN latest l ON r.location_country = l.location_country
        AND r.period = l.p),
rk AS (SELECT *, row_number() OVER (PARTITION BY location_country
                                    ORDER BY posting_share DESC NULLS LAST, skill_name) AS rank
       FROM cur),
cat AS ({_CATEGORY_SQL})
SELECT location_country, CAST(rank AS INTEGER) AS rank, skill_name, cat.skill_category,
       posting_count, {_round_sql("posting_share", 4)} AS posting_share,
       {_round_sql("mom_change", 4)} AS mom_change,
       CAST(period - 30 AS DATE) AS period_start, period AS period_end
FROM rk LEFT JOIN cat USING (skill_name) WHERE rank <= 25
"""

_SUMMED_US_30 = """
r AS (SELECT * FROM skill_trends WHERE location_country = 'US' AND window_days = 30),
cur AS (SELECT * FROM r WHERE period = (SELECT max(period) FROM r)),
s AS (SELECT skill_name, SUM(posting_count) AS c, max(period) AS period FROM cur GROUP BY 1),
rk AS (SELECT *, row_number() OVER (ORDER BY c DESC, skill_name) AS rank FROM s)
"""

TOP_SKILLS_OVERALL_SQL = f"""
WITH {_SUMMED_US_30},
d AS (SELECT COUNT(*) AS n FROM job_postings WHERE is_active),
cat AS ({_CATEGORY_SQL})
SELECT CAST(rank AS INTEGER) AS rank, rk.skill_name, cat.skill_category,
       CAST(c AS BIGINT) AS posting_count,
       CASE WHEN d.n = 0 THEN NULL
            ELSE CAST((c * 20000 + d.n) // (2 * d.n) AS DOUBLE) / 10000 END AS posting_share,
       CAST(NULL AS DOUBLE) AS mom_change, CAST(NULL AS DOUBLE) AS yoy_change, period
FROM rk CROSS JOIN d LEFT JOIN cat ON cat.skill_name = rk.skill_name WHERE rank <= 25
"""

SKILL_DEMAND_SQL = f"""
WITH {_SUMMED_US_30},
d AS (SELECT COUNT(*) AS n FROM job_postings
      WHERE is_active AND source_platform <> 'seed' AND location_country = 'US'),
cat AS ({_CATEGORY_SQL})
SELECT CAST(rank AS INTEGER) AS rank, rk.skill_name,
       COALESCE(cat.skill_category, 'other') AS category, CAST(c AS BIGINT) AS posting_count,
       CASE WHEN d.n = 0 THEN NULL
            ELSE CAST((c * 20000 + d.n) // (2 * d.n) AS DOUBLE) / 100 END AS share_pct,
       CAST(NULL AS DOUBLE) AS mom_pct
FROM rk CROSS JOIN d LEFT JOIN cat ON cat.skill_name = rk.skill_name WHERE rank <= 15
"""

_MOMENTUM_CTE = """
r7 AS (SELECT * FROM skill_trends WHERE location_country = 'US' AND window_days = 7),
c7 AS (SELECT skill_name, SUM(posting_count) AS c FROM r7
       WHERE period = (SELECT max(period) FROM r7) GROUP BY 1),
r30 AS (SELECT * FROM skill_trends WHERE location_country = 'US' AND window_days = 30),
c30 AS (SELECT skill_name, SUM(posting_count) AS c FROM r30
        WHERE period = (SELECT max(period) FROM r30) GROUP BY 1),
m AS (SELECT skill_name, CAST(c7.c AS BIGINT) AS count_7, CAST(c30.c AS BIGINT) AS count_30,
             CAST((30 * c7.c * 200 + 7 * c30.c) // (14 * c30.c) AS DOUBLE) / 100 AS momentum
      FROM c7 JOIN c30 USING (skill_name) WHERE c30.c >= 3)
"""

SKILL_MOMENTUM_SQL = f"WITH {_MOMENTUM_CTE} SELECT * FROM m"

SKILL_MOVERS_SQL = f"""
WITH {_MOMENTUM_CTE},
rs AS (SELECT skill_name, momentum,
              row_number() OVER (ORDER BY momentum DESC, skill_name) AS r
       FROM m WHERE momentum > 1.1),
ra AS (SELECT skill_name, momentum,
              row_number() OVER (ORDER BY momentum DESC, skill_name) AS r FROM m),
ds AS (SELECT skill_name, momentum,
              row_number() OVER (ORDER BY momentum, skill_name) AS r
       FROM m WHERE momentum < 0.9),
da AS (SELECT skill_name, momentum,
              row_number() OVER (ORDER BY momentum, skill_name) AS r FROM m)
SELECT 'rising' AS direction, CAST(r AS INTEGER) AS rank, skill_name, momentum FROM rs
WHERE r <= 8 AND (SELECT least(COUNT(*), 8) FROM rs) >= 3
UNION ALL SELECT 'rising', CAST(r AS INTEGER), skill_name, momentum FROM ra
WHERE r <= 8 AND (SELECT least(COUNT(*), 8) FROM rs) < 3
UNION ALL SELECT 'declining', CAST(r AS INTEGER), skill_name, momentum FROM ds
WHERE r <= 8 AND (SELECT least(COUNT(*), 8) FROM ds) >= 3
UNION ALL SELECT 'declining', CAST(r AS INTEGER), skill_name, momentum FROM da
WHERE r <= 8 AND (SELECT least(COUNT(*), 8) FROM ds) < 3
"""

SKILL_PAIRS_SQL = """
WITH live AS (SELECT job_id FROM job_postings WHERE is_active AND source_platform <> 'seed'),
s AS (SELECT DISTINCT job_id, skill_name FROM job_skills JOIN live USING (job_id)),
n AS (SELECT skill_name, count(*) AS c FROM s GROUP BY 1),
b AS (SELECT x.skill_name AS skill_a, y.skill_name AS skill_b, count(*) AS c
      FROM s x JOIN s y ON x.job_id = y.job_id AND x.skill_name < y.skill_name GROUP BY ALL)
SELECT skill_a, skill_b, na.c AS postings_a, nb.c AS postings_b, b.c AS postings_both,
       b.c * (SELECT count(*) FROM live) / (na.c * nb.c) AS lift
FROM b JOIN n na ON na.skill_name = skill_a JOIN n nb ON nb.skill_name = skill_b
"""

NEXT_SKILL_TO_LEARN_SQL = """
WITH m AS (SELECT job_id, min(skill_name) AS skill_name FROM job_skills
           WHERE is_required
             AND skill_name NOT IN ('SQL', 'Python', 'AWS', 'Docker', 'Communication')
           GROUP BY 1 HAVING count(DISTINCT skill_name) = 1)
SELECT row_number() OVER (ORDER BY count(*) DESC, skill_name) AS rank, skill_name,
       count(*) AS postings, count(DISTINCT company_id) AS companies
FROM m JOIN job_postings USING (job_id)
WHERE is_active AND source_platform <> 'seed' GROUP BY skill_name
"""
