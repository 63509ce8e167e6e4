"""Postings over time: their versions as boards change them, and the vacancies behind reposts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.text import strip_ws
from hirescope.operators.cleaning import ARRIVAL
from hirescope.operators.common import not_seed

# What makes a version of a posting, in the order of the alphabet.
CONTENT = ("description_raw", "employment_type", "location_raw", "salary_currency", "salary_max",
           "salary_min", "title_raw", "work_modality")


def posting_versions(raw: DataFrame) -> DataFrame:
    """One row for each time a board changed a posting.

    Sightings of a (platform, source id) are read by fetch time, then arrival;
    one whose content differs from the sighting before starts a version, also
    when older content returns. ``valid_to`` is the start of the next version,
    null for the latest; ``changed`` names what differs from the version before.
    Repeated rows count once, and missing values equal each other. Descriptions
    are compared by their SHA-256 and don't travel; both windows share one
    shuffle on the posting.
    """
    rows = raw.withColumn("description_raw", F.sha2("description_raw", 256)).distinct()
    posting = Window.partitionBy("source_platform", "source_id")
    # The other columns only settle ties, so that input order never matters.
    order = ["fetched_at", *ARRIVAL, *CONTENT]
    order += [c for c in raw.columns if c not in (*order, "source_platform", "source_id")]
    seen = posting.orderBy(*order)
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.lag(c).over(seen)), F.lit(c))
                                 for c in CONTENT]), lambda c: c.isNotNull())
    starts = (rows.withColumn("_nth", F.row_number().over(seen))
              .withColumn("_all", F.count(F.lit(1)).over(posting))
              .withColumn("changed", F.when(F.col("_nth") > 1, changed)
                          .otherwise(F.array().cast("array<string>")))
              .where((F.col("_nth") == 1) | (F.size("changed") > 0)))
    by_start = posting.orderBy("_nth")
    following = F.coalesce(F.lead("_nth").over(by_start), F.col("_all") + 1)
    return starts.select(
        "source_platform", "source_id", F.row_number().over(by_start).alias("version"),
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(by_start).alias("valid_to"),
        (following - F.col("_nth")).cast("long").alias("sightings"), "salary_min", "salary_max",
        "changed")


def vacancies_behind_reposts(postings: DataFrame, gap_days: int = 60) -> DataFrame:
    """Vacancies, each of which may have been posted many times.

    Postings of one company, title and city (case and outer spaces aside) belong
    to one vacancy as long as each follows the one before within ``gap_days``.
    Seed rows and postings without company, date or title are left out. Postings
    of equal time are counted together first, so a job that is reposted in bulk
    reaches its window as one row per instant.
    """
    job = ["company_id", "title", "city"]
    moments = (postings.where(not_seed() & F.col("company_id").isNotNull()
                              & F.col("posted_at").isNotNull())
               .select("company_id", F.lower(strip_ws(F.col("title_normalized"))).alias("title"),
                       F.lower(strip_ws(F.coalesce("location_city", F.lit("")))).alias("city"),
                       "posted_at", "source_platform", "is_active")
               .where("title <> ''").groupBy(*job, "posted_at")
               .agg(F.count(F.lit(1)).alias("postings"),
                    F.collect_set("source_platform").alias("boards"),
                    F.coalesce(F.bool_or("is_active"), F.lit(False)).alias("is_open")))
    in_time = Window.partitionBy(*job).orderBy("posted_at")
    gap = F.unix_micros("posted_at") - F.unix_micros(F.lag("posted_at").over(in_time))
    opens = F.coalesce((gap > gap_days * 86_400_000_000).cast("int"), F.lit(1))
    return (moments.withColumn("_opens", opens)
            .withColumn("_vacancy", F.sum("_opens").over(in_time))
            .groupBy(*job, "_vacancy")
            .agg(F.min("posted_at").alias("first_posted_at"),
                 F.max("posted_at").alias("last_posted_at"), F.sum("postings").alias("postings"),
                 F.size(F.array_distinct(F.flatten(F.collect_set("boards")))).cast("long")
                 .alias("boards"), F.bool_or("is_open").alias("is_open")).drop("_vacancy"))


# ---- reference SQL (DuckDB, tables as views under their names) ---------------

POSTING_CHANGE_HISTORY_SQL = """
WITH s AS (SELECT *, row_number() OVER w AS nth, lag(t) OVER w AS before
           FROM (SELECT DISTINCT *, {'description_raw': description_raw,
                   'employment_type': employment_type, 'location_raw': location_raw,
                   'salary_currency': salary_currency, 'salary_max': salary_max,
                   'salary_min': salary_min, 'title_raw': title_raw,
                   'work_modality': work_modality} AS t FROM raw_postings)
           WINDOW w AS (PARTITION BY source_platform, source_id
                        ORDER BY fetched_at NULLS FIRST, feed_rank NULLS FIRST,
                                 request_seq NULLS FIRST, item_pos NULLS FIRST)),
v AS (SELECT *, sum(CASE WHEN nth = 1 OR t IS DISTINCT FROM before THEN 1 ELSE 0 END)
                OVER (PARTITION BY source_platform, source_id ORDER BY nth) AS version FROM s),
g AS (SELECT source_platform, source_id, version, min(nth) AS nth, count(*) AS sightings,
             arg_min(t, nth) AS t, arg_min({'b': before}, nth).b AS b,
             arg_min({'f': fetched_at}, nth).f AS valid_from
      FROM v GROUP BY ALL)
SELECT source_platform, source_id, CAST(version AS INT) AS version, valid_from,
       lead(valid_from) OVER (PARTITION BY source_platform, source_id ORDER BY version) AS valid_to,
       sightings, t.salary_min AS salary_min, t.salary_max AS salary_max,
       CASE WHEN version = 1 THEN [] ELSE list_filter([
         CASE WHEN t.description_raw IS DISTINCT FROM b.description_raw THEN 'description_raw' END,
         CASE WHEN t.employment_type IS DISTINCT FROM b.employment_type THEN 'employment_type' END,
         CASE WHEN t.location_raw IS DISTINCT FROM b.location_raw THEN 'location_raw' END,
         CASE WHEN t.salary_currency IS DISTINCT FROM b.salary_currency THEN 'salary_currency' END,
         CASE WHEN t.salary_max IS DISTINCT FROM b.salary_max THEN 'salary_max' END,
         CASE WHEN t.salary_min IS DISTINCT FROM b.salary_min THEN 'salary_min' END,
         CASE WHEN t.title_raw IS DISTINCT FROM b.title_raw THEN 'title_raw' END,
         CASE WHEN t.work_modality IS DISTINCT FROM b.work_modality THEN 'work_modality' END],
         lambda c: c IS NOT NULL) END AS changed
FROM g
"""

VACANCIES_BEHIND_REPOSTS_SQL = """
WITH p AS (SELECT company_id, lower(trim(title_normalized)) AS title,
                  lower(trim(coalesce(location_city, ''))) AS city, posted_at, source_platform,
                  is_active
           FROM job_postings WHERE source_platform <> 'seed' AND company_id IS NOT NULL
           AND posted_at IS NOT NULL AND trim(title_normalized) <> ''),
o AS (SELECT *, coalesce(epoch_us(posted_at) - epoch_us(lag(posted_at) OVER w)
                         > 60 * 86400000000, true) AS opens
      FROM p WINDOW w AS (PARTITION BY company_id, title, city ORDER BY posted_at)),
v AS (SELECT *, sum(opens::INT) OVER (PARTITION BY company_id, title, city ORDER BY posted_at)
                AS vacancy FROM o)
SELECT company_id, title, city, min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at,
       count(*) AS postings, count(DISTINCT source_platform) AS boards,
       coalesce(bool_or(is_active), false) AS is_open
FROM v GROUP BY company_id, title, city, vacancy
"""
