"""How long postings stay open, with those still open counted as far as they have come."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.operators.common import not_seed

DAY_MICROS = 86_400_000_000


def posting_lifetimes(postings: DataFrame) -> DataFrame:
    """Share of each family's postings still open after each day that closed some.

    A posting's age is the full days from ``posted_at`` to ``last_seen_at``; an
    inactive one closed at that age, an active one has only reached it. Leaving
    the latter out would make jobs look quicker to fill than they are, so the
    share is estimated day by day from the postings that got so far
    (Kaplan-Meier). Postings are first counted per family and age, so a family's
    windows run over days, not postings.
    """
    micros = F.unix_micros("last_seen_at") - F.unix_micros("posted_at")
    ages = (postings.where(not_seed() & (micros >= 0))
            .select("title_family", F.floor(micros / DAY_MICROS).cast("int").alias("day"),
                    (~F.col("is_active")).cast("long").alias("closed"))
            .groupBy("title_family", "day")
            .agg(F.count(F.lit(1)).alias("postings"), F.sum("closed").alias("closed")))
    family = Window.partitionBy("title_family")
    reached = F.sum("postings").over(family.orderBy(F.desc("day")))
    stays = 1 - F.col("closed") / F.col("at_risk")
    return (ages.withColumn("at_risk", reached).where("closed > 0")
            .withColumn("open_share", F.product(stays).over(family.orderBy("day")))
            .select("title_family", "day", "at_risk", "closed", "open_share"))


# ---- reference SQL (DuckDB, tables as views under their names) ---------------

POSTING_LIFETIMES_SQL = """
WITH p AS (SELECT title_family, is_active,
                  CAST((epoch_us(last_seen_at) - epoch_us(posted_at)) // 86400000000 AS INT) AS age
           FROM job_postings WHERE source_platform <> 'seed' AND last_seen_at >= posted_at),
d AS (SELECT title_family, age AS day, count(*) AS closed FROM p WHERE NOT is_active GROUP BY ALL),
r AS (SELECT d.title_family, d.day, count(*) AS at_risk, any_value(d.closed) AS closed
      FROM d JOIN p ON p.title_family IS NOT DISTINCT FROM d.title_family AND p.age >= d.day
      GROUP BY ALL)
SELECT title_family, day, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY title_family ORDER BY day) AS open_share
FROM r
"""
