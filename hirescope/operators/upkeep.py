"""Keeping stored tables current: posting activity, split employers, skill changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.graphs import connected_components
from hirescope.operators.common import DEFAULT_AS_OF, instant_minus
from hirescope.operators.identity import UNKNOWN_EMPLOYERS, folded_name

STALE_DAYS = 30


def posting_activity(postings: DataFrame, raw: DataFrame, as_of=DEFAULT_AS_OF,
                     stale_days: int = STALE_DAYS) -> DataFrame:
    """Postings with ``last_seen_at`` and ``is_active`` brought up to date, and ``change``.

    Every raw row with a posting's platform and source id is a sighting at its
    fetch time, valid or not. A posting not seen for ``stale_days`` before
    ``as_of`` is closed; one seen again since it was last recorded is active.
    ``change`` says closed, reopened or none. Sightings are reduced to the
    latest one per posting before they are joined.
    """
    key = ["source_platform", "source_id"]
    sightings = raw.groupBy(*key).agg(F.max("fetched_at").alias("_sighted"))
    seen = F.greatest("last_seen_at", "_sighted")
    again = F.col("_sighted").isNotNull() & (F.col("last_seen_at").isNull()
                                             | (F.col("_sighted") > F.col("last_seen_at")))
    active = (F.when(seen < instant_minus(as_of, stale_days), False)
              .when(again, True).otherwise(F.col("is_active")))
    change = (F.when(F.col("is_active") & ~F.col("_active"), "closed")
              .when(~F.col("is_active") & F.col("_active"), "reopened").otherwise("none"))
    return (postings.join(sightings, key, "left")
            .withColumns({"_seen": seen, "_active": active})
            .withColumn("change", change)
            .withColumns({"last_seen_at": F.col("_seen"), "is_active": F.col("_active")})
            .select(*postings.columns, "change"))


def employer_groups(companies: DataFrame, materialize: Callable[[DataFrame], DataFrame]
                    ) -> DataFrame:
    """``company_id, survivor_id, status`` of every company.

    Companies that share a folded name or alias, also through others, are one
    employer. With two or more domains among them they are a conflict and stay
    apart; otherwise one survives (with a domain first, then the oldest, then
    the smallest id) and the others are merged into it.
    """
    spellings = F.array_append(F.coalesce("company_aliases", F.array().cast("array<string>")),
                               F.col("company_name"))
    names = (companies.select("company_id", F.explode(spellings).alias("spelling"))
             .select("company_id", folded_name(F.col("spelling")).alias("name"))
             .where(F.col("name").isNotNull() & ~F.col("name").isin(*UNKNOWN_EMPLOYERS)))
    first = names.groupBy("name").agg(F.min("company_id").alias("first_id"))
    edges = names.join(first, "name").where("company_id <> first_id")
    members = connected_components(edges.select("company_id", "first_id"), materialize)
    domain = F.when(F.trim("domain") != "", F.col("domain"))
    grouped = (companies.select("company_id", "created_at", domain.alias("domain"))
               .join(members.withColumnRenamed("node", "company_id"), "company_id", "left")
               .withColumn("component", F.coalesce("component", "company_id")))
    choice = F.struct(F.col("domain").isNull(), F.col("created_at"), F.col("company_id"))
    employers = grouped.groupBy("component").agg(
        F.min_by("company_id", choice).alias("best"),
        (F.min("domain") != F.max("domain")).alias("conflict"))
    conflict = F.coalesce("conflict", F.lit(False))
    return (grouped.join(employers, "component")
            .select("company_id",
                    F.when(conflict, F.col("company_id")).otherwise(F.col("best"))
                    .alias("survivor_id"),
                    F.when(conflict, "conflict")
                    .when(F.col("company_id") == F.col("best"), "kept")
                    .otherwise("merged").alias("status")))


def skill_row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per skill, its (posting, skill) pairs in two versions of the skill rows,
    and how many were added and removed."""
    old = before.select("job_id", "skill_name", F.lit(1).alias("old"), F.lit(0).alias("new"))
    new = after.select("job_id", "skill_name", F.lit(0).alias("old"), F.lit(1).alias("new"))
    pairs = (old.union(new).groupBy("job_id", "skill_name")
             .agg(F.max("old").alias("old"), F.max("new").alias("new")))
    return pairs.groupBy("skill_name").agg(
        F.sum("old").alias("pairs_before"), F.sum("new").alias("pairs_after"),
        F.count_if(F.col("new") > F.col("old")).alias("added"), F.count_if(F.col("old") > F.col("new")).alias("removed"))


# Per table: its row id, the columns that no two rows may share, and the id columns
# that must occur in another table.
INTEGRITY_RULES = {
    "companies": ("company_id", ["domain"], {}),
    "job_postings": ("job_id", ["source_platform", "source_id"], {"company_id": "companies"}),
    "job_skills": ("skill_id", ["job_id", "skill_name"], {"job_id": "job_postings"}),
    "company_signals": ("signal_id", ["company_id", "period", "window_days"],
                        {"company_id": "companies"}),
    "skill_trends": ("trend_id", ["skill_name", "title_family", "location_country", "period",
                                  "window_days"], {}),
}
# Tables in whose keys two nulls are equal; elsewhere a null repeats nothing.
NULLS_REPEAT = ("skill_trends",)


def integrity_violations(read: Callable[[str], DataFrame]) -> DataFrame:
    """``table_name, rule, row_id`` of every row that breaks a rule.

    ``read`` gives a stored table by name. Rule ``unique`` finds all rows of a
    repeated key, rule ``parent`` those whose id the other table lacks. Keys are
    counted before the rows meet the few repeated ones, so a key on very many
    rows is no hot spot.
    """
    found = None
    for name, (row_id, key, parents) in INTEGRITY_RULES.items():
        table = read(name)
        rows = table if name in NULLS_REPEAT else table.dropna(subset=key)
        repeated = rows.groupBy(*key).count().where("count > 1").select(
            *[F.col(k).alias(f"_{k}") for k in key])
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
        broken = [("unique", rows.join(repeated, same, "left_semi"))]
        broken += [("parent", table.where(F.col(column).isNotNull())
                    .join(read(parent).select(column), column, "left_anti"))
                   for column, parent in parents.items()]
        for rule, bad in broken:
            bad = bad.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
                             F.col(row_id).alias("row_id"))
            found = bad if found is None else found.union(bad)
    return found


# ---- reference SQL (DuckDB, tables as views under their names) ---------------

POSTING_ACTIVITY_SQL = """
WITH s AS (SELECT source_platform, source_id, max(fetched_at) AS sighted
           FROM raw_postings GROUP BY ALL),
n AS (SELECT p.job_id, p.is_active AS was, greatest(p.last_seen_at, s.sighted) AS seen,
             s.sighted IS NOT NULL AND (p.last_seen_at IS NULL OR s.sighted > p.last_seen_at)
               AS again
      FROM job_postings p LEFT JOIN s USING (source_platform, source_id)),
a AS (SELECT *, CASE WHEN seen < TIMESTAMP '2026-06-01 00:00:00' THEN false
                     WHEN again THEN true ELSE was END AS now FROM n)
SELECT job_id, seen AS last_seen_at, now AS is_active,
       CASE WHEN was AND NOT now THEN 'closed' WHEN now AND NOT was THEN 'reopened'
            ELSE 'none' END AS change
FROM a
"""

EMPLOYER_GROUPS_SQL = """
WITH RECURSIVE names AS (
  SELECT DISTINCT company_id, lower(trim(x)) AS name
  FROM (SELECT company_id, unnest(list_append(company_aliases, company_name)) AS x FROM companies)
  WHERE x IS NOT NULL AND lower(trim(x)) NOT IN ('', 'unknown')),
reach AS (
  SELECT company_id, company_id AS other FROM companies
  UNION
  SELECT r.company_id, b.company_id FROM reach r JOIN names a ON a.company_id = r.other
  JOIN names b ON b.name = a.name),
c AS (SELECT company_id, created_at, CASE WHEN trim(domain) <> '' THEN domain END AS domain
      FROM companies),
g AS (SELECT r.company_id, count(DISTINCT c.domain) AS domains,
             arg_min(c.company_id, (c.domain IS NULL, c.created_at, c.company_id)) AS best
      FROM reach r JOIN c ON c.company_id = r.other GROUP BY 1),
p AS (SELECT company_id, count(*) AS n FROM job_postings GROUP BY 1)
SELECT g.company_id, CASE WHEN domains > 1 THEN g.company_id ELSE best END AS survivor_id,
       CASE WHEN domains > 1 THEN 'conflict' WHEN best = g.company_id THEN 'kept'
            ELSE 'merged' END AS status, coalesce(p.n, 0) AS postings
FROM g LEFT JOIN p USING (company_id)
"""

CHECK_TABLE_INTEGRITY_SQL = """
SELECT 'companies' AS table_name, 'unique' AS rule, (SELECT count(*) FROM companies) AS rows_checked,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM companies
        GROUP BY domain
        HAVING count(*) > 1 AND domain IS NOT NULL)) AS violations
UNION ALL
SELECT 'job_postings' AS table_name, 'unique' AS rule, (SELECT count(*) FROM job_postings) AS rows_checked,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM job_postings
        GROUP BY source_platform, source_id
        HAVING count(*) > 1 AND source_platform IS NOT NULL AND source_id IS NOT NULL)) AS violations
UNION ALL
SELECT 'job_postings', 'parent', count(*),
       count(*) FILTER (WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM companies))
FROM job_postings
UNION ALL
SELECT 'job_skills' AS table_name, 'unique' AS rule, (SELECT count(*) FROM job_skills) AS rows_checked,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM job_skills
        GROUP BY job_id, skill_name
        HAVING count(*) > 1 AND job_id IS NOT NULL AND skill_name IS NOT NULL)) AS violations
UNION ALL
SELECT 'job_skills', 'parent', count(*),
       count(*) FILTER (WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM job_postings))
FROM job_skills
UNION ALL
SELECT 'company_signals' AS table_name, 'unique' AS rule, (SELECT count(*) FROM company_signals) AS rows_checked,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM company_signals
        GROUP BY company_id, period, window_days
        HAVING count(*) > 1 AND company_id IS NOT NULL AND period IS NOT NULL AND window_days IS NOT NULL)) AS violations
UNION ALL
SELECT 'company_signals', 'parent', count(*),
       count(*) FILTER (WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM companies))
FROM company_signals
UNION ALL
SELECT 'skill_trends' AS table_name, 'unique' AS rule, (SELECT count(*) FROM skill_trends) AS rows_checked,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM skill_trends
        GROUP BY skill_name, title_family, location_country, period, window_days
        HAVING count(*) > 1)) AS violations
"""
