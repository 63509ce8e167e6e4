"""Jobs that keep stored tables current, each writing the next version of what it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators import histories as H
from hirescope.operators import salaries as S
from hirescope.operators import upkeep as U
from hirescope.operators.common import DEFAULT_AS_OF
from hirescope.operators.enrichment import LABEL_SKILL_REQUIREMENTS_SQL
from hirescope.operators.identity import fingerprint_postings
from hirescope.plans.ingest import new_store, skill_rows
from hirescope.plans.store import TableStore


def refresh_posting_activity(store: TableStore, raw: DataFrame, as_of=DEFAULT_AS_OF,
                             stale_days: int = U.STALE_DAYS) -> DataFrame:
    """Write postings with their activity as of the latest sightings; report each change."""
    current = store.stage(
        U.posting_activity(store.read("job_postings"), raw, as_of, stale_days))
    store.write_version("job_postings", current.drop("change"))
    return current.select("job_id", "last_seen_at", "is_active", "change")


def consolidate_companies(store: TableStore) -> DataFrame:
    """Merge employers stored under several spellings; report where each company went.

    Postings of merged companies move to the survivor, with a new content hash;
    the survivor takes their names as aliases; merged companies and their
    stored signals are left out of the new tables. Postings are counted per
    company before the names are joined, and the few merged ids are all that
    the posting table meets, so an employer with very many postings stays spread.
    """
    companies, postings = store.read("companies"), store.read("job_postings")
    groups = store.stage(U.employer_groups(companies, store.stage))
    counts = postings.groupBy("company_id").agg(F.count(F.lit(1)).alias("postings"))
    report = store.stage(groups.join(counts, "company_id", "left")
                         .fillna(0, ["postings"]))
    merged = groups.where("status = 'merged'").select("company_id", "survivor_id")

    moved = postings.join(merged, "company_id", "left").withColumn(
        "company_id", F.coalesce("survivor_id", "company_id"))
    new_hash = fingerprint_postings(moved.withColumn("_stored", F.col("content_hash")))
    store.write_version("job_postings", new_hash.withColumn(
        "content_hash", F.when(F.col("survivor_id").isNotNull(), F.col("content_hash"))
        .otherwise(F.col("_stored"))).select(*postings.columns))

    no_names = F.array().cast("array<string>")
    spellings = (companies.join(merged, "company_id")
                 .select("survivor_id", F.explode(F.array_append(
                     F.coalesce("company_aliases", no_names), F.col("company_name"))).alias("name"))
                 .groupBy(F.col("survivor_id").alias("company_id"))
                 .agg(F.array_sort(F.collect_set("name")).alias("_names")))
    kept = (companies.join(merged, "company_id", "left_anti")
            .join(spellings, "company_id", "left")
            .withColumn("company_aliases", F.when(
                F.col("_names").isNotNull(),
                F.array_union(F.coalesce("company_aliases", no_names), F.col("_names")))
                .otherwise(F.col("company_aliases"))))
    store.write_version("companies", kept.select(*companies.columns))
    signals = store.read("company_signals")
    store.write_version("company_signals", signals.join(merged, "company_id", "left_anti")
                        .select(*signals.columns))
    return report


def rebuild_job_skills(store: TableStore) -> DataFrame:
    """Extract the skills of all postings again with the current taxonomy.

    Rule-based rows are replaced; rows from a model or entered by hand stay and
    take precedence over a new row of the same posting and skill.
    """
    stored = store.read("job_skills")
    kept = stored.where(~F.col("extraction_method").eqNullSafe("rule_based"))
    found = skill_rows(store.read("job_postings"), store.read("skill_aliases"))
    fresh = found.join(kept.select("job_id", "skill_name"), ["job_id", "skill_name"], "left_anti")
    store.write_version("job_skills", kept.unionByName(fresh.select(*stored.columns)))
    return U.skill_row_changes(stored, store.read("job_skills"))


def check_table_integrity(store: TableStore) -> DataFrame:
    """Count the rows that break each key or reference, and keep their ids.

    The ids go to the store's ``integrity_violations``, one row per broken rule,
    with the time of the check.
    """
    broken = store.stage(U.integrity_violations(store.read))
    store.append("integrity_violations", broken.withColumn("checked_at", F.current_timestamp()))
    counts = broken.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
    checked = None
    for name, (_, _, parents) in U.INTEGRITY_RULES.items():
        rules = F.array(F.lit("unique"), *[F.lit("parent") for _ in parents])
        rows = (store.read(name).agg(F.count(F.lit(1)).alias("rows_checked"))
                .select(F.lit(name).alias("table_name"), F.explode(rules).alias("rule"),
                        "rows_checked"))
        checked = rows if checked is None else checked.union(rows)
    return checked.join(counts, ["table_name", "rule"], "left").fillna(0, ["violations"])


def infer_missing_salaries(store: TableStore) -> DataFrame:
    """Write estimated salaries, marked as inferred, to the stored postings; report each.

    Estimates are no peers of later ones, and a posting with one is no target
    any more, so a second run adds none.
    """
    postings = store.read("job_postings")
    found = store.stage(S.infer_missing_salaries(postings))
    estimated = F.col("level").isNotNull()
    written = {f"salary_{b}": F.coalesce(f"salary_{b}", F.when(estimated, F.col(f"estimated_{b}")))
               for b in ("min", "max")}
    written["salary_source"] = F.when(estimated, "inferred").otherwise(F.col("salary_source"))
    store.write_version("job_postings", found.withColumns(written).select(*postings.columns))
    return found.where("is_target").select(
        "job_id", "level", "peers", F.col("estimated_min").alias("salary_min"),
        F.col("estimated_max").alias("salary_max"))


def posting_change_history(store: TableStore, raw: DataFrame) -> DataFrame:
    """Add the versions of sighted postings that ``posting_versions`` lacks; return all.

    The stored rows say when a version began and what changed; its end is the
    start of the next one.
    """
    versions = store.stage(H.posting_versions(raw))
    identity = F.sha2(F.to_json(F.struct("source_platform", "source_id", "version")), 256)
    store.append_new("posting_versions", versions.drop("valid_to", "sightings")
                     .withColumn("version_id", identity), ["version_id"])
    return versions


# ---- jobs over a folder -------------------------------------------------------

def refresh_posting_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sightings of the folder's raw postings applied to its stored postings."""
    store = new_store(spark, tables_dir, "activity")
    return refresh_posting_activity(store, store.read("raw_postings"))


def consolidate_companies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split employers of the folder merged."""
    return consolidate_companies(new_store(spark, tables_dir, "employers"))


def rebuild_job_skills_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skills of the folder's postings extracted again, with the changes per skill."""
    return rebuild_job_skills(new_store(spark, tables_dir, "skills"))


def check_table_integrity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and references of the folder's tables."""
    return check_table_integrity(new_store(spark, tables_dir, "integrity"))


def infer_missing_salaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates for the folder's postings without a salary."""
    return infer_missing_salaries(new_store(spark, tables_dir, "salaries"))


def posting_change_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of all postings that the folder's raw postings show."""
    store = new_store(spark, tables_dir, "versions")
    return posting_change_history(store, store.read("raw_postings"))


# ---- reference SQL (DuckDB, tables as views under their names) ---------------

REBUILD_JOB_SKILLS_SQL = f"""
WITH found AS ({LABEL_SKILL_REQUIREMENTS_SQL}),
old AS (SELECT DISTINCT job_id, skill_name FROM job_skills),
new AS (SELECT job_id, skill_name FROM job_skills WHERE extraction_method <> 'rule_based'
        UNION SELECT job_id, skill_name FROM found)
SELECT coalesce(o.skill_name, n.skill_name) AS skill_name, count(o.job_id) AS pairs_before,
       count(n.job_id) AS pairs_after, count(*) FILTER (WHERE o.job_id IS NULL) AS added,
       count(*) FILTER (WHERE n.job_id IS NULL) AS removed
FROM old o FULL JOIN new n ON n.job_id = o.job_id AND n.skill_name = o.skill_name
GROUP BY 1
"""
