"""Batch ingestion of raw postings into the stored tables.

Steps, in order, for one batch:

1. validate (rejects go to the ``quarantine`` table with their reasons);
2. drop rows whose key is already stored;
3. resolve employers (curated domain, folded name, or a new company);
4. clean titles, classify family, infer seniority, fall back to the fetch
   time for missing dates, fingerprint;
5. first-come deduplication against stored rows and the batch itself;
6. extract and label skills of the kept rows only (filter before costly work);
7. write companies, then skills, then postings, each insert-if-absent.

The kept rows are materialized once before the writes, so every write reads
the same decision, and a retry after a failure completes a partial batch
without duplicates. Re-running the same input inserts nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.text import clean_html, clean_title
from hirescope.operators import cleaning as CL
from hirescope.operators import enrichment as E
from hirescope.operators import identity as I
from hirescope.operators.cleaning import ARRIVAL
from hirescope.operators.common import DEFAULT_AS_OF, ts_lit
from hirescope.plans.store import TableStore, holding
from hirescope.session import new_work_dir
from hirescope.sources.tables import Tables

DATASET_VERSION = "1.0.0"


def prepare(raw: DataFrame, postings: DataFrame, companies: DataFrame, curated: DataFrame,
            title_rules: DataFrame, arrival=tuple(ARRIVAL)) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Steps 1-4: ``(candidates, rejected, new_companies)``.

    ``candidates`` carries every valid, not-yet-stored row with company,
    title fields, date and content hash.
    """
    valid, rejected = CL.split_valid(raw)
    candidates = enrich_valid(valid, postings, companies, curated, title_rules, arrival)
    return candidates, rejected, I.new_companies(candidates, arrival)


def enrich_valid(valid: DataFrame, postings: DataFrame, companies: DataFrame,
                 curated: DataFrame, title_rules: DataFrame, arrival=tuple(ARRIVAL)) -> DataFrame:
    """Steps 2-4 on validated rows: unknown keys only, employer, title fields,
    date fallback and content hash."""
    fresh = I.drop_known_keys(valid, postings)
    resolved, _new = I.resolve_companies(fresh, companies, curated, arrival)
    return (resolved
                .withColumn("title_normalized", clean_title(F.col("title_raw")))
                .withColumn("title_family", E.title_family_column(title_rules))
                .withColumn("seniority_level", E.seniority_column(title_rules))
                .transform(CL.normalize_posted_at)
                .transform(I.fingerprint_postings))


def posting_rows(kept: DataFrame, as_of) -> DataFrame:
    """Kept candidates as stored posting rows with the insert defaults."""
    now = ts_lit(as_of)
    return kept.select(
        I.job_id_for(F.col("source_platform"), F.col("source_id")).alias("job_id"),
        "source_id", "source_platform", "source_url", "title_raw", "title_normalized",
        "title_family", "company_id", "location_raw", "location_city", "location_country",
        F.lit(None).cast("string").alias("location_region"), "work_modality", "employment_type",
        "seniority_level", "description_raw",
        clean_html(F.col("description_raw"), "entities").alias("description_cleaned"),
        "salary_min", "salary_max", "salary_currency", "salary_source", "posted_at",
        now.alias("ingested_at"), now.alias("last_seen_at"), F.lit(True).alias("is_active"),
        F.lit(False).alias("is_deduplicated"), "content_hash",
        F.lit(DATASET_VERSION).alias("dataset_version"))


def skill_rows(postings: DataFrame, skill_aliases: DataFrame) -> DataFrame:
    """Labelled skills of postings as stored skill rows."""
    found = E.skill_matches(postings.select("job_id", "description_raw"), skill_aliases)
    return found.select(
        F.md5(F.concat_ws("|", "job_id", "skill_name")).alias("skill_id"), "job_id",
        "skill_name", "skill_category", "skill_raw", "is_required",
        F.lit("rule_based").alias("extraction_method"), "confidence_score")


def company_rows(new_companies: DataFrame, as_of) -> DataFrame:
    now = ts_lit(as_of)
    return new_companies.select(
        "company_id", "company_name", F.array().cast("array<string>").alias("company_aliases"),
        F.lit(None).cast("string").alias("domain"), F.lit(None).cast("string").alias("industry"),
        F.lit(None).cast("string").alias("company_stage"),
        F.lit(None).cast("string").alias("employee_count_range"),
        F.lit(None).cast("string").alias("hq_country"),
        F.lit(None).cast("string").alias("crunchbase_id"),
        now.alias("created_at"), now.alias("updated_at"))


def curated_rows(new: DataFrame, as_of) -> DataFrame:
    """Curated employers as stored company rows."""
    now = ts_lit(as_of)
    return new.select(
        "company_id", "company_name", F.array().cast("array<string>").alias("company_aliases"),
        "domain", "industry", "company_stage", "employee_count_range", "hq_country",
        F.lit(None).cast("string").alias("crunchbase_id"),
        now.alias("created_at"), now.alias("updated_at"))


def quarantine(store: TableStore, rejected: DataFrame, as_of, arrival=tuple(ARRIVAL)) -> None:
    """Keep rejected rows with their reasons; rows that are there already stay as they are."""
    store.append_new("quarantine", rejected.withColumn("quarantined_at", ts_lit(as_of)),
                     [*arrival])


@dataclass
class IngestResult:
    """What one ingestion run did: its statistics (one row per platform plus
    ``ALL``), the posting and skill rows it appended, and its rejects."""
    statistics: DataFrame
    postings: DataFrame
    skills: DataFrame
    rejected: DataFrame


def ingest_batch(raw: DataFrame, store: TableStore, as_of=DEFAULT_AS_OF,
                 arrival=tuple(ARRIVAL),
                 record: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Ingest one batch of raw postings into ``store``; returns statistics.

    One row per source_platform of the input plus ``ALL``: processed,
    rejected, inserted, skipped (processed - rejected - inserted) and skills.
    """
    return ingest(raw, store, as_of, arrival, record).statistics


def ingest(raw: DataFrame, store: TableStore, as_of=DEFAULT_AS_OF, arrival=tuple(ARRIVAL),
           record: Callable[[DataFrame], None] | None = None) -> IngestResult:
    """Ingest one batch of raw postings into ``store`` (see the module notes).

    ``record`` is given the statistics before the first posting is written. A run
    that stops at any point and starts again therefore records the same: either
    nothing was stored yet, or the first record stands.
    """
    postings, companies = store.read("job_postings"), store.read("companies")
    curated, rules = store.read("curated_companies"), store.read("title_rules")
    # bootstrap_companies already leaves out domains that are stored
    store.append("companies", curated_rows(I.bootstrap_companies(curated, companies), as_of))
    companies = store.read("companies")
    checked = CL.validate_postings(raw)
    valid = checked.where(F.col("is_valid")).drop("reasons", "is_valid")
    rejected = checked.where(~F.col("is_valid")).drop("is_valid")
    # A small batch reads only the stored files that can hold its keys or hashes.
    candidates = store.stage(enrich_valid(valid, holding(postings, valid, "source_id"), companies,
                                          curated, rules, arrival))
    new_companies = I.new_companies(candidates, arrival)
    quarantine(store, rejected, as_of, arrival)
    kept = store.stage(I.dedup_postings(
        candidates, holding(postings, candidates, "content_hash"), arrival, store.stage))
    new_rows = posting_rows(kept, as_of)
    skills = store.stage(skill_rows(new_rows, store.read("skill_aliases")))
    statistics = store.stage(_statistics(checked, rejected, kept, skills, new_rows))
    if record:
        record(statistics)
    # New employers are names no stored company has, and kept postings have
    # keys the store lacks (deduplication checked both against the store as
    # this run read it), so both are plain appends; a retry recomputes them
    # from the store it finds. Skills are checked by key, since a retry after
    # they were written but before the postings were would produce them again.
    store.append("companies", company_rows(new_companies, as_of))
    store.append_new("job_skills", skills)
    store.append("job_postings", new_rows)
    return IngestResult(statistics, new_rows, skills, rejected)


def _statistics(raw: DataFrame, rejected: DataFrame, kept: DataFrame,
                skills: DataFrame, new_rows: DataFrame) -> DataFrame:
    skills_per = (skills.join(new_rows.select("job_id", "source_platform"), "job_id")
                  .groupBy("source_platform").agg(F.count(F.lit(1)).alias("skills")))
    def per(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("source_platform").agg(F.count(F.lit(1)).alias(name))
    stats = (per(raw, "processed")
             .join(per(rejected, "rejected"), "source_platform", "left")
             .join(per(kept, "inserted"), "source_platform", "left")
             .join(skills_per, "source_platform", "left")
             .fillna(0, ["rejected", "inserted", "skills"]))
    total = stats.agg(*[F.sum(c).alias(c) for c in ["processed", "rejected", "inserted", "skills"]])
    total = total.select(F.lit("ALL").alias("source_platform"), "*").fillna(0)
    both = stats.unionByName(total)
    return both.select(
        "source_platform", *[F.col(c).cast("long").alias(c) for c in
                             ["processed", "rejected", "inserted"]],
        (F.col("processed") - F.col("rejected") - F.col("inserted")).cast("long").alias("skipped"),
        F.col("skills").cast("long").alias("skills"))


def new_store(spark: SparkSession, tables_dir: str, purpose: str,
              tables: tuple[str, ...] = ()) -> TableStore:
    """A fresh warehouse under the checkpoint root that builds on ``tables_dir``.

    Only ``tables``, of which a job rewrites partitions, are copied; all others
    are read in place, and appended rows are kept in the new warehouse."""
    return TableStore.seeded_from(spark, tables_dir, new_work_dir(spark, purpose), tables)


def ingest_raw_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every raw posting of ``tables_dir`` into a copy of its stored
    tables and report per-platform statistics."""
    store = new_store(spark, tables_dir, "ingest-raw")
    return ingest_batch(Tables(spark, tables_dir).raw_postings, store)
