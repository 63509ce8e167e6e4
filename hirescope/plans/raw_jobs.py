"""Jobs over landed raw postings: cleaning views, identity and ingestion.

Each function takes ``(spark, tables_dir)`` and applies one step of the
ingestion path to the folder's ``raw_postings`` (or stored tables), returning
the step's result keyed by arrival ``(feed_rank, request_seq, item_pos)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators import cleaning as CL
from hirescope.operators import identity as I
from hirescope.operators.cleaning import ARRIVAL
from hirescope.operators.common import DEFAULT_AS_OF
from hirescope.plans import ingest as G
from hirescope.plans.store import TableStore
from hirescope.sources.tables import Tables


def clean_descriptions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Tables(spark, tables_dir).raw_postings
    return CL.clean_descriptions(raw, "entities").select(*ARRIVAL, "description_cleaned")


def normalize_posted_at_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Tables(spark, tables_dir).raw_postings
    return CL.normalize_posted_at(raw).select(*ARRIVAL, "posted_at")


def sanitize_salaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Tables(spark, tables_dir).raw_postings
    return CL.sanitize_salaries(raw).select(*ARRIVAL, "salary_min", "salary_max", "salary_source")


def resolve_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return CL.resolve_country(t.raw_postings, t.location_hints).select(*ARRIVAL, "location_country")


def classify_work_modality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Tables(spark, tables_dir).raw_postings
    return CL.classify_work_modality(raw).select(*ARRIVAL, "work_modality")


def validate_postings(store: TableStore, raw: DataFrame, as_of=DEFAULT_AS_OF
                      ) -> tuple[DataFrame, DataFrame]:
    """Quarantine the rejects of ``raw`` with their reasons.

    Returns the verdict on every row, and the valid rows with defaults applied
    for the next step.
    """
    checked = CL.validate_postings(raw)
    G.quarantine(store, checked.where(~F.col("is_valid")).drop("is_valid"), as_of)
    verdicts = checked.select(*ARRIVAL, "source_platform", "source_id", "is_valid", "reasons")
    return verdicts, checked.where("is_valid").drop("is_valid", "reasons")


def validate_postings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = G.new_store(spark, tables_dir, "validate")
    return validate_postings(store, store.read("raw_postings"))[0]


def dedup_within_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.dedup_within_feed(Tables(spark, tables_dir).raw_postings)


def drop_known_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return (I.drop_known_keys(t.raw_postings, t.job_postings)
            .select(*ARRIVAL, "source_platform", "source_id"))


def resolve_companies(store: TableStore, raw: DataFrame) -> DataFrame:
    """Employer of every raw posting; employers not stored yet go to the
    store's ``new_companies`` table with their first spelling."""
    rows, new = I.resolve_companies(raw, store.read("companies"), store.read("curated_companies"))
    store.append_new("new_companies", new, ["company_id"])
    return rows.select(*ARRIVAL, "company_id", "resolved_by")


def resolve_companies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = G.new_store(spark, tables_dir, "resolve")
    return resolve_companies(store, store.read("raw_postings"))


def fingerprint_postings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    postings = Tables(spark, tables_dir).job_postings
    return I.fingerprint_postings(postings.drop("content_hash")).select("job_id", "content_hash")


def bootstrap_companies(store: TableStore, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Append the curated employers that are not stored yet, and return them."""
    new = store.stage(I.bootstrap_companies(store.read("curated_companies"),
                                            store.read("companies")))
    store.append("companies", G.curated_rows(new, as_of))
    return new


def bootstrap_companies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bootstrap_companies(G.new_store(spark, tables_dir, "bootstrap"))


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    candidates, _rejected, _new = G.prepare(t.raw_postings, t.job_postings, t.companies,
                                            t.curated_companies, t.title_rules)
    return I.dedup_postings(candidates, t.job_postings)


def dedup_postings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kept(spark, tables_dir).select(*ARRIVAL, "source_platform", "source_id")


def append_new_postings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the folder's raw postings into a copy of its tables and return
    the posting rows that were appended (companies, skills and postings are
    written in that order)."""
    t = Tables(spark, tables_dir)
    store = G.new_store(spark, tables_dir, "append-new")
    rows = G.ingest(t.raw_postings, store, DEFAULT_AS_OF).postings
    return rows.select("job_id", "source_platform", "source_id", "title_raw", "title_normalized",
                       "title_family", "company_id", "seniority_level", "posted_at",
                       "ingested_at", "is_active", "dataset_version")


def ingest_raw_postings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.ingest_raw_postings(spark, tables_dir)
