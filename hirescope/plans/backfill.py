"""Relabel role families with a caller-supplied title classifier.

Postings of real feeds whose family is NULL or 'Other' are relabelled: their
distinct titles (the normalized title, else the raw one) go through the
classifier in Arrow batches with ``mapInPandas``, so each distinct title is
classified once however many postings share it. Labels outside the family
list, missing labels and failed batches become 'Other'. The new labels are
joined back, only the posting months holding relabelled rows are rewritten
(through a staged copy, as a dynamic partition overwrite), and the labels are
tallied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.rules import family_rules
from hirescope.operators.common import not_seed
from hirescope.plans.ingest import new_store
from hirescope.plans.store import TableStore

# Families a classifier may return.
FAMILIES = ("Data Engineering", "Data Science", "ML Engineering", "Software Engineering",
            "Product Management", "Design", "Marketing", "Operations", "Sales", "Finance",
            "HR", "Other")

TitleClassifier = Callable[[list[str]], list[str]]


def _classify_partitions(classifier: TitleClassifier, batch_size: int):
    allowed = set(FAMILIES)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            titles = frame["title"].tolist()
            labels: list[str] = []
            for start in range(0, len(titles), batch_size):
                chunk = titles[start:start + batch_size]
                try:
                    got = list(classifier(chunk))
                except Exception:
                    got = []
                got = (got + [None] * len(chunk))[:len(chunk)]
                labels.extend(g if g in allowed else "Other" for g in got)
            yield pd.DataFrame({"title": titles, "label": labels})
    return run


# Tasks that call the classifier side by side.
CLASSIFIER_TASKS = 32


def relabel_families(postings: DataFrame, classifier: TitleClassifier, batch_size: int = 25,
                     limit: int = 0) -> DataFrame:
    """(job_id, new title_family) for the postings to relabel.

    With ``limit`` > 0 only the newest-ingested ``limit`` candidates are taken.
    """
    fam = F.col("title_family")
    cand = (postings.where(not_seed() & (fam.isNull() | (fam == "Other")))
            .select("job_id", "ingested_at",
                    F.coalesce(F.nullif("title_normalized", F.lit("")), F.col("title_raw"))
                    .alias("title")))
    if limit > 0:
        cand = cand.orderBy(F.col("ingested_at").desc_nulls_last(), "job_id").limit(limit)
    # An explicit count: adaptive execution would merge the few distinct titles
    # into one task, which would then make every classifier call.
    titles = (cand.select("title").where(F.col("title").isNotNull()).distinct()
              .repartition(CLASSIFIER_TASKS, "title"))
    labels = titles.mapInPandas(_classify_partitions(classifier, batch_size),
                                "title string, label string")
    return (cand.join(labels, "title", "left")
            .select("job_id", F.coalesce("label", F.lit("Other")).alias("title_family")))


def backfill_title_families(store: TableStore, classifier: TitleClassifier,
                            batch_size: int = 25, limit: int = 0,
                            dry_run: bool = False) -> DataFrame:
    """Relabel, rewrite the posting table (unless ``dry_run``) and return the
    tally ``(title_family, postings)`` of the new labels."""
    postings = store.read("job_postings")
    new = store.stage(relabel_families(postings, classifier, batch_size, limit)
                      .join(postings.select("job_id", "posted_month"), "job_id"))
    if not dry_run:
        months = new.select("posted_month").distinct()
        affected = postings.join(months, postings["posted_month"].eqNullSafe(
            months["posted_month"]), "left_semi")
        updated = (affected.join(new.select("job_id", F.col("title_family").alias("_new")),
                                 "job_id", "left")
                   .withColumn("title_family", F.coalesce("_new", "title_family"))
                   .select(*postings.columns))
        store.replace_partition("job_postings", updated)
    return new.groupBy("title_family").agg(F.count(F.lit(1)).alias("postings"))


def keyword_classifier(rules: list[tuple[str, str]]) -> TitleClassifier:
    """A deterministic stand-in classifier: first family whose keyword occurs
    in the lower-cased title, else 'Other'."""
    def classify(titles: list[str]) -> list[str]:
        out = []
        for t in titles:
            low = (t or "").lower()
            out.append(next((label for kw, label in rules if kw in low), "Other"))
        return out
    return classify


def backfill_title_families_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relabel a copy of the folder's postings with the keyword classifier."""
    store = new_store(spark, tables_dir, "backfill", ("job_postings", "title_rules"))
    classifier = keyword_classifier(family_rules(store.read("title_rules")))
    return store.stage(backfill_title_families(store, classifier))
