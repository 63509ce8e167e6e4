"""Entity resolution and deduplication.

Arrival order - ``struct(feed_rank, request_seq, item_pos)`` by default -
replaces the sequential "first come, first kept" of a one-record-at-a-time
loader. Every decision below is a grouped aggregate or a join on keys, so
hot employers or repeated keys are partially aggregated before a shuffle and
joins on unique keys stay balanced.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from hirescope.functions.graphs import connected_components
from hirescope.functions.text import strip_ws
from hirescope.operators.cleaning import ARRIVAL

# Employer names that mean "no known employer" once folded.
UNKNOWN_EMPLOYERS = ("", "unknown")
# Date used in the fingerprint when a posting has no date.
UNDATED = "2026-01-01"
# Deduplication rounds between two looks for long chains of undecided rows.
ROUNDS = 3
# Most connected rows that one task decides in order.
CHAIN_ROWS = 50_000


def arrival_col(order: list[str] | tuple[str, ...] = tuple(ARRIVAL)) -> Column:
    return F.struct(*[F.col(c) for c in order])


def job_id_for(platform: Column, source_id: Column) -> Column:
    """Deterministic posting id from the natural key."""
    return F.md5(F.concat_ws("|", platform, source_id))


def company_id_for_domain(domain: Column) -> Column:
    return F.md5(F.concat(F.lit("domain|"), domain))


def company_id_for_name(folded: Column) -> Column:
    return F.md5(F.concat(F.lit("name|"), folded))


def folded_name(name: Column) -> Column:
    """Lower-cased name with outer whitespace trimmed."""
    return F.lower(strip_ws(name))


def dedup_within_feed(raw: DataFrame) -> DataFrame:
    """First item per (platform, source id) within each request: one row per
    kept (feed_rank, request_seq, item_pos)."""
    return (raw.groupBy("feed_rank", "request_seq", "source_platform", "source_id")
            .agg(F.min("item_pos").alias("item_pos"))
            .select(*ARRIVAL, "source_platform", "source_id"))


def without_stored(rows: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` whose ``key`` does not occur in ``stored`` (a left anti-join).

    Semi-join reduction: the stored keys are first narrowed to those the
    incoming rows mention. When the incoming batch is small, adaptive
    execution broadcasts its keys, so the stored table is only scanned, never
    shuffled; the anti-join then runs against that small set.
    """
    wanted = rows.select(*key).where(
        F.greatest(*[F.col(k).isNotNull() for k in key]) if len(key) > 1
        else F.col(key[0]).isNotNull()).distinct()
    known = stored.select(*key).join(wanted, key, "left_semi")
    return rows.join(known, key, "left_anti")


def drop_known_keys(raw: DataFrame, postings: DataFrame) -> DataFrame:
    """Rows whose (platform, source id) is not stored; NULL ids stay."""
    return without_stored(raw, postings, ["source_platform", "source_id"])


def bootstrap_companies(curated: DataFrame, companies: DataFrame) -> DataFrame:
    """Curated employers whose domain is not stored yet, with ids derived
    from the domain alone (a re-run gives the same ids)."""
    stored = companies.where(F.col("domain").isNotNull()).select("domain")
    fresh = (curated.where(F.col("domain").isNotNull())
             .dropDuplicates(["domain"])
             .join(stored, "domain", "left_anti"))
    return fresh.select(company_id_for_domain(F.col("domain")).alias("company_id"),
                        "company_name", "domain", "industry", "company_stage",
                        "employee_count_range",
                        F.coalesce("hq_country", F.lit("US")).alias("hq_country"))


def resolve_companies(raw: DataFrame, companies: DataFrame, curated: DataFrame,
                      arrival: list[str] | tuple[str, ...] = tuple(ARRIVAL)
                      ) -> tuple[DataFrame, DataFrame]:
    """Employer of each row: curated domain, else folded stored name, else new.

    Returns ``(rows, new_companies)``. ``rows`` is the input with
    ``company_id`` and ``resolved_by`` (domain, name, new or none) added.
    ``new_companies`` has one row per new folded name with its id and the
    trimmed spelling of its earliest row in arrival order.
    """
    bootstrap = bootstrap_companies(curated, companies).select("company_id", "domain")
    curated_domains = curated.where(F.col("domain").isNotNull()).select("domain").distinct()
    by_domain = (companies.where(F.col("domain").isNotNull()).select("company_id", "domain")
                 .unionByName(bootstrap)
                 .join(curated_domains, "domain", "left_semi")
                 .groupBy("domain").agg(F.min("company_id").alias("domain_company_id")))
    by_name = (companies
               .select(folded_name(F.col("company_name")).alias("folded"),
                       F.struct("company_name", "company_id").alias("c"))
               .groupBy("folded").agg(F.min("c").alias("c"))
               .select("folded", F.col("c.company_id").alias("name_company_id")))
    folded = folded_name(F.col("company_name"))
    rows = (raw.withColumn("_folded", folded)
            .join(by_domain, raw["company_domain"] == by_domain["domain"], "left").drop("domain")
            .join(by_name, F.col("_folded") == by_name["folded"], "left").drop("folded"))
    unknown = F.col("_folded").isNull() | F.col("_folded").isin(*UNKNOWN_EMPLOYERS)
    resolved_by = (F.when(unknown, F.lit("none"))
                   .when(F.col("domain_company_id").isNotNull(), F.lit("domain"))
                   .when(F.col("name_company_id").isNotNull(), F.lit("name"))
                   .otherwise(F.lit("new")))
    company_id = (F.when(unknown, F.lit(None).cast("string"))
                  .when(F.col("domain_company_id").isNotNull(), F.col("domain_company_id"))
                  .when(F.col("name_company_id").isNotNull(), F.col("name_company_id"))
                  .otherwise(company_id_for_name(F.col("_folded"))))
    rows = (rows.withColumn("resolved_by", resolved_by)
            .withColumn("company_id", company_id)
            .drop("domain_company_id", "name_company_id", "_folded"))
    return rows, new_companies(rows, arrival)


def new_companies(resolved: DataFrame,
                  arrival: list[str] | tuple[str, ...] = tuple(ARRIVAL)) -> DataFrame:
    """One row per new employer: its id and the trimmed spelling of its
    earliest row in arrival order (a grouped ``min_by``, partially aggregated
    before the shuffle, so a hot employer costs one row per task)."""
    return (resolved.where(F.col("resolved_by") == "new")
            .groupBy("company_id")
            .agg(F.min_by(strip_ws(F.col("company_name")), arrival_col(arrival))
                 .alias("company_name")))


def content_hash(company_id: Column, title_normalized: Column, city: Column,
                 posted_at: Column) -> Column:
    """SHA-256 of ``company|lower(title)|lower(city)|YYYY-MM-DD`` (UTC date);
    unknown employer, missing title or city and missing date have fixed
    stand-ins so that equal jobs collide."""
    text = F.concat_ws("|",
                       F.coalesce(company_id, F.lit("unknown")),
                       F.lower(F.coalesce(title_normalized, F.lit(""))),
                       F.lower(F.coalesce(city, F.lit(""))),
                       F.coalesce(F.date_format(posted_at, "yyyy-MM-dd"), F.lit(UNDATED)))
    return F.sha2(text, 256)


def fingerprint_postings(postings: DataFrame) -> DataFrame:
    """Add ``content_hash`` from company_id, title_normalized, city, posted_at."""
    return postings.withColumn("content_hash", content_hash(
        F.col("company_id"), F.col("title_normalized"), F.col("location_city"),
        F.col("posted_at")))


def _checkpointed(df: DataFrame) -> DataFrame:
    from hirescope.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


@F.pandas_udf(ArrayType(BooleanType()))
def _first_come(keys: pd.Series, hashes: pd.Series) -> pd.Series:
    """Which rows of each list stay if it is read in order; missing values block nothing."""
    kept = []
    for own_keys, own_hashes in zip(keys, hashes):
        seen_keys, seen_hashes, stays = {None}, {None}, []
        for key, text in zip(own_keys, own_hashes):
            stays.append((key is None or key not in seen_keys)
                         and (text is None or text not in seen_hashes))
            if stays[-1]:
                seen_keys.add(key)
                seen_hashes.add(text)
        kept.append(stays)
    return pd.Series(kept)


def _settle_chains(remaining: DataFrame, materialize) -> tuple[DataFrame, DataFrame]:
    """Decide all undecided rows whose connected group fits a task.

    Rows are connected by equal keys or hashes. Returns the kept rows'
    ``_arrival`` and the rows of larger groups, which stay undecided.
    """
    key = job_id_for(F.col("source_platform"), F.col("source_id"))
    known = F.col("source_platform").isNotNull() & F.col("source_id").isNotNull()
    rows = (remaining.withColumn("_key", F.when(known, key))
            .withColumn("_node", F.coalesce(F.concat(F.lit("h"), "content_hash"),
                                            F.concat(F.lit("k"), "_key"),
                                            F.concat(F.lit("r"), F.to_json("_arrival")))))
    groups = connected_components(
        rows.where("_key is not null and content_hash is not null")
        .select(F.concat(F.lit("k"), "_key").alias("a"), F.col("_node").alias("b")), materialize)
    rows = (rows.join(groups.withColumnRenamed("node", "_node"), "_node", "left")
            .withColumn("_group", F.coalesce("component", "_node")).drop("component", "_node"))
    rows = materialize(rows)
    large = rows.groupBy("_group").count().where(F.col("count") > CHAIN_ROWS).select("_group")
    members = (rows.join(large, "_group", "left_anti").groupBy("_group")
               .agg(F.sort_array(F.collect_list(F.struct("_arrival", "_key", "content_hash")))
                    .alias("rows")))
    stays = _first_come(F.col("rows._key"), F.col("rows.content_hash"))
    kept = (members.select(F.explode(F.arrays_zip(F.col("rows._arrival").alias("arrival"),
                                                  stays.alias("stays"))).alias("row"))
            .where("row.stays").select(F.col("row.arrival").alias("_arrival")))
    return materialize(kept), rows.join(large, "_group", "left_semi").drop("_group", "_key")


def dedup_postings(candidates: DataFrame, postings: DataFrame,
                   arrival: list[str] | tuple[str, ...] = tuple(ARRIVAL),
                   materialize=None) -> DataFrame:
    """First-come deduplication by key and by content hash.

    In arrival order, a row is kept when neither its key
    ``(source_platform, source_id)`` nor its ``content_hash`` equals that of a
    stored posting or of an earlier kept row; dropped rows block nothing.

    The sequential rule is evaluated exactly in parallel rounds (greedy
    maximal matching): a remaining row that is the earliest of its key and
    also the earliest of its hash is kept; rows sharing a key or hash with a
    kept row are dropped; repeat until no row remains. Each round is two
    grouped minimums (partially aggregated, so hot keys stay cheap) and
    anti-joins against the kept keys. Long chains of rows that block one another
    would need a round per link, so after every ``ROUNDS`` rounds the undecided
    rows are split into connected groups, and each group of up to ``CHAIN_ROWS``
    rows is read in order within a task. The candidates, each round's accepted
    rows and the rows still undecided are materialized with ``materialize``
    (a function writing a DataFrame to shared storage and reading it back;
    reliable checkpoints by default), which cuts lineage between rounds and
    computes each of them once. Returns the kept rows, all columns.
    """
    materialize = materialize or _checkpointed
    arr = arrival_col(arrival)
    key = ["source_platform", "source_id"]
    stored_hashes = postings.where(F.col("content_hash").isNotNull()).select("content_hash")
    rows = without_stored(candidates.withColumn("_arrival", arr).dropDuplicates(["_arrival"]),
                          postings, key)
    rows = materialize(without_stored(rows, stored_hashes, ["content_hash"]))
    remaining = rows.select("_arrival", *key, "content_hash")
    kept_parts = []
    while True:
        first_by_key = remaining.groupBy(*key).agg(F.min("_arrival").alias("_arrival"))
        first_by_hash = remaining.groupBy("content_hash").agg(F.min("_arrival").alias("_arrival"))
        accepted = materialize(
            remaining.join(first_by_key.select("_arrival"), "_arrival", "left_semi")
            .join(first_by_hash.select("_arrival"), "_arrival", "left_semi"))
        kept_parts.append(accepted.select("_arrival"))
        remaining = (remaining.join(accepted.select(*key), key, "left_anti")
                     .join(accepted.select("content_hash"), "content_hash", "left_anti"))
        if remaining.isEmpty():
            break
        remaining = materialize(remaining)
        if len(kept_parts) % ROUNDS == 0:
            settled, remaining = _settle_chains(remaining, materialize)
            kept_parts.append(settled)
            if remaining.isEmpty():
                break
            remaining = materialize(remaining)
    kept = kept_parts[0]
    for part in kept_parts[1:]:
        kept = kept.unionByName(part)
    return rows.join(kept, "_arrival", "left_semi").drop("_arrival")


# ---- reference SQL (DuckDB, tables as views under their names) ---------------

DEDUP_WITHIN_FEED_SQL = """
SELECT feed_rank, request_seq, MIN(item_pos) AS item_pos, source_platform, source_id
FROM raw_postings GROUP BY feed_rank, request_seq, source_platform, source_id
"""

DROP_KNOWN_KEYS_SQL = """
SELECT r.feed_rank, r.request_seq, r.item_pos, r.source_platform, r.source_id
FROM raw_postings r
WHERE NOT EXISTS (SELECT 1 FROM job_postings p WHERE p.source_platform = r.source_platform
                  AND p.source_id = r.source_id)
"""

BOOTSTRAP_COMPANIES_SQL = """
SELECT md5('domain|' || domain) AS company_id, company_name, domain, industry, company_stage,
       employee_count_range, COALESCE(hq_country, 'US') AS hq_country
FROM (SELECT DISTINCT * FROM curated_companies WHERE domain IS NOT NULL) c
WHERE domain NOT IN (SELECT domain FROM companies WHERE domain IS NOT NULL)
"""

FINGERPRINT_POSTINGS_SQL = """
SELECT job_id, sha256(COALESCE(company_id, 'unknown') || '|' || lower(COALESCE(title_normalized, ''))
                      || '|' || lower(COALESCE(location_city, '')) || '|'
                      || COALESCE(strftime(posted_at, '%Y-%m-%d'), '2026-01-01')) AS content_hash
FROM job_postings
"""


def _strip_sql(expr: str) -> str:
    from hirescope.operators.cleaning import WS_RUN_SQL
    return f"regexp_replace({expr}, '^{WS_RUN_SQL}|{WS_RUN_SQL}$', '', 'g')"


RESOLVE_COMPANIES_SQL = f"""
WITH cur AS (SELECT DISTINCT domain FROM curated_companies WHERE domain IS NOT NULL),
boot AS (SELECT md5('domain|' || domain) AS company_id, domain FROM cur
         WHERE domain NOT IN (SELECT domain FROM companies WHERE domain IS NOT NULL)),
dom AS (SELECT domain, min(company_id) AS cid
        FROM (SELECT company_id, domain FROM companies WHERE domain IS NOT NULL
              UNION ALL SELECT company_id, domain FROM boot)
        WHERE domain IN (SELECT domain FROM cur) GROUP BY 1),
nm AS (SELECT lower({_strip_sql("company_name")}) AS folded,
              arg_min(company_id, (company_name, company_id)) AS cid
       FROM companies GROUP BY 1),
r AS (SELECT *, lower({_strip_sql("company_name")}) AS folded FROM raw_postings)
SELECT feed_rank, request_seq, item_pos,
       CASE WHEN r.folded IS NULL OR r.folded IN ('', 'unknown') THEN NULL
            WHEN dom.cid IS NOT NULL THEN dom.cid WHEN nm.cid IS NOT NULL THEN nm.cid
            ELSE md5('name|' || r.folded) END AS company_id,
       CASE WHEN r.folded IS NULL OR r.folded IN ('', 'unknown') THEN 'none'
            WHEN dom.cid IS NOT NULL THEN 'domain' WHEN nm.cid IS NOT NULL THEN 'name'
            ELSE 'new' END AS resolved_by
FROM r LEFT JOIN dom ON r.company_domain = dom.domain LEFT JOIN nm ON r.folded = nm.folded
"""
