"""Jobs over landed job-board responses (the ``feed_payloads`` table).

Each function takes ``(spark, tables_dir)``; parsing is row-wise per landed
response, and the end-to-end job ingests the parsed rows with the arrival
order of the feeds (feed rank, request order, item position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators import cleaning as CL
from hirescope.operators.cleaning import WS_RUN_SQL
from hirescope.plans import ingest as G
from hirescope.plans.store import TableStore
from hirescope.sources import feeds as FD
from hirescope.sources.tables import Tables


def _parsed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return FD.parse_feed(t.feed_payloads, t.location_hints, feed).select(*FD.RAW_COLUMNS)


def parse_remoteok_feed(spark, tables_dir):
    return _parsed(spark, tables_dir, "remoteok")


def parse_remotive_feed(spark, tables_dir):
    return _parsed(spark, tables_dir, "remotive")


def parse_arbeitnow_feed(spark, tables_dir):
    return _parsed(spark, tables_dir, "arbeitnow")


def parse_himalayas_feed(spark, tables_dir):
    return _parsed(spark, tables_dir, "himalayas")


def parse_jobicy_feed(spark, tables_dir):
    return _parsed(spark, tables_dir, "jobicy")


def parse_themuse_feed(spark, tables_dir):
    return _parsed(spark, tables_dir, "themuse")


def parse_weworkremotely_feed(spark, tables_dir):
    return _parsed(spark, tables_dir, "weworkremotely")


def parse_adzuna_feed(spark, tables_dir):
    return _parsed(spark, tables_dir, "adzuna")


def parse_jooble_feed(spark, tables_dir):
    return _parsed(spark, tables_dir, "jooble")


def parse_serpapi_feed(spark, tables_dir):
    return _parsed(spark, tables_dir, "serpapi")


def parsed_once(store: TableStore, payloads: DataFrame) -> DataFrame:
    """Parsed bodies written by feed, so that each feed's parser reads its own only."""
    return store.stage(FD.parse_bodies(FD.spread_bodies(payloads)), "feed")


def union_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    bodies = parsed_once(G.new_store(spark, tables_dir, "union-feeds"), t.feed_payloads)
    return FD.union_parsed(bodies, t.location_hints).select(*FD.RAW_COLUMNS)


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the landed items of each feed go, from response to valid row."""
    t = Tables(spark, tables_dir)
    bodies = parsed_once(G.new_store(spark, tables_dir, "feed-quality"), t.feed_payloads)
    return FD.feed_quality(bodies, t.location_hints)


def _items(payloads: DataFrame, feed: str) -> DataFrame:
    return (FD.parse_bodies(payloads, (feed,))
            .select("feed", "request_seq", F.posexplode(feed).alias("item_pos", "it"))
            .withColumn("item_pos", F.col("item_pos").cast("int")))


def extract_salary_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary text of every remotive and jooble item parsed into a range."""
    payloads = Tables(spark, tables_dir).feed_payloads
    out = None
    for feed in ("remotive", "jooble"):
        part = (_items(payloads, feed)
                .withColumn("salary_text", F.col("it.salary"))
                .withColumn("r", CL.salary_range(F.col("salary_text"), feed))
                .select("feed", "request_seq", "item_pos", "salary_text",
                        F.col("r.salary_min").try_cast("int").alias("salary_min"),
                        F.col("r.salary_max").try_cast("int").alias("salary_max")))
        out = part if out is None else out.unionByName(part)
    return out


def classify_employment_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employment type of every arbeitnow (job-type array) and remotive
    (job-type string) item."""
    payloads = Tables(spark, tables_dir).feed_payloads
    arbeitnow = _items(payloads, "arbeitnow").select(
        "feed", "request_seq", "item_pos",
        CL.employment_from_types(F.col("it.job_types")).alias("employment_type"))
    remotive = _items(payloads, "remotive").select(
        "feed", "request_seq", "item_pos",
        CL.employment_from_type(F.col("it.job_type")).alias("employment_type"))
    return arbeitnow.unionByName(remotive)


def filter_by_tags_job(spark: SparkSession, tables_dir: str, min_tags: int = 1) -> DataFrame:
    """remoteok items with an id and a position and at least ``min_tags``
    technology tags, with their number of matching tags."""
    payloads = Tables(spark, tables_dir).feed_payloads
    items = _items(payloads, "remoteok")
    has_id = F.coalesce(F.col("it.id"), F.lit("")) != ""
    has_position = F.coalesce(F.col("it.position"), F.lit("")) != ""
    return (items.where(has_id & has_position)
            .select("request_seq", "item_pos", F.col("it.id").alias("source_id"),
                    CL.matching_tags(F.col("it.tags")).alias("matching_tags"))
            .where(F.col("matching_tags") >= min_tags))


def ingest_feed_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every landed response, union the feeds and ingest the rows into a
    copy of the folder's stored tables; returns per-platform statistics.
    Bodies that do not parse are kept in the store's ``unparseable_bodies``
    table and counted per feed in ``unparseable_counts``."""
    t = Tables(spark, tables_dir)
    store = G.new_store(spark, tables_dir, "ingest-feeds")
    bodies = parsed_once(store, t.feed_payloads)
    bad = FD.unparseable_bodies(bodies)
    store.append_new("unparseable_bodies", bad, ["request_seq"])
    store.append("unparseable_counts", bad.groupBy("feed").agg(
        F.count(F.lit(1)).alias("unparseable")))
    raw = store.stage(FD.union_parsed(bodies, t.location_hints))
    stats = G.ingest_batch(raw, store, arrival=FD.FEED_ARRIVAL)
    return store.stage(stats)


# ---- reference SQL (DuckDB, tables as views under their names) ---------------

def _items_sql(feeds: tuple[str, ...], path: str, prefix: str = "") -> str:
    """CTEs ``{prefix}p`` (bodies that parse) and ``{prefix}i`` (one row per
    item subscript) for the given feeds' item arrays."""
    names = ", ".join(f"'{f}'" for f in feeds)
    source = "json(body)" if path == "$" else f"json_extract(body, '{path}')"
    return f"""
{prefix}p AS (SELECT feed, request_seq, CAST({source} AS JSON[]) AS items FROM feed_payloads
      WHERE feed IN ({names}) AND json_valid(body)),
{prefix}i AS (SELECT feed, request_seq, generate_subscripts(items, 1) AS k, items
      FROM {prefix}p WHERE items IS NOT NULL)"""


_NUM = r"\$?(\d+(?:\.\d+)?)(k?)"
_JOB_TYPE = "replace(replace(lower(x), '-', '_'), ' ', '_')"

EXTRACT_SALARY_RANGES_SQL = f"""
WITH {_items_sql(("remotive", "jooble"), "$.jobs")},
t AS (SELECT feed, request_seq, CAST(k - 1 AS INTEGER) AS item_pos,
             items[k] ->> 'salary' AS salary_text FROM i),
s AS (SELECT *, CASE WHEN feed = 'remotive'
                     THEN replace(replace(lower(salary_text), ',', ''), ' ', '')
                     ELSE replace(salary_text, ',', '') END AS s FROM t),
v AS (SELECT *, CASE WHEN feed = 'remotive' THEN
        list_transform(list_filter(list_transform(
          range(1, len(regexp_extract_all(s, '{_NUM}', 1)) + 1),
          lambda j: CAST(regexp_extract_all(s, '{_NUM}', 1)[j] AS DOUBLE)
                    * CASE WHEN regexp_extract_all(s, '{_NUM}', 2)[j] = 'k' THEN 1000 ELSE 1 END),
          lambda x: x >= 10000), lambda x: TRY_CAST(trunc(x) AS BIGINT))
      ELSE list_filter(list_transform(regexp_extract_all(s, '[0-9]+', 0),
                                      lambda x: TRY_CAST(x AS BIGINT)), lambda x: x > 1000)
      END AS vals FROM s)
SELECT feed, request_seq, item_pos, salary_text,
       TRY_CAST(CASE WHEN len(vals) = 1 THEN vals[1]
                     WHEN len(vals) > 1 THEN least(vals[1], vals[2]) END AS INTEGER) AS salary_min,
       TRY_CAST(CASE WHEN len(vals) > 1 THEN greatest(vals[1], vals[2]) END AS INTEGER)
         AS salary_max
FROM v
"""

CLASSIFY_EMPLOYMENT_TYPE_SQL = f"""
WITH {_items_sql(("arbeitnow",), "$.data", "a")},
{_items_sql(("remotive",), "$.jobs", "r")},
a AS (SELECT feed, request_seq, CAST(k - 1 AS INTEGER) AS item_pos,
             CAST(json_extract(items[k], '$.job_types') AS VARCHAR[]) AS types FROM ai),
e AS (SELECT *, list_filter(list_transform(COALESCE(types, []::VARCHAR[]), lambda x:
        CASE WHEN contains({_JOB_TYPE}, 'part') THEN 'part_time'
             WHEN contains({_JOB_TYPE}, 'contract') OR contains({_JOB_TYPE}, 'freelance')
             THEN 'contract'
             WHEN contains({_JOB_TYPE}, 'intern') THEN 'internship' END),
        lambda y: y IS NOT NULL) AS hits FROM a)
SELECT feed, request_seq, item_pos,
       CASE WHEN len(hits) = 0 THEN 'full_time' ELSE hits[-1] END AS employment_type FROM e
UNION ALL
SELECT feed, request_seq, CAST(k - 1 AS INTEGER),
       CASE items[k] ->> 'job_type' WHEN 'full_time' THEN 'full_time'
            WHEN 'part_time' THEN 'part_time' WHEN 'contract' THEN 'contract'
            WHEN 'internship' THEN 'internship' WHEN 'freelance' THEN 'contract'
            ELSE 'full_time' END
FROM ri
"""

FILTER_BY_TAGS_SQL = f"""
WITH {_items_sql(("remoteok",), "$")},
t AS (SELECT request_seq, CAST(k - 1 AS INTEGER) AS item_pos, items[k] ->> 'id' AS source_id,
             items[k] ->> 'position' AS position,
             CAST(json_extract(items[k], '$.tags') AS VARCHAR[]) AS tags FROM i)
SELECT request_seq, item_pos, source_id,
       CAST(len(list_filter(COALESCE(tags, []::VARCHAR[]), lambda g: """ + " OR ".join(
    f"contains(lower(g), '{k}')" for k in (
        "data engineer", "data engineering", "data science", "machine learning", "ml", "ai",
        "backend", "frontend", "devops", "python", "software engineer", "product manager", "pm",
        "analyst", "analytics")) + """)) AS BIGINT) AS matching_tags
FROM t
WHERE COALESCE(source_id, '') <> '' AND COALESCE(position, '') <> '' AND matching_tags >= 1
"""

_ISO_SQL = "^\\d{4}-\\d{2}-\\d{2}([T ]\\d{2}:\\d{2}.*)?$"


def _entities_sql(expr: str, extra: bool = True) -> str:
    """The 'entities' description dialect (``extra=False``: 'base') in DuckDB."""
    text = ("replace(replace(replace(replace("
            f"regexp_replace({expr}, '<[^>]+>', ' ', 'g'), '&amp;', '&'), '&lt;', '<'), "
            "'&gt;', '>'), '&nbsp;', ' ')")
    if extra:
        text = f"replace(replace({text}, '&#39;', ''''), '&quot;', '\"')"
    return f"trim(regexp_replace({text}, '{WS_RUN_SQL}', ' ', 'g'))"


PARSE_ADZUNA_FEED_SQL = f"""
WITH {_items_sql(("adzuna",), "$.results")},
x AS (SELECT request_seq, CAST(k - 1 AS INTEGER) AS item_pos, items[k] AS it FROM i),
q AS (SELECT x.*, f.fetched_at, f.request_country,
             NULLIF(x.it ->> 'id', '') AS id,
             trim(regexp_replace(x.it ->> 'title', '^\\s+|\\s+$', '', 'g')) AS title,
             {_entities_sql("x.it ->> 'description'")} AS description,
             CAST(json_extract(x.it, '$.location.area') AS VARCHAR[]) AS area,
             TRY_CAST(x.it ->> 'salary_min' AS DOUBLE) AS given_min,
             TRY_CAST(trunc(TRY_CAST(x.it ->> 'salary_max' AS DOUBLE)) AS BIGINT) AS raw_max,
             x.it ->> 'created' AS created
      FROM x JOIN feed_payloads f USING (request_seq)),
d AS (SELECT *, row_number() OVER (PARTITION BY request_seq, id ORDER BY item_pos) AS nth
      FROM q WHERE id IS NOT NULL),
m AS (SELECT *, CASE WHEN len(area) > 0 THEN area[-1] END AS city,
             NULLIF(TRY_CAST(trunc(given_min) AS BIGINT), 0) AS lo, NULLIF(raw_max, 0) AS hi
      FROM d WHERE nth = 1 AND title IS NOT NULL AND title <> ''
        AND description IS NOT NULL AND description <> '')
SELECT id AS source_id, 'adzuna' AS source_platform, it ->> 'redirect_url' AS source_url,
       title AS title_raw,
       trim(COALESCE(NULLIF(it ->> '$.company.display_name', ''), 'Unknown')) AS company_name,
       CAST(NULL AS VARCHAR) AS company_domain,
       COALESCE(NULLIF(it ->> '$.location.display_name', ''), NULLIF(city, ''), 'Unknown')
         AS location_raw,
       city AS location_city, upper(request_country) AS location_country,
       CASE WHEN contains(lower(title || ' ' || description), 'remote') THEN 'remote'
            WHEN contains(lower(title || ' ' || description), 'hybrid') THEN 'hybrid'
            ELSE 'onsite' END AS work_modality,
       'full_time' AS employment_type, CAST(NULL AS VARCHAR) AS seniority_level,
       description AS description_raw,
       CAST(CASE WHEN lo BETWEEN 10000 AND 2000000 THEN lo END AS INTEGER) AS salary_min,
       CAST(CASE WHEN hi BETWEEN 10000 AND 2000000 THEN hi END AS INTEGER) AS salary_max,
       CASE lower(request_country) WHEN 'us' THEN 'USD' WHEN 'gb' THEN 'GBP'
            WHEN 'ca' THEN 'CAD' WHEN 'au' THEN 'AUD' WHEN 'de' THEN 'EUR' WHEN 'fr' THEN 'EUR'
            WHEN 'nl' THEN 'EUR' WHEN 'in' THEN 'INR' WHEN 'sg' THEN 'SGD' WHEN 'nz' THEN 'NZD'
            ELSE 'USD' END AS salary_currency,
       CASE WHEN COALESCE(given_min <> 0, false) THEN 'posted' END AS salary_source,
       COALESCE(CASE WHEN regexp_full_match(trim(created), '{_ISO_SQL}')
                     THEN TRY_CAST(trim(created) AS TIMESTAMPTZ) END, fetched_at) AS posted_at,
       8 AS feed_rank, request_seq, item_pos
FROM m
"""


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_RUN_SQL}|{WS_RUN_SQL}$', '', 'g')"


PARSE_JOOBLE_FEED_SQL = f"""
WITH {_items_sql(("jooble",), "$.jobs")},
x AS (SELECT request_seq, CAST(k - 1 AS INTEGER) AS item_pos, items[k] AS it FROM i),
q AS (SELECT x.*, f.fetched_at, f.request_country, f.request_location,
             NULLIF(x.it ->> 'id', '') AS id,
             {_strip_sql("x.it ->> 'title'")} AS title,
             {_entities_sql("COALESCE(NULLIF(x.it ->> 'snippet', ''), x.it ->> 'description')")}
               AS description,
             {_strip_sql("COALESCE(NULLIF(x.it ->> 'location', ''), f.request_location)")}
               AS location,
             list_filter(list_transform(
               regexp_extract_all(replace(x.it ->> 'salary', ',', ''), '[0-9]+', 0),
               lambda v: TRY_CAST(v AS BIGINT)), lambda v: v > 1000) AS vals
      FROM x JOIN feed_payloads f USING (request_seq)),
d AS (SELECT *, row_number() OVER (PARTITION BY request_seq, id ORDER BY item_pos) AS nth
      FROM q WHERE id IS NOT NULL),
m AS (SELECT *,
             CASE WHEN len(vals) = 1 THEN vals[1] WHEN len(vals) > 1 THEN least(vals[1], vals[2])
             END AS lo0,
             CASE WHEN len(vals) > 1 THEN greatest(vals[1], vals[2]) END AS hi0
      FROM d WHERE nth = 1 AND title IS NOT NULL AND title <> ''
        AND description IS NOT NULL AND description <> ''),
s AS (SELECT *, CASE WHEN lo0 BETWEEN 10000 AND 2000000 THEN lo0 END AS lo,
                CASE WHEN hi0 BETWEEN 10000 AND 2000000 THEN hi0 END AS hi FROM m)
SELECT id AS source_id, 'jooble' AS source_platform, it ->> 'link' AS source_url,
       title AS title_raw,
       {_strip_sql("COALESCE(NULLIF(it ->> 'company', ''), 'Unknown')")} AS company_name,
       CAST(NULL AS VARCHAR) AS company_domain, location AS location_raw,
       {_strip_sql("split_part(location, ',', 1)")} AS location_city,
       upper(request_country) AS location_country,
       CASE WHEN contains(lower(title || ' ' || description), 'remote') THEN 'remote'
            WHEN contains(lower(title || ' ' || description), 'hybrid') THEN 'hybrid'
            ELSE 'onsite' END AS work_modality,
       'full_time' AS employment_type, CAST(NULL AS VARCHAR) AS seniority_level,
       description AS description_raw,
       CAST(lo AS INTEGER) AS salary_min, CAST(hi AS INTEGER) AS salary_max,
       CASE upper(request_country) WHEN 'US' THEN 'USD' WHEN 'GB' THEN 'GBP'
            WHEN 'DE' THEN 'EUR' WHEN 'IN' THEN 'INR' ELSE 'USD' END AS salary_currency,
       CASE WHEN lo IS NOT NULL OR hi IS NOT NULL THEN 'posted' END AS salary_source,
       fetched_at AS posted_at, 9 AS feed_rank, request_seq, item_pos
FROM s
"""


PARSE_REMOTIVE_FEED_SQL = f"""
WITH {_items_sql(("remotive",), "$.jobs")},
x AS (SELECT request_seq, CAST(k - 1 AS INTEGER) AS item_pos, items[k] AS it FROM i),
q AS (SELECT x.*, f.fetched_at, x.it ->> 'id' AS id,
             {_entities_sql("x.it ->> 'description'")} AS description,
             COALESCE(NULLIF(x.it ->> 'candidate_required_location', ''), 'Remote') AS location,
             replace(replace(lower(x.it ->> 'salary'), ',', ''), ' ', '') AS s,
             x.it ->> 'publication_date' AS published
      FROM x JOIN feed_payloads f USING (request_seq)),
d AS (SELECT *, row_number() OVER (PARTITION BY request_seq, id ORDER BY item_pos) AS nth
      FROM q WHERE id IS NOT NULL),
v AS (SELECT *, list_transform(list_filter(list_transform(
          range(1, len(regexp_extract_all(s, '{_NUM}', 1)) + 1),
          lambda j: CAST(regexp_extract_all(s, '{_NUM}', 1)[j] AS DOUBLE)
                    * CASE WHEN regexp_extract_all(s, '{_NUM}', 2)[j] = 'k' THEN 1000 ELSE 1 END),
          lambda x: x >= 10000), lambda x: TRY_CAST(trunc(x) AS BIGINT)) AS vals
      FROM d WHERE nth = 1 AND description IS NOT NULL AND description <> ''),
m AS (SELECT *,
             CASE WHEN len(vals) = 1 THEN vals[1] WHEN len(vals) > 1 THEN least(vals[1], vals[2])
             END AS lo0,
             CASE WHEN len(vals) > 1 THEN greatest(vals[1], vals[2]) END AS hi0 FROM v),
c AS (SELECT m.item_pos, m.request_seq, arg_min(h.country_code, h.hint_rank) AS country
      FROM m JOIN location_hints h ON h.feed = 'remotive' AND contains(lower(m.location), h.hint)
      GROUP BY ALL),
s AS (SELECT m.*, c.country, CASE WHEN lo0 BETWEEN 10000 AND 2000000 THEN lo0 END AS lo,
             CASE WHEN hi0 BETWEEN 10000 AND 2000000 THEN hi0 END AS hi
      FROM m LEFT JOIN c USING (request_seq, item_pos))
SELECT id AS source_id, 'remotive' AS source_platform, it ->> 'url' AS source_url,
       it ->> 'title' AS title_raw,
       {_strip_sql("COALESCE(NULLIF(it ->> 'company_name', ''), 'Unknown')")} AS company_name,
       CAST(NULL AS VARCHAR) AS company_domain, location AS location_raw,
       'Remote' AS location_city, COALESCE(country, 'US') AS location_country,
       'remote' AS work_modality,
       CASE it ->> 'job_type' WHEN 'full_time' THEN 'full_time' WHEN 'part_time' THEN 'part_time'
            WHEN 'contract' THEN 'contract' WHEN 'internship' THEN 'internship'
            WHEN 'freelance' THEN 'contract' ELSE 'full_time' END AS employment_type,
       CAST(NULL AS VARCHAR) AS seniority_level, description AS description_raw,
       CAST(lo AS INTEGER) AS salary_min, CAST(hi AS INTEGER) AS salary_max,
       'USD' AS salary_currency,
       CASE WHEN lo IS NOT NULL OR hi IS NOT NULL THEN 'posted' END AS salary_source,
       COALESCE(CASE WHEN regexp_full_match({_strip_sql("published")}, '{_ISO_SQL}')
                     THEN TRY_CAST({_strip_sql("published")} AS TIMESTAMPTZ) END, fetched_at)
         AS posted_at,
       2 AS feed_rank, request_seq, item_pos
FROM s
"""


PARSE_ARBEITNOW_FEED_SQL = f"""
WITH {_items_sql(("arbeitnow",), "$.data")},
x AS (SELECT request_seq, CAST(k - 1 AS INTEGER) AS item_pos, items[k] AS it FROM i),
q AS (SELECT x.*, f.fetched_at, x.it ->> 'slug' AS id,
             {_entities_sql("x.it ->> 'description'")} AS description,
             COALESCE(lower({_strip_sql("x.it ->> 'remote'")})
                      NOT IN ('', 'false', '0', '0.0', 'null', '[]', '{{}}'), false) AS remote,
             NULLIF(x.it ->> 'location', '') AS loc,
             {_strip_sql("x.it ->> 'created_at'")} AS created,
             CAST(json_extract(x.it, '$.job_types') AS VARCHAR[]) AS types
      FROM x JOIN feed_payloads f USING (request_seq)),
d AS (SELECT *, row_number() OVER (PARTITION BY request_seq, id ORDER BY item_pos) AS nth
      FROM q WHERE id IS NOT NULL),
m AS (SELECT *,
             CASE WHEN remote THEN COALESCE(loc, 'Remote') ELSE COALESCE(loc, 'Unknown') END
               AS location_raw,
             list_filter(list_transform(COALESCE(types, []::VARCHAR[]), lambda x:
               CASE WHEN contains({_JOB_TYPE}, 'part') THEN 'part_time'
                    WHEN contains({_JOB_TYPE}, 'contract') OR contains({_JOB_TYPE}, 'freelance')
                    THEN 'contract'
                    WHEN contains({_JOB_TYPE}, 'intern') THEN 'internship' END),
               lambda y: y IS NOT NULL) AS hits
      FROM d WHERE nth = 1 AND description IS NOT NULL AND description <> ''),
c AS (SELECT m.item_pos, m.request_seq, arg_min(h.country_code, h.hint_rank) AS country
      FROM m JOIN location_hints h ON h.feed = 'arbeitnow'
       AND contains(lower(m.loc), h.hint)
      GROUP BY ALL)
SELECT id AS source_id, 'arbeitnow' AS source_platform, it ->> 'url' AS source_url,
       it ->> 'title' AS title_raw,
       {_strip_sql("COALESCE(NULLIF(it ->> 'company_name', ''), 'Unknown')")} AS company_name,
       CAST(NULL AS VARCHAR) AS company_domain, location_raw,
       CASE WHEN remote THEN 'Remote'
            ELSE COALESCE(NULLIF({_strip_sql("split_part(loc, ',', 1)")}, ''), 'Unknown') END
         AS location_city,
       COALESCE(c.country, 'US') AS location_country,
       CASE WHEN remote THEN 'remote' ELSE 'onsite' END AS work_modality,
       CASE WHEN len(hits) = 0 THEN 'full_time' ELSE hits[-1] END AS employment_type,
       CAST(NULL AS VARCHAR) AS seniority_level, description AS description_raw,
       CAST(NULL AS INTEGER) AS salary_min, CAST(NULL AS INTEGER) AS salary_max,
       'USD' AS salary_currency, CAST(NULL AS VARCHAR) AS salary_source,
       COALESCE(to_timestamp(TRY_CAST(created AS DOUBLE)),
                CASE WHEN regexp_full_match(created, '{_ISO_SQL}')
                     THEN TRY_CAST(created AS TIMESTAMPTZ) END, fetched_at) AS posted_at,
       3 AS feed_rank, m.request_seq, m.item_pos
FROM m LEFT JOIN c USING (request_seq, item_pos)
"""


PARSE_THEMUSE_FEED_SQL = f"""
WITH {_items_sql(("themuse",), "$.results")},
x AS (SELECT request_seq, CAST(k - 1 AS INTEGER) AS item_pos, items[k] AS it FROM i),
q AS (SELECT x.*, f.fetched_at, x.it ->> 'id' AS id,
             {_entities_sql("x.it ->> 'contents'", extra=False)} AS description,
             list_transform(COALESCE(CAST(json_extract(x.it, '$.locations') AS JSON[]),
                                     []::JSON[]), lambda l: COALESCE(l ->> 'name', '')) AS names
      FROM x JOIN feed_payloads f USING (request_seq)),
d AS (SELECT *, row_number() OVER (PARTITION BY request_seq, id ORDER BY item_pos) AS nth
      FROM q WHERE id IS NOT NULL),
m AS (SELECT *, COALESCE(NULLIF(array_to_string(names, ', '), ''), 'Remote') AS location
      FROM d WHERE nth = 1 AND description IS NOT NULL AND description <> ''),
pieces AS (SELECT request_seq, item_pos, string_split(lower(location), ', ') AS parts FROM m),
numbered AS (SELECT request_seq, item_pos, parts, generate_subscripts(parts, 1) AS n
             FROM pieces),
c AS (SELECT p.request_seq, p.item_pos, arg_min(h.country_code, (p.n, h.hint_rank)) AS country
      FROM numbered p JOIN location_hints h ON h.feed = 'themuse'
       AND contains(p.parts[p.n], h.hint)
      GROUP BY ALL)
SELECT 'muse_' || id AS source_id, 'other' AS source_platform,
       it ->> '$.refs.landing_page' AS source_url, it ->> 'name' AS title_raw,
       COALESCE(NULLIF(it ->> '$.company.name', ''), 'Unknown') AS company_name,
       CAST(NULL AS VARCHAR) AS company_domain, location AS location_raw,
       COALESCE(names[1], 'Remote') AS location_city,
       COALESCE(c.country, 'US') AS location_country,
       CASE WHEN contains(lower(location), 'remote') THEN 'remote' ELSE 'onsite' END
         AS work_modality,
       'full_time' AS employment_type, CAST(NULL AS VARCHAR) AS seniority_level,
       description AS description_raw, CAST(NULL AS INTEGER) AS salary_min,
       CAST(NULL AS INTEGER) AS salary_max, 'USD' AS salary_currency,
       CAST(NULL AS VARCHAR) AS salary_source,
       COALESCE(CASE WHEN regexp_full_match({_strip_sql("it ->> 'publication_date'")}, '{_ISO_SQL}')
                     THEN TRY_CAST({_strip_sql("it ->> 'publication_date'")} AS TIMESTAMPTZ) END,
                fetched_at) AS posted_at,
       6 AS feed_rank, m.request_seq, m.item_pos
FROM m LEFT JOIN c USING (request_seq, item_pos)
"""


def _exact_country_sql(feed: str, text: str) -> str:
    """Country of an exact hint match on the trimmed, lower-cased text."""
    return (f"COALESCE((SELECT arg_min(h.country_code, h.hint_rank) FROM location_hints h "
            f"WHERE h.feed = '{feed}' AND h.hint = lower({_strip_sql(text)})), 'US')")


def _iso_sql(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({_strip_sql(text)}, '{_ISO_SQL}') "
            f"THEN TRY_CAST({_strip_sql(text)} AS TIMESTAMPTZ) END")


PARSE_JOBICY_FEED_SQL = f"""
WITH {_items_sql(("jobicy",), "$.jobs")},
x AS (SELECT request_seq, CAST(k - 1 AS INTEGER) AS item_pos, items[k] AS it FROM i),
q AS (SELECT x.*, f.fetched_at, x.it ->> 'id' AS id,
             {_entities_sql("COALESCE(NULLIF(x.it ->> 'jobDescription', ''), x.it ->> 'description')",
                            extra=False)} AS description,
             COALESCE(NULLIF(x.it ->> 'jobGeo', ''), 'Remote') AS geo
      FROM x JOIN feed_payloads f USING (request_seq)),
d AS (SELECT *, row_number() OVER (PARTITION BY request_seq, id ORDER BY item_pos) AS nth
      FROM q WHERE id IS NOT NULL)
SELECT 'jobicy_' || id AS source_id, 'other' AS source_platform,
       COALESCE(NULLIF(it ->> 'url', ''), it ->> 'jobUri') AS source_url,
       it ->> 'jobTitle' AS title_raw,
       COALESCE(NULLIF(it ->> 'companyName', ''), 'Unknown') AS company_name,
       it ->> 'companyUrl' AS company_domain, geo AS location_raw, geo AS location_city,
       {_exact_country_sql("jobicy", "geo")} AS location_country,
       'remote' AS work_modality, 'full_time' AS employment_type,
       CAST(NULL AS VARCHAR) AS seniority_level, description AS description_raw,
       CAST(NULL AS INTEGER) AS salary_min, CAST(NULL AS INTEGER) AS salary_max,
       'USD' AS salary_currency, CAST(NULL AS VARCHAR) AS salary_source,
       COALESCE({_iso_sql("it ->> 'pubDate'")}, fetched_at) AS posted_at,
       5 AS feed_rank, request_seq, item_pos
FROM d WHERE nth = 1 AND description IS NOT NULL AND description <> ''
"""

PARSE_HIMALAYAS_FEED_SQL = f"""
WITH {_items_sql(("himalayas",), "$.jobs")},
x AS (SELECT request_seq, CAST(k - 1 AS INTEGER) AS item_pos, items[k] AS it FROM i),
q AS (SELECT x.*, f.fetched_at,
             COALESCE(NULLIF(x.it ->> 'id', ''), NULLIF(x.it ->> 'slug', ''),
                      'him_' || substr(COALESCE(x.it ->> 'title', ''), 1, 20)) AS id,
             trim(regexp_replace(regexp_replace(replace(replace(replace(replace(
               regexp_replace(x.it ->> 'description', '<[^>]+>', ' ', 'g'), '&amp;', '&'),
               '&lt;', '<'), '&gt;', '>'), '&nbsp;', ' '), '&#[0-9]+;', '', 'g'),
               '{WS_RUN_SQL}', ' ', 'g'))
               AS description,
             COALESCE(NULLIF(x.it ->> '$.company.headquarters', ''), 'Remote') AS city
      FROM x JOIN feed_payloads f USING (request_seq)),
d AS (SELECT *, row_number() OVER (PARTITION BY request_seq, id ORDER BY item_pos) AS nth
      FROM q)
SELECT 'himalayas_' || id AS source_id, 'other' AS source_platform,
       '{FD.HIMALAYAS_URL}'
         || COALESCE(it ->> 'slug', id) AS source_url,
       COALESCE(it ->> 'title', '') AS title_raw,
       COALESCE(NULLIF(it ->> '$.company.name', ''), 'Unknown') AS company_name,
       CAST(NULL AS VARCHAR) AS company_domain, 'Remote' AS location_raw, city AS location_city,
       {_exact_country_sql("himalayas", "city")} AS location_country,
       'remote' AS work_modality, 'full_time' AS employment_type,
       CAST(NULL AS VARCHAR) AS seniority_level, description AS description_raw,
       CAST(NULL AS INTEGER) AS salary_min, CAST(NULL AS INTEGER) AS salary_max,
       'USD' AS salary_currency, CAST(NULL AS VARCHAR) AS salary_source,
       COALESCE({_iso_sql("COALESCE(NULLIF(it ->> 'createdAt', ''), it ->> 'publishedAt')")},
                fetched_at) AS posted_at,
       4 AS feed_rank, request_seq, item_pos
FROM d WHERE nth = 1 AND description IS NOT NULL AND description <> ''
"""


PARSE_SERPAPI_FEED_SQL = f"""
WITH {_items_sql(("serpapi",), "$.jobs_results")},
x AS (SELECT request_seq, CAST(k - 1 AS INTEGER) AS item_pos, items[k] AS it FROM i),
q AS (SELECT x.*, f.fetched_at, f.request_query, f.request_location, f.request_country,
             'serp_' || substr(md5(COALESCE(x.it ->> 'title', '') || COALESCE(x.it ->> 'company_name', '')
                                  || COALESCE(f.request_location, '')), 1, 12) AS id,
             trim(regexp_replace(regexp_replace(
               COALESCE(NULLIF(x.it ->> 'description', ''), x.it ->> 'snippet'),
               '<[^>]+>', ' ', 'g'), '{WS_RUN_SQL}', ' ', 'g')) AS description
      FROM x JOIN feed_payloads f USING (request_seq)),
d AS (SELECT *, row_number() OVER (PARTITION BY request_seq, id ORDER BY item_pos) AS nth FROM q)
SELECT id AS source_id, 'other' AS source_platform,
       NULLIF(it ->> '$.apply_options[0].link', '') AS source_url,
       COALESCE(NULLIF(it ->> 'title', ''), request_query) AS title_raw,
       COALESCE(NULLIF(it ->> 'company_name', ''), 'Unknown') AS company_name,
       CAST(NULL AS VARCHAR) AS company_domain,
       COALESCE(NULLIF(it ->> 'location', ''), request_location) AS location_raw,
       {_strip_sql("split_part(request_location, ',', 1)")} AS location_city,
       upper(request_country) AS location_country,
       CASE WHEN contains(lower(COALESCE(it ->> 'location', '')), 'remote') THEN 'remote'
            WHEN contains(lower(COALESCE(it ->> 'location', '')), 'hybrid') THEN 'hybrid'
            ELSE 'onsite' END AS work_modality,
       'full_time' AS employment_type, CAST(NULL AS VARCHAR) AS seniority_level,
       description AS description_raw, CAST(NULL AS INTEGER) AS salary_min,
       CAST(NULL AS INTEGER) AS salary_max,
       CASE WHEN upper(request_country) = 'IN' THEN 'INR' ELSE 'USD' END AS salary_currency,
       CAST(NULL AS VARCHAR) AS salary_source,
       COALESCE({_iso_sql("it ->> '$.detected_extensions.posted_at'")}, fetched_at) AS posted_at,
       10 AS feed_rank, request_seq, item_pos
FROM d WHERE nth = 1 AND description IS NOT NULL AND description <> ''
"""

PARSE_REMOTEOK_FEED_SQL = f"""
WITH {_items_sql(("remoteok",), "$")},
x AS (SELECT request_seq, CAST(k - 1 AS INTEGER) AS item_pos, items[k] AS it FROM i),
q AS (SELECT x.*, f.fetched_at, x.it ->> 'id' AS id,
             trim(regexp_replace(regexp_replace(replace(replace(replace(replace(
               regexp_replace(x.it ->> 'description', '<[^>]+>', ' ', 'g'), '&amp;', '&'),
               '&lt;', '<'), '&gt;', '>'), '&nbsp;', ' '), '&#[0-9]+;', ' ', 'g'),
               '{WS_RUN_SQL}', ' ', 'g')) AS description,
             COALESCE(NULLIF(x.it ->> 'location', ''), 'Remote') AS location,
             TRY_CAST(trunc(TRY_CAST(x.it ->> 'salary_min' AS DOUBLE)) AS BIGINT) AS raw_min,
             TRY_CAST(trunc(TRY_CAST(x.it ->> 'salary_max' AS DOUBLE)) AS BIGINT) AS raw_max
      FROM x JOIN feed_payloads f USING (request_seq)
      WHERE COALESCE(x.it ->> 'id', '') <> '' AND COALESCE(x.it ->> 'position', '') <> ''),
d AS (SELECT *, row_number() OVER (PARTITION BY request_seq, id ORDER BY item_pos) AS nth FROM q),
m AS (SELECT *, CASE WHEN raw_min > 10000 THEN raw_min END AS a,
                CASE WHEN raw_max > 10000 THEN raw_max END AS b
      FROM d WHERE nth = 1 AND description IS NOT NULL AND description <> ''),
w AS (SELECT *, CASE WHEN a > b THEN b ELSE a END AS lo0, CASE WHEN a > b THEN a ELSE b END AS hi0
      FROM m),
s AS (SELECT *, CASE WHEN lo0 BETWEEN 10000 AND 2000000 THEN lo0 END AS lo,
                CASE WHEN hi0 BETWEEN 10000 AND 2000000 THEN hi0 END AS hi FROM w),
c AS (SELECT s.request_seq, s.item_pos, arg_min(h.country_code, h.hint_rank) AS country
      FROM s JOIN location_hints h ON h.feed = 'remoteok' AND contains(lower(s.location), h.hint)
      GROUP BY ALL)
SELECT id AS source_id, 'remoteok' AS source_platform,
       COALESCE(NULLIF(it ->> 'url', ''), it ->> 'apply_url') AS source_url,
       it ->> 'position' AS title_raw,
       COALESCE(NULLIF(it ->> 'company', ''), 'Unknown') AS company_name,
       CAST(NULL AS VARCHAR) AS company_domain, location AS location_raw,
       location AS location_city, COALESCE(c.country, 'US') AS location_country,
       'remote' AS work_modality, 'full_time' AS employment_type,
       CAST(NULL AS VARCHAR) AS seniority_level, description AS description_raw,
       CAST(lo AS INTEGER) AS salary_min, CAST(hi AS INTEGER) AS salary_max,
       'USD' AS salary_currency,
       CASE WHEN lo IS NOT NULL OR hi IS NOT NULL THEN 'posted' END AS salary_source,
       COALESCE({_iso_sql("it ->> 'date'")}, fetched_at) AS posted_at,
       1 AS feed_rank, s.request_seq, s.item_pos
FROM s LEFT JOIN c USING (request_seq, item_pos)
"""
