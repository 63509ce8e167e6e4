"""Posting search, skill filters, paging and the nested posting view.

Paging uses Spark's distributed top-k (``orderBy(...).offset(...).limit(...)``
plans as TakeOrderedAndProject), so a page never sorts the whole table in one
task. That top-k keeps every row up to the page, so a deep page first looks for
the row it starts with: rows are counted per range of the sort key, and only the
range that holds the offset is divided further and at last sorted. Details for
a page are joined only for the page's ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.operators.common import is_live, ranked, ts_lit

SORTS = ("newest", "oldest", "salary_desc", "salary_asc")
MAX_PAGE_SIZE = 100
# Offsets beyond this are found by counting ranges.
DEEP_OFFSET = 10_000
# Most rows that one task sorts to find where a deep page starts.
RANGE_ROWS = 100_000
# Ranges counted at a time.
RANGES = 64
SEARCH_COLUMNS = ("job_id", "title_raw", "location_country", "work_modality", "salary_min",
                  "posted_at")
COMPANY_FIELDS = (("company_id", "company_id"), ("company_name", "company_name"),
                  ("domain", "company_domain"), ("industry", "company_industry"),
                  ("company_stage", "company_stage"))
SALARY_FIELDS = ("salary_min", "salary_max", "salary_currency", "salary_source")


def search_postings(postings: DataFrame, q: str | None = None, family: str | None = None,
                    company_id: str | None = None, location: str | None = None,
                    country: str | None = None, modality: str | None = None,
                    seniority: str | None = None, salary_min: int | None = None,
                    posted_after: dt.datetime | None = None) -> DataFrame:
    """Live postings matching every given filter (empty or NULL filters are
    ignored). ``q`` is a case-insensitive substring of the raw title or the
    cleaned description; ``location`` likewise on the city; ``country`` is
    compared upper-cased; salary and date keep values at or above the bound.
    """
    df = postings.where(is_live())
    if q:
        needle = q.lower()
        df = df.where(F.coalesce(F.lower("title_raw").contains(needle), F.lit(False))
                      | F.coalesce(F.lower("description_cleaned").contains(needle), F.lit(False)))
    if family:
        df = df.where(F.col("title_family") == family)
    if company_id:
        df = df.where(F.col("company_id") == company_id)
    if location:
        df = df.where(F.lower("location_city").contains(location.lower()))
    if country:
        df = df.where(F.col("location_country") == country.upper())
    if modality:
        df = df.where(F.col("work_modality") == modality)
    if seniority:
        df = df.where(F.col("seniority_level") == seniority)
    if salary_min:
        df = df.where(F.col("salary_min") >= salary_min)
    if posted_after:
        df = df.where(F.col("posted_at") >= ts_lit(posted_after))
    return df


def postings_with_all_skills(postings: DataFrame, skills: DataFrame,
                             names: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Live postings carrying every listed skill (names trimmed, exact case).

    Output: job_id and the number of listed names matched. An empty list
    applies no filter (count 0).
    """
    wanted = sorted({n.strip() for n in names})
    live = postings.where(is_live()).select("job_id")
    if not wanted:
        return live.select("job_id", F.lit(0).cast("long").alias("skill_count"))
    matched = (skills.where(F.col("skill_name").isin(*wanted))
               .groupBy("job_id").agg(F.countDistinct("skill_name").alias("skill_count"))
               .where(F.col("skill_count") == len(wanted)))
    return (live.join(matched, "job_id")
            .select("job_id", F.col("skill_count").cast("long").alias("skill_count")))


def sort_order(sort: str) -> list[Column]:
    """Ordering of a result page; remaining ties by job_id ascending."""
    if sort == "newest":
        return [F.col("posted_at").desc_nulls_first(), F.col("job_id")]
    if sort == "oldest":
        return [F.col("posted_at").asc_nulls_last(), F.col("job_id")]
    if sort == "salary_desc":
        return [F.col("salary_min").desc_nulls_last(), F.col("posted_at").desc_nulls_first(),
                F.col("job_id")]
    if sort == "salary_asc":
        return [F.col("salary_min").asc_nulls_last(), F.col("posted_at").desc_nulls_first(),
                F.col("job_id")]
    raise ValueError(f"sort must be one of {SORTS}")


def sort_keys(sort: str) -> list[Column]:
    """The order of :func:`sort_order` as whole numbers, all ascending and never
    null, followed by ``job_id`` itself."""
    last = F.lit(2**63 - 1)
    posted = F.unix_micros("posted_at")
    newest = F.coalesce(-posted, F.lit(-2**63))
    salary = F.col("salary_min").cast("long")
    return {"newest": [newest], "oldest": [F.coalesce(posted, last)],
            "salary_desc": [F.coalesce(-salary, last), newest],
            "salary_asc": [F.coalesce(salary, last), newest]}[sort] + [F.col("job_id")]


def _id_piece(place: int) -> Column:
    """Seven bytes of ``job_id`` from ``place`` on as a number that sorts like them."""
    piece = F.hex(F.substring(F.col("job_id").cast("binary"), place + 1, 7))
    return F.conv(F.rpad(piece, 14, "0"), 16, 10).cast("long")


def row_at(matches: DataFrame, sort: str, offset: int):
    """Sort keys of the row that ``offset`` rows precede, or None beyond the last.

    Each pass over the rest counts it per range of one key and goes on with the
    range that holds the row. A key value that many rows share becomes a range
    of its own, and the next key divides it. Job ids are told apart by 21 bytes.
    """
    keys = sort_keys(sort)
    rest = matches.select(*[k.alias(f"k{i}") for i, k in enumerate(keys)], "job_id")
    columns = [F.col(f"k{i}") for i in range(len(keys) - 1)]
    for key in columns + [_id_piece(place) for place in (0, 7, 14)]:
        while True:
            shares = [i / RANGES for i in range(1, RANGES)]
            rows, low, high, bounds = rest.agg(F.count("*"), F.min(key), F.max(key),
                                               F.percentile_approx(key, shares)).first()
            if offset >= rows:
                return None
            if rows <= RANGE_ROWS or low == high:
                break
            # A bound just below each bound keeps a common value to itself.
            bounds = sorted({b for bound in bounds for b in (bound - 1, bound) if low <= b < high})
            place = sum(((key > b).cast("int") for b in bounds), F.lit(0))
            counts = dict(rest.groupBy(place.alias("place")).count().collect())
            at = 0
            while offset >= counts.get(at, 0):
                offset -= counts.get(at, 0)
                at += 1
            if at > 0:
                rest = rest.where(key > bounds[at - 1])
            if at < len(bounds):
                rest = rest.where(key <= bounds[at])
        if rows <= RANGE_ROWS:
            break
    order = [f"k{i}" for i in range(len(keys))]
    return rest.select(*order).orderBy(*order).offset(offset).limit(1).first()


def from_row(matches: DataFrame, sort: str, start) -> DataFrame:
    """``matches`` from the row with the sort keys ``start`` on."""
    keys = sort_keys(sort)
    reached = keys[-1] >= F.lit(start[-1])
    for key, value in zip(reversed(keys[:-1]), reversed(start[:-1])):
        reached = (key > F.lit(value)) | ((key == F.lit(value)) & reached)
    return matches.where(reached)


def page_postings(matches: DataFrame, sort: str = "newest", page_size: int = 20,
                  offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+page_size`` of ``matches`` in the sort order,
    with ``page_rank`` within the page and the total match count.

    An offset beyond ``DEEP_OFFSET`` runs a few counts at once, which need
    distinct ``job_id``s."""
    order = sort_order(sort)
    page_size = max(1, min(page_size, MAX_PAGE_SIZE))
    total = matches.agg(F.count(F.lit(1))).scalar()
    page = matches
    if offset > DEEP_OFFSET:
        start = row_at(matches, sort, offset)
        page, offset = (from_row(matches, sort, start) if start else matches.limit(0)), 0
    page = page.orderBy(*order).offset(offset).limit(page_size)
    return (ranked(page, [], order, "page_rank")
            .withColumn("total_count", total.cast("long")))


def keyset_page_postings(postings: DataFrame, cursor_posted_at: dt.datetime,
                         cursor_job_id: str, page_size: int = 20) -> DataFrame:
    """Next page of live postings, newest first, strictly after the cursor
    ``(posted_at, job_id)``; ``has_next`` is true when the page is full."""
    page_size = max(1, min(page_size, MAX_PAGE_SIZE))
    ts = ts_lit(cursor_posted_at)
    after = ((F.col("posted_at") < ts)
             | ((F.col("posted_at") == ts) & (F.col("job_id") < F.lit(cursor_job_id))))
    order = [F.col("posted_at").desc(), F.col("job_id").desc()]
    page = (postings.where(is_live() & F.col("posted_at").isNotNull() & after)
            .select("job_id", "posted_at").orderBy(*order).limit(page_size))
    from pyspark.sql import Window
    return (ranked(page, [], order, "page_rank")
            .withColumn("has_next", F.count(F.lit(1)).over(Window.partitionBy()) == page_size)
            .select("page_rank", "job_id", "posted_at", "has_next"))


def posting_details(postings: DataFrame, companies: DataFrame, skills: DataFrame,
                    job_id: str | None = None) -> DataFrame:
    """Flat view of postings with employer fields, location, salary (NULL when
    both bounds are missing) and the name-sorted skill list."""
    if job_id:
        postings = postings.where(F.col("job_id") == job_id)
    return _details(postings, companies, skills)


def _details(postings: DataFrame, companies: DataFrame, skills: DataFrame,
             extra: tuple[str, ...] = ()) -> DataFrame:
    comp = companies.select(*[F.col(src).alias("c_" + dst) for src, dst in COMPANY_FIELDS])
    skill_lists = (skills.join(postings.select("job_id"), "job_id", "left_semi")
                   .groupBy("job_id")
                   .agg(F.sort_array(F.collect_list("skill_name")).alias("skills")))
    has_salary = F.col("salary_min").isNotNull() | F.col("salary_max").isNotNull()
    joined = (postings
              .join(comp, postings["company_id"] == comp["c_company_id"], "left")
              .join(skill_lists, "job_id", "left"))
    return joined.select(
        *extra, "job_id", "title_raw", "title_family", "seniority_level", "work_modality",
        "posted_at",
        *[F.col("c_" + dst).alias(dst) for _, dst in COMPANY_FIELDS],
        "location_raw", "location_city", "location_country",
        *[F.when(has_salary, F.col(c)).alias(c) for c in SALARY_FIELDS],
        F.coalesce("skills", F.array().cast("array<string>")).alias("skills"))


def job_search_page(postings: DataFrame, companies: DataFrame, skills: DataFrame,
                    q: str | None = "data", skill_names=("SQL",), sort: str = "newest",
                    page_size: int = 20, offset: int = 0, **filters) -> DataFrame:
    """One search request: filters, required skills, sort and page, then the
    posting details of the page's rows only."""
    matches = search_postings(postings, q=q, **filters)
    if skill_names:
        matches = matches.join(postings_with_all_skills(postings, skills, list(skill_names))
                               .select("job_id"), "job_id", "left_semi")
    page = page_postings(matches, sort, page_size, offset)
    details = _details(page.select("job_id", "page_rank", "total_count", "title_raw",
                                   "title_family", "seniority_level", "work_modality",
                                   "posted_at", "company_id", "location_raw", "location_city",
                                   "location_country", *SALARY_FIELDS),
                       companies, skills, extra=("page_rank", "total_count"))
    return details.select("page_rank", "job_id", "title_raw", "posted_at", "total_count",
                          *[dst for _, dst in COMPANY_FIELDS], *SALARY_FIELDS, "skills")


# ---- reference SQL (DuckDB, tables as views under their names) ---------------

_LIVE = "is_active AND source_platform <> 'seed'"

SEARCH_POSTINGS_SQL = f"""
SELECT job_id, title_raw, location_country, work_modality, salary_min, posted_at
FROM job_postings
WHERE {_LIVE}
  AND (COALESCE(contains(lower(title_raw), 'engineer'), false)
       OR COALESCE(contains(lower(description_cleaned), 'engineer'), false))
  AND location_country = 'US' AND work_modality = 'remote' AND salary_min >= 100000
  AND posted_at >= TIMESTAMP '2026-01-01 00:00:00'
"""

POSTINGS_WITH_ALL_SKILLS_SQL = f"""
SELECT p.job_id, CAST(COUNT(DISTINCT s.skill_name) AS BIGINT) AS skill_count
FROM job_postings p JOIN job_skills s ON s.job_id = p.job_id
WHERE {_LIVE.replace('is_active', 'p.is_active').replace('source_platform', 'p.source_platform')}
  AND s.skill_name IN ('SQL', 'Python', 'Apache Spark')
GROUP BY 1 HAVING COUNT(DISTINCT s.skill_name) = 3
"""

PAGE_POSTINGS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY salary_min DESC NULLS LAST,
                                          posted_at DESC NULLS FIRST, job_id) - 20 AS INTEGER)
           AS page_rank,
         job_id, salary_min, posted_at, CAST(COUNT(*) OVER () AS BIGINT) AS total_count
  FROM job_postings WHERE {_LIVE})
WHERE page_rank BETWEEN 1 AND 20
"""

KEYSET_PAGE_POSTINGS_SQL = f"""
WITH page AS (
  SELECT job_id, posted_at FROM job_postings
  WHERE {_LIVE} AND posted_at IS NOT NULL
    AND (posted_at < TIMESTAMP '2026-06-01 00:00:00'
         OR (posted_at = TIMESTAMP '2026-06-01 00:00:00' AND job_id < '8'))
  ORDER BY posted_at DESC, job_id DESC LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY posted_at DESC, job_id DESC) AS INTEGER) AS page_rank,
       job_id, posted_at, (COUNT(*) OVER ()) = 20 AS has_next
FROM page
"""

_DETAILS_SELECT = """
  p.job_id, p.title_raw, p.title_family, p.seniority_level, p.work_modality, p.posted_at,
  c.company_id, c.company_name, c.domain AS company_domain, c.industry AS company_industry,
  c.company_stage, p.location_raw, p.location_city, p.location_country,
  CASE WHEN p.salary_min IS NOT NULL OR p.salary_max IS NOT NULL THEN p.salary_min END AS salary_min,
  CASE WHEN p.salary_min IS NOT NULL OR p.salary_max IS NOT NULL THEN p.salary_max END AS salary_max,
  CASE WHEN p.salary_min IS NOT NULL OR p.salary_max IS NOT NULL THEN p.salary_currency END
    AS salary_currency,
  CASE WHEN p.salary_min IS NOT NULL OR p.salary_max IS NOT NULL THEN p.salary_source END
    AS salary_source,
  COALESCE(k.skills, []::VARCHAR[]) AS skills
"""

POSTING_DETAILS_SQL = f"""
SELECT {_DETAILS_SELECT}
FROM job_postings p LEFT JOIN companies c ON c.company_id = p.company_id
LEFT JOIN (SELECT job_id, list_sort(list(skill_name)) AS skills FROM job_skills GROUP BY 1) k
  ON k.job_id = p.job_id
"""

JOB_SEARCH_PAGE_SQL = f"""
WITH m AS (
  SELECT p.* FROM job_postings p
  WHERE p.is_active AND p.source_platform <> 'seed'
    AND (COALESCE(contains(lower(p.title_raw), 'data'), false)
         OR COALESCE(contains(lower(p.description_cleaned), 'data'), false))
    AND EXISTS (SELECT 1 FROM job_skills s WHERE s.job_id = p.job_id AND s.skill_name = 'SQL')),
r AS (SELECT *, row_number() OVER (ORDER BY posted_at DESC NULLS FIRST, job_id) AS page_rank,
             COUNT(*) OVER () AS total_count FROM m)
SELECT CAST(p.page_rank AS INTEGER) AS page_rank, p.job_id, p.title_raw, p.posted_at,
       CAST(p.total_count AS BIGINT) AS total_count,
       c.company_id, c.company_name, c.domain AS company_domain, c.industry AS company_industry,
       c.company_stage,
       CASE WHEN p.salary_min IS NOT NULL OR p.salary_max IS NOT NULL THEN p.salary_min END,
       CASE WHEN p.salary_min IS NOT NULL OR p.salary_max IS NOT NULL THEN p.salary_max END,
       CASE WHEN p.salary_min IS NOT NULL OR p.salary_max IS NOT NULL THEN p.salary_currency END,
       CASE WHEN p.salary_min IS NOT NULL OR p.salary_max IS NOT NULL THEN p.salary_source END,
       COALESCE(k.skills, []::VARCHAR[]) AS skills
FROM r p LEFT JOIN companies c ON c.company_id = p.company_id
LEFT JOIN (SELECT job_id, list_sort(list(skill_name)) AS skills FROM job_skills GROUP BY 1) k
  ON k.job_id = p.job_id
WHERE p.page_rank <= 20
"""
