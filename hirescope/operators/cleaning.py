"""Cleaning, parsing and validation of raw postings.

Every operator here is a row-wise projection or filter made of built-in
column expressions, so it fuses into the scan stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.rules import country_expr, location_rules
from hirescope.functions.text import clean_html, is_blank, strip_ws

ARRIVAL = ["feed_rank", "request_seq", "item_pos"]

# Allowed values of the enumerated posting columns.
ENUMS = {
    "source_platform": ("linkedin", "indeed", "remoteok", "remotive", "arbeitnow", "adzuna",
                        "jooble", "yc_jobs", "career_page", "seed", "other"),
    "work_modality": ("remote", "hybrid", "onsite", "unspecified"),
    "employment_type": ("full_time", "part_time", "contract", "internship"),
    "seniority_level": ("intern", "junior", "mid", "senior", "staff", "principal", "executive"),
    "salary_source": ("posted", "inferred", "glassdoor_enrichment"),
}
# Columns that must hold non-blank text.
REQUIRED = ("source_id", "source_platform", "title_raw", "company_name", "description_raw")
# Longest allowed text per column.
MAX_LENGTH = {"source_id": 255, "title_raw": 500, "location_raw": 255, "location_city": 100,
              "location_country": 2, "salary_currency": 3}
# Values filled in before validation.
DEFAULTS = {"work_modality": "unspecified", "employment_type": "full_time",
            "location_country": "US", "salary_currency": "USD"}

SALARY_FLOOR = 10_000
SALARY_CEILING = 2_000_000

# Id prefixes that tell apart the feeds stored under platform "other".
OTHER_FEED_PREFIXES = (("himalayas_", "himalayas"), ("jobicy_", "jobicy"), ("muse_", "themuse"),
                       ("wwr_", "weworkremotely"), ("serp_", "serpapi"))


def clean_descriptions(df: DataFrame, dialect: str = "entities", col: str = "description_raw",
                       out: str = "description_cleaned") -> DataFrame:
    """Add the cleaned description and drop rows left empty (or NULL)."""
    cleaned = df.withColumn(out, clean_html(F.col(col), dialect))
    return cleaned.where(F.col(out).isNotNull() & (F.col(out) != ""))


def normalize_posted_at(df: DataFrame) -> DataFrame:
    """``posted_at`` falls back to ``fetched_at``; later times are kept."""
    return df.withColumn("posted_at", F.coalesce("posted_at", "fetched_at"))


def sanitize_salary_columns(lo: Column, hi: Column, dialect: str = "generic") -> tuple[Column, Column]:
    """Plausible salary bounds: NULL outside 10,000..2,000,000 (inclusive).

    The ``remoteok`` dialect first drops bounds of 10,000 or less and swaps
    an inverted pair.
    """
    if dialect == "remoteok":
        lo = F.when(lo > SALARY_FLOOR, lo)
        hi = F.when(hi > SALARY_FLOOR, hi)
        swap = lo.isNotNull() & hi.isNotNull() & (lo > hi)
        lo, hi = F.when(swap, hi).otherwise(lo), F.when(swap, lo).otherwise(hi)
    elif dialect != "generic":
        raise ValueError(f"unknown salary dialect {dialect!r}")
    return (F.when(lo.between(SALARY_FLOOR, SALARY_CEILING), lo),
            F.when(hi.between(SALARY_FLOOR, SALARY_CEILING), hi))


def sanitize_salaries(df: DataFrame, dialect: str = "generic") -> DataFrame:
    """Null implausible salary bounds; ``salary_source`` passes unchanged."""
    lo, hi = sanitize_salary_columns(F.col("salary_min"), F.col("salary_max"), dialect)
    return df.withColumns({"salary_min": lo.cast("int"), "salary_max": hi.cast("int")})


def salary_range(text: Column, dialect: str) -> Column:
    """Free-text salary to ``struct<salary_min:bigint, salary_max:bigint>``.

    ``remotive``: lower-case, drop commas and spaces, read decimals with an
    optional trailing ``k`` (x1000), truncate, keep values >= 10,000.
    ``jooble``: drop commas, take digit runs, keep values > 1,000.
    The first two kept values, sorted, are the range; one value has no max.
    """
    if dialect == "remotive":
        s = F.replace(F.replace(F.lower(text), F.lit(","), F.lit("")), F.lit(" "), F.lit(""))
        pattern = r"(?U)\$?(\d+(?:\.\d+)?)(k?)"
        nums = F.regexp_extract_all(s, F.lit(pattern), 1)
        ks = F.regexp_extract_all(s, F.lit(pattern), 2)
        values = F.zip_with(nums, ks, lambda n, k: F.when(
            k == "k", n.try_cast("double") * 1000).otherwise(n.try_cast("double")))
        kept = F.filter(values, lambda v: v >= SALARY_FLOOR)
        kept = F.transform(kept, lambda v: v.try_cast("bigint"))
    elif dialect == "jooble":
        s = F.replace(text, F.lit(","), F.lit(""))
        nums = F.regexp_extract_all(s, F.lit(r"[0-9]+"), 0)
        kept = F.filter(F.transform(nums, lambda n: n.try_cast("bigint")), lambda v: v > 1000)
    else:
        raise ValueError(f"unknown salary text dialect {dialect!r}")
    first = F.get(kept, 0)
    second = F.get(kept, 1)
    lo = F.when(second.isNull(), first).otherwise(F.least(first, second))
    hi = F.when(second.isNotNull(), F.greatest(first, second))
    return F.when(text.isNull(), F.lit(None)).otherwise(
        F.struct(lo.alias("salary_min"), hi.alias("salary_max")))


def feed_of(platform: Column, source_id: Column) -> Column:
    """The feed a raw posting came from: its platform, or its id prefix for
    platform ``other``."""
    expr = None
    for prefix, feed in OTHER_FEED_PREFIXES:
        cond = (platform == "other") & source_id.startswith(prefix)
        expr = F.when(cond, F.lit(feed)) if expr is None else expr.when(cond, F.lit(feed))
    return expr.otherwise(platform)


def resolve_country(df: DataFrame, location_hints: DataFrame | dict,
                    feeds: tuple[str, ...] | None = None) -> DataFrame:
    """Country of each posting by its feed's ordered hint list.

    remoteok, remotive, arbeitnow, weworkremotely: substring of the
    lower-cased location; themuse: per location piece; himalayas and jobicy:
    exact match (himalayas on the city). No hit gives US; rows of feeds
    without hints keep their country. ``location_hints`` is the hint table or
    its rules as read by :func:`location_rules`.
    """
    rules = location_hints if isinstance(location_hints, dict) else location_rules(location_hints)
    feed = feed_of(F.col("source_platform"), F.col("source_id"))
    expr = None
    for name, (mode, pairs) in sorted(rules.items()):
        if feeds is not None and name not in feeds:
            continue
        text = F.col("location_city") if name == "himalayas" else F.col("location_raw")
        value = country_expr(text, mode, pairs)
        expr = F.when(feed == name, value) if expr is None else expr.when(feed == name, value)
    if expr is None:
        return df
    return df.withColumn("location_country", expr.otherwise(F.col("location_country")))


def modality_from_text(text: Column, hybrid: bool = True) -> Column:
    """remote if the lower-cased text contains 'remote', else hybrid if it
    contains 'hybrid' (when allowed), else onsite."""
    low = F.lower(text)
    out = F.when(low.contains("remote"), F.lit("remote"))
    if hybrid:
        out = out.when(low.contains("hybrid"), F.lit("hybrid"))
    return out.otherwise(F.lit("onsite"))


def classify_work_modality(df: DataFrame) -> DataFrame:
    """Modality from the title and description keywords."""
    text = F.concat(F.coalesce(F.col("title_raw"), F.lit("")), F.lit(" "),
                    F.coalesce(F.col("description_raw"), F.lit("")))
    return df.withColumn("work_modality", modality_from_text(text))


# Exact job-type lookup of the remotive feed.
REMOTIVE_JOB_TYPES = {"full_time": "full_time", "part_time": "part_time",
                      "contract": "contract", "internship": "internship",
                      "freelance": "contract"}


def employment_from_types(job_types: Column) -> Column:
    """Employment type from an array of job-type strings: the last element that
    names part-time, contract/freelance or internship wins; else full_time."""
    def element(x: Column) -> Column:
        norm = F.replace(F.replace(F.lower(x), F.lit("-"), F.lit("_")), F.lit(" "), F.lit("_"))
        return (F.when(norm.contains("part"), F.lit("part_time"))
                .when(norm.contains("contract") | norm.contains("freelance"), F.lit("contract"))
                .when(norm.contains("intern"), F.lit("internship")))
    return F.aggregate(F.coalesce(job_types, F.array().cast("array<string>")),
                       F.lit("full_time"), lambda acc, x: F.coalesce(element(x), acc))


def employment_from_type(job_type: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in REMOTIVE_JOB_TYPES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, job_type), F.lit("full_time"))


# Keywords of technology tags for the remoteok tag filter.
TAG_KEYWORDS = ("data engineer", "data engineering", "data science", "machine learning", "ml",
                "ai", "backend", "frontend", "devops", "python", "software engineer",
                "product manager", "pm", "analyst", "analytics")


def matching_tags(tags: Column, keywords=TAG_KEYWORDS) -> Column:
    """Number of tags whose lower-cased text contains any keyword."""
    def hit(t: Column) -> Column:
        low = F.lower(t)
        cond = None
        for k in keywords:
            cond = low.contains(k) if cond is None else cond | low.contains(k)
        return F.coalesce(cond, F.lit(False))
    return F.size(F.filter(F.coalesce(tags, F.array().cast("array<string>")), hit)).cast("long")


def validation_reasons() -> Column:
    """Sorted distinct reason codes of a row (empty when valid)."""
    checks = []
    for c in REQUIRED:
        checks.append(F.when(F.col(c).isNull() | is_blank(F.col(c)),
                             F.lit(f"missing_{c}")))
    for c, values in ENUMS.items():
        checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*values), F.lit(f"bad_{c}")))
    for c, limit in MAX_LENGTH.items():
        checks.append(F.when(F.length(F.col(c)) > limit, F.lit(f"too_long_{c}")))
    return F.array_sort(F.array_distinct(F.filter(F.array(*checks), lambda x: x.isNotNull())))


def apply_defaults(df: DataFrame) -> DataFrame:
    for c, value in DEFAULTS.items():
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(value)))
    return df


def validate_postings(raw: DataFrame) -> DataFrame:
    """Defaults applied, then ``reasons`` (sorted codes) and ``is_valid``.

    Codes: ``missing_<col>`` for NULL or blank required text, ``bad_<col>``
    for a value outside its enumeration, ``too_long_<col>`` over the length
    limit. A salary out of range is not a rejection.
    """
    checked = apply_defaults(raw).withColumn("reasons", validation_reasons())
    return checked.withColumn("is_valid", F.size("reasons") == 0)


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with defaults, rejected rows with their reasons)."""
    checked = validate_postings(raw)
    return (checked.where(F.col("is_valid")).drop("reasons", "is_valid"),
            checked.where(~F.col("is_valid")).drop("is_valid"))


# ---- reference SQL (DuckDB, tables as views under their names) ---------------

_ARRIVAL_SQL = "feed_rank, request_seq, item_pos"

NORMALIZE_POSTED_AT_SQL = f"""
SELECT {_ARRIVAL_SQL}, COALESCE(posted_at, fetched_at) AS posted_at FROM raw_postings
"""

SANITIZE_SALARIES_SQL = f"""
SELECT {_ARRIVAL_SQL},
       CASE WHEN salary_min BETWEEN 10000 AND 2000000 THEN salary_min END AS salary_min,
       CASE WHEN salary_max BETWEEN 10000 AND 2000000 THEN salary_max END AS salary_max,
       salary_source
FROM raw_postings
"""

CLASSIFY_WORK_MODALITY_SQL = f"""
SELECT {_ARRIVAL_SQL},
       CASE WHEN contains(t, 'remote') THEN 'remote' WHEN contains(t, 'hybrid') THEN 'hybrid'
            ELSE 'onsite' END AS work_modality
FROM (SELECT *, lower(COALESCE(title_raw, '') || ' ' || COALESCE(description_raw, '')) AS t
      FROM raw_postings)
"""

# Whitespace as Python's str.isspace() sees it, for the blank-text checks.
_BLANK_SQL = ("^[\\s\\x{{0b}}\\x{{1c}}-\\x{{1f}}\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}"
              "\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]*$")


def _validation_sql() -> str:
    checks = []
    for c in REQUIRED:
        checks.append(f"CASE WHEN {c} IS NULL OR regexp_matches({c}, '{_BLANK_SQL.format()}') "
                      f"THEN 'missing_{c}' END")
    for c, values in ENUMS.items():
        allowed = ", ".join(f"'{v}'" for v in values)
        checks.append(f"CASE WHEN {c} IS NOT NULL AND {c} NOT IN ({allowed}) THEN 'bad_{c}' END")
    for c, limit in MAX_LENGTH.items():
        checks.append(f"CASE WHEN length({c}) > {limit} THEN 'too_long_{c}' END")
    return f"""
WITH d AS (
  SELECT * REPLACE (COALESCE(work_modality, 'unspecified') AS work_modality,
                    COALESCE(employment_type, 'full_time') AS employment_type,
                    COALESCE(location_country, 'US') AS location_country,
                    COALESCE(salary_currency, 'USD') AS salary_currency)
  FROM raw_postings),
r AS (SELECT *, list_sort(list_distinct(list_filter([{", ".join(checks)}], lambda x: x IS NOT NULL)))
                AS reasons FROM d)
SELECT {_ARRIVAL_SQL}, source_platform, source_id, len(reasons) = 0 AS is_valid, reasons FROM r
"""


VALIDATE_POSTINGS_SQL = _validation_sql()

# Runs of whitespace as Python's str.isspace() sees them, for the SQL below.
WS_RUN_SQL = ("[\\s\\x{0b}\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
               "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+")

CLEAN_DESCRIPTIONS_SQL = f"""
SELECT {_ARRIVAL_SQL}, d AS description_cleaned FROM (
  SELECT *, trim(regexp_replace(
           replace(replace(replace(replace(replace(replace(
             regexp_replace(description_raw, '<[^>]+>', ' ', 'g'),
             '&amp;', '&'), '&lt;', '<'), '&gt;', '>'), '&nbsp;', ' '), '&#39;', ''''),
             '&quot;', '"'),
           '{WS_RUN_SQL}', ' ', 'g')) AS d
  FROM raw_postings)
WHERE d IS NOT NULL AND d <> ''
"""

RESOLVE_COUNTRY_SQL = f"""
WITH r AS (
  SELECT row_number() OVER () AS rid, *,
         CASE WHEN source_platform = 'other' AND starts_with(source_id, 'himalayas_') THEN 'himalayas'
              WHEN source_platform = 'other' AND starts_with(source_id, 'jobicy_') THEN 'jobicy'
              WHEN source_platform = 'other' AND starts_with(source_id, 'muse_') THEN 'themuse'
              WHEN source_platform = 'other' AND starts_with(source_id, 'wwr_')
                THEN 'weworkremotely'
              WHEN source_platform = 'other' AND starts_with(source_id, 'serp_') THEN 'serpapi'
              ELSE source_platform END AS feed
  FROM raw_postings),
t AS (SELECT r.*, lower(CASE WHEN feed = 'himalayas' THEN location_city ELSE location_raw END)
                  AS txt,
             (SELECT any_value(match_mode) FROM location_hints h WHERE h.feed = r.feed) AS mode
      FROM r),
sub AS (SELECT t.rid, arg_min(h.country_code, h.hint_rank) AS c
        FROM t JOIN location_hints h ON h.feed = t.feed AND t.mode = 'substring'
         AND contains(t.txt, h.hint) GROUP BY 1),
ex AS (SELECT t.rid, arg_min(h.country_code, h.hint_rank) AS c
       FROM t JOIN location_hints h ON h.feed = t.feed AND t.mode = 'exact'
        AND regexp_replace(t.txt, '^{WS_RUN_SQL}|{WS_RUN_SQL}$', '', 'g') = h.hint GROUP BY 1),
pieces AS (SELECT rid, feed, string_split(txt, ', ') AS parts FROM t WHERE mode = 'per_location'),
numbered AS (SELECT rid, feed, parts, generate_subscripts(parts, 1) AS n FROM pieces),
per AS (SELECT p.rid, arg_min(h.country_code, (p.n, h.hint_rank)) AS c
        FROM numbered p JOIN location_hints h ON h.feed = p.feed AND contains(p.parts[p.n], h.hint)
        GROUP BY 1)
SELECT feed_rank, request_seq, item_pos,
       CASE WHEN mode IS NULL THEN location_country
            ELSE COALESCE(sub.c, ex.c, per.c, 'US') END AS location_country
FROM t LEFT JOIN sub USING (rid) LEFT JOIN ex USING (rid) LEFT JOIN per USING (rid)
"""
