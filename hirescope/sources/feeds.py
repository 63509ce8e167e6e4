"""Parsers for landed job-board responses.

Input: a DataFrame of landed responses, one row per request, with columns
``request_seq, feed, body, fetched_at, request_query, request_location,
request_country``. Bodies are parsed with an explicit schema per feed (``from_json`` / ``from_xml``; loose fields are read as text so a
quoted number never turns into NULL), explodes the item array with its
position, keeps the first item per id within each request, drops items whose
cleaned description is empty and maps the rest to raw-posting rows.

All of it is row-wise on the executors: one body is one row, so there is no
shuffle anywhere in parsing, and the per-request duplicate check compares an
item with the ids earlier in its own array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hirescope.functions.rules import country_expr, location_rules
from hirescope.functions.text import clean_html, first_nonempty, strip_ws
from hirescope.operators import cleaning as CL

RAW_COLUMNS = ["source_id", "source_platform", "source_url", "title_raw", "company_name",
               "company_domain", "location_raw", "location_city", "location_country",
               "work_modality", "employment_type", "seniority_level", "description_raw",
               "salary_min", "salary_max", "salary_currency", "salary_source", "posted_at",
               "feed_rank", "request_seq", "item_pos"]

# Priority of each feed in arrival order (lower arrives first).
FEED_RANK = {"remoteok": 1, "remotive": 2, "arbeitnow": 3, "himalayas": 4, "jobicy": 5,
             "themuse": 6, "weworkremotely": 7, "adzuna": 8, "jooble": 9, "serpapi": 10}
# Order of the adzuna request countries within that feed.
ADZUNA_COUNTRY_ORDER = ("us", "gb", "in", "au", "de", "ca")
# Salary currency of adzuna requests by requested country.
ADZUNA_CURRENCY = {"us": "USD", "gb": "GBP", "ca": "CAD", "au": "AUD", "de": "EUR",
                   "in": "INR"}
# Salary currency of jooble requests by requested country.
JOOBLE_CURRENCY = {"US": "USD", "GB": "GBP", "DE": "EUR", "IN": "INR"}
# Link prefix of himalayas postings.
HIMALAYAS_URL = "https://himalayas.app/jobs/"

# Body schemas: the item arrays with every field the parsers read.
BODY_SCHEMAS = {
    "remoteok": ("array<struct<id:string,position:string,company:string,description:string,"
                 "location:string,url:string,apply_url:string,date:string,salary_min:string,"
                 "salary_max:string,tags:array<string>>>"),
    "remotive": ("struct<jobs:array<struct<id:string,title:string,company_name:string,"
                 "description:string,candidate_required_location:string,url:string,"
                 "publication_date:string,salary:string,job_type:string>>>"),
    "arbeitnow": ("struct<data:array<struct<slug:string,title:string,company_name:string,"
                  "description:string,remote:string,location:string,url:string,"
                  "created_at:string,job_types:array<string>>>>"),
    "himalayas": ("struct<jobs:array<struct<id:string,slug:string,title:string,"
                  "description:string,company:struct<name:string,headquarters:string>,"
                  "createdAt:string,publishedAt:string>>>"),
    "jobicy": ("struct<jobs:array<struct<id:string,jobTitle:string,companyName:string,"
               "companyUrl:string,jobDescription:string,description:string,jobGeo:string,"
               "url:string,jobUri:string,pubDate:string>>>"),
    "themuse": ("struct<results:array<struct<id:string,name:string,contents:string,"
                "company:struct<name:string>,locations:array<struct<name:string>>,"
                "refs:struct<landing_page:string>,publication_date:string>>>"),
    "weworkremotely": ("channel struct<item: array<struct<title:string,link:string,guid:string,"
                       "description:string,pubDate:string,`wwr:company`:string,"
                       "`wwr:region`:string>>>"),
    "adzuna": ("struct<results:array<struct<id:string,title:string,description:string,"
               "company:struct<display_name:string>,location:struct<display_name:string,"
               "area:array<string>>,salary_min:string,salary_max:string,created:string,"
               "redirect_url:string>>>"),
    "jooble": ("struct<jobs:array<struct<id:string,title:string,company:string,snippet:string,"
               "description:string,location:string,salary:string,link:string>>>"),
    "serpapi": ("struct<jobs_results:array<struct<title:string,company_name:string,"
                "location:string,description:string,snippet:string,"
                "apply_options:array<struct<link:string>>,"
                "detected_extensions:struct<posted_at:string>>>>"),
}
ITEM_FIELD = {"remoteok": None, "remotive": "jobs", "arbeitnow": "data", "himalayas": "jobs",
              "jobicy": "jobs", "themuse": "results", "weworkremotely": None, "adzuna": "results",
              "jooble": "jobs", "serpapi": "jobs_results"}


# Where the parsers put a body that does not parse.
CORRUPT = "_corrupt_record"
# Responses that one task parses, some tens of kilobytes each.
BODIES_PER_TASK = 500
REQUEST = ("feed", "request_seq", "fetched_at", "request_query", "request_location",
           "request_country")


# ---- shared helpers ---------------------------------------------------------

def _parsed_body(feed: str) -> Column:
    schema = BODY_SCHEMAS[feed]
    if feed == "weworkremotely":
        return F.from_xml(F.col("body"), f"{schema}, {CORRUPT} string")
    if ITEM_FIELD[feed]:
        schema = f"{schema[:-1]},{CORRUPT}:string>"
    return F.from_json(F.col("body"), schema)


def spread_bodies(payloads: DataFrame) -> DataFrame:
    """The responses dealt evenly over tasks, about ``BODIES_PER_TASK`` to each.

    A landed file may keep any number of responses in one row group, which a
    single task would have to parse.
    """
    tasks = payloads.count() // BODIES_PER_TASK + 1
    return payloads.repartition(tasks, "request_seq") if tasks > 1 else payloads


def parse_bodies(payloads: DataFrame, feeds: tuple[str, ...] = tuple(FEED_RANK)) -> DataFrame:
    """Each response of ``feeds`` parsed once.

    One row per response: its request, one column per feed with the item array
    of that feed's responses, and ``bad_body``, the text of a body that does
    not parse. A body that parses but has no item array is not bad.
    """
    of_feed = {f: F.col("feed") == f for f in feeds}
    parsed = (payloads.where(F.col("feed").isin(*feeds))
              .select(*REQUEST, "body", *[F.when(of_feed[f], _parsed_body(f)).alias(f)
                                          for f in feeds]))
    items, bad = {}, F.lit(False)
    for f in feeds:
        body, corrupt = F.col(f), F.lit(False)
        if f == "weworkremotely":
            items[f] = body["channel"]["item"]
        else:
            items[f] = body[ITEM_FIELD[f]] if ITEM_FIELD[f] else body
        if items[f] is not body:
            corrupt = body[CORRUPT].isNotNull()
        bad = bad | (of_feed[f] & items[f].isNull() & (body.isNull() | corrupt))
    return parsed.select(*REQUEST, *[items[f].alias(f) for f in feeds],
                         F.when(bad, F.col("body")).alias("bad_body"))


def iso_timestamp(text: Column) -> Column:
    """ISO 8601 text (with Z, an offset, or no zone read as UTC) to a timestamp."""
    trimmed = strip_ws(text)
    return F.when(trimmed.rlike(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}.*)?$"),
                  F.try_to_timestamp(trimmed))


def rfc2822_timestamp(text: Column) -> Column:
    """RFC 2822 dates ("Mon, 14 Apr 2025 19:43:29 +0000") to a timestamp."""
    body = F.regexp_replace(strip_ws(text), r"^[A-Za-z]+,\s*", "")
    return F.coalesce(F.try_to_timestamp(body, F.lit("d MMM yyyy HH:mm:ss Z")),
                      F.try_to_timestamp(body, F.lit("d MMM yyyy HH:mm:ss z")))


def epoch_timestamp(text: Column) -> Column:
    """Epoch seconds given as a number or numeric text."""
    seconds = strip_ws(text).try_cast("double")
    return F.when(seconds.isNotNull(), F.timestamp_seconds(seconds))


def before_comma(text: Column) -> Column:
    return strip_ws(F.substring_index(text, ",", 1))


def _exploded(bodies: DataFrame, feed: str) -> DataFrame:
    """One row per item of ``feed``'s parsed bodies, first per id in a request.

    An item is kept when the first occurrence of its id in the request's item
    array is its own position.
    """
    id_of = ITEM_ID[feed]
    rows = (bodies.where((F.col("feed") == feed) & F.col(feed).isNotNull())
            .select(*REQUEST[1:], F.transform(feed, id_of).alias("ids"),
                    F.posexplode(feed).alias("item_pos", "it")))
    first = F.array_position(F.col("ids"), id_of(F.col("it"))) == F.col("item_pos") + 1
    return (rows.where(F.coalesce(first, F.lit(False)))
            .select(*REQUEST[1:], F.col("item_pos").cast("int").alias("item_pos"), "it"))


def _finish(rows: DataFrame, feed: str, platform: str, **cols: Column) -> DataFrame:
    """Apply the common defaults, drop empty descriptions, project raw columns."""
    defaults = {
        "company_domain": F.lit(None).cast("string"),
        "employment_type": F.lit("full_time"),
        "seniority_level": F.lit(None).cast("string"),
        "salary_min": F.lit(None).cast("int"),
        "salary_max": F.lit(None).cast("int"),
        "salary_currency": F.lit("USD"),
        "salary_source": F.lit(None).cast("string"),
        "location_country": F.lit(None).cast("string"),
        "work_modality": F.lit("remote"),
        "source_url": F.lit(None).cast("string"),
    }
    defaults.update(cols)
    posted = defaults.pop("posted_at")
    # Cleaning is costly: as a generated column it runs once, where a filter would repeat it.
    rows = rows.select("*", F.explode(F.array(defaults.pop("description_raw")))
                       .alias("description_raw"))
    out = rows.select(
        defaults.pop("source_id").cast("string").alias("source_id"),
        F.lit(platform).alias("source_platform"),
        *[defaults.pop(c).alias(c) for c in
          ("source_url", "title_raw", "company_name", "company_domain", "location_raw",
           "location_city", "location_country", "work_modality", "employment_type",
           "seniority_level")], "description_raw",
        defaults.pop("salary_min").cast("int").alias("salary_min"),
        defaults.pop("salary_max").cast("int").alias("salary_max"),
        defaults.pop("salary_currency").alias("salary_currency"),
        defaults.pop("salary_source").alias("salary_source"),
        F.coalesce(posted, F.col("fetched_at")).alias("posted_at"),
        F.lit(FEED_RANK[feed]).cast("int").alias("feed_rank"),
        "request_seq", "item_pos", "fetched_at", _request_rank(feed).alias("request_rank"))
    if defaults:
        raise ValueError(f"unused columns {sorted(defaults)}")
    return out.where(F.col("description_raw").isNotNull() & (F.col("description_raw") != ""))


def _request_rank(feed: str) -> Column:
    """Order of a request within its feed before ``request_seq``: adzuna
    requests go country by country."""
    if feed != "adzuna":
        return F.lit(0)
    ranks = F.create_map(*[F.lit(x) for i, c in enumerate(ADZUNA_COUNTRY_ORDER) for x in (c, i)])
    return F.coalesce(F.try_element_at(ranks, F.lower(F.col("request_country"))),
                      F.lit(len(ADZUNA_COUNTRY_ORDER)))


# Arrival order of parsed feed rows: feed, request order, request, item.
FEED_ARRIVAL = ("feed_rank", "request_rank", "request_seq", "item_pos")


def _posted_source(lo: Column, hi: Column) -> Column:
    return F.when(lo.isNotNull() | hi.isNotNull(), F.lit("posted"))


def _company(name: Column, trim: bool = False) -> Column:
    value = first_nonempty(name, F.lit("Unknown"))
    return strip_ws(value) if trim else value


def _with_country(df: DataFrame, location_hints: DataFrame, feed: str) -> DataFrame:
    return CL.resolve_country(df, location_hints, feeds=(feed,))


# ---- the ten feeds ----------------------------------------------------------

def parse_remoteok(bodies: DataFrame, location_hints: DataFrame, min_tags: int = 0) -> DataFrame:
    """remoteok: a top-level array whose items without id or position (the
    legal notice) are skipped; numeric salaries, kept above 10,000 and
    swapped when inverted; optional minimum of technology tags."""
    rows = _exploded(bodies, "remoteok")
    if min_tags > 0:
        rows = rows.where(CL.matching_tags(F.col("it.tags")) >= min_tags)
    lo = F.col("it.salary_min").try_cast("double").try_cast("bigint")
    hi = F.col("it.salary_max").try_cast("double").try_cast("bigint")
    lo, hi = CL.sanitize_salary_columns(lo, hi, "remoteok")
    lo, hi = CL.sanitize_salary_columns(lo, hi, "generic")
    rows = rows.withColumns({"lo": lo, "hi": hi})
    location = first_nonempty(F.col("it.location"), F.lit("Remote"))
    out = _finish(rows, "remoteok", "remoteok",
                  source_id=F.col("it.id"), title_raw=F.col("it.position"),
                  company_name=_company(F.col("it.company")),
                  description_raw=clean_html(F.col("it.description"), "remoteok"),
                  location_raw=location, location_city=location,
                  source_url=first_nonempty(F.col("it.url"), F.col("it.apply_url")),
                  posted_at=iso_timestamp(F.col("it.date")),
                  salary_min=F.col("lo"), salary_max=F.col("hi"),
                  salary_source=_posted_source(F.col("lo"), F.col("hi")))
    return _with_country(out, location_hints, "remoteok")


def parse_remotive(bodies: DataFrame, location_hints: DataFrame) -> DataFrame:
    """remotive: ``jobs[]``; free-text salary; exact job-type lookup."""
    rows = _exploded(bodies, "remotive")
    rng = CL.salary_range(F.col("it.salary"), "remotive")
    lo, hi = CL.sanitize_salary_columns(rng["salary_min"], rng["salary_max"], "generic")
    rows = rows.withColumns({"lo": lo, "hi": hi})
    out = _finish(rows, "remotive", "remotive",
                  source_id=F.col("it.id"), title_raw=F.col("it.title"),
                  company_name=_company(F.col("it.company_name"), trim=True),
                  description_raw=clean_html(F.col("it.description"), "entities"),
                  location_raw=first_nonempty(F.col("it.candidate_required_location"),
                                              F.lit("Remote")),
                  location_city=F.lit("Remote"),
                  source_url=F.col("it.url"),
                  posted_at=iso_timestamp(F.col("it.publication_date")),
                  employment_type=CL.employment_from_type(F.col("it.job_type")),
                  salary_min=F.col("lo"), salary_max=F.col("hi"),
                  salary_source=_posted_source(F.col("lo"), F.col("hi")))
    return _with_country(out, location_hints, "remotive")


def _truthy(text: Column) -> Column:
    """Truth of a loosely typed JSON value read as text."""
    return F.coalesce(~F.lower(strip_ws(text)).isin("", "false", "0", "0.0", "null", "[]", "{}"),
                      F.lit(False))


def parse_arbeitnow(bodies: DataFrame, location_hints: DataFrame) -> DataFrame:
    """arbeitnow: ``data[]``; remote flag; job-type array; epoch dates. The
    country is that of the item's own location, not of its stand-in."""
    rows = _exploded(bodies, "arbeitnow")
    remote = _truthy(F.col("it.remote"))
    loc = F.col("it.location")
    city = first_nonempty(before_comma(loc), F.lit("Unknown"))
    out = _finish(rows, "arbeitnow", "arbeitnow",
                  source_id=F.col("it.slug"), title_raw=F.col("it.title"),
                  company_name=_company(F.col("it.company_name"), trim=True),
                  description_raw=clean_html(F.col("it.description"), "entities"),
                  location_raw=F.when(remote, first_nonempty(loc, F.lit("Remote")))
                  .otherwise(first_nonempty(loc, F.lit("Unknown"))),
                  location_city=F.when(remote, F.lit("Remote")).otherwise(city),
                  work_modality=F.when(remote, F.lit("remote")).otherwise(F.lit("onsite")),
                  source_url=F.col("it.url"),
                  posted_at=F.coalesce(epoch_timestamp(F.col("it.created_at")),
                                       iso_timestamp(F.col("it.created_at"))),
                  employment_type=CL.employment_from_types(F.col("it.job_types")),
                  location_country=country_expr(loc, *location_hints["arbeitnow"])
                  if "arbeitnow" in location_hints else F.lit("US"))
    return out


def _himalayas_id(x: Column) -> Column:
    title20 = F.substring(F.coalesce(x["title"], F.lit("")), 1, 20)
    return first_nonempty(x["id"], x["slug"], F.concat(F.lit("him_"), title20))


def parse_himalayas(bodies: DataFrame, location_hints: DataFrame) -> DataFrame:
    """himalayas: ``jobs[]``; nested company; id fallback chain; built URL."""
    rows = _exploded(bodies, "himalayas")
    inner = _himalayas_id(F.col("it"))
    out = _finish(rows, "himalayas", "other",
                  source_id=F.concat(F.lit("himalayas_"), inner),
                  title_raw=F.coalesce(F.col("it.title"), F.lit("")),
                  company_name=_company(F.col("it.company.name")),
                  description_raw=clean_html(F.col("it.description"), "himalayas"),
                  location_raw=F.lit("Remote"),
                  location_city=first_nonempty(F.col("it.company.headquarters"), F.lit("Remote")),
                  source_url=F.concat(F.lit(HIMALAYAS_URL), F.coalesce(F.col("it.slug"), inner)),
                  posted_at=iso_timestamp(first_nonempty(F.col("it.createdAt"),
                                                         F.col("it.publishedAt"))))
    return _with_country(out, location_hints, "himalayas")


def parse_jobicy(bodies: DataFrame, location_hints: DataFrame) -> DataFrame:
    """jobicy: ``jobs[]``; alternative field names; carries a company domain."""
    rows = _exploded(bodies, "jobicy")
    geo = first_nonempty(F.col("it.jobGeo"), F.lit("Remote"))
    out = _finish(rows, "jobicy", "other",
                  source_id=F.concat(F.lit("jobicy_"), F.col("it.id")),
                  title_raw=F.col("it.jobTitle"),
                  company_name=_company(F.col("it.companyName")),
                  company_domain=F.col("it.companyUrl"),
                  description_raw=clean_html(first_nonempty(F.col("it.jobDescription"),
                                                            F.col("it.description")), "base"),
                  location_raw=geo, location_city=geo,
                  source_url=first_nonempty(F.col("it.url"), F.col("it.jobUri")),
                  posted_at=iso_timestamp(F.col("it.pubDate")))
    return _with_country(out, location_hints, "jobicy")


def parse_themuse(bodies: DataFrame, location_hints: DataFrame) -> DataFrame:
    """themuse: ``results[]``; a list of locations flattened to text."""
    rows = _exploded(bodies, "themuse")
    names = F.transform(F.coalesce(F.col("it.locations"),
                                   F.array().cast("array<struct<name:string>>")),
                        lambda l: F.coalesce(l["name"], F.lit("")))
    location = first_nonempty(F.array_join(names, ", "), F.lit("Remote"))
    out = _finish(rows, "themuse", "other",
                  source_id=F.concat(F.lit("muse_"), F.col("it.id")),
                  title_raw=F.col("it.name"),
                  company_name=_company(F.col("it.company.name")),
                  description_raw=clean_html(F.col("it.contents"), "base"),
                  location_raw=location,
                  location_city=F.coalesce(F.get(names, 0), F.lit("Remote")),
                  work_modality=CL.modality_from_text(location, hybrid=False),
                  source_url=F.col("it.refs.landing_page"),
                  posted_at=iso_timestamp(F.col("it.publication_date")))
    return _with_country(out, location_hints, "themuse")


def _wwr_id(x: Column) -> Column:
    guid = strip_ws(F.coalesce(x["guid"], F.lit("")))
    return F.concat(F.lit("wwr_"), F.substring(F.md5(guid), 1, 12))


def parse_weworkremotely(bodies: DataFrame, location_hints: DataFrame) -> DataFrame:
    """weworkremotely RSS: namespaced company and region; "Company: Title"
    item titles; ids hashed from the guid."""
    rows = _exploded(bodies, "weworkremotely")
    raw_title = clean_html(F.col("it.title"), "rss")
    has_sep = F.coalesce(raw_title.contains(": "), F.lit(False))
    prefix = strip_ws(F.substring_index(raw_title, ": ", 1))
    rest = F.when(has_sep, strip_ws(F.expr("substring(it.title_clean, "
                                           "instr(it.title_clean, ': ') + 2)")))
    company_el = F.col("it.`wwr:company`")
    company = F.when(company_el.isNull(), F.lit("Unknown")).otherwise(clean_html(company_el, "rss"))
    company = F.when(has_sep & (company == ""), prefix).otherwise(company)
    region_el = F.col("it.`wwr:region`")
    region = F.when(region_el.isNull(), F.lit("Worldwide")).otherwise(clean_html(region_el, "rss"))
    desc = clean_html(F.col("it.description"), "rss")
    rows = (rows.withColumn("it", F.col("it").withField("title_clean", raw_title))
            .where(F.col("it.title_clean").isNotNull() & (F.col("it.title_clean") != "")))
    out = _finish(rows, "weworkremotely", "other",
                  source_id=_wwr_id(F.col("it")),
                  title_raw=F.when(has_sep, rest).otherwise(raw_title),
                  company_name=first_nonempty(company, F.lit("Unknown")),
                  description_raw=first_nonempty(desc, raw_title),
                  location_raw=first_nonempty(region, F.lit("Worldwide")),
                  location_city=first_nonempty(region, F.lit("Remote")),
                  source_url=strip_ws(F.col("it.link")),
                  posted_at=rfc2822_timestamp(F.col("it.pubDate")))
    return _with_country(out, location_hints, "weworkremotely")


def _request_currency(mapping: dict[str, str], key: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, key), F.lit("USD"))


def parse_adzuna(bodies: DataFrame) -> DataFrame:
    """adzuna: ``results[]``; city is the last area; country and currency
    come from the request."""
    rows = _exploded(bodies, "adzuna")
    rows = rows.withColumn("title", strip_ws(F.col("it.title"))).where(
        F.col("title").isNotNull() & (F.col("title") != ""))
    given_min = F.col("it.salary_min").try_cast("double")
    lo = given_min.try_cast("bigint")
    hi = F.col("it.salary_max").try_cast("double").try_cast("bigint")
    lo = F.when(lo != 0, lo)
    hi = F.when(hi != 0, hi)
    lo, hi = CL.sanitize_salary_columns(lo, hi, "generic")
    area = F.col("it.location.area")
    city = F.when(F.size(area) > 0, F.element_at(area, -1))
    desc = clean_html(F.col("it.description"), "entities")
    text = F.concat(F.col("title"), F.lit(" "), F.coalesce(desc, F.lit("")))
    return _finish(rows, "adzuna", "adzuna",
                   source_id=F.col("it.id"), title_raw=F.col("title"),
                   company_name=_company(F.col("it.company.display_name"), trim=True),
                   description_raw=desc,
                   location_raw=first_nonempty(F.col("it.location.display_name"), city,
                                               F.lit("Unknown")),
                   location_city=city,
                   location_country=F.upper(F.col("request_country")),
                   salary_currency=_request_currency(ADZUNA_CURRENCY,
                                                     F.lower(F.col("request_country"))),
                   salary_min=lo, salary_max=hi,
                   salary_source=F.when(F.coalesce(given_min != 0, F.lit(False)), F.lit("posted")),
                   work_modality=CL.modality_from_text(text),
                   source_url=F.col("it.redirect_url"),
                   posted_at=iso_timestamp(F.col("it.created")))


def parse_jooble(bodies: DataFrame) -> DataFrame:
    """jooble: ``jobs[]``; the snippet is the description; dated at fetch time."""
    rows = _exploded(bodies, "jooble")
    rows = rows.withColumn("title", strip_ws(F.col("it.title"))).where(
        F.col("title").isNotNull() & (F.col("title") != ""))
    rng = CL.salary_range(F.col("it.salary"), "jooble")
    lo, hi = CL.sanitize_salary_columns(rng["salary_min"], rng["salary_max"], "generic")
    rows = rows.withColumns({"lo": lo, "hi": hi})
    desc = clean_html(first_nonempty(F.col("it.snippet"), F.col("it.description")), "entities")
    location = strip_ws(first_nonempty(F.col("it.location"), F.col("request_location")))
    country = F.upper(F.col("request_country"))
    text = F.concat(F.col("title"), F.lit(" "), F.coalesce(desc, F.lit("")))
    return _finish(rows, "jooble", "jooble",
                   source_id=F.col("it.id"), title_raw=F.col("title"),
                   company_name=_company(F.col("it.company"), trim=True),
                   description_raw=desc,
                   location_raw=location, location_city=before_comma(location),
                   location_country=country,
                   salary_currency=_request_currency(JOOBLE_CURRENCY, country),
                   salary_min=F.col("lo"), salary_max=F.col("hi"),
                   salary_source=_posted_source(F.col("lo"), F.col("hi")),
                   work_modality=CL.modality_from_text(text),
                   source_url=F.col("it.link"),
                   posted_at=F.col("fetched_at"))


def _serp_id(x: Column) -> Column:
    raw = F.concat(F.coalesce(x["title"], F.lit("")), F.coalesce(x["company_name"], F.lit("")),
                   F.coalesce(F.col("request_location"), F.lit("")))
    return F.concat(F.lit("serp_"), F.substring(F.md5(raw), 1, 12))


def parse_serpapi(bodies: DataFrame) -> DataFrame:
    """serpapi: ``jobs_results[]``; ids hashed from title, company and the
    searched location; relative dates fall back to the fetch time."""
    rows = _exploded(bodies, "serpapi")
    country = F.upper(F.col("request_country"))
    location = first_nonempty(F.col("it.location"), F.col("request_location"))
    return _finish(rows, "serpapi", "other",
                   source_id=_serp_id(F.col("it")),
                   title_raw=first_nonempty(F.col("it.title"), F.col("request_query")),
                   company_name=_company(F.col("it.company_name")),
                   description_raw=clean_html(first_nonempty(F.col("it.description"),
                                                             F.col("it.snippet")), "none"),
                   location_raw=location,
                   location_city=before_comma(F.col("request_location")),
                   location_country=country,
                   salary_currency=F.when(country == "IN", F.lit("INR")).otherwise(F.lit("USD")),
                   work_modality=CL.modality_from_text(F.coalesce(F.col("it.location"), F.lit(""))),
                   source_url=first_nonempty(F.get(F.col("it.apply_options"), 0)["link"]),
                   posted_at=iso_timestamp(F.col("it.detected_extensions.posted_at")))


def _remoteok_id(x: Column) -> Column:
    """The id of a remoteok item that has both an id and a position."""
    return F.when(first_nonempty(x["id"]).isNotNull()
                  & first_nonempty(x["position"]).isNotNull(), x["id"])


# The id that decides repeats within a request, per feed.
ITEM_ID = {
    "remoteok": _remoteok_id,
    "remotive": lambda x: x["id"],
    "arbeitnow": lambda x: x["slug"],
    "himalayas": _himalayas_id,
    "jobicy": lambda x: x["id"],
    "themuse": lambda x: x["id"],
    "weworkremotely": _wwr_id,
    "adzuna": lambda x: first_nonempty(x["id"]),
    "jooble": lambda x: first_nonempty(x["id"]),
    "serpapi": _serp_id,
}


PARSERS = {
    "remoteok": parse_remoteok, "remotive": parse_remotive, "arbeitnow": parse_arbeitnow,
    "himalayas": parse_himalayas, "jobicy": parse_jobicy, "themuse": parse_themuse,
    "weworkremotely": parse_weworkremotely,
    "adzuna": lambda bodies, _hints: parse_adzuna(bodies),
    "jooble": lambda bodies, _hints: parse_jooble(bodies),
    "serpapi": lambda bodies, _hints: parse_serpapi(bodies),
}


def parse_feed(payloads: DataFrame, location_hints: DataFrame, feed: str,
               count: Observation | None = None) -> DataFrame:
    """Raw-posting rows of one feed.

    The number of its bodies that do not parse is observed as ``unparseable``
    while the rows are computed, by ``count`` or else under the metric name
    ``<feed>_bodies``.
    """
    bodies = parse_bodies(payloads, (feed,)).observe(
        count or f"{feed}_bodies", F.count("bad_body").alias("unparseable"))
    return PARSERS[feed](bodies, location_rules(location_hints))


def union_parsed(bodies: DataFrame, location_hints: DataFrame) -> DataFrame:
    """All feeds of :func:`parse_bodies` as one raw-posting set (a multiset
    union; nothing is deduplicated across feeds). Arrival is (feed_rank,
    request_seq, item_pos).

    Every feed reads ``bodies`` for itself: write them first, partitioned by
    feed, to read and parse each response once.
    """
    hints = location_rules(location_hints)
    out = None
    for feed in FEED_RANK:
        part = PARSERS[feed](bodies, hints)
        out = part if out is None else out.unionByName(part)
    return out


def union_feeds(payloads: DataFrame, location_hints: DataFrame) -> DataFrame:
    """The raw-posting set of all landed responses."""
    return union_parsed(parse_bodies(payloads), location_hints)


def unparseable_bodies(bodies: DataFrame) -> DataFrame:
    """The responses among parsed ``bodies`` that did not parse, with their text."""
    return (bodies.where(F.col("bad_body").isNotNull())
            .select("feed", "request_seq", "fetched_at", F.col("bad_body").alias("body")))


def feed_quality(bodies: DataFrame, location_hints: DataFrame) -> DataFrame:
    """Per feed, where landed items go: requests, unparseable bodies, items,
    items repeating an earlier id of their request, items dropped by the
    parser (no id, blank title or empty description), rows produced, and
    those rows that fail validation.

    ``bodies`` come from :func:`parse_bodies`. Body-level counts come from one
    grouped pass over them, row-level counts from one over the parsed union.
    """
    sizes, repeats = [], []
    for feed in FEED_RANK:
        ids = F.filter(F.transform(feed, ITEM_ID[feed]), lambda i: i.isNotNull())
        sizes.append(F.size(feed))
        repeats.append(F.size(ids) - F.size(F.array_distinct(ids)))
    per_body = bodies.select("feed", "bad_body", *[
        F.coalesce(*[F.when(F.col(f).isNotNull(), v) for f, v in zip(FEED_RANK, values)],
                   F.lit(0)).alias(name)
        for name, values in (("n", sizes), ("repeats", repeats))])
    counts = (per_body.groupBy("feed")
              .agg(F.count(F.lit(1)).alias("requests"), F.count("bad_body").alias("unparseable"),
                   F.sum("n").alias("items"), F.sum("repeats").alias("repeated_in_request")))
    rank_to_feed = F.create_map(*[F.lit(x) for f, r in FEED_RANK.items() for x in (r, f)])
    parsed = (CL.validate_postings(union_parsed(bodies, location_hints))
              .groupBy(F.element_at(rank_to_feed, F.col("feed_rank")).alias("feed"))
              .agg(F.count(F.lit(1)).alias("parsed"),
                   F.count_if(~F.col("is_valid")).alias("rejected")))
    out = counts.join(parsed, "feed", "left").fillna(0, ["parsed", "rejected"])
    return out.select(
        "feed", "requests", "unparseable", "items", "repeated_in_request",
        (F.col("items") - F.col("repeated_in_request") - F.col("parsed")).alias("dropped"),
        "parsed", "rejected")
