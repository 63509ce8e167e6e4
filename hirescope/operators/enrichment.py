"""Title and skill enrichment.

* ``clean_titles``          - noise words out of raw titles
* ``classify_title_family`` - first family rule whose keyword is in the title
* ``infer_seniority``       - given level, else first whole-word rule, else mid
* ``extract_skills``        - taxonomy skills mentioned in a description
* ``label_skill_requirements`` - required or preferred, from cues before a match
* ``skill_taxonomy``        - skill dimension with ordered aliases

Skill matching avoids testing every alias against every description. An alias
can only match where each of its letter runs is a whole ``[a-z]+`` token of
the lower-cased text (its neighbours must not be ASCII letters). So every alias
is filed under its longest letter run in a constant table of hash slots, and a
row looks up its own distinct tokens there; only the aliases it finds are
searched for in the text. All of that happens inside the row: the text is
neither copied nor joined. The only shuffle is the per-(posting, skill) choice
of the winning alias, which is partially aggregated before it leaves the task.
"""

from __future__ import annotations

import json
import re
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.rules import (family_expr, family_rules, seniority_expr,
                                       seniority_rules)
from hirescope.functions.text import WS, clean_title, java_quote

# Cue phrases that mark a skill as required; a space stands for one or more
# whitespace characters.
REQUIRED_CUES = (
    "required", "must have", "must-have", "you (will|should|must) (have|know|be)",
    "strong (background|experience|knowledge|understanding|proficiency) in",
    "expertise in", "proven experience with",
)
# Cue phrases that mark a skill as preferred (same notation).
PREFERRED_CUES = (
    "nice to have", "nice-to-have", "preferred", "bonus", "plus", "familiarity",
    "exposure to", "ideally", "experience with [^\n]{0,30} is a (plus|bonus)",
)
# Aliases that one pass over the descriptions looks for; more take more passes.
ALIASES_PER_PASS = 50_000
# Slots of the table that a description's tokens are looked up in.
ALIAS_SLOTS = 4096
ALIAS_TYPE = ("array<array<struct<token: string, alias: string, skill_name: string, "
              "skill_category: string, alias_rank: int, pattern: string>>>")
# Characters of description text looked at before a skill mention.
CUE_WINDOW = 200
# Labels: (is_required, confidence) for each outcome of the cue comparison.
PREFERRED_LABEL = (False, 0.85)
REQUIRED_LABEL = (True, 0.95)
DEFAULT_LABEL = (True, 0.80)


def _cue_regex(cues: tuple[str, ...]) -> str:
    body = "|".join(c.replace(" ", WS + "+") for c in cues)
    return "(?s)^.*?(?:" + body + ")"


def clean_titles(postings: DataFrame, title_col: str = "title_raw") -> DataFrame:
    """Add ``title_normalized``: noise words removed, ends trimmed."""
    return postings.withColumn("title_normalized", clean_title(F.col(title_col)))


def title_family_column(title_rules: DataFrame, title_col: str = "title_raw") -> Column:
    """Family of the cleaned, lower-cased title by the ordered family rules."""
    return family_expr(F.lower(clean_title(F.col(title_col))), family_rules(title_rules))


def classify_title_family(postings: DataFrame, title_rules: DataFrame,
                          title_col: str = "title_raw") -> DataFrame:
    """Add ``title_family``: first rule (label_rank, keyword_rank) whose keyword
    occurs in the lower-cased cleaned title; ``Other`` when none does."""
    return postings.withColumn("title_family", title_family_column(title_rules, title_col))


def seniority_column(title_rules: DataFrame, title_col: str = "title_raw",
                     given_col: str | None = "seniority_level") -> Column:
    inferred = seniority_expr(F.lower(F.col(title_col)), seniority_rules(title_rules))
    return inferred if given_col is None else F.coalesce(F.col(given_col), inferred)


def infer_seniority(postings: DataFrame, title_rules: DataFrame,
                    title_col: str = "title_raw") -> DataFrame:
    """Keep a given ``seniority_level``, else infer it from whole words of the
    lower-cased title by the ordered rules, else ``mid``."""
    return postings.withColumn("seniority_level", seniority_column(title_rules, title_col))


def _join_token(alias: str) -> str:
    """The longest ``[a-z]+`` run of an alias (empty when it has no letters)."""
    return max(re.findall("[a-z]+", alias), key=len, default="")


def _alias_pattern(alias: str) -> str:
    """Matches a text from its start to the end of the first mention of ``alias``."""
    return f"(?s)^.*?(?<![a-z]){java_quote(alias)}(?![a-z])"


def alias_tables(skill_aliases: DataFrame) -> list[Column]:
    """The taxonomy as constant tables of ``ALIASES_PER_PASS`` aliases at most.

    A table is an array of slots; an alias, with its best rank, lies in the slot
    that the hash of its join token names.
    """
    rows = (skill_aliases.groupBy("skill_name", "alias")
            .agg(F.min("alias_rank").alias("alias_rank"),
                 F.min("skill_category").alias("skill_category"))
            .orderBy("skill_name", "alias").toLocalIterator())
    tables, slots, held = [], [[] for _ in range(ALIAS_SLOTS)], 0

    def finished() -> Column:
        return F.from_json(F.lit(json.dumps(slots)), ALIAS_TYPE)

    for row in rows:
        if held == ALIASES_PER_PASS:
            tables.append(finished())
            slots, held = [[] for _ in range(ALIAS_SLOTS)], 0
        token = _join_token(row["alias"])
        slots[zlib.crc32(token.encode()) % ALIAS_SLOTS].append(
            {"token": token, "pattern": _alias_pattern(row["alias"]), **row.asDict()})
        held += 1
    return [*tables, finished()]


def _alias_position(text: Column, found: Column) -> Column:
    """0-based offset of the first mention without letters beside it; -1 if none.

    ``found.first`` is the alias's first occurrence; only when that touches a
    letter does its regular expression look further.
    """
    alias, first = found["alias"], found["first"]
    before = F.substring(text, first - 1, F.lit(1))
    after = F.substring(text, first + F.length(alias), F.lit(1))
    clean = ((first == 1) | ~before.rlike("[a-z]")) & ~after.rlike("[a-z]")
    further = F.length(F.call_function("regexp_extract", text, found["pattern"], F.lit(0))) \
        - F.length(alias)
    return F.when(clean, first - 1).when(further >= 0, further).otherwise(F.lit(-1))


def _mentions(text: Column, table: Column) -> Column:
    """Aliases of ``table`` mentioned in ``text``, each with its ``match_pos``."""
    tokens = F.array_distinct(F.concat(F.regexp_extract_all(text, F.lit("[a-z]+"), 0),
                                       F.array(F.lit(""))))

    def filed(token: Column) -> Column:
        slot = (F.crc32(token.cast("binary")) % ALIAS_SLOTS).cast("int")
        return F.filter(F.get(table, slot), lambda a: a["token"] == token)

    fields = ("alias", "skill_name", "skill_category", "alias_rank")
    found = F.transform(F.flatten(F.transform(tokens, filed)), lambda a: F.struct(
        *[a[f].alias(f) for f in (*fields, "pattern")],
        F.instr(text, a["alias"]).alias("first")))
    placed = F.transform(F.filter(found, lambda a: a["first"] > 0), lambda a: F.struct(
        *[a[f].alias(f) for f in fields],
        _alias_position(text, a).cast("int").alias("match_pos")))
    return F.filter(placed, lambda a: a["match_pos"] >= 0)


def _labelled(text: Column, mention: Column) -> Column:
    """A mention with the last characters of the cues before it."""
    start = F.greatest(mention["match_pos"] - CUE_WINDOW, F.lit(0))
    context = F.substring(text, start + 1, mention["match_pos"] - start)
    return F.struct(mention.alias("mention"), _cue_end(context, REQUIRED_CUES).alias("req_end"),
                    _cue_end(context, PREFERRED_CUES).alias("pref_end"))


def skill_matches(postings: DataFrame, skill_aliases: DataFrame,
                  text_col: str = "description_raw", with_labels: bool = True,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (job_id, skill_name) with the winning alias and its offset.

    Columns: job_id, ``keep`` (posting columns carried along, such as the
    country), skill_name, skill_category, skill_raw, match_pos and, with
    ``with_labels``, is_required and confidence_score. The alias of lowest
    rank wins.
    """
    texts = (postings.select("job_id", *keep, F.lower(F.col(text_col)).alias("text"))
             .where(F.col("text").isNotNull() & (F.length("text") > 0)))
    text, found = F.col("text"), None
    for table in alias_tables(skill_aliases):
        mentions = _mentions(text, table)
        if with_labels:
            mentions = F.transform(mentions, lambda m: _labelled(text, m))
        some = texts.select("job_id", *keep, F.explode(mentions).alias("found"))
        found = some if found is None else found.union(some)
    cand = found.select("job_id", *keep, "found.*")
    if with_labels:
        cand = cand.select("job_id", *keep, "mention.*", "req_end", "pref_end")
    value_cols = ["skill_category", F.col("alias").alias("skill_raw"), "match_pos"]
    if with_labels:
        preferred, required = (F.col("pref_end") > F.col("req_end"),
                               F.col("req_end") > F.col("pref_end"))
        for i, name in enumerate(("is_required", "confidence_score")):
            value_cols.append(F.when(preferred, F.lit(PREFERRED_LABEL[i]))
                              .when(required, F.lit(REQUIRED_LABEL[i]))
                              .otherwise(F.lit(DEFAULT_LABEL[i])).alias(name))
    best = F.min_by(F.struct(*value_cols), F.col("alias_rank")).alias("best")
    return (cand.groupBy("job_id", *keep, "skill_name").agg(best)
            .select("job_id", *keep, "skill_name", "best.*"))


def _cue_end(context: Column, cues: tuple[str, ...]) -> Column:
    hit = F.regexp_extract(context, _cue_regex(cues), 0)
    return F.when(F.length(hit) > 0, F.length(hit)).otherwise(F.lit(-1))


def extract_skills(postings: DataFrame, skill_aliases: DataFrame,
                   text_col: str = "description_raw") -> DataFrame:
    """Skills mentioned in the lower-cased description, one row per
    (job_id, skill_name): category, matched alias and its 0-based offset."""
    return skill_matches(postings, skill_aliases, text_col, with_labels=False)


def label_skill_requirements(postings: DataFrame, skill_aliases: DataFrame,
                             text_col: str = "description_raw") -> DataFrame:
    """Required or preferred label with a confidence for every extracted skill.

    The 200 characters before the mention are searched for the leftmost
    required cue and the leftmost preferred cue; the one ending later wins.
    """
    return (skill_matches(postings, skill_aliases, text_col, with_labels=True)
            .select("job_id", "skill_name", "is_required", "confidence_score"))


def skill_taxonomy(skill_aliases: DataFrame) -> DataFrame:
    """One row per skill: category (smallest if several), aliases ordered by
    rank then text without repeats, and their number."""
    ordered = F.array_distinct(F.transform(
        F.array_sort(F.collect_list(F.struct("alias_rank", "alias"))), lambda s: s["alias"]))
    return (skill_aliases.groupBy("skill_name")
            .agg(F.min("skill_category").alias("skill_category"), ordered.alias("aliases"))
            .withColumn("alias_count", F.size("aliases").cast("long")))


# ---- reference SQL (DuckDB, tables as views under their names) ---------------

SKILL_TAXONOMY_SQL = """
WITH a AS (SELECT skill_name, alias, MIN(alias_rank) AS r FROM skill_aliases GROUP BY ALL),
c AS (SELECT skill_name, MIN(skill_category) AS skill_category FROM skill_aliases GROUP BY 1),
l AS (SELECT skill_name, list(alias ORDER BY r, alias) AS aliases FROM a GROUP BY 1)
SELECT skill_name, skill_category, aliases, CAST(len(aliases) AS BIGINT) AS alias_count
FROM c JOIN l USING (skill_name)
"""

_CLEAN_TITLE_SQL = ("regexp_replace(regexp_replace(title_raw, "
                    "'(?i)\\b(remote|hybrid|onsite|contract|part.time|full.time|usa|us|ny|sf|nyc)\\b', "
                    "'', 'g'), '^[ ,/-]+|[ ,/-]+$', '', 'g')")

CLEAN_TITLES_SQL = f"SELECT job_id, {_CLEAN_TITLE_SQL} AS title_normalized FROM job_postings"

CLASSIFY_TITLE_FAMILY_SQL = f"""
WITH t AS (SELECT job_id, lower({_CLEAN_TITLE_SQL}) AS title FROM job_postings),
hits AS (
  SELECT t.job_id, r.label, r.label_rank, r.keyword_rank, r.keyword
  FROM t JOIN title_rules r ON r.rule_kind = 'family' AND contains(t.title, r.keyword)),
best AS (SELECT job_id, arg_min(label, (label_rank, keyword_rank, label, keyword)) AS fam
         FROM hits GROUP BY 1)
SELECT t.job_id, COALESCE(best.fam, 'Other') AS title_family FROM t LEFT JOIN best USING (job_id)
"""

INFER_SENIORITY_SQL = """
WITH hits AS (
  SELECT p.job_id, r.label, r.label_rank, r.keyword_rank
  FROM job_postings p JOIN title_rules r ON r.rule_kind = 'seniority'
   AND regexp_matches(lower(p.title_raw), '\\b' || r.keyword || '\\b')),
best AS (SELECT job_id, arg_min(label, (label_rank, keyword_rank)) AS level FROM hits GROUP BY 1)
SELECT p.job_id, COALESCE(p.seniority_level, best.level, 'mid') AS seniority_level
FROM job_postings p LEFT JOIN best USING (job_id)
"""


def _re2_quote(expr: str) -> str:
    """Quote a DuckDB string expression as a literal inside an RE2 pattern."""
    return f"'\\Q' || {expr} || '\\E'"


EXTRACT_SKILLS_SQL = f"""
WITH t AS (SELECT job_id, lower(description_raw) AS text FROM job_postings
           WHERE description_raw IS NOT NULL AND description_raw <> ''),
a AS (SELECT skill_name, alias, min(alias_rank) AS alias_rank, min(skill_category) AS skill_category
      FROM skill_aliases GROUP BY 1, 2),
hit AS (
  SELECT t.job_id, a.skill_name, a.skill_category, a.alias, a.alias_rank,
         regexp_extract(t.text, '^((?s).*?[^a-z])?' || {_re2_quote("a.alias")} || '([^a-z]|$)', 0)
           AS whole,
         regexp_extract(t.text, '^((?s).*?[^a-z])?' || {_re2_quote("a.alias")} || '([^a-z]|$)', 1)
           AS prefix
  FROM t JOIN a ON contains(t.text, a.alias))
SELECT job_id, skill_name, arg_min(skill_category, alias_rank) AS skill_category,
       arg_min(alias, alias_rank) AS skill_raw,
       CAST(arg_min(length(prefix), alias_rank) AS INTEGER) AS match_pos
FROM hit WHERE whole <> '' GROUP BY 1, 2
"""


def _cue_sql(cues: tuple[str, ...]) -> str:
    from hirescope.operators.cleaning import WS_RUN_SQL
    body = "|".join(c.replace(" ", WS_RUN_SQL).replace("\n", "\\n") for c in cues)
    return "^(?s).*?(?:" + body + ")"


LABEL_SKILL_REQUIREMENTS_SQL = f"""
WITH x AS ({EXTRACT_SKILLS_SQL}),
ctx AS (SELECT x.job_id, x.skill_name,
               substring(lower(p.description_raw), greatest(x.match_pos - {CUE_WINDOW}, 0) + 1,
                         x.match_pos - greatest(x.match_pos - {CUE_WINDOW}, 0)) AS c
        FROM x JOIN job_postings p USING (job_id)),
e AS (SELECT job_id, skill_name,
             CASE WHEN length(regexp_extract(c, '{_cue_sql(REQUIRED_CUES)}', 0)) > 0
                  THEN length(regexp_extract(c, '{_cue_sql(REQUIRED_CUES)}', 0)) ELSE -1 END AS req,
             CASE WHEN length(regexp_extract(c, '{_cue_sql(PREFERRED_CUES)}', 0)) > 0
                  THEN length(regexp_extract(c, '{_cue_sql(PREFERRED_CUES)}', 0)) ELSE -1 END
               AS pref
      FROM ctx)
SELECT job_id, skill_name,
       CASE WHEN pref > req THEN false ELSE true END AS is_required,
       CAST(CASE WHEN pref > req THEN 0.85 WHEN req > pref THEN 0.95 ELSE 0.80 END AS DOUBLE)
         AS confidence_score
FROM e
"""
