"""Rule tables compiled into column expressions.

Title rules, seniority patterns and location hints are small, fixed tables.
They are read once on the driver (with a hard size check) and turned into a
``CASE WHEN`` chain, which Spark evaluates inside generated code on every
executor with no join and no shuffle. A table larger than ``MAX_RULES`` is
refused instead of being silently truncated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import java_quote, strip_ws

MAX_RULES = 2000


def collect_rules(rules: DataFrame, columns: list[str], order: list[str]) -> list:
    """Read a rule table to the driver in rule order, refusing oversized ones.

    At most ``MAX_RULES`` + 1 rows ever leave the executors; repeated rows are
    dropped and the order applied on the driver (NULL keys sort first).
    """
    rows = rules.select(*columns).limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"rule table has more than {MAX_RULES} rows; "
                         "it is compiled into an expression and must stay small")
    unique = list(dict.fromkeys(tuple(r) for r in rows))
    unique.sort(key=lambda r: tuple((v is not None, v) for v in
                                    (r[columns.index(c)] for c in order)))
    return [dict(zip(columns, r)) for r in unique]


def first_match(pairs: list[tuple[Column, str]], default: str | None) -> Column:
    """``CASE WHEN cond1 THEN label1 ... ELSE default END`` over ordered pairs."""
    default_col = F.lit(default).cast("string")
    if not pairs:
        return default_col
    expr = None
    for cond, label in pairs:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(default_col)


# ---- title rules -----------------------------------------------------------

def family_rules(title_rules: DataFrame) -> list[tuple[str, str]]:
    """Ordered (keyword, family) pairs of the rule table."""
    rows = collect_rules(
        title_rules.where(F.col("rule_kind") == "family"),
        ["label", "label_rank", "keyword", "keyword_rank"],
        ["label_rank", "keyword_rank", "label", "keyword"])
    return [(r["keyword"], r["label"]) for r in rows]


def family_expr(lower_title: Column, rules: list[tuple[str, str]],
                default: str = "Other") -> Column:
    """First family whose keyword is a plain substring of the title."""
    return first_match([(lower_title.contains(kw), label) for kw, label in rules], default)


def seniority_rules(title_rules: DataFrame) -> list[tuple[str, list[str]]]:
    """Ordered (level, keywords) groups of the rule table."""
    rows = collect_rules(
        title_rules.where(F.col("rule_kind") == "seniority"),
        ["label", "label_rank", "keyword", "keyword_rank"],
        ["label_rank", "keyword_rank", "label", "keyword"])
    groups: list[tuple[str, list[str]]] = []
    for r in rows:
        if groups and groups[-1][0] == r["label"]:
            groups[-1][1].append(r["keyword"])
        else:
            groups.append((r["label"], [r["keyword"]]))
    return groups


def seniority_expr(lower_title: Column, groups: list[tuple[str, list[str]]],
                   default: str = "mid") -> Column:
    """First level with any keyword present as a whole word."""
    pairs = []
    for label, keywords in groups:
        alternation = "|".join(java_quote(k) for k in keywords)
        pairs.append((lower_title.rlike(f"(?U)\\b(?:{alternation})\\b"), label))
    return first_match(pairs, default)


# ---- location hints --------------------------------------------------------

def location_rules(location_hints: DataFrame) -> dict[str, tuple[str, list[tuple[str, str]]]]:
    """Per feed: (match mode, ordered (hint, country) pairs)."""
    rows = collect_rules(location_hints,
                         ["feed", "match_mode", "hint_rank", "hint", "country_code"],
                         ["feed", "hint_rank", "hint"])
    out: dict[str, tuple[str, list[tuple[str, str]]]] = {}
    for r in rows:
        mode, pairs = out.setdefault(r["feed"], (r["match_mode"], []))
        pairs.append((r["hint"], r["country_code"]))
    return out


def country_expr(text: Column, mode: str, pairs: list[tuple[str, str]],
                 default: str = "US") -> Column:
    """Country code of a location text under one feed's hint list.

    ``substring``: the first hint (by rank) contained in the lower-cased text.
    ``per_location``: the text is split at ", " and the first piece with any
    hit decides. ``exact``: the trimmed, lower-cased text equals a hint.
    NULL text or no hit gives ``default``.
    """
    lowered = F.lower(text)
    if mode == "substring":
        found = first_match([(lowered.contains(h), c) for h, c in pairs], None)
    elif mode == "per_location":
        pieces = F.split(lowered, ", ")
        per_piece = F.transform(
            pieces, lambda p: first_match([(p.contains(h), c) for h, c in pairs], None))
        found = F.get(F.filter(per_piece, lambda c: c.isNotNull()), 0)
    elif mode == "exact":
        trimmed = strip_ws(lowered)
        found = first_match([(trimmed == h, c) for h, c in pairs], None)
    else:
        raise ValueError(f"unknown match mode {mode!r}")
    return F.coalesce(found, F.lit(default))
