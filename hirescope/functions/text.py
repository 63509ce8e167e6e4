"""Text-cleaning column expressions.

All of these are built-in Spark expressions (regexp_replace, replace, lower),
so they run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() sees it: Unicode White_Space plus the
# four information separators U+001C..U+001F.
WS = r"[\x{1c}-\x{1f}\p{IsWhite_Space}]"
NOT_WS = r"[^\x{1c}-\x{1f}\p{IsWhite_Space}]"
# Runs of whitespace other than a single space.
WS_TO_COLLAPSE = rf" {WS}+|[\x{{1c}}-\x{{1f}}\p{{IsWhite_Space}}&&[^ ]]{WS}*"

# HTML entities every description dialect decodes, in the order they are
# applied (so "&amp;lt;" ends as "<").
BASE_ENTITIES = (("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">"), ("&nbsp;", " "))
# Extra entities of the "entities" dialect, applied after the base ones.
EXTRA_ENTITIES = (("&#39;", "'"), ("&quot;", '"'))

DESCRIPTION_DIALECTS = ("entities", "base", "remoteok", "himalayas", "rss", "none")


def java_quote(text: str) -> str:
    """Quote a literal for a Java regular expression."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def strip_ws(col: Column) -> Column:
    """Trim Unicode whitespace from both ends (Python's str.strip())."""
    return F.regexp_replace(col, f"^{WS}+|{WS}+$", "")


def collapse_ws(col: Column) -> Column:
    """Every run of whitespace becomes one space; the ends are trimmed."""
    return F.trim(F.regexp_replace(col, WS_TO_COLLAPSE, " "))


def is_blank(col: Column) -> Column:
    """Whether text is empty or only whitespace; NULL for NULL."""
    return ~col.rlike(NOT_WS)


def clean_html(col: Column, dialect: str = "entities") -> Column:
    """Strip markup and decode entities from description text.

    Dialects: ``entities`` (base plus &#39; and &quot;), ``base``,
    ``remoteok`` (base, then decimal entities become a space), ``himalayas``
    (base, then decimal entities are deleted), ``rss`` (CDATA markers removed
    first, then base) and ``none`` (tags only). Script and style bodies are
    kept as text. The result may be empty; callers drop such rows.
    """
    if dialect not in DESCRIPTION_DIALECTS:
        raise ValueError(f"unknown description dialect {dialect!r}")
    text = col
    if dialect == "rss":
        text = F.replace(F.replace(text, F.lit("<![CDATA["), F.lit("")),
                         F.lit("]]>"), F.lit(""))
    text = F.regexp_replace(text, "<[^>]+>", " ")
    if dialect != "none":
        for entity, char in BASE_ENTITIES:
            text = F.replace(text, F.lit(entity), F.lit(char))
    if dialect == "entities":
        for entity, char in EXTRA_ENTITIES:
            text = F.replace(text, F.lit(entity), F.lit(char))
    elif dialect == "remoteok":
        text = F.regexp_replace(text, r"(?U)&#\d+;", " ")
    elif dialect == "himalayas":
        text = F.regexp_replace(text, r"(?U)&#\d+;", "")
    return collapse_ws(text)


def blank_to_null(col: Column) -> Column:
    """NULL for NULL or whitespace-only text, else the text unchanged."""
    return F.when(strip_ws(col) == "", F.lit(None).cast("string")).otherwise(col)


def first_nonempty(*cols: Column) -> Column:
    """First value that is neither NULL nor empty (Python's ``a or b``)."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])


# Words removed from raw titles: location and contract noise, matched as whole
# words in any case ("." stands for any one character).
TITLE_NOISE_PATTERN = r"(?iU)\b(remote|hybrid|onsite|contract|part.time|full.time|usa|us|ny|sf|nyc)\b"
# Characters trimmed from both ends of a cleaned title.
TITLE_TRIM_PATTERN = r"^[ ,/-]+|[ ,/-]+$"


def clean_title(col: Column) -> Column:
    """Delete noise words, then trim spaces, commas, slashes and hyphens."""
    return F.regexp_replace(F.regexp_replace(col, TITLE_NOISE_PATTERN, ""),
                            TITLE_TRIM_PATTERN, "")
