"""Text search that reads only the posting files that can hold the search text.

The index lists the distinct words of each stored file, a small fraction of its
text. Each letter-and-digit run of a search text lies inside some word of every
posting that contains the text, so files without such words can be skipped; the
files left are searched as ever, which keeps results the same.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators import search as Q
from hirescope.plans.ingest import new_store

# Runs of small letters, digits and all characters beyond ASCII, alike in Java and Python.
WORD = r"[^\x00-/:-`{-\x7f]+"
# A search that more files than this can answer reads all files.
LISTED_FILES = 5_000
WORDS, FILES = "words", "files"


def _index_part(spark: SparkSession, index_dir: str, part: str) -> DataFrame:
    return spark.read.schema("file string" + (", word string" if part == WORDS else "")).parquet(
        f"{index_dir}/{part}")


def _files(postings: DataFrame) -> list[str]:
    """Paths of the table's files as ``_metadata.file_path`` spells them."""
    return [re.sub("^([a-z0-9]+):///", r"\1:/", file) for file in postings.inputFiles()]


def _unlisted_files(postings: DataFrame, index_dir: str) -> list[str]:
    """Files of ``postings`` that the index doesn't cover."""
    spark = postings.sparkSession
    current = spark.createDataFrame([(f,) for f in _files(postings)], "file string")
    listed = _index_part(spark, index_dir, FILES)
    return [r.file for r in current.join(listed, "file", "left_anti").collect()]


def index_text(postings: DataFrame, index_dir: str, new: bool = False) -> int:
    """Add the files of ``postings`` that the index at ``index_dir`` lacks; return their number.

    ``postings`` is a table as read from its files; ``new`` starts an index.
    Files are listed only once their words are written, so a stopped run is
    made good by the next one.
    """
    missing = _files(postings) if new else _unlisted_files(postings, index_dir)
    if not missing:
        return 0
    file = F.col("_metadata.file_path")
    rows = postings if new else postings.where(file.isin(missing))
    text = F.concat_ws(" ", F.lower("title_raw"), F.lower("description_cleaned"))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    (rows.select(file.alias("file"), F.explode(words).alias("word")).distinct()
     .write.mode("append").parquet(f"{index_dir}/{WORDS}"))
    (postings.sparkSession.createDataFrame([(f,) for f in missing], "file string")
     .coalesce(1).write.mode("append").parquet(f"{index_dir}/{FILES}"))
    return len(missing)


def files_with_text(postings: DataFrame, index_dir: str, q: str) -> DataFrame:
    """``postings`` cut down to the files that can hold ``q``, and those not indexed yet."""
    runs = sorted(set(re.findall(WORD, q.lower())))
    if not runs:
        return postings
    words = _index_part(postings.sparkSession, index_dir, WORDS)
    held = [F.max(F.col("word").contains(run)).alias(f"run_{i}") for i, run in enumerate(runs)]
    files = (words.groupBy("file").agg(*held)
             .where(" and ".join(f"run_{i}" for i in range(len(runs))))
             .select("file").limit(LISTED_FILES + 1).collect())
    found = [r.file for r in files] + _unlisted_files(postings, index_dir)
    if len(found) > LISTED_FILES:
        return postings
    return postings.where(F.col("_metadata.file_path").isin(found))


def search_indexed(postings: DataFrame, index_dir: str, q: str, **filters) -> DataFrame:
    """The rows of :func:`search_postings` for ``q`` and other filters, through the index."""
    return Q.search_postings(files_with_text(postings, index_dir, q), q=q, **filters)


def search_indexed_text_job(spark: SparkSession, tables_dir: str,
                            q: str = "streaming pipelines") -> DataFrame:
    """Live postings that hold ``q``, found through a new index of the folder's postings."""
    store = new_store(spark, tables_dir, "text-index", ("job_postings",))
    postings = store.read("job_postings")
    index_text(postings, f"{store.root}/text_index", new=True)
    return search_indexed(postings, f"{store.root}/text_index", q).select(*Q.SEARCH_COLUMNS)


# ---- reference SQL (DuckDB, tables as views under their names) ---------------

SEARCH_INDEXED_TEXT_SQL = """
SELECT job_id, title_raw, location_country, work_modality, salary_min, posted_at
FROM job_postings
WHERE is_active AND source_platform <> 'seed'
  AND (contains(lower(title_raw), 'streaming pipelines')
       OR contains(lower(description_cleaned), 'streaming pipelines'))
"""
