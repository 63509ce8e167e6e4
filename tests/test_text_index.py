"""Text search through the word index: same rows, fewer files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirescope.operators.search import search_postings
from hirescope.plans import text_index as X
from hirescope.session import new_work_dir
from hirescope.sources.tables import Tables


def files_read(df):
    """Files that the scan opens; 0 if the filter leaves no scan at all."""
    df.collect()
    metric = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().get("numFiles")
    return metric.get().value() if metric.isDefined() else 0


@pytest.fixture(scope="module")
def stored(spark, tables_dir):
    """Twelve files; made-up words stand in two of them."""
    path = new_work_dir(spark, "test-text")
    part = F.pmod(F.xxhash64("job_id"), F.lit(12))
    rare = F.when(part == 3, F.lit(" We run ZYXO-quantüm's C++.")).when(
        part == 7, F.lit(" quantüm's zyxo")).otherwise("")
    (Tables(spark, tables_dir).job_postings.where("job_id is not null")
     .withColumn("description_cleaned", F.concat("description_cleaned", rare))
     .repartition(12, part).withColumn("part", part).write.partitionBy("part").parquet(path))
    index = new_work_dir(spark, "test-index")
    assert X.index_text(spark.read.parquet(path), index, new=True) == 12
    return path, index


@pytest.mark.parametrize("q, files", [("zyxo-QUANTÜM", 2), ("xo-qua", 2), ("zyxo", 2),
                                      ("nowhere-zyxx", 0), ("++", 12), ("engineer", 12)])
def test_same_rows_from_fewer_files(spark, stored, q, files):
    path, index = stored
    postings = spark.read.parquet(path)
    found = X.search_indexed(postings, index, q).select("job_id")
    want = search_postings(postings, q=q).select("job_id")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
    assert files_read(X.files_with_text(postings, index, q).select("job_id")) == files


def test_new_files_are_searched_before_and_after_they_are_indexed(spark, stored):
    path, index = stored
    old = spark.read.parquet(path)
    (old.limit(1).withColumn("title_raw", F.lit("Head of Wubbleology"))
     .withColumn("is_active", F.lit(True)).withColumn("source_platform", F.lit("adzuna"))
     .coalesce(1).write.mode("append").partitionBy("part").parquet(path))
    postings = spark.read.parquet(path)
    assert X.search_indexed(postings, index, "wubbleology").count() == 1
    assert X.index_text(postings, index) == 1
    assert X.index_text(postings, index) == 0
    assert X.search_indexed(postings, index, "wubbleology").count() == 1
    assert files_read(X.files_with_text(postings, index, "wubbleology").select("job_id")) == 1


def test_searches_that_many_files_can_answer_read_all(spark, stored, monkeypatch):
    monkeypatch.setattr(X, "LISTED_FILES", 3)
    postings = spark.read.parquet(stored[0])
    assert X.files_with_text(postings, stored[1], "engineer") is postings
