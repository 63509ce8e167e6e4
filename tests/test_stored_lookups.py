"""Lookups of stored keys: which files a small batch reads, and statistics of stopped runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirescope.plans import ingest as G
from hirescope.plans import store as S
from hirescope.sources.tables import Tables
from hirescope.streaming import ingest_stream as ST


def rows_scanned(df):
    """Rows that the scan of ``df``, a scan and a filter, hands on when it runs."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("column", ["source_id", "content_hash"])
def test_a_small_batch_reads_only_files_that_can_hold_its_keys(spark, tables_dir, column):
    postings = Tables(spark, tables_dir).job_postings.where("posted_at is not null")
    store = S.TableStore(spark, G.new_work_dir(spark, "test-lookup"))
    for part in range(4):
        store.append("job_postings", postings.where(F.crc32(F.col("job_id").cast("binary")) % 4
                                                    == part).coalesce(1))
    stored = store.read("job_postings")
    month = stored.groupBy("posted_month").count().orderBy(F.desc("count")).first()[0]
    batch = stored.where(F.col("posted_month") == month).limit(1).select(column)
    found = S.holding(stored, batch, column)
    absent = S.holding(stored, batch.select(F.concat(column, F.lit("-")).alias(column)), column)
    assert found.count() >= 1
    assert rows_scanned(absent) == 0
    assert 0 < rows_scanned(found) < stored.count() / 10


def test_a_large_batch_meets_the_whole_table(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(S, "LOOKUP_VALUES", 3)
    stored = Tables(spark, tables_dir).job_postings
    assert S.holding(stored, stored.limit(4), "source_id") is stored
    assert S.holding(stored, stored.limit(3), "source_id").count() >= 3


@pytest.mark.parametrize("written", [False, True])
def test_statistics_survive_a_stop_while_postings_are_written(spark, tables_dir, monkeypatch,
                                                               written):
    raw = Tables(spark, tables_dir).raw_postings.limit(200)
    whole = {tuple(r) for r in G.ingest_batch(raw, G.new_store(spark, tables_dir, "t")).collect()}
    store = G.new_store(spark, tables_dir, "test-stop")
    append = S.TableStore.append

    def stopped(self, name, rows):
        if name != "job_postings" or written:
            append(self, name, rows)
        if name == "job_postings":
            raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(S.TableStore, "append", stopped)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            ST._ingest_numbered(raw, 7, store)
    ST._ingest_numbered(raw, 7, store)
    kept = spark.read.parquet(f"{store.root}/stream_statistics").drop("batch_id")
    assert {tuple(r) for r in kept.collect()} == whole
    added = ST.inserted_postings(store, Tables(spark, tables_dir).job_postings)
    assert added.count() == next(r[3] for r in whole if r[0] == "ALL")
