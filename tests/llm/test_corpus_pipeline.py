"""The corpus pipeline: each stage's decisions, and whole documents at the end."""

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from hirescope.llm.storage import written_table


def test_stages_over_stored_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = written_table(stage(spark, docs, folder), f"test-{name}")
        assert docs.columns == columns
        kept[name] = docs.count()
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert 0 < kept["near_copies"] < kept["quality"] < 1000
    assert docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    good = docs.join(labels, "doc_id").agg(F.avg("quality")).first()[0]
    assert good > 0.98
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).toPandas()
    assert (packed["ids"].map(len) == 4 * packed["length"]).all()
    ends = packed["ids"].map(lambda ids: np.frombuffer(ids, "<u4")[-1] == 0).sum()
    assert ends >= kept["mixing"]
    by_sequence = packed.groupby("sequence_id")["length"].sum()
    assert by_sequence.max() <= 2048 and by_sequence.mean() > 0.97 * 2048


def test_near_copies_leave_one_row_where_ids_repeat(spark):
    # Made up: near copies of two texts, spread over rows that share ids or have none.
    first, second = (" ".join(f"{stem}{i}" for i in range(60)) for stem in ("a", "b"))
    rows = [(3, first), (5, first + " end"), (5, second), (8, second + " end"), (9, "alone"),
            (9, "alone"), (None, first), (2**53 + 1, "of a large id"), (7, None)]
    docs = spark.createDataFrame([(*r, "clash", 1.5) for r in rows],
                                 "doc_id long, text string, number string, `a.b` double")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r.doc_id, (r.text or "-").split()[0]) for r in kept.collect()]
    assert sorted(word for _, word in found) == ["-", "a0", "alone", "b0", "of"]
    assert (2**53 + 1, "of") in found


def test_stages_take_empty_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
