"""Mixing: water-filling against a plain loop, and sampling near its targets."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hirescope.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, repeats string, target string"


def filled(sizes, weights, epochs):
    """Targets by repeated clamping, one source at a time."""
    caps, open_, target = [epochs * s for s in sizes], set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        rest = sum(sizes) - sum(caps[i] for i in range(len(sizes)) if i not in open_)
        level = rest / sum(weights[i] for i in open_)
        over = {i for i in open_ if weights[i] * level > caps[i]}
        for i in range(len(sizes)):
            target[i] = caps[i] if i not in open_ or i in over else weights[i] * level
        if not over:
            break
        open_ -= over
    return target


def documents(spark):
    rows = [(i, "w " * (1 + i % 7), "big") for i in range(3000)]
    rows += [(10_000 + i, "w x\t", "small") for i in range(40)]
    rows += [(20_000 + i, "w x y", None) for i in range(300)]
    rows += [(30_000, None, "empty"), (30_001, "", "empty"), (None, "w", "big"), (5, "w", "big")]
    return spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], SCHEMA)


def test_targets_and_samples(spark):
    docs = documents(spark)
    taken = defaultdict(int)
    for source, text in mixing.mix_documents(docs, (5, 2, 1)).select("source", "text").collect():
        taken[source] += len((text or "").split())
    plan = {r.source: r for r in mixing.mixing_plan(
        docs.select("source", mixing.word_count(F.col("text")).alias("size"),
                    mixing.drawn_bin(0, F.col("doc_id"), F.col("text")).alias("draw")),
        (5, 2, 1)).collect()}
    order = ["big", "empty", "small", None]
    want = filled([plan[s].source_size for s in order], [5, 2, 1, 5], 3)
    for source, target in zip(order, want):
        assert plan[source].target == pytest.approx(target)
        assert abs(taken[source] - target) <= max(8, 0.02 * target)
    assert math.isclose(sum(want), sum(r.source_size for r in plan.values()))


def test_repeated_runs_agree_and_keep_columns(spark):
    docs = documents(spark)
    first, second = (mixing.mix_documents(docs, (5, 2, 1), seed=3) for _ in range(2))
    assert first.columns == docs.columns
    count = lambda df: sorted(map(str, df.groupBy("doc_id", "source").count().collect()))
    assert count(first) == count(second)
    assert first.groupBy("doc_id", "text", "source").count().agg(F.max("count")).first()[0] <= 3


def test_an_empty_table_stays_empty(spark):
    assert mixing.mix_documents(spark.createDataFrame([], SCHEMA), (5, 2, 1)).count() == 0
