"""Sharding: differencing balance, groups kept whole, gapless slots."""

from collections import defaultdict

import numpy as np
import pytest

from hirescope.llm import sharding
from hirescope.llm.storage import written_table

SCHEMA = "doc_id long, text string, shard string, slot string, size string"


def test_differencing_known_case():
    of = sharding.difference([8, 7, 6, 5, 4], 2)
    loads = [sum(s for s, k in zip([8, 7, 6, 5, 4], of) if k == shard) for shard in (0, 1)]
    assert sorted(loads) == [14, 16]
    assert sharding.difference([], 3) == []
    assert sharding.difference([4, 5], 1) == [0, 0]


@pytest.mark.parametrize("shards", [2, 7, 40])
def test_differencing_balances(shards):
    sizes = np.random.default_rng(shards).lognormal(8, 1, 3000).astype(int).tolist()
    loads = np.bincount(sharding.difference(sizes, shards), sizes, shards)
    assert loads.max() - loads.min() <= 0.001 * loads.mean()


def test_equal_texts_share_a_shard(spark):
    rows = [(i, f"text {i} " * (1 + i % 50)) for i in range(2000)]
    rows += [(5000 + i, "copied " * 40) for i in range(500)]
    rows += [(9000, None), (9001, ""), (None, "x"), (9002, "x"), (9002, "x")]
    docs = spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], SCHEMA)
    sized = written_table(sharding.sized_texts(docs, 16), "test-sizes")
    placed = sharding.shard_documents(sized, 4).collect()
    assert len(placed) == len(rows)
    slots, loads, of_text = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in placed:
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
        of_text[r.text_key].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values())
    assert max(loads.values()) - min(loads.values()) <= 0.02 * sum(loads.values()) / 4
    empty = written_table(sharding.sized_texts(spark.createDataFrame([], SCHEMA), 16), "test-none")
    assert sharding.shard_documents(empty, 4).count() == 0


def test_a_group_above_a_fair_share_fills_a_shard_alone(spark):
    rows = [(i, f"text {i}") for i in range(400)] + [(5000 + i, "copied " * 40) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    placed = sharding.shard_documents(
        written_table(sharding.sized_texts(docs, 16), "test-sizes"), 4).collect()
    loads = defaultdict(int)
    for r in placed:
        loads[r.shard] += r.size
    alone = {r.shard for r in placed if r.doc_id >= 5000}
    assert len(alone) == 1 and loads.pop(alone.pop()) == 90 * (7 * 40 + 16)
    assert max(loads.values()) - min(loads.values()) <= 30
