"""The conversation tree: double arrays, and whole trees against plain dictionaries."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from hirescope.llm import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, turns string, key string, n string"


def test_double_array_finds_exactly_its_paths():
    rng = random.Random(1)
    paths = sorted({tuple(rng.randrange(40) for _ in range(rng.randrange(6)))
                    for _ in range(900)} | {(k,) for k in range(200)})
    ids = np.array([i for p in paths for i in p])
    lengths = np.array([len(p) for p in paths])
    trie = prefix_tree.DoubleArray(ids, lengths)
    slots = trie.walk(ids, lengths)
    begin = np.cumsum(lengths + 1) - lengths - 1
    slot_of = {}
    for path, start in zip(paths, begin):
        for depth in range(len(path) + 1):
            assert slot_of.setdefault(path[:depth], slots[start + depth]) == slots[start + depth]
    assert len(set(slot_of.values())) == len(slot_of) and min(slot_of.values()) == 0
    absent = [p for p in ((i, j, k) for i in range(40) for j in range(9) for k in range(9))
              if p not in slot_of]
    ends = trie.walk(np.array(absent).ravel(), np.full(len(absent), 3))[3::4]
    assert (ends == -1).all()


def tree_of(conversations):
    """One row per opening, from ``conv_id -> [(role, text), ...]``."""
    members, children = defaultdict(list), defaultdict(int)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaves, saved = defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        if path:
            saved[path] += (len(members[path]) - 1) * len(path[-1][1].split())
            above = path[:-1]
            children[above] += 1
            leaves[above] += leaves[path]
            saved[above] += saved[path]
    return {(own[0], len(path), members[path[:-1]][0] if path else None, len(own),
             children[path], leaves[path], saved[path],
             hashlib.sha256(",".join(str(c) for c in own if len(conversations[c]) == len(path))
                            .encode()).hexdigest())
            for path, own in members.items()}


def made_up_conversations():
    """Made up: a few openings in most conversations, many copies of one, one very long."""
    rng = random.Random(5)
    said = [("user", "a b"), ("assistant", "c"), ("", "d e f"), ("user", ""), ("system", "g\th")]
    made = {i: [rng.choice(said) for _ in range(rng.randrange(1, 7))] for i in range(500)}
    made |= {i: said for i in range(10_000, 20_000, 25)}
    made |= {30_000 + i: [said[0], ("user", f"only {i}")] for i in range(60)}
    return made | {2**60: said * 120, 2**60 + 1: said * 119, -5: said[:2]}


@pytest.mark.parametrize("shard", [prefix_tree.PATHS_PER_SHARD, 16])
def test_tree_matches_plain_dictionaries(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_tree, "PATHS_PER_SHARD", shard)
    monkeypatch.setattr(prefix_tree, "IDS_PER_CHUNK_BITS", 6)
    made = made_up_conversations()
    rows = [(c, None if i == 0 else i, role or None, text or None, "x", "y", "z")
            for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    rows.append((None, 1, "user", "of no conversation", "x", "y", "z"))
    turns = prefix_tree.gathered_turns(spark.createDataFrame(rows, SCHEMA))
    none = spark.createDataFrame([(7_000, [])], turns.schema)
    found = [tuple(r) for r in prefix_tree.prefix_tree(turns.union(none)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == tree_of(made | {7_000: []})


def test_no_conversations_no_rows(spark):
    turns = prefix_tree.gathered_turns(spark.createDataFrame([], SCHEMA))
    assert prefix_tree.prefix_tree(turns).count() == 0
