"""Shingle sets and their similarity join against plain Python over all pairs."""

import re

import numpy as np
import pytest

from hirescope.llm import shingle_join, shingles

SCHEMA = "doc_id long, text string, n_shingles string, fingerprint string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text, words):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = WORDS.findall(lowered)
    count = max(1, len(found) - words + 1) if found else 0
    return {tuple(found[i:i + words]) for i in range(count)}


def altered(rng, words, changes):
    words = list(words)
    for at in rng.integers(len(words), size=changes):
        words[at] = f"new{rng.integers(10**6)}"
    return " ".join(words)


def corpus():
    rng = np.random.default_rng(5)
    texts = [None, "", " \n\t", "One two", "one TWO", "one two three", "Été À é", "été À é",
             "x y z", "x y z", "a " * 500, "a a a a a a"]
    passage = [f"shared{i}" for i in range(60)]
    for _ in range(60):
        base = [f"w{rng.integers(3000)}" for _ in range(rng.integers(5, 400))]
        texts += [altered(rng, base, rng.integers(0, 1 + len(base) // 20))
                  for _ in range(rng.integers(1, 6))]
        texts.append(" ".join(base + passage))
    base = [f"hot{i}" for i in range(120)]
    texts += [altered(rng, base, rng.integers(0, 5)) for _ in range(90)]
    texts += [" ".join(base)] * 30
    return texts


def test_sets_match_plain_python():
    texts = corpus()
    hashes, places = shingles.shingle_sets(texts, 4)
    seen = {}
    for i, text in enumerate(texts):
        own = hashes[places[i]:places[i + 1]].tolist()
        want = plain_set(text, 4)
        assert len(own) == len(set(own)) == len(want)
        seen.setdefault(frozenset(want), set()).add(frozenset(own))
    assert all(len(found) == 1 for found in seen.values())
    assert len(set().union(*(set().union(*f) for f in seen.values()))) == len(
        set().union(*seen))


@pytest.mark.parametrize("words, percent, block", [(4, 85, 512), (5, 80, 16)])
def test_classes_match_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(shingle_join, "BLOCK_ROWS", block)
    monkeypatch.setattr(shingle_join, "CHUNK_DOCS", 50)
    texts = corpus()
    sets = [plain_set(t, words) for t in texts]
    low = list(range(len(texts)))

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                first, second = sorted((root(i), root(j)))
                low[second] = first
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(None, texts[-1], "clash", "clash")], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in shingle_join.similar_documents(docs.repartition(3), words, percent).collect()}
    assert found.pop(None) == (len(sets[-1]), None)
    assert found == {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_near_equal_texts_are_copied_in_proportion(spark, monkeypatch):
    """One group of near-equal texts in many blocks, with a few similar only to each other."""
    monkeypatch.setattr(shingle_join, "BLOCK_ROWS", 25)
    rng, compared, in_groups = np.random.default_rng(6), [], shingle_join._in_groups
    base = [f"hot{i}" for i in range(150)]
    texts = [altered(rng, base, 1) for _ in range(1000)]
    texts += [altered(rng, base[:60] + [f"own{i}" for i in range(90)], 1) for _ in range(20)]

    def counted(rows, keys, *others):
        if "cluster" in keys:
            compared.append(rows.count())
        return in_groups(rows, keys, *others)

    monkeypatch.setattr(shingle_join, "_in_groups", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.similar_documents(docs).collect()}
    assert found == {i: 0 if i < 1000 else 1000 for i in range(1020)}
    # Two by two, 41 blocks would make about 42,000 rows.
    assert sum(compared) < 4 * len(texts)


def test_an_empty_table_stays_empty(spark):
    assert shingle_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
