"""Near-duplicate links and top-k search against brute force over all pairs."""

import numpy as np
import pytest

from hirescope.llm import near_vectors, nearest
from hirescope.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, bucket string, pivot string, copies string"


def clustered(rng, count, dim=24):
    centres = rng.normal(size=(count // 12 + 1, dim))
    return (centres[rng.integers(len(centres), size=count)]
            + rng.normal(scale=0.12, size=(count, dim))).astype(np.float32)


def smallest_reachable(linked):
    low = np.arange(len(linked))
    while True:
        new = np.where(linked, low[None], len(linked)).min(1)
        new = np.minimum(new, low)
        if (new == low).all():
            return low
        low = new


def test_links_match_brute_force(spark):
    vectors = clustered(np.random.default_rng(1), 900)
    vectors[500:620] = vectors[500]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24,
           [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA)
    found = {r.vec_id: r for r in near_vectors.near_vectors(table, 0.95).collect()}
    assert len(found) == len(rows)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    links = np.array([found[i].n_links for i in range(900)])
    assert links.sum() >= 0.98 * (linked.sum() - 900) and (links <= linked.sum(1) - 1).all()
    low = smallest_reachable(linked)
    assert np.mean([found[i].component_id == low[i] for i in range(900)]) >= 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))


def test_every_length_has_its_own_links(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(40, 24)))]
    near = rng.normal(size=16) + rng.normal(scale=0.01, size=(5, 16))
    rows += [(i, v.tolist()) for i, v in enumerate(near, 30)]  # some ids occur in both lengths
    rows += [(50, [1.0, 2.0]), (51, [1.0, 2.0]), (52, [3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = near_vectors.near_vectors(table, 0.95).collect()
    want = [(i, 0, i, True) for i in [*range(40), 52]]
    want += [(i, 4, 30, i == 30) for i in range(30, 35)]
    want += [(50, 1, 50, True), (51, 1, 50, False)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_large_buckets_are_compared_whole(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=24) + rng.normal(scale=0.02, size=(150, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    found = near_vectors.near_vectors(table, 0.95).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(149, 0)}


def test_empty_tables(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert near_vectors.near_vectors(table).count() == 0
    data = table.select("vec_id", nearest.scaled_vector(table.embedding, 1024).alias("vector"))
    assert nearest.nearest_products(data, data, 3).count() == 0


@pytest.mark.parametrize("parts", [8192, 100])
def test_top_products_match_brute_force(spark, monkeypatch, parts):
    monkeypatch.setattr(nearest, "ROWS_PER_TASK", parts)
    monkeypatch.setattr(nearest, "QUERIES_PER_TASK", 30)
    vectors = clustered(np.random.default_rng(3), 600)
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (905, [None] * 24)]
    table = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA)
    data = table.select("vec_id", nearest.scaled_vector(table.embedding, 1024).alias("vector"))
    found = nearest.nearest_products(data.where("vec_id % 5 = 0"), data, 7).collect()
    whole = np.floor(1024 * vectors.astype(float)).astype(int)
    want = []
    for query in range(0, 600, 5):
        scores = whole @ whole[query]
        best = sorted((-s, i) for i, s in enumerate(scores) if i != query)[:7]
        want += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == want


def test_fewer_rows_than_asked_for(spark):
    data = spark.createDataFrame([(0, [1, 2]), (5, [3, 4]), (6, [0, 0])],
                                 "vec_id long, vector array<long>")
    found = nearest.nearest_products(data, data, 10).where("query_id = 0").collect()
    assert sorted(map(tuple, found)) == [(0, 1, 5, 11), (0, 2, 6, 0)]


def test_few_vectors_leave_their_group(spark, monkeypatch):
    """Clustered vectors: bounds keep most of them away from most query groups."""
    monkeypatch.setattr(nearest, "QUERIES_PER_TASK", 50)
    monkeypatch.setattr(nearest, "ROWS_PER_PIVOT", 100)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 24))
    centres *= 10 / np.linalg.norm(centres, axis=1)[:, None]
    vectors = np.round(1024 * (centres[np.arange(2000) % 20]
                               + rng.normal(scale=0.05, size=(2000, 24)))).astype(int)
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                 "vec_id long, vector array<long>")
    sent, needed_rows = [], nearest.needed_rows

    def counted(*tables):
        found = needed_rows(*tables)
        sent.append(found.count())
        return found

    monkeypatch.setattr(nearest, "needed_rows", counted)
    found = nearest.nearest_products(data.where("vec_id % 5 = 0"), data, 5).collect()
    scores = vectors @ vectors.T
    want = [(q, rank, i, scores[q, i]) for q in range(0, 2000, 5) for rank, i in enumerate(
        [i for i in np.lexsort((np.arange(2000), -scores[q])) if i != q][:5], 1)]
    assert sorted(map(tuple, found)) == want
    # 8 query groups: without bounds, 16,000 rows would travel.
    assert len(sent) == 2 and sum(sent) < 2 * len(vectors) + 1000


def test_vectors_of_unequal_length(spark):
    data = spark.createDataFrame(
        [(0, [1, 2]), (0, [1, 2]), (1, [5]), (2, []), (3, [-1, 0, 7]), (4, None), (None, [9])],
        "vec_id long, vector array<long>")
    found = nearest.nearest_products(data.where("vec_id < 3"), data, 2).collect()
    assert sorted(map(tuple, found)) == [
        (0, 1, 1, 5), (0, 2, 2, 0), (1, 1, 0, 5), (1, 2, 0, 5), (2, 1, 0, 0), (2, 2, 0, 0)]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 200)] + [(7, 7)]
    found = dict(map(tuple, connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 200)}}
