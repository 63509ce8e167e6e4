"""Exact top-k inner products of integer vectors, by Voronoi groups.

Data vectors are grouped by their nearest pivot. A query is first solved within
its own group, which gives it a true k-th score. A vector ``x`` at distance ``d``
from its pivot ``p`` cannot score above ``q.p + |q| d`` against a query ``q``, so
that score tells which other groups the query still has to see, and how far from
their pivots vectors must lie to matter. Only those vectors are sent on to the
queries, which travel in groups of nearby ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.llm.storage import written_table

# Pivots grow with the data up to a number whose pairs are small enough to broadcast.
ROWS_PER_PIVOT = 8_192
MIN_PIVOTS, MAX_PIVOTS = 8, 500
# Pivots are picked from at most this many vectors; all vectors are searched.
PIVOT_SAMPLE = 4_000
QUERIES_PER_TASK = 2_048
ROWS_PER_TASK = 8_192


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.int64)


def _nearest_pivot(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return ((pivots ** 2).sum(1) - 2 * vectors @ pivots.T).argmin(1)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows; in floating point, which is faster, if that is exact."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0))
    if largest * left.shape[1] < 2 ** 53:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, the first ones among equals."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        places = np.arange(len(scores))
    return places[np.argsort(-scores[places], kind="stable")[:k]]


def spread_pivots(vectors: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """Pivots picked one by one, each in proportion to its squared distance from the others."""
    picked = [int(rng.integers(len(vectors)))]
    nearest = ((vectors - vectors[picked[0]]) ** 2).sum(1)
    while len(picked) < count and nearest.any():
        picked.append(int(rng.choice(len(vectors), p=nearest / nearest.sum())))
        nearest = np.minimum(nearest, ((vectors - vectors[picked[-1]]) ** 2).sum(1))
    return vectors[picked]


def _dealt(count: Column, *identity: str) -> Column:
    return F.pmod(F.xxhash64(*identity, F.lit("deal")), count).cast("int")


def _every(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def needed_rows(data: DataFrame, visits: DataFrame) -> DataFrame:
    """``data`` once for each query group and block that can need the row.

    ``visits`` has ``team, cell, least, blocks, parts``: the query group needs
    rows of the cell that lie at least so far from its pivot.
    """
    return (data.join(F.broadcast(visits), "cell").where("distance >= least")
            .select(F.col("team").alias("for_team"), F.col("cell").alias("in_cell"),
                    _dealt(F.col("parts"), "vec_id").alias("in_part"),
                    _every(F.col("blocks")).alias("for_block"), "vec_id", "vector"))


def _solved(asked: DataFrame, data: DataFrame, cells: DataFrame, k: int) -> DataFrame:
    """``query_id, version, vec_id, score``: the best ``k`` of each task for each query.

    ``asked`` has a row for each query and cell that it has to see. Large cells
    and query groups are solved in pieces: each block of queries meets each part
    of the cell.
    """
    visits = (asked.groupBy("team", "cell")
              .agg(F.min("least").alias("least"),
                   F.ceil(F.count("*") / QUERIES_PER_TASK).cast("int").alias("blocks"))
              .join(cells, "cell"))
    places = F.broadcast(visits.drop("least"))
    asked = (asked.join(places, ["team", "cell"])
             .select("team", "cell", _every(F.col("parts")).alias("part"),
                     _dealt(F.col("blocks"), "query_id", "version").alias("block"),
                     "query_id", "version", "vector"))

    def solve(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "version": [], "vec_id": [], "score": []},
                              dtype=np.int64)]
        if len(asked) and len(rows):
            rows = rows.sort_values("vec_id", kind="stable")
            ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
            for start in range(0, len(asked), 256):
                some = asked.iloc[start:start + 256]
                scores = _products(_matrix(some["vector"]), vectors)
                for query, version, own in zip(some["query_id"], some["version"], scores):
                    other = np.flatnonzero(ids != query)
                    best = other[_best(own[other], k)]
                    found.append(pd.DataFrame({"query_id": query, "version": version,
                                               "vec_id": ids[best], "score": own[best]}))
        return pd.concat(found)

    needed = needed_rows(data, visits).groupBy("for_team", "in_cell", "in_part", "for_block")
    return asked.groupBy("team", "cell", "part", "block").cogroup(needed).applyInPandas(
        solve, "query_id long, version long, vec_id long, score long")


def nearest_products(queries: DataFrame, data: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Each query's ``k`` highest inner products with data rows of another id.

    Both tables have ``vec_id`` (long) and ``vector`` (array of long) and are
    read several times; other columns are left out. Returns ``query_id, rank``
    (from 1)``, vec_id, score``; equal scores go to the smaller id, and a query
    has fewer rows if the data do. Scores must fit a long. Null vectors and null
    ids take no part. Where lengths differ, components that a vector lacks count
    as 0, so an empty vector scores 0 with all. Data rows that repeat an id are
    found as often as they occur; equal query rows are answered once, and
    different vectors under one query id each get their own ranks. An empty
    table on either side gives no rows.
    """
    usable = F.col("vector").isNotNull() & F.col("vec_id").isNotNull()
    queries, data = (table.where(usable).select("vec_id", "vector") for table in (queries, data))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") ** 2))
    rows, width, longest = data.agg(F.count("*"), F.max(F.size("vector")), F.max(norm)).first()
    asked_rows, asked_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not rows or not asked_rows:
        return queries.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id",
                              F.lit(0).cast("long").alias("score")).where(F.lit(False))
    width = max(width, asked_width, 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width - F.size("vector")))
    queries, data = (table.withColumn("vector", filled) for table in (queries, data))

    sample = data.orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(PIVOT_SAMPLE).toPandas()
    sample_ids, sampled = sample["vec_id"].to_numpy(), _matrix(sample["vector"])
    pivots = spread_pivots(sampled.astype(float), min(MAX_PIVOTS, max(
        MIN_PIVOTS, rows // ROWS_PER_PIVOT)), np.random.default_rng(seed))
    # Far above the rounding errors of distances and products, far below any that matters.
    slack = 1e-9 * (longest + 1)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = _matrix(batch["vector"]).astype(float)
            cell = _nearest_pivot(vectors, pivots)
            yield batch.assign(cell=cell, distance=np.linalg.norm(vectors - pivots[cell], axis=1))

    placed = written_table(data.mapInPandas(
        place, "vec_id long, vector array<long>, cell int, distance double"), "nearest-data")
    cells = placed.groupBy("cell").agg(
        F.ceil(F.count("*") / ROWS_PER_TASK).cast("int").alias("parts"),
        F.max("distance").alias("radius"))
    radius = np.full(len(pivots), -np.inf)
    for row in cells.collect():
        radius[row.cell] = row.radius
    cells = cells.drop("radius")
    # Nearby queries travel together, in no more groups than their number needs.
    teams = pivots[:-(-asked_rows // QUERIES_PER_TASK)]

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = _matrix(batch["vector"])
            floors = []
            for query, own in zip(batch["query_id"], _products(whole, sampled)):
                own = own[sample_ids != query]
                floors.append(np.partition(own, -k)[-k] if len(own) >= k else None)
            yield batch.assign(home=_nearest_pivot(whole.astype(float), pivots),
                               near=_nearest_pivot(whole.astype(float), teams),
                               floor=pd.array(floors, dtype="Int64"))

    asked = written_table(
        queries.select(F.col("vec_id").alias("query_id"),
                       F.xxhash64("vector").alias("version"), "vector")
        .dropDuplicates(["query_id", "version"]).mapInPandas(
            ask, "query_id long, version long, vector array<long>, home int, near int, "
                 "floor long"), "nearest-queries")
    order = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    at_home = written_table(_solved(
        asked.select("query_id", "version", "vector", F.lit(0).alias("team"),
                     F.col("home").alias("cell"), F.lit(0.0).alias("least")), placed, cells, k)
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "nearest-home")

    def travel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = _matrix(batch["vector"]).astype(float)
            lengths = np.linalg.norm(vectors, axis=1)[:, None]
            known = batch["known"].to_numpy(float, na_value=-np.inf)[:, None]
            # A query of zeros scores 0 with all, and smaller ids win.
            least = np.where(lengths > 0, (known - vectors @ pivots.T) / np.maximum(lengths, 1),
                             -np.inf) - slack
            away = np.arange(len(pivots)) != batch["home"].to_numpy()[:, None]
            query, cell = np.nonzero(away & (least <= radius))
            yield (batch[["query_id", "version", "vector", "team"]].iloc[query]
                   .assign(cell=cell, least=least[query, cell]))

    kth = at_home.where(F.col("rank") == k).select("query_id", "version", "score")
    visits = written_table(
        asked.join(kth, ["query_id", "version"], "left")
        .select("query_id", "version", "vector", F.col("near").alias("team"), "home",
                F.greatest("floor", "score").alias("known"))
        .mapInPandas(travel, "query_id long, version long, vector array<long>, team int, "
                             "cell int, least double"), "nearest-visits")
    found = at_home.drop("rank").unionByName(_solved(visits, placed, cells, k))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def scaled_vector(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if any is null or not finite."""
    values = F.transform(vector, lambda x: x.cast("double"))
    fine = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x)
                    & (F.abs(x) != F.lit(float("inf"))))
    return F.when(fine, F.transform(values, lambda x: F.floor(x * scale)))


def nearest_vectors_report(spark: SparkSession, tables_dir: str, k: int = 10,
                           every: int = 100, scale: int = 1024) -> DataFrame:
    """The ``k`` best partners of each stored vector whose id is a multiple of ``every``."""
    stored = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    data = stored.select("vec_id", scaled_vector(F.col("embedding"), scale).alias("vector"))
    return nearest_products(data.where(F.col("vec_id") % every == 0), data, k)
