"""Near-duplicate embeddings, found through balanced binary codes.

A rotation learned by iterative quantisation turns vectors into binary codes
whose bits are balanced and keep angles. The codes are cut into tables of short
substrings; vectors that agree on a substring in any table are candidates and
are compared by their original vectors, in double precision.

Substrings lengthen as rows are added, which keeps buckets small, and enough
tables are used for a pair at the threshold to share a bucket with probability
``RECALL``; closer pairs are found more surely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.blocks import paired_blocks
from hirescope.llm.components import connected_components, local_components
from hirescope.llm.storage import written_table

# The rotations are fitted on at most this many vectors; every vector is indexed.
FIT_ROWS = 5_000
FIT_ROUNDS = 40
RECALL = 0.995
BUCKET_ROWS = 200
BLOCK_ROWS = 512


def learn_rotation(sample: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Directions whose signs are balanced bits, by iterative quantisation.

    Principal axes first; then alternate between the nearest binary codes and
    the rotation that best maps the projected vectors onto them.
    """
    _, _, axes = np.linalg.svd(sample, full_matrices=False)
    projected = sample @ axes.T
    rotation, _ = np.linalg.qr(rng.normal(size=(len(axes), len(axes))))
    for _ in range(FIT_ROUNDS):
        codes = np.where(projected @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(codes.T @ projected, full_matrices=False)
        rotation = (left @ right).T
    return axes.T @ rotation


def table_shape(rows: int, cosine: float) -> tuple[int, int]:
    """Bits of a substring and number of tables for so many rows."""
    bits = max(8, min(30, round(math.log2(max(rows, 1) / BUCKET_ROWS))))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - RECALL) / math.log(1 - agree))


def _unit(rows: pd.Series, dtype: str) -> np.ndarray:
    found = np.frombuffer(b"".join(rows), dtype=dtype).reshape(len(rows), -1).astype(float)
    found /= np.abs(found).max(1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _packed(vectors: DataFrame, id_col: str, vector_col: str, dtype: str) -> DataFrame:
    """``vec_id, vector``: the vector's bytes, or null where it can link with nothing."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = []
            for row in batch["vector"]:
                row = np.array([] if row is None else row, dtype=dtype)
                usable = len(row) and np.isfinite(row).all() and row.any()
                values.append(row.tobytes() if usable else None)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "known": batch["known"],
                                "vector": values})

    # pandas would turn the ids beside a missing one into floats.
    own = F.col(id_col).cast("long")
    return vectors.select(F.coalesce(own, F.lit(0)).alias("vec_id"), own.isNotNull().alias("known"),
                          F.col(vector_col).alias("vector")
                          ).mapInPandas(pack, "vec_id long, known boolean, vector binary"
                                        ).select(F.when(F.col("known"), F.col("vec_id"))
                                                 .alias("vec_id"), "vector")


def _linked(texts: DataFrame, rows: int, cosine: float, dtype: str, seed: int) -> DataFrame:
    """``first_id, links, component`` of those of the distinct vectors that have links.

    ``texts`` has ``first_id, copies, vector`` in so many rows, all of one length.
    """
    bits, tables = table_shape(rows, cosine)
    sample = texts.orderBy(F.xxhash64("first_id", F.lit(seed))).limit(FIT_ROWS).toPandas()
    unit, rng = _unit(sample["vector"], dtype), np.random.default_rng(seed)
    directions = learn_rotation(unit, rng)
    while directions.shape[1] < bits * tables:
        directions = np.hstack([directions, learn_rotation(unit, rng)])
    directions = directions[:, :bits * tables]

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            signs = (_unit(batch["vector"], dtype) @ directions >= 0).reshape(-1, tables, bits)
            codes = signs @ (1 << np.arange(bits))
            every = batch.loc[batch.index.repeat(tables)]
            yield every.assign(codes=[row for row in codes for _ in range(tables)],
                               in_table=np.tile(np.arange(tables), len(batch)),
                               bucket=codes.ravel())

    entries = texts.mapInPandas(
        index, "first_id long, copies long, vector binary, codes array<long>, "
               "in_table int, bucket long")
    paired = paired_blocks(entries, ["in_table", "bucket"], "first_id", BLOCK_ROWS)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        unit, codes = _unit(rows["vector"], dtype), np.stack(rows["codes"])
        block, table = rows["block"].to_numpy(), rows["in_table"].iat[0]
        left, right = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
        if rows["low"].iat[0] != rows["high"].iat[0]:
            across = block[left] != block[right]
            left, right = left[across], right[across]
        # A pair that meets in several tables counts in the first of them.
        new = ~(codes[left, :table] == codes[right, :table]).any(1)
        left, right = left[new], right[new]
        copies, ids = rows["copies"].to_numpy(), rows["first_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        place = np.argsort(order, kind="stable")
        labels = local_components(place[left], place[right], len(rows))
        links = (np.bincount(left, copies[right], len(rows))
                 + np.bincount(right, copies[left], len(rows))).astype(np.int64)
        linked = links > 0
        return pd.DataFrame({"first_id": ids, "links": links,
                             "root": ids[order[labels[place]]]})[linked]

    found = written_table(
        paired.select("in_table", "bucket", "low", "high", "block", "first_id", "copies",
                      "vector", "codes")
        .groupBy("in_table", "bucket", "low", "high")
        .applyInPandas(compare, "first_id long, links long, root long"), "near-links")
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("first_id", "root"))
    return (links.join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
            .select("first_id", "links", "component"))


def near_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id",
                 vector_col: str = "embedding", seed: int = 0) -> DataFrame:
    """Links and components of vectors whose cosine is at least ``cosine``.

    Returns one row per input row: ``vec_id, n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable by links, itself
    included) and ``kept`` (it is that smallest one). Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing. Vectors
    of different lengths do not link, and each length is indexed on its own. Equal
    vectors are linked and compared with others once. Other columns are left out;
    an empty table stays empty.
    """
    wide = "array<double>" in vectors.select(vector_col).dtypes[0][1]
    dtype = "<f8" if wide else "<f4"
    packed = written_table(_packed(vectors, id_col, vector_col, dtype)
                           .withColumn("vector_key", F.md5("vector")), "near-packed")
    texts = written_table(
        packed.where("vector is not null").groupBy("vector_key")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"),
             F.first("vector").alias("vector")).withColumn("bytes", F.length("vector")),
        "near-distinct")
    linked = vectors.sparkSession.createDataFrame(
        [], "first_id long, links long, component long, bytes int")
    for length in texts.groupBy("bytes").count().where("count > 1").orderBy("bytes").collect():
        alike = texts.where(F.col("bytes") == length["bytes"]).drop("bytes", "vector_key")
        linked = linked.union(_linked(alike, length["count"], cosine, dtype, seed)
                              .withColumn("bytes", F.lit(length["bytes"])))
    by_text = texts.join(linked, ["bytes", "first_id"], "left").select(
        "vector_key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        F.coalesce("component", "first_id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return packed.join(by_text, "vector_key", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_vectors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, components and kept rows of all stored embeddings."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
