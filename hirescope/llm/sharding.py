"""Shards of near-equal bytes that keep equal texts together.

Groups of equal texts are indivisible. They are dealt to shards by largest
differencing (Karmarkar and Karp): begin with one partial partition per item,
and keep combining the two whose shards differ most, largest shard with
smallest, until one partition is left.

The differencing sees a bounded number of items whatever the corpus holds: only
groups above ``1 / (shards * ITEMS_PER_SHARD)`` of all bytes stand alone, and
there can be no more than ``shards * ITEMS_PER_SHARD`` of those; the others are
first bundled by hash into as many bundles.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.numbering import number_within
from hirescope.llm.storage import written_table

ITEMS_PER_SHARD = 100


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, by largest differencing of ``sizes``."""
    heap = []
    for item, size in enumerate(sizes):
        loads = [(size, [item])] + [(0, []) for _ in range(shards - 1)]
        heap.append((-size if shards > 1 else 0, item, loads))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, widest = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        merged = sorted(((a + b, x + y if x and y else x or y)
                         for (a, x), (b, y) in zip(widest, reversed(other))),
                        key=lambda load: -load[0])
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], order, merged))
    found = [0] * len(sizes)
    for shard, (_, items) in enumerate(heap[0][2] if heap else []):
        for item in items:
            found[item] = shard
    return found


def shard_documents(sized: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in its shard) to ``sized``.

    ``sized`` needs ``doc_id, size, text_key`` and is read several times, so it
    should be a stored table; rows with one ``text_key`` go to one shard. A group
    larger than a fair share fills a shard alone as far as it can. Repeated rows
    each get a slot; an empty table stays empty.
    """
    spark = sized.sparkSession
    items = shards * ITEMS_PER_SHARD
    groups = written_table(sized.groupBy("text_key").agg(F.sum("size").alias("bytes")),
                           "shard-groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    large = groups.where(F.col("bytes") * items > F.lit(total)).collect()
    bundle = F.pmod(F.xxhash64("text_key"), F.lit(items)).cast("int")
    bundles = (groups.where(F.col("bytes") * items <= F.lit(total))
               .groupBy(bundle.alias("bundle")).agg(F.sum("bytes").alias("bytes")).collect())
    of = difference([row.bytes for row in large] + [row.bytes for row in bundles], shards)
    alone = spark.createDataFrame(
        [(row.text_key, shard) for row, shard in zip(large, of)], "text_key string, _own int")
    bundled = spark.createDataFrame(
        [(row.bundle, shard) for row, shard in zip(bundles, of[len(large):])],
        "_bundle int, _shared int")
    # Both tables hold at most `items` rows, so they are always small enough to broadcast.
    placed = (sized.withColumn("_bundle", bundle)
              .join(F.broadcast(alone), "text_key", "left")
              .join(F.broadcast(bundled), "_bundle", "left")
              .withColumn("shard", F.coalesce("_own", "_shared"))
              .drop("_bundle", "_own", "_shared"))
    return number_within(placed, "shard", [F.col("doc_id"), F.col("text_key")], "slot")


def sized_texts(docs: DataFrame, row_bytes: int) -> DataFrame:
    """``doc_id, size, text_crc32, text_key`` of every row; null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + row_bytes).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.md5(text.cast("binary")).alias("text_key"))


def byte_shards_report(spark: SparkSession, tables_dir: str, shards: int = 40,
                       row_bytes: int = 16) -> DataFrame:
    """The shard and slot of every document, with shards near equal in bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    placed = shard_documents(written_table(sized_texts(docs, row_bytes), "shard-sizes"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
