"""All pairs within groups of any size, in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_blocks(rows: DataFrame, keys: list[str], identity: str, block_rows: int) -> DataFrame:
    """Deal each group's rows to blocks and let every two blocks of it meet once.

    Returns ``rows`` with ``block, low, high``: rows with equal ``keys, low,
    high`` belong in one task, at most about ``2 * block_rows`` of them. If low
    and high differ, only pairs of different blocks are new there. Groups of
    one row are left out. ``rows`` is read twice.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_rows")).where("_rows > 1")
    blocks = F.ceil(F.col("_rows") / block_rows).cast("int")
    return (rows.join(sizes, keys)
            .withColumn("block", F.pmod(F.xxhash64(identity), blocks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("low", F.least("block", "_other"))
            .withColumn("high", F.greatest("block", "_other"))
            .drop("_other", "_rows"))
