"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A group is numbered in at least this many slices, and in more once the table
# exceeds ROWS_PER_SLICE rows a slice, so that one hot group is never one task.
LEAST_SLICES = 64
ROWS_PER_SLICE = 500_000


def number_within(df: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, without gaps.

    ``df`` is read twice and must give the same rows each time (a stored table).
    ``order`` should tell rows apart: its hash deals a group's rows to slices,
    each slice is numbered alone, and the slices' counts give their first
    numbers. ``group`` must not be null.
    """
    slices = max(LEAST_SLICES, df.count() // ROWS_PER_SLICE)
    own = f"_{name}_slice"
    first = f"_{name}_first"
    sliced = df.withColumn(own, F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    counts = sliced.groupBy(group, own).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(group).orderBy(own).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, own,
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias(first))
    within = F.row_number().over(Window.partitionBy(group, own).orderBy(*order)) - 1
    return (sliced.withColumn(name, within.cast("long")).join(starts, [group, own])
            .withColumn(name, F.col(name) + F.col(first)).drop(own, first))
