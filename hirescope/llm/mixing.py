"""Sources mixed to target weights, none repeated more than a set number of times.

Targets come from capped water-filling: every source gets a share of the total
in proportion to its weight; a source whose share exceeds ``max_epochs`` times
its own size stops there, and the excess is shared out again until no source is
above its cap. A source's rate (target over size) then splits into whole
repetitions of every document and one more repetition of a seeded draw of them.

Everything is DataFrame expressions. A source's documents are drawn by hash
into ``DRAWS`` bins whose sizes tell how many bins get the extra repetition, so
a source of any size needs neither a sort nor a task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.llm.storage import written_table

DRAWS = 4096

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between white-space characters; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def drawn_bin(seed: int, *columns: Column) -> Column:
    """The bin, from 0 below ``DRAWS``, that a row is drawn into."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(DRAWS)).cast("int")


def cycled_weights(sources: DataFrame, pattern: tuple[int, ...]) -> DataFrame:
    """``sources``, one row each, with a ``weight``: ``pattern`` repeated over them.

    Sources follow one another by code point, null last.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(pattern)))
    weight = F.element_at(F.array(*map(F.lit, pattern)), place + 1)
    return sources.withColumn("weight", weight.cast("double"))


def water_level(sources: DataFrame, max_epochs: float) -> float:
    """Words per unit of weight at which the shares add up to all sizes.

    Each round clamps the sources above their cap and shares the rest among the
    others; it ends when no further source is clamped.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        over = cap < F.col("weight") * F.lit(level)
        total, held, open_weight, count = sources.agg(
            F.sum("source_size"), F.sum(F.when(over, cap).otherwise(0.0)),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight"))), F.count_if(over)).first()
        if count == clamped or not open_weight:
            return level
        level, clamped = (total - held) / open_weight, count


def mixing_plan(sized: DataFrame, pattern: tuple[int, ...], max_epochs: int = 3) -> DataFrame:
    """What the mix takes of each source.

    ``sized`` has ``source, size, draw``, one row a document, and is read once.
    Returns ``source, source_size, target, repeats, extra_draws``: documents are
    taken ``repeats`` times, and once more if their draw is below
    ``extra_draws``. A null source is a source of its own; one without words
    has target 0 and its documents are taken once.
    """
    bins = written_table(
        sized.groupBy("source", "draw").agg(F.sum("size").alias("size")), "mix-bins")
    sizes = bins.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = written_table(cycled_weights(sizes, pattern), "mix-sources")
    level = water_level(sources, max_epochs)
    target = F.least(F.col("source_size") * F.lit(float(max_epochs)),
                     F.col("weight") * F.lit(level))
    rate = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(1.0)
    rated = sources.select(F.col("source").alias("_of"), "source_size", target.alias("target"),
                           F.floor(rate).cast("int").alias("repeats"),
                           ((rate - F.floor(rate)) * F.col("source_size")).alias("_more"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    reached = bins.select("source", "draw", (before - F.col("size") / 2).alias("_reached"))
    return (reached.join(rated, F.col("source").eqNullSafe(F.col("_of")))
            .groupBy("source", "source_size", "target", "repeats")
            .agg(F.coalesce(F.max(F.when(F.col("_reached") < F.col("_more"), F.col("draw") + 1)),
                            F.lit(0)).alias("extra_draws")))


def times_taken() -> Column:
    """How often the mix takes a document joined with its source's plan."""
    return F.col("repeats") + (F.col("draw") < F.col("extra_draws")).cast("int")


def mix_documents(docs: DataFrame, pattern: tuple[int, ...], max_epochs: int = 3,
                  seed: int = 0) -> DataFrame:
    """``docs`` with each row present as often as the mix takes it.

    Needs ``doc_id, text, source``; returns the columns of ``docs``, whatever
    their names. Reruns with one seed agree. Equal rows share a draw; null ids
    and texts are drawn like any others; an empty table stays empty.
    """
    draw = drawn_bin(seed, F.col("doc_id"), F.col("text"))
    plan = mixing_plan(docs.select("source", word_count(F.col("text")).alias("size"),
                                   draw.alias("draw")), pattern, max_epochs)
    row = docs.select(F.struct(*docs.columns).alias("row"), draw.alias("draw"))
    taken = row.join(written_table(plan, "mix-plan"),
                     F.col("row.source").eqNullSafe(F.col("source")))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), times_taken()))).select("row.*")


def source_mix_report(spark: SparkSession, tables_dir: str, pattern: tuple[int, ...] = (5, 2, 1),
                      max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """Each document's size, its source's size and target, and the words taken."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = written_table(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        drawn_bin(seed, F.col("doc_id"), F.col("text")).alias("draw")), "mix-sizes")
    plan = written_table(mixing_plan(sized, pattern, max_epochs), "mix-plan")
    return (sized.join(plan, sized["source"].eqNullSafe(plan["source"]))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * times_taken()).alias("taken"), sized["source"]))
