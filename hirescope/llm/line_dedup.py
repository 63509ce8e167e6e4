"""Lines that an earlier document already holds, removed batch by batch.

The lines seen so far are kept as sorted runs of line hashes, on levels of
growing size. A new batch finds the first document of each of its lines, merges
these against every run and keeps those no run holds; they become a run of
their own. Once a level has ``fanout`` runs, they are merged into one of the next
level, so a batch meets few runs however many came before it.

A run is bucketed and sorted by hash, so that a batch shuffles its own lines
only; the runs are read where they lie. Everything is DataFrame expressions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.storage import remove_at_exit, written_table
from hirescope.session import new_work_dir

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes lines equal: no blanks at the ends, and A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    # Where all characters are ASCII, lower() changes just A-Z, and much faster.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, UPPER, LOWER))


def text_id(text: Column) -> Column:
    """Tells rows of one ``doc_id`` apart by their text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def line_places(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """``doc_id, text_id, place, line`` (a hash) of each line of ``least_chars`` or more."""
    lines = docs.select("doc_id", text_id(F.col("text")).alias("text_id"),
                        F.posexplode(F.split("text", "\n")).alias("place", "_line"))
    return (lines.where(F.char_length(F.btrim("_line", F.lit(BLANKS))) >= least_chars)
            .select("doc_id", "text_id", "place",
                    F.unhex(F.md5(line_key(F.col("_line")))).alias("line")))


class LineRuns:
    """The first holder of every line seen so far, in sorted runs on levels."""

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self._spark = spark
        self._fanout = fanout
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._levels: list[list[str]] = [[]]
        self._tables: list[str] = []

    def repeated(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose line another, earlier document holds.

        ``lines`` is a batch of ``line_places``, read twice. Earlier are all
        documents of former batches and those of smaller ``doc_id`` in this
        one; documents without an id come last and count as one. A batch that
        is given again, after a failure, gets the same answer again.
        """
        first = lines.groupBy("line").agg(F.min("doc_id").alias("holder"))
        for run in [name for level in self._levels for name in level]:
            seen = self._spark.table(run).select(F.col("line").alias("_line"),
                                                 F.col("holder").alias("_holder"))
            first = first.join(seen, (F.col("line") == F.col("_line")) &
                               ~F.col("holder").eqNullSafe(F.col("_holder")), "left_anti")
        run = self._new_run(first)
        self._levels[0].append(run)
        # The document is part of the key, so a line found everywhere is spread out.
        held = self._spark.table(run).withColumnRenamed("line", "_line")
        found = written_table(
            lines.join(held, (F.col("line") == F.col("_line")) &
                       F.col("doc_id").eqNullSafe(F.col("holder")), "left_anti"), "line-repeats")
        self._compact()
        return found

    def close(self) -> None:
        """Forget the runs; their files go when the application ends."""
        for name in self._tables:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
        self._levels, self._tables = [[]], []

    def runs_per_level(self) -> list[int]:
        return [len(level) for level in self._levels]

    def _new_run(self, rows: DataFrame) -> str:
        name, path = f"line_run_{uuid.uuid4().hex}", new_work_dir(self._spark, "line-run")
        (rows.write.format("parquet").option("path", path)
         .bucketBy(self._buckets, "line").sortBy("line").saveAsTable(name))
        remove_at_exit(rows, path)
        self._tables.append(name)
        return name

    def _compact(self) -> None:
        for depth, level in enumerate(self._levels):
            if len(level) < self._fanout:
                return
            merged = self._spark.table(level[0])
            for name in level[1:]:
                merged = merged.union(self._spark.table(name))
            if depth + 1 == len(self._levels):
                self._levels.append([])
            self._levels[depth + 1].append(
                self._new_run(merged.repartition(self._buckets, "line")))
            self._levels[depth] = []


def without_places(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``docs`` without the lines at ``places`` (``doc_id, text_id, place``).

    Adds ``n_lines`` (before) and ``n_dropped``. A document that loses all its
    lines keeps an empty text; a null text stays null and counts as one line.
    """
    dropped = (places.groupBy(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"))
               .agg(F.sort_array(F.collect_set("place")).alias("_places")))
    # Split before the join: a column of the join's input is split once per row,
    # not once per kept stretch.
    split = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_row"),
                        text_id(F.col("text")).alias("_id"), F.split("text", "\n").alias("_lines"))
    joined = split.join(dropped, F.col("_row.doc_id").eqNullSafe(F.col("_doc")) &
                        (F.col("_id") == F.col("_text")), "left")
    count = F.size("_places")

    def stretch(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get("_places", i - 1) + 1)
        end = F.when(i == count, F.size("_lines")).otherwise(F.get("_places", i))
        return F.slice("_lines", start + 1, end - start)

    kept = F.when(F.col("_places").isNull(), F.col("_lines")).otherwise(
        F.flatten(F.transform(F.sequence(F.lit(0), count), stretch)))
    columns = [F.array_join(kept, "\n").alias(c) if c == "text" else F.col(f"_row.`{c}`")
               for c in docs.columns]
    return joined.select(*columns, F.coalesce(F.size("_lines"), F.lit(1)).alias("n_lines"),
                         F.coalesce(count, F.lit(0)).alias("n_dropped"))


def drop_repeated_lines(docs: DataFrame, batches: int = 4, least_chars: int = 10,
                        fanout: int = 3) -> DataFrame:
    """``docs`` with each line left only in the document of smallest ``doc_id``.

    Lines are equal up to blanks at their ends and the case of A-Z; those under
    ``least_chars`` stay everywhere, and a line repeated within its first
    document stays there. Adds ``n_lines`` and ``n_dropped``, which ``docs`` must
    not have; its other columns stay. The documents go through the runs in
    ``batches`` of ascending ``doc_id``. Rows of one id count as one document;
    rows without id come last, as one document. An empty table stays empty.
    """
    shares = [(i + 1) / batches for i in range(batches - 1)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares)).first()[0] if shares else None
    batch = sum((F.coalesce(F.col("doc_id") > bound, F.lit(True)).cast("int")
                 for bound in sorted(set(bounds or []))), F.lit(0))
    lines = written_table(line_places(docs, least_chars).withColumn("batch", batch),
                          "line-places")
    runs = LineRuns(docs.sparkSession, fanout)
    found = [runs.repeated(lines.where(F.col("batch") == i).drop("batch"))
             for i in range(len(set(bounds or [])) + 1)]
    runs.close()
    places = found[0]
    for more in found[1:]:
        places = places.union(more)
    return without_places(docs, places)


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, with a digest of the text that stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return drop_repeated_lines(docs).select(
        "doc_id", F.col("n_lines").cast("long"), F.col("n_dropped").cast("long"),
        F.sha2(text.cast("binary"), 256).alias("kept_sha256"))
