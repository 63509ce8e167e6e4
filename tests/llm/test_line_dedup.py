"""Line deduplication: a plain loop over sorted documents, replayed batches, levels."""

import random

import pytest
from pyspark.sql import functions as F

from hirescope.llm import line_dedup

BLANKS = " \t\n\x0b\f\r"
LOWER = str.maketrans(line_dedup.UPPER, line_dedup.LOWER)
SCHEMA = "doc_id long, text string, place string, line string, `holder.x` string"


def kept_lines(rows):
    """``(doc_id, text) -> (text, lines, dropped)``, one document after another."""
    first, found = {}, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            key = line.strip(BLANKS).translate(LOWER)
            if len(key) < 10 or first.setdefault(key, doc_id) == doc_id:
                kept.append(line)
        left = None if text is None else "\n".join(kept)
        found.append((doc_id, left, len(lines), len(lines) - len(kept)))
    return sorted(found, key=repr)


def made_up_rows():
    """Made up: shared lines in many spellings, odd ids and one very long text."""
    rng = random.Random(7)
    pool = [f"Shared line number {i}" for i in range(40)] + [
        "ÉCOLE normale supérieure", "école normale supérieure", "short", "", "123456789",
        "1234567890", "  padded line \t", "padded line", "\x0bPADDED LINE\r"]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(12))))
            for i in rng.sample(range(1000), 200)]
    rows += [(2000 + i, "The same line everywhere\nown line of %d" % i) for i in range(300)]
    rows += [(5000, None), (5001, ""), (5002, "\n\n"), (None, "Shared line number 1\nno id here"),
             (None, "no id here"), (7, "same id, other text"), (7, "same id, other text\nx"),
             (9_007_199_254_740_993, "own line of 1\na line of a large id"),
             (8000, "\n".join(f"long text line {i % 900}" for i in range(20_000))),
             (8001, "long text line 5\nlong text line 899\nlong text line 900")]
    return rows + [rows[0], rows[250]]


@pytest.mark.parametrize("batches", [1, 5])
def test_matches_a_plain_loop(spark, batches):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA)
    got = line_dedup.drop_repeated_lines(docs, batches=batches, fanout=2)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    found = got.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, found), key=repr) == kept_lines(rows)


def test_batches_given_again_and_merged_levels(spark):
    runs = line_dedup.LineRuns(spark, fanout=2)
    seen = []
    for i in range(5):
        docs = spark.createDataFrame(
            [(10 * i + k, f"line of batch {j}") for k in range(3) for j in range(i + 1)],
            "doc_id long, text string")
        lines = line_dedup.line_places(docs)
        found = [sorted(map(tuple, runs.repeated(lines).select("doc_id", "line").collect()))
                 for _ in range(2)]
        assert found[0] == found[1]
        seen.append(len(found[0]))
    assert seen == [2, 5, 8, 11, 14]
    assert runs.runs_per_level() == [0, 1, 0, 1]
    runs.close()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run_")]


def test_a_batch_reads_runs_without_shuffling_them(spark):
    runs = line_dedup.LineRuns(spark)
    lines = line_dedup.line_places(
        spark.range(50).select(F.col("id").alias("doc_id"), F.lit("one shared line").alias("text")))
    runs.repeated(lines)
    run = spark.table(runs._levels[0][0])
    plan = run.hint("merge").join(run.alias("b").hint("merge"), "line", "left_anti")
    assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()
    runs.close()


def test_an_empty_table_stays_empty(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
