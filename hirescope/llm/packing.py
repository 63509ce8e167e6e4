"""Documents packed into few token sequences of a fixed capacity.

Only the histogram of piece lengths decides how pieces go together, so the
packing itself is worked out on at most ``capacity`` numbers whatever the size
of the corpus:

1. enumerate patterns of one to three lengths that fill a sequence exactly;
2. fit how often to use each pattern to the histogram by non-negative least
   squares, and round the counts to what the histogram still holds;
3. pack the pieces left over, longest first, each into the tightest gap.

The pieces of a length are then numbered across the cluster, and a piece's
number says which copy of which pattern it belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.numbering import number_within
from hirescope.llm.storage import written_table
from hirescope.llm.tokens import encoder, tokenizer_file

Patterns = list[tuple[tuple[int, ...], int]]

# Middle lengths tried for each first length of a three-piece pattern.
MIDDLES = 12
FIT_STEPS = 400
TEXTS_PER_STEP = 500


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of every whole text: ids, then ``end_id``, cut at ``capacity``.

    Returns ``doc_id, piece, start, length, ids``; ``ids`` are little-endian
    32-bit integers. A null or empty text is the end id alone. Repeated rows
    and null document ids are pieces like any others; other columns are left out.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    step = 4 * capacity

    names = ["doc_id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(tokenizer_path).encode_all
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_PER_STEP):
                doc_ids, texts = (column.to_pylist()
                                  for column in batch.slice(first, TEXTS_PER_STEP).columns)
                rows = []
                for doc_id, ids in zip(doc_ids, encode_all(texts)):
                    ids += end
                    rows += [(doc_id, at // step, at // 4, len(ids[at:at + step]) // 4,
                              ids[at:at + step]) for at in range(0, len(ids), step)]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    whole = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).alias("text"))
    return whole.mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def full_patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns of one to three of the ``present`` lengths that sum to ``capacity``.

    One row each, padded with 0. Every such single and pair is listed; a first
    length of a triple is tried with ``MIDDLES`` middle lengths spread over
    those present.
    """
    has = np.zeros(capacity + 1, dtype=bool)
    has[present] = True
    found = [(capacity, 0, 0)] if has[capacity] else []
    found += [(a, capacity - a, 0) for a in present if 2 * a >= capacity > a and has[capacity - a]]
    for a in present:
        rest = capacity - a
        middles = present[(present <= min(a, rest - 1)) & (2 * present >= rest)]
        middles = middles[has[rest - middles]]
        if len(middles):
            picks = np.linspace(0, len(middles) - 1, min(MIDDLES, len(middles))).astype(int)
            found += [(a, b, rest - b) for b in middles[np.unique(picks)]]
    return np.array(found, dtype=np.int64).reshape(-1, 3)


def fit_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Uses of each pattern that come nearest to ``histogram``, none negative.

    Least squares by accelerated projected gradient steps; a pattern touches at
    most three bins, so a step is a gather and a scatter.
    """
    used = (patterns > 0).astype(float)

    def pieces(counts: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (used * counts[:, None]).ravel(), len(histogram))

    def gains(residual: np.ndarray) -> np.ndarray:
        return (residual[patterns] * used).sum(1)

    probe = np.ones(len(patterns))
    for _ in range(20):
        probe = gains(pieces(probe))
        size = np.linalg.norm(probe)
        probe /= size
    counts = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(FIT_STEPS):
        moved = np.maximum(0, ahead - gains(pieces(ahead) - histogram) / (1.01 * size))
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead = moved + (pace - 1) / faster * (moved - counts)
        counts, pace = moved, faster
    return counts


def pack_tightest(left: np.ndarray, capacity: int) -> Patterns:
    """Best-fit packing, longest first, of ``left[l]`` pieces of each length l.

    Sequences with the same content are one entry with a count, so the work
    follows the number of lengths, not of pieces.
    """
    open_by_gap: dict[int, dict[tuple[int, ...], int]] = {}
    gaps = np.zeros(capacity + 1, dtype=bool)

    def put(content: tuple[int, ...], count: int) -> None:
        gap = capacity - sum(content)
        held = open_by_gap.setdefault(gap, {})
        held[content] = held.get(content, 0) + count
        gaps[gap] = True

    for length in np.flatnonzero(left)[::-1].tolist():
        todo = int(left[length])
        while todo:
            fitting = np.flatnonzero(gaps[length:])
            if not len(fitting):
                each = min(capacity // length, todo)
                put((length,) * each, todo // each)
                todo %= each
                continue
            gap = length + int(fitting[0])
            content, count = open_by_gap[gap].popitem()
            moved = min(count, todo)
            if moved < count:
                open_by_gap[gap][content] = count - moved
            gaps[gap] = bool(open_by_gap[gap])
            put((*content, length), moved)
            todo -= moved
    return [(content, count) for held in open_by_gap.values() for content, count in held.items()]


def plan_packing(histogram: np.ndarray, capacity: int) -> Patterns:
    """Patterns and counts that use up ``histogram`` (pieces by length) exactly."""
    left = histogram.astype(np.int64).copy()
    patterns = full_patterns(np.flatnonzero(left), capacity)
    chosen: Patterns = []
    if len(patterns):
        counts = fit_counts(patterns, left.astype(float))
        for k in np.argsort(-counts, kind="stable"):
            if counts[k] < 1e-3:
                break
            content = tuple(int(x) for x in patterns[k] if x)
            most = min(left[x] // content.count(x) for x in content)
            uses = int(min(most, np.ceil(counts[k])))
            if uses:
                chosen.append((content, uses))
                for x in content:
                    left[x] -= uses
    return chosen + pack_tightest(left, capacity)


def _slots(plan: Patterns) -> dict[str, np.ndarray]:
    """For each length, which of its numbered pieces go to which pattern's copies."""
    rows, base = [], 0
    for content, count in plan:
        offsets = np.concatenate([[0], np.cumsum(content)[:-1]])
        for length in dict.fromkeys(content):
            places = [int(o) for o, x in zip(offsets, content) if x == length]
            rows.append((length, count * len(places), len(places), base, places[0]))
        base += count
    length, taken, each, first, offset = (np.array(x, dtype=np.int64) for x in zip(*rows))
    order = np.argsort(length, kind="stable")
    length, taken, each, first, offset = (x[order] for x in (length, taken, each, first, offset))
    before = np.cumsum(taken) - taken
    starts = before - before[np.searchsorted(length, length)]
    return {"length": length, "start": starts, "each": each, "first": first, "offset": offset}


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``pieces`` needs ``doc_id, piece, start, length`` and is read several times,
    so it should be a stored table. Every row is placed, repeated rows included;
    an empty table stays empty. Equal lengths in one pattern lie side by side.
    """
    lengths = pieces.groupBy("length").count().collect()
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in lengths:
        histogram[length] = count
    if not lengths:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"),
                                   "offset": F.lit(0).cast("long")})
    slots = _slots(plan_packing(histogram, capacity))
    span = int(histogram.max()) + 1
    keys = slots["length"] * span + slots["start"]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        size, rank = length.to_numpy(), number.to_numpy()
        at = np.searchsorted(keys, size * span + rank, side="right") - 1
        copy, nth = np.divmod(rank - slots["start"][at], slots["each"][at])
        return pd.DataFrame({"sequence_id": slots["first"][at] + copy,
                             "offset": slots["offset"][at] + nth * size})

    numbered = number_within(pieces, "length", [F.col(c) for c in ("doc_id", "piece", "start")],
                             "_number")
    placed = numbered.withColumn("_place", place("length", "_number"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_documents_report(spark: SparkSession, tables_dir: str, capacity: int = 2048,
                            tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = cut_documents(docs, tokenizer_path or tokenizer_file(), capacity)
    narrow = pieces.select("doc_id", "piece", "start", "length",
                           F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(written_table(narrow, "pieces"), capacity)
