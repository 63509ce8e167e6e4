"""Token ids in ORC files, ordered by document and indexed on the document id.

Files hold disjoint, ascending ranges of document ids. ORC packs the ids with
its integer run-length encoding, keeps the ranges of every column for each
``ROWS_PER_INDEX`` rows, and a Bloom filter on ``doc_id``: a reader looking for
some documents skips the files, stripes and row groups without them, and
readers of everything share the work by stripe.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.llm.storage import remove_at_exit
from hirescope.llm.tokens import encoder, tokenizer_file
from hirescope.session import new_work_dir

ROWS_PER_INDEX = 1_000
STRIPE_BYTES = 32 << 20
BYTES_PER_FILE = 64 << 20
# However large the corpus, a table of one row a file stays small enough to broadcast.
MOST_FILES = 50_000
TEXTS_PER_STEP = 500

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": str(ROWS_PER_INDEX),
    "orc.stripe.size": str(STRIPE_BYTES),
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, to a new folder.

    ``docs`` needs ``doc_id, text``; other columns are left out. A null or empty
    text is the end id alone. Null document ids come first; rows that repeat an
    id stay side by side. An empty table gives files without rows. The number
    of files follows the amount of text, up to ``MOST_FILES``.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, file_part, written = encoder(tokenizer_path).encode_all, \
            TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_PER_STEP):
                part = batch.slice(first, TEXTS_PER_STEP)
                encoded = [ids + end for ids in encode_all(part.column(1).to_pylist())]
                ends = np.cumsum([0] + [len(ids) // 4 for ids in encoded])
                ids = np.frombuffer(b"".join(encoded), dtype="<i4")
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(len(encoded), file_part, np.int32)),
                     pa.array(written + ends[:-1]), pa.array(np.diff(ends)),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))],
                    names=["doc_id", "file_part", "file_start", "n_tokens", "ids"])
                written += int(ends[-1])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
    files = min(MOST_FILES, int(size // BYTES_PER_FILE) + 6)
    ordered = (texts.repartitionByRange(files, "doc_id")
               .sortWithinPartitions("doc_id"))
    ordered.mapInArrow(
        encode, "doc_id long, file_part int, file_start long, n_tokens long, ids array<int>"
    ).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` from the files of ``write_token_files``.

    ``start`` counts the ids of all documents before this one over all files: a
    document's place in its file is stored with it, and the files' totals, one
    row a file, give the rest.
    """
    rows = spark.read.orc(path)
    files = rows.groupBy("file_part").agg(F.sum("n_tokens").alias("_file_tokens"))
    before = Window.orderBy("file_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file_part", F.coalesce(F.sum("_file_tokens").over(before), F.lit(0))
                          .alias("_before"))
    return rows.join(F.broadcast(starts), "file_part").select(
        "doc_id", (F.col("_before") + F.col("file_start")).alias("start"), "n_tokens", "ids")


@F.pandas_udf(T.LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """CRC-32 of ids as little-endian 32-bit integers."""
    return ids.map(lambda row: zlib.crc32(np.asarray(row, dtype="<u4").tobytes()))


def token_files_report(spark: SparkSession, tables_dir: str,
                       tokenizer_path: str | None = None) -> DataFrame:
    """Place, length and checksum of every document in freshly written token files."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = new_work_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_path or tokenizer_file())
    remove_at_exit(docs, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens",
                                                ids_crc32("ids").alias("ids_crc32"))
