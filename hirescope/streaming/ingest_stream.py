"""Continuous ingestion with Structured Streaming.

Landed files (job-board responses, or adapter records) are read as a file
stream; every micro-batch is ingested by the batch pipeline against the
tables as earlier batches left them. The stored tables are the only
deduplication state, so any lateness is accepted and no watermark is used.

Exactly-once: the stream's checkpoint records which files each batch
covered, and every write of a batch is insert-if-absent, so a batch that is
replayed after a failure changes nothing it already wrote. Per-batch
statistics are written to a partition named by the batch id before the batch's
postings, so a stop at any point leaves them right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators.cleaning import ARRIVAL
from hirescope.plans.feed_jobs import parsed_once
from hirescope.plans.ingest import ingest_batch, new_store
from hirescope.plans.store import TableStore
from hirescope.sources import feeds as FD
from hirescope.sources.tables import Tables, stream_path

# Arrival order of responses in a stream: when they were fetched.
STREAM_FEED_ARRIVAL = ("fetched_at", "request_seq", "item_pos")


def _run(stream: DataFrame, handle, checkpoint: str, max_files: int | None) -> None:
    query = (stream.writeStream
             .foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _ingest_numbered(raw: DataFrame, batch_id: int, store: TableStore, **options) -> None:
    """Ingest a micro-batch and keep its statistics under its number."""
    def record(statistics: DataFrame) -> None:
        # A replayed batch may find its rows stored and count none as new. Its
        # first statistics were complete before any row was stored, and stay.
        folder = f"{store.root}/stream_statistics/batch_id={batch_id}"
        if not store.is_path(f"{folder}/_SUCCESS"):
            statistics.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(folder)

    ingest_batch(raw, store, record=record, **options)


def ingest_feed_stream(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                       max_files_per_batch: int | None = None, as_of=None) -> None:
    """Ingest every landed response file under ``landing`` exactly once.

    Files hold rows of the landed-response schema. Within a batch, arrival is
    the fetch time, then the request, then the item position.
    """
    hints = store.read("location_hints")
    schema = spark.read.parquet(landing).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    stream = reader.parquet(landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        bodies = parsed_once(store, batch)
        store.append_new("unparseable_bodies", FD.unparseable_bodies(bodies)
                         .withColumn("batch_id", F.lit(batch_id)), ["request_seq"])
        raw = store.stage(FD.union_parsed(bodies, hints))
        kwargs = {"arrival": STREAM_FEED_ARRIVAL}
        if as_of is not None:
            kwargs["as_of"] = as_of
        _ingest_numbered(raw, batch_id, store, **kwargs)

    _run(stream, handle, checkpoint, max_files_per_batch)


def ingest_raw_stream(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                      max_files_per_batch: int | None = None, as_of=None) -> None:
    """Ingest adapter records landed as files under ``landing``, each file
    once; arrival within a batch is (feed_rank, request_seq, item_pos)."""
    schema = spark.read.parquet(landing).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    stream = reader.parquet(landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        kwargs = {"arrival": tuple(ARRIVAL)}
        if as_of is not None:
            kwargs["as_of"] = as_of
        _ingest_numbered(batch, batch_id, store, **kwargs)

    _run(stream, handle, checkpoint, max_files_per_batch)


def inserted_postings(store: TableStore, before: DataFrame) -> DataFrame:
    """Postings of the store that were not in ``before``: (platform, id, job_id)."""
    return (store.read("job_postings")
            .join(before.select("source_platform", "source_id"),
                  ["source_platform", "source_id"], "left_anti")
            .select("source_platform", "source_id", "job_id"))


def ingest_feed_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's landed responses into a copy of its tables."""
    store = new_store(spark, tables_dir, "feed-stream")
    ingest_feed_stream(spark, stream_path(tables_dir, "feed_payloads"), store,
                       f"{store.root}/_checkpoints/feed_stream")
    return store.stage(inserted_postings(store, Tables(spark, tables_dir).job_postings))


def ingest_raw_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's adapter records into a copy of its tables."""
    store = new_store(spark, tables_dir, "raw-stream")
    ingest_raw_stream(spark, stream_path(tables_dir, "raw_postings"), store,
                      f"{store.root}/_checkpoints/raw_stream")
    return store.stage(inserted_postings(store, Tables(spark, tables_dir).job_postings))
