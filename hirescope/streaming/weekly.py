"""Running weekly posting counts over an appended posting table.

A streaming aggregation keeps one counter per Monday-based week in the
checkpointed state store (a few hundred weeks at most, whatever the data
size). There is no watermark on purpose: late postings, published long
before they were ingested, still count in their own week. Each trigger
rewrites the small complete result, so a restart from the checkpoint neither
loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators.common import not_seed
from hirescope.session import new_work_dir
from hirescope.sources.tables import stream_path


def weekly_volume_stream(spark: SparkSession, postings_path: str, result_path: str,
                         checkpoint: str, max_files_per_batch: int | None = None) -> None:
    """Maintain ``(week_start, postings)`` at ``result_path`` from the posting
    files under ``postings_path``; non-seed rows with a date, inactive ones
    included."""
    schema = spark.read.parquet(postings_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    rows = reader.parquet(postings_path)
    counts = (rows.where(not_seed() & F.col("posted_at").isNotNull())
              .groupBy(F.to_date(F.date_trunc("week", "posted_at")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("postings")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    query = (counts.writeStream.outputMode("complete")
             .foreachBatch(publish)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_weekly_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly counts of the folder's posting table, maintained as a stream."""
    work = new_work_dir(spark, "weekly-stream")
    result = f"{work}/weekly_volume"
    # An empty result first, so a stream with nothing to read still has an answer.
    spark.createDataFrame([], "week_start date, postings bigint").write.parquet(result)
    weekly_volume_stream(spark, stream_path(tables_dir, "job_postings"), result,
                         f"{work}/_checkpoint")
    return spark.read.parquet(result)
