"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirescope.session import new_work_dir


def written_table(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to shared storage and read back.

    Cuts the lineage, so later steps neither recompute ``df`` nor depend on the
    executors that made it. The folder is this run's own and is removed when
    the application ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    remove_at_exit(df, path)
    return spark.read.schema(df.schema).parquet(path)


def remove_at_exit(df: DataFrame, path: str) -> None:
    """Have the file system drop a folder that this run made when Spark ends."""
    jvm = df.sparkSession.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    conf = df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    target.getFileSystem(conf).deleteOnExit(target)
