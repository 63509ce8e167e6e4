"""A warehouse of stored tables as Parquet datasets under one root folder.

``append_new`` is insert-if-absent (an anti-join on the table key before the
write), so repeating a write after a failure completes it without
duplicates; ``append`` is for rows whose keys the caller already knows to
be new. Snapshot tables are partitioned by ``period`` and postings by
posting month; replacing a partition stages the new rows in a separate folder
first and then overwrites only the partitions they cover (dynamic partition
overwrite), never the folder that is being read.

Keys and content hashes are random, so no order of the rows keeps a lookup to a
few files. The files of ``BLOOM_COLUMNS`` carry Parquet Bloom filters instead:
``holding`` names a small batch's values in the scan, which then reads only the
row groups that can hold one of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from hirescope.operators.identity import without_stored
from hirescope.session import ensure_utc
from hirescope.sources.tables import read_table, table_path

# Key of each appendable table.
TABLE_KEYS = {
    "job_postings": ["source_platform", "source_id"],
    "job_skills": ["job_id", "skill_name"],
    "companies": ["company_id"],
}
# Columns that later batches are looked up by.
BLOOM_COLUMNS = {"job_postings": ["source_id", "content_hash"], "job_skills": ["job_id"]}
# A batch tests a filter once per value, so a filter must rarely be wrong.
BLOOM_ERROR = 1e-6
# Most values that a scan is given by name; larger batches meet the table in a join.
LOOKUP_VALUES = 5_000
PARTITIONED = {"skill_trends": "period", "company_signals": "period",
               "job_postings": "posted_month"}


def derived_partitions(name: str, df: DataFrame) -> DataFrame:
    """Add a partition column that is derived from the data, when missing.

    Postings are stored by UTC posting month (``yyyy-MM``; undated postings
    form their own partition), so a rewrite touches only affected months.
    """
    if name == "job_postings" and "posted_month" not in df.columns:
        return df.withColumn("posted_month", F.date_format("posted_at", "yyyy-MM"))
    return df


def holding(stored: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """``stored``, cut down to rows that share a ``column`` value with ``rows``.

    For up to ``LOOKUP_VALUES`` rows, whose values are read here; above that,
    ``stored`` comes back whole, as a join then costs less than naming them.
    """
    values = [r[0] for r in rows.select(column).limit(LOOKUP_VALUES + 1).collect()]
    if len(values) > LOOKUP_VALUES:
        return stored
    return stored.where(F.col(column).isin(sorted({v for v in values if v is not None})))


def table_writer(name: str, df: DataFrame, mode: str) -> DataFrameWriter:
    """A writer of ``df`` with the table's partitions and Bloom filters."""
    df = derived_partitions(name, df)
    writer = df.write.mode(mode).option("parquet.bloom.filter.adaptive.enabled", "true")
    for column in BLOOM_COLUMNS.get(name, []):
        writer = (writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
                  .option(f"parquet.bloom.filter.fpp#{column}", str(BLOOM_ERROR)))
    return writer.partitionBy(PARTITIONED[name]) if name in PARTITIONED else writer


SEEDED_TABLES = ("companies", "job_postings", "job_skills", "company_signals", "skill_trends",
                 "curated_companies", "skill_aliases", "title_rules", "location_hints")


class TableStore:
    """Stored tables of one warehouse root.

    Tables that a job only reads (rule tables, curated employers) may stay in
    a ``reference_dir`` instead of being copied. A table that is only ever
    appended to is read as the rows there and the store's own, so ingestion
    writes no more than its new rows; only ``copied`` tables, of which a job
    rewrites partitions, are the store's alone.
    """

    def __init__(self, spark: SparkSession, root: str, reference_dir: str | None = None,
                 copied: tuple[str, ...] = ()):
        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.reference_dir = reference_dir
        self.copied = tuple(copied)

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def read(self, name: str) -> DataFrame:
        if not self.reference_dir or name in self.copied:
            return read_table(self.spark, self.root, name)
        own = self.is_path(self.path(name))
        if own and not self.is_path(table_path(self.reference_dir, name)):
            return read_table(self.spark, self.root, name)
        stored = read_table(self.spark, self.reference_dir, name)
        if not own:
            return stored
        stored = derived_partitions(name, stored)
        added = read_table(self.spark, self.root, name)
        return stored.union(added.select(*[F.col(f.name).cast(f.dataType)
                                           for f in stored.schema.fields]))

    def exists(self, name: str) -> bool:
        """Whether the store or the folder it builds on has the table."""
        return self.is_path(self.path(name)) or bool(
            self.reference_dir and self.is_path(table_path(self.reference_dir, name)))

    def is_path(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    @classmethod
    def seeded_from(cls, spark: SparkSession, source_dir: str, root: str,
                    tables=SEEDED_TABLES) -> "TableStore":
        """A new store whose ``tables`` start as copies of ``source_dir``'s;
        other tables are read from ``source_dir`` in place."""
        store = cls(spark, root, reference_dir=source_dir, copied=tuple(tables))
        for name in tables:
            table_writer(name, read_table(spark, source_dir, name),
                         "overwrite").parquet(store.path(name))
        return store

    def append_new(self, name: str, rows: DataFrame, key: list[str] | None = None) -> None:
        """Append rows whose key is not stored yet (an anti-join on the key,
        planned against the files present before the write). ``rows`` are read
        twice, so they should be staged."""
        key = key or TABLE_KEYS[name]
        if not self.exists(name):
            self.append(name, rows)
            return
        current = self.read(name)
        looked_up = [c for c in key if c in BLOOM_COLUMNS.get(name, [])]
        stored = holding(current, rows, looked_up[0]) if looked_up else current
        fresh = without_stored(rows, stored, key).select(*current.columns)
        table_writer(name, fresh, "append").parquet(self.path(name))

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows as they are (the caller knows their keys are new)."""
        if self.exists(name):
            rows = derived_partitions(name, rows).select(*self.read(name).columns)
        table_writer(name, rows, "append").parquet(self.path(name))

    def stage(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``df`` under the store's staging folder and read it back."""
        path = f"{self.root}/_staging/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_version(self, name: str, rows: DataFrame) -> None:
        """Write ``rows`` as the store's own version of a table that it has so
        far read in place; the folder it builds on keeps the former one."""
        table_writer(name, rows, "errorifexists").parquet(self.path(name))
        self.copied += (name,)

    def replace_partition(self, name: str, period_rows: DataFrame) -> None:
        """Overwrite the partitions present in ``period_rows`` only."""
        column = PARTITIONED[name]
        staged = self.stage(derived_partitions(name, period_rows))
        columns = [c for c in self.read(name).columns if c != column] + [column]
        previous = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            table_writer(name, staged.select(*columns), "overwrite").parquet(self.path(name))
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)

    def partition(self, name: str, value) -> DataFrame:
        column = PARTITIONED[name]
        return self.read(name).where(F.col(column) == F.lit(value))
