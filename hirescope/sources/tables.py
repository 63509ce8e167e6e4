"""Loading the stored tables of a warehouse folder.

A warehouse folder holds one Parquet dataset per table, named
``<table>.parquet``. Reads go through ``spark.read.parquet`` so that column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hirescope.session import ensure_utc

TABLE_NAMES = (
    "feed_payloads", "raw_postings", "companies", "job_postings", "job_skills",
    "company_signals", "skill_trends", "skill_aliases", "title_rules",
    "location_hints", "curated_companies",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """A glob naming the files of a table, usable as a file-stream source
    whether the table is a single file or a folder of part files."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        ensure_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def feed_payloads(self) -> DataFrame:
        return self.read("feed_payloads")

    @cached_property
    def raw_postings(self) -> DataFrame:
        return self.read("raw_postings")

    @cached_property
    def companies(self) -> DataFrame:
        return self.read("companies")

    @cached_property
    def job_postings(self) -> DataFrame:
        return self.read("job_postings")

    @cached_property
    def job_skills(self) -> DataFrame:
        return self.read("job_skills")

    @cached_property
    def company_signals(self) -> DataFrame:
        return self.read("company_signals")

    @cached_property
    def skill_trends(self) -> DataFrame:
        return self.read("skill_trends")

    @cached_property
    def skill_aliases(self) -> DataFrame:
        return self.read("skill_aliases")

    @cached_property
    def title_rules(self) -> DataFrame:
        return self.read("title_rules")

    @cached_property
    def location_hints(self) -> DataFrame:
        return self.read("location_hints")

    @cached_property
    def curated_companies(self) -> DataFrame:
        return self.read("curated_companies")
