"""Shared predicates and small helpers for the query operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default reference instant of the reports: midnight UTC on 2026-07-01.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)
DEFAULT_PERIOD = dt.date(2026, 7, 1)

# Platform of synthetic load rows, excluded from live figures.
SEED_PLATFORM = "seed"

# Role families that salary benchmarks are published for.
BENCHMARK_FAMILIES = ("Data Engineering", "Data Science", "ML Engineering",
                      "Software Engineering", "Product Management")

# Currency shown for a country's salaries.
COUNTRY_CURRENCY = {"US": "USD", "GB": "GBP", "CA": "CAD", "AU": "AUD", "DE": "EUR",
                    "IN": "INR", "SG": "SGD"}


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A UTC timestamp literal (a date means its midnight)."""
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if isinstance(value, dt.datetime):
        return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))
    return F.to_timestamp(F.lit(value.isoformat()))


def date_lit(value: dt.date | dt.datetime | str) -> Column:
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.to_date(F.lit(value if isinstance(value, str) else value.isoformat()))


def midnight_minus(as_of, days: int) -> Column:
    """``date(as_of) - days`` at 00:00 UTC."""
    return F.to_timestamp(F.date_sub(date_lit(as_of), days))


def instant_minus(as_of, days: int) -> Column:
    """``as_of - days`` as an instant."""
    return ts_lit(as_of) - F.make_interval(days=F.lit(days))


def is_live() -> Column:
    """Active and not a synthetic load row."""
    return F.col("is_active") & (F.col("source_platform") != SEED_PLATFORM)


def not_seed() -> Column:
    return F.col("source_platform") != SEED_PLATFORM


def windows_column(posted_at: Column, period, windows, bounded: bool = False) -> Column:
    """Array of the window sizes (days) whose range contains ``posted_at``.

    A posting is in window N when ``posted_at >= period - N days`` (midnight
    UTC); with ``bounded`` it must also be before ``period + 1 day``. NULL
    times are in no window. Exploding this array puts every posting into each
    of its windows without a join.
    """
    arr = F.array(*[F.lit(int(w)) for w in windows])
    start_day = date_lit(period)
    upper = F.to_timestamp(F.date_add(start_day, 1))

    def inside(w: Column) -> Column:
        cond = posted_at >= F.to_timestamp(F.date_sub(start_day, w))
        if bounded:
            cond = cond & (posted_at < upper)
        return cond
    return F.filter(arr, lambda w: F.coalesce(inside(w), F.lit(False)))


def earliest_window_start(period, windows) -> Column:
    """``posted_at`` lower bound of the widest window, as a plain comparison
    that Spark pushes to the Parquet scan (row groups of older postings are
    skipped); the per-window test stays in :func:`windows_column`."""
    return F.col("posted_at") >= F.to_timestamp(F.date_sub(date_lit(period), max(windows)))


def ranked(df: DataFrame, partition: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    from pyspark.sql import Window
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def currency_for(country: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in COUNTRY_CURRENCY.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, country), F.lit("USD"))
