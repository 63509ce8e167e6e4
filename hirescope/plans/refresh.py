"""Snapshot refresh: recompute, merge into history, rebuild history.

A merge replaces the measures of keys present in the new rows and keeps every
other stored row, including groups that have since vanished. Only the
periods present in the new rows are rewritten: the merged rows of those
periods are staged first and then overwrite exactly those partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.numeric import ratio_half_up
from hirescope.operators import snapshots as N
from hirescope.operators.common import DEFAULT_PERIOD, date_lit, is_live, ts_lit
from hirescope.plans.ingest import new_store
from hirescope.plans.store import TableStore, holding

# Stored tables that a snapshot refresh rewrites partitions of.
SNAPSHOT_TABLES = ("skill_trends", "company_signals")

TREND_COLUMNS = ["trend_id", "skill_name", "title_family", "location_country", "period",
                 "window_days", "posting_count", "posting_share", "mom_change", "yoy_change",
                 "computed_at"]
TREND_KEY = ["skill_name", "title_family", "location_country", "period", "window_days"]
TREND_NULLABLE_KEY = ("title_family", "location_country")
SIGNAL_COLUMNS = ["signal_id", "company_id", "period", "window_days", "total_postings",
                  "active_postings", "hiring_velocity_score", "top_skills", "top_roles",
                  "median_salary_min", "median_salary_max", "computed_at"]
SIGNAL_KEY = ["company_id", "period", "window_days"]


def _key_condition(stored: DataFrame, new: DataFrame, key: list[str],
                   nullable: tuple[str, ...]) -> Column:
    cond = None
    for k in key:
        c = stored[k].eqNullSafe(new[k]) if k in nullable else stored[k] == new[k]
        cond = c if cond is None else cond & c
    return cond


def merge_rows(stored: DataFrame, new: DataFrame, key: list[str], columns: list[str],
               keep: tuple[str, ...], id_col: str, nullable: tuple[str, ...] = ()) -> DataFrame:
    """Stored rows of the new rows' periods merged with the new rows.

    Matching keys keep the stored ``keep`` columns (the id among them) and
    take every other column from the new row; stored-only rows stay as they
    are; new-only rows get an id derived from their key.
    """
    periods = new.select("period").distinct()
    old = stored.join(periods, "period", "left_semi").withColumn("_old", F.lit(True))
    fresh = new.withColumn("_new", F.lit(True))
    o, n = old.alias("o"), fresh.alias("n")
    joined = o.join(n, _key_condition(old, fresh, key, nullable), "full_outer")
    key_text = F.concat_ws("|", *[F.coalesce(F.col(f"n.{k}").cast("string"), F.lit("\u0000"))
                                  for k in key])
    out = []
    for c in columns:
        if c == id_col:
            out.append(F.coalesce(F.col(f"o.{c}"), F.md5(key_text)).alias(c))
        elif c in key:
            out.append(F.when(F.col("o._old"), F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c))
        elif c in keep:
            out.append(F.when(F.col("o._old"), F.col(f"o.{c}")).otherwise(
                F.col(f"n.{c}") if c in new.columns else F.lit(None)).alias(c))
        else:
            out.append(F.when(F.col("n._new"), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
    return joined.select(*out)


def upsert_skill_trends(store: TableStore, new: DataFrame, keep_changes: bool = True) -> None:
    """Merge skill-trend rows into the store (nulls equal in family/country)."""
    keep = ("trend_id", "mom_change", "yoy_change") if keep_changes else ("trend_id",)
    merged = merge_rows(store.read("skill_trends"), new, TREND_KEY, TREND_COLUMNS, keep,
                        "trend_id", TREND_NULLABLE_KEY)
    store.replace_partition("skill_trends", merged)


def upsert_company_signals(store: TableStore, new: DataFrame) -> None:
    merged = merge_rows(store.read("company_signals"), new, SIGNAL_KEY, SIGNAL_COLUMNS,
                        ("signal_id",), "signal_id")
    store.replace_partition("company_signals", merged)


def trend_rows(postings: DataFrame, skills: DataFrame, period, computed_at) -> DataFrame:
    snap = N.skill_trends_snapshot(postings, skills, period)
    return snap.select(F.lit(None).cast("string").alias("trend_id"),
                       *[c for c in TREND_COLUMNS if c in snap.columns],
                       F.lit(None).cast("double").alias("mom_change"),
                       F.lit(None).cast("double").alias("yoy_change"),
                       ts_lit(computed_at).alias("computed_at"))


def signal_rows(postings: DataFrame, skills: DataFrame, period, computed_at) -> DataFrame:
    sig = N.company_signals_snapshot(postings, period)
    tops = N.company_top_skills(postings, skills, period)
    roles = N.company_top_roles(postings, period)
    return (sig.join(tops, ["company_id", "window_days"], "left")
            .join(roles, ["company_id", "window_days"], "left")
            .select(F.lit(None).cast("string").alias("signal_id"), "company_id", "period",
                    "window_days", "total_postings", "active_postings", "hiring_velocity_score",
                    F.coalesce("top_skills", F.array().cast("array<string>")).alias("top_skills"),
                    F.coalesce("top_roles", F.array().cast("array<string>")).alias("top_roles"),
                    "median_salary_min", "median_salary_max",
                    ts_lit(computed_at).alias("computed_at")))


def with_changes(history: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with mom_change and yoy_change against ``history`` plus rows."""
    pool = history.select(*TREND_COLUMNS).unionByName(rows.select(*TREND_COLUMNS))
    key = ["skill_name", "title_family", "location_country", "window_days", "period"]
    mom = N._share_change(pool, rows, N.MOM_BAND, "mom_change")
    yoy = N._share_change(pool, rows, N.YOY_BAND, "yoy_change")

    def attach(df: DataFrame, ch: DataFrame, col: str) -> DataFrame:
        c = ch.select(*[F.col(k).alias("c_" + k) for k in key], col)
        cond = None
        for k in key:
            e = (df[k].eqNullSafe(c["c_" + k]) if k in TREND_NULLABLE_KEY
                 else df[k] == c["c_" + k])
            cond = e if cond is None else cond & e
        return df.drop(col).join(c, cond, "left").drop(*["c_" + k for k in key])
    out = attach(rows, mom, "mom_change")
    out = attach(out, yoy, "yoy_change")
    return out.select(*TREND_COLUMNS)


def refresh_snapshots(store: TableStore, period=DEFAULT_PERIOD, computed_at=None) -> DataFrame:
    """Recompute both snapshots for ``period``, fill share changes, merge them
    into the store, and report the rows of that period per table."""
    computed_at = computed_at or dt.datetime.combine(_as_date(period), dt.time())
    postings, skills = store.read("job_postings"), store.read("job_skills")
    return _store_snapshots(store, trend_rows(postings, skills, period, computed_at),
                            signal_rows(postings, skills, period, computed_at), period)


def refresh_touched(store: TableStore, touched: DataFrame, period, computed_at) -> DataFrame:
    """Bring the snapshots of ``period`` up to date after some postings changed.

    ``touched`` has ``company_id, title_family, location_country`` of every posting
    added, changed or closed since the last refresh, as it was and as it is; an
    ingestion's new rows will do. Only the postings of these companies, and of
    these families in these countries, are counted again. The other trend rows
    keep their counts and get new shares, as the totals have changed. The tables
    then equal those of a full refresh, except that companies left alone keep
    their ``computed_at``. That must be later than the last refresh's, since older
    trend rows are taken for groups that have vanished. Without a snapshot of the
    period, everything is computed.
    """
    trends = store.partition("skill_trends", _as_date(period))
    latest = trends.agg(F.max("computed_at")).first()[0]
    if latest is None:
        return refresh_snapshots(store, period, computed_at)
    postings, skills = store.read("job_postings"), store.read("job_skills")
    touched = store.stage(touched.select("company_id", "title_family", "location_country")
                          .distinct())
    groups = touched.select(F.col("title_family").alias("_family"),
                            F.col("location_country").alias("_country"))

    def grouped(rows: DataFrame, how: str) -> DataFrame:
        return rows.join(groups, F.col("title_family").eqNullSafe(F.col("_family"))
                         & F.col("location_country").eqNullSafe(F.col("_country")), how)

    counts = [*TREND_KEY, "posting_count"]
    again = N.skill_trends_snapshot(grouped(postings, "left_semi"), skills, period).select(counts)
    others = grouped(trends.where(F.col("computed_at") == latest), "left_anti").select(counts)
    # One row per window.
    rows = again.union(others).join(F.broadcast(N.window_totals(postings, period)), "window_days")
    made = {"posting_share": ratio_half_up("posting_count", "window_total", 6),
            "computed_at": ts_lit(computed_at), "trend_id": F.lit(None).cast("string"),
            "mom_change": F.lit(None).cast("double"), "yoy_change": F.lit(None).cast("double")}
    employers = touched.select("company_id").where("company_id is not null").distinct()
    theirs = holding(postings, employers, "company_id").join(employers, "company_id", "left_semi")
    return _store_snapshots(
        store, rows.select(*[made[c].alias(c) if c in made else c for c in TREND_COLUMNS]),
        signal_rows(theirs, skills, period, computed_at), period)


def _store_snapshots(store: TableStore, trends: DataFrame, signals: DataFrame,
                     period) -> DataFrame:
    """Fill the share changes, merge both snapshots and count the period's rows."""
    trends_now = store.stage(trends)
    history = store.read("skill_trends").where(F.col("period") != date_lit(period))
    trends_now = store.stage(with_changes(history, trends_now))
    upsert_skill_trends(store, trends_now, keep_changes=False)
    upsert_company_signals(store, store.stage(signals))
    spark = store.spark
    counts = []
    for name in ("skill_trends", "company_signals"):
        n = store.partition(name, _as_date(period)).count()
        counts.append((name, _as_date(period), n))
    return spark.createDataFrame(counts, "table_name string, period date, rows_written bigint")


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def history_rows(postings: DataFrame, skills: DataFrame, periods: list[dt.date],
                 windows=N.TREND_WINDOWS) -> DataFrame:
    """Bounded snapshots for many periods in one pass.

    Postings are counted once per posting day; a period and window then adds up
    the days of ``[period - N days, period]``. What is repeated per period and
    window is a day's count, not its postings.
    """
    pairs = F.array(*[F.struct(F.lit(p).alias("period"), F.lit(int(w)).alias("window_days"))
                      for p in periods for w in windows])
    inside = F.filter(pairs, lambda s: F.col("day").between(
        F.date_sub(s["period"], s["window_days"]), s["period"]))
    group = ["skill_name", "title_family", "location_country"]

    def summed(days: DataFrame, by: list[str], name: str) -> DataFrame:
        return (days.select(*by, "n", F.explode(inside).alias("pw"))
                .groupBy(*by, "pw.period", "pw.window_days").agg(F.sum("n").alias(name)))

    live = (postings.where(is_live() & F.col("posted_at").isNotNull())
            .select("job_id", "title_family", "location_country",
                    F.to_date("posted_at").alias("day")))
    totals = summed(live.groupBy("day").agg(F.count(F.lit(1)).alias("n")), [], "window_total")
    daily = (live.join(skills.select("job_id", "skill_name"), "job_id")
             .groupBy(*group, "day").agg(F.countDistinct("job_id").alias("n")))
    return (summed(daily, group, "posting_count")
            .join(F.broadcast(totals), ["period", "window_days"])
            .select("skill_name", "title_family", "location_country", "period",
                    F.col("window_days").cast("int").alias("window_days"),
                    F.col("posting_count").cast("long").alias("posting_count"),
                    ratio_half_up("posting_count", "window_total", 6).alias("posting_share")))


HISTORY_FIRST = dt.date(2025, 2, 1)
HISTORY_LAST = dt.date(2026, 7, 1)


def rebuild_trend_history(store: TableStore, first: dt.date = HISTORY_FIRST,
                          last: dt.date = HISTORY_LAST) -> DataFrame:
    """Monthly bounded skill-trend history with share changes among the
    rebuilt periods, merged into the store's skill_trends."""
    periods = month_starts(first, last)
    postings, skills = store.read("job_postings"), store.read("job_skills")
    rows = history_rows(postings, skills, periods)
    rows = rows.select(F.lit(None).cast("string").alias("trend_id"), *rows.columns,
                       F.lit(None).cast("double").alias("mom_change"),
                       F.lit(None).cast("double").alias("yoy_change"),
                       ts_lit(dt.datetime.combine(last, dt.time())).alias("computed_at"))
    rows = store.stage(rows.select(*TREND_COLUMNS))
    rebuilt = store.stage(with_changes(rows.limit(0), rows))
    upsert_skill_trends(store, rebuilt, keep_changes=False)
    return rebuilt.drop("trend_id", "computed_at")


# ---- jobs over a folder -------------------------------------------------------

def upsert_skill_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, tables_dir, "upsert-trends", ("skill_trends",))
    period = dt.date(2026, 6, 1)
    rows = trend_rows(store.read("job_postings"), store.read("job_skills"), period,
                      dt.datetime(2026, 7, 1))
    upsert_skill_trends(store, store.stage(rows))
    return store.read("skill_trends").select(*TREND_COLUMNS)


def upsert_company_signals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, tables_dir, "upsert-signals", ("company_signals",))
    period = dt.date(2026, 6, 1)
    rows = signal_rows(store.read("job_postings"), store.read("job_skills"), period,
                       dt.datetime(2026, 7, 1))
    upsert_company_signals(store, store.stage(rows))
    return store.read("company_signals").select(*SIGNAL_COLUMNS)


def refresh_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, tables_dir, "refresh", SNAPSHOT_TABLES)
    return refresh_snapshots(store, DEFAULT_PERIOD)


def skill_trends_history_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = new_store(spark, tables_dir, "history", ("skill_trends",))
    return rebuild_trend_history(store)


# ---- reference SQL (DuckDB, tables as views under their names) ---------------

def _history_change_sql(lo: int, hi: int, target: int) -> str:
    return f"""
  SELECT r.skill_name, r.title_family, r.location_country, r.window_days, r.period,
         r.share - h.share AS d,
         row_number() OVER (PARTITION BY r.skill_name, r.title_family, r.location_country,
                                         r.window_days, r.period
                            ORDER BY abs((r.period - h.period) - {target}), r.period - h.period) AS k
  FROM rebuilt r JOIN rebuilt h
    ON h.skill_name = r.skill_name AND h.window_days = r.window_days
   AND h.title_family IS NOT DISTINCT FROM r.title_family
   AND h.location_country IS NOT DISTINCT FROM r.location_country
   AND (r.period - h.period) BETWEEN {lo} AND {hi}"""


SKILL_TRENDS_HISTORY_BACKFILL_SQL = f"""
WITH periods AS (
  SELECT CAST(d AS DATE) AS period
  FROM generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH) t(d)),
w AS (SELECT unnest([7, 30, 90, 365]) AS window_days),
live AS (
  SELECT p.job_id, p.title_family, p.location_country, pe.period, w.window_days
  FROM job_postings p CROSS JOIN periods pe CROSS JOIN w
  WHERE p.is_active AND p.source_platform <> 'seed'
    AND p.posted_at >= CAST(pe.period - w.window_days AS TIMESTAMP)
    AND p.posted_at < CAST(pe.period + 1 AS TIMESTAMP)),
tot AS (SELECT period, window_days, COUNT(*) AS n FROM live GROUP BY ALL),
c AS (SELECT s.skill_name, l.title_family, l.location_country, l.period, l.window_days,
             COUNT(DISTINCT l.job_id) AS c
      FROM live l JOIN job_skills s ON s.job_id = l.job_id GROUP BY ALL),
rebuilt AS (SELECT c.*, CAST((c * 2000000 + n) // (2 * n) AS DOUBLE) / 1000000 AS share
            FROM c JOIN tot USING (period, window_days)),
mom AS ({_history_change_sql(20, 40, 30)}),
yoy AS ({_history_change_sql(335, 395, 365)})
SELECT r.skill_name, r.title_family, r.location_country, r.period,
       CAST(r.window_days AS INTEGER) AS window_days, CAST(r.c AS BIGINT) AS posting_count,
       r.share AS posting_share, m.d AS mom_change, y.d AS yoy_change
FROM rebuilt r
LEFT JOIN (SELECT * FROM mom WHERE k = 1) m
  ON m.skill_name = r.skill_name AND m.window_days = r.window_days AND m.period = r.period
 AND m.title_family IS NOT DISTINCT FROM r.title_family
 AND m.location_country IS NOT DISTINCT FROM r.location_country
LEFT JOIN (SELECT * FROM yoy WHERE k = 1) y
  ON y.skill_name = r.skill_name AND y.window_days = r.window_days AND y.period = r.period
 AND y.title_family IS NOT DISTINCT FROM r.title_family
 AND y.location_country IS NOT DISTINCT FROM r.location_country
"""
