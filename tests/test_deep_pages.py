"""Deep result pages: ranges of the sort key give the same rows as a full sort."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from hirescope.operators import search


def made_up_postings(spark):
    """Made up: half without salary, many equal dates, one date with most postings."""
    rng = random.Random(11)
    day = dt.datetime(2026, 5, 1)
    rows = [("%032x" % rng.getrandbits(128),
             rng.choice([None, None, 50_000, 60_000, rng.randrange(2**31 - 1)]),
             rng.choice([None, day, day, day + dt.timedelta(microseconds=rng.randrange(10**12))]))
            for _ in range(1500)]
    rows += [("same start of an id %03d" % i, None, day) for i in range(120)]
    return spark.createDataFrame(rows, "job_id string, salary_min int, posted_at timestamp")


@pytest.mark.parametrize("sort", search.SORTS)
def test_deep_pages_equal_a_full_sort(spark, monkeypatch, sort):
    monkeypatch.setattr(search, "DEEP_OFFSET", 5)
    monkeypatch.setattr(search, "RANGE_ROWS", 60)
    monkeypatch.setattr(search, "RANGES", 8)
    postings = made_up_postings(spark).repartition(3).cache()
    whole = [r.job_id for r in postings.orderBy(*search.sort_order(sort)).collect()]
    for offset in (6, 777, 1615, 1620):
        page = search.page_postings(postings, sort, 10, offset).orderBy("page_rank").collect()
        assert [r.job_id for r in page] == whole[offset:offset + 10]
        assert all(r.total_count == 1620 for r in page)
    postings.unpersist()


def test_a_task_sorts_one_range_at_most(spark, monkeypatch):
    monkeypatch.setattr(search, "RANGE_ROWS", 60)
    sorted_rows = []
    frame = type(spark.range(1))
    order_by = frame.orderBy
    monkeypatch.setattr(frame, "orderBy",
                        lambda self, *c: (sorted_rows.append(self.count()), order_by(self, *c))[1])
    search.row_at(made_up_postings(spark), "salary_desc", 1400)
    assert len(sorted_rows) == 1 and sorted_rows[0] <= 60
