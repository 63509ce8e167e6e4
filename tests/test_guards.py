"""Sizes of tables that are compiled into expressions."""

from __future__ import annotations

import pytest

from hirescope.functions import rules
from hirescope.operators import enrichment as E


def test_rule_tables_over_the_limit_are_refused(spark, monkeypatch):
    monkeypatch.setattr(rules, "MAX_RULES", 5)
    table = spark.range(6).selectExpr("'family' AS rule_kind", "CAST(id AS STRING) AS label",
                                      "CAST(id AS INT) AS label_rank", "'x' AS keyword",
                                      "1 AS keyword_rank")
    with pytest.raises(ValueError):
        rules.family_rules(table)
    assert len(rules.family_rules(table.limit(5))) == 5


def test_a_large_taxonomy_takes_several_passes(spark, monkeypatch):
    aliases = spark.createDataFrame([(f"S{i}", "tool", f"a{i % 5}x", i) for i in range(12)],
                                    "skill_name string, skill_category string, alias string, "
                                    "alias_rank int")
    postings = spark.createDataFrame([("1", "a1x, a2x or A4X"), ("2", None)],
                                     "job_id string, description_raw string")
    once = {tuple(r) for r in E.extract_skills(postings, aliases).collect()}
    monkeypatch.setattr(E, "ALIASES_PER_PASS", 5)
    assert len(E.alias_tables(aliases)) == 3
    assert {tuple(r) for r in E.extract_skills(postings, aliases).collect()} == once
    assert {r[1] for r in once} == {"S1", "S2", "S4", "S6", "S7", "S9", "S11"}
