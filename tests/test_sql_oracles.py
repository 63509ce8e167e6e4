"""Each report matches an independent DuckDB statement of its result."""

from __future__ import annotations

import pytest

from sql_compare import assert_same
from hirescope.operators import (cleaning, companies, enrichment, histories, identity, lifetimes,
                                 market, salaries, search, skills, snapshots, upkeep)
from hirescope.plans import feed_jobs as FJ
from hirescope.plans import raw_jobs as J
from hirescope.plans import refresh as RF
from hirescope.plans import reports as R
from hirescope.plans import text_index as TI
from hirescope.plans import upkeep as UP
from hirescope.streaming import weekly

CASES = {
    "family_skill_demand_report": (R.family_skill_demand_report,
                                   R.FAMILY_SKILL_DEMAND_REPORT_SQL),
    "weekly_volume": (R.weekly_volume_report, market.WEEKLY_VOLUME_SQL),
    "market_stats": (R.market_stats_report, market.MARKET_STATS_SQL),
    "market_overview": (R.market_overview_report, market.MARKET_OVERVIEW_SQL),
    "market_stats_by_country": (R.market_stats_by_country_report,
                                market.MARKET_STATS_BY_COUNTRY_SQL),
    "job_summary": (R.job_summary_report, market.JOB_SUMMARY_SQL),
    "company_monthly_trend": (R.company_monthly_trend_report,
                              companies.COMPANY_MONTHLY_TREND_SQL),
    "company_directory": (R.company_directory_report, companies.COMPANY_DIRECTORY_SQL),
    "company_profile": (R.company_profile_report, companies.COMPANY_PROFILE_SQL),
    "company_lookup": (R.company_lookup_report, companies.COMPANY_LOOKUP_SQL),
    "company_hiring_velocity_trend": (R.company_hiring_velocity_trend_report,
                                      companies.COMPANY_HIRING_VELOCITY_TREND_SQL),
    "salary_by_currency": (R.salary_by_currency_report, salaries.SALARY_BY_CURRENCY_SQL),
    "remote_share_by_family": (R.remote_share_by_family_report,
                               market.REMOTE_SHARE_BY_FAMILY_SQL),
    "skill_pairs": (R.skill_pairs_report, skills.SKILL_PAIRS_SQL),
    "skill_salary_premium": (R.skill_salary_premium_report, salaries.SKILL_SALARY_PREMIUM_SQL),
    "refresh_posting_activity": (UP.refresh_posting_activity_job, upkeep.POSTING_ACTIVITY_SQL),
    "consolidate_companies": (UP.consolidate_companies_job, upkeep.EMPLOYER_GROUPS_SQL),
    "rebuild_job_skills": (UP.rebuild_job_skills_job, UP.REBUILD_JOB_SKILLS_SQL),
    "check_table_integrity": (UP.check_table_integrity_job, upkeep.CHECK_TABLE_INTEGRITY_SQL),
    "next_skill_to_learn": (R.next_skill_to_learn_report, skills.NEXT_SKILL_TO_LEARN_SQL),
    "posting_lifetimes": (R.posting_lifetimes_report, lifetimes.POSTING_LIFETIMES_SQL),
    "vacancies_behind_reposts": (R.vacancies_behind_reposts_report,
                                 histories.VACANCIES_BEHIND_REPOSTS_SQL),
    "posting_change_history": (UP.posting_change_history_job,
                               histories.POSTING_CHANGE_HISTORY_SQL),
    "infer_missing_salaries": (UP.infer_missing_salaries_job, salaries.INFER_MISSING_SALARIES_SQL),
    "search_indexed_text": (TI.search_indexed_text_job, TI.SEARCH_INDEXED_TEXT_SQL),
    "salary_benchmark": (R.salary_benchmark_report, salaries.SALARY_BENCHMARK_SQL),
    "salary_by_seniority": (R.salary_by_seniority_report, salaries.SALARY_BY_SENIORITY_SQL),
    "salary_benchmark_grid": (R.salary_benchmark_grid_report, salaries.SALARY_BENCHMARK_GRID_SQL),
    "search_postings": (R.search_postings_report, search.SEARCH_POSTINGS_SQL),
    "postings_with_all_skills": (R.postings_with_all_skills_report,
                                 search.POSTINGS_WITH_ALL_SKILLS_SQL),
    "page_postings": (R.page_postings_report, search.PAGE_POSTINGS_SQL),
    "keyset_page_postings": (R.keyset_page_postings_report, search.KEYSET_PAGE_POSTINGS_SQL),
    "posting_details": (R.posting_details_report, search.POSTING_DETAILS_SQL),
    "job_search_page": (R.job_search_page_report, search.JOB_SEARCH_PAGE_SQL),
    "top_skills_in_family": (R.top_skills_in_family_report, skills.TOP_SKILLS_IN_FAMILY_SQL),
    "top_skills_overall": (R.top_skills_overall_report, skills.TOP_SKILLS_OVERALL_SQL),
    "skill_demand": (R.skill_demand_report, skills.SKILL_DEMAND_SQL),
    "skill_momentum": (R.skill_momentum_report, skills.SKILL_MOMENTUM_SQL),
    "skill_movers": (R.skill_movers_report, skills.SKILL_MOVERS_SQL),
    "skill_trends_snapshot": (R.skill_trends_snapshot_report, snapshots.SKILL_TRENDS_SNAPSHOT_SQL),
    "skill_mom_change": (R.skill_mom_change_report, snapshots.SKILL_MOM_CHANGE_SQL),
    "skill_yoy_change": (R.skill_yoy_change_report, snapshots.SKILL_YOY_CHANGE_SQL),
    "company_signals_snapshot": (R.company_signals_snapshot_report,
                                 snapshots.COMPANY_SIGNALS_SNAPSHOT_SQL),
    "company_top_skills": (R.company_top_skills_report, snapshots.COMPANY_TOP_SKILLS_SQL),
    "company_top_roles": (R.company_top_roles_report, snapshots.COMPANY_TOP_ROLES_SQL),
    "stream_weekly_volume": (weekly.stream_weekly_volume_job, market.STREAM_WEEKLY_VOLUME_SQL),
    "clean_descriptions": (J.clean_descriptions_job, cleaning.CLEAN_DESCRIPTIONS_SQL),
    "normalize_posted_at": (J.normalize_posted_at_job, cleaning.NORMALIZE_POSTED_AT_SQL),
    "sanitize_salaries": (J.sanitize_salaries_job, cleaning.SANITIZE_SALARIES_SQL),
    "resolve_country": (J.resolve_country_job, cleaning.RESOLVE_COUNTRY_SQL),
    "classify_work_modality": (J.classify_work_modality_job, cleaning.CLASSIFY_WORK_MODALITY_SQL),
    "validate_postings": (J.validate_postings_job, cleaning.VALIDATE_POSTINGS_SQL),
    "dedup_within_feed": (J.dedup_within_feed_job, identity.DEDUP_WITHIN_FEED_SQL),
    "drop_known_keys": (J.drop_known_keys_job, identity.DROP_KNOWN_KEYS_SQL),
    "resolve_companies": (J.resolve_companies_job, identity.RESOLVE_COMPANIES_SQL),
    "bootstrap_companies": (J.bootstrap_companies_job, identity.BOOTSTRAP_COMPANIES_SQL),
    "fingerprint_postings": (J.fingerprint_postings_job, identity.FINGERPRINT_POSTINGS_SQL),
    "skill_taxonomy": (R.skill_taxonomy_report, enrichment.SKILL_TAXONOMY_SQL),
    "extract_skills": (R.extract_skills_report, enrichment.EXTRACT_SKILLS_SQL),
    "label_skill_requirements": (R.label_skill_requirements_report,
                                 enrichment.LABEL_SKILL_REQUIREMENTS_SQL),
    "clean_titles": (R.clean_titles_report, enrichment.CLEAN_TITLES_SQL),
    "classify_title_family": (R.classify_title_family_report, enrichment.CLASSIFY_TITLE_FAMILY_SQL),
    "infer_seniority": (R.infer_seniority_report, enrichment.INFER_SENIORITY_SQL),
    "skill_trends_history_backfill": (RF.skill_trends_history_backfill_job,
                                      RF.SKILL_TRENDS_HISTORY_BACKFILL_SQL),
    "extract_salary_ranges": (FJ.extract_salary_ranges_job, FJ.EXTRACT_SALARY_RANGES_SQL),
    "classify_employment_type": (FJ.classify_employment_type_job,
                                 FJ.CLASSIFY_EMPLOYMENT_TYPE_SQL),
    "filter_by_tags": (FJ.filter_by_tags_job, FJ.FILTER_BY_TAGS_SQL),
    "parse_adzuna_feed": (FJ.parse_adzuna_feed, FJ.PARSE_ADZUNA_FEED_SQL),
    "parse_jooble_feed": (FJ.parse_jooble_feed, FJ.PARSE_JOOBLE_FEED_SQL),
    "parse_remotive_feed": (FJ.parse_remotive_feed, FJ.PARSE_REMOTIVE_FEED_SQL),
    "parse_arbeitnow_feed": (FJ.parse_arbeitnow_feed, FJ.PARSE_ARBEITNOW_FEED_SQL),
    "parse_themuse_feed": (FJ.parse_themuse_feed, FJ.PARSE_THEMUSE_FEED_SQL),
    "parse_jobicy_feed": (FJ.parse_jobicy_feed, FJ.PARSE_JOBICY_FEED_SQL),
    "parse_himalayas_feed": (FJ.parse_himalayas_feed, FJ.PARSE_HIMALAYAS_FEED_SQL),
    "parse_serpapi_feed": (FJ.parse_serpapi_feed, FJ.PARSE_SERPAPI_FEED_SQL),
    "parse_remoteok_feed": (FJ.parse_remoteok_feed, FJ.PARSE_REMOTEOK_FEED_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(name, spark, duck, tables_dir):
    job, sql = CASES[name]
    assert_same(job(spark, tables_dir), duck, sql)


def test_session_time_zone_does_not_matter(spark, duck, tables_dir):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(R.company_monthly_trend_report(spark, tables_dir), duck,
                    companies.COMPANY_MONTHLY_TREND_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
