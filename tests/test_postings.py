"""Posting jobs against their DuckDB statements, on the smallest input set and
on the set with nulls, repeats and repeated keys."""

import pytest

from talentlake.operators import market
from talentlake.plans import postings as p
from tests.oracle import assert_same, duck

CASES = [
    ("filter_real_titles", p.filter_real_titles, p.FILTER_REAL_TITLES_SQL),
    ("unify_postings", p.unify_postings, p.UNIFY_POSTINGS_SQL),
    ("recent_or_all_postings", p.recent_or_all_postings, p.RECENT_OR_ALL_POSTINGS_SQL),
    ("adjust_high_salaries", p.adjust_high_salaries, p.ADJUST_HIGH_SALARIES_SQL),
    ("skills_demand", p.skills_demand, p.SKILLS_DEMAND_SQL),
    ("monthly_skill_demand", p.monthly_skill_demand, p.MONTHLY_SKILL_DEMAND_SQL),
    ("skill_cooccurrence", p.skill_cooccurrence, p.SKILL_COOCCURRENCE_SQL),
    ("location_hotspots", p.location_hotspots, p.LOCATION_HOTSPOTS_SQL),
    ("company_hiring_velocity", p.company_hiring_velocity, p.COMPANY_HIRING_VELOCITY_SQL),
    ("company_size_distribution", p.company_size_distribution, p.COMPANY_SIZE_DISTRIBUTION_SQL),
    ("posting_kpis", p.posting_kpis, p.POSTING_KPIS_SQL),
    ("market_alerts", p.market_alerts, p.MARKET_ALERTS_SQL),
    ("daily_posting_volume", p.daily_posting_volume, p.DAILY_POSTING_VOLUME_SQL),
    ("monthly_posting_trend", p.monthly_posting_trend, p.MONTHLY_POSTING_TREND_SQL),
    ("salary_histogram", p.salary_histogram, p.SALARY_HISTOGRAM_SQL),
    ("skill_demand_totals", p.skill_demand_totals, p.SKILL_DEMAND_TOTALS_SQL),
    ("skill_category_demand", p.skill_category_demand, p.SKILL_CATEGORY_DEMAND_SQL),
    ("skill_category_shares", p.skill_category_shares, p.SKILL_CATEGORY_SHARES_SQL),
    ("trending_skills", p.trending_skills, p.TRENDING_SKILLS_SQL),
    ("title_word_counts", p.title_word_counts, p.TITLE_WORD_COUNTS_SQL),
    ("top_titles", p.top_titles, p.TOP_TITLES_SQL),
    ("top_locations", p.top_locations, p.TOP_LOCATIONS_SQL),
    ("top_named_locations", p.top_named_locations, p.TOP_NAMED_LOCATIONS_SQL),
    ("top_companies", p.top_companies, p.TOP_COMPANIES_SQL),
    ("top_skills_recent", p.top_skills_recent, p.TOP_SKILLS_RECENT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, name, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql)


def test_curated_titles_group_by_title_case(spark):
    titles = ["data engineer", "Data Engineer", "UI/ux developer", None, "Ui/Ux Developer", "DATA ENGINEER", "analyst"]
    rows = spark.createDataFrame([(t,) for t in titles], "job_title string")
    assert [tuple(r) for r in market.top_curated_titles(rows, 2).collect()] == [(1, "Data Engineer", 3), (2, "Ui/Ux Developer", 2)]
