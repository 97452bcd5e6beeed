"""Event, survey and employment jobs against their DuckDB statements."""

import pytest

from talentlake.plans import events as e
from talentlake.plans import surveys as s
from tests.oracle import assert_same, duck

CASES = [
    ("ingest_event_archive", e.ingest_event_archive, e.INGEST_EVENT_ARCHIVE_SQL),
    ("curate_event_day", e.curate_event_day, e.CURATE_EVENT_DAY_SQL),
    ("daily_event_summary", e.daily_event_summary, e.DAILY_EVENT_SUMMARY_SQL),
    ("repo_type_counts", e.repo_type_counts, e.REPO_TYPE_COUNTS_SQL),
    ("hourly_event_trends", e.hourly_event_trends, e.HOURLY_EVENT_TRENDS_SQL),
    ("language_monthly_activity", e.language_monthly_activity, e.LANGUAGE_MONTHLY_ACTIVITY_SQL),
    ("tech_job_linkage", e.tech_job_linkage, e.TECH_JOB_LINKAGE_SQL),
    ("technology_series", e.technology_series, e.TECHNOLOGY_SERIES_SQL),
    ("filter_value_lists", e.filter_value_lists, e.FILTER_VALUE_LISTS_SQL),
    ("curate_survey", s.curate_survey, s.CURATE_SURVEY_SQL),
    ("survey_language_counts", s.survey_language_counts, s.SURVEY_LANGUAGE_COUNTS_SQL),
    ("survey_devtype_distribution", s.survey_devtype_distribution, s.SURVEY_DEVTYPE_DISTRIBUTION_SQL),
    ("top_languages_per_year", s.top_languages_per_year, s.TOP_LANGUAGES_PER_YEAR_SQL),
    ("curate_labor_series", s.curate_labor_series, s.CURATE_LABOR_SERIES_SQL),
    ("employment_health_index", s.employment_health_index, s.EMPLOYMENT_HEALTH_INDEX_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, name, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql)
