"""Salary jobs against their DuckDB statements, plus the rank-error promise
of the approximate percentiles."""

import pytest

from talentlake.plans import postings as p
from talentlake.plans import salaries as s
from tests.oracle import assert_same, duck

CASES = [
    ("unify_salaries", s.unify_salaries, s.UNIFY_SALARIES_SQL),
    ("unify_salaries_by_schema", s.unify_salaries_by_schema, s.UNIFY_SALARIES_BY_SCHEMA_SQL),
    ("salary_features", s.salary_features, s.SALARY_FEATURES_SQL),
    ("clean_salaries", s.clean_salaries, s.CLEAN_SALARIES_SQL),
    ("salary_dataset_union", s.salary_dataset_union, s.SALARY_DATASET_UNION_SQL),
    ("currency_distribution", s.currency_distribution, s.CURRENCY_DISTRIBUTION_SQL),
    ("salary_summary", s.salary_summary, s.SALARY_SUMMARY_SQL),
    ("salary_quartiles", s.salary_quartiles, s.SALARY_QUARTILES_SQL),
    ("salary_range_by_currency", s.salary_range_by_currency, s.SALARY_RANGE_BY_CURRENCY_SQL),
    ("median_salary_by_period", s.median_salary_by_period, s.MEDIAN_SALARY_BY_PERIOD_SQL),
    ("top_salaries", s.top_salaries, s.TOP_SALARIES_SQL),
    ("top_paying_currencies", s.top_paying_currencies, s.TOP_PAYING_CURRENCIES_SQL),
    ("daily_insights", s.daily_insights, s.DAILY_INSIGHTS_SQL),
    ("market_summary", p.market_summary, s.MARKET_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, name, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql)


def _rank_ok(values, v, p, tol):
    below = sum(1 for x in values if x < v)
    return v in values and abs(below - p * len(values)) <= tol


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_quartiles_within_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    values = [r[0] for r in s.unified_salaries(spark, d).select("salary_amount").collect()]
    q1, q2, q3 = s.approx_salary_quartiles(spark, d).first()
    n = len(values)
    for v, prob in ((q1, 0.25), (q2, 0.5), (q3, 0.75)):
        assert _rank_ok(values, v, prob, 0.01 * n + 1)
    assert q1 <= q2 <= q3


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_median_by_currency_within_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    rows = s.unified_salaries(spark, d).where("currency IS NOT NULL").select("currency", "salary_amount").collect()
    by = {}
    for c, a in rows:
        by.setdefault(c, []).append(a)
    out = {r["currency"]: r for r in s.approx_median_salary_by_currency(spark, d).collect()}
    assert set(out) == set(by)
    for c, vals in by.items():
        assert out[c]["rows"] == len(vals)
        assert _rank_ok(vals, out[c]["median"], 0.5, max(1, 0.01 * len(vals)))


MORE = [
    ("median_salary_by_currency", s.median_salary_by_currency, s.MEDIAN_SALARY_BY_CURRENCY_SQL),
    ("salary_range_by_period", s.salary_range_by_period, s.SALARY_RANGE_BY_PERIOD_SQL),
    ("period_distribution", s.period_distribution, s.PERIOD_DISTRIBUTION_SQL),
    ("top_paying_periods", s.top_paying_periods, s.TOP_PAYING_PERIODS_SQL),
    ("salary_amount_histogram", s.salary_amount_histogram, s.SALARY_AMOUNT_HISTOGRAM_SQL),
    ("max_salary_histogram", s.max_salary_histogram, s.MAX_SALARY_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("name,job,sql", MORE, ids=[c[0] for c in MORE])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_more_statistics_match_duckdb(spark, request, which, name, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_histogram_counts_sum_to_values(spark, request, which):
    from talentlake.plans import postings as p_

    d = request.getfixturevalue(which)
    values = p_.unify_postings(spark, d).where("salary_amount IS NOT NULL").count()
    bins = p_.salary_histogram(spark, d).collect()
    assert sum(r["count"] for r in bins) == values
    assert len(bins) in (0, 1, 60)
