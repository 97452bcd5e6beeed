"""Daily jobs against their DuckDB statements, and a run that a gate stops."""

import datetime as dt
from collections import Counter

import pytest

from talentlake.operators.audit import GateError
from talentlake.plans import audits, daily, ingest, postings
from talentlake.session import table_path
from talentlake.sources.tables import exists
from tests.oracle import assert_same, duck

PANELS_SQL = f"""WITH c AS (SELECT category AS label, skills AS count FROM ({postings.SKILL_CATEGORY_DEMAND_SQL})),
l AS (SELECT location AS label, count(*) AS count FROM (SELECT {postings.q.strip('location')} AS location FROM job_postings) WHERE location <> '' GROUP BY 1),
o AS (SELECT company AS label, count(*) AS count FROM (SELECT {postings.q.strip('company_name')} AS company FROM job_postings) WHERE company <> '' GROUP BY 1),
p AS (SELECT 'category' AS section, * FROM c UNION ALL SELECT 'location', * FROM l UNION ALL SELECT 'company', * FROM o)
SELECT section, CAST(row_number() OVER (PARTITION BY section ORDER BY count DESC, label) AS INTEGER) AS rank, label, count,
  100.0::DOUBLE * count / sum(count) OVER (PARTITION BY section) AS share_pct
FROM p QUALIFY section = 'category' OR rank <= 10"""


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(daily.skill_salaries, daily.SKILL_SALARIES_SQL), (audits.archive_backfill_plan, audits.ARCHIVE_BACKFILL_PLAN_SQL)])
def test_matches_duckdb(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_overview_panels(spark, request, which):
    d = request.getfixturevalue(which)
    overview = daily.dashboard_overview(spark, d)
    assert_same(overview.where("section != 'title'"), duck(d), PANELS_SQL)
    titles = overview.where("section = 'title'").orderBy("rank").collect()
    assert [(r["rank"], r["label"], r["count"]) for r in titles] == [tuple(r) for r in postings.trending_titles(spark, d).orderBy("rank").collect()]
    real = postings.filter_real_titles(spark, d).count()
    assert all(abs(r["share_pct"] - 100 * r["count"] / real) < 1e-9 for r in titles)


def test_backfill_of_chosen_days(spark, small_dir):
    days = [dt.date(2024, 9, 30), dt.date(2023, 1, 1), dt.date(2024, 9, 30)]
    rows = audits.archive_backfill_plan(spark, small_dir, days=days).collect()
    whole = audits.archive_backfill_plan(spark, small_dir).where("to_date(hour) = '2024-09-30'").collect()
    assert Counter(r["hour"].date() for r in rows)[dt.date(2023, 1, 1)] == 24
    assert sorted(r for r in rows if r["hour"].year == 2024) == sorted(whole)


def test_daily_run_and_a_rerun(spark, small_dir):
    for _ in range(2):
        assert_same(daily.daily_market_run(spark, small_dir), duck(small_dir), daily.DAILY_MARKET_RUN_SQL)


def test_a_failed_gate_leaves_later_outputs_alone(spark, small_dir, tmp_path, monkeypatch):
    root = spark.conf.get("talentlake.lake.root")
    spark.conf.set("talentlake.lake.root", str(tmp_path / "lake"))
    built = ingest.build_lake
    monkeypatch.setattr(ingest, "build_lake", lambda *args: built(*args).where("layer != 'gold'"))
    try:
        with pytest.raises(GateError, match="gold"):
            daily.daily_market_run(spark, small_dir)
        assert exists(spark, table_path(spark, "silver", "unified_salaries"))
        assert not any(exists(spark, table_path(spark, *t)) for t in (("models", "salary_boosted"), ("gold", "daily_insights"), ("gold", "market_report")))
    finally:
        spark.conf.set("talentlake.lake.root", root)
