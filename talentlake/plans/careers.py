"""Jobs that answer career and salary requests: role families, skill
recommendations and learning paths, and rule- and data-based salary
estimates.  Requests are rows of the request log, answered all at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.operators import market, recommend, salary
from talentlake.plans import sqltext as q
from talentlake.plans.common import publish, table
from talentlake.plans.postings import DEMAND_CTE
from talentlake.plans.salaries import UNIFIED_SALARIES_CTE, unified_salaries


def _requests(spark: SparkSession, input_dir: str) -> DataFrame:
    return table(spark, input_dir, "api_requests")


def _demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Gold ``skills_demand``, written once and read back, so the several
    uses of demand in one job never rescan the postings."""
    return publish(market.skills_demand(table(spark, input_dir, "job_postings")), "gold", "skills_demand")


def _salary_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    return _requests(spark, input_dir).where(F.col("kind") == F.lit("salary"))


# -- recommendations -------------------------------------------------------------------------


def role_family(spark: SparkSession, input_dir: str) -> DataFrame:
    """Skill family of each career request's target role."""
    reqs = _requests(spark, input_dir).where(F.col("kind") == F.lit("career"))
    return reqs.select("request_id", recommend.role_family(F.col("target_role")).alias("family"))


_FAMILY_CASE = "CASE " + " ".join(
    "WHEN " + " OR ".join(f"contains(lower(target_role), '{w}')" for w in words) + f" THEN '{fam}'"
    for fam, words in recommend.FAMILY_RULES
) + " ELSE 'general' END"

CAREER_CTE = f"""
career AS (
  SELECT request_id, lower(target_role) AS role, {_FAMILY_CASE} AS family,
    list_transform(list_filter(coalesce(current_skills, []), lambda s: s IS NOT NULL), lambda s: lower(s)) AS held_raw,
    list_transform(list_filter(coalesce(current_skills, []), lambda s: s IS NOT NULL), lambda s: {q.strip('lower(s)')}) AS held
  FROM api_requests WHERE kind = 'career'
)"""

ROLE_FAMILY_SQL = f"WITH {CAREER_CTE} SELECT request_id, family FROM career"


def recommend_by_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per career request, the 20 most demanded skills it does not hold."""
    return recommend.recommend_by_demand(_requests(spark, input_dir), _demand(spark, input_dir), 20)


RECOMMEND_BY_DEMAND_SQL = f"""WITH {DEMAND_CTE}, {CAREER_CTE},
c AS (SELECT r.request_id, d.skill, d.count FROM career r, demand d WHERE NOT list_contains(r.held_raw, d.skill))
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY count DESC, skill) AS INTEGER) AS rank,
  skill, count, (SELECT count(*) FROM demand) AS demand_size
FROM c QUALIFY rank <= 20"""


def candidate_skills(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per career request, the family and demanded skills it does not hold."""
    return recommend.candidate_skills(
        _requests(spark, input_dir), table(spark, input_dir, "family_skills"), _demand(spark, input_dir)
    )


CANDIDATES_CTE = f"""{DEMAND_CTE}, {CAREER_CTE},
fam AS (SELECT DISTINCT family, skill FROM family_skills),
cand_all AS (
  SELECT r.request_id, r.family, r.role, r.held, f.skill, true AS in_family FROM career r JOIN fam f ON r.family = f.family
  UNION ALL
  SELECT r.request_id, r.family, r.role, r.held, d.skill, false FROM career r, demand d
  WHERE NOT EXISTS (SELECT 1 FROM fam f WHERE f.family = r.family AND f.skill = d.skill)
),
cand AS (SELECT * FROM cand_all WHERE NOT list_contains(held, skill))"""

CANDIDATE_SKILLS_SQL = f"WITH {CANDIDATES_CTE} SELECT request_id, skill, in_family FROM cand"


def career_recommendations(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 best-scored candidate skills of each career request."""
    return recommend.career_recommendations(
        _requests(spark, input_dir),
        table(spark, input_dir, "family_skills"),
        table(spark, input_dir, "role_priorities"),
        _demand(spark, input_dir),
        20,
    )


def _in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


_CATEGORY_CASE = "CASE " + " ".join(
    f"WHEN category IN {_in(names)} THEN {pts}" for names, pts in recommend.CATEGORY_POINTS
) + f" ELSE {recommend.OTHER_CATEGORY_POINTS} END"

_TIER_CASE = "CASE " + " ".join(f"WHEN tier = '{t}' THEN {pts}" for t, pts in recommend.TIER_POINTS) + " END"

RECOMMENDATIONS_CTE = f"""{CANDIDATES_CTE},
cat AS (SELECT family, skill, sum({_CATEGORY_CASE}) AS catalog FROM family_skills GROUP BY family, skill),
pri AS (SELECT role, skill, max({_TIER_CASE}) AS priority FROM role_priorities GROUP BY role, skill),
scored AS (
  SELECT c.request_id, c.skill,
    coalesce(cat.catalog, 0.0)
    + CASE WHEN c.in_family THEN 0.0 ELSE coalesce(CAST(d.count AS DOUBLE) / 100.0, 0.0) END
    + CAST(len(list_filter(c.held, lambda h: contains(c.skill, h) OR contains(h, c.skill))) AS DOUBLE) * 50.0
    + coalesce(pri.priority, 0.0)
    + CASE WHEN c.skill IN {_in(recommend.BEGINNER_SKILLS)} THEN 10.0 WHEN c.skill IN {_in(recommend.ADVANCED_SKILLS)} THEN -5.0 ELSE 0.0 END
    AS score
  FROM cand c
  LEFT JOIN cat ON cat.family = c.family AND cat.skill = c.skill
  LEFT JOIN demand d ON d.skill = c.skill
  LEFT JOIN pri ON pri.role = c.role AND pri.skill = c.skill
),
recs AS (
  SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, skill) AS INTEGER) AS rank, skill, score,
    count(*) OVER (PARTITION BY request_id) AS candidates
  FROM scored QUALIFY rank <= 20
)"""

CAREER_RECOMMENDATIONS_SQL = f"WITH {RECOMMENDATIONS_CTE} SELECT * FROM recs"


def learning_path(spark: SparkSession, input_dir: str) -> DataFrame:
    """Learning phases of each career request's top 15 recommendations."""
    requests = _requests(spark, input_dir)
    family_skills = table(spark, input_dir, "family_skills")
    role_priorities = table(spark, input_dir, "role_priorities")
    recs = recommend.career_recommendations(requests, family_skills, role_priorities, _demand(spark, input_dir), 20)
    return recommend.learning_path(requests, recs, family_skills, role_priorities, 15, 5)


LEARNING_PATH_SQL = f"""WITH {RECOMMENDATIONS_CTE},
roles AS (SELECT DISTINCT role, role_order FROM role_priorities),
req AS (SELECT request_id, {_FAMILY_CASE} AS family, lower(target_role) AS t FROM api_requests WHERE kind = 'career'),
matched AS (
  SELECT r.request_id, r.family,
    (SELECT ro.role FROM roles ro WHERE coalesce(r.t, '') <> '' AND (contains(ro.role, r.t) OR contains(r.t, ro.role))
     ORDER BY ro.role_order, ro.role LIMIT 1) AS mrole
  FROM req r
),
tiers AS (
  SELECT role, skill, arg_min(tier, CASE tier WHEN 'must_learn' THEN 1 WHEN 'should_learn' THEN 2 ELSE 3 END) AS tier
  FROM role_priorities GROUP BY role, skill
),
tiered AS (
  SELECT x.request_id, x.rank, x.skill,
    CASE WHEN m.mrole IS NULL THEN 'should_learn'
         WHEN tr.tier IS NOT NULL THEN tr.tier
         WHEN EXISTS (SELECT 1 FROM family_skills f WHERE f.family = m.family AND f.skill = x.skill) THEN 'should_learn'
         ELSE 'nice_to_have' END AS tier
  FROM recs x JOIN matched m ON x.request_id = m.request_id
  LEFT JOIN tiers tr ON tr.role = m.mrole AND tr.skill = x.skill
  WHERE x.rank <= 15
),
phased AS (
  SELECT request_id, CASE tier WHEN 'must_learn' THEN 'immediate_focus' WHEN 'should_learn' THEN 'next_phase' ELSE 'future_goals' END AS phase,
    rank, skill FROM tiered
)
SELECT request_id, phase, CAST(row_number() OVER (PARTITION BY request_id, phase ORDER BY rank) AS INTEGER) AS position, skill
FROM phased QUALIFY position <= 5"""


# -- salary estimates ------------------------------------------------------------------------


def experience_salary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Experience-based estimate for each salary request."""
    return salary.experience_salary(_salary_requests(spark, input_dir))


_P = "(CAST(50000 AS DOUBLE) * (CAST(1 AS DOUBLE) + CAST(0.1 AS DOUBLE) * years_experience))"

EXPERIENCE_SALARY_SQL = f"""SELECT request_id, CAST(trunc({_P}) AS BIGINT) AS predicted,
  CAST(trunc(CAST(0.8 AS DOUBLE) * {_P}) AS BIGINT) AS lower_bound, CAST(trunc(CAST(1.2 AS DOUBLE) * {_P}) AS BIGINT) AS upper_bound,
  currency, period
FROM api_requests WHERE kind = 'salary'"""


def skill_premium_salary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Experience-based estimate plus skill premiums for each salary request."""
    return salary.skill_premium_salary(_salary_requests(spark, input_dir))


_BONUS = (
    "coalesce(list_sum(list_transform(coalesce(skills, []), lambda s: CASE "
    f"WHEN lower(s) IN {_in(salary.PREMIUM_8000)} THEN 8000 WHEN lower(s) IN {_in(salary.PREMIUM_5000)} THEN 5000 "
    f"WHEN lower(s) IN {_in(salary.PREMIUM_3000)} THEN 3000 ELSE 0 END)), 0)"
)
_PB = f"({_P} + CAST({_BONUS} AS DOUBLE))"

SKILL_PREMIUM_SALARY_SQL = f"""SELECT request_id, CAST({_BONUS} AS BIGINT) AS skill_bonus, CAST(trunc({_PB}) AS BIGINT) AS predicted,
  CAST(trunc(CAST(0.8 AS DOUBLE) * {_PB}) AS BIGINT) AS lower_bound, CAST(trunc(CAST(1.2 AS DOUBLE) * {_PB}) AS BIGINT) AS upper_bound,
  currency, period
FROM api_requests WHERE kind = 'salary'"""


def seniority_salary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Seniority, experience and city rule estimate for each salary request."""
    return salary.seniority_salary(_salary_requests(spark, input_dir))


SENIORITY_SALARY_SQL = f"""SELECT request_id, CAST(50000
  + CASE WHEN coalesce(contains(lower(job_title), 'senior'), false) THEN 30000 ELSE 0 END
  + CASE WHEN coalesce(years_experience > 5, false) THEN 20000 ELSE 0 END
  + CASE WHEN coalesce(lower(location) IN {_in(salary.HIGH_COST_CITIES)}, false) THEN 15000 ELSE 0 END AS BIGINT) AS predicted
FROM api_requests WHERE kind = 'salary'"""


def cohort_salary_estimate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cohort-mean estimate for each salary request."""
    return salary.cohort_salary_estimate(_salary_requests(spark, input_dir), unified_salaries(spark, input_dir))


COHORT_SALARY_ESTIMATE_SQL = f"""WITH {UNIFIED_SALARIES_CTE},
cells AS (SELECT currency, period, count(*) AS n, avg(salary_amount) AS m FROM us GROUP BY currency, period)
SELECT r.request_id, coalesce(c.n, 0) AS cohort_size, c.m * (1.0::DOUBLE + 0.1::DOUBLE * r.years_experience) AS estimate
FROM api_requests r LEFT JOIN cells c ON r.currency = c.currency AND r.period = c.period
WHERE r.kind = 'salary'"""


def salary_interval(spark: SparkSession, input_dir: str) -> DataFrame:
    """10th to 90th percentile salary interval for each salary request."""
    return salary.salary_interval(_salary_requests(spark, input_dir), unified_salaries(spark, input_dir), 0.1, 0.9)


SALARY_INTERVAL_SQL = f"""WITH {UNIFIED_SALARIES_CTE},
ref AS (SELECT * FROM us WHERE salary_amount > 0),
cells AS (SELECT currency, period, quantile_cont(salary_amount, 0.1) AS p10, quantile_cont(salary_amount, 0.9) AS p90, count(*) AS n
          FROM ref GROUP BY currency, period),
allq AS (SELECT quantile_cont(salary_amount, 0.1) AS p10, quantile_cont(salary_amount, 0.9) AS p90 FROM ref)
SELECT r.request_id, CASE WHEN c.n IS NULL THEN (SELECT p10 FROM allq) ELSE c.p10 END AS p10,
  CASE WHEN c.n IS NULL THEN (SELECT p90 FROM allq) ELSE c.p90 END AS p90,
  coalesce(c.n, 0) AS cell_rows, c.n IS NULL AS fallback
FROM api_requests r LEFT JOIN cells c ON r.currency = c.currency AND r.period = c.period
WHERE r.kind = 'salary'"""
