"""Jobs that turn monthly skill demand into dense series, choose the skills
worth forecasting, forecast them and answer forecast requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentlake.operators import forecast, market
from talentlake.plans.common import publish, table
from talentlake.plans.postings import SKILL_TOKENS_CTE


def _monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    return market.monthly_skill_demand(table(spark, input_dir, "job_postings"))


def fill_month_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dense monthly demand series of every skill."""
    return forecast.fill_month_gaps(_monthly(spark, input_dir))


MONTHLY_CTE = f"""{SKILL_TOKENS_CTE},
monthly AS (SELECT year_month, skill, count(*) AS mentions FROM tokens GROUP BY 1, 2),
dated AS (SELECT * FROM monthly WHERE year_month IS NOT NULL AND skill IS NOT NULL)"""


def _dense_cte(source: str) -> str:
    return f"""
src AS (SELECT skill, CAST(year_month || '-01' AS DATE) AS month, mentions FROM {source}),
rng AS (SELECT skill, min(month) AS lo, max(month) AS hi FROM src GROUP BY skill),
cal AS (SELECT skill, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM rng),
dense AS (SELECT cal.skill, cal.month, CAST(coalesce(src.mentions, 0) AS BIGINT) AS mentions
          FROM cal LEFT JOIN src ON cal.skill = src.skill AND cal.month = src.month)"""


FILL_MONTH_GAPS_SQL = f"WITH {MONTHLY_CTE}, {_dense_cte('dated')} SELECT skill, month, mentions FROM dense"


def forecast_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly demand rows of the 200 skills with the most dated mentions."""
    return forecast.forecast_candidates(_monthly(spark, input_dir), 200)


CANDIDATES_CTE = f"""{MONTHLY_CTE},
tot AS (SELECT skill, sum(mentions) AS s FROM dated GROUP BY skill),
chosen AS (SELECT skill FROM tot ORDER BY s DESC, skill LIMIT 200),
cand AS (SELECT d.year_month, d.skill, d.mentions FROM dated d WHERE d.skill IN (SELECT skill FROM chosen))"""

FORECAST_CANDIDATES_SQL = f"WITH {CANDIDATES_CTE} SELECT * FROM cand"


def forecasts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Twelve-month forecasts of the candidate skills, not written."""
    return forecast.forecast_skill_demand(_monthly(spark, input_dir), 12, 200)


def forecast_skill_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write gold ``skill_forecasts``."""
    return publish(forecasts(spark, input_dir), "gold", "skill_forecasts")


FORECAST_CTE = f"""{CANDIDATES_CTE}, {_dense_cte('cand')},
pts AS (SELECT d.skill, d.month, CAST(d.mentions AS DOUBLE) AS y, CAST(date_diff('month', r.lo, d.month) AS INTEGER) AS t,
        month(d.month) AS c FROM dense d JOIN rng r ON d.skill = r.skill),
spans AS (SELECT skill, min(c) AS bc, max(t) AS last_t, max(month) AS last_month,
          sum(t * y) AS sty_all, sum(CAST(t * t AS DOUBLE)) AS stt_all FROM pts GROUP BY skill),
means AS (SELECT skill, c, avg(t) AS mt, avg(y) AS my FROM pts GROUP BY skill, c),
parts AS (
  SELECT p.skill,
    CASE WHEN p.c = s.bc THEN p.t * p.y ELSE (p.t - m.mt) * (p.y - m.my) END AS sty,
    CASE WHEN p.c = s.bc THEN CAST(p.t * p.t AS DOUBLE) ELSE (p.t - m.mt) * (p.t - m.mt) END AS stt
  FROM pts p JOIN means m ON p.skill = m.skill AND p.c = m.c JOIN spans s ON p.skill = s.skill
),
slopes AS (
  SELECT x.skill, CASE WHEN x.den > 0 THEN x.num / x.den ELSE s.sty_all / (1.0 + s.stt_all) END AS b
  FROM (SELECT skill, sum(sty) AS num, sum(stt) AS den FROM parts GROUP BY skill) x JOIN spans s ON x.skill = s.skill
),
effects AS (
  SELECT m.skill, m.c, CASE WHEN m.c = s.bc THEN 0.0 ELSE m.my - b.b * m.mt END AS a
  FROM means m JOIN spans s ON m.skill = s.skill JOIN slopes b ON m.skill = b.skill
),
future AS (
  SELECT s.skill, s.last_t + h AS t, CAST(s.last_month + to_months(CAST(h AS INTEGER)) AS DATE) AS month
  FROM spans s, range(1, 13) r(h)
),
fc AS (
  SELECT f.skill, f.month, b.b * f.t + coalesce(e.a, 0.0) AS forecast
  FROM future f JOIN slopes b ON f.skill = b.skill LEFT JOIN effects e ON e.skill = f.skill AND e.c = month(f.month)
)"""

FORECAST_SKILL_DEMAND_SQL = f"WITH {FORECAST_CTE} SELECT * FROM fc"


def forecast_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Answer each forecast request with points or suggested skills, from
    the written gold ``skill_forecasts`` table."""
    written = forecast_skill_demand(spark, input_dir)
    return forecast.forecast_lookup(table(spark, input_dir, "api_requests"), written)


FORECAST_LOOKUP_SQL = f"""WITH {FORECAST_CTE},
req AS (SELECT request_id, lower(skill) AS key, coalesce(horizon_months, 12) AS h FROM api_requests WHERE kind = 'forecast'),
points AS (
  SELECT r.request_id, 'point' AS kind, CAST(row_number() OVER (PARTITION BY r.request_id ORDER BY f.month, f.skill) AS INTEGER) AS position,
    f.skill, f.month, f.forecast, r.h
  FROM req r JOIN fc f ON lower(f.skill) = r.key
),
top AS (SELECT skill, CAST(row_number() OVER (ORDER BY count(*) DESC, skill) AS INTEGER) AS position FROM fc GROUP BY skill QUALIFY position <= 10)
SELECT request_id, kind, position, skill, month, forecast FROM points WHERE position <= h
UNION ALL
SELECT r.request_id, 'suggestion', t.position, t.skill, CAST(NULL AS DATE), CAST(NULL AS DOUBLE)
FROM req r, top t WHERE NOT EXISTS (SELECT 1 FROM fc WHERE lower(fc.skill) = r.key)"""
