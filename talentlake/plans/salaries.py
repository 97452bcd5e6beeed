"""Jobs over salary records: the silver salary tables, the gold feature
table, salary statistics and the daily salary record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.operators import curate, salary
from talentlake.plans import sqltext as q
from talentlake.plans.common import AS_OF, publish, table
from talentlake.session import table_path
from talentlake.sources.sinks import write_csv
from talentlake.sources.tables import read_csv


def _salaries(spark: SparkSession, input_dir: str) -> DataFrame:
    return table(spark, input_dir, "job_salaries")


def unified_salaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """The per-row unified salary table, not written."""
    return curate.unify_salaries(_salaries(spark, input_dir))


def unify_salaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write silver ``unified_salaries`` (amount chosen per row)."""
    return publish(unified_salaries(spark, input_dir), "silver", "unified_salaries")


_AMOUNT_TEXT = "coalesce(" + ", ".join(f"CASE WHEN {c} <> '' THEN {c} END" for c in ("med_salary", "max_salary", "min_salary")) + ")"

UNIFIED_SALARIES_CTE = f"""
us AS (
  SELECT * FROM (
    SELECT salary_id, job_id, currency, {q.plain_number(_AMOUNT_TEXT)} AS salary_amount, pay_period AS period
    FROM job_salaries
  ) WHERE salary_amount IS NOT NULL
)"""

UNIFY_SALARIES_SQL = f"WITH {UNIFIED_SALARIES_CTE} SELECT * FROM us"


def unify_salaries_by_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write silver ``unified_salaries`` with columns bound once per table."""
    return publish(curate.unify_salaries_by_schema(_salaries(spark, input_dir)), "silver", "unified_salaries")


UNIFY_SALARIES_BY_SCHEMA_SQL = f"""SELECT * FROM (
  SELECT salary_id, job_id, currency, {q.plain_number('med_salary')} AS salary_amount, pay_period AS period
  FROM job_salaries
) WHERE salary_amount IS NOT NULL"""


def salary_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write gold ``ml_features``."""
    return publish(curate.salary_features(unified_salaries(spark, input_dir)), "gold", "ml_features")


SALARY_FEATURES_SQL = f"""WITH {UNIFIED_SALARIES_CTE}
SELECT salary_id, job_id, salary_amount AS salary, currency, period,
  CASE WHEN currency = 'USD' THEN 1 ELSE 0 END AS is_usd,
  CASE WHEN period = 'YEARLY' THEN 1 ELSE 0 END AS is_yearly
FROM us WHERE salary_amount > 0"""


def clean_salaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unified salaries strictly between 1,000 and 1,000,000."""
    return curate.clean_salaries(unified_salaries(spark, input_dir), 1000.0, 1000000.0)


CLEAN_SALARIES_SQL = f"""WITH {UNIFIED_SALARIES_CTE}
SELECT * FROM us WHERE NOT isnan(salary_amount) AND salary_amount > 1000 AND salary_amount < 1000000"""


def salary_dataset_union(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stack survey pay columns and salary tables into silver
    ``unified_salary_data``, written as CSV with a header."""
    surveys = table(spark, input_dir, "survey_responses")
    tables = {"job_salaries": _salaries(spark, input_dir)}
    stacked = curate.union_salary_sources(surveys, tables, AS_OF)
    path = table_path(spark, "silver", "unified_salary_data")
    write_csv(stacked, path)
    schema = ", ".join(f"`{c}` string" for c in stacked.columns)
    return read_csv(spark, path, schema)


SALARY_DATASET_UNION_SQL = """SELECT salary_id, job_id, max_salary, med_salary, min_salary, pay_period, currency,
  compensation_type, 'job_salaries' AS source, '2024-10-01' AS processed_date
FROM job_salaries"""


# -- statistics ------------------------------------------------------------------------------


def currency_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of salary records of the ten most frequent currencies."""
    return salary.value_distribution(unified_salaries(spark, input_dir), "currency", 10)


CURRENCY_DISTRIBUTION_SQL = f"""WITH {UNIFIED_SALARIES_CTE},
c AS (SELECT currency, count(*) AS count FROM us WHERE currency IS NOT NULL GROUP BY currency)
SELECT CAST(row_number() OVER (ORDER BY count DESC, currency) AS INTEGER) AS rank, currency, count,
  count / (SELECT sum(count) FROM c) AS share
FROM c QUALIFY rank <= 10"""


def salary_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count, mean, median, extremes and distinct codes of unified salaries."""
    return salary.salary_summary(unified_salaries(spark, input_dir))


SALARY_SUMMARY_SQL = f"""WITH {UNIFIED_SALARIES_CTE}
SELECT count(*) AS rows, avg(salary_amount) AS mean, quantile_cont(salary_amount, 0.5) AS median,
  min(salary_amount) AS min, max(salary_amount) AS max,
  count(DISTINCT currency) AS currencies, count(DISTINCT period) AS periods
FROM us"""


def salary_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exact quartiles of unified salary amounts."""
    return salary.salary_quartiles(unified_salaries(spark, input_dir))


SALARY_QUARTILES_SQL = f"""WITH {UNIFIED_SALARIES_CTE}
SELECT quantile_cont(salary_amount, 0.25) AS q1, quantile_cont(salary_amount, 0.5) AS q2,
  quantile_cont(salary_amount, 0.75) AS q3
FROM us"""


def approx_salary_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quartiles of unified salary amounts within a rank error of 0.01% of n."""
    return salary.approx_salary_quartiles(unified_salaries(spark, input_dir))


def approx_median_salary_by_currency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate median salary per currency with exact row counts."""
    return salary.approx_median_by(unified_salaries(spark, input_dir), "currency")


def salary_range_by_currency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows, mean, minimum and maximum salary per currency."""
    return salary.salary_range_by(unified_salaries(spark, input_dir), "currency")


SALARY_RANGE_BY_CURRENCY_SQL = f"""WITH {UNIFIED_SALARIES_CTE}
SELECT currency, count(*) AS rows, avg(salary_amount) AS mean, min(salary_amount) AS min, max(salary_amount) AS max
FROM us WHERE currency IS NOT NULL GROUP BY currency"""


def median_salary_by_period(spark: SparkSession, input_dir: str) -> DataFrame:
    """Median salary per pay period, highest first."""
    return salary.median_salary_by(unified_salaries(spark, input_dir), "period")


MEDIAN_SALARY_BY_PERIOD_SQL = f"""WITH {UNIFIED_SALARIES_CTE},
m AS (SELECT period, count(*) AS rows, quantile_cont(salary_amount, 0.5) AS median FROM us WHERE period IS NOT NULL GROUP BY period)
SELECT CAST(row_number() OVER (ORDER BY median DESC, period) AS INTEGER) AS rank, period, rows, median FROM m"""


def top_salaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten salary records with the highest amounts."""
    return salary.top_salaries(unified_salaries(spark, input_dir), 10)


TOP_SALARIES_SQL = f"""WITH {UNIFIED_SALARIES_CTE}
SELECT CAST(row_number() OVER (ORDER BY salary_amount DESC, salary_id, job_id) AS INTEGER) AS rank,
  salary_id, job_id, currency, salary_amount, period
FROM us QUALIFY rank <= 10"""


def top_paying_currencies(spark: SparkSession, input_dir: str) -> DataFrame:
    """The five currencies with the highest mean salary."""
    return salary.top_paying(unified_salaries(spark, input_dir), "currency", 5)


TOP_PAYING_CURRENCIES_SQL = f"""WITH {UNIFIED_SALARIES_CTE},
m AS (SELECT currency, avg(salary_amount) AS mean_salary, count(*) AS rows FROM us WHERE currency IS NOT NULL GROUP BY currency)
SELECT CAST(row_number() OVER (ORDER BY mean_salary DESC, currency) AS INTEGER) AS rank, currency, mean_salary, rows
FROM m QUALIFY rank <= 5"""


def daily_insights(spark: SparkSession, input_dir: str) -> DataFrame:
    """The daily salary record, written as one JSON document."""
    return publish_insights(unified_salaries(spark, input_dir))


def publish_insights(unified: DataFrame) -> DataFrame:
    """Write the salary record of ``unified`` as one JSON document."""
    spark, record = unified.sparkSession, salary.daily_insights(unified)
    path = table_path(spark, "gold", "daily_insights")
    record.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(record.schema).json(path)


DAILY_INSIGHTS_SQL = f"""WITH {UNIFIED_SALARIES_CTE},
bc AS (SELECT currency AS k, count(*) AS n FROM us WHERE currency IS NOT NULL GROUP BY currency),
bp AS (SELECT period AS k, count(*) AS n FROM us WHERE period IS NOT NULL GROUP BY period)
SELECT count(*) AS rows, avg(salary_amount) AS mean, quantile_cont(salary_amount, 0.5) AS median,
  (SELECT coalesce(map_from_entries(list(struct_pack(k := k, v := n))), MAP {{}}) FROM bc) AS by_currency,
  (SELECT coalesce(map_from_entries(list(struct_pack(k := k, v := n))), MAP {{}}) FROM bp) AS by_period
FROM us"""


def market_summary_sql() -> str:
    from talentlake.plans.postings import DEMAND_CTE

    return f"""WITH {DEMAND_CTE}, {UNIFIED_SALARIES_CTE},
ts AS (SELECT skill, row_number() OVER (ORDER BY count DESC, skill) AS r FROM demand QUALIFY r <= 5),
tc AS (SELECT title, count(*) AS c FROM job_postings WHERE title IS NOT NULL GROUP BY title),
tt AS (SELECT title, row_number() OVER (ORDER BY c DESC, title) AS r FROM tc QUALIFY r <= 5)
SELECT (SELECT count(*) FROM job_postings) AS jobs,
  (SELECT avg(salary_amount) FROM us) AS mean_salary,
  (SELECT count(DISTINCT company_name) FROM job_postings) AS companies,
  (SELECT count(*) FROM demand) AS skills_tracked,
  (SELECT list(skill ORDER BY r) FROM ts) AS top_skills,
  (SELECT list(title ORDER BY r) FROM tt) AS top_titles"""


MARKET_SUMMARY_SQL = market_summary_sql()


# -- further dashboard statistics --------------------------------------------------------------


def median_salary_by_currency(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten currencies with the highest median salary."""
    return salary.median_salary_by(unified_salaries(spark, input_dir), "currency", 10)


MEDIAN_SALARY_BY_CURRENCY_SQL = f"""WITH {UNIFIED_SALARIES_CTE},
m AS (SELECT currency, count(*) AS rows, quantile_cont(salary_amount, 0.5) AS median FROM us WHERE currency IS NOT NULL GROUP BY currency)
SELECT CAST(row_number() OVER (ORDER BY median DESC, currency) AS INTEGER) AS rank, currency, rows, median FROM m QUALIFY rank <= 10"""


def salary_range_by_period(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows, mean, minimum and maximum salary per pay period."""
    return salary.salary_range_by(unified_salaries(spark, input_dir), "period")


SALARY_RANGE_BY_PERIOD_SQL = f"""WITH {UNIFIED_SALARIES_CTE}
SELECT period, count(*) AS rows, avg(salary_amount) AS mean, min(salary_amount) AS min, max(salary_amount) AS max
FROM us WHERE period IS NOT NULL GROUP BY period"""


def period_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of salary records per pay period."""
    return salary.value_distribution(unified_salaries(spark, input_dir), "period")


PERIOD_DISTRIBUTION_SQL = f"""WITH {UNIFIED_SALARIES_CTE},
c AS (SELECT period, count(*) AS count FROM us WHERE period IS NOT NULL GROUP BY period)
SELECT CAST(row_number() OVER (ORDER BY count DESC, period) AS INTEGER) AS rank, period, count,
  count / (SELECT sum(count) FROM c) AS share
FROM c"""


def top_paying_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pay periods ranked by mean salary."""
    return salary.top_paying(unified_salaries(spark, input_dir), "period", None)


TOP_PAYING_PERIODS_SQL = f"""WITH {UNIFIED_SALARIES_CTE},
m AS (SELECT period, avg(salary_amount) AS mean_salary, count(*) AS rows FROM us WHERE period IS NOT NULL GROUP BY period)
SELECT CAST(row_number() OVER (ORDER BY mean_salary DESC, period) AS INTEGER) AS rank, period, mean_salary, rows FROM m"""


def salary_amount_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """50-bin equal-width histogram of unified salary amounts."""
    from talentlake.operators import market

    return market.histogram(unified_salaries(spark, input_dir), "salary_amount", 50)


def _histogram_sql(values_cte: str, bins: int) -> str:
    return f"""{values_cte},
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v),
bins AS (
  SELECT CAST(b AS INTEGER) AS bin FROM s, range(1, {bins + 1}) t(b) WHERE s.n > 0 AND s.hi > s.lo
  UNION ALL SELECT 1 FROM s WHERE s.n > 0 AND s.hi = s.lo
),
assigned AS (
  SELECT CASE WHEN s.hi = s.lo THEN 1
              ELSE least(CAST(floor((x - s.lo) / ((s.hi - s.lo) / {bins})) AS INTEGER) + 1, {bins}) END AS bin
  FROM v, s
)
SELECT bins.bin,
  CASE WHEN s.hi = s.lo THEN s.lo ELSE s.lo + (bins.bin - 1) * ((s.hi - s.lo) / {bins}) END AS lower,
  CASE WHEN s.hi = s.lo THEN s.lo ELSE s.lo + bins.bin * ((s.hi - s.lo) / {bins}) END AS upper,
  (SELECT count(*) FROM assigned a WHERE a.bin = bins.bin) AS count
FROM bins, s"""


SALARY_AMOUNT_HISTOGRAM_SQL = _histogram_sql(f"WITH {UNIFIED_SALARIES_CTE}, v AS (SELECT salary_amount AS x FROM us)", 50)


def max_salary_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """30-bin equal-width histogram of the positive maximum salaries of raw postings."""
    from talentlake.functions import plain_number
    from talentlake.operators import market

    postings = table(spark, input_dir, "job_postings")
    values = postings.select(plain_number(F.col("max_salary")).alias("max_salary")).where(F.col("max_salary") > 0)
    return market.histogram(values, "max_salary", 30)


MAX_SALARY_HISTOGRAM_SQL = _histogram_sql(
    f"WITH v AS (SELECT x FROM (SELECT {q.plain_number('max_salary')} AS x FROM job_postings) WHERE x > 0)", 30
)
