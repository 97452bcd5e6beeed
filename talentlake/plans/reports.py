"""The daily market report: one ranked (section, rank, label, value) table of
recent postings' top titles, skills and locations and salary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.operators import curate, market, salary
from talentlake.plans.common import AS_OF, publish, table
from talentlake.plans.postings import RECENT_CTE
from talentlake.plans import sqltext as q
from talentlake.plans.salaries import UNIFIED_SALARIES_CTE

REPORT_COLUMNS = ("section", "rank", "label", "value")


def _section(df: DataFrame, section: str, label: str, value: str) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        F.col("rank").cast("int").alias("rank"),
        F.col(label).cast("string").alias("label"),
        F.col(value).cast("double").alias("value"),
    )


def market_report_table(postings: DataFrame, unified: DataFrame) -> DataFrame:
    recent = curate.recent_or_all(postings, AS_OF, 30, 100)
    titles = _section(market.top_titles(recent, 15), "title", "title", "count")
    skills = _section(market.top_skills(recent, 25), "skill", "skill", "count")
    places = _section(market.top_locations(recent, 15, lower=True), "location", "location", "count")
    spark = postings.sparkSession
    rows = spark.range(1).select(
        F.lit("salary_rows").alias("section"), F.lit(1).alias("rank"), F.lit("rows").alias("label"),
        unified.select(F.count(F.lit(1)).cast("double")).scalar().alias("value"),
    )
    qs = salary.salary_quartiles(unified)
    quart = qs.select(
        F.explode(F.array(*[F.struct(F.lit(i + 1).alias("rank"), F.lit(n).alias("label"), F.col(n).alias("value")) for i, n in enumerate(("q1", "q2", "q3"))])).alias("s")
    ).select(F.lit("salary_quartile").alias("section"), "s.rank", "s.label", "s.value")
    by_cur = _section(salary.median_salary_by(unified, "currency", 10), "median_by_currency", "currency", "median")
    by_per = _section(salary.median_salary_by(unified, "period"), "median_by_period", "period", "median")
    parts = [titles, skills, places, rows, quart, by_cur, by_per]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p.select(*REPORT_COLUMNS))
    return out


def market_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write gold ``market_report``."""
    postings = table(spark, input_dir, "job_postings")
    unified = curate.unify_salaries(table(spark, input_dir, "job_salaries"))
    return publish(market_report_table(postings, unified), "gold", "market_report")


MARKET_REPORT_SQL = f"""WITH {RECENT_CTE}, {UNIFIED_SALARIES_CTE},
t AS (SELECT lower({q.strip('title')}) AS label, count(*) AS c FROM recent WHERE title IS NOT NULL GROUP BY 1),
s AS (SELECT unnest({q.split_list('skills')}) AS label FROM recent),
sc AS (SELECT label, count(*) AS c FROM s GROUP BY 1),
l AS (SELECT lower({q.strip('location')}) AS label, count(*) AS c FROM recent WHERE location IS NOT NULL GROUP BY 1),
mc AS (SELECT currency AS label, quantile_cont(salary_amount, 0.5) AS c FROM us WHERE currency IS NOT NULL GROUP BY 1),
mp AS (SELECT period AS label, quantile_cont(salary_amount, 0.5) AS c FROM us WHERE period IS NOT NULL GROUP BY 1)
SELECT 'title' AS section, CAST(row_number() OVER (ORDER BY c DESC, label) AS INTEGER) AS rank, label, CAST(c AS DOUBLE) AS value FROM t QUALIFY rank <= 15
UNION ALL SELECT 'skill', CAST(row_number() OVER (ORDER BY c DESC, label) AS INTEGER) AS rank, label, CAST(c AS DOUBLE) FROM sc QUALIFY rank <= 25
UNION ALL SELECT 'location', CAST(row_number() OVER (ORDER BY c DESC, label) AS INTEGER) AS rank, label, CAST(c AS DOUBLE) FROM l QUALIFY rank <= 15
UNION ALL SELECT 'salary_rows', 1, 'rows', CAST(count(*) AS DOUBLE) FROM us
UNION ALL SELECT 'salary_quartile', 1, 'q1', quantile_cont(salary_amount, 0.25) FROM us
UNION ALL SELECT 'salary_quartile', 2, 'q2', quantile_cont(salary_amount, 0.5) FROM us
UNION ALL SELECT 'salary_quartile', 3, 'q3', quantile_cont(salary_amount, 0.75) FROM us
UNION ALL SELECT 'median_by_currency', CAST(row_number() OVER (ORDER BY c DESC, label) AS INTEGER) AS rank, label, c FROM mc QUALIFY rank <= 10
UNION ALL SELECT 'median_by_period', CAST(row_number() OVER (ORDER BY c DESC, label) AS INTEGER) AS rank, label, c FROM mp"""
