"""Jobs of the daily schedule: the run from raw sources to the market report,
the dashboard's overview and what skills pay."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.operators import audit, curate, market, salary
from talentlake.plans import audits, ingest, models, postings, salaries
from talentlake.plans.common import publish, table
from talentlake.plans.reports import MARKET_REPORT_SQL, market_report_table
from talentlake.session import table_path

log = logging.getLogger(__name__)


def skill_salaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Median yearly US-dollar salary recorded for the jobs that ask for each skill."""
    features = curate.salary_features(salaries.unified_salaries(spark, input_dir))
    return salary.skill_salaries(features, curate.unify_postings(table(spark, input_dir, "job_postings")))


SKILL_SALARIES_SQL = f"""WITH {postings.UNIFIED_POSTINGS_CTE}, f AS ({salaries.SALARY_FEATURES_SQL}),
paid AS (SELECT min(struct_pack(job_id, salary)) AS s FROM f WHERE is_usd = 1 AND is_yearly = 1 GROUP BY salary_id),
asked AS (SELECT DISTINCT job_id, skill FROM (SELECT job_id, unnest(skills) AS skill FROM unified))
SELECT skill, count(*) AS salaries, quantile_cont(s.salary, 0.5) AS median_salary FROM paid JOIN asked ON s.job_id = asked.job_id GROUP BY skill"""


def dashboard_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write gold ``dashboard_overview``: top titles, locations and
    companies, and demanded skills per category, each with its share."""
    raw = table(spark, input_dir, "job_postings")
    return publish(market.dashboard_overview(raw, market.skills_demand(raw), table(spark, input_dir, "family_skills")), "gold", "dashboard_overview")


def run_in_order(steps: dict[str, Callable[[], int]]) -> list[tuple[int, str, int]]:
    """Run each step once all before it have succeeded; what a step raises ends
    the run.  Returns (number, name, rows) per step."""
    done = []
    for number, (name, step) in enumerate(steps.items(), 1):
        done.append((number, name, step()))
        log.info("step %d, %s: %d rows", *done[-1])
    return done


def daily_market_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """The scheduled run: check that a raw source is there, build the lake, check
    that no layer is empty, then train the salary model and write the insight
    record and the market report from the lake's tables."""

    def lake(layer: str, name: str) -> DataFrame:
        return spark.read.parquet(table_path(spark, layer, name))

    built: list[DataFrame] = []

    def build() -> int:
        built.append(ingest.build_lake(spark, input_dir))
        return built[0].count()

    def check_layers() -> int:
        listed = spark.createDataFrame([(layer,) for layer in audits.LAYERS], "layer string")
        datasets = built[0].groupBy("layer").agg(F.count("*").alias("datasets"))
        found = listed.join(datasets, "layer", "left").withColumn("present", F.coalesce("datasets", F.lit(0)) > 0)
        audit.require_all_layers(found)
        return found.count()

    steps = {
        "sources": lambda: audits.source_availability(spark, input_dir).count(),
        "lake": build,
        "layers": check_layers,
        "model": lambda: models.train_boosted_on(curate.clean_salaries(lake("silver", "unified_salaries")), input_dir).count(),
        "insights": lambda: salaries.publish_insights(lake("silver", "unified_salaries")).count(),
        "report": lambda: publish(market_report_table(lake("bronze", "job_postings"), lake("silver", "unified_salaries")), "gold", "market_report").count(),
    }
    return spark.createDataFrame(run_in_order(steps), "step int, name string, rows bigint")


DAILY_MARKET_RUN_SQL = f"""SELECT 1 AS step, 'sources' AS name, (SELECT count(*) FROM ({audits.SOURCE_AVAILABILITY_SQL})) AS rows
UNION ALL SELECT 2, 'lake', (SELECT count(*) FROM ({ingest.BUILD_LAKE_SQL}))
UNION ALL SELECT 3, 'layers', 3
UNION ALL SELECT 4, 'model', 2
UNION ALL SELECT 5, 'insights', 1
UNION ALL SELECT 6, 'report', (SELECT count(*) FROM ({MARKET_REPORT_SQL}))"""
