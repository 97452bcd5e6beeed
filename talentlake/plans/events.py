"""Jobs over code-hosting activity events: the bronze event table, the
per-day silver and gold partitions, the gold activity tables and their link
to job demand.

The bronze table is partitioned by event date.  Archive files are hourly, so
each input split already covers one or two dates and the dynamic-partition
writer keeps only a few files open per task; no repartitioning is needed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from talentlake.operators import curate, market
from talentlake.plans import sqltext as q
from talentlake.plans.common import publish, table
from talentlake.session import table_path
from talentlake.sources.archive import read_event_archive
from talentlake.sources.sinks import replace_partition
from talentlake.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_DAY = "2024-10-01"

BRONZE_EVENT_COLUMNS = (
    "event_id", "event_type", "user_login", "repo_name", "created_at", "payload", "date", "source_file",
)


def _events(spark: SparkSession, input_dir: str) -> DataFrame:
    table(spark, input_dir, "gh_events")  # configures the session
    return read_event_archive(spark, f"{input_dir.rstrip('/')}/gh_events.parquet", fmt="parquet")


def bronze_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flattened bronze event rows, not written."""
    return curate.flatten_events(_events(spark, input_dir))


def ingest_event_archive(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the archive with its declared schema, flatten it and replace
    bronze ``github_events``, partitioned by event date and stamped with the
    processing time."""
    flat = curate.flatten_events(_events(spark, input_dir)).withColumn("processing_time", F.current_timestamp())
    # Adaptive execution gives a large date to several tasks and joins small ones.
    stamped = flat.hint("rebalance", "date")
    path = table_path(spark, "bronze", "github_events")
    stamped.write.mode("overwrite").partitionBy("date").parquet(path)
    return spark.read.schema(stamped.schema).parquet(path).select(*BRONZE_EVENT_COLUMNS)


BRONZE_EVENTS_CTE = f"""
bronze AS (
  SELECT id AS event_id, type AS event_type, actor.login AS user_login, repo.name AS repo_name,
    {q.event_time('created_at')} AS created_at, payload,
    CAST({q.event_time('created_at')} AS DATE) AS date, source_file
  FROM gh_events
)"""

INGEST_EVENT_ARCHIVE_SQL = f"WITH {BRONZE_EVENTS_CTE} SELECT * FROM bronze"


# -- one day ---------------------------------------------------------------------------------


def curate_event_day(spark: SparkSession, input_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Normalize the archive lines of ``day`` into its silver partition of
    ``gharchive_events``, leaving other days untouched.  Lines that are not one
    JSON object are skipped and counted."""
    lines = table(spark, input_dir, "archive_lines").where(F.col("file").rlike(curate.day_file_pattern(day)))
    seen = Observation("event_lines")
    lines = lines.observe(seen, F.count(F.lit(1)).alias("lines"))
    rows = curate.normalize_event_lines(lines).withColumn("date", F.lit(day).cast("date"))
    kept = Observation("event_rows")
    rows = rows.observe(kept, F.count(F.lit(1)).alias("rows"))
    path = table_path(spark, "silver", "gharchive_events")
    replace_partition(rows, path, "date", day)
    n_lines, n_rows = seen.get.get("lines", 0), kept.get.get("rows", 0)
    log.info("curated %s: %d lines, %d rows, %d skipped", day, n_lines, n_rows, n_lines - n_rows)
    return _day_partition(spark, path, day, rows.schema).select("created_at", "type", "repo", "lang")


def _day_partition(spark: SparkSession, path: str, day: str, schema) -> DataFrame:
    written = read_table(spark, path, schema=schema, missing="empty")
    return written.where(F.col("date") == F.lit(day).cast("date"))


CURATED_DAY_CTE = r"""
day_lines AS (
  SELECT line FROM archive_lines WHERE regexp_matches(file, '(^|/)2024-10-01-[0-9]+\.json\.gz$')
),
objs AS (
  SELECT TRY_CAST(line AS JSON) AS j FROM day_lines WHERE json_valid(line) AND json_type(TRY_CAST(line AS JSON)) = 'OBJECT'
),
curated AS (
  SELECT
    CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' THEN j ->> '$.created_at' END AS created_at,
    CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN j ->> '$.type' END AS type,
    CASE WHEN json_type(j, '$.repo.name') = 'VARCHAR' THEN j ->> '$.repo.name' END AS repo,
    CASE WHEN json_type(j, '$.payload.language') = 'VARCHAR' AND (j ->> '$.payload.language') <> ''
         THEN j ->> '$.payload.language' END AS lang
  FROM objs
)"""

CURATE_EVENT_DAY_SQL = f"WITH {CURATED_DAY_CTE} SELECT * FROM curated"


def daily_event_summary(spark: SparkSession, input_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Curate ``day``, then count its silver rows per (repo, type) into the
    day's partition of gold ``gharchive_events_summary``."""
    curated = curate_event_day(spark, input_dir, day)
    summary = market.daily_event_summary(curated).withColumn("date", F.lit(day).cast("date"))
    path = table_path(spark, "gold", "gharchive_events_summary")
    replace_partition(summary, path, "date", day)
    return _day_partition(spark, path, day, summary.schema).select("repo", "type", "count")


DAILY_EVENT_SUMMARY_SQL = f"WITH {CURATED_DAY_CTE} SELECT repo, type, count(*) AS count FROM curated GROUP BY repo, type"


# -- gold activity tables --------------------------------------------------------------------


def repo_type_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write gold ``gh_repo_type_counts``."""
    return publish(market.repo_type_counts(bronze_events(spark, input_dir)), "gold", "gh_repo_type_counts")


REPO_TYPE_COUNTS_SQL = "SELECT repo.name AS repo_name, type AS event_type, count(*) AS count FROM gh_events GROUP BY 1, 2"


def hourly_event_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write gold ``gh_hourly_trends``."""
    return publish(market.hourly_event_trends(bronze_events(spark, input_dir)), "gold", "gh_hourly_trends")


HOURLY_EVENT_TRENDS_SQL = f"""SELECT strftime({q.event_time('created_at')}, '%Y-%m-%d %H:00') AS hour, type AS event_type,
count(*) AS count FROM gh_events GROUP BY 1, 2"""


def language_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Events per month and payload language, not written."""
    return market.language_monthly_activity(bronze_events(spark, input_dir))


def language_monthly_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write gold ``gh_language_monthly``."""
    return publish(language_activity(spark, input_dir), "gold", "gh_language_monthly")


LANGUAGE_ACTIVITY_CTE = f"""
pl AS (
  SELECT {q.year_month(q.event_time('created_at'))} AS year_month,
    CASE WHEN json_valid(payload) AND json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
          AND json_type(TRY_CAST(payload AS JSON), '$.language') = 'VARCHAR'
         THEN TRY_CAST(payload AS JSON) ->> '$.language' END AS lang
  FROM gh_events
),
activity AS (
  SELECT year_month, lower(lang) AS language, count(*) AS events FROM pl
  WHERE lang IS NOT NULL AND lang <> '' GROUP BY 1, 2
)"""

LANGUAGE_MONTHLY_ACTIVITY_SQL = f"WITH {LANGUAGE_ACTIVITY_CTE} SELECT * FROM activity"


def linkage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly activity per language joined with monthly skill demand, not written."""
    demand = market.monthly_skill_demand(table(spark, input_dir, "job_postings"))
    return market.tech_job_linkage(language_activity(spark, input_dir), demand)


def tech_job_linkage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write gold ``tech_job_linkage``."""
    return publish(linkage(spark, input_dir), "gold", "tech_job_linkage")


def _linkage_cte() -> str:
    from talentlake.plans.postings import SKILL_TOKENS_CTE

    return f"""{LANGUAGE_ACTIVITY_CTE}, {SKILL_TOKENS_CTE},
monthly AS (SELECT year_month, skill, count(*) AS mentions FROM tokens GROUP BY 1, 2),
linkage AS (
  SELECT a.year_month, a.language, a.events, m.mentions AS job_mentions
  FROM activity a JOIN monthly m ON a.year_month = m.year_month AND a.language = m.skill
)"""


LINKAGE_CTE = _linkage_cte()

TECH_JOB_LINKAGE_SQL = f"WITH {LINKAGE_CTE} SELECT * FROM linkage"


def technology_series(spark: SparkSession, input_dir: str, language: str = "python") -> DataFrame:
    """The monthly activity and job mentions of one technology."""
    return market.technology_series(linkage(spark, input_dir), language)


TECHNOLOGY_SERIES_SQL = f"WITH {LINKAGE_CTE} SELECT * FROM linkage WHERE language = 'python'"


def filter_value_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct currencies, pay periods, survey years and linked languages."""
    from talentlake.plans.salaries import unified_salaries
    from talentlake.plans.surveys import silver_survey

    return market.filter_value_lists(unified_salaries(spark, input_dir), silver_survey(spark, input_dir), linkage(spark, input_dir))


def _filter_value_lists_sql() -> str:
    from talentlake.plans.salaries import UNIFIED_SALARIES_CTE

    return f"""WITH {LINKAGE_CTE}, {UNIFIED_SALARIES_CTE}
SELECT DISTINCT 'currency' AS field, currency AS value FROM us WHERE currency IS NOT NULL
UNION SELECT DISTINCT 'period', period FROM us WHERE period IS NOT NULL
UNION SELECT DISTINCT 'year', CAST(CAST(regexp_extract(source_file, '([0-9]{{4}})', 1) AS INTEGER) AS VARCHAR)
  FROM survey_responses WHERE regexp_extract(source_file, '([0-9]{{4}})', 1) <> ''
UNION SELECT DISTINCT 'language', language FROM linkage"""


FILTER_VALUE_LISTS_SQL = _filter_value_lists_sql()

