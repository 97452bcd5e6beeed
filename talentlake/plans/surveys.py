"""Jobs over developer surveys and employment series: bronze and silver
survey tables, language and developer-type counts, the silver employment
table and the employment health index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.operators import curate, market
from talentlake.plans.common import publish, table


def _survey(spark: SparkSession, input_dir: str) -> DataFrame:
    return table(spark, input_dir, "survey_responses")


def silver_survey(spark: SparkSession, input_dir: str) -> DataFrame:
    """Curated survey rows, not written."""
    return curate.normalize_survey(_survey(spark, input_dir))


def curate_survey(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write silver ``stackoverflow_basic``."""
    return publish(silver_survey(spark, input_dir), "silver", "stackoverflow_basic")


SURVEY_CTE = """
survey AS (
  SELECT ResponseId AS response_id, CAST(nullif(regexp_extract(source_file, '([0-9]{4})', 1), '') AS INTEGER) AS year,
    lower(Country) AS country, lower(DevType) AS devtype, lower(LanguageHaveWorkedWith) AS languages,
    CompTotal AS compensation
  FROM survey_responses
)"""

CURATE_SURVEY_SQL = f"WITH {SURVEY_CTE} SELECT * FROM survey"


def _language_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return market.survey_language_counts(silver_survey(spark, input_dir))


def survey_language_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write gold ``so_top_languages``."""
    return publish(_language_counts(spark, input_dir), "gold", "so_top_languages")


LANGUAGE_COUNTS_CTE = f"""{SURVEY_CTE},
langs AS (SELECT year, unnest(list_filter(list_transform(string_split_regex(languages, '[,;/]'), lambda t: trim(t, ' ')), lambda t: t <> '')) AS language FROM survey),
lang_counts AS (SELECT year, language, count(*) AS count FROM langs GROUP BY 1, 2)"""

SURVEY_LANGUAGE_COUNTS_SQL = f"WITH {LANGUAGE_COUNTS_CTE} SELECT * FROM lang_counts"


def survey_devtype_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write gold ``so_devtype_distribution``."""
    return publish(market.survey_devtype_distribution(silver_survey(spark, input_dir)), "gold", "so_devtype_distribution")


SURVEY_DEVTYPE_DISTRIBUTION_SQL = f"""WITH {SURVEY_CTE},
d AS (SELECT year, country, unnest(list_filter(list_transform(string_split_regex(devtype, '[,;/]'), lambda t: trim(t, ' ')), lambda t: t <> '')) AS devtype FROM survey)
SELECT year, country, devtype, count(*) AS count FROM d GROUP BY 1, 2, 3"""


def top_languages_per_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 30 most used survey languages of each year."""
    out = market.top_languages_per_year(_language_counts(spark, input_dir), 30)
    return out.select("year", F.col("rank").cast("int").alias("rank"), "language", "count")


TOP_LANGUAGES_PER_YEAR_SQL = f"""WITH {LANGUAGE_COUNTS_CTE}
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY count DESC, language) AS INTEGER) AS rank, language, count
FROM lang_counts QUALIFY rank <= 30"""


# -- employment series -----------------------------------------------------------------------


def _series(spark: SparkSession, input_dir: str) -> DataFrame:
    return curate.normalize_labor_series(table(spark, input_dir, "labor_series"))


def curate_labor_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write silver ``bls_employment``."""
    return publish(_series(spark, input_dir), "silver", "bls_employment")


CURATE_LABOR_SERIES_SQL = """SELECT series_id, CAST(year AS INTEGER) AS year, period, CAST(value AS DOUBLE) AS value, source_file
FROM labor_series"""


def employment_health_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write gold ``bls_health_index``."""
    return publish(market.employment_health_index(_series(spark, input_dir)), "gold", "bls_health_index")


EMPLOYMENT_HEALTH_INDEX_SQL = """WITH y AS (SELECT year, sum(value) AS employment FROM labor_series WHERE year IS NOT NULL GROUP BY year),
b AS (SELECT employment AS base FROM y ORDER BY year LIMIT 1)
SELECT CAST(year AS INTEGER) AS year, employment,
  100.0 * employment / (SELECT CASE WHEN base IS NULL OR base = 0 THEN 1.0 ELSE base END FROM b) AS health_index
FROM y"""
