"""Jobs that audit the lake's file listing: archive validity, inventories,
gaps in the hourly archive and the gates run before the batch job."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from talentlake.operators import audit
from talentlake.plans.common import table

ARCHIVE_START = dt.datetime(2024, 8, 1, 0)
ARCHIVE_END = dt.datetime(2024, 10, 1, 23)
LINE_DAYS = ("2024-09-30", "2024-10-01")
RAW_SOURCES = ("github", "stackoverflow", "bls", "jobs")
LAYERS = ("bronze", "silver", "gold")


def _files(spark: SparkSession, input_dir: str) -> DataFrame:
    return table(spark, input_dir, "lake_files")


def validate_archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validity of every archive file of the days whose lines are kept."""
    lines = table(spark, input_dir, "archive_lines")
    return audit.validate_archive_files(_files(spark, input_dir), lines, LINE_DAYS, head=5)


VALIDATE_ARCHIVE_FILES_SQL = r"""WITH f AS (
  SELECT path AS file, length FROM lake_files
  WHERE starts_with(path, '/lake/raw/github/') AND ends_with(path, '.json.gz')
    AND regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^(2024\-09\-30|2024\-10\-01)')
),
n AS (SELECT file, line, row_number() OVER (PARTITION BY file ORDER BY line_no) AS n FROM archive_lines),
h AS (SELECT file, count(*) AS lines, min(CASE WHEN NOT json_valid(line) THEN n END) AS bad_line FROM n WHERE n <= 5 GROUP BY file),
j AS (
  SELECT f.file, CASE WHEN f.length <= 0 THEN 'empty file' WHEN h.lines IS NULL THEN 'no lines'
    WHEN h.bad_line IS NOT NULL THEN 'line ' || CAST(h.bad_line AS VARCHAR) || ' is not JSON' END AS error
  FROM f LEFT JOIN h ON f.file = h.file
)
SELECT file, error IS NULL AS valid, error FROM j"""


def file_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Files and bytes per layer and source, with subtotals and a total."""
    return audit.file_inventory(_files(spark, input_dir))


FILE_INVENTORY_SQL = r"""WITH f AS (
  SELECT nullif(regexp_extract(path, '^/lake/([^/]+)/', 1), '') AS layer,
         nullif(regexp_extract(path, '^/lake/[^/]+/([^/]+)/', 1), '') AS source, length
  FROM lake_files
)
SELECT layer, source, count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes FROM f GROUP BY ROLLUP (layer, source)"""


def archive_monthly_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Archive files and bytes per month of the file name."""
    return audit.archive_monthly_stats(_files(spark, input_dir))


ARCHIVE_MONTHLY_STATS_SQL = r"""SELECT regexp_extract(path, '^/lake/raw/github/([0-9]{4}-[0-9]{2})-[0-9]{2}-[^/]*$', 1) AS month,
  count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes
FROM lake_files WHERE regexp_matches(path, '^/lake/raw/github/([0-9]{4}-[0-9]{2})-[0-9]{2}-[^/]*$') GROUP BY 1"""


def missing_archive_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expected hourly archive files that are absent, August to October 1 2024."""
    return audit.missing_archive_hours(_files(spark, input_dir), ARCHIVE_START, ARCHIVE_END)


_HOURS_CTE = r"""
expected AS (SELECT unnest(generate_series(TIMESTAMP '2024-08-01 00:00:00', TIMESTAMP '2024-10-01 23:00:00', INTERVAL 1 HOUR)) AS hour),
named AS (
  SELECT path, length, regexp_extract(path, '^/lake/raw/github/([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json\.gz$', 1) AS d,
    CAST(nullif(regexp_extract(path, '^/lake/raw/github/([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json\.gz$', 2), '') AS INTEGER) AS h
  FROM lake_files
),
present AS (
  SELECT CAST(d AS TIMESTAMP) + to_hours(h) AS hour, path, length FROM named WHERE d <> '' AND h < 24 AND length > 0
)"""

MISSING_ARCHIVE_HOURS_SQL = f"""WITH {_HOURS_CTE}
SELECT hour, strftime(hour, '%Y-%m-%d') || '-' || CAST(hour(hour) AS VARCHAR) || '.json.gz' AS expected_file
FROM expected WHERE hour NOT IN (SELECT hour FROM present)"""


def missing_recent_archive_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Absent hourly archive files of the last eight weeks before the archive's end."""
    return audit.missing_archive_hours(_files(spark, input_dir), ARCHIVE_END.replace(hour=0) - dt.timedelta(weeks=8), ARCHIVE_END)


MISSING_RECENT_ARCHIVE_HOURS_SQL = f"{MISSING_ARCHIVE_HOURS_SQL} AND hour >= TIMESTAMP '2024-08-06 00:00:00'"


def archive_backfill_plan(spark: SparkSession, input_dir: str, weeks: int = 8, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Hourly archive files to fetch again, absent or unreadable, of the last
    ``weeks`` before the archive's end or of the given ``days``."""
    end = ARCHIVE_END.date()
    if days is None:
        days = [end - dt.timedelta(days=i) for i in range(7 * weeks + 1)]
    return audit.archive_backfill_plan(_files(spark, input_dir), table(spark, input_dir, "archive_lines"), days, LINE_DAYS)


ARCHIVE_BACKFILL_PLAN_SQL = f"""WITH {_HOURS_CTE}, checked AS ({VALIDATE_ARCHIVE_FILES_SQL}),
good AS (SELECT hour, bool_or(coalesce(valid, true)) AS good FROM present LEFT JOIN checked ON path = file GROUP BY hour)
SELECT hour, strftime(hour, '%Y-%m-%d') || '-' || CAST(hour(hour) AS VARCHAR) || '.json.gz' AS expected_file,
  CASE WHEN good IS NULL THEN 'missing' ELSE 'invalid' END AS reason
FROM expected LEFT JOIN good USING (hour) WHERE hour >= TIMESTAMP '2024-08-06 00:00:00' AND NOT coalesce(good, false)"""


def archive_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hours present and missing, bytes and percent coverage of the archive."""
    return audit.archive_coverage(_files(spark, input_dir), ARCHIVE_START, ARCHIVE_END)


ARCHIVE_COVERAGE_SQL = f"""WITH {_HOURS_CTE},
found AS (SELECT * FROM present WHERE hour IN (SELECT hour FROM expected)),
s AS (SELECT count(DISTINCT hour) AS present, CAST(coalesce(sum(length), 0) AS BIGINT) AS bytes FROM found)
SELECT s.present, (SELECT count(*) FROM expected) - s.present AS missing, s.bytes,
  CASE WHEN (SELECT count(*) FROM expected) > 0 THEN 100.0 * s.present / (SELECT count(*) FROM expected) END AS coverage_pct
FROM s"""


def source_availability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Which raw sources have any file; fails only when none has."""
    out = audit.source_availability(_files(spark, input_dir), RAW_SOURCES)
    audit.require_any_source(out)
    return out


SOURCE_AVAILABILITY_SQL = r"""WITH listed(source) AS (VALUES ('github'), ('stackoverflow'), ('bls'), ('jobs')),
c AS (SELECT regexp_extract(path, '^/lake/raw/([^/]+)/', 1) AS source, count(*) AS files FROM lake_files
      WHERE length > 0 AND regexp_extract(path, '^/lake/raw/([^/]+)/', 1) <> '' GROUP BY 1)
SELECT l.source, coalesce(c.files, 0) AS files, coalesce(c.files, 0) > 0 AS available FROM listed l LEFT JOIN c ON l.source = c.source"""


def layer_presence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Datasets per lake layer of the file listing.  The gate itself is
    ``talentlake.operators.audit.require_all_layers``, run by the daily job."""
    return audit.layer_presence(_files(spark, input_dir), LAYERS)


LAYER_PRESENCE_SQL = r"""WITH listed(layer) AS (VALUES ('bronze'), ('silver'), ('gold')),
d AS (
  SELECT regexp_extract(path, '^/lake/([^/]+)/([^/]+)/.+$', 1) AS layer, regexp_extract(path, '^/lake/([^/]+)/([^/]+)/.+$', 2) AS dataset
  FROM lake_files
  WHERE regexp_matches(path, '^/lake/([^/]+)/([^/]+)/.+$') AND length > 0
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_') AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
),
c AS (SELECT layer, count(DISTINCT dataset) AS datasets FROM d GROUP BY layer)
SELECT l.layer, coalesce(c.datasets, 0) AS datasets, coalesce(c.datasets, 0) > 0 AS present FROM listed l LEFT JOIN c ON l.layer = c.layer"""


def catalog_file_years(spark: SparkSession, input_dir: str) -> DataFrame:
    """Year and canonical name of the labor workbooks and survey files."""
    return audit.catalog_file_years(_files(spark, input_dir))


CATALOG_FILE_YEARS_SQL = r"""WITH f AS (
  SELECT path, starts_with(path, '/lake/raw/bls/') AND ends_with(path, '.xlsx') AS workbook,
    nullif(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(^|[^0-9])((19|20)[0-9]{2})([^0-9]|$)', 2), '') AS y
  FROM lake_files
  WHERE (starts_with(path, '/lake/raw/bls/') AND ends_with(path, '.xlsx')) OR (starts_with(path, '/lake/raw/stackoverflow/') AND ends_with(path, '.csv'))
)
SELECT path, CAST(y AS INTEGER) AS year,
  CASE WHEN y IS NULL THEN NULL WHEN workbook THEN 'national_' || y || '.xlsx' ELSE 'survey_' || y || '.csv' END AS canonical
FROM f"""
