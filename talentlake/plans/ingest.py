"""Ingestion jobs and the end-to-end batch job.

Raw tables arrive as files (CSV, JSON lines, workbooks); here they are the
input folder's tables, read as delivered.  The batch job writes each lake
table once, reads it back for the steps that depend on it, and reports the
rows of every table written.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from talentlake.operators import curate, market
from talentlake.plans.common import AS_OF, table
from talentlake.session import configure, table_path
from talentlake.sources.archive import read_event_archive
from talentlake.sources.sinks import publish_table
from talentlake.sources.tables import read_table

log = logging.getLogger(__name__)

REPORT_SCHEMA = "table_name string, rows bigint"


def _write_counted(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` and return the rows written, counted by
    an observation of the write itself (no second pass)."""
    seen = Observation(f"rows-{abs(hash(path))}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(seen.get.get("rows", 0))


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to text, names unchanged."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def ingest_raw_tables(spark: SparkSession, tables: Mapping[str, DataFrame], layer: str = "bronze") -> DataFrame:
    """Write each raw table as an all-text bronze table, values unchanged and
    repeats kept; returns (table_name, rows) per table written."""
    rows = []
    for name, df in tables.items():
        rows.append((name, _write_counted(as_text(df), table_path(spark, layer, name))))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def ingest_job_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the postings and salary tables into bronze as all-text tables."""
    tables = {name: table(spark, input_dir, name) for name in ("job_postings", "job_salaries")}
    return ingest_raw_tables(spark, tables)


INGEST_JOB_TABLES_SQL = """SELECT 'job_postings' AS table_name, count(*) AS rows FROM job_postings
UNION ALL SELECT 'job_salaries', count(*) FROM job_salaries"""


def ingest_datasets(
    spark: SparkSession, datasets: Mapping[str, Callable[[], DataFrame]], as_of: dt.date | dt.datetime
) -> DataFrame:
    """Load each dataset into its own bronze table with lineage columns,
    dropping rows whose data columns are all NULL or empty.  A dataset that
    fails is reported as failed and the others still load."""
    rows = []
    for name, load in datasets.items():
        try:
            df = load()
            kept = curate.drop_empty_rows(df, df.columns)
            out = curate.add_lineage(kept, name, as_of)
            rows.append((name, _write_counted(out, table_path(spark, "bronze", f"datasets/{name}")), "ok"))
        except Exception as exc:
            log.warning("dataset %s failed: %s", name, exc)
            rows.append((name, 0, "failed"))
    return spark.createDataFrame(rows, "dataset string, rows bigint, status string")


def ingest_csv_tree(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the postings, salary and survey datasets into bronze tables."""
    names = ("job_postings", "job_salaries", "survey_responses")
    loaders = {n: (lambda n=n: table(spark, input_dir, n)) for n in names}
    return ingest_datasets(spark, loaders, AS_OF)


def ingest_csv_folder(spark: SparkSession, root: str, as_of: dt.date | dt.datetime = AS_OF) -> DataFrame:
    """Load every CSV file under ``root`` into its own bronze dataset table,
    each read with its own header; a file that fails does not stop the others."""
    from talentlake.sources.files import csv_datasets
    from talentlake.sources.tables import read_csv

    loaders = {name: (lambda p=path: read_csv(spark, p)) for name, path in csv_datasets(spark, root).items()}
    return ingest_datasets(spark, loaders, as_of)


def _not_empty(cols: list[str]) -> str:
    return " OR ".join(f"({c} IS NOT NULL AND CAST({c} AS VARCHAR) <> '')" for c in cols)


def ingest_csv_tree_sql(columns: Mapping[str, list[str]]) -> str:
    parts = [f"SELECT '{n}' AS dataset, count(*) AS rows, 'ok' AS status FROM {n} WHERE {_not_empty(cols)}" for n, cols in columns.items()]
    return "\nUNION ALL ".join(parts)


INGEST_CSV_TREE_SQL = ingest_csv_tree_sql(
    {
        "job_postings": ["job_id", "title", "company_name", "location", "pay_period", "currency", "min_salary", "med_salary",
                         "max_salary", "normalized_salary", "skills", "skills_desc", "remote_allowed", "description",
                         "listed_time", "original_listed_time", "company_size"],
        "job_salaries": ["salary_id", "job_id", "max_salary", "med_salary", "min_salary", "pay_period", "currency", "compensation_type"],
        "survey_responses": ["ResponseId", "source_file", "MainBranch", "Country", "DevType", "LanguageWorkedWith",
                             "LanguageHaveWorkedWith", "YearsCode", "CompTotal", "ConvertedComp", "ConvertedCompYearly",
                             "Currency", "RemoteWork"],
    }
)


def bronze_surveys(frames: list[DataFrame]) -> DataFrame:
    """Yearly survey frames stacked by column name with sanitized names, the
    survey year from the file name, and every answer as text."""
    stacked = curate.sanitize_columns(curate.union_surveys(frames))
    rest = [c for c in stacked.columns if c not in ("ResponseId", "source_file")]
    return stacked.select(
        F.col("ResponseId").cast("string").alias("ResponseId"),
        curate.survey_year_from_file("source_file").alias("survey_year"),
        *[F.col(c).cast("string").alias(c) for c in rest],
    )


def ingest_surveys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build and write bronze ``stackoverflow_surveys``."""
    out = bronze_surveys([table(spark, input_dir, "survey_responses")])
    path = table_path(spark, "bronze", "stackoverflow_surveys")
    out.write.mode("overwrite").parquet(path)
    return spark.read.option("mergeSchema", True).parquet(path)


INGEST_SURVEYS_SQL = """SELECT ResponseId, CAST(nullif(regexp_extract(source_file, '([0-9]{4})', 1), '') AS INTEGER) AS survey_year,
  MainBranch, Country, DevType, LanguageWorkedWith, LanguageHaveWorkedWith, YearsCode, CompTotal, ConvertedComp,
  ConvertedCompYearly, Currency, RemoteWork
FROM survey_responses"""


# -- the whole batch job ---------------------------------------------------------------------


Step = tuple[str, str, Callable[[], "DataFrame | None"], tuple[str, ...]]


def build_lake(spark: SparkSession, input_dir: str, mirror: bool = True, parallel_tables: int = 4) -> DataFrame:
    """Build every bronze, silver and gold table from the raw inputs and
    report (layer, table_name, rows).  Silver and gold tables also get a
    Parquet mirror copied from the written table.  A table whose input is
    absent is skipped; any other error fails the run.

    Tables run in dependency stages; the tables of one stage are independent,
    so up to ``parallel_tables`` of them are submitted at once and Spark
    schedules their jobs side by side.  Each later stage reads the written
    tables of the earlier ones."""
    from concurrent.futures import ThreadPoolExecutor

    configure(spark)
    written: dict[str, DataFrame] = {}
    report: list[tuple[str, str, int]] = []

    def raw(name: str) -> DataFrame | None:
        return read_table(spark, f"{input_dir.rstrip('/')}/{name}.parquet", missing="skip")

    def put(layer: str, name: str, df: DataFrame | None, partition_by: tuple[str, ...]) -> tuple[str, str, DataFrame, int] | None:
        if df is None:
            return None
        path = table_path(spark, layer, name)
        m = table_path(spark, "mirror", f"{layer}/{name}") if mirror and layer in ("silver", "gold") else None
        publish_table(df, path, mirror=m, partition_by=partition_by)
        back = spark.read.parquet(path)
        return layer, name, back, back.count()

    def run(steps: list[Step]) -> None:
        with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
            futures = [pool.submit(lambda st=st: put(st[0], st[1], st[2](), st[3])) for st in steps]
            for fut in futures:
                done = fut.result()
                if done is not None:
                    layer, name, back, rows = done
                    written[name] = back
                    report.append((layer, name, rows))

    def w(*names: str):
        return all(n in written for n in names)

    events_raw, surveys_raw = raw("gh_events"), raw("survey_responses")
    postings_raw, salaries_raw, labor_raw = raw("job_postings"), raw("job_salaries"), raw("labor_series")

    def events() -> DataFrame | None:
        if events_raw is None:
            return None
        archive = read_event_archive(spark, f"{input_dir.rstrip('/')}/gh_events.parquet", fmt="parquet")
        flat = curate.flatten_events(archive).withColumn("processing_time", F.current_timestamp())
        return flat.hint("rebalance", "date")

    run([
        ("bronze", "github_events", events, ("date",)),
        ("bronze", "stackoverflow_surveys", lambda: None if surveys_raw is None else bronze_surveys([surveys_raw]), ()),
        ("bronze", "job_postings", lambda: None if postings_raw is None else as_text(postings_raw), ()),
        ("bronze", "job_salaries", lambda: None if salaries_raw is None else as_text(salaries_raw), ()),
        ("bronze", "bls", lambda: labor_raw, ()),
    ])
    run([
        ("silver", "unified_salaries", lambda: curate.unify_salaries(written["job_salaries"]) if w("job_salaries") else None, ()),
        ("silver", "bls_employment", lambda: curate.normalize_labor_series(written["bls"]) if w("bls") else None, ()),
        ("silver", "stackoverflow_basic", lambda: None if surveys_raw is None else curate.normalize_survey(surveys_raw), ()),
    ])

    def on(names: tuple[str, ...], build: Callable[..., DataFrame]) -> Callable[[], DataFrame | None]:
        return lambda: build(*[written[n] for n in names]) if w(*names) else None

    run([
        ("gold", "ml_features", on(("unified_salaries",), curate.salary_features), ()),
        ("gold", "skills_demand", on(("job_postings",), market.skills_demand), ()),
        ("gold", "location_hotspots", on(("job_postings",), market.location_hotspots), ()),
        ("gold", "monthly_skill_demand", on(("job_postings",), market.monthly_skill_demand), ()),
        ("gold", "skill_cooccurrence", on(("job_postings",), market.skill_cooccurrence), ()),
        ("gold", "so_top_languages", on(("stackoverflow_basic",), market.survey_language_counts), ()),
        ("gold", "so_devtype_distribution", on(("stackoverflow_basic",), market.survey_devtype_distribution), ()),
        ("gold", "company_hiring_velocity", on(("job_postings",), market.company_hiring_velocity), ()),
        ("gold", "company_size_distribution", on(("job_postings",), market.company_size_distribution), ()),
        ("gold", "gh_repo_type_counts", on(("github_events",), market.repo_type_counts), ()),
        ("gold", "gh_hourly_trends", on(("github_events",), market.hourly_event_trends), ()),
        ("gold", "gh_language_monthly", on(("github_events",), market.language_monthly_activity), ()),
        ("gold", "bls_health_index", on(("bls_employment",), market.employment_health_index), ()),
    ])
    run([("gold", "tech_job_linkage", on(("gh_language_monthly", "monthly_skill_demand"), market.tech_job_linkage), ())])
    return spark.createDataFrame(report, "layer string, table_name string, rows bigint")


def _build_lake_sql() -> str:
    from talentlake.plans import events, postings, salaries, surveys

    parts = [
        ("bronze", "github_events", events.INGEST_EVENT_ARCHIVE_SQL),
        ("bronze", "stackoverflow_surveys", INGEST_SURVEYS_SQL),
        ("bronze", "job_postings", "SELECT * FROM job_postings"),
        ("bronze", "job_salaries", "SELECT * FROM job_salaries"),
        ("bronze", "bls", "SELECT * FROM labor_series"),
        ("silver", "unified_salaries", salaries.UNIFY_SALARIES_SQL),
        ("silver", "bls_employment", surveys.CURATE_LABOR_SERIES_SQL),
        ("silver", "stackoverflow_basic", surveys.CURATE_SURVEY_SQL),
        ("gold", "ml_features", salaries.SALARY_FEATURES_SQL),
        ("gold", "skills_demand", postings.SKILLS_DEMAND_SQL),
        ("gold", "location_hotspots", postings.LOCATION_HOTSPOTS_SQL),
        ("gold", "monthly_skill_demand", postings.MONTHLY_SKILL_DEMAND_SQL),
        ("gold", "skill_cooccurrence", postings.SKILL_COOCCURRENCE_SQL),
        ("gold", "so_top_languages", surveys.SURVEY_LANGUAGE_COUNTS_SQL),
        ("gold", "so_devtype_distribution", surveys.SURVEY_DEVTYPE_DISTRIBUTION_SQL),
        ("gold", "company_hiring_velocity", postings.COMPANY_HIRING_VELOCITY_SQL),
        ("gold", "company_size_distribution", postings.COMPANY_SIZE_DISTRIBUTION_SQL),
        ("gold", "gh_repo_type_counts", events.REPO_TYPE_COUNTS_SQL),
        ("gold", "gh_hourly_trends", events.HOURLY_EVENT_TRENDS_SQL),
        ("gold", "gh_language_monthly", events.LANGUAGE_MONTHLY_ACTIVITY_SQL),
        ("gold", "tech_job_linkage", events.TECH_JOB_LINKAGE_SQL),
        ("gold", "bls_health_index", surveys.EMPLOYMENT_HEALTH_INDEX_SQL),
    ]
    return "\nUNION ALL ".join(
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS rows" for layer, name, sql in parts
    )


BUILD_LAKE_SQL = _build_lake_sql()
