"""Jobs that read raw files, held whole in a table's rows, into bronze tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.plans.common import publish, table
from talentlake.sources.csvtext import read_csv_texts
from talentlake.sources.workbooks import parse_workbooks

log = logging.getLogger(__name__)

CSV_TABLES = {"job_postings": "/postings/", "job_salaries": "/salaries/"}


def read_raw_job_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the postings and salary CSV files into bronze ``job_postings`` and
    ``job_salaries``, one text column per header name, every value as it stands
    in the file.  Returns each record's table and its values in header order."""
    files = table(spark, input_dir, "raw_csv_files")
    found = []
    for name, folder in CSV_TABLES.items():
        rows = read_csv_texts(files.where(F.contains("path", F.lit(folder))))
        if rows is not None:
            rows = publish(rows, "bronze", name)
            found.append(rows.select(F.lit(name).alias("table_name"), F.array(*[F.col(f"`{c}`") for c in rows.columns]).alias("values")))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], "table_name string, values array<string>")


def read_labor_workbooks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the yearly employment workbooks into bronze ``bls``.  Workbooks that
    cannot be used do not stop the others; bronze ``skipped_workbooks`` lists
    them with the reason."""
    parsed = publish(parse_workbooks(table(spark, input_dir, "lake_workbooks")), "staging", "labor_workbooks")
    skipped = publish(parsed.where("problem is not null").select("source_file", "problem"), "bronze", "skipped_workbooks")
    log.warning("%d workbooks were skipped", skipped.count())
    return publish(parsed.where("problem is null").drop("problem"), "bronze", "bls")
