"""Raw file layouts: yearly survey CSVs and folders of CSV datasets.

Listing goes through the Hadoop file system of the path, so the same code
reads local folders, HDFS or object stores; only names and sizes reach the
driver, never file contents.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.sources.tables import read_csv

SURVEY_FILE = re.compile(r"survey_(\d{4})\.csv$")


def list_files(spark: SparkSession, root: str, recursive: bool = True) -> list[str]:
    """Paths of the files under ``root`` (names starting with ``_`` or ``.`` skipped)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    it = fs.listFiles(path, recursive)
    out = []
    while it.hasNext():
        p = it.next().getPath()
        if not p.getName().startswith(("_", ".")):
            out.append(p.toString())
    return sorted(out)


def read_surveys(spark: SparkSession, folder: str, years: list[int] | None = None) -> list[DataFrame]:
    """Each ``survey_<year>.csv`` of ``folder`` read with its own header, all
    columns as text, with ``source_file`` set to the file name; only ``years``
    when given.  Stack the frames with ``union_surveys``."""
    frames = []
    for path in list_files(spark, folder, recursive=False):
        m = SURVEY_FILE.search(path)
        if not m or (years is not None and int(m.group(1)) not in years):
            continue
        frames.append(read_csv(spark, path).withColumn("source_file", F.lit(path.rsplit("/", 1)[-1])))
    return frames


def csv_datasets(spark: SparkSession, root: str) -> dict[str, str]:
    """Dataset name (relative path without ``.csv``, ``/`` as ``__``) to path,
    for every CSV file under ``root``."""
    base = root.rstrip("/")
    out = {}
    for path in list_files(spark, base):
        if path.lower().endswith(".csv"):
            rel = path.split(base.split(":", 1)[-1], 1)[-1].lstrip("/")
            out[rel[: -len(".csv")].replace("/", "__")] = path
    return out
