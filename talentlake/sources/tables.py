"""Table readers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_table(
    spark: SparkSession,
    paths: str | Sequence[str],
    fmt: str = "parquet",
    schema: StructType | None = None,
    missing: str = "error",
) -> DataFrame | None:
    """Read the first location that exists, as a file or a directory.

    ``missing`` decides what an absent table gives: ``"error"`` raises,
    ``"empty"`` returns an empty frame of ``schema`` and ``"skip"`` returns None.
    """
    candidates = [paths] if isinstance(paths, str) else list(paths)
    for p in candidates:
        if exists(spark, p):
            reader = spark.read.format(fmt)
            if schema is not None:
                reader = reader.schema(schema)
            return reader.load(p)
    if missing == "empty":
        if schema is None:
            raise ValueError("an empty table needs a schema")
        return spark.createDataFrame([], schema)
    if missing == "skip":
        return None
    raise FileNotFoundError(f"no table at any of {candidates}")


# A null marker that never occurs in text, so that only an unquoted empty
# field reads as NULL and a quoted empty field ("") reads as empty text.
NO_NULL_TEXT = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, multiline: bool = True) -> DataFrame:
    """CSV with a header, every column as text unless ``schema`` says otherwise.

    Quoted values may hold the separator, doubled quotes and (with
    ``multiline``) line breaks; outer spaces are kept.  Multi-line files cannot
    be split across tasks, so turn ``multiline`` off for large files known to
    hold none."""
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("nullValue", NO_NULL_TEXT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """Every Parquet part under ``path`` as one table, parts whose columns
    differ merged by name (a column a part lacks is NULL in its rows)."""
    return spark.read.option("mergeSchema", True).parquet(path)
