"""Lake audits over a file listing ``files(path, length)``.

The listing can come from a catalog export or from Spark's ``binaryFile``
source (without selecting ``content``), so the audits never open the files;
only ``validate_archive_files`` looks at contents, as a table of lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions import jsontext

LAKE_ROOT = "/lake"
ARCHIVE_DIR = "/lake/raw/github/"


def _name(path: F.Column) -> F.Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def validate_archive_files(files: DataFrame, lines: DataFrame, days: Sequence[str], head: int = 5) -> DataFrame:
    """Per archive file of ``days``: valid when its length is positive, it has
    lines, and each of its first ``head`` lines (by line_no) parses as one JSON
    value.  Every file is checked.

    The first lines come from ``row_number`` over (file, line_no) with a
    filter, which Spark runs as a per-task ``WindowGroupLimit``: at most
    ``head`` lines per file leave each task, however long the file."""
    prefix = "|".join(d.replace("-", r"\-") for d in days)
    in_scope = files.where(
        F.col("path").startswith(ARCHIVE_DIR)
        & F.col("path").endswith(".json.gz")
        & _name(F.col("path")).rlike(rf"^({prefix})")
    ).select(F.col("path").alias("file"), "length")
    w = Window.partitionBy("file").orderBy("line_no")
    first = (
        lines.select("file", "line_no", "line")
        .withColumn("n", F.row_number().over(w))
        .where(F.col("n") <= F.lit(head))
        .groupBy("file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min(F.when(jsontext.parse(F.col("line")).isNull(), F.col("n"))).alias("bad_line"),
        )
    )
    joined = in_scope.join(first, "file", "left")
    error = (
        F.when(F.col("length") <= 0, F.lit("empty file"))
        .when(F.col("lines").isNull(), F.lit("no lines"))
        .when(F.col("bad_line").isNotNull(), F.concat(F.lit("line "), F.col("bad_line").cast("string"), F.lit(" is not JSON")))
    )
    return joined.select("file", error.isNull().alias("valid"), error.alias("error"))


def _layer_source(path: F.Column) -> tuple[F.Column, F.Column]:
    layer = F.regexp_extract(path, r"^/lake/([^/]+)/", 1)
    source = F.regexp_extract(path, r"^/lake/[^/]+/([^/]+)/", 1)
    return F.nullif(layer, F.lit("")), F.nullif(source, F.lit(""))


def file_inventory(files: DataFrame) -> DataFrame:
    """Files and bytes per (layer, source), per layer (source NULL) and in total
    (both NULL), as one ``rollup``."""
    layer, source = _layer_source(F.col("path"))
    return (
        files.select(layer.alias("layer"), source.alias("source"), "length")
        .rollup("layer", "source")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes"))
    )


_ARCHIVE_NAME = r"^/lake/raw/github/([0-9]{4}-[0-9]{2})-[0-9]{2}-[^/]*$"


def archive_monthly_stats(files: DataFrame) -> DataFrame:
    """Files and bytes per ``yyyy-MM`` prefix of archive file names."""
    month = F.regexp_extract(F.col("path"), _ARCHIVE_NAME, 1)
    return (
        files.where(F.col("path").rlike(_ARCHIVE_NAME))
        .groupBy(month.alias("month"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes"))
    )


_HOURLY_NAME = r"^/lake/raw/github/([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json\.gz$"


def present_hours(files: DataFrame) -> DataFrame:
    """(hour, path, length) of non-empty hourly archive files named with an
    unpadded or zero-padded hour."""
    day = F.regexp_extract(F.col("path"), _HOURLY_NAME, 1)
    hour = F.regexp_extract(F.col("path"), _HOURLY_NAME, 2).cast("int")
    ts = F.try_to_timestamp(day, F.lit("yyyy-MM-dd")) + F.make_dt_interval(hours=hour)
    return files.where(F.col("path").rlike(_HOURLY_NAME) & (F.col("length") > 0) & (hour < 24)).select(
        ts.alias("hour"), "path", "length"
    )


def expected_hours(files: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One row per hour from ``start`` to ``end``, both included."""
    spark = files.sparkSession
    s = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    e = F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    return spark.range(1).select(F.explode(F.sequence(s, e, F.expr("INTERVAL 1 HOUR"))).alias("hour"))


def missing_archive_hours(files: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Expected hours with no non-empty file, and the unpadded file name."""
    present = present_hours(files).select("hour").distinct()
    missing = expected_hours(files, start, end).join(present, "hour", "left_anti")
    name = F.concat(F.date_format("hour", "yyyy-MM-dd"), F.lit("-"), F.hour("hour").cast("string"), F.lit(".json.gz"))
    return missing.select("hour", name.alias("expected_file"))


def archive_backfill_plan(files: DataFrame, lines: DataFrame, days: Sequence[dt.date], checked_days: Sequence[str]) -> DataFrame:
    """Hourly files of ``days`` to fetch again: ``missing`` without a non-empty
    file, ``invalid`` if none of the hour's files passes the check of its lines.
    Lines are kept for ``checked_days`` only; files of other days count as good."""
    spark = files.sparkSession
    starts = spark.createDataFrame([(d,) for d in sorted(set(days))], "day date").select(F.col("day").cast("timestamp").alias("day"))
    last = F.col("day") + F.expr("INTERVAL 23 HOURS")
    expected = starts.select(F.explode(F.sequence("day", last, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    checked = validate_archive_files(files, lines, checked_days).select(F.col("file").alias("path"), "valid")
    found = present_hours(files).join(checked, "path", "left").groupBy("hour").agg(F.max(F.coalesce("valid", F.lit(True))).alias("good"))
    wanted = expected.join(found, "hour", "left").where("good is null or not good")
    name = F.concat(F.date_format("hour", "yyyy-MM-dd"), F.lit("-"), F.hour("hour").cast("string"), F.lit(".json.gz"))
    return wanted.select("hour", name.alias("expected_file"), F.when(F.col("good").isNull(), "missing").otherwise("invalid").alias("reason"))


def archive_coverage(files: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Hours present and missing, bytes of the files that make hours present,
    and percent coverage."""
    expected = expected_hours(files, start, end)
    found = present_hours(files).join(expected, "hour", "left_semi")
    present = found.select(F.count_distinct("hour")).scalar()
    bytes_ = found.select(F.sum("length").cast("long")).scalar()
    total = expected.select(F.count(F.lit(1))).scalar()
    return files.sparkSession.range(1).select(
        present.alias("present"),
        (total - present).alias("missing"),
        F.coalesce(bytes_, F.lit(0).cast("long")).alias("bytes"),
        F.when(total > 0, F.lit(100.0) * present / total).alias("coverage_pct"),
    )


def source_availability(files: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Non-empty files per listed raw source, listed sources without files included."""
    spark = files.sparkSession
    listed = spark.createDataFrame([(s,) for s in sources], "source string")
    src = F.regexp_extract(F.col("path"), r"^/lake/raw/([^/]+)/", 1)
    counts = files.where((F.col("length") > 0) & (src != F.lit(""))).groupBy(src.alias("source")).agg(
        F.count(F.lit(1)).alias("files")
    )
    out = listed.join(counts, "source", "left").select("source", F.coalesce("files", F.lit(0)).cast("long").alias("files"))
    return out.withColumn("available", F.col("files") > 0)


def layer_presence(files: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Datasets holding at least one data file (non-empty, name not starting
    with ``_`` or ``.``) per listed layer, empty layers included."""
    spark = files.sparkSession
    listed = spark.createDataFrame([(s,) for s in layers], "layer string")
    m = r"^/lake/([^/]+)/([^/]+)/.+$"
    name = _name(F.col("path"))
    data = files.where(
        F.col("path").rlike(m) & (F.col("length") > 0) & ~name.startswith("_") & ~name.startswith(".")
    ).select(F.regexp_extract("path", m, 1).alias("layer"), F.regexp_extract("path", m, 2).alias("dataset"))
    counts = data.groupBy("layer").agg(F.count_distinct("dataset").alias("datasets"))
    out = listed.join(counts, "layer", "left").select("layer", F.coalesce("datasets", F.lit(0)).cast("long").alias("datasets"))
    return out.withColumn("present", F.col("datasets") > 0)


class GateError(RuntimeError):
    """A lake gate did not pass."""


def require_any_source(availability: DataFrame) -> None:
    """Fail unless at least one source has files."""
    if not availability.where("available").take(1):
        raise GateError("no raw data source has any file")


def require_all_layers(presence: DataFrame) -> None:
    """Fail when any listed layer holds no dataset."""
    empty = [r["layer"] for r in presence.where(~F.col("present")).select("layer").collect()]
    if empty:
        raise GateError(f"empty lake layers: {', '.join(sorted(empty))}")


_YEAR = r"(^|[^0-9])((19|20)[0-9]{2})([^0-9]|$)"


def catalog_file_years(files: DataFrame) -> DataFrame:
    """Year and canonical name of labor workbooks and survey files, taken from
    the first four-digit run starting 19 or 20 in the file name."""
    path = F.col("path")
    workbook = path.startswith("/lake/raw/bls/") & path.endswith(".xlsx")
    survey = path.startswith("/lake/raw/stackoverflow/") & path.endswith(".csv")
    year_text = F.regexp_extract(_name(path), _YEAR, 2)
    year = F.when(year_text != F.lit(""), year_text.cast("int"))
    canonical = F.when(
        year.isNotNull(),
        F.when(workbook, F.concat(F.lit("national_"), year.cast("string"), F.lit(".xlsx"))).otherwise(
            F.concat(F.lit("survey_"), year.cast("string"), F.lit(".csv"))
        ),
    )
    return files.where(workbook | survey).select("path", year.alias("year"), canonical.alias("canonical"))
