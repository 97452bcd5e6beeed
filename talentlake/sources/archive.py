"""Reader of the activity-event archive: hourly JSON-lines files (gzip), or
the same records already stored as Parquet.  The schema is declared, so no
pass over the data is spent on inference and a new payload field never
changes the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

# One archive record.  ``payload`` is an open object kept as its JSON text.
EVENT_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("type", StringType()),
        StructField("actor", StructType([StructField("id", LongType()), StructField("login", StringType())])),
        StructField("repo", StructType([StructField("id", LongType()), StructField("name", StringType())])),
        StructField("created_at", StringType()),
        StructField("payload", StringType()),
        StructField("source_file", StringType()),
    ]
)


def read_event_archive(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Archive records under ``path`` with the declared schema.

    JSON is read one record per line from every file of the tree, and
    ``source_file`` is the file's name; gzip files cannot be split, so each
    file is one task.  Parquet is read with the same schema.
    """
    if fmt == "json":
        from pyspark.sql import functions as F

        json_schema = StructType([f for f in EVENT_SCHEMA.fields if f.name != "source_file"])
        df = spark.read.schema(json_schema).option("recursiveFileLookup", True).json(path)
        name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)
        return df.withColumn("source_file", name)
    return spark.read.schema(EVENT_SCHEMA).format(fmt).load(path)
