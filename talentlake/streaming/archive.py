"""Incremental ingestion of archive files into bronze events.

New files in the landing folder are picked up by the file stream source, a
few per micro-batch, flattened like the batch ingest and appended to the
bronze table partitioned by event date.  The checkpoint records which files
were committed, so stopping and restarting neither loses nor repeats a file;
late events keep their own date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.operators.curate import flatten_events
from talentlake.sources.archive import EVENT_SCHEMA
from talentlake.streaming.runner import run_until_caught_up


def archive_stream(spark: SparkSession, landing: str, fmt: str = "parquet", max_files_per_trigger: int = 1) -> DataFrame:
    """Archive records arriving in ``landing`` as a stream with the declared schema."""
    reader = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "json":
        json_schema = "id string, type string, actor struct<id:bigint,login:string>, repo struct<id:bigint,name:string>, created_at string, payload string"
        df = spark.readStream.schema(json_schema).option("maxFilesPerTrigger", max_files_per_trigger).json(landing)
        return df.withColumn("source_file", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1))
    return reader.format(fmt).load(landing)


def ingest_archive_increment(
    spark: SparkSession, landing: str, bronze: str, checkpoint: str, fmt: str = "parquet", max_files_per_trigger: int = 1
) -> int:
    """Append the archive files not yet committed to ``bronze``; returns the
    number of micro-batches run."""
    rows = flatten_events(archive_stream(spark, landing, fmt, max_files_per_trigger)).withColumn(
        "processing_time", F.current_timestamp()
    )
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("date")
        .option("checkpointLocation", checkpoint)
        .option("path", bronze)
    )
    return run_until_caught_up(writer)
