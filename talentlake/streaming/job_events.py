"""The job-event topic: JSON messages without keys on ``job_market_events``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions import jsontext, parse_event_time
from talentlake.sources.tables import read_table

TOPIC = "job_market_events"

# Columns of a message as Kafka delivers it (value decoded as UTF-8 text).
MESSAGE_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, value string"

DECODED_COLUMNS = (
    "partition", "offset", "broker_time", "valid", "event_type", "job_id", "title", "company", "salary",
    "location", "event_time",
)


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC) -> DataFrame:
    """The topic as a stream from the earliest offset."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select("topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))


def file_messages(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages stored in ``folder`` as a Parquet table ``name`` with the message
    columns, one file or a folder of them, as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{{{name}}}")  # only a pattern may name a single file


def decode(messages: DataFrame) -> DataFrame:
    """One row per message: valid when the value is one JSON object; text
    fields only when they are JSON text, salary only when it is a JSON number,
    event_time from ``yyyy-MM-ddTHH:mm:ssZ``.  Invalid messages keep their
    partition, offset and broker time."""
    v = jsontext.parse(F.col("value"))
    with_v = messages.select("partition", "offset", F.col("timestamp").alias("broker_time"), "value", v.alias("v"))
    valid = jsontext.is_object(F.col("v"))

    def text(name: str) -> Column:
        return F.when(valid, jsontext.text_field(F.col("v"), f"$.{name}"))

    return with_v.select(
        "partition",
        "offset",
        "broker_time",
        valid.alias("valid"),
        text("event_type").alias("event_type"),
        text("job_id").alias("job_id"),
        text("title").alias("title"),
        text("company").alias("company"),
        F.when(valid, jsontext.number_field(F.col("v"), "$.salary")).alias("salary"),
        text("location").alias("location"),
        parse_event_time(text("timestamp")).alias("event_time"),
        "value",
    )


def posting_events(unified: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Curated postings as job_posting messages: no key, a JSON object value
    in which NULL fields are written as null."""
    ts = F.when(F.col("posted_date").isNotNull(), F.concat(F.date_format("posted_date", "yyyy-MM-dd"), F.lit("T00:00:00Z")))
    body = F.struct(
        F.lit("job_posting").alias("event_type"),
        F.col("job_id").alias("job_id"),
        F.col("job_title").alias("title"),
        F.col("company").alias("company"),
        F.col("salary_amount").alias("salary"),
        F.col("location").alias("location"),
        ts.alias("timestamp"),
    )
    return unified.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
    )


def add_new_events(decoded: DataFrame, seen: str, batch: int) -> DataFrame:
    """Add a micro-batch's valid messages with texts not seen before to the
    table ``seen`` and return the whole table.

    Equal texts have the same type and day, so only the batch's own days are
    searched.  Each batch has a partition of its own, which a replay replaces.
    """
    spark = decoded.sparkSession
    schema = "event_type string, text_hash string, batch long, day date"
    valid = decoded.where("valid").select("event_type", F.sha2("value", 256).alias("text_hash"), F.to_date("event_time").alias("day")).distinct()
    days = [r.day for r in valid.select("day").distinct().collect()]
    if batch:
        known = spark.read.schema(schema).parquet(seen).where((F.col("batch") < batch) & (F.col("day").isin([d for d in days if d]) | F.col("day").isNull()))
        valid = valid.join(known, "text_hash", "left_anti")
    valid.write.mode("overwrite").partitionBy("day").parquet(f"{seen}/batch={batch}")
    return spark.read.schema(schema).parquet(seen)


def event_counts(seen: DataFrame) -> DataFrame:
    """Distinct events per (event_type, day)."""
    return seen.groupBy("event_type", "day").agg(F.count(F.lit(1)).alias("events"))


COUNT_SCHEMA = "event_type string, day date, events bigint"


def stored_counts(spark: SparkSession, counts: str, batch: int | None = None) -> DataFrame | None:
    """The counts after micro-batch ``batch`` (by default the last one), None if
    they are not stored.  Two places take turns, so the counts that a batch
    builds on stay until the next one is complete."""
    found = {}
    for turn in (0, 1):
        table = read_table(spark, f"{counts}/turn={turn}", schema=f"{COUNT_SCHEMA}, batch long", missing="skip")
        row = table.select("batch").first() if table is not None else None
        if row is not None:
            found[row["batch"]] = table.drop("batch")
    return found.get(max(found, default=None) if batch is None else batch)


def add_counts(events: DataFrame, counts: str, batch: int) -> None:
    """Add the new events of micro-batch ``batch`` to the counts of the one
    before.  A replay starts from the same counts, so it changes nothing.
    ``events`` is the whole table of distinct events; it is only read again if
    the counts before are missing."""
    before = stored_counts(events.sparkSession, counts, batch - 1)
    if before is None:
        total = event_counts(events)
    else:
        both = before.unionByName(event_counts(events.where(F.col("batch") == batch)))
        total = both.groupBy("event_type", "day").agg(F.sum("events").alias("events"))
    total.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite").parquet(f"{counts}/turn={batch % 2}")


STATE_EVENTS = ("job_posting", "salary_update", "job_closed")
STATE_FIELDS = ("event_time", "value", "event_type", "title", "company", "location", "salary")


def newest_events(decoded: DataFrame) -> DataFrame:
    """Each job's newest event, ties by message text: ``job_id`` and ``event``.

    The greatest event does not depend on the order of arrival, so late events
    and retries are harmless.  On a stream Spark keeps one event per job as state.
    """
    known = decoded.where(F.col("valid") & F.col("event_type").isin(*STATE_EVENTS) & F.col("job_id").isNotNull() & F.col("event_time").isNotNull())
    return known.groupBy("job_id").agg(F.max(F.struct(*STATE_FIELDS)).alias("event"))


def job_states(newest: DataFrame) -> DataFrame:
    """What is known of each job from the versions of its newest event."""
    last = newest.groupBy("job_id").agg(F.max("event").alias("event"))
    fields = [F.col(f"event.{name}").alias(name) for name in ("title", "company", "location", "salary", "event_time")]
    return last.select("job_id", (F.col("event.event_type") != "job_closed").alias("open"), *fields)
