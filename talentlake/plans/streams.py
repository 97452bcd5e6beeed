"""Streaming jobs over the job-event topic.

Here the topic is the ``job_stream`` table of the input folder, read as a
file stream with the message columns; in production the same functions take
``talentlake.streaming.job_events.kafka_messages`` as the source and a Kafka
sink for publishing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from talentlake.operators import curate
from talentlake.plans.common import publish, table
from talentlake.session import checkpoint_dir, configure
from talentlake.sources.tables import read_table
from talentlake.streaming import job_events
from talentlake.streaming.runner import remove_own_folder, run_until_caught_up, stream_locations

TOPIC_TABLE = "job_stream"


def _messages(
    spark: SparkSession, input_dir: str, max_files_per_trigger: int | None = None, bootstrap_servers: str | None = None
) -> DataFrame:
    """The topic as a stream: Kafka when ``bootstrap_servers`` is given, else
    the input folder's message table."""
    configure(spark)
    if bootstrap_servers:
        return job_events.kafka_messages(spark, bootstrap_servers)
    return job_events.file_messages(spark, input_dir, f"{TOPIC_TABLE}.parquet", max_files_per_trigger)


def read_job_events(spark: SparkSession, input_dir: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Consume the topic from the earliest offset, decode every message (bad
    ones flagged) and append the rows to bronze ``job_events``."""
    sink, checkpoint = stream_locations(spark, "bronze", "job_events", bootstrap_servers or input_dir)
    decoded = job_events.decode(_messages(spark, input_dir, bootstrap_servers=bootstrap_servers)).drop("value")
    writer = decoded.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", sink)
    run_until_caught_up(writer)
    return spark.read.schema(decoded.schema).parquet(sink).select(*job_events.DECODED_COLUMNS)


READ_JOB_EVENTS_SQL = r"""WITH m AS (
  SELECT partition, "offset", "timestamp" AS broker_time, value,
    coalesce(json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT', false) AS valid
  FROM job_stream
),
j AS (SELECT *, CASE WHEN valid THEN TRY_CAST(value AS JSON) END AS v FROM m)
SELECT partition, "offset", broker_time, valid,
  CASE WHEN json_type(v, '$.event_type') = 'VARCHAR' THEN v ->> '$.event_type' END AS event_type,
  CASE WHEN json_type(v, '$.job_id') = 'VARCHAR' THEN v ->> '$.job_id' END AS job_id,
  CASE WHEN json_type(v, '$.title') = 'VARCHAR' THEN v ->> '$.title' END AS title,
  CASE WHEN json_type(v, '$.company') = 'VARCHAR' THEN v ->> '$.company' END AS company,
  CASE WHEN json_type(v, '$.salary') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v ->> '$.salary' AS DOUBLE) END AS salary,
  CASE WHEN json_type(v, '$.location') = 'VARCHAR' THEN v ->> '$.location' END AS location,
  CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR'
        AND regexp_full_match(v ->> '$.timestamp', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
       THEN try_strptime(v ->> '$.timestamp', '%Y-%m-%dT%H:%M:%SZ') END AS event_time
FROM j"""


def drain_job_events(spark: SparkSession, input_dir: str, max_events: int = 5) -> DataFrame:
    """Read from the earliest offset until ``max_events`` valid events have
    arrived or the topic is idle, then stop.  Each micro-batch contributes its
    valid messages with the smallest (partition, offset), so a contributing
    partition gives its earliest events; at most ``max_events`` rows ever
    reach the driver.  The drain's checkpoint is its own and is removed when
    it stops, so every drain starts from the earliest offset."""
    taken: list = []
    cols = [c for c in job_events.DECODED_COLUMNS if c not in ("broker_time", "valid")]

    def take(batch: DataFrame, _epoch: int) -> None:
        need = max_events - len(taken)
        if need > 0:
            taken.extend(batch.where("valid").orderBy("partition", "offset").select(*cols).limit(need).collect())

    decoded = job_events.decode(_messages(spark, input_dir, max_files_per_trigger=1))
    checkpoint = f"{checkpoint_dir(spark).rstrip('/')}/streams/drain/{uuid.uuid4().hex}"
    query = decoded.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    while query.isActive and len(taken) < max_events:
        query.awaitTermination(1)
    if query.exception():
        raise query.exception()
    if query.isActive:
        query.stop()
    remove_own_folder(spark, checkpoint)
    schema = "partition int, offset bigint, event_type string, job_id string, title string, company string, salary double, location string, event_time timestamp"
    return spark.createDataFrame([tuple(r) for r in taken], schema)


def publish_job_events(spark: SparkSession, input_dir: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Publish every curated posting once as a job_posting message.

    Postings that are not staged yet, repeats counted, are added to the staged
    files; the stream reads those with a checkpoint, so a rerun publishes what is
    new and nothing twice.  The sink here is a message table; ``job_events.TOPIC`` on Kafka in
    production."""
    sink, checkpoint = stream_locations(spark, "streams", "job_market_events", input_dir)
    staged, _ = stream_locations(spark, "staging", "unified_postings", input_dir)
    postings = curate.unify_postings(table(spark, input_dir, "job_postings"))
    before = read_table(spark, staged, missing="skip")
    (postings if before is None else postings.exceptAll(before)).write.mode("append").parquet(staged)
    unified = spark.readStream.schema(spark.read.parquet(staged).schema).parquet(staged)
    events = job_events.posting_events(unified)
    if bootstrap_servers:
        writer = (
            events.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", job_events.TOPIC)
            .option("checkpointLocation", checkpoint)
        )
        run_until_caught_up(writer)
        return events.sparkSession.read.parquet(staged).transform(job_events.posting_events)
    writer = events.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", sink)
    run_until_caught_up(writer)
    return spark.read.schema("topic string, key string, value string").parquet(sink)


def stream_job_event_counts(
    spark: SparkSession, input_dir: str, bootstrap_servers: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Continuously count distinct events per (event_type, day), however late
    they or a producer's retries arrive.  Each micro-batch adds its new events to
    a table of distinct ones and to the stored counts."""
    counts, checkpoint = stream_locations(spark, "gold", "job_event_counts", bootstrap_servers or input_dir)
    seen, _ = stream_locations(spark, "silver", "distinct_job_events", bootstrap_servers or input_dir)
    decoded = job_events.decode(_messages(spark, input_dir, max_files_per_trigger, bootstrap_servers))

    def count(batch: DataFrame, number: int) -> None:
        job_events.add_counts(job_events.add_new_events(batch, seen, number), counts, number)

    writer = decoded.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    run_until_caught_up(writer)
    found = job_events.stored_counts(spark, counts)
    return found if found is not None else spark.createDataFrame([], job_events.COUNT_SCHEMA)


STREAM_JOB_EVENT_COUNTS_SQL = f"""WITH d AS ({READ_JOB_EVENTS_SQL.replace('SELECT partition, "offset", broker_time, valid,', 'SELECT partition, "offset", broker_time, valid, value,', 1)})
SELECT event_type, CAST(event_time AS DATE) AS day, count(DISTINCT value) AS events FROM d WHERE valid GROUP BY 1, 2"""


def current_job_state(
    spark: SparkSession, input_dir: str, bootstrap_servers: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the latest known state of every job: open or closed, title, company,
    location and salary, as its newest event tells.  Each micro-batch appends the
    jobs that it changed; gold ``job_states`` holds their newest versions."""
    changes, checkpoint = stream_locations(spark, "silver", "job_state_changes", bootstrap_servers or input_dir)
    newest = job_events.newest_events(job_events.decode(_messages(spark, input_dir, max_files_per_trigger, bootstrap_servers)))

    def append(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={number}")  # a replay replaces its own part

    run_until_caught_up(newest.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint))
    versions = read_table(spark, changes, schema=newest.schema, missing="empty")
    return publish(job_events.job_states(versions), "gold", "job_states")


CURRENT_JOB_STATE_SQL = f"""WITH d AS ({READ_JOB_EVENTS_SQL.replace('SELECT partition, "offset", broker_time, valid,', 'SELECT partition, "offset", broker_time, valid, value,', 1)}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY event_time DESC, value DESC) AS place
  FROM d WHERE valid AND event_type IN ('job_posting', 'salary_update', 'job_closed') AND job_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT job_id, event_type <> 'job_closed' AS open, title, company, location, salary, event_time FROM ranked WHERE place = 1"""
