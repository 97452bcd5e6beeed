"""Structured Streaming jobs: the job-event topic (decode, drain, publish,
count) and incremental ingestion of the event archive.

Sources and sinks are arguments: Kafka in production, or a folder of files
with the same columns (``topic, partition, offset, timestamp, value``).
Every query keeps a checkpoint, so a restart resumes where it stopped and
file sinks commit each micro-batch exactly once.
"""
