"""Readers of raw and curated tables and the sinks that write lake tables."""

from talentlake.sources.sinks import publish_table, replace_partition, write_csv, write_table
from talentlake.sources.tables import read_input, read_table

__all__ = ["publish_table", "read_input", "read_table", "replace_partition", "write_csv", "write_table"]
