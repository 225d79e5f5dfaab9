"""Readers and writers of the record, receipt, listing and state tables."""

from shardflow.sources.tables import (
    SCHEMAS,
    distinct_records,
    read_shards,
    read_table,
    table_path,
)

__all__ = ["SCHEMAS", "distinct_records", "read_shards", "read_table", "table_path"]
