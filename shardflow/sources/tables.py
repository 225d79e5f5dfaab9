"""Explicit schemas and readers of the tables the library works on.

Nothing is inferred: every table is read with its declared schema, so a
file with a drifting schema fails loudly instead of silently changing the
plan, and Parquet column pruning and filter pushdown apply from the scan.

Tables
------
shard_records       records as landed, one row per landing write
delivery_receipts   emit / retry / ack / fail events logged by consumers
checkpoint_commits  log of checkpoint writes
shard_listing       captured pages of shard listings
state_nodes         dump of a stored consumer state tree (path, json)
consumer_apps       consumer settings, one row per prefix and app
seek_positions      requested start positions for replays
pull_requests       requests to fetch a shard from the remote service
pull_pages          the service's recorded answers, one row per call
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()

SHARD_ENTRY = T.StructType(
    [
        T.StructField("shard_id", _S),
        T.StructField("parent_shard_id", _S),
        T.StructField("adjacent_parent_shard_id", _S),
        T.StructField("starting_hash_key", _S),
        T.StructField("ending_hash_key", _S),
        T.StructField("starting_sequence_number", _S),
        T.StructField("ending_sequence_number", _S),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "shard_records": T.StructType(
        [
            T.StructField("stream_name", _S),
            T.StructField("shard_id", _S),
            T.StructField("sequence_number", _S),
            T.StructField("partition_key", _S),
            T.StructField("data", T.BinaryType()),
            T.StructField("landed_at", T.TimestampType()),
        ]
    ),
    "delivery_receipts": T.StructType(
        [
            T.StructField("app_name", _S),
            T.StructField("stream_name", _S),
            T.StructField("shard_id", _S),
            T.StructField("sequence_number", _S),
            T.StructField("kind", _S),
            T.StructField("receipt_no", T.LongType()),
            T.StructField("task_id", T.IntegerType()),
            T.StructField("logged_at", T.TimestampType()),
        ]
    ),
    "checkpoint_commits": T.StructType(
        [
            T.StructField("prefix", _S),
            T.StructField("app_name", _S),
            T.StructField("stream_name", _S),
            T.StructField("shard_id", _S),
            T.StructField("sequence_number", _S),
            T.StructField("committed_at", T.TimestampType()),
            T.StructField("task_id", T.IntegerType()),
        ]
    ),
    "shard_listing": T.StructType(
        [
            T.StructField("listing_id", T.LongType()),
            T.StructField("page_no", T.IntegerType()),
            T.StructField("stream_name", _S),
            T.StructField("listed_at", T.TimestampType()),
            T.StructField("has_more_shards", T.BooleanType()),
            T.StructField("shards", T.ArrayType(SHARD_ENTRY)),
        ]
    ),
    "state_nodes": T.StructType(
        [
            T.StructField("path", _S),
            T.StructField("json", _S),
            T.StructField("version", T.IntegerType()),
            T.StructField("modified_at", T.TimestampType()),
        ]
    ),
    "consumer_apps": T.StructType(
        [
            T.StructField("app_name", _S),
            T.StructField("prefix", _S),
            T.StructField("stream_name", _S),
            T.StructField("initial_position", _S),
            T.StructField("retry_limit", T.IntegerType()),
            T.StructField("max_records_per_call", T.IntegerType()),
            T.StructField("checkpoint_interval_ms", T.LongType()),
            T.StructField("empty_backoff_ms", T.LongType()),
            T.StructField("region", _S),
            T.StructField("task_count", T.IntegerType()),
        ]
    ),
    "seek_positions": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("app_name", _S),
            T.StructField("stream_name", _S),
            T.StructField("shard_id", _S),
            T.StructField("mode", _S),
            T.StructField("sequence_number", _S),
            T.StructField("requested_at", T.TimestampType()),
        ]
    ),
    "pull_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("stream_name", _S),
            T.StructField("shard_id", _S),
            T.StructField("mode", _S),
            T.StructField("sequence_number", _S),
            T.StructField("requested_at", T.TimestampType()),
        ]
    ),
    "pull_pages": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("call_no", T.IntegerType()),
            T.StructField("called_at", T.TimestampType()),
            T.StructField("outcome", _S),
            T.StructField(
                "records",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("sequence_number", _S),
                            T.StructField("partition_key", _S),
                            T.StructField("data", T.BinaryType()),
                        ]
                    )
                ),
            ),
            T.StructField("next_cursor", _S),
        ]
    ),
}

RECORD_ID = ["stream_name", "shard_id", "sequence_number"]


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A Parquet table that a job writes as it goes; empty before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def distinct_records(records: DataFrame, *columns: str) -> DataFrame:
    """One row per record (stream, shard, sequence number), repeated landings once.

    ``columns`` lists the record columns to carry; pass only what the caller
    needs so that payload bytes are not shuffled when they are not used.
    ``landed_at`` becomes the earliest landing (``first_landed_at``) and
    ``landings`` counts rows.  Landings of one record never disagree in key
    or payload, so any of them stands for the record.  The aggregate is
    partial (map-side combine), so a hot shard or key does not end up in
    one task before the shuffle.
    """
    aggs = []
    for c in columns:
        if c == "landed_at":
            aggs.append(F.min("landed_at").alias("first_landed_at"))
        elif c == "landings":
            aggs.append(F.count(F.lit(1)).alias("landings"))
        else:
            aggs.append(F.any_value(c).alias(c))
    if not aggs:
        return records.select(*RECORD_ID).distinct()
    return records.groupBy(*RECORD_ID).agg(*aggs)


def read_shards(
    spark: SparkSession, path: str, shard_ids: list[str] | None = None, stream_name: str | None = None
) -> DataFrame:
    """Bounded read of all or selected shards of a record table at ``path``.

    Rows are returned exactly as stored (repeated landings stay).  The
    stream and shard filters are literal predicates, so they reach the
    Parquet scan and prune the partitions of a table partitioned by them.
    """
    records = spark.read.schema(SCHEMAS["shard_records"]).parquet(path)
    if stream_name is not None:
        records = records.filter(F.col("stream_name") == stream_name)
    if shard_ids is not None:
        records = records.filter(F.col("shard_id").isin(list(shard_ids)))
    return records


def one_per_task(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` without those that repeat an earlier one's ``keys`` in the same Arrow batch of a task.

    A stream deduplicates by sending all copies of a record to one task.  Reduced like this first, a
    flood of copies arrives there as a few rows.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.table([*(batch.column(k) for k in keys), pa.array(range(batch.num_rows))], [*keys, "_at"])
            first = ids.group_by(keys).aggregate([("_at", "min")]).column("_at_min").sort()
            yield batch if len(first) == batch.num_rows else batch.take(first.combine_chunks())

    return rows.mapInArrow(reduce, rows.schema)
