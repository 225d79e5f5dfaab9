"""Direct use of the library surface: bounded reads, streams, sinks, user schemes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardflow.operators import schemes, sinks
from shardflow.sources import read_shards
from shardflow.sources.tables import table_path
from shardflow.streaming import runner


def test_read_shards_filters_and_prunes(spark, sf001):
    path = table_path(sf001, "shard_records")
    picked = read_shards(spark, path, ["shardId-000000000001", "shardId-999"], stream_name="billing-audit")
    assert {r["shard_id"] for r in picked.select("shard_id").distinct().collect()} == {"shardId-000000000001"}
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "shardId-000000000001" in plan


def test_python_scheme_runs_as_pandas_udf(spark, sf001):
    recs = read_shards(spark, table_path(sf001, "shard_records"), stream_name="billing-audit")
    schema = T.StructType([T.StructField("size", T.LongType()), T.StructField("first", T.StringType())])

    def scheme(key, seq, data):
        return {"size": len(data), "first": seq[:1]}

    out = schemes.apply_scheme(recs, scheme, schema)
    assert out.columns == ["stream_name", "shard_id", "sequence_number", "size", "first"]
    bad = out.join(recs.select("stream_name", "shard_id", "sequence_number", F.length("data").alias("n")),
                   ["stream_name", "shard_id", "sequence_number"]).filter(F.col("size") != F.col("n"))
    assert bad.count() == 0


def test_write_records_text_and_parquet(spark, sf001, scratch):
    recs = read_shards(spark, table_path(sf001, "shard_records"), stream_name="billing-audit")
    sinks.write_records(recs, f"{scratch}/text", "text")
    sinks.write_records(recs, f"{scratch}/parquet", "parquet")
    distinct = recs.select("shard_id", "sequence_number").distinct().count()
    assert spark.read.text(f"{scratch}/text").filter(F.col("value").startswith("partitionKey=")).count() == distinct
    assert spark.read.parquet(f"{scratch}/parquet").count() == recs.count()


def test_write_records_streams_text(spark, sf001, scratch):
    stream = runner.table_stream(spark, sf001, "shard_records")
    q = sinks.write_records(stream, f"{scratch}/lines", "text", checkpoint=f"{scratch}/c")
    q.processAllAvailable()
    q.stop()
    # payload line breaks are kept, so count the lines that start a record
    lines = spark.read.text(f"{scratch}/lines").filter(F.col("value").startswith("partitionKey="))
    assert lines.count() == spark.read.parquet(table_path(sf001, "shard_records")).count()


def test_message_ids_round_trip(spark, sf001):
    recs = read_shards(spark, table_path(sf001, "shard_records"))
    back = schemes.split_message_id(
        schemes.with_message_id(recs).select("stream_name", F.col("shard_id").alias("s0"),
                                            F.col("sequence_number").alias("q0"), "message_id")
    )
    assert back.filter((F.col("shard_id") != F.col("s0")) | (F.col("sequence_number") != F.col("q0"))).count() == 0


def test_write_outcomes_is_idempotent(spark, scratch):
    rows = [("s", "shardId-0", "1", "ok", 1, None), ("s", "shardId-0", "2", "skipped", 4, "boom")]
    outcomes = spark.createDataFrame(rows, "stream_name string, shard_id string, sequence_number string, status string, attempts int, error string")
    for _ in range(2):
        sinks.write_outcomes(outcomes, f"{scratch}/ok", f"{scratch}/dead", f"{scratch}/stage", batch_id=7)
    assert spark.read.parquet(f"{scratch}/ok").count() == 1
    assert spark.read.parquet(f"{scratch}/dead").count() == 1
