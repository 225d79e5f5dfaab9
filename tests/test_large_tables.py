"""Work per batch, task and payload must not grow with the tables."""

from __future__ import annotations

import pyarrow as pa
import pytest

from shardflow.functions.keys import sequence_key
from shardflow.operators import schemes
from shardflow.sources.tables import read_table
from shardflow.streaming import consumers, jobs


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def parses(df) -> int:
    return optimized(df).lower().count("parsejson") + optimized(df).lower().count("parse_json")


def test_many_files_do_not_make_many_batches(spark, sf0001, scratch):
    records = read_table(spark, sf0001, "shard_records")
    records.repartition(12).write.parquet(f"{scratch}/tables/shard_records.parquet")
    out = jobs.stream_consume_restart(spark, f"{scratch}/tables", work=f"{scratch}/work")
    ids = ["stream_name", "shard_id", "sequence_number"]
    assert out.count() == out.select(*ids).distinct().count() == records.select(*ids).distinct().count()
    assert spark.read.parquet(f"{scratch}/work/sink").select("batch_id").distinct().count() <= 4


def test_judged_payloads_are_not_parsed_again(spark, sf0001):
    records = read_table(spark, sf0001, "shard_records")
    assert parses(schemes.judged_payloads(records)) > 0
    assert [parses(rows) for rows in schemes.payload_quarantine(records)] == [0, 0]


def test_newest_readings_parse_a_payload_once(spark, sf0001):
    records = read_table(spark, sf0001, "shard_records")
    once = parses(schemes.with_decoded_json(records).select("_json"))
    assert parses(jobs.newest_readings(records)) == once > 0


def test_few_lengths_are_tried_for_ranges(spark, sf0001):
    receipts = read_table(spark, sf0001, "delivery_receipts")
    digits = consumers.range_digits(receipts, 10)
    assert optimized(digits).count("approx_count_distinct(") <= 20
    found = {r["stream_name"]: r["digits"] for r in digits.collect()}
    ids = receipts.select("stream_name", "shard_id", sequence_key("sequence_number").alias("k")).distinct().collect()
    for stream, d in found.items():
        keys = [(r["shard_id"], r["k"]) for r in ids if r["stream_name"] == stream]
        ranges = [len({(shard, k[: 3 + n]) for shard, k in keys}) for n in (d - 1, d)]
        assert ranges[0] * 10 < len(keys) * 1.1 and ranges[1] * 10 > len(keys) * 0.9  # counts are estimates
