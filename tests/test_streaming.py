"""Streams give the batch results, whatever the batch boundaries and restarts."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from shardflow.functions.keys import sequence_key
from shardflow.operators import delivery as dv
from shardflow.operators import sinks
from shardflow.plans import delivery_jobs, retry_jobs
from shardflow.sources import shard_source
from shardflow.sources.tables import SCHEMAS, read_table
from shardflow.streaming import jobs
from shardflow.streaming.runner import run_to_end
from tests.compare import rows_of_spark

KEY = ["stream_name", "shard_id", "sequence_number"]


def _same(a, b):
    ca, ra = rows_of_spark(a)
    cb, rb = rows_of_spark(b.select(*ca))
    assert sorted(ra, key=repr) == sorted(rb, key=repr)


def test_receipt_stream_cut_into_batches_equals_batch(spark, sf001, scratch):
    parts = f"{scratch}/parts"
    (
        read_table(spark, sf001, "delivery_receipts")
        .repartitionByRange(4, "logged_at")
        .sortWithinPartitions("logged_at")
        .write.parquet(parts)
    )
    stream = (
        spark.readStream.schema(SCHEMAS["delivery_receipts"])
        .option("maxFilesPerTrigger", 1)
        .parquet(parts)
    )
    work = f"{scratch}/work"
    jobs.track_receipts(spark, sf001, work, stream)
    batches = spark.read.parquet(f"{work}/status").select("batch_id").distinct().count()
    assert batches >= 4
    _same(jobs.latest_rows(f"{work}/checkpoints", spark, dv.SHARD), delivery_jobs.safe_checkpoint(spark, sf001))
    _same(jobs.latest_rows(f"{work}/status", spark, dv.RECORD), delivery_jobs.delivery_status(spark, sf001))


def test_shard_stream_caps_and_orders_batches(spark, sf001, scratch):
    cap = 300
    out = jobs.shard_stream(spark, sf001, max_records_per_shard=cap, work=scratch)
    per_batch = out.groupBy("batch_id", "stream_name", "shard_id").count()
    assert per_batch.filter(F.col("count") > cap).count() == 0
    assert out.select("batch_id").distinct().count() > 1
    w = Window.partitionBy("stream_name", "shard_id").orderBy(sequence_key("sequence_number"))
    back = out.withColumn("_prev", F.lag("batch_id").over(w)).filter(F.col("_prev") > F.col("batch_id"))
    assert back.count() == 0
    distinct = read_table(spark, sf001, "shard_records").select(*KEY).distinct()
    assert out.count() == distinct.count() == out.select(*KEY).distinct().count()


def test_stream_dedup_counts_and_latest(spark, sf001, scratch):
    recs = read_table(spark, sf001, "shard_records")
    dedup = jobs.stream_dedup_records(spark, sf001, work=f"{scratch}/d")
    assert dedup.count() == dedup.select(*KEY).distinct().count() == recs.select(*KEY).distinct().count()
    # rows arrive in landing order, so the first delivered landing is the earliest
    earliest = recs.groupBy(*KEY).agg(F.min("landed_at").alias("m"))
    assert dedup.join(earliest, KEY).filter(F.col("landed_at") != F.col("m")).count() == 0
    counts = jobs.stream_shard_counts(spark, sf001, work=f"{scratch}/c")
    distinct = recs.groupBy(*KEY).agg(F.any_value("data").alias("data"))
    expected = distinct.groupBy("stream_name", "shard_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.sum(F.length("data")).cast("bigint").alias("bytes"),
        F.max_by("sequence_number", sequence_key("sequence_number")).alias("highest_sequence"),
    )
    _same(counts, expected)


def test_stream_retry_matches_batch(spark, sf001, scratch):
    out = jobs.stream_retry_dead_letters(spark, sf001, work=scratch)
    batch = retry_jobs.process_with_retry(spark, sf001).select(
        *KEY, F.when(F.col("status") == "ok", "ok").otherwise("dead").alias("sink"), "attempts"
    )
    _same(out, batch)


def _follow(spark, scratch, cap, initial="TRIM_HORIZON"):
    stream = shard_source.read_stream(spark, f"{scratch}/records", f"{scratch}/offsets.json", cap, initial)
    run_to_end(
        stream.writeStream.foreachBatch(lambda b, i: sinks.write_batch(b, f"{scratch}/sink", i)), f"{scratch}/ckpt"
    )


def test_streams_read_tables_of_several_files(spark, sf0001, scratch):
    for name in ("shard_records", "delivery_receipts", "consumer_apps"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.stream_shard_counts, jobs.stream_latest_reading, jobs.stream_delivery_status, jobs.safe_checkpoint_stream):
        _same(job(spark, scratch), job(spark, sf0001))


def test_state_store_statuses_equal_batch_however_cut(spark, sf001, scratch):
    parts = f"{scratch}/parts"
    (
        read_table(spark, sf001, "delivery_receipts")
        .repartitionByRange(5, "logged_at")
        .sortWithinPartitions("logged_at")
        .write.parquet(parts)
    )
    stream = (
        spark.readStream.schema(SCHEMAS["delivery_receipts"])
        .option("maxFilesPerTrigger", 1)
        .parquet(parts)
    )
    work = f"{scratch}/work"
    jobs.track_statuses(spark, sf001, work, stream)
    assert spark.read.parquet(f"{work}/status").select("batch_id").distinct().count() >= 2
    _same(jobs.latest_rows(f"{work}/status", spark, dv.RECORD), delivery_jobs.delivery_status(spark, sf001))


def test_status_fold_follows_the_rules(spark):
    rows = [
        ([(1, "ack"), (2, "emit")], 3, ("in_flight", 0, 2, None)),
        ([(1, "emit"), (2, "fail"), (3, "retry"), (4, "fail")], 1, ("skipped", 1, 1, 4)),
        ([(1, "emit"), (2, "fail")], 3, ("retry_due", 0, 1, None)),
        ([(1, "emit"), (3, "ack"), (2, "retry"), (4, "ack")], 3, ("acked", 1, 1, 3)),
        ([(5, "ack")], 3, None),
    ]
    df = spark.createDataFrame(
        [([{"receipt_no": n, "kind": k} for n, k in r], lim) for r, lim, _ in rows],
        "r array<struct<receipt_no:bigint,kind:string>>, lim int",
    )
    got = [x["s"] for x in df.select(jobs.status_from_receipts(F.col("r"), F.col("lim")).alias("s")).collect()]
    assert [tuple(g) if g is not None else None for g in got] == [e for _, _, e in rows]
