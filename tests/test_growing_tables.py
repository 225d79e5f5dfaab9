"""Growing tables: landings read what they must, trims rewrite what they must, pulls go on over rounds."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shardflow.functions.keys import sequence_key
from shardflow.operators import pulls
from shardflow.plans import record_jobs
from shardflow.sources import shard_source
from shardflow.sources.tables import RECORD_ID, one_per_task, read_table
from shardflow.streaming import jobs


def _ids(df):
    return {tuple(r) for r in df.select(*RECORD_ID).collect()}


def test_replaced_files_are_left_out_in_any_order_of_the_log(scratch):
    row = {"stream_name": "s", "shard_id": "1", "first_no": 1, "last_no": 2, "high_key": "0019"}
    parts = {"a": [{"kind": "replaced", "file": "old"}, {"kind": "landed", "file": "new", **row}], "b": [{"kind": "landed", "file": "old", **row}]}
    for names in ("ab", "ba"):
        os.makedirs(f"{scratch}/{names}/log")
        for name, part in zip(names, parts.values(), strict=True):
            rows = [{**dict.fromkeys(row), **r} for r in part]
            pq.write_table(pa.Table.from_pylist(rows), f"{scratch}/{names}/log/{name}.parquet")
        files = shard_source.ShardStreamReader({"path": f"{scratch}/{names}"})._files()
        assert [f.file for f in files["s/1"]] == ["new"]


def test_each_round_of_pulls_reads_its_own_calls(spark, sf0001, scratch, monkeypatch):
    read = []
    first = pulls.first_fetches
    files_of = lambda calls: {r[0] for r in calls.select(F.input_file_name()).distinct().collect()}
    monkeypatch.setattr(pulls, "first_fetches", lambda requests, calls: read.append(files_of(calls)) or first(requests, calls))
    tables = f"{scratch}/in"
    read_table(spark, sf0001, "pull_requests").write.parquet(f"{tables}/pull_requests.parquet")
    pages = read_table(spark, sf0001, "pull_pages")
    days = sorted(r[0] for r in pages.select(F.to_date("called_at")).distinct().collect())[:2]
    pages.filter(F.to_date("called_at") <= days[1]).coalesce(1).write.parquet(f"{tables}/pull_pages.parquet")
    record_jobs.land_pull_rounds(spark, tables, f"{scratch}/out")
    assert len(read) == 2 and all(read) and not read[0] & read[1]


def test_pulls_go_on_where_the_ledger_ends(spark, sf0001, scratch):
    tables, out = f"{scratch}/in", f"{scratch}/out"
    read_table(spark, sf0001, "pull_requests").write.parquet(f"{tables}/pull_requests.parquet")
    pages = read_table(spark, sf0001, "pull_pages")
    days = [r[0] for r in pages.select(F.to_date("called_at")).distinct().orderBy(F.to_date("called_at")).collect()]
    pages = pages.filter(F.to_date("called_at") <= days[5])
    early = F.col("called_at") < F.lit(days[3]).cast("timestamp") + F.expr("interval 12 hours")
    pages.filter(early).write.parquet(f"{tables}/pull_pages.parquet")
    first = _ids(record_jobs.land_pull_rounds(spark, tables, out))
    pages.filter(~early).write.mode("append").parquet(f"{tables}/pull_pages.parquet")
    again = record_jobs.land_pull_rounds(spark, tables, out).collect()
    whole = record_jobs.land_pull_rounds(spark, tables, f"{scratch}/whole").collect()
    assert {tuple(r[:3]) for r in again} > first
    assert sorted(map(repr, again)) == sorted(map(repr, whole))
    ledgers = [spark.read.parquet(f"{p}/ledger").drop("batch_id", "top").filter(F.col("batch_id") == int(f"{days[5]:%Y%m%d}")).collect() for p in (out, f"{scratch}/whole")]
    assert sorted(map(repr, ledgers[0])) == sorted(map(repr, ledgers[1])) != []


def test_a_second_run_finds_what_was_added(spark, sf0001, scratch):
    tables = f"{scratch}/in"
    raw = read_table(spark, sf0001, "shard_records")
    added = F.pmod(F.xxhash64("sequence_number"), F.lit(4)) == 0
    raw.filter(~added).write.parquet(f"{tables}/shard_records.parquet")
    jobs.shard_stream(spark, tables, work=f"{scratch}/work")
    raw.filter(added).write.mode("append").parquet(f"{tables}/shard_records.parquet")
    out = jobs.shard_stream(spark, tables, work=f"{scratch}/work")
    assert out.count() == len(_ids(out)) == len(_ids(raw))


def test_copies_are_reduced_within_a_task(spark):
    row = spark.range(50_000).select(F.lit("s").alias("stream_name"), F.lit("1").alias("shard_id"), F.lit("7").alias("sequence_number"), "id")
    few = one_per_task(row.coalesce(1), RECORD_ID)
    assert few.count() < 50 and few.agg(F.min("id")).first()[0] == 0
    assert one_per_task(row.withColumn("sequence_number", F.col("id").cast("string")), RECORD_ID).count() == 50_000


def test_keys_keep_their_order_across_splits_and_merges(spark, sf001, scratch):
    replay = record_jobs.replay_in_key_order(spark, sf001, scratch)
    moved = replay.groupBy("stream_name", "partition_key").agg(F.count_distinct("shard_id").alias("n")).filter("n > 1")
    assert moved.count() > 0
    assert replay.withColumn("k", sequence_key("sequence_number")).select("stream_name", "partition_key", "key_order").distinct().count() == replay.count()
